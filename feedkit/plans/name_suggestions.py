"""Likely spellings for misspelt names: a more frequent name that differs in one or two characters.

Two names at most two edits apart become equal once up to two characters are deleted
from each.  So every name is looked up by all that remains of it after such deletions,
and only names that meet there are compared.  Those are at most four edits apart, which
keeps the groups small however many names there are.

A name has hundreds of such remainders.  They are far larger than the names they come
from, so they carry a number instead of the name, are made by many tasks and are joined
by shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.text import clean_text
from ..session import cut_lineage
from ..sources.files import load_table

EDITS = 2

# The deletions of a name grow with the square of its length.  Longer names are
# looked up by their halves, one of which has at most one of the two edits.
LONG_NAME = 40


def _without_one(text: Column) -> Column:
    """The text, and the text without each of its characters in turn."""
    n = F.length(text)
    places = F.when(n > 0, F.sequence(F.lit(1), n)).otherwise(F.array().cast("array<int>"))
    return F.concat(F.array(text), F.transform(places, lambda i: F.concat(F.substr(text, F.lit(1), i - 1), F.substr(text, i + 1))))


def _lookups(names: DataFrame) -> DataFrame:
    """``id, rows, key`` for ``id, name, rows``, where names at most two edits apart share a key."""
    name, n = F.col("name"), F.length("name")
    once = names.where(n <= LONG_NAME).select("id", "rows", F.explode(F.array_distinct(_without_one(name))).alias("left"))
    twice = once.select("id", "rows", F.explode(_without_one(F.col("left"))).alias("left"))
    short = twice.select("id", "rows", F.xxhash64("left").alias("key"))
    # The other name's middle lies up to two characters away.
    cuts = F.explode(F.sequence((n / 2).cast("int") - EDITS, (n / 2).cast("int") + EDITS)).alias("cut")
    halves = names.where(n >= LONG_NAME - 1).select("id", "name", "rows", cuts)
    first, second = F.substr(name, F.lit(1), F.col("cut")), F.substr(name, F.col("cut") + 1)
    sided = halves.select("id", "rows", F.posexplode(F.array(first, second)).alias("side", "half"))
    long = sided.select("id", "rows", "side", F.explode(_without_one(F.col("half"))).alias("left"))
    # Brought together by key once, for removing repeats as well as for joining.
    return short.unionAll(long.select("id", "rows", F.xxhash64("left", "side").alias("key"))).repartition("key").distinct()


def suggest_names(names: DataFrame) -> DataFrame:
    """``name, rows, suggestion, distance, suggestion_rows`` for the names that a more frequent one resembles.

    ``names`` holds each ``name`` once with its ``rows``.  The nearest name is suggested,
    among equally near ones the most frequent, then the first in code-point order.
    Case and spaces count.
    """
    # Few bytes of names make much work, so they are dealt out by number, not by size.
    tasks = int(names.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    numbered = cut_lineage(names.select("name", "rows").repartition(tasks, "name").withColumn("id", F.monotonically_increasing_id()))
    keys = _lookups(numbered)
    other = keys.select(F.col("id").alias("other"), F.col("rows").alias("suggestion_rows"), "key")
    pairs = keys.hint("merge").join(other, "key").where(F.col("suggestion_rows") > F.col("rows")).select("id", "other").distinct()
    suggested = numbered.select(F.col("id").alias("other"), F.col("name").alias("suggestion"), F.col("rows").alias("suggestion_rows"))
    met = pairs.join(numbered, "id").join(suggested, "other").drop("id", "other")
    near = met.withColumn("distance", F.levenshtein("name", "suggestion", EDITS)).where(F.col("distance") > 0)
    best = near.groupBy("name", "rows").agg(F.min(F.struct("distance", (-F.col("suggestion_rows")).alias("least"), "suggestion")).alias("best"))
    return best.select("name", "rows", "best.suggestion", "best.distance", (-F.col("best.least")).alias("suggestion_rows"))


def network_name_suggestions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Suggestions for the cleaned network names of all issuer records."""
    cleaned = load_table(spark, tables_dir, "issuer_records").select(clean_text("NetworkName").alias("name"))
    return suggest_names(cleaned.where(F.col("name") != "").groupBy("name").agg(F.count(F.lit(1)).alias("rows")))
