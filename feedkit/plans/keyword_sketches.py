"""Keyword and distinct-word figures per day, week and month, from stored sketches.

Each day's chats are reduced to two mergeable sketches, stored as binary columns: a
frequent-items sketch of its words, and a HyperLogLog sketch of its distinct words.
Any longer period merges the sketches of its days.  Chats are read once, when they
arrive.  A late delivery adds sketches to its day.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import run_folder
from ..sources.files import load_table
from .chats import keyword_tokens

# A word is frequent if it makes up this share of a period's words.
SUPPORT = 0.001
# Words that a sketch counts.  Its table then has 65,536 places, and a count is too
# high by at most 3.5 / 65,536 of all words: about 0.00005 of them.
TRACKED = 49_152
# More words than can reach the support, counted too high or not.
_MOST = int(2 / SUPPORT)
_DISTINCT_BITS = 14  # a relative standard error of 0.8%

# A day's words are first merged in this many parts, so that no task merges the sketches of all others.
_PARTS = 32

SKETCHES = "day date, tokens bigint, keywords binary, distinct_words binary"
GRAINS = ("day", "week", "month")


def _state(sketch: str) -> Column:
    """A stored frequent-items sketch in the form that Spark's functions take."""
    return F.expr(
        f"named_struct('sketch', {sketch}, 'maxItemsTracked', {TRACKED}, 'itemDataType', cast(null as string),"
        " 'itemDataTypeDDL', 'item string not null')"
    )


def _merged(sketches: DataFrame, *keys: str) -> DataFrame:
    return sketches.withColumn("_state", _state("keywords")).groupBy(*keys).agg(
        F.sum("tokens").alias("tokens"),
        F.expr(f"approx_top_k_combine(_state, {TRACKED})")["sketch"].alias("keywords"),
        F.hll_union_agg("distinct_words").alias("distinct_words"),
    )


def daily_sketches(tokens: DataFrame) -> DataFrame:
    """One row per day of ``tokens`` (``arrived_at, chat_splits``): the number of words and both sketches."""
    # The sketches ignore empty texts, so every word gets a character in front.
    words = tokens.select(
        F.to_date("arrived_at").alias("day"),
        F.pmod(F.spark_partition_id(), F.lit(_PARTS)).alias("_part"),
        F.concat(F.lit("="), "chat_splits").alias("_word"),
    )
    parts = words.groupBy("day", "_part").agg(
        F.count(F.lit(1)).alias("tokens"),
        F.expr(f"approx_top_k_accumulate(_word, {TRACKED})")["sketch"].alias("keywords"),
        F.hll_sketch_agg("_word", _DISTINCT_BITS).alias("distinct_words"),
    )
    return _merged(parts, "day")


def add_chats(lines: DataFrame, stopwords: DataFrame, folder: str, batch: int) -> None:
    """Add the sketches of some chat lines to those in ``folder``; the same batch can be added again.

    Days are those of the session's time zone.
    """
    tokens = keyword_tokens(lines, stopwords, keep=("arrived_at",))
    daily_sketches(tokens).write.mode("overwrite").parquet(f"{folder}/batch={batch}")


def keyword_periods(sketches: DataFrame, support: float = SUPPORT) -> DataFrame:
    """Figures per day, week (from Monday) and month, merged from stored sketches.

    Columns: ``grain, period_start, tokens, distinct_tokens, keywords``.  ``tokens`` is
    exact.  ``keywords`` holds every word that makes up at least ``support`` of the
    period's words, and none that makes up less than 0.9 of that.
    """
    starts = F.array(*[F.struct(F.lit(grain).alias("grain"), F.to_date(F.date_trunc(grain, "day")).alias("period_start")) for grain in GRAINS])
    periods = sketches.select(F.inline(starts), "tokens", "keywords", "distinct_words")
    found = _merged(periods, "grain", "period_start").withColumn("_state", _state("keywords"))
    frequent = F.filter(F.expr(f"approx_top_k_estimate(_state, {_MOST})"), lambda item: item["count"] >= 0.98 * support * F.col("tokens"))
    return found.select(
        "grain",
        "period_start",
        "tokens",
        F.hll_sketch_estimate("distinct_words").cast("double").alias("distinct_tokens"),
        F.transform(
            frequent, lambda item: F.struct(F.substring(item["item"], F.lit(2), F.length(item["item"])).alias("chatkeywords"), item["count"].alias("occurance_est"))
        ).alias("keywords"),
    )


def stored_sketches(spark: SparkSession, folder: str) -> DataFrame:
    """The sketches of all batches; a day has one row per batch that held chats of it."""
    return spark.read.schema(SKETCHES).parquet(folder)


def chat_keywords_daily_sketch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Frequent and distinct chat words per day, week and month, from stored day sketches alone."""
    folder = run_folder(spark, "chat_keywords_daily_sketch")
    add_chats(load_table(spark, tables_dir, "chat_lines"), load_table(spark, tables_dir, "stopword_lines"), folder, 0)
    return keyword_periods(stored_sketches(spark, folder))
