"""Benchmark passages inside training documents, found even when some words were replaced.

Fixed masks over seven words hash only some of the positions, so a window still
matches when a replaced word falls on an ignored one.  Every hit is then
verified: all stretches that contain it are compared position by position.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedkit.functions.barrier import pinned
from feedkit.llm.words import word_hashes
from feedkit.sources import load_table

# 1: the word counts, 0: it may differ.  Wherever the words that may differ lie in
# a passage, one of these masks fits between them.
MASKS = ("1110111", "1101011", "0011111", "1110110", "1111001")
SPAN = len(MASKS[0])

# A hit is verified over this many words, or over the whole item if that is shorter.
OVERLAP_WORDS = 13
SIMILARITY = 0.8

# Benchmark words that one broadcast holds, with a seed per mask and the words
# around it.  A larger benchmark is searched in several parts.
BROADCAST_WORDS = 150_000


def _windows(table: DataFrame, masks: Sequence[str], *keep: str) -> DataFrame:
    """One row per masked window of the column ``words``: ``start``, ``seed`` and the kept columns."""
    length, start = F.size("words"), F.col("start")
    seeds = [
        F.when(
            start + len(mask) <= length,
            F.xxhash64(F.lit(int("1" + mask, 2)), *(F.get("words", start + i) for i, used in enumerate(mask) if used == "1")),
        )
        for mask in masks
    ]
    placed = table.select(*keep, "words", F.explode(F.when(length > 0, F.sequence(F.lit(0), length - 1))).alias("start"))
    return placed.select(*keep, "words", "start", F.explode(F.array(*seeds)).alias("seed")).where("seed is not null")


def _matches(docs: DataFrame, items: DataFrame, short: Sequence[int]) -> DataFrame:
    """Verified hits of one part of the benchmark; ``short`` holds the lengths of its items under seven words."""
    length, start = F.size("words"), F.col("start")
    whole = {n: "1" * n for n in short}
    windows = _windows(items.where(length >= SPAN), MASKS, "item_id")
    for n, mask in whole.items():
        windows = windows.unionAll(_windows(items.where(length == n), [mask], "item_id"))
    # The item's words in all stretches that contain the hit.
    n = F.least(F.lit(OVERLAP_WORDS), length)
    first = F.greatest(F.lit(0), start + F.least(F.lit(SPAN), length) - n)
    seeds = windows.select(
        "item_id",
        "seed",
        n.alias("n"),
        (start - first).alias("before"),
        F.slice("words", first + 1, F.least(length, start + n) - first).alias("item_words"),
    )
    found = _windows(docs, [*MASKS, *whole.values()], "doc_id").join(F.broadcast(seeds.distinct()), "seed")
    # A document may begin or end within these stretches.
    missing = F.greatest(F.lit(0), F.col("before") - start)
    first_word = start - F.col("before") + missing
    # Pinned, so that the join hands on the few words around a hit and never a document's whole array.
    around = pinned(F.slice("words", first_word + 1, F.size("item_words") - missing))
    compared = found.select(
        "doc_id",
        "item_id",
        "n",
        first_word.alias("first_word"),
        around.alias("around"),
        F.slice("item_words", missing + 1, F.size("item_words")).alias("item_words"),
    ).select(
        "doc_id",
        "item_id",
        "n",
        "first_word",
        pinned(F.zip_with("around", F.slice("item_words", F.lit(1), F.size("around")), lambda a, b: a == b)).alias("same"),
    )
    starts = F.when(F.size("same") >= F.col("n"), F.sequence(F.lit(0), F.size("same") - F.col("n")))
    equal = lambda i: F.size(F.filter(F.slice("same", i + 1, F.col("n")), lambda same: same))
    passages = pinned(F.filter(starts, lambda i: equal(i) >= F.ceil(F.col("n") * SIMILARITY)))
    return (
        compared.select("doc_id", "item_id", "n", "first_word", passages.alias("passages"))
        .where(F.size("passages") > 0)
        .select(
            "doc_id",
            "item_id",
            (F.col("first_word") + F.array_min("passages")).alias("first_word"),
            (F.col("first_word") + F.array_max("passages") + F.col("n") - 1).alias("last_word"),
        )
    )


def find_overlaps(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Document and benchmark item pairs that share a passage: ``doc_id, item_id, first_word, last_word``.

    A passage is 13 words in a row, or a shorter item's whole text, of which at
    least 80 % agree position by position.  ``first_word`` and ``last_word`` are
    the zero-based ends of all such passages together.  Items under seven words must
    be held unchanged.  Null and wordless texts are never matched.  Rows that share
    a ``doc_id`` give one row per item, and so do all rows without one together.
    """
    words = benchmark.select("item_id", word_hashes(F.col("text")).alias("words")).distinct()
    length = F.size("words")
    total, short = words.agg(F.sum(length), F.collect_set(F.when(length.between(1, SPAN - 1), length))).first()
    parts = (total or 0) // BROADCAST_WORDS + 1
    texts = docs.select("doc_id", word_hashes(F.col("text")).alias("words"))
    part = F.pmod(F.xxhash64("words"), F.lit(parts))
    found = reduce(DataFrame.unionAll, (_matches(texts, words.where(part == i), sorted(short)) for i in range(parts)))
    return found.groupBy("doc_id", "item_id").agg(
        F.min("first_word").alias("first_word"), F.max("last_word").alias("last_word")
    )


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents, with all their columns, that share no passage with the benchmark.

    Every row is judged by its own text, whatever its ``doc_id``, and repeated rows stay or go together.
    """
    digest = F.unhex(F.md5(F.col("text").cast("binary")))
    found = find_overlaps(docs.select(digest.alias("doc_id"), "text"), benchmark).select(F.col("doc_id").alias("digest")).distinct()
    return docs.join(found, digest == F.col("digest"), "left_anti").select(docs.columns)


def benchmark_overlaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document that holds a passage of the benchmark, with the item and the place."""
    return find_overlaps(load_table(spark, tables_dir, "documents"), load_table(spark, tables_dir, "benchmark"))
