"""Words that often occur together in one chat message.

A pair can only be frequent if both of its words are, so rare words are dropped
before any pair is formed.  Each task then counts the pairs of its own messages in
blocks.  A pair that is frequent in all messages is frequent in one block at least,
so only such pairs leave the tasks, and a second pass counts them exactly.  What is
exchanged depends on the number of frequent pairs, not of all pairs.

The few longest messages form no pairs of their own: they are only searched for pairs
that the other messages leave possible.  So no message, however long, makes pairs by
the square of its length.
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import broadcast_if_small, cut_lineage
from ..sources.files import load_table
from .chats import PARSED_CHATS_SQL, all_tokens, parsed_chats, remove_stopwords

# A pair is frequent if it is found in this share of all messages, and in two at least.
SUPPORT = 0.001
# Messages with up to this many frequent words always form their pairs.
SHORT = 100
# Pairs that a task counts at once, eight bytes each.
BLOCK = 8_000_000


def _pair_blocks(batches: Iterator[pa.RecordBatch], n_words: int, block: int) -> Iterator[np.ndarray]:
    """The pairs within each message as ``first * n_words + second``, about ``block`` at a time."""
    made, size = [], 0
    for batch in batches:
        words = batch.column("words")
        flat, lengths = words.flatten().to_numpy(), words.value_lengths().to_numpy()
        starts = np.cumsum(lengths) - lengths
        for n in np.unique(lengths).tolist():
            alike = flat[starts[lengths == n][:, None] + np.arange(n)]  # messages of one length, a row each
            for i in range(n - 1):
                made.append((alike[:, i : i + 1] * n_words + alike[:, i + 1 :]).ravel())
                size += made[-1].size
                if size >= block:
                    yield np.concatenate(made)
                    made, size = [], 0
    if made:
        yield np.concatenate(made)


def _counted(pairs: np.ndarray, counts: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(pairs, pa.int64()), pa.array(counts, pa.int64())], ["pair", "messages"])


def possible_pairs(messages: DataFrame, n_words: int, least: int, total: int, block: int = BLOCK) -> DataFrame:
    """``pair, messages`` for every pair that may be in ``least`` messages, with the most that it can be in.

    ``messages`` holds the ascending word numbers of each message in ``words``, and
    ``total`` is the number of pairs that they form.
    """

    def frequent_here(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        missed = 0
        for made in _pair_blocks(batches, n_words, block):
            # A pair below its share in every block is below `least` in all.
            rare = -(-least * made.size // total) - 1
            pairs, counts = np.unique(made, return_counts=True)
            yield _counted(pairs[counts > rare], counts[counts > rare] - rare)
            missed += rare
        yield _counted(np.array([-1]), np.array([missed]))  # how often a pair can be left out here

    here = cut_lineage(messages.select("words").mapInArrow(frequent_here, "pair long, messages long").groupBy("pair").agg(F.sum("messages").alias("messages")))
    missed = here.where("pair < 0").agg(F.sum("messages")).first()[0] or 0
    return here.where("pair >= 0").select("pair", (F.col("messages") + missed).alias("messages")).where(F.col("messages") >= least)


def frequent_pairs(chats: DataFrame, stopwords: DataFrame, support: float = SUPPORT, short: int = SHORT, block: int = BLOCK) -> DataFrame:
    """Pairs of different words found together in enough messages: ``word_a, word_b, messages, lift``.

    Each row of ``chats`` is a message, with its text in ``Chat``.  Words compare
    exactly, ``word_a`` is the smaller one, and repeats within a message count once.
    ``lift`` compares the number of messages with both words to the number expected
    if the words were independent.
    """
    total = chats.count()
    least = max(2, ceil(Fraction(str(support)) * total))
    # Stored, so that every step below sees the same message numbers.
    numbered = chats.select(F.array_join(F.array_distinct(F.split("Chat", " ")), " ").alias("Chat"), F.monotonically_increasing_id().alias("message"))
    words = cut_lineage(remove_stopwords(all_tokens(numbered, ("message",)), stopwords).withColumnRenamed("chat_splits", "word"))
    counts = words.groupBy("word").agg(F.count(F.lit(1)).alias("holding")).where(F.col("holding") >= least)
    # Numbered in the order of the words, so that the smaller word has the smaller number.
    in_order = cut_lineage(counts.orderBy("word")).rdd.zipWithIndex().map(lambda row: (*row[0], row[1]))
    counts = cut_lineage(in_order.toDF("word string, holding long, id long"))
    n_words = counts.count()
    kept = words.join(broadcast_if_small(counts.select("word", "id")), "word")
    messages = cut_lineage(kept.groupBy("message").agg(F.sort_array(F.collect_list("id")).alias("words")).select("words"))

    # Fewer than half of `least` messages are longer than `limit`, so every frequent pair is often in shorter ones too.
    sizes = {r["size"]: r["count"] for r in messages.groupBy(F.size("words").alias("size")).count().collect()}
    longer, limit = 0, short
    for size in sorted((n for n in sizes if n > short), reverse=True):
        if 2 * (longer + sizes[size]) >= least:
            limit = size
            break
        longer += sizes[size]
    formed = sum(count * size * (size - 1) // 2 for size, count in sizes.items() if size <= limit)
    forming, searched = messages.where(F.size("words") <= limit), messages.where(F.size("words") > limit)
    # Their number is bounded by the support, whatever the number of messages.
    possible = np.array(sorted(r.pair for r in possible_pairs(forming, n_words, least - longer, formed, block).collect()), dtype=np.int64)

    def count_formed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ends = np.append(possible, np.iinfo(np.int64).max)
        counted = np.zeros(len(ends), dtype=np.int64)
        for made in _pair_blocks(batches, n_words, block):
            at = np.searchsorted(ends, made)
            counted += np.bincount(at[ends[at] == made], minlength=len(ends))
        yield _counted(possible, counted[:-1])

    def count_searched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first, second = np.divmod(possible, max(1, n_words))
        counted = np.zeros(len(possible), dtype=np.int64)
        for batch in batches:
            for message in batch.column("words"):
                held = np.zeros(n_words, dtype=bool)
                held[message.values.to_numpy()] = True
                counted += held[first] & held[second]
        yield _counted(possible, counted)

    found = forming.mapInArrow(count_formed, "pair long, messages long")
    if longer:
        found = found.unionAll(searched.mapInArrow(count_searched, "pair long, messages long"))
    found = found.groupBy("pair").agg(F.sum("messages").alias("messages")).where(F.col("messages") >= least)
    found = found.select("messages", F.expr(f"pair div {max(1, n_words)}").alias("id_a"), (F.col("pair") % max(1, n_words)).alias("id_b"))
    a, b = (counts.select(F.col("id").alias(f"id_{x}"), F.col("word").alias(f"word_{x}"), F.col("holding").alias(x)) for x in "ab")
    lift = F.col("messages").cast("double") * total / (F.col("a").cast("double") * F.col("b"))
    return found.join(a, "id_a").join(b, "id_b").select("word_a", "word_b", "messages", lift.alias("lift"))


def chat_word_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Frequent word pairs over all parsed chat messages."""
    return frequent_pairs(parsed_chats(load_table(spark, tables_dir, "chat_lines")), load_table(spark, tables_dir, "stopword_lines"))


WORD_PAIRS_SQL = PARSED_CHATS_SQL + """,
words AS (SELECT DISTINCT line_id, chat_splits AS word FROM tokens),
total AS (SELECT count(*) AS m FROM parsed),
counts AS (SELECT word, count(*) AS n FROM words GROUP BY word),
pairs AS (
  SELECT a.word AS word_a, b.word AS word_b, count(*) AS messages
  FROM words a JOIN words b ON a.line_id = b.line_id AND a.word < b.word
  GROUP BY ALL HAVING count(*) >= 2 AND count(*) >= 0.001 * (SELECT m FROM total)
)
SELECT word_a, word_b, messages, messages * CAST((SELECT m FROM total) AS DOUBLE) / (ca.n * cb.n) AS lift
FROM pairs JOIN counts ca ON ca.word = word_a JOIN counts cb ON cb.word = word_b
"""
