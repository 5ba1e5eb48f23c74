"""From raw documents to encoded training text: quality, near copies, repeated passages, benchmark leaks, tokens.

Each stage takes ``(spark, docs, tables_dir)`` and returns a DataFrame.  The
result is stored, and the next stage reads it as its documents.  All stages but
the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedkit.llm import bpe, decontamination, near_duplicates, passage_dedup, quality
from feedkit.session import run_folder
from feedkit.sources import load_table


def good_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts."""
    return quality.keep_good(docs, load_table(spark, tables_dir, "labels"))


def distinct_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of every class of near copies."""
    return near_duplicates.keep_one_of_each(docs)


def fresh_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without the passages that earlier ones hold; ``n_chars`` follows the text."""
    return passage_dedup.without_repeated_passages(docs).withColumn("n_chars", F.length("text").cast("long"))


def unseen_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that hold no passage of the benchmark."""
    return decontamination.drop_contaminated(docs, load_table(spark, tables_dir, "benchmark"))


def encoded_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token counts and checksums of the remaining texts, encoded and decoded again."""
    return bpe.round_trip(docs)


STAGES = [
    ("quality classifier", good_documents),
    ("n-gram Jaccard join", distinct_documents),
    ("substring dedup", fresh_passages),
    ("benchmark decontamination", unseen_documents),
    ("byte-level BPE", encoded_documents),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to ``documents``, each stored in the shared checkpoint folder before the next begins."""
    folder = run_folder(spark, "corpus")
    docs = load_table(spark, tables_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, tables_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
