"""Continuous ingestion of issuer feed files landing in per-feed folders.

Each feed's folder is watched as a stream of text files.  Every micro-batch
finds each file's first line (its header) from the file's first split, judges
the lines with that feed's rules, appends the accepted typed rows to the
merged output and the rejects, with their line number and reason, to the
quarantine.  Both
outputs are written to a folder named by the batch id and overwritten on
replay, so a restart after a failure adds no file twice and skips none.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ..operators.cleanse import (
    DEFAULT_FEED_RULES,
    FeedRule,
    accepted_rows,
    classify_lines,
    first_lines,
    number_lines,
    rejected_lines,
)
from ..schemas import ISSUER_SCHEMA
from ..sources.files import MAX_FILE_AGE


def stream_feed_folders(
    spark: SparkSession, landing: dict[str, str], max_files_per_trigger: int = 1, max_file_age: str = MAX_FILE_AGE
) -> DataFrame:
    """Lines of feed files arriving in the folders ``{feed: folder}``, tagged with ``feed``.

    All folders lie in one parent folder and are read as one source, so files are
    taken oldest first whatever their feed.
    """
    parents, names = zip(*(folder.rstrip("/").rsplit("/", 1) for folder in landing.values()), strict=True)
    if len(set(parents)) > 1:
        raise ValueError(f"the landing folders lie in different places: {sorted(set(parents))}")
    folder_name = F.element_at(F.split("file_name", "/"), -2)
    feeds = F.create_map(*(F.lit(x) for pair in zip(names, landing, strict=True) for x in pair))
    return (
        spark.readStream.format("text")
        .option("maxFilesPerTrigger", max_files_per_trigger)
        .option("maxFileAge", max_file_age)
        .option("lineSep", "\n")
        .load(f"{parents[0]}/{{{','.join(names)}}}")
        .select(
            F.col("_metadata.file_path").alias("file_name"),
            F.col("_metadata.file_block_start").alias("block_start"),
            F.col("value").alias("line"),
        )
        .withColumn("feed", feeds[folder_name])
    )


def feed_batch_function(out_dir: str, rules: dict[str, FeedRule] | None = None) -> Callable[[DataFrame, int], None]:
    """The per-batch ingestion for ``foreachBatch``: append accepted rows and rejects."""

    def process(batch: DataFrame, batch_id: int) -> None:
        # One header per file of the batch: at most maxFilesPerTrigger rows.
        numbered = batch.withColumn("_seq", F.monotonically_increasing_id()).persist()
        try:
            with_header = number_lines(numbered, few_splits=True).join(F.broadcast(first_lines(numbered)), "file_name", "left")
            classified = classify_lines(with_header, rules).persist()
            accepted_rows(classified).write.mode("overwrite").parquet(f"{out_dir}/merged/batch_id={batch_id}")
            rejected_lines(classified, keep=("file_name", "line_no", "feed", "line")).write.mode("overwrite").parquet(
                f"{out_dir}/quarantine/batch_id={batch_id}"
            )
            classified.unpersist()
        finally:
            numbered.unpersist()

    return process


def start_feed_stream(
    spark: SparkSession,
    landing: dict[str, str],
    out_dir: str,
    checkpoint: str,
    rules: dict[str, FeedRule] | None = None,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Watch each feed's landing folder (``{feed: folder}``) and ingest every new file."""
    rules = rules or DEFAULT_FEED_RULES
    lines = stream_feed_folders(spark, landing)
    writer = lines.writeStream.foreachBatch(feed_batch_function(out_dir, rules))
    return writer.option("checkpointLocation", checkpoint).trigger(**(trigger or {"processingTime": "50 seconds"})).start()


def ingested_rows(spark: SparkSession, out_dir: str) -> DataFrame:
    """Every accepted row appended so far, as a bag."""
    return spark.read.schema(ISSUER_SCHEMA).parquet(f"{out_dir}/merged").select(*ISSUER_SCHEMA.fieldNames())


def quarantined_lines(spark: SparkSession, out_dir: str) -> DataFrame:
    """Every rejected line appended so far, with its reason."""
    return spark.read.parquet(f"{out_dir}/quarantine")
