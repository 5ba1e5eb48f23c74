"""Chat keyword streams over chat files arriving in a folder.

Three jobs share one source (``stream_lines``; files are taken oldest first, a
file's modification time being its arrival time).  In the first two, every file is
one micro-batch:

- ``start_chat_keywords_stream``: the keyword job per micro-batch.  Each
  non-empty batch is parsed (unparsable lines quarantined), tokenised with
  the stop-word list re-read for that batch, and its tokens and repeated
  keywords replace the previous batch's outputs.  Counts never carry over.
- ``start_running_keywords``: counts kept across batches in Spark's state
  store; every batch publishes the tokens whose totals changed.
- ``start_hourly_keywords``: counts per one-hour arrival window, published once the
  stream has moved past the hour, and again if a late file revises it.

Progress lives in the checkpoint folder, so a restart neither skips nor
repeats a file.  Outputs written per batch go to a folder named by the batch
id and are overwritten on replay, which makes the at-least-once
``foreachBatch`` delivery idempotent.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ..plans.chats import (
    all_tokens,
    chat_rejects_of,
    keyword_tokens,
    parse_chat_lines,
    publish_tokens,
    remove_stopwords,
)
from ..session import broadcast_if_small, on_local_disk, path_exists, together
from ..sources.files import stream_lines
from ..sources.sinks import write_json, write_small_json

AUDIT_SCHEMA = (
    "batch_id bigint, arrived_at timestamp, lines bigint, parsed bigint, rejected bigint, tokens bigint, keywords bigint"
)

StopwordLoader = Callable[[SparkSession], DataFrame]

DEFAULT_TRIGGER = {"processingTime": "50 seconds"}


# State store settings for the stateful streams: RocksDB keeps the state off
# the JVM heap (running token totals grow with the vocabulary), and changelog
# checkpointing writes only each batch's changes.
ROCKSDB_STATE = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

# Checkpoints on a local disk: Spark's default way of replacing a file starts some ten
# processes there for each one, and Hadoop's local file system keeps checksums already.
LOCAL_CHECKPOINTS = {
    "spark.sql.streaming.checkpointFileManagerClass": (
        "org.apache.spark.sql.execution.streaming.checkpointing.FileSystemBasedCheckpointFileManager"
    ),
    "spark.sql.streaming.checkpoint.fileChecksum.enabled": "false",
}


def _start(
    writer, checkpoint: str, trigger: dict | None, state_partitions: int | None = None, state_conf: dict | None = None
) -> StreamingQuery:
    """Start ``writer`` with the given state settings, and those for local checkpoints if ``checkpoint`` is one.

    ``state_partitions`` fixes the number of state-store partitions and
    ``state_conf`` the state store; a stream keeps both from its first start,
    so they only matter on the first start of a checkpoint.  The session's
    own settings are restored afterwards.
    """
    writer = writer.option("checkpointLocation", checkpoint).trigger(**(trigger or DEFAULT_TRIGGER))
    settings = {**(LOCAL_CHECKPOINTS if on_local_disk(writer._spark, checkpoint) else {}), **(state_conf or {})}
    if state_partitions is not None:
        settings["spark.sql.shuffle.partitions"] = str(state_partitions)
    if not settings:
        return writer.start()
    conf = writer._spark.conf
    previous = {k: conf.get(k, None) for k in settings}
    for k, v in settings.items():
        conf.set(k, v)
    try:
        return writer.start()
    finally:
        for k, v in previous.items():
            if v is None:
                conf.unset(k)
            else:
                conf.set(k, v)


def keyword_batch_function(
    stopwords: StopwordLoader,
    out_dir: str,
    tokens_table: str = "joindfhive",
    database: str = "custdb",
) -> Callable[[DataFrame, int], None]:
    """The per-batch keyword job for ``foreachBatch``.

    Writes under ``out_dir``: ``rejects/batch_id=<n>``, ``keywords`` (JSON
    lines, replaced each batch) and ``audit/batch_<n>.json`` (lines, parsed,
    rejected, tokens and keywords of the batch); replaces the catalog table
    ``database.tokens_table`` with the batch's tokens ordered by ``Id``.
    Empty batches change nothing.

    The audit figures are observed while the rejects and keywords are
    written (token totals are the sum of the per-token counts), so they cost
    no extra pass.
    """

    def process(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        empty, sw = together(spark, batch.isEmpty, lambda: broadcast_if_small(stopwords(spark).select("stopword")))
        if empty:
            return
        line_obs, count_obs = Observation(), Observation()
        parsed = parse_chat_lines(batch).withColumn("line_no", F.monotonically_increasing_id()).persist()
        tokens = remove_stopwords(
            all_tokens(parsed.where(F.col("reject_reason").isNull()), keep=("Id", "line_no")), sw, broadcast=False
        ).persist()
        observed = parsed.observe(
            line_obs,
            F.count(F.lit(1)).alias("lines"),
            F.count_if(F.col("reject_reason").isNull()).alias("parsed"),
            F.max("arrived_at").alias("arrived_at"),
        )
        counts = (
            tokens.groupBy(F.col("chat_splits").alias("chatkeywords"))
            .agg(F.count(F.lit(1)).alias("occurance"))
            .observe(
                count_obs,
                F.coalesce(F.sum("occurance"), F.lit(0)).alias("tokens"),
                F.count_if(F.col("occurance") >= 2).alias("keywords"),
            )
        )
        try:
            together(
                spark,
                lambda: chat_rejects_of(observed).write.mode("overwrite").parquet(f"{out_dir}/rejects/batch_id={batch_id}"),
                lambda: write_json(counts.where(F.col("occurance") >= 2), f"{out_dir}/keywords"),
                lambda: publish_tokens(tokens, tokens_table, database, ("line_no",)),
            )
            seen, totals = line_obs.get, count_obs.get
            audit = {
                "batch_id": batch_id,
                "arrived_at": seen["arrived_at"].astimezone(dt.timezone.utc).isoformat() if seen["arrived_at"] else None,
                "lines": seen["lines"],
                "parsed": seen["parsed"],
                "rejected": seen["lines"] - seen["parsed"],
                "tokens": totals["tokens"],
                "keywords": totals["keywords"],
            }
            write_small_json(spark, f"{out_dir}/audit/batch_{batch_id}.json", audit)
        finally:
            tokens.unpersist()
            parsed.unpersist()

    return process


def start_chat_keywords_stream(
    spark: SparkSession,
    landing_dir: str,
    stopwords: StopwordLoader,
    out_dir: str,
    checkpoint: str,
    trigger: dict | None = None,
    tokens_table: str = "joindfhive",
    database: str = "custdb",
) -> StreamingQuery:
    """Watch ``landing_dir`` and run the keyword job on every arriving file."""
    lines = stream_lines(spark, landing_dir, max_files_per_trigger=1)
    writer = lines.writeStream.foreachBatch(keyword_batch_function(stopwords, out_dir, tokens_table, database))
    return _start(writer, checkpoint, trigger)


def latest_keywords(spark: SparkSession, out_dir: str) -> DataFrame:
    """The keyword output of the last non-empty batch."""
    return spark.read.schema("chatkeywords string, occurance bigint").json(f"{out_dir}/keywords")


def stream_audit(spark: SparkSession, out_dir: str) -> DataFrame:
    """Audit rows recorded by the keyword stream, one per non-empty batch."""
    return spark.read.schema(AUDIT_SCHEMA).json(f"{out_dir}/audit")


def _update_log_writer(out_dir: str, columns: list) -> Callable[[DataFrame, int], None]:
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.select(*columns).write.mode("overwrite").parquet(f"{out_dir}/updates/batch_id={batch_id}")

    return write


def start_running_keywords(
    spark: SparkSession,
    landing_dir: str,
    stopwords: DataFrame,
    out_dir: str,
    checkpoint: str,
    trigger: dict | None = None,
    state_partitions: int | None = None,
    state_conf: dict | None = ROCKSDB_STATE,
) -> StreamingQuery:
    """Keep total token counts across batches; each batch publishes the changed totals.

    Every arriving file is its own micro-batch.
    """
    tokens = keyword_tokens(stream_lines(spark, landing_dir, max_files_per_trigger=1), stopwords, keep=())
    counts = tokens.groupBy("chat_splits").agg(F.count(F.lit(1)).alias("occurance"))
    writer = (
        counts.writeStream.outputMode("update")
        .foreachBatch(_update_log_writer(out_dir, [F.col("chat_splits").alias("chatkeywords"), "occurance"]))
    )
    return _start(writer, checkpoint, trigger, state_partitions, state_conf)


def running_keyword_counts(
    spark: SparkSession, out_dir: str, checkpoint: str | None = None, min_count: int = 2
) -> DataFrame:
    """Current totals of the running stream, keeping tokens seen at least ``min_count`` times.

    With ``checkpoint``, the totals are read from the stream's checkpointed
    state (Spark's state data source), which costs one pass over the
    vocabulary however long the stream has run.  Without it, they are the
    latest published total per token in the update log (totals only grow).
    """
    if checkpoint is not None and path_exists(spark, f"{checkpoint}/state"):
        state = spark.read.format("statestore").load(checkpoint)
        totals = state.select(
            F.col("key.chat_splits").alias("chatkeywords"), F.col("value.count").cast("bigint").alias("occurance")
        )
        return totals.where(F.col("occurance") >= min_count)
    log = spark.read.parquet(f"{out_dir}/updates")
    return (
        log.groupBy("chatkeywords")
        .agg(F.max("occurance").alias("occurance"))
        .where(F.col("occurance") >= min_count)
    )


def start_hourly_keywords(
    spark: SparkSession,
    landing_dir: str,
    stopwords: DataFrame,
    out_dir: str,
    checkpoint: str,
    trigger: dict | None = None,
    window: str = "1 hour",
    max_bytes_per_trigger: int = 64 * 1024 * 1024,
) -> StreamingQuery:
    """Count keywords per arrival window, and publish each window once the stream has moved past it.

    Windows are aligned to UTC midnight.  Every batch stores its own counts per
    window.  As soon as a batch holds a line of a later window, the counts of the
    windows before it are added up and published.  A file that arrives late
    publishes its window again, with its words.  A replayed batch replaces what it
    stored and published, so nothing counts twice.

    A batch takes the files that have landed, up to ``max_bytes_per_trigger``, so the
    number of batches grows with the size of the chats and not with their many small files.
    """
    lines = stream_lines(spark, landing_dir, max_bytes_per_trigger=max_bytes_per_trigger)
    start = F.window("arrived_at", window)["start"]

    def count(batch: DataFrame, batch_id: int) -> None:
        session, batch = batch.sparkSession, batch.persist()
        try:
            tokens = keyword_tokens(batch, stopwords, keep=("arrived_at",))
            counts = tokens.groupBy(F.unix_seconds(start).alias("start"), F.col("chat_splits").alias("chatkeywords")).agg(
                F.count(F.lit(1)).alias("occurance")
            )
            _replace_parts(counts.withColumn("batch_id", F.lit(batch_id)), f"{out_dir}/counts", "start", "batch_id")
            # At most one window per file of the batch.
            touched = {row[0] for row in batch.select(F.unix_seconds(start)).distinct().collect()}
        finally:
            batch.unpersist()
        before = _latest_window(session, out_dir, batch_id - 1)
        latest = max({*touched, before} - {None}, default=None)
        closed = sorted(w for w in {*touched, before} - {None} if w < latest and path_exists(session, f"{out_dir}/counts/start={w}"))
        if closed:
            _replace_parts(_window_counts(session, out_dir, closed), f"{out_dir}/keywords", "start")
        write_small_json(session, f"{out_dir}/latest/{batch_id}.json", {"start": latest})

    return _start(lines.writeStream.foreachBatch(count), checkpoint, trigger)


def _replace_parts(df: DataFrame, path: str, *parts: str) -> None:
    """Write ``df`` in folders by ``parts``, and replace only those that it has rows for."""
    df.write.option("partitionOverwriteMode", "dynamic").mode("overwrite").partitionBy(*parts).parquet(path)


def _latest_window(spark: SparkSession, out_dir: str, batch_id: int) -> int | None:
    """The latest window that the stream had seen after a batch, in seconds."""
    path = f"{out_dir}/latest/{batch_id}.json"
    return spark.read.schema("start bigint").json(path).first()["start"] if path_exists(spark, path) else None


def _window_counts(spark: SparkSession, out_dir: str, starts: list[int]) -> DataFrame:
    """The counts of some windows, added up over batches."""
    folders = [f"{out_dir}/counts/start={start}" for start in starts]
    stored = spark.read.schema("chatkeywords string, occurance bigint, start bigint").option("basePath", f"{out_dir}/counts").parquet(*folders)
    return stored.groupBy("start", "chatkeywords").agg(F.sum("occurance").alias("occurance"))


def hourly_keyword_counts(spark: SparkSession, out_dir: str, min_count: int = 2, closed_only: bool = False) -> DataFrame:
    """Every window's tokens with at least ``min_count`` occurrences.

    These are the published windows and, unless ``closed_only``, the counts so far of
    the latest one, which the stream has not moved past.
    """
    totals = spark.createDataFrame([], "start bigint, chatkeywords string, occurance bigint")
    if path_exists(spark, f"{out_dir}/keywords"):
        published = spark.read.schema("chatkeywords string, occurance bigint, start bigint").parquet(f"{out_dir}/keywords")
        totals = published.select(*totals.columns)
    if not closed_only and path_exists(spark, f"{out_dir}/latest"):
        latest = spark.read.schema("start bigint").json(f"{out_dir}/latest").agg(F.max("start")).first()[0]
        if latest is not None and path_exists(spark, f"{out_dir}/counts/start={latest}"):
            totals = totals.unionByName(_window_counts(spark, out_dir, [latest]))
    return totals.where(F.col("occurance") >= min_count).select(
        F.timestamp_seconds("start").alias("window_start"), "chatkeywords", "occurance"
    )


def preview_stream(stream: DataFrame, n: int = 10, trigger: dict | None = None) -> StreamingQuery:
    """Print the first ``n`` rows of every micro-batch to the console (for watching a feed)."""
    writer = stream.writeStream.format("console").option("numRows", n).option("truncate", "false")
    return writer.trigger(**(trigger or DEFAULT_TRIGGER)).start()
