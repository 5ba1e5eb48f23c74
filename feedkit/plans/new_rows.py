"""How much of each delivered feed file is new, judged by a stored record of all rows delivered before.

The record keeps a digest of every distinct row, filed by the month of its business
date.  A new batch of files is compared with the months that it holds rows of, and with
nothing else, so the work for a batch doesn't grow with the years on record.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.cleanse import ACCEPTED
from ..schemas import ISSUER_COLUMNS
from ..session import cut_lineage, numbered_folders, run_folder
from ..sources.files import load_table
from ..streaming.current_rows import DELIVERED_ROWS_SQL
from .feeds import classify_feed_lines

RECORD = "digest binary, file_name string, month string"


def row_digests(lines: DataFrame) -> DataFrame:
    """``file_name, month, digest, rows``: each file's distinct accepted rows and how often it holds them.

    ``lines`` is what ``classify_feed_lines`` takes.  A file of which nothing is accepted
    has one row, without a digest and with 0 rows.
    """
    accepted = F.col("stage") == ACCEPTED
    text = F.to_json(F.struct(*ISSUER_COLUMNS))  # names its fields, so that no two rows share a text
    judged = classify_feed_lines(lines).select(
        "file_name",
        F.when(accepted, F.date_format("BusinessDate", "yyyy-MM")).alias("month"),
        F.when(accepted, F.unhex(F.sha2(text, 256))).alias("digest"),
    )
    return judged.groupBy("file_name", "month", "digest").agg(F.count("digest").alias("rows"))


def earlier_rows(spark: SparkSession, folder: str, batch: int, months: list[str]) -> DataFrame:
    """The record's rows of some months, from all batches before ``batch``."""
    paths = [f"{folder}/batch={n}" for n in numbered_folders(spark, folder, "batch") if n < batch]
    if not paths:
        return spark.createDataFrame([], RECORD)
    stored = spark.read.schema(RECORD).option("basePath", folder).parquet(*paths)
    return stored.select("digest", "file_name", "month").where(F.col("month").isin(months))


def record_batch(digests: DataFrame, folder: str, batch: int) -> DataFrame:
    """Add a batch of files to the record; returns ``file_name, landed_at, accepted, distinct_rows, new_rows``.

    ``digests`` is the outcome of ``row_digests`` with each file's ``landed_at``.  A row is
    new in the file that landed first, by name among files of the same time; files
    without a time come first.  Batches are numbered in the order in which they landed.
    A batch can be recorded again after a failure, as long as none has followed.
    """
    spark = digests.sparkSession
    digests = cut_lineage(digests)
    held = digests.where("digest is not null")
    months = [row["month"] for row in held.select("month").distinct().collect()]
    first = held.groupBy("month", "digest").agg(F.min(F.struct("landed_at", "file_name")).alias("first"))
    # Both sides are spread by digest, so that a month with most of the rows is no hot key.
    unseen = first.join(earlier_rows(spark, folder, batch, months), ["month", "digest"], "left_anti")
    path = f"{folder}/batch={batch}"
    unseen.select("digest", "first.file_name", "month").write.mode("overwrite").partitionBy("month").parquet(path)
    new = spark.read.schema(RECORD).parquet(path).groupBy("file_name").agg(F.count("digest").alias("new_rows"))
    files = digests.groupBy("file_name", "landed_at").agg(F.sum("rows").alias("accepted"), F.count("digest").alias("distinct_rows"))
    return files.join(new, "file_name", "left").na.fill(0, ["new_rows"]).select("file_name", "landed_at", "accepted", "distinct_rows", "new_rows")


def feed_new_rows_by_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    """New rows per file over the first and the daily deliveries, recorded a week of files at a time."""
    folder = run_folder(spark, "feed_new_rows_by_file")
    lines = load_table(spark, tables_dir, "feed_lines").unionByName(load_table(spark, tables_dir, "daily_feed_lines"))
    landed = load_table(spark, tables_dir, "feed_files").groupBy("file_name").agg(F.max("landed_at").alias("landed_at"))
    week = F.coalesce(F.floor(F.unix_seconds("landed_at") / (7 * 86_400)), F.lit(-1)).alias("week")
    row_digests(lines).join(landed, "file_name", "left").select("*", week).write.partitionBy("week").parquet(f"{folder}/digests")
    digests = spark.read.parquet(f"{folder}/digests")
    weeks = sorted(row["week"] for row in digests.select("week").distinct().collect())
    for batch, number in enumerate(weeks):
        report = record_batch(digests.where(F.col("week") == number).drop("week"), f"{folder}/record", batch)
        report.write.parquet(f"{folder}/report/{batch}")
    schema = "file_name string, landed_at timestamp, accepted long, distinct_rows long, new_rows long"
    return spark.read.schema(schema).parquet(*(f"{folder}/report/{n}" for n in range(len(weeks)))) if weeks else spark.createDataFrame([], schema)


NEW_ROWS_SQL = DELIVERED_ROWS_SQL + """,
delivered AS (
  SELECT file_name, landed_at, hash_row, count(*) AS n FROM (
    SELECT file_name, landed_at, (IssuerId, IssuerId2, BusinessDate, f[4:10]) AS hash_row
    FROM typed LEFT JOIN feed_files USING (file_name)
    WHERE IssuerId IS NOT NULL AND IssuerId2 IS NOT NULL AND BusinessDate IS NOT NULL
  ) GROUP BY ALL
),
ranked AS (SELECT *, row_number() OVER (PARTITION BY hash_row ORDER BY landed_at NULLS FIRST, file_name) = 1 AS is_new FROM delivered),
files AS (SELECT DISTINCT file_name, landed_at FROM lines LEFT JOIN feed_files USING (file_name))
SELECT files.file_name, files.landed_at, CAST(coalesce(sum(n), 0) AS BIGINT) AS accepted, count(n) AS distinct_rows,
  count(*) FILTER (is_new) AS new_rows
FROM files LEFT JOIN ranked ON ranked.file_name = files.file_name GROUP BY ALL
"""
