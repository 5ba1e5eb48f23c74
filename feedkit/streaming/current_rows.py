"""The current issuer row per composite key, kept up to date while feed files land.

The row of the file that landed last counts.  Files are taken as they are found,
yet the result doesn't depend on their order: a file that is processed late
replaces no newer row, and one that is processed again changes nothing.  The
stream's checkpoint remembers the files, so a restart skips none.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from ..operators.cleanse import ACCEPTED, DEFAULT_FEED_RULES, FeedRule, classify_lines, first_lines, number_lines, rejected_lines
from ..schemas import ISSUER_COLUMNS, ISSUER_SCHEMA
from ..sources.keyed_table import KeyedTable
from .feed_stream import stream_feed_folders

KEY = ("IssuerId", "IssuerId2")
VERSION = ("landed_at", "file_name", "line_no")


def current_table(folder: str) -> KeyedTable:
    """The stored table of current rows: the ten issuer columns, and where each row came from."""
    origin = [T.StructField("landed_at", T.TimestampType()), T.StructField("file_name", T.StringType()), T.StructField("line_no", T.IntegerType())]
    return KeyedTable(f"{folder}/current", T.StructType([*ISSUER_SCHEMA.fields, *origin]), KEY, VERSION)


def update_current_rows(lines: DataFrame, landings: DataFrame, folder: str, batch: int, rules: dict[str, FeedRule] | None = None) -> None:
    """Add the lines of some feed files to the table of current rows, and their rejects to the quarantine.

    ``lines`` has ``file_name, feed, line_no, line`` and each file's ``header``;
    ``landings`` says when each file landed (``file_name, landed_at``).  A file that
    it doesn't list counts as older than all others.
    """
    # At most the files of one batch, each once even if it is listed twice.
    files = F.broadcast(lines.select("file_name").distinct())
    landed = landings.join(files, "file_name", "left_semi").groupBy("file_name").agg(F.max("landed_at").alias("landed_at"))
    judged = classify_lines(lines, rules).persist()
    try:
        rejected_lines(judged).write.mode("overwrite").parquet(f"{folder}/quarantine/batch={batch}")
        table = current_table(folder)
        rows = judged.where(F.col("stage") == ACCEPTED).join(F.broadcast(landed), "file_name", "left")
        table.upsert(rows.select(*table.schema.names), batch)
    finally:
        judged.unpersist()


def start_current_rows(
    spark: SparkSession,
    landing: dict[str, str],
    landings: Callable[[SparkSession], DataFrame],
    folder: str,
    checkpoint: str,
    rules: dict[str, FeedRule] | None = None,
    max_files_per_trigger: int = 100,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Watch each feed's folder (``{feed: folder}``) and keep the current rows of all files in ``folder``.

    ``landings`` gives the list of landing times, by the files' names without their
    folder.  It is asked anew for every batch, since files are added to it.
    """

    def process(batch: DataFrame, batch_id: int) -> None:
        lines = batch.withColumn("_seq", F.monotonically_increasing_id()).persist()
        try:
            # One header per file of the batch: at most max_files_per_trigger rows.
            headed = number_lines(lines, few_splits=True).join(F.broadcast(first_lines(lines)), "file_name", "left")
            named = headed.withColumn("file_name", F.url_decode(F.element_at(F.split("file_name", "/"), -1)))
            update_current_rows(named, landings(batch.sparkSession), folder, batch_id, rules or DEFAULT_FEED_RULES)
        finally:
            lines.unpersist()

    lines = stream_feed_folders(spark, landing, max_files_per_trigger)
    writer = lines.writeStream.foreachBatch(process).option("checkpointLocation", checkpoint)
    return writer.trigger(**(trigger or {"processingTime": "50 seconds"})).start()


def current_rows(spark: SparkSession, folder: str) -> DataFrame:
    """The current row of every issuer key and when it landed."""
    return current_table(folder).read(spark).select(*ISSUER_COLUMNS, "landed_at")


# The rows of all deliveries, as text fields ``f`` and the typed first three.
DELIVERED_ROWS_SQL = """
WITH lines AS (SELECT * FROM feed_lines UNION ALL SELECT * FROM daily_feed_lines),
hdr AS (SELECT file_name, arg_min(line, line_id) AS header FROM lines WHERE line_no = 1 GROUP BY file_name),
split AS (
  SELECT l.*, string_split(l.line, ',') AS f FROM lines l JOIN hdr h USING (file_name) WHERE l.line <> h.header AND l.line <> ''
),
typed AS (
  SELECT *,
    CASE WHEN regexp_full_match(f[1], '[+-]?[0-9]+') THEN try_cast(f[1] AS INTEGER) END AS IssuerId,
    CASE WHEN regexp_full_match(f[2], '[+-]?[0-9]+') THEN try_cast(f[2] AS INTEGER) END AS IssuerId2,
    CASE WHEN regexp_full_match(f[3], '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') THEN CAST(try_strptime(f[3], '%Y-%m-%d') AS DATE)
         WHEN feed = 'feed1' THEN NULL
         WHEN regexp_full_match(f[3], '[0-9]{1,2}-[0-9]{1,2}-[0-9]{4}') THEN CAST(try_strptime(f[3], '%d-%m-%Y') AS DATE)
         WHEN regexp_full_match(f[3], '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN CAST(try_strptime(f[3], '%d/%m/%Y') AS DATE) END AS BusinessDate
  FROM split
  WHERE CASE WHEN feed = 'feed1' THEN len(f) = 10 ELSE f[1] <> '' AND len(f) >= 10 END
)"""

CURRENT_ISSUER_ROWS_SQL = DELIVERED_ROWS_SQL + """
SELECT IssuerId, IssuerId2, BusinessDate, f[4] AS StateCode, f[5] AS SourceName, f[6] AS NetworkName, f[7] AS NetworkURL,
       f[8] AS custnum, f[9] AS MarketCoverage, f[10] AS DentalOnlyPlan, landed_at
FROM typed LEFT JOIN feed_files USING (file_name)
WHERE IssuerId IS NOT NULL AND IssuerId2 IS NOT NULL AND BusinessDate IS NOT NULL
QUALIFY row_number() OVER (
  PARTITION BY IssuerId, IssuerId2 ORDER BY landed_at DESC NULLS LAST, file_name DESC, line_no DESC, line_id DESC) = 1
"""
