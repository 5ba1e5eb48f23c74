"""Issuer feed ingestion: clean two raw feeds line by line, type, quarantine and merge.

The raw input is one row per physical line of the feed files
(``line_id, file_name, feed, line_no, line``).  Each file's first line is its
header; any copy of it inside the file is dropped, as are empty lines.  Feed 1
lines must have exactly ten comma fields; feed 2 lines need a non-empty key
and at least ten fields, and may carry day-first dates.  Both need strict
32-bit ids and a real calendar date.  Everything else is quarantined with a
reason.  The merged result is a bag: repeats are kept, and the distinct rows
and surplus copies are counted beside it.

Every function named after a published query takes ``(spark, tables_dir)``
where ``tables_dir`` holds the input tables as ``<name>.parquet``.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.text import render_line
from ..operators import aggregate as agg
from ..operators.cleanse import (
    ACCEPTED,
    BLANK,
    DEFAULT_FEED_RULES,
    HEADER,
    REJECTED,
    FeedRule,
    accepted_rows,
    attach_headers,
    classify_lines,
    file_headers,
    first_lines,
    number_lines,
    rejected_lines,
)
from ..schemas import ISSUER_COLUMNS
from ..session import run_folder
from ..sources.files import load_table
from ..sources.sinks import write_json, write_lines

# The two business dates the daily slices report on.
REPORT_DATES = ("2019-10-01", "2019-10-02")


def classify_feed_lines(lines: DataFrame, rules: dict[str, FeedRule] | None = None) -> DataFrame:
    """Every feed line with its stage, reject reason and typed values.

    ``lines`` either carries ``line_no`` (line 1 is each file's header) or
    already carries each file's ``header`` (as ``read_feed_files`` gives).
    """
    if "header" in lines.columns:
        return classify_lines(lines, rules)
    return classify_lines(attach_headers(lines, file_headers(lines)), rules)


def read_feed_files(spark: SparkSession, folders: dict[str, str]) -> DataFrame:
    """Lines of feed files on disk, ``{feed: folder or glob}``, numbered, with each file's header.

    Columns: ``file_name``, ``feed``, ``line``, ``line_no`` (1-based within
    its file) and ``header`` (the file's first line).  Ready for
    ``classify_feed_lines`` or ``ingest_feeds``; rejects carry line numbers.
    """
    parts = []
    for feed, path in folders.items():
        parts.append(
            spark.read.text(path).select(
                F.col("_metadata.file_path").alias("file_name"),
                F.col("_metadata.file_block_start").alias("block_start"),
                F.col("value").alias("line"),
                F.lit(feed).alias("feed"),
                F.monotonically_increasing_id().alias("_seq"),
            )
        )
    lines = parts[0]
    for p in parts[1:]:
        lines = lines.unionByName(p)
    numbered = number_lines(lines)
    return attach_headers(numbered, first_lines(lines)).drop("block_start", "_seq")


def write_date_slices(merged: DataFrame, out_dir: str, dates: tuple[str, ...] = REPORT_DATES) -> None:
    """Write the rows of each date in ``dates`` as comma-separated text, one folder per date.

    One pass writes all dates, partitioned by business date:
    ``out_dir/BusinessDate=<date>/``.
    """
    wanted = merged.where(F.col("BusinessDate").isin(*[F.lit(d).cast("date") for d in dates]))
    rendered = wanted.select(render_line(ISSUER_COLUMNS).alias("value"), F.col("BusinessDate").cast("string").alias("BusinessDate"))
    rendered.write.mode("overwrite").partitionBy("BusinessDate").text(out_dir)


def _feed_lines(spark: SparkSession, tables_dir: str, feed: str | None = None) -> DataFrame:
    lines = load_table(spark, tables_dir, "feed_lines")
    return lines.where(F.col("feed") == feed) if feed else lines


def _classified(spark: SparkSession, tables_dir: str, feed: str | None = None) -> DataFrame:
    return classify_feed_lines(_feed_lines(spark, tables_dir, feed))


def _merged(spark: SparkSession, tables_dir: str, with_feed: bool = False) -> DataFrame:
    c = _classified(spark, tables_dir).where(F.col("stage") == ACCEPTED)
    return c.select(*ISSUER_COLUMNS, *(["feed"] if with_feed else []))


# ----------------------------------------------------------------------------
# The ingestion job


@dataclass
class IngestResult:
    """Outputs of one ingestion run; DataFrames read the run's stored tables."""

    folder: str
    classified: DataFrame
    merged: DataFrame
    rejects: DataFrame
    stage_counts: DataFrame


def stage_count_table(classified: DataFrame, feeds: tuple[str, ...] = tuple(DEFAULT_FEED_RULES)) -> DataFrame:
    """Rows at each named stage per feed, plus merged, distinct and surplus rows.

    One pass over the classified lines counts every feed stage; a second,
    partially aggregated pass counts distinct merged rows.  Stages without
    rows still appear with 0.
    """
    stages = {}
    for feed in feeds:
        is_feed = F.col("feed") == feed
        stages[f"{feed}|raw"] = is_feed
        for stage in (HEADER, BLANK, ACCEPTED, REJECTED):
            stages[f"{feed}|{stage}"] = is_feed & (F.col("stage") == stage)
    per_feed = classified.agg(*agg.stage_counts(stages))
    stacked = per_feed.select(
        F.stack(
            F.lit(len(stages)),
            *[x for key in stages for x in (F.lit(key.split("|")[0]), F.lit(key.split("|")[1]), F.col(f"`{key}`"))],
        )
    ).toDF("feed", "stage", "rows")
    dup = agg.duplicate_summary(accepted_rows(classified)).select(
        F.stack(
            F.lit(3),
            F.lit("merged"), F.lit("merged"), F.col("merged"),
            F.lit("merged"), F.lit("distinct"), F.col("distinct_rows"),
            F.lit("merged"), F.lit("surplus"), F.col("surplus"),
        )
    ).toDF("feed", "stage", "rows")
    return stacked.unionByName(dup).withColumn("rows", F.col("rows").cast("bigint"))


def ingest_feeds(
    lines: DataFrame,
    out_dir: str,
    rules: dict[str, FeedRule] | None = None,
    slice_dates: tuple[str, ...] = REPORT_DATES,
) -> IngestResult:
    """Run the full ingestion of raw feed lines into ``out_dir``.

    The raw lines are read and judged once; the judged lines are stored as a
    Parquet table under ``out_dir/classified``, which also cuts the lineage.
    From that table the job writes: the merged rows as comma-separated text
    (``merged``), the rejects as tab-separated text with file, line number,
    reason and raw line (``rejects``), one text output per business date in
    ``slice_dates`` (``slices/BusinessDate=<date>``) and the per-stage audit
    counts as JSON (``stage_counts``).
    """
    spark = lines.sparkSession
    classified = classify_feed_lines(lines, rules)
    keep = [c for c in ("file_name", "line_no", "feed", "line") if c in classified.columns]
    keep += ["stage", "reject_reason", "n_fields", *ISSUER_COLUMNS]
    classified.select(*keep).write.mode("overwrite").parquet(f"{out_dir}/classified")
    stored = spark.read.parquet(f"{out_dir}/classified")

    merged = accepted_rows(stored)
    rejects = rejected_lines(stored, tuple(c for c in ("file_name", "line_no", "feed", "line") if c in stored.columns))
    counts = stage_count_table(stored, tuple((rules or DEFAULT_FEED_RULES).keys()))

    write_lines(merged, f"{out_dir}/merged", ISSUER_COLUMNS)
    write_lines(rejects, f"{out_dir}/rejects", [c for c in ("file_name", "line_no", "reason", "line") if c in rejects.columns], sep="\t")
    write_date_slices(merged, f"{out_dir}/slices", slice_dates)
    write_json(counts, f"{out_dir}/stage_counts")
    return IngestResult(out_dir, stored, merged, rejects, spark.read.schema("feed string, stage string, rows bigint").json(f"{out_dir}/stage_counts"))


# ----------------------------------------------------------------------------
# Published queries


def feed_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merged accepted issuer rows of both feeds, after a full ingestion run.

    The run stores the judged lines, the rejects, the audit counts, the merged
    text and the two daily slices in a fresh folder under the checkpoint root.
    """
    result = ingest_feeds(_feed_lines(spark, tables_dir), run_folder(spark, "feed_ingest"))
    return result.merged


def feed_accept_arity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accepted typed rows of feed 1: exactly ten fields, strict ids and ISO dates."""
    return accepted_rows(_classified(spark, tables_dir, "feed1"))


def feed_accept_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accepted typed rows of feed 2: non-empty key, ten or more fields, dates repaired."""
    return accepted_rows(_classified(spark, tables_dir, "feed2"))


def feed_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quarantined feed lines with file, line number, feed, raw line and reason.

    The rejects are stored once as Parquet, which also cuts the lineage, and
    written from there as text (file, line number, reason, raw line).
    """
    folder = run_folder(spark, "feed_rejects")
    rejected_lines(_classified(spark, tables_dir)).write.parquet(f"{folder}/rejects_table")
    stored = spark.read.parquet(f"{folder}/rejects_table")
    write_lines(stored, f"{folder}/rejects", ["file_name", "line_no", "reason", "line"], sep="\t")
    return stored


def feed_stage_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row counts per feed and cleansing stage, and merged/distinct/surplus rows."""
    return stage_count_table(_classified(spark, tables_dir))


def feed_distinct_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merged accepted rows with exact repeats removed (equal in all ten columns)."""
    return _merged(spark, tables_dir).distinct()


def feed_surplus_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row: merged rows, distinct rows and surplus copies."""
    return agg.duplicate_summary(_merged(spark, tables_dir))


def feed_date_slices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merged rows (repeats kept) dated 2019-10-01 or 2019-10-02.

    The rows of both dates are stored once as Parquet; from there one pass
    writes each date's rows to its own text output.
    """
    folder = run_folder(spark, "feed_date_slices")
    dates = [F.lit(d).cast("date") for d in REPORT_DATES]
    _merged(spark, tables_dir).where(F.col("BusinessDate").isin(*dates)).write.parquet(f"{folder}/slices_table")
    stored = spark.read.parquet(f"{folder}/slices_table")
    write_date_slices(stored, f"{folder}/slices")
    return stored


def feed_field_count_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines per feed and comma field count, headers and empty lines excluded."""
    c = _classified(spark, tables_dir).where(~F.col("stage").isin(HEADER, BLANK))
    return c.groupBy("feed", F.col("n_fields").alias("fields")).agg(F.count(F.lit(1)).alias("lines"))


def feed_cross_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows delivered by both feeds, with how many copies each feed carries."""
    m = _merged(spark, tables_dir, with_feed=True)
    return (
        m.groupBy(*ISSUER_COLUMNS)
        .agg(
            F.count_if(F.col("feed") == "feed1").alias("feed1_copies"),
            F.count_if(F.col("feed") == "feed2").alias("feed2_copies"),
        )
        .where((F.col("feed1_copies") > 0) & (F.col("feed2_copies") > 0))
    )


def issuer_key_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Composite issuer keys carrying two or more distinct merged records."""
    d = _merged(spark, tables_dir).distinct()
    return (
        d.groupBy("IssuerId", "IssuerId2")
        .agg(F.count(F.lit(1)).alias("distinct_rows"), F.count_distinct("BusinessDate").alias("business_dates"))
        .where(F.col("distinct_rows") >= 2)
    )


def feed_daily_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accepted rows and distinct rows per feed and business date."""
    m = _merged(spark, tables_dir, with_feed=True)
    per_row = m.groupBy("feed", *ISSUER_COLUMNS).agg(F.count(F.lit(1)).alias("_n"))
    return per_row.groupBy("feed", "BusinessDate").agg(
        F.sum("_n").cast("bigint").alias("rows"), F.count(F.lit(1)).alias("distinct_rows")
    )


def feed_reject_reasons(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rejected lines and distinct files per feed and reason."""
    r = rejected_lines(_classified(spark, tables_dir))
    return r.groupBy("feed", "reason").agg(
        F.count(F.lit(1)).alias("lines"), F.count_distinct("file_name").alias("files")
    )


def reject_trend(lines: DataFrame, files: DataFrame) -> DataFrame:
    """Rejected and judged lines per feed, reason and day of arrival.

    ``files`` says when each file landed (``file_name, landed_at``); the day is
    NULL for a file that it does not list.  ``judged`` counts all judged lines of
    the feed and day, so it repeats for each reason.
    """
    judged = classify_feed_lines(lines).where(~F.col("stage").isin("header", "blank"))
    # Counted per file first, so that only counts are joined and shuffled.
    counts = judged.groupBy("file_name", "feed", F.col("reject_reason").alias("reason")).count()
    days = files.select("file_name", F.to_date("landed_at").alias("arrival_day"))
    daily = counts.join(days, "file_name", "left").groupBy("feed", "reason", "arrival_day").agg(F.sum("count").alias("rejected"))
    total = F.sum("rejected").over(Window.partitionBy("feed", "arrival_day"))
    return daily.withColumn("judged", total).where(F.col("reason").isNotNull())


def feed_reject_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The reject trend over the first and the daily feed files."""
    lines = load_table(spark, tables_dir, "feed_lines").unionByName(load_table(spark, tables_dir, "daily_feed_lines"))
    return reject_trend(lines, load_table(spark, tables_dir, "feed_files"))


def issuer_top_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten issuers with the most merged rows and their share of all rows."""
    return agg.top_share(_merged(spark, tables_dir), "IssuerId", 10)


def feed_distinct_issuers_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct issuers (HLL sketch: exact for small sets, ~0.8% error beyond) and exact rows per business date."""
    m = _merged(spark, tables_dir)
    return m.groupBy("BusinessDate").agg(
        agg.approx_distinct("IssuerId").alias("issuers"),
        F.count(F.lit(1)).alias("rows"),
    )


def feed_repeated_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merged rows present two or more times, with their number of copies."""
    return agg.repeated_rows(_merged(spark, tables_dir))


def feed_text_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merged rows as comma-separated text lines, read back from the ingestion's text output.

    The same run writes the rejects with their reason and each daily slice
    as text.
    """
    result = ingest_feeds(_feed_lines(spark, tables_dir), run_folder(spark, "feed_text_export"))
    return spark.read.text(f"{result.folder}/merged", lineSep="\n").withColumnRenamed("value", "line")


# ----------------------------------------------------------------------------
# Reference SQL (DuckDB, tables as views under their names) stating what the
# feed queries return; tests compare the Spark results with it.

JUDGED_FEED_LINES_SQL = """
WITH hdr AS (SELECT file_name, arg_min(line, line_id) AS header FROM feed_lines WHERE line_no = 1 GROUP BY file_name),
split AS (
  SELECT l.line_id, l.file_name, l.line_no, l.feed, l.line,
         coalesce(l.line = h.header, false) AS is_header, string_split(l.line, ',') AS f
  FROM feed_lines l LEFT JOIN hdr h USING (file_name)
),
typed AS (
  SELECT *, len(f) AS n,
    CASE WHEN regexp_full_match(f[1], '[+-]?[0-9]+') THEN try_cast(f[1] AS INTEGER) END AS id1,
    CASE WHEN regexp_full_match(f[2], '[+-]?[0-9]+') THEN try_cast(f[2] AS INTEGER) END AS id2,
    CASE WHEN regexp_full_match(f[3], '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') THEN CAST(try_strptime(f[3], '%Y-%m-%d') AS DATE) END AS d_ymd,
    CASE WHEN regexp_full_match(f[3], '[0-9]{1,2}-[0-9]{1,2}-[0-9]{4}') THEN CAST(try_strptime(f[3], '%d-%m-%Y') AS DATE) END AS d_dmy,
    CASE WHEN regexp_full_match(f[3], '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN CAST(try_strptime(f[3], '%d/%m/%Y') AS DATE) END AS d_dmy2
  FROM split
),
dated AS (
  SELECT *, CASE WHEN feed = 'feed1' THEN d_ymd ELSE coalesce(d_ymd, d_dmy, d_dmy2) END AS bdate FROM typed
),
judged AS (
  SELECT *,
    CASE WHEN feed = 'feed1' THEN
           CASE WHEN n <> 10 THEN 'field_count' WHEN id1 IS NULL OR id2 IS NULL OR bdate IS NULL THEN 'bad_value' END
         ELSE
           CASE WHEN f[1] = '' THEN 'empty_key' WHEN n < 10 THEN 'field_count'
                WHEN id1 IS NULL OR id2 IS NULL OR bdate IS NULL THEN 'bad_value' END
    END AS reason0
  FROM dated
),
staged AS (
  SELECT *,
    CASE WHEN is_header THEN 'header' WHEN line = '' THEN 'blank'
         WHEN reason0 IS NULL THEN 'accepted' ELSE 'rejected' END AS stage
  FROM judged
),
merged AS (
  SELECT feed, id1 AS IssuerId, id2 AS IssuerId2, bdate AS BusinessDate, f[4] AS StateCode, f[5] AS SourceName,
         f[6] AS NetworkName, f[7] AS NetworkURL, f[8] AS custnum, f[9] AS MarketCoverage, f[10] AS DentalOnlyPlan
  FROM staged WHERE stage = 'accepted'
)
"""

_TEN = "IssuerId, IssuerId2, BusinessDate, StateCode, SourceName, NetworkName, NetworkURL, custnum, MarketCoverage, DentalOnlyPlan"

MERGED_FEED_ROWS_SQL = JUDGED_FEED_LINES_SQL + f"SELECT {_TEN} FROM merged"
FEED1_ACCEPTED_ROWS_SQL = JUDGED_FEED_LINES_SQL + f"SELECT {_TEN} FROM merged WHERE feed = 'feed1'"
FEED2_ACCEPTED_ROWS_SQL = JUDGED_FEED_LINES_SQL + f"SELECT {_TEN} FROM merged WHERE feed = 'feed2'"
FEED_REJECTS_SQL = JUDGED_FEED_LINES_SQL + "SELECT file_name, line_no, feed, line, reason0 AS reason FROM staged WHERE stage = 'rejected'"
FEED_STAGE_COUNTS_SQL = JUDGED_FEED_LINES_SQL + """,
feeds AS (SELECT * FROM (VALUES ('feed1'), ('feed2')) t(feed)),
stages AS (SELECT * FROM (VALUES ('raw'), ('header'), ('blank'), ('accepted'), ('rejected')) t(stage)),
counted AS (
  SELECT fd.feed, st.stage,
    (SELECT count(*) FROM staged s WHERE s.feed = fd.feed AND (st.stage = 'raw' OR s.stage = st.stage)) AS rows
  FROM feeds fd CROSS JOIN stages st
),
dup AS (SELECT count(*) AS m, count(DISTINCT (IssuerId, IssuerId2, BusinessDate, StateCode, SourceName, NetworkName, NetworkURL, custnum, MarketCoverage, DentalOnlyPlan)) AS d FROM merged)
SELECT feed, stage, CAST(rows AS BIGINT) AS rows FROM counted
UNION ALL SELECT 'merged', 'merged', m FROM dup
UNION ALL SELECT 'merged', 'distinct', d FROM dup
UNION ALL SELECT 'merged', 'surplus', m - d FROM dup
"""
DISTINCT_MERGED_ROWS_SQL = JUDGED_FEED_LINES_SQL + f"SELECT DISTINCT {_TEN} FROM merged"
MERGED_SURPLUS_SQL = JUDGED_FEED_LINES_SQL + f"""
SELECT CAST(count(*) AS BIGINT) AS merged, CAST((SELECT count(*) FROM (SELECT DISTINCT {_TEN} FROM merged)) AS BIGINT) AS distinct_rows,
       CAST(count(*) - (SELECT count(*) FROM (SELECT DISTINCT {_TEN} FROM merged)) AS BIGINT) AS surplus
FROM merged
"""
REPORT_DATE_SLICES_SQL = JUDGED_FEED_LINES_SQL + f"SELECT {_TEN} FROM merged WHERE BusinessDate IN (DATE '2019-10-01', DATE '2019-10-02')"
FIELD_COUNT_PROFILE_SQL = JUDGED_FEED_LINES_SQL + "SELECT feed, CAST(n AS INTEGER) AS fields, count(*) AS lines FROM staged WHERE stage NOT IN ('header', 'blank') GROUP BY ALL"
CROSS_FEED_DUPLICATES_SQL = JUDGED_FEED_LINES_SQL + f"""
SELECT {_TEN}, count(*) FILTER (WHERE feed = 'feed1') AS feed1_copies, count(*) FILTER (WHERE feed = 'feed2') AS feed2_copies
FROM merged GROUP BY ALL HAVING feed1_copies > 0 AND feed2_copies > 0
"""
ISSUER_KEY_CONFLICTS_SQL = JUDGED_FEED_LINES_SQL + f"""
SELECT IssuerId, IssuerId2, count(*) AS distinct_rows, count(DISTINCT BusinessDate) AS business_dates
FROM (SELECT DISTINCT {_TEN} FROM merged) GROUP BY ALL HAVING count(*) >= 2
"""
DAILY_FEED_COUNTS_SQL = JUDGED_FEED_LINES_SQL + f"""
SELECT feed, BusinessDate, CAST(sum(c) AS BIGINT) AS rows, count(*) AS distinct_rows
FROM (SELECT feed, {_TEN}, count(*) AS c FROM merged GROUP BY ALL) GROUP BY feed, BusinessDate
"""
REJECT_REASON_COUNTS_SQL = JUDGED_FEED_LINES_SQL + """
SELECT feed, reason0 AS reason, count(*) AS lines, count(DISTINCT file_name) AS files
FROM staged WHERE stage = 'rejected' GROUP BY ALL
"""
TOP_ISSUER_SHARE_SQL = JUDGED_FEED_LINES_SQL + """
SELECT CAST(row_number() OVER (ORDER BY rows DESC, IssuerId) AS INTEGER) AS rank, IssuerId, rows, rows / (SELECT count(*) FROM merged) AS share
FROM (SELECT IssuerId, count(*) AS rows FROM merged GROUP BY IssuerId) ORDER BY rows DESC, IssuerId LIMIT 10
"""
REPEATED_MERGED_ROWS_SQL = JUDGED_FEED_LINES_SQL + f"SELECT {_TEN}, count(*) AS copies FROM merged GROUP BY ALL HAVING count(*) >= 2"
MERGED_TEXT_LINES_SQL = JUDGED_FEED_LINES_SQL + """
SELECT concat_ws(',', CAST(IssuerId AS VARCHAR), CAST(IssuerId2 AS VARCHAR), strftime(BusinessDate, '%Y-%m-%d'),
       StateCode, SourceName, NetworkName, NetworkURL, custnum, MarketCoverage, DentalOnlyPlan) AS line
FROM merged
"""


def feed_partition_profile(spark: SparkSession, tables_dir: str, partitions: int = 8) -> DataFrame:
    """Merged rows per partition after spreading them evenly over ``partitions`` partitions.

    Shows whether the merged feed spreads evenly before it is written out:
    round-robin spreading puts the same number of rows, give or take one per
    input partition, in each partition, whatever the keys.
    """
    from ..operators.layout import partition_profile, rebalance

    return partition_profile(rebalance(_merged(spark, tables_dir), partitions))
