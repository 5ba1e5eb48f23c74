"""Whether each feed file writes its dates day-first or month-first, judged by all of its dates.

A date such as 25-10-2019 can only be day-first, 10-25-2019 only month-first, and
05-10-2019 says nothing.  The file's unambiguous dates vote, and the others are read
the way the vote went.  Dates that start with the year need no vote.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.barrier import pinned
from ..functions.parsing import parse_date, split_fields
from ..operators.cleanse import attach_headers, file_headers
from ..operators.joins import skew_safe_join
from ..session import run_folder
from ..sources.files import load_table

DATE_FIELD = 2

DAY_FIRST = "day_first"
MONTH_FIRST = "month_first"
UNDECIDED = "undecided"

# Why a line's date can't be read.
NO_DATE = "no_date"
NOT_A_DATE = "not_a_date"
LAYOUT_UNDECIDED = "layout_undecided"
OTHER_LAYOUT = "other_layout"


def _in_layout(by_year: str = "by_year", by_day: str = "by_day", by_month: str = "by_month"):
    """The value that holds under the file's layout."""
    layout = F.col("layout")
    return F.when(layout == DAY_FIRST, F.col(by_day)).when(layout == MONTH_FIRST, F.col(by_month)).otherwise(F.col(by_year))


def readings(lines: DataFrame) -> DataFrame:
    """The lines that are neither empty nor copies of their file's first line, with each way to read their date.

    ``lines`` has ``file_name``, ``line_no`` and ``line``.  ``date_text`` is the third
    comma-separated field as it stands.  ``by_year`` is the date if its year comes first;
    ``by_day`` and ``by_month`` also read dates whose year comes last.
    """
    headed = attach_headers(lines, file_headers(lines))
    kept = headed.where((F.col("line") != "") & ~F.col("line").eqNullSafe(F.col("header"))).drop("header")
    text = kept.withColumn("date_text", pinned(F.get(split_fields("line", ","), DATE_FIELD)))
    return text.select(
        "*",
        pinned(parse_date("date_text")).alias("by_year"),
        pinned(parse_date("date_text", ("ymd", "dmy", "dmy_slash"))).alias("by_day"),
        pinned(parse_date("date_text", ("ymd", "mdy", "mdy_slash"))).alias("by_month"),
    )


def layouts(read: DataFrame) -> DataFrame:
    """Each file's layout with its evidence, from ``readings``: one row per file.

    ``dated`` counts the dates that can be read once the layout is known;
    ``first_date`` and ``last_date`` are the earliest and latest of them.
    """
    last = F.col("by_year").isNull()
    day, month = F.col("by_day").isNotNull(), F.col("by_month").isNotNull()
    ways = ("by_year", "by_day", "by_month")
    votes = read.groupBy("file_name").agg(
        F.count("by_year").alias("year_first"),
        F.count_if(last & day & ~month).alias("day_only"),
        F.count_if(last & ~day & month).alias("month_only"),
        F.count_if(last & day & month).alias("either"),
        *(F.struct(F.count(way).alias("dated"), F.min(way).alias("first"), F.max(way).alias("last")).alias(way) for way in ways),
    )
    layout = F.when(F.col("day_only") > F.col("month_only"), DAY_FIRST).when(F.col("day_only") < F.col("month_only"), MONTH_FIRST)
    found = votes.withColumn("layout", F.coalesce(layout, F.lit(UNDECIDED))).withColumn("chosen", _in_layout())
    return found.select(
        "file_name", "layout", "year_first", "day_only", "month_only", "either",
        F.col("chosen.dated").alias("dated"), F.col("chosen.first").alias("first_date"), F.col("chosen.last").alias("last_date"),
    )


def date_feed_lines(lines: DataFrame, folder: str) -> DataFrame:
    """Read every line's date in its file's layout; returns the layouts.

    Writes ``<folder>/layouts``, ``<folder>/dated`` (the lines with their ``date``) and
    ``<folder>/undated`` (the other lines with a ``reason``).
    """
    spark = lines.sparkSession
    read = readings(lines)
    layouts(read).write.mode("overwrite").parquet(f"{folder}/layouts")
    found = spark.read.parquet(f"{folder}/layouts")
    known = skew_safe_join(read, found.select(F.col("file_name").alias("_file"), "layout"), "file_name", "_file", "left")
    reason = (
        F.when(F.col("date_text").isNull(), NO_DATE)
        .when(F.coalesce("by_day", "by_month").isNull(), NOT_A_DATE)
        .when(F.col("layout") == UNDECIDED, LAYOUT_UNDECIDED)
        .otherwise(OTHER_LAYOUT)
    )
    judged = known.withColumn("date", _in_layout()).withColumn("reason", F.when(F.col("date").isNull(), reason))
    judged.select(*lines.columns, "date", "reason").write.mode("overwrite").parquet(f"{folder}/judged")
    stored = spark.read.parquet(f"{folder}/judged")
    stored.where("date is not null").drop("reason").write.mode("overwrite").parquet(f"{folder}/dated")
    stored.where("date is null").drop("date").write.mode("overwrite").parquet(f"{folder}/undated")
    return found


def feed_date_layouts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The date layout of every feed file, first and daily deliveries alike."""
    lines = load_table(spark, tables_dir, "feed_lines").unionByName(load_table(spark, tables_dir, "daily_feed_lines"))
    return date_feed_lines(lines, run_folder(spark, "feed_date_layouts"))


DATE_LAYOUTS_SQL = r"""
WITH lines AS (SELECT file_name, line_no, line_id, line FROM feed_lines UNION ALL SELECT file_name, line_no, line_id, line FROM daily_feed_lines),
headers AS (SELECT file_name, arg_min(line, line_id) AS header FROM lines WHERE line_no = 1 GROUP BY file_name),
texts AS (
  SELECT file_name, string_split(line, ',')[3] AS t FROM lines LEFT JOIN headers USING (file_name)
  WHERE line <> '' AND line IS DISTINCT FROM header
),
dates AS (
  SELECT file_name,
    CASE WHEN regexp_full_match(t, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') THEN try_strptime(t, '%Y-%m-%d')::DATE END AS y,
    CASE WHEN regexp_full_match(t, '[0-9]{1,2}-[0-9]{1,2}-[0-9]{4}|[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
      THEN try_strptime(replace(t, '/', '-'), '%d-%m-%Y')::DATE END AS d,
    CASE WHEN regexp_full_match(t, '[0-9]{1,2}-[0-9]{1,2}-[0-9]{4}|[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
      THEN try_strptime(replace(t, '/', '-'), '%m-%d-%Y')::DATE END AS m
  FROM texts
),
votes AS (
  SELECT file_name, count(y) AS year_first, count(*) FILTER (d IS NOT NULL AND m IS NULL) AS day_only,
    count(*) FILTER (d IS NULL AND m IS NOT NULL) AS month_only, count(*) FILTER (d IS NOT NULL AND m IS NOT NULL) AS either
  FROM dates GROUP BY file_name
),
chosen AS (
  SELECT *, CASE WHEN day_only > month_only THEN 'day_first' WHEN day_only < month_only THEN 'month_first' ELSE 'undecided' END AS layout FROM votes
)
SELECT file_name, layout, year_first, day_only, month_only, either, count(date) AS dated, min(date) AS first_date, max(date) AS last_date
FROM (
  SELECT chosen.*, coalesce(y, CASE layout WHEN 'day_first' THEN d WHEN 'month_first' THEN m END) AS date FROM dates JOIN chosen USING (file_name)
) GROUP BY ALL
"""
