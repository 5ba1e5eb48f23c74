"""Segment report: enrich staged issuer rows with states and customers, aggregate and rank.

Staged issuer rows (NULLs not removed) join the state records on the state
code and the complete customer records on the customer id, by exact text.
Each row gains its month and year, a cleaned network name and the URL
protocol class.  The report groups by state, protocol and profession, with
the average readable customer age and the row count, and numbers the groups
within each protocol from the smallest.

Both dimensions go through a row-count check before being broadcast.  A hot
customer referenced by a large share of issuer rows is safe either way: a
broadcast join has no shuffle, and a shuffled join is split by adaptive skew
handling.  Every aggregate combines rows inside each task before shuffling,
and the ranking window runs only over the small aggregated result.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.parsing import parse_decimal
from ..functions.text import clean_text, register_text_cleaner, url_protocol
from ..operators import aggregate as agg
from ..operators.joins import skew_safe_join
from ..schemas import ISSUER_SCHEMA
from ..session import broadcast_if_small, cut_lineage, run_folder
from ..sources.catalog import register_views
from ..sources.files import load_table, read_typed_csv
from ..sources.sinks import swap_jdbc, write_jdbc, write_parquet
from .curation import DEFAULT_AS_OF, stage_issuers
from .mixed import customers, states

SEGMENT_KEYS = ["statedesc", "protocal", "profession"]

# Session setting naming the JDBC URL the ranked report is published to.
REPORT_JDBC_URL_CONF = "feedkit.segment_report.jdbc.url"
REPORT_JDBC_TABLE = "seqnumdf"


def enrich(staged: DataFrame, state_recs: DataFrame, customer_recs: DataFrame) -> DataFrame:
    """Staged rows joined to states (``stcd``) and customers (``custnum``), 18 columns.

    States are few and broadcast after a size check.  Customers grow with the
    data; when they are too many to broadcast, customers referenced by a
    large share of issuer rows are split across tasks (``skew_safe_join``).
    """
    st = broadcast_if_small(state_recs.select(F.col("_c0").alias("_st_code"), F.col("_c1").alias("statedesc")))
    cu = customer_recs.select(F.col("_c0").alias("_cust_id"), F.col("_c3").alias("age"), F.col("_c4").alias("profession"))
    with_state = staged.join(st, staged["stcd"] == st["_st_code"], "inner").drop("_st_code")
    joined = skew_safe_join(with_state, cu, "custnum", "_cust_id", "inner")
    return joined.select(
        "IssuerId",
        "IssuerId2",
        "issueridcomposite",
        F.month("BusinessDate").alias("mth"),
        F.year("BusinessDate").alias("yr"),
        "stcd",
        "srcnm",
        "NetworkName",
        clean_text("NetworkName").alias("cleannetworkname"),
        "NetworkURL",
        url_protocol("NetworkURL").alias("protocal"),
        "custnum",
        "MarketCoverage",
        F.col("sysdt").alias("curdt"),
        F.col("systs").alias("curts"),
        "statedesc",
        "age",
        "profession",
    )


def segment_groups(enriched: DataFrame) -> DataFrame:
    """Average readable age and row count per (statedesc, protocal, profession)."""
    return agg.segment_stats(enriched, SEGMENT_KEYS, parse_decimal("age"))


def rank_segments(groups: DataFrame, descending: bool = False) -> DataFrame:
    """Number groups within each protocol by row count, ties by state then profession.

    Ascending (the default) makes 1 the smallest segment.
    """
    count_order = F.col("countage").desc() if descending else F.col("countage").asc()
    order = [count_order, F.col("statedesc").asc_nulls_first(), F.col("profession").asc_nulls_first()]
    ranked = agg.number_rows(groups, ["protocal"], order)
    return ranked.select("seq_num", "Avgage", "countage", *SEGMENT_KEYS)


def publish_segment_report(ranked: DataFrame, url: str, table: str = REPORT_JDBC_TABLE, properties: dict | None = None) -> None:
    """Replace the report table in a relational database reached over JDBC."""
    write_jdbc(ranked, url, table, properties)


# ----------------------------------------------------------------------------
# Published queries


def _inputs(spark: SparkSession, tables_dir: str, as_of: dt.datetime | None):
    staged = stage_issuers(load_table(spark, tables_dir, "issuer_records"), as_of)
    lines = load_table(spark, tables_dir, "cust_state_lines")
    return staged, states(lines), customers(lines)


def _enriched(spark: SparkSession, tables_dir: str, as_of: dt.datetime | None = DEFAULT_AS_OF) -> DataFrame:
    return enrich(*_inputs(spark, tables_dir, as_of))


def segment_enrich(spark: SparkSession, tables_dir: str, as_of: dt.datetime | None = DEFAULT_AS_OF) -> DataFrame:
    """Enriched issuer rows, published as uncompressed Parquet and read back from it."""
    folder = run_folder(spark, "segment_enrich")
    write_parquet(_enriched(spark, tables_dir, as_of), f"{folder}/enriched", compression="none")
    return spark.read.parquet(f"{folder}/enriched")


def segment_rank(spark: SparkSession, tables_dir: str, as_of: dt.datetime | None = DEFAULT_AS_OF) -> DataFrame:
    """The ranked segment report.

    When the session sets ``feedkit.segment_report.jdbc.url``, the report also
    replaces the ``seqnumdf`` table behind that connection.
    """
    ranked = rank_segments(segment_groups(_enriched(spark, tables_dir, as_of)))
    url = spark.conf.get(REPORT_JDBC_URL_CONF, None)
    if url:
        publish_segment_report(ranked, url)
    return ranked


def report_files(
    spark: SparkSession,
    feeds: list[str],
    mixed_file: str,
    out_dir: str,
    as_of: dt.datetime | None = DEFAULT_AS_OF,
    url: str | None = None,
    table: str = REPORT_JDBC_TABLE,
    properties: dict[str, str] | None = None,
) -> DataFrame:
    """The ranked segment report, from raw files to a database.

    ``feeds`` are headed CSV files of issuer rows, or folders of them, and
    ``mixed_file`` holds the customer and state records.  The enriched rows replace
    ``out_dir/enriched`` as uncompressed Parquet, and the report is made from those.
    With a ``url``, it also replaces the rows of ``table`` behind it, in one
    transaction; ``properties`` hold the user and password.
    """
    lines = spark.read.text(mixed_file, lineSep="\n").select(F.lit(None).cast("bigint").alias("line_id"), F.col("value").alias("line"))
    staged = stage_issuers(read_typed_csv(spark, feeds, ISSUER_SCHEMA), as_of)
    write_parquet(enrich(staged, states(lines), customers(lines)), f"{out_dir}/enriched", compression="none")
    ranked = rank_segments(segment_groups(spark.read.parquet(f"{out_dir}/enriched")))
    if url:
        ranked = cut_lineage(ranked)
        swap_jdbc(ranked, url, table, properties)
    return ranked


_HISTORY_SCHEMA = "seq_num int, Avgage double, countage bigint, statedesc string, protocal string, profession string, load_date date"


def add_load_report(history: str, load_date: dt.date, records: DataFrame, state_recs: DataFrame, customer_recs: DataFrame) -> None:
    """Store the ranked report of one load in the folder ``history``, replacing only that load's earlier report."""
    ranked = rank_segments(segment_groups(enrich(stage_issuers(records), state_recs, customer_recs)))
    ranked.write.mode("overwrite").parquet(f"{history}/load_date={load_date.isoformat()}")


def segment_rank_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ranked segment report of every load, by load date."""
    loads, lines = load_table(spark, tables_dir, "issuer_loads"), load_table(spark, tables_dir, "cust_state_lines")
    history = run_folder(spark, "segment_rank_history")
    for row in loads.select("load_date").distinct().orderBy("load_date").collect():  # one row per load
        add_load_report(history, row.load_date, loads.where(F.col("load_date") == row.load_date), states(lines), customers(lines))
    return spark.read.schema(_HISTORY_SCHEMA).parquet(history).select("load_date", "seq_num", "Avgage", "countage", *SEGMENT_KEYS)


def segment_rank_top3(spark: SparkSession, tables_dir: str, as_of: dt.datetime | None = DEFAULT_AS_OF) -> DataFrame:
    """The three largest segments of each protocol, ranked from the largest."""
    ranked = rank_segments(segment_groups(_enriched(spark, tables_dir, as_of)), descending=True)
    return ranked.where(F.col("seq_num") <= 3)


def unmatched_issuer_rows(spark: SparkSession, tables_dir: str, as_of: dt.datetime | None = DEFAULT_AS_OF) -> DataFrame:
    """Staged rows the enrichment drops, counted by reason (``no_state`` first, then ``no_customer``)."""
    staged, st, cu = _inputs(spark, tables_dir, as_of)
    st_keys = broadcast_if_small(st.select(F.col("_c0").alias("_k")).distinct())
    cu_keys = broadcast_if_small(cu.select(F.col("_c0").alias("_k")).distinct())
    no_state = staged.join(st_keys, staged["stcd"] == st_keys["_k"], "left_anti").select(
        F.lit("no_state").alias("reason"), F.col("stcd").alias("key")
    )
    with_state = staged.join(st_keys, staged["stcd"] == st_keys["_k"], "left_semi")
    no_customer = with_state.join(cu_keys, with_state["custnum"] == cu_keys["_k"], "left_anti").select(
        F.lit("no_customer").alias("reason"), F.col("custnum").alias("key")
    )
    return (
        no_state.unionByName(no_customer)
        .groupBy("reason")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_distinct("key").alias("distinct_keys"),
            F.count_if(F.col("key").isNull()).alias("null_keys"),
        )
    )


def state_protocol_mix(spark: SparkSession, tables_dir: str, as_of: dt.datetime | None = DEFAULT_AS_OF) -> DataFrame:
    """Rows and distinct issuers per state description and URL protocol (no customer join)."""
    staged, st, _ = _inputs(spark, tables_dir, as_of)
    s = broadcast_if_small(st.select(F.col("_c0").alias("_st_code"), F.col("_c1").alias("statedesc")))
    joined = staged.join(s, staged["stcd"] == s["_st_code"], "inner")
    return joined.groupBy("statedesc", url_protocol("NetworkURL").alias("protocal")).agg(
        F.count(F.lit(1)).alias("rows"), F.count_distinct("IssuerId").alias("issuers")
    )


def top_customers_by_rows(spark: SparkSession, tables_dir: str, as_of: dt.datetime | None = DEFAULT_AS_OF) -> DataFrame:
    """The ten customers with the most enriched rows and their share of all enriched rows."""
    return agg.top_share(_enriched(spark, tables_dir, as_of), "custnum", 10).select("rank", "custnum", "rows", "share")


def segment_distinct_customers_approx(spark: SparkSession, tables_dir: str, as_of: dt.datetime | None = DEFAULT_AS_OF) -> DataFrame:
    """Exact rows and estimated distinct customers (HLL sketch: exact for small sets, ~0.8% error beyond) per segment."""
    e = _enriched(spark, tables_dir, as_of)
    return e.groupBy(*SEGMENT_KEYS).agg(
        F.count(F.lit(1)).alias("rows"),
        agg.approx_distinct("custnum").alias("customers"),
    )


def segment_age_median_approx(spark: SparkSession, tables_dir: str, as_of: dt.datetime | None = DEFAULT_AS_OF) -> DataFrame:
    """Readable ages and their approximate median (rank error at most 0.1%) per segment."""
    e = _enriched(spark, tables_dir, as_of).withColumn("_age", parse_decimal("age"))
    return e.groupBy(*SEGMENT_KEYS).agg(
        F.count("_age").alias("ages"),
        F.percentile_approx("_age", 0.5, 1000).cast("double").alias("median_age"),
    )


def stage_schema_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Column positions, names and SQL types after each stage of curation and reporting.

    Built from the stages' plans, so no row data is read.
    """
    from ..sources.catalog import schema_report
    from .curation import curate

    raw = load_table(spark, tables_dir, "issuer_records")
    staged, st, cu = _inputs(spark, tables_dir, DEFAULT_AS_OF)
    enriched = enrich(staged, st.limit(0), cu.limit(0))
    stages = {
        "raw": raw.schema,
        "staged": staged.schema,
        "curated": curate(staged).schema,
        "enriched": enriched.schema,
        "ranked": rank_segments(segment_groups(enriched)).schema,
    }
    return schema_report(spark, stages)


# ----------------------------------------------------------------------------
# Reference SQL (DuckDB, tables as views under their names), default ``as_of``.

def _segment_sql():
    from .curation import STAGED_ISSUERS_SQL, URL_PROTOCOL_CASE
    from .mixed import MIXED_FIELDS_SQL

    return MIXED_FIELDS_SQL + f""",
staged AS ({STAGED_ISSUERS_SQL}),
enriched AS (
  SELECT i.IssuerId, i.IssuerId2, i.issueridcomposite, CAST(month(i.BusinessDate) AS INTEGER) AS mth,
         CAST(year(i.BusinessDate) AS INTEGER) AS yr, i.stcd, i.srcnm, i.NetworkName,
         regexp_replace(i.NetworkName, '[^\\p{{L}}\\p{{Nd}} ]', '', 'g') AS cleannetworkname, i.NetworkURL,
         {URL_PROTOCOL_CASE.replace('NetworkURL', 'i.NetworkURL')} AS protocal,
         i.custnum, i.MarketCoverage, i.sysdt AS curdt, i.systs AS curts, st._c1 AS statedesc, cu._c3 AS age, cu._c4 AS profession
  FROM staged i JOIN states st ON i.stcd = st._c0 JOIN customers cu ON i.custnum = cu._c0
),
groups AS (
  SELECT avg(CASE WHEN regexp_full_match(trim(age), '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)') THEN CAST(trim(age) AS DOUBLE) END) AS Avgage,
         count(*) AS countage, statedesc, protocal, profession
  FROM enriched GROUP BY statedesc, protocal, profession
)
"""


ENRICHED_ISSUERS_SQL = _segment_sql() + "SELECT * FROM enriched"
RANKED_SEGMENTS_SQL = _segment_sql() + """
SELECT CAST(row_number() OVER (PARTITION BY protocal ORDER BY countage, statedesc NULLS FIRST, profession NULLS FIRST) AS INTEGER) AS seq_num,
       Avgage, countage, statedesc, protocal, profession
FROM groups
"""
TOP3_SEGMENTS_SQL = _segment_sql() + """
SELECT * FROM (
  SELECT CAST(row_number() OVER (PARTITION BY protocal ORDER BY countage DESC, statedesc NULLS FIRST, profession NULLS FIRST) AS INTEGER) AS seq_num,
         Avgage, countage, statedesc, protocal, profession
  FROM groups) WHERE seq_num <= 3
"""
UNMATCHED_ISSUER_ROWS_SQL = _segment_sql() + """,
tagged AS (
  SELECT CASE WHEN stcd IS NULL OR stcd NOT IN (SELECT _c0 FROM states WHERE _c0 IS NOT NULL) THEN 'no_state'
              WHEN custnum IS NULL OR custnum NOT IN (SELECT _c0 FROM customers) THEN 'no_customer' END AS reason,
         stcd, custnum
  FROM staged
)
SELECT reason, count(*) AS rows,
       CASE WHEN reason = 'no_state' THEN count(DISTINCT stcd) ELSE count(DISTINCT custnum) END AS distinct_keys,
       CASE WHEN reason = 'no_state' THEN count(*) FILTER (WHERE stcd IS NULL) ELSE count(*) FILTER (WHERE custnum IS NULL) END AS null_keys
FROM tagged WHERE reason IS NOT NULL GROUP BY reason
"""
STATE_PROTOCOL_MIX_SQL = _segment_sql().replace("WITH csv AS", "WITH csv AS", 1) + """
SELECT st._c1 AS statedesc, CASE WHEN substring(i.NetworkURL, 1, 5) = 'https' THEN 'https'
            WHEN substring(i.NetworkURL, 1, 4) = 'http' THEN 'http' ELSE 'noprotocal' END AS protocal,
       count(*) AS rows, count(DISTINCT i.IssuerId) AS issuers
FROM staged i JOIN states st ON i.stcd = st._c0 GROUP BY 1, 2
"""
TOP_CUSTOMERS_SQL = _segment_sql() + """
SELECT CAST(row_number() OVER (ORDER BY rows DESC, custnum) AS INTEGER) AS rank, custnum, rows, rows / (SELECT count(*) FROM enriched) AS share
FROM (SELECT custnum, count(*) AS rows FROM enriched GROUP BY custnum) ORDER BY rows DESC, custnum LIMIT 10
"""


def network_names_by_state(spark: SparkSession, tables_dir: str, as_of: dt.datetime | None = DEFAULT_AS_OF) -> DataFrame:
    """Cleaned network names per state: issuer rows and distinct raw spellings behind each name.

    Written in SQL over the views ``staged_issuers`` and ``state_records``, which
    stay available to the session, with the registered name cleaner.
    """
    staged, state_recs, _ = _inputs(spark, tables_dir, as_of)
    register_views(staged_issuers=staged, state_records=broadcast_if_small(state_recs))
    cleaner = register_text_cleaner(spark, "clean_network_name")
    return spark.sql(f"""
        WITH named AS (
            SELECT _c1 AS statedesc, {cleaner}(NetworkName) AS cleannetworkname, NetworkName
            FROM state_records JOIN staged_issuers ON _c0 = stcd
        )
        SELECT statedesc, cleannetworkname, count(*) AS rows, count(DISTINCT NetworkName) AS raw_names
        FROM named
        GROUP BY statedesc, cleannetworkname
    """)
