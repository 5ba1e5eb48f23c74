"""Issuer curation: shape schema-bound issuer rows, drop incomplete rows, clean names, publish.

Input rows are issuer records as a schema-on-read CSV reader binds them (ten
typed columns, unparsable text left NULL).  Staging renames the state and
source columns, adds the composite key ``IssuerId IssuerId2`` and the load
stamps of one ``as_of`` instant, and drops the dental flag.  Curation drops
rows with any NULL and strips special characters from network names, then
publishes the same result as JSON lines, one '~'-delimited file and a catalog
table.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from ..functions.text import clean_text, composite_key, url_protocol
from ..operators.cleanse import drop_incomplete
from ..schemas import ISSUER_SCHEMA, STAGED_COLUMNS, STAGED_SCHEMA
from ..session import run_folder
from ..sources.catalog import list_catalog
from ..sources.files import load_table, read_typed_csv
from ..sources.sinks import read_delimited, read_json, replace_table, write_delimited, write_json

# Load instant of the published snapshot.  Jobs take ``as_of`` so that every
# output of one run carries the same stamp; pass the run's own instant.
DEFAULT_AS_OF = dt.datetime(2019, 11, 1, 0, 0, 0, tzinfo=dt.timezone.utc)

CURATED_DATABASE = "custdb"
CURATED_TABLE = "dfhivetbl"


def _as_of(as_of: dt.datetime | None) -> dt.datetime:
    if as_of is None:
        return dt.datetime.now(dt.timezone.utc).replace(microsecond=0)
    return as_of if as_of.tzinfo else as_of.replace(tzinfo=dt.timezone.utc)


def stage_issuers(records: DataFrame, as_of: dt.datetime | None = DEFAULT_AS_OF) -> DataFrame:
    """Staged issuer rows: renamed codes, composite key, load date and timestamp.

    ``as_of`` is one instant for the whole run (UTC when naive; ``None`` means
    now); ``sysdt`` is its UTC date.  Rows, NULLs and repeats are all kept.
    """
    stamp = _as_of(as_of)
    return records.select(
        "IssuerId",
        "IssuerId2",
        composite_key("IssuerId", "IssuerId2").alias("issueridcomposite"),
        "BusinessDate",
        F.col("StateCode").alias("stcd"),
        F.col("SourceName").alias("srcnm"),
        "NetworkName",
        "NetworkURL",
        "custnum",
        "MarketCoverage",
        F.lit(stamp.astimezone(dt.timezone.utc).date()).alias("sysdt"),
        F.lit(stamp).cast("timestamp").alias("systs"),
    )


def curate(staged: DataFrame) -> DataFrame:
    """Complete staged rows with special characters removed from ``NetworkName``."""
    complete = drop_incomplete(staged)
    return complete.withColumn("NetworkName", clean_text("NetworkName")).select(*STAGED_COLUMNS)


def publish_curated(
    curated: DataFrame,
    out_dir: str,
    table: str = CURATED_TABLE,
    database: str = CURATED_DATABASE,
) -> dict[str, str]:
    """Publish the curated rows as a catalog table, JSON lines and one '~'-delimited file.

    The table is written first; the JSON and delimited copies are exported
    from it, so the curated rows are computed once however many sinks there
    are.  Returns where each copy went: ``json`` and ``csv`` folders and the
    qualified ``table`` name.
    """
    spark = curated.sparkSession
    name = replace_table(curated, table, database)
    stored = spark.table(name)
    json_path, csv_path = f"{out_dir}/json", f"{out_dir}/csv"
    write_json(stored, json_path)
    write_delimited(stored, csv_path, sep="~", single_file=True, header=True)
    return {"json": json_path, "csv": csv_path, "table": name}


def curation_job(
    records: DataFrame,
    out_dir: str,
    as_of: dt.datetime | None = DEFAULT_AS_OF,
    table: str = CURATED_TABLE,
    database: str = CURATED_DATABASE,
) -> tuple[DataFrame, dict[str, int], dict[str, str]]:
    """Stage, curate and publish; returns the curated rows, the logged counts and the sinks.

    The counts (staged rows, rows without NULL, rows after cleaning) are
    observed while the catalog table is written, so they cost no extra pass;
    they are also stored as JSON under ``out_dir/counts``.
    """
    staged_obs, complete_obs, cleaned_obs = Observation("staged"), Observation("complete"), Observation("cleaned")
    staged = stage_issuers(records, as_of).observe(staged_obs, F.count(F.lit(1)).alias("rows"))
    complete = drop_incomplete(staged).observe(complete_obs, F.count(F.lit(1)).alias("rows"))
    curated = (
        complete.withColumn("NetworkName", clean_text("NetworkName"))
        .select(*STAGED_COLUMNS)
        .observe(cleaned_obs, F.count(F.lit(1)).alias("rows"))
    )
    sinks = publish_curated(curated, out_dir, table, database)
    counts = {
        "staged": staged_obs.get["rows"],
        "not_null": complete_obs.get["rows"],
        "cleaned": cleaned_obs.get["rows"],
    }
    spark = records.sparkSession
    spark.createDataFrame([counts], "staged bigint, not_null bigint, cleaned bigint").write.mode("overwrite").json(f"{out_dir}/counts")
    return spark.table(sinks["table"]), counts, sinks


def read_back_curated(spark: SparkSession, sinks: dict[str, str]) -> DataFrame:
    """Every published copy read back under the curated schema, tagged by ``sink``."""
    parts = [
        read_json(spark, sinks["json"], STAGED_SCHEMA).select(F.lit("json").alias("sink"), *STAGED_COLUMNS),
        read_delimited(spark, sinks["csv"], STAGED_SCHEMA, sep="~").select(F.lit("csv").alias("sink"), *STAGED_COLUMNS),
        spark.table(sinks["table"]).select(F.lit("table").alias("sink"), *STAGED_COLUMNS),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def curate_files(
    spark: SparkSession, paths: list[str], out_dir: str, as_of: dt.datetime | None = DEFAULT_AS_OF
) -> tuple[DataFrame, dict[str, int], dict[str, str]]:
    """The curation job on headed CSV files or folders of them; returns what ``curation_job`` does."""
    return curation_job(read_typed_csv(spark, paths, ISSUER_SCHEMA), out_dir, as_of)


# ----------------------------------------------------------------------------
# Published queries


def _records(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load_table(spark, tables_dir, "issuer_records")


def issuer_staged(spark: SparkSession, tables_dir: str, as_of: dt.datetime | None = DEFAULT_AS_OF) -> DataFrame:
    """Every issuer record, staged with one ``as_of`` stamp."""
    return stage_issuers(_records(spark, tables_dir), as_of)


def issuer_curated(spark: SparkSession, tables_dir: str, as_of: dt.datetime | None = DEFAULT_AS_OF) -> DataFrame:
    """The curated issuer rows, after publishing them to JSON, one '~' file and ``custdb.dfhivetbl``."""
    curated, _, _ = curation_job(_records(spark, tables_dir), run_folder(spark, "issuer_curated"), as_of)
    return curated


def curate_counts(spark: SparkSession, tables_dir: str, as_of: dt.datetime | None = DEFAULT_AS_OF) -> DataFrame:
    """One row: staged rows, rows without NULL, and curated rows, in one pass."""
    staged = stage_issuers(_records(spark, tables_dir), as_of)
    complete = F.lit(True)
    for c in STAGED_COLUMNS:
        complete = complete & F.col(c).isNotNull()
    cleaned_complete = complete & clean_text("NetworkName").isNotNull()
    return staged.agg(
        F.count(F.lit(1)).alias("staged"),
        F.count_if(complete).alias("not_null"),
        F.count_if(cleaned_complete).alias("cleaned"),
    )


def network_name_clean(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct raw network name, its cleaned form and how many rows carry it."""
    names = _records(spark, tables_dir).where(F.col("NetworkName").isNotNull())
    counts = names.groupBy("NetworkName").agg(F.count(F.lit(1)).alias("rows"))
    return counts.select("NetworkName", clean_text("NetworkName").alias("cleannetworkname"), "rows")


def clean_name_collisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaned names that two or more distinct raw names collapse into."""
    per_name = network_name_clean(spark, tables_dir)
    return (
        per_name.groupBy("cleannetworkname")
        .agg(F.count(F.lit(1)).alias("raw_names"), F.sum("rows").cast("bigint").alias("rows"))
        .where(F.col("raw_names") >= 2)
    )


def curated_sink_roundtrip(spark: SparkSession, tables_dir: str, as_of: dt.datetime | None = DEFAULT_AS_OF) -> DataFrame:
    """Publish the curated rows to all three sinks and read each copy back."""
    _, _, sinks = curation_job(_records(spark, tables_dir), run_folder(spark, "curated_sink_roundtrip"), as_of)
    return read_back_curated(spark, sinks)


def issuer_monthly_volume(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows and distinct issuers per business year, month and exact source name."""
    r = _records(spark, tables_dir)
    return r.groupBy(
        F.year("BusinessDate").alias("yr"), F.month("BusinessDate").alias("mth"), F.col("SourceName").alias("srcnm")
    ).agg(F.count(F.lit(1)).alias("rows"), F.count_distinct("IssuerId").alias("issuers"))


def network_url_protocols(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows, NULL URLs and distinct URLs per protocol class."""
    r = _records(spark, tables_dir)
    return r.groupBy(url_protocol("NetworkURL").alias("protocal")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("NetworkURL").isNull()).alias("null_urls"),
        F.count_distinct("NetworkURL").alias("distinct_urls"),
    )


def catalog_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Databases and tables of the session catalog after the curation and chat jobs publish."""
    from .chats import chat_tokens

    issuer_curated(spark, tables_dir)
    chat_tokens(spark, tables_dir)
    return list_catalog(spark)


# ----------------------------------------------------------------------------
# Reference SQL (DuckDB, tables as views under their names) stating what the
# curation queries return with the default ``as_of``; tests compare with it.

STAGED_ISSUERS_SQL = """
SELECT IssuerId, IssuerId2, CAST(IssuerId AS VARCHAR) || ' ' || CAST(IssuerId2 AS VARCHAR) AS issueridcomposite,
       BusinessDate, StateCode AS stcd, SourceName AS srcnm, NetworkName, NetworkURL, custnum, MarketCoverage,
       DATE '2019-11-01' AS sysdt, TIMESTAMP '2019-11-01 00:00:00' AS systs
FROM issuer_records
"""
CURATED_ISSUERS_SQL = f"""
SELECT IssuerId, IssuerId2, issueridcomposite, BusinessDate, stcd, srcnm,
       regexp_replace(NetworkName, '[^\\p{{L}}\\p{{Nd}} ]', '', 'g') AS NetworkName,
       NetworkURL, custnum, MarketCoverage, sysdt, systs
FROM ({STAGED_ISSUERS_SQL}) s
WHERE IssuerId IS NOT NULL AND IssuerId2 IS NOT NULL AND issueridcomposite IS NOT NULL AND BusinessDate IS NOT NULL
  AND stcd IS NOT NULL AND srcnm IS NOT NULL AND NetworkName IS NOT NULL AND NetworkURL IS NOT NULL
  AND custnum IS NOT NULL AND MarketCoverage IS NOT NULL
"""
CURATION_COUNTS_SQL = f"""
SELECT (SELECT count(*) FROM issuer_records) AS staged,
       (SELECT count(*) FROM ({CURATED_ISSUERS_SQL})) AS not_null,
       (SELECT count(*) FROM ({CURATED_ISSUERS_SQL})) AS cleaned
"""
CURATED_SINK_COPIES_SQL = f"""
SELECT s.sink, c.* FROM (VALUES ('json'), ('csv'), ('table')) s(sink), ({CURATED_ISSUERS_SQL}) c
"""
NETWORK_NAME_CLEANING_SQL = """
SELECT NetworkName, regexp_replace(NetworkName, '[^\\p{L}\\p{Nd} ]', '', 'g') AS cleannetworkname, count(*) AS rows
FROM issuer_records WHERE NetworkName IS NOT NULL GROUP BY NetworkName
"""
CLEAN_NAME_COLLISIONS_SQL = f"""
SELECT cleannetworkname, count(*) AS raw_names, CAST(sum(rows) AS BIGINT) AS rows
FROM ({NETWORK_NAME_CLEANING_SQL}) GROUP BY 1 HAVING count(*) >= 2
"""
MONTHLY_ISSUER_VOLUME_SQL = """
SELECT CAST(year(BusinessDate) AS INTEGER) AS yr, CAST(month(BusinessDate) AS INTEGER) AS mth, SourceName AS srcnm,
       count(*) AS rows, count(DISTINCT IssuerId) AS issuers
FROM issuer_records GROUP BY ALL
"""
URL_PROTOCOL_CASE = """CASE WHEN substring(NetworkURL, 1, 5) = 'https' THEN 'https'
            WHEN substring(NetworkURL, 1, 4) = 'http' THEN 'http' ELSE 'noprotocal' END"""
URL_PROTOCOL_COUNTS_SQL = f"""
SELECT {URL_PROTOCOL_CASE} AS protocal, count(*) AS rows, count(*) FILTER (WHERE NetworkURL IS NULL) AS null_urls,
       count(DISTINCT NetworkURL) AS distinct_urls
FROM issuer_records GROUP BY 1
"""
