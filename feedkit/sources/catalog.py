"""Catalog listings and schema reports.

These read metadata only (table names, column types), never row data, so they
are cheap at any scale.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

CATALOG_SCHEMA = T.StructType(
    [
        T.StructField("database", T.StringType()),
        T.StructField("table_name", T.StringType()),
        T.StructField("table_type", T.StringType()),
        T.StructField("is_temporary", T.BooleanType()),
    ]
)

SCHEMA_REPORT_SCHEMA = T.StructType(
    [
        T.StructField("stage", T.StringType()),
        T.StructField("position", T.IntegerType()),
        T.StructField("column_name", T.StringType()),
        T.StructField("data_type", T.StringType()),
    ]
)


def list_catalog(spark: SparkSession) -> DataFrame:
    """Every database with its tables and views; a database without tables has one row with no table."""
    rows = []
    for db in spark.catalog.listDatabases():
        tables = [t for t in spark.catalog.listTables(db.name) if not t.isTemporary]
        if not tables:
            rows.append((db.name, None, None, False))
        rows.extend((db.name, t.name, t.tableType, False) for t in tables)
    rows.extend(
        (None, t.name, t.tableType, True) for t in spark.catalog.listTables() if t.isTemporary
    )
    return spark.createDataFrame(rows, CATALOG_SCHEMA)


def schema_report(spark: SparkSession, stages: dict[str, T.StructType]) -> DataFrame:
    """Column names, 1-based positions and lower-case SQL type names per stage."""
    rows = [
        (stage, i, f.name, f.dataType.simpleString())
        for stage, schema in stages.items()
        for i, f in enumerate(schema.fields, start=1)
    ]
    return spark.createDataFrame(rows, SCHEMA_REPORT_SCHEMA)


def register_views(**dfs: DataFrame) -> list[str]:
    """Name DataFrames as temporary views for SQL; returns the names."""
    for name, df in dfs.items():
        df.createOrReplaceTempView(name)
    return list(dfs)


def run_sql(spark: SparkSession, query: str, **dfs: DataFrame) -> DataFrame:
    """Run SQL whose ``{name}`` placeholders refer to the given DataFrames."""
    return spark.sql(query, **dfs)
