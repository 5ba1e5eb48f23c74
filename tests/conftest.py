"""Shared fixtures: one local Spark session, the test tables, and a DuckDB comparison helper."""

from __future__ import annotations

import datetime as dt
import math
import os
import tempfile
from collections import Counter

import duckdb
import pytest

from feedkit.schemas import ISSUER_SCHEMA
from feedkit.session import builder, run_folder
from feedkit.sources import files

from .samples import FEED1, FEED2, MIXED, write_text

PROJECT_TABLES = ("feed_lines", "issuer_records", "cust_state_lines", "chat_lines", "stopword_lines", "daily_feed_lines", "feed_files", "issuer_loads")


@pytest.fixture(scope="session")
def spark():
    warehouse = tempfile.mkdtemp(prefix="feedkit-test-warehouse-")
    session = builder(
        "feedkit-tests",
        master="local[4]",
        **{
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.warehouse.dir": warehouse,
            "spark.driver.memory": "4g",
        },
    ).getOrCreate()
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf001(data_root) -> str:
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="session")
def odd(data_root) -> str:
    return os.path.join(data_root, "odd")


@pytest.fixture(scope="session")
def landed(spark):
    folder = run_folder(spark, "test_curation").removeprefix("file:")
    write_text(folder + "/feeds", "insuranceinfo1.csv", FEED1)
    write_text(folder + "/feeds", "insuranceinfo2.csv", FEED2)
    write_text(folder, "custs_states.csv", MIXED)
    return folder


@pytest.fixture(scope="session")
def records(spark, landed):
    return files.read_typed_csv(spark, f"{landed}/feeds/insuranceinfo*.csv", ISSUER_SCHEMA)


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else float(f"{v:.9g}")
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def normalized(rows) -> Counter:
    return Counter(tuple(_norm(v) for v in r) for r in rows)


def duckdb_rows(tables_dir: str, sql: str, tables=PROJECT_TABLES):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in tables:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    cur = con.execute(sql)
    return [d[0] for d in cur.description], cur.fetchall()


def assert_matches_sql(df, tables_dir: str, sql: str):
    """The DataFrame equals the SQL result as a bag of rows, with the same column names."""
    cols, expected = duckdb_rows(tables_dir, sql)
    assert df.columns == cols
    got = normalized(df.collect())
    want = normalized(expected)
    missing, extra = want - got, got - want
    assert not missing and not extra, f"missing {list(missing.items())[:3]} extra {list(extra.items())[:3]}"
