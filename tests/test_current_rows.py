"""Current rows per key: any order of files, late and repeated files, merging, and restarts of the stream."""

from __future__ import annotations

import datetime as dt
import os
import random

from pyspark.sql import functions as F

from feedkit.schemas import FEED_HEADER
from feedkit.session import numbered_folders, run_folder
from feedkit.sources.keyed_table import KeyedTable
from feedkit.streaming import current_rows

from .conftest import duckdb_rows, normalized

ROWS = "key int, at int, name string, value string"


def version(row):
    """Rows compare by time, then name, then value; null comes first."""
    return [(value is not None, value or 0) if value is None or isinstance(value, int) else (True, value) for value in row[1:]]


def test_batches_in_any_order_give_the_same_table(spark):
    rng = random.Random(3)
    rows = [(rng.choice([None, 1, 2, 3, 4]), rng.choice([None, *range(9)]), rng.choice("ab"), rng.choice([None, "x", "y"])) for _ in range(200)]
    expected = {key: max((row for row in rows if row[0] == key), key=version) for key in {row[0] for row in rows}}
    for _ in range(3):
        rng.shuffle(rows)
        table = KeyedTable(f"{run_folder(spark, 'keyed')}/t", spark.createDataFrame([], ROWS).schema, ("key",), ("at", "name"))
        assert table.read(spark).count() == 0
        for batch in range(8):
            table.upsert(spark.createDataFrame(rows[25 * batch : 25 * batch + 25], ROWS), batch)
            if batch % 3 == 1:
                table.upsert(spark.createDataFrame(rows[25 * batch : 25 * batch + 25], ROWS), batch)  # a repeated batch
        assert {row.key: tuple(row) for row in table.read(spark).collect()} == expected
        assert numbered_folders(spark, f"{table.folder}/merged", "through")  # changes were merged on the way
        table.merge(spark)
        assert {row.key: tuple(row) for row in table.read(spark).collect()} == expected


def line(key: int, name: str) -> str:
    return f"{key},1,2019-10-01,AX,SRC1,{name},url,1,Group,Yes"


def land(folder: str, name: str, lines: list[str], minutes: int) -> None:
    os.makedirs(folder, exist_ok=True)
    with open(f"{folder}/{name}", "w", encoding="utf-8") as file:
        file.write("\n".join([FEED_HEADER, *lines]) + "\n")
    os.utime(f"{folder}/{name}", (1_570_000_000 + 60 * minutes,) * 2)


def test_late_files_restarts_and_unlisted_files(spark):
    folder = run_folder(spark, "current").removeprefix("file:")
    landing = {"feed1": f"{folder}/in/feed1", "feed2": f"{folder}/in/feed2"}
    times = [("new.csv", dt.datetime(2019, 11, 2)), ("late.csv", dt.datetime(2019, 11, 1)), ("late.csv", None)]
    land(landing["feed1"], "new.csv", [line(1, "newer"), line(2, "first"), line(2, "last"), "short,line"], 0)
    land(landing["feed2"], "unlisted.csv", [line(1, "unlisted"), line(3, "only here")], 1)

    def landings(spark):
        return spark.createDataFrame(times, "file_name string, landed_at timestamp")

    def run():
        q = current_rows.start_current_rows(
            spark, landing, landings, f"{folder}/out", f"{folder}/checkpoint", max_files_per_trigger=1, trigger={"availableNow": True}
        )
        q.awaitTermination()
        return {row.IssuerId: (row.NetworkName, row.landed_at) for row in current_rows.current_rows(spark, f"{folder}/out").collect()}

    new = times[0][1]
    assert run() == {1: ("newer", new), 2: ("last", new), 3: ("only here", None)}
    land(landing["feed1"], "late.csv", [line(1, "older"), line(3, "listed"), line(4, "late")], 2)
    assert run() == {1: ("newer", new), 2: ("last", new), 3: ("listed", times[1][1]), 4: ("late", times[1][1])}
    assert run()[4] == ("late", times[1][1])  # nothing new
    assert [row.line for row in spark.read.parquet(f"{folder}/out/quarantine").collect()] == ["short,line"]


def test_the_table_equals_reference_sql(spark, odd):
    """All files of the tables at once, without a stream."""
    lines = spark.read.parquet(f"{odd}/feed_lines.parquet").unionByName(spark.read.parquet(f"{odd}/daily_feed_lines.parquet"))
    headers = lines.where("line_no = 1").groupBy("file_name").agg(F.min_by("line", "line_id").alias("header"))
    folder = run_folder(spark, "current")
    current_rows.update_current_rows(lines.join(headers, "file_name"), spark.read.parquet(f"{odd}/feed_files.parquet"), folder, 0)
    _, expected = duckdb_rows(odd, current_rows.CURRENT_ISSUER_ROWS_SQL)
    assert normalized(current_rows.current_rows(spark, folder).collect()) == normalized(expected)
