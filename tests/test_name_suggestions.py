"""Suggested names against a comparison of all pairs."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from feedkit.functions.text import clean_text
from feedkit.plans.name_suggestions import LONG_NAME, network_name_suggestions, suggest_names


def edits(a: str, b: str) -> int:
    if abs(len(a) - len(b)) > 2 or len(set(a) ^ set(b)) > 4:  # an edit changes at most two letters of the sets
        return 3
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, start=1):
        before, row[0] = row[0], i
        for j, y in enumerate(b, start=1):
            before, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, before + (x != y))
    return row[-1]


def suggested_plainly(names: dict[str, int]):
    found = set()
    for name, rows in names.items():
        near = [(d, -n, other) for other, n in names.items() if n > rows and (d := edits(name, other)) <= 2]
        if near:
            distance, least, other = min(near)
            found.add((name, rows, other, distance, -least))
    return found


def test_suggestions_equal_all_pairs(spark):
    rng = random.Random(4)
    names = {"a": 1, "b": 2, "ab": 2, "": 9, "cde": 1, "é": 3, "a ": 5, "😀x": 7, "😀": 1}
    for size in (3, 6, 12, LONG_NAME - 2, LONG_NAME - 1, LONG_NAME, LONG_NAME + 1, LONG_NAME + 2, 90, 700):
        for _ in range(3):
            base = "".join(rng.choices("abcdé ", k=size))
            for _ in range(8):
                text = list(base)
                for _ in range(rng.randrange(4)):
                    at = rng.randrange(len(text))
                    text[at : at + rng.randrange(2)] = rng.choice(["", "x", "é"])
                names["".join(text)] = rng.randrange(1, 6)
    table = spark.createDataFrame(list(names.items()), "name string, rows long")
    assert {tuple(r) for r in suggest_names(table).collect()} == suggested_plainly(names)
    assert suggest_names(table.limit(0)).count() == 0


def test_network_names(spark, data_root):
    tables = f"{data_root}/sf0.001"
    cleaned = spark.read.parquet(f"{tables}/issuer_records.parquet").groupBy(clean_text("NetworkName").alias("name")).agg(F.count("*").alias("rows"))
    names = {r.name: r.rows for r in cleaned.collect() if r.name}
    found = network_name_suggestions(spark, tables).collect()
    assert {tuple(r) for r in found} == suggested_plainly(names)


def test_lookups_are_joined_by_shuffle(spark, data_root):
    found = network_name_suggestions(spark, f"{data_root}/sf0.001")
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin [key" in plan and "BroadcastHashJoin [key" not in plan
