"""Record history: each load is found again in it, whatever appears, ends, changes or comes back."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from feedkit.plans.record_history import RecordHistory
from feedkit.schemas import ISSUER_SCHEMA
from feedkit.session import run_folder

DAYS = [dt.date(2019, 11, 1), dt.date(2019, 11, 2), dt.date(2019, 11, 9), dt.date(2020, 1, 1), dt.date(2020, 1, 5)]


def record(i: int):
    return (i, None if i % 3 else 1, None, "AX", "", None if i % 2 else "name", "url", "1", "Group", "Yes")


def valid_on(rows, day):
    return sorted((tuple(r)[:10] for r in rows if r.valid_from <= day and (r.valid_to is None or r.valid_to > day)), key=str)


def test_every_load_is_found_again(spark):
    rng = random.Random(8)
    history = RecordHistory(f"{run_folder(spark, 'history')}/h")
    assert history.read(spark).count() == 0
    loads = [[record(i) for i in range(30) if rng.random() < 0.6] for _ in DAYS]
    loads[3] = []  # everything ends, and may come back
    for n, (day, records) in enumerate(zip(DAYS, loads, strict=True), start=1):
        history.add_load(spark.createDataFrame(records + records[:5], ISSUER_SCHEMA), day)
        rows = history.read(spark).collect()
        for earlier, expected in zip(DAYS[:n], loads[:n], strict=True):
            assert valid_on(rows, earlier) == sorted(expected, key=str)
    assert all(r.valid_to is None or r.valid_from < r.valid_to for r in rows)


def test_a_load_added_again_replaces_itself_and_older_ones_are_refused(spark):
    history = RecordHistory(f"{run_folder(spark, 'history')}/h")
    one, two = (spark.createDataFrame([record(i)], ISSUER_SCHEMA) for i in (1, 2))
    history.add_load(one, DAYS[0])
    history.add_load(two, DAYS[1])
    history.add_load(one, DAYS[1])
    assert [(r.IssuerId, r.valid_from, r.valid_to) for r in history.read(spark).collect()] == [(1, DAYS[0], None)]
    with pytest.raises(ValueError, match="older"):
        history.add_load(two, DAYS[0])


def test_earlier_loads_are_not_read(spark):
    history = RecordHistory(f"{run_folder(spark, 'history')}/h")
    loads = [spark.createDataFrame([record(i), record(7)], ISSUER_SCHEMA) for i in range(3)]
    history.add_load(loads[0], DAYS[0])
    history.add_load(loads[1], DAYS[1])
    read = history._valid(spark, 20191102).inputFiles()
    assert read and all("load=20191102" in file for file in read)
