"""New rows per file when files arrive in batches, against the record of what came before."""

from __future__ import annotations

import datetime as dt
import re

from pyspark.sql import functions as F

from feedkit.plans.new_rows import earlier_rows, record_batch, row_digests
from feedkit.session import run_folder

from .samples import FEED1, feed_lines


def test_batches_are_judged_by_their_months(spark):
    folder = run_folder(spark, "test_new_rows")
    header, first, again, second = FEED1[:4]
    other_month = second.replace("2019-10-02", "2019-12-02")  # made-up rows for the test
    batches = [
        {"b.csv": [header, first, again, "short"], "a.csv": [header, first, second]},
        {"c.csv": [header, second, other_month], "d.csv": [header]},
        {"e.csv": [header, other_month, first, first.replace("Alpha", "alpha")]},
    ]
    expected = [
        {"a.csv": (2, 2, 2), "b.csv": (2, 1, 0)},
        {"c.csv": (2, 2, 1), "d.csv": (0, 0, 0)},
        {"e.csv": (3, 3, 1)},
    ]
    for n, files in enumerate(batches):
        lines = feed_lines(spark, {("feed1", name): text for name, text in files.items()})
        digests = row_digests(lines).withColumn("landed_at", F.lit(dt.datetime(2019, 11, 1 + n)))
        for _ in range(2):  # as after a failure
            found = record_batch(digests, folder, n).collect()
            assert {r.file_name: (r.accepted, r.distinct_rows, r.new_rows) for r in found} == expected[n]
    read = earlier_rows(spark, folder, 3, ["2019-12"])
    assert read.count() == 1
    # Other months are left out by their folders, before anything is read.
    assert re.search(r"PartitionFilters: \[[^\]]*month#\d+", read._jdf.queryExecution().toString())
