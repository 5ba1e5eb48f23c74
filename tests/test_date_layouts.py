"""Date layouts voted per file, and the lines dated by them."""

from __future__ import annotations

import datetime as dt

from feedkit.plans.date_layouts import date_feed_lines
from feedkit.session import run_folder

from .samples import feed_lines

# Made-up files: one day-first, one month-first, one that can't be told.
FILES = {
    ("feed1", "days.csv"): ["id,x,date", "1,x,25-10-2019", "2,x,05/10/2019", "3,x,10-25-2019", "4,x,13-10-2019", "", "id,x,date", "5,x"],
    ("feed1", "months.csv"): ["id,x,date", "1,x,10/25/2019", "2,x,05-10-2019", "3,x,2019-2-29", "4,x, 10-25-2019", "5,x,2019-2-28"],
    ("feed2", "open.csv"): ["id,x,date", "1,x,05-10-2019", "2,x,05-10/2019"],
}


def test_each_file_votes(spark):
    folder = run_folder(spark, "test_date_layouts")
    found = {r.file_name: tuple(r)[1:] for r in date_feed_lines(feed_lines(spark, FILES), folder).collect()}
    october = lambda day: dt.date(2019, 10, day)
    assert found == {
        "days.csv": ("day_first", 0, 2, 1, 1, 3, october(5), october(25)),
        "months.csv": ("month_first", 1, 0, 1, 1, 3, dt.date(2019, 2, 28), october(25)),
        "open.csv": ("undecided", 0, 0, 0, 1, 0, None, None),
    }
    dated = {(r.file_name, r.line_no): r.date for r in spark.read.parquet(f"{folder}/dated").collect()}
    assert dated["days.csv", 3] == october(5) and dated["months.csv", 3] == dt.date(2019, 5, 10)
    undated = {(r.file_name, r.line_no): r.reason for r in spark.read.parquet(f"{folder}/undated").collect()}
    assert undated == {
        ("days.csv", 4): "other_layout",
        ("days.csv", 8): "no_date",
        ("months.csv", 4): "not_a_date",
        ("months.csv", 5): "not_a_date",
        ("open.csv", 2): "layout_undecided",
        ("open.csv", 3): "not_a_date",
    }
