"""Feed ingestion on small hand-written files, plus the audit laws on the full tables."""

from __future__ import annotations

import os

import datetime as dt

import pytest
from pyspark.sql import functions as F

from feedkit.operators.aggregate import duplicate_summary
from feedkit.operators.cleanse import number_lines
from feedkit.plans import feeds
from feedkit.schemas import FEED_HEADER

from .samples import FEED1, FEED2, feed_lines
from feedkit.session import run_folder

@pytest.fixture(scope="module")
def golden(spark):
    return feed_lines(spark, {("feed1", "f1.csv"): FEED1, ("feed2", "f2.csv"): FEED2})


def stage_counts(classified):
    return {(r["feed"], r["stage"]): r["rows"] for r in feeds.stage_count_table(classified).collect()}


def test_golden_stage_counts(golden):
    c = stage_counts(feeds.classify_feed_lines(golden))
    assert c[("feed1", "raw")] == 10 and c[("feed1", "header")] == 2 and c[("feed1", "blank")] == 1
    assert c[("feed1", "accepted")] == 5 and c[("feed1", "rejected")] == 2
    assert c[("feed2", "raw")] == 4 and c[("feed2", "header")] == 1
    assert c[("feed2", "accepted")] == 2 and c[("feed2", "rejected")] == 1
    assert (c[("merged", "merged")], c[("merged", "distinct")], c[("merged", "surplus")]) == (7, 5, 2)


def test_golden_rejects_and_reasons(golden):
    rejects = feeds.rejected_lines(feeds.classify_feed_lines(golden)).collect()
    assert sorted((r["feed"], r["line_no"], r["reason"]) for r in rejects) == [
        ("feed1", 8, "field_count"),
        ("feed1", 9, "field_count"),
        ("feed2", 3, "empty_key"),
    ]


def test_golden_day_first_dates_are_repaired_and_extra_fields_ignored(golden):
    merged = feeds.accepted_rows(feeds.classify_feed_lines(golden))
    rows = merged.where(F.col("IssuerId") == 107).collect()
    assert rows[0]["BusinessDate"] == dt.date(2019, 10, 2) and rows[0]["DentalOnlyPlan"] == "No"
    slices = merged.groupBy("BusinessDate").count().collect()
    by_date = {r["BusinessDate"]: r["count"] for r in slices}
    assert by_date[dt.date(2019, 10, 1)] == 4 and by_date[dt.date(2019, 10, 2)] == 2


def test_empty_fields_stay_empty_strings(golden):
    merged = feeds.accepted_rows(feeds.classify_feed_lines(golden))
    row = merged.where(F.col("IssuerId") == 102).first()
    assert row["DentalOnlyPlan"] == ""
    assert merged.where(F.col("NetworkURL").isNull()).count() == 0


def test_space_only_line_is_a_reject_and_header_copies_are_not(spark):
    # Made-up lines: a line of spaces and a header copy in the middle of the file.
    lines = feed_lines(spark, {("feed1", "a.csv"): [FEED_HEADER, "   ", FEED_HEADER], ("feed2", "b.csv"): [FEED_HEADER, "   "]})
    c = stage_counts(feeds.classify_feed_lines(lines))
    assert c[("feed1", "rejected")] == 1 and c[("feed1", "header")] == 2
    reasons = {r["feed"]: r["reason"] for r in feeds.rejected_lines(feeds.classify_feed_lines(lines)).collect()}
    assert reasons == {"feed1": "field_count", "feed2": "field_count"}


def test_empty_input_counts_zero(spark):
    lines = feed_lines(spark, {})
    c = stage_counts(feeds.classify_feed_lines(lines))
    assert all(v == 0 for v in c.values()) and len(c) == 13
    assert tuple(duplicate_summary(feeds.accepted_rows(feeds.classify_feed_lines(lines))).first()) == (0, 0, 0)


def test_ingest_job_writes_every_output(spark, golden):
    folder = run_folder(spark, "test_ingest")
    result = feeds.ingest_feeds(golden, folder)
    assert result.merged.count() == 7
    assert spark.read.text(f"{folder}/merged").count() == 7
    assert spark.read.text(f"{folder}/slices/BusinessDate=2019-10-01").count() == 4
    assert spark.read.text(f"{folder}/slices/BusinessDate=2019-10-02").count() == 2
    rejects = [r[0] for r in spark.read.text(f"{folder}/rejects").collect()]
    assert any(line.endswith('\t105,5,2019-10-01,AK,SRC1,"Delta, Inc",HTTPS://d.example,4001,Group,No') for line in rejects)
    assert result.stage_counts.count() == 13


def test_laws_on_full_tables(spark, sf001):
    c = stage_counts(feeds.classify_feed_lines(spark.read.parquet(f"{sf001}/feed_lines.parquet")))
    for f in ("feed1", "feed2"):
        assert c[(f, "raw")] == sum(c[(f, s)] for s in ("header", "blank", "accepted", "rejected"))
    assert c[("merged", "merged")] == c[("feed1", "accepted")] + c[("feed2", "accepted")]
    assert c[("merged", "merged")] == c[("merged", "distinct")] + c[("merged", "surplus")]


def test_distinct_rows_are_idempotent(spark, sf001):
    d = feeds.feed_distinct_rows(spark, sf001)
    assert d.distinct().count() == d.count()


def test_partition_profile_is_balanced_and_complete(spark, sf001):
    profile = feeds.feed_partition_profile(spark, sf001).collect()
    merged = feeds.feed_ingest(spark, sf001).count()
    assert len(profile) == 8 and sum(r["rows"] for r in profile) == merged
    inputs = spark.read.parquet(f"{sf001}/feed_lines.parquet").rdd.getNumPartitions()
    assert max(r["rows"] for r in profile) - min(r["rows"] for r in profile) <= 8 * inputs


def test_feed_files_on_disk_match_the_lines_table(spark, tmp_path):
    from .samples import write_text

    write_text(str(tmp_path / "feed1"), "f1.csv", FEED1)
    write_text(str(tmp_path / "feed2"), "f2.csv", FEED2)
    lines = feeds.read_feed_files(spark, {"feed1": str(tmp_path / "feed1"), "feed2": str(tmp_path / "feed2")})
    from_files = feeds.accepted_rows(feeds.classify_feed_lines(lines))
    from_table = feeds.accepted_rows(feeds.classify_feed_lines(feed_lines(spark, {("feed1", "f1.csv"): FEED1, ("feed2", "f2.csv"): FEED2})))
    assert sorted(map(tuple, from_files.collect())) == sorted(map(tuple, from_table.collect()))
    result = feeds.ingest_feeds(lines, run_folder(spark, "test_ingest_files"))
    assert result.merged.count() == 7 and result.rejects.count() == 3


def test_distinct_issuers_per_date_within_tolerance(spark, sf001):
    merged = feeds.feed_ingest(spark, sf001)
    exact = {
        r["BusinessDate"]: (r["n"], r["c"])
        for r in merged.groupBy("BusinessDate").agg(F.count(F.lit(1)).alias("n"), F.count_distinct("IssuerId").alias("c")).collect()
    }
    got = feeds.feed_distinct_issuers_approx(spark, sf001).collect()
    assert len(got) == len(exact)
    for r in got:
        n, c = exact[r["BusinessDate"]]
        assert r["rows"] == n and abs(r["issuers"] - c) <= 0.05 * c


def test_lines_from_files_are_numbered_across_splits(spark, tmp_path):
    from .samples import write_text

    body = [f"{i},1,2019-10-01,AK,S,N,U,C,M,D" for i in range(1, 30001)]
    write_text(str(tmp_path / "feed1"), "big.csv", [FEED_HEADER] + body)
    spark.conf.set("spark.sql.files.maxPartitionBytes", "65536")
    try:
        lines = feeds.read_feed_files(spark, {"feed1": str(tmp_path / "feed1")})
        rows = lines.select("line_no", "line").collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert len(rows) == 30001
    by_no = {r["line_no"]: r["line"] for r in rows}
    assert by_no[1] == FEED_HEADER
    assert all(by_no[i + 1].startswith(f"{i},") for i in (1, 777, 15000, 30000))
    assert sorted(by_no) == list(range(1, 30002))


def test_a_repeated_first_line_does_not_repeat_the_file(spark):
    # Made-up file whose line 1 was delivered twice with different text.
    rows = [(0, "a.csv", "feed1", 1, FEED_HEADER), (1, "a.csv", "feed1", 1, "junk"), (2, "a.csv", "feed1", 2, FEED1[1])]
    lines = spark.createDataFrame(rows, "line_id bigint, file_name string, feed string, line_no int, line string")
    classified = feeds.classify_feed_lines(lines)
    assert classified.count() == 3
    assert sorted(r["stage"] for r in classified.collect()) == ["accepted", "header", "rejected"]


def test_reject_trend_by_arrival_day(spark, golden):
    day = dt.datetime(2019, 11, 3, 23, 59, 59, tzinfo=dt.timezone.utc)
    files = spark.createDataFrame([("f1.csv", day), ("unused.csv", day)], "file_name string, landed_at timestamp")
    got = feeds.reject_trend(golden.where(F.col("file_name").isin("f1.csv", "f2.csv")), files).collect()
    assert sorted(map(tuple, got)) == [
        ("feed1", "field_count", day.date(), 2, 7),
        ("feed2", "empty_key", None, 1, 3),
    ]


def test_reject_trend_adds_up_to_the_rejects(spark, sf001):
    trend = feeds.feed_reject_trend(spark, sf001)
    assert trend.groupBy("feed", "arrival_day").agg((F.sum("rejected") > F.max("judged")).alias("over")).where("over").count() == 0
    assert trend.agg(F.sum("rejected")).first()[0] >= feeds.feed_rejects(spark, sf001).count()


def test_lines_of_few_splits_are_numbered_without_a_job_of_their_own(spark, tmp_path):
    from .samples import write_text

    write_text(str(tmp_path), "f1.csv", FEED1)
    columns = ["value AS line", "_metadata.file_path AS file_name", "_metadata.file_block_start AS block_start", "monotonically_increasing_id() AS _seq"]
    lines = spark.read.text(str(tmp_path)).selectExpr(*columns)
    context = spark.sparkContext
    context.setJobGroup("numbering", "numbering")
    try:
        numbered = number_lines(lines, few_splits=True)
        assert not context.statusTracker().getJobIdsForGroup("numbering")
    finally:
        context.setLocalProperty("spark.jobGroup.id", None)
    assert sorted(map(tuple, numbered.select("line_no", "line").collect())) == list(enumerate(FEED1, start=1))
