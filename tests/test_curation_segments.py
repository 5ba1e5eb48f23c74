"""Curation, the mixed customer/state file and the segment report on small hand-written inputs."""

from __future__ import annotations

import datetime as dt

import pytest

from feedkit.plans import chats, curation, mixed, segments
from feedkit.schemas import ISSUER_SCHEMA, RANKED_SCHEMA, STAGED_COLUMNS
from feedkit.session import run_folder
from feedkit.sources import read_typed_csv

from .samples import MIXED, write_text


@pytest.fixture(scope="module")
def mixed_lines(spark):
    return spark.createDataFrame(list(enumerate(MIXED)), "line_id bigint, line string")


def test_schema_on_read_keeps_header_copies_as_rows(records):
    # 11 data lines plus the mid-file header copy; each file's first line is skipped.
    assert records.count() == 11


def test_golden_curation(spark, records):
    staged = curation.stage_issuers(records)
    curated = curation.curate(staged)
    names = sorted(r["NetworkName"] for r in curated.collect())
    assert names == ["Alpha Net 1", "Alpha Net 1", "BetaPlus", "Delta Inc", "Eta"]
    row = staged.first()
    assert row["sysdt"] == dt.date(2019, 11, 1)
    assert row["systs"].replace(tzinfo=None) == dt.datetime(2019, 11, 1) or row["systs"].tzinfo is None


def test_curation_job_counts_and_sinks(spark, records):
    folder = run_folder(spark, "test_curation_job")
    curated, counts, sinks_ = curation.curation_job(records, folder, table="curated_golden", database="testdb")
    assert counts == {"staged": 11, "not_null": 5, "cleaned": 5}
    back = curation.read_back_curated(spark, sinks_)
    for sink in ("json", "csv", "table"):
        got = sorted(tuple(r)[1:] for r in back.where(back.sink == sink).collect())
        assert got == sorted(tuple(r) for r in curated.select(*STAGED_COLUMNS).collect())


def test_sinks_round_trip_awkward_text(spark):
    # Made-up values with the separator, quotes, padding, Unicode and empty text.
    rows = [
        (1, 2, "1 2", dt.date(2019, 10, 1), "AK", " s ", 'a~b "q" ,c', "  ", "", "Grüße", dt.date(2019, 11, 1), dt.datetime(2019, 11, 1)),
        (3, 4, "3 4", dt.date(2019, 10, 2), "", "x", "tab\there", "\\back", "~", "", dt.date(2019, 11, 1), dt.datetime(2019, 11, 1)),
    ]
    df = spark.createDataFrame(rows, curation.STAGED_SCHEMA)
    folder = run_folder(spark, "test_sinks")
    for _ in range(2):  # a second publication replaces the first
        published = curation.publish_curated(df, folder, table="awkward", database="testdb")
    back = curation.read_back_curated(spark, published)
    want = sorted(tuple(r) for r in df.collect())
    for sink in ("json", "csv", "table"):
        assert sorted(tuple(r)[1:] for r in back.where(back.sink == sink).collect()) == want


def test_golden_demultiplexers(spark, mixed_lines):
    custs = sorted(r["_c0"] for r in mixed.customers(mixed_lines).collect())
    states = sorted(r["_c0"] for r in mixed.states(mixed_lines).collect())
    assert custs == ["4001", "4002", "4003"] and states == ["AK", "AL"]
    by_arity = mixed_lines.select("line_id", mixed.kind_by_arity(mixed.arity_fields()).alias("k")).collect()
    kinds = [r["k"] for r in sorted(by_arity)]
    assert kinds == ["state", "customer", "customer", "customer", "none", "customer", "state"]


def test_golden_segment_report(spark, records, mixed_lines):
    enriched = segments.enrich(curation.stage_issuers(records), mixed.states(mixed_lines), mixed.customers(mixed_lines))
    assert enriched.count() == 8
    ranked = segments.rank_segments(segments.segment_groups(enriched))
    got = sorted(tuple(r) for r in ranked.collect())
    assert got == sorted(
        [
            (1, 50.0, 2, "Alabama", "http", "Nurse"),
            (1, 50.0, 1, "Alabama", "https", "Nurse"),
            (2, 30.0, 3, "Alaska", "https", "Pilot"),
            (1, 35.0, 2, "Alaska", "noprotocal", "Pilot"),
        ]
    )


def test_unreadable_ages_are_skipped_but_counted(spark):
    rows = [("S", "http", "P", "1"), ("S", "http", "P", "n/a")]
    df = spark.createDataFrame(rows, "statedesc string, protocal string, profession string, age string")
    r = segments.segment_groups(df).first()
    assert (r["Avgage"], r["countage"]) == (1.0, 2)


def test_seq_num_runs_one_to_group_count(spark, sf001):
    ranked = segments.segment_rank(spark, sf001)
    per = ranked.groupBy("protocal").agg({"seq_num": "max", "*": "count"}).collect()
    for r in per:
        assert r["max(seq_num)"] == r["count(1)"]


def test_approximate_segment_figures_within_tolerance(spark, sf001):
    from pyspark.sql import functions as F

    enriched = segments._enriched(spark, sf001)
    exact = {
        (r["statedesc"], r["protocal"], r["profession"]): r
        for r in enriched.groupBy(*segments.SEGMENT_KEYS)
        .agg(F.count_distinct("custnum").alias("c"), F.count(F.lit(1)).alias("n"))
        .collect()
    }
    for r in segments.segment_distinct_customers_approx(spark, sf001).collect():
        e = exact[(r["statedesc"], r["protocal"], r["profession"])]
        assert r["rows"] == e["n"] and abs(r["customers"] - e["c"]) <= 0.05 * e["c"]


def test_approximate_median_is_a_near_middle_age(spark, sf001):
    from pyspark.sql import functions as F

    from feedkit.functions import parse_decimal

    enriched = segments._enriched(spark, sf001).withColumn("a", parse_decimal("age"))
    ages = {
        (r["statedesc"], r["protocal"], r["profession"]): sorted(r["ages"])
        for r in enriched.groupBy(*segments.SEGMENT_KEYS).agg(F.collect_list("a").alias("ages")).collect()
    }
    for r in segments.segment_age_median_approx(spark, sf001).collect():
        a = ages[(r["statedesc"], r["protocal"], r["profession"])]
        assert r["ages"] == len(a)
        if not a:
            assert r["median_age"] is None
            continue
        mid = -(-len(a) // 2)
        window = [a[k - 1] for k in range(1, len(a) + 1) if abs(k - mid) <= 0.01 * len(a)]
        assert r["median_age"] in window


def test_stage_schema_report_matches_declared_schemas(spark, sf001):
    from feedkit.schemas import ENRICHED_SCHEMA, ISSUER_SCHEMA, STAGED_SCHEMA

    report = segments.stage_schema_report(spark, sf001).collect()
    by_stage = {}
    for r in sorted(report, key=lambda r: (r["stage"], r["position"])):
        by_stage.setdefault(r["stage"], []).append((r["column_name"], r["data_type"]))
    declared = {
        "raw": ISSUER_SCHEMA,
        "staged": STAGED_SCHEMA,
        "curated": STAGED_SCHEMA,
        "enriched": ENRICHED_SCHEMA,
        "ranked": RANKED_SCHEMA,
    }
    for stage, schema in declared.items():
        assert by_stage[stage] == [(f.name, f.dataType.simpleString()) for f in schema.fields]


def test_catalog_lists_published_tables(spark, sf001):
    rows = curation.catalog_tables(spark, sf001).collect()
    tables = {(r["database"], r["table_name"]) for r in rows}
    assert {("custdb", "dfhivetbl"), ("custdb", "joindfhive")} <= tables


def test_published_results_stay_readable_after_later_runs(spark, sf001):
    jobs = (curation.issuer_curated, curation.curated_sink_roundtrip, chats.chat_tokens)
    first = [job(spark, sf001) for job in jobs]
    again = [job(spark, sf001) for job in jobs]
    assert curation.catalog_tables(spark, sf001).count() > 0
    assert [df.count() for df in first] == [df.count() for df in again]


def test_network_names_by_state(spark, tmp_path):
    issuers = [("AK", "Alpha, Inc"), ("AK", "Alpha Inc"), ("AK", "Alpha, Inc"), ("AK", None), ("ZZ", "Alpha"), (None, "Beta"), ("TX", "!!")]
    rows = [(1, 2, None, code, "s", name, "u", "7", "m", "n") for code, name in issuers]
    spark.createDataFrame(rows, ISSUER_SCHEMA).write.parquet(f"{tmp_path}/issuer_records.parquet")
    lines = [(1, "AK,Alaska"), (2, "TX,Texas"), (3, "7,a,b,30,Nurse")]
    spark.createDataFrame(lines, "line_id bigint, line string").write.parquet(f"{tmp_path}/cust_state_lines.parquet")
    got = sorted(map(tuple, segments.network_names_by_state(spark, str(tmp_path)).collect()), key=str)
    assert got == [("Alaska", "Alpha Inc", 3, 2), ("Alaska", None, 1, 0), ("Texas", "", 1, 1)]


def test_curation_from_csv_files(spark, tmp_path):
    rows = [
        "header,is,skipped",
        '1,2,2019-9-5,AK,S1,"Alpha, ""Inc""",u,7,Group,',
        "+3,4,2019-10-01,AK,S1, Beta,u,7,Group,No,surplus",
        " 5,4,2019-10-01,AK,S1,Beta,u,7,Group,No",
        "6,4,05-09-2019,AK,S1,Beta,u,7,Group,No",
        "7,4,2019-02-30,AK,S1,Beta,u,7,Group,No",
        "8,4,2019-10-01,AK,,Beta,u,7,Group,No",
        "9,4,2019-10-01,AK",
        "2147483648,4,2019-10-01,AK,S1,Beta,u,7,Group,No",
    ]
    (tmp_path / "feed.csv").write_text("\n".join(rows) + "\n", encoding="utf-8")
    curated, counts, _ = curation.curate_files(spark, [str(tmp_path)], run_folder(spark, "test_csv_curation"))
    got = sorted((r.issueridcomposite, str(r.BusinessDate), r.NetworkName) for r in curated.collect())
    assert got == [("1 2", "2019-09-05", "Alpha Inc"), ("3 4", "2019-10-01", " Beta")]
    assert counts == {"staged": 8, "not_null": 2, "cleaned": 2}


def test_report_history_keeps_other_loads(spark, records, mixed_lines):
    history = f"{run_folder(spark, 'test_history')}/reports"
    args = (mixed.states(mixed_lines), mixed.customers(mixed_lines))
    first, second = dt.date(2019, 11, 1), dt.date(2019, 11, 8)
    segments.add_load_report(history, first, records, *args)
    segments.add_load_report(history, second, records, *args)
    before = spark.read.parquet(history).groupBy("load_date").count().collect()
    assert {r.load_date for r in before} == {first, second} and len({r["count"] for r in before}) == 1
    segments.add_load_report(history, second, records.limit(0), *args)
    assert {r.load_date for r in spark.read.parquet(history).select("load_date").distinct().collect()} == {first}


def test_typed_csv_takes_only_real_values(spark):
    folder = run_folder(spark, "typed_csv").removeprefix("file:")
    dates = {"2019-9-5": True, "2019-09-05": True, "2019-009-5": False, "19-9-5": False, "2019-02-30": False, " 2019-9-5": False, "": False}
    ids = {"7": 7, "+7": 7, "-7": -7, " 7": None, "7.0": None, "2147483648": None, "": None}
    rows = [f'{i},1,{d},AX,SRC1,"A, ""B""",url,1,Group,Yes,surplus' for i, d in zip(ids, dates, strict=True)]
    write_text(folder, "in.csv", ["header", *rows, "8"])
    found = read_typed_csv(spark, f"{folder}/in.csv", ISSUER_SCHEMA).collect()
    assert [r.IssuerId for r in found] == [*ids.values(), 8]
    assert [r.BusinessDate for r in found] == [*(dt.date(2019, 9, 5) if real else None for real in dates.values()), None]
    assert {r.NetworkName for r in found[:-1]} == {'A, "B"'} and found[-1].NetworkURL is None


def test_rank_history_without_loads(spark, data_root):
    folder = run_folder(spark, "no_loads")
    for name in ("issuer_loads", "cust_state_lines"):
        spark.read.parquet(f"{data_root}/odd/{name}.parquet").limit(0).write.parquet(f"{folder}/{name}.parquet")
    assert segments.segment_rank_history(spark, folder).count() == 0
