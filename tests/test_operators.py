"""Building-block operators, SQL helpers and layout helpers on small inputs."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from feedkit.operators import cleanse, layout
from feedkit.operators.aggregate import approx_distinct, frequent_values, repeated_rows, top_share
from feedkit.operators.joins import exclude, lookup
from feedkit.plans import mixed
from feedkit.schemas import FEED_HEADER, ISSUER_SCHEMA
from feedkit.sources import parse_csv_line, read_ragged_csv, register_views, run_sql

from .samples import FEED1, MIXED


def lines_df(spark, lines, name="f.csv"):
    return spark.createDataFrame([(name, i + 1, line) for i, line in enumerate(lines)], "file_name string, line_no int, line string")


def test_line_building_blocks_chain(spark):
    lines = lines_df(spark, FEED1)
    body = lines.transform(cleanse.drop_header).transform(cleanse.drop_blank).transform(cleanse.with_fields)
    assert body.count() == 7
    assert cleanse.require_arity(body, 10).count() == 5
    assert [r["line_no"] for r in cleanse.arity_rejects(body, 10).collect()] == [8, 9]
    assert cleanse.drop_header(lines, header=FEED_HEADER).count() == 8
    typed, rejects = cleanse.bind_fields(cleanse.require_arity(body, 10))
    assert typed.count() == 5 and rejects.count() == 0
    assert typed.schema == ISSUER_SCHEMA


def test_key_blocks(spark):
    df = cleanse.with_fields(lines_df(spark, ["1,a", ",b", ""]))
    assert cleanse.require_key(df).count() == 1
    assert sorted(r["line_no"] for r in cleanse.key_rejects(df).collect()) == [2, 3]


def test_merge_count_preview_and_schema(spark):
    a = spark.createDataFrame([(1, "x")], "k int, v string")
    b = spark.createDataFrame([("y", 2), ("y", 2)], "v string, k int")
    m = cleanse.merge(a, b)
    assert m.count() == 3 and cleanse.row_count(m).first()["rows"] == 3
    assert [r["k"] for r in cleanse.preview(m, 2, F.desc("k")).collect()] == [2, 2]
    typed = cleanse.apply_schema(spark.createDataFrame([("1", "2")], "a string, b string"), ISSUER_SCHEMA.__class__(ISSUER_SCHEMA.fields[:2]))
    assert typed.first() == (1, 2)
    assert repeated_rows(m).first()["copies"] == 2


def test_lookup_and_null_aware_exclusion(spark):
    fact = spark.createDataFrame([(1, "a"), (2, None), (3, "c")], "id int, k string")
    dim = spark.createDataFrame([("a", "A"), ("a", "A2")], "k2 string, d string")
    assert lookup(fact, dim, "k", "k2").count() == 2
    assert lookup(fact, dim, "k", "k2", "left").count() == 4
    values = spark.createDataFrame([("a",), (None,)], "v string")
    assert exclude(fact, "k", values, "v").count() == 2
    assert exclude(fact, "k", values, "v", null_aware=True).count() == 0
    no_null = spark.createDataFrame([("a",)], "v string")
    assert exclude(fact, "k", no_null, "v", null_aware=True).count() == 1


def test_frequent_values_and_top_share(spark):
    df = spark.createDataFrame([("x",), ("x",), ("y",), ("",), ("",)], "chat_splits string")
    assert sorted(map(tuple, frequent_values(df, "chat_splits").collect())) == [("", 2), ("x", 2)]
    top = top_share(df, "chat_splits", 2).collect()
    assert [(r["rank"], r["chat_splits"], r["rows"]) for r in top] == [(1, "", 2), (2, "x", 2)]
    assert abs(top[0]["share"] - 0.4) < 1e-12


def test_layout_helpers(spark):
    df = spark.range(100)
    assert layout.rebalance(df, 8).rdd.getNumPartitions() == 8
    assert layout.compact(df, 1).rdd.getNumPartitions() == 1
    profile = layout.partition_profile(layout.rebalance(df, 4)).collect()
    assert sum(r["rows"] for r in profile) == 100
    with layout.persisted(df) as cached:
        assert cached.is_cached
    assert not df.is_cached


def test_views_and_sql(spark):
    df = spark.createDataFrame([(1,), (2,)], "n int")
    register_views(numbers=df)
    assert spark.sql("SELECT sum(n) FROM numbers").first()[0] == 3
    assert run_sql(spark, "SELECT max(n) AS m FROM {t}", t=df).first()["m"] == 2


def test_ragged_csv_pads_short_rows(spark, tmp_path):
    p = tmp_path / "mixed.csv"
    p.write_text("\n".join(MIXED) + "\n", encoding="utf-8")
    df = read_ragged_csv(spark, str(p))
    states = df.where(mixed.is_state()).collect()
    assert sorted(r["_c0"] for r in states) == ["AK", "AL"]


def test_skew_safe_join_splits_hot_keys_and_matches_plain_join(spark):
    from feedkit.operators.joins import skew_safe_join

    # Made-up fact rows where one customer holds a third of all rows.
    fact = spark.createDataFrame(
        [(i, "hot" if i % 3 == 0 else f"c{i % 50}") for i in range(3000)] + [(9999, None), (10000, "missing")],
        "id int, custnum string",
    )
    dim = spark.createDataFrame([("hot", 30), ("hot", 31)] + [(f"c{i}", i) for i in range(50)], "cust string, age int")
    for how in ("inner", "left"):
        plain = fact.join(dim, fact["custnum"] == dim["cust"], how).drop("cust")
        salted = skew_safe_join(fact, dim, "custnum", "cust", how, 0.05, 8, 0, 0)
        assert sorted(map(tuple, salted.collect()), key=str) == sorted(map(tuple, plain.collect()), key=str)
    plan = skew_safe_join(fact, dim, "custnum", "cust", "inner", 0.05, 8, 0, 0)
    assert "_salt" in plan._jdf.queryExecution().optimizedPlan().toString()


def test_header_join_without_broadcast_keeps_results(spark):
    from feedkit.operators import joins
    from feedkit.plans import feeds

    from .samples import FEED1, FEED2, feed_lines

    lines = feed_lines(spark, {("feed1", "f1.csv"): FEED1, ("feed2", "f2.csv"): FEED2})
    expected = sorted(map(tuple, feeds.accepted_rows(feeds.classify_feed_lines(lines)).collect()), key=str)
    original = joins.skew_safe_join.__defaults__
    try:
        joins.skew_safe_join.__defaults__ = ("inner", 0.01, 32, 0, 0)
        classified = feeds.classify_feed_lines(lines)
        assert "_salt" in classified._jdf.queryExecution().optimizedPlan().toString()
        got = sorted(map(tuple, feeds.accepted_rows(classified).collect()), key=str)
    finally:
        joins.skew_safe_join.__defaults__ = original
    assert got == expected


def test_skew_safe_join_spreads_identical_copies(spark):
    from feedkit.operators.joins import skew_safe_join

    # Made-up fact where a third of all rows are copies of one row.
    fact = spark.createDataFrame([(1, "hot")] * 600 + [(i, f"c{i % 40}") for i in range(1200)], "id int, custnum string")
    dim = spark.createDataFrame([("hot", 1)] + [(f"c{i}", i) for i in range(40)], "cust string, v int")
    joined = skew_safe_join(fact, dim, "custnum", "cust", "inner", 0.05, 8, 0, 0)
    assert joined.count() == 1800
    salts = (
        fact.where("custnum = 'hot'")
        .withColumn("_salt", F.pmod(F.xxhash64("id", "custnum", F.monotonically_increasing_id()), F.lit(8)))
        .select("_salt").distinct().count()
    )
    assert salts == 8


def test_not_in_is_a_hash_join(spark):
    df, banned = spark.createDataFrame([(1,), (2,), (None,)], "a int"), spark.createDataFrame([(2,)], "b int")
    kept = exclude(df, "a", banned, "b", null_aware=True)
    assert "NestedLoop" not in kept._jdf.queryExecution().toString()
    assert [r.a for r in kept.collect()] == [1]


def test_approximate_count_includes_the_empty_text(spark):
    df = spark.createDataFrame([("",), ("a",), ("b",), ("a",), (None,)], "t string")
    assert df.agg(approx_distinct("t")).first()[0] == 3


def test_quotes_inside_quoted_fields(spark):
    df = spark.createDataFrame([('1,"a\\",c,30,p',), ('2,"say ""hi"", you",c,,',)], "line string")
    parsed = [r[0] for r in df.select(parse_csv_line("line")).collect()]
    assert [r[1] for r in parsed] == ["a\\", 'say "hi", you']
    assert parsed[0][4] == "p"
