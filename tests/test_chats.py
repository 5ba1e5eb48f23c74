"""Chat parsing, tokens and keywords on small hand-written batches, plus sketch accuracy."""

from __future__ import annotations

import datetime as dt
from collections import Counter

import pytest
from pyspark.sql import functions as F

from feedkit.operators.sketches import heavy_hitters
from feedkit.plans import chats

from .samples import BATCH1, BATCH2, STOPWORDS


def chat_lines(spark, lines, file_name="chat1.txt", start=0):
    ts = dt.datetime(2019, 10, 1, 6, 0, 0)
    rows = [(start + i, file_name, ts, line) for i, line in enumerate(lines)]
    return spark.createDataFrame(rows, "line_id bigint, file_name string, arrived_at timestamp, line string")


@pytest.fixture(scope="module")
def stopwords(spark):
    return spark.createDataFrame([(w,) for w in STOPWORDS], "stopword string")


def test_golden_batches(spark, stopwords):
    r1 = chats.chat_keyword_batch(chat_lines(spark, BATCH1), stopwords)
    assert r1.tokens.count() == 7
    assert "The" in [r["chat_splits"] for r in r1.tokens.collect()]
    assert sorted(map(tuple, r1.keywords.collect())) == [("bill", 2), ("refund", 2)]
    r2 = chats.chat_keyword_batch(chat_lines(spark, BATCH2), stopwords)
    assert r2.tokens.count() == 5
    assert [tuple(r) for r in r2.keywords.collect()] == [("", 2)]


def test_parse_rules_and_reasons(spark):
    # Made-up malformed chat lines.
    lines = ["5~hello~", "x~hello~c", "", "6~a~b~c", " 7~a~c", "8~~c", "~~~", "2147483648~a~c"]
    parsed = chats.parse_chat_lines(chat_lines(spark, lines))
    got = {r["line"]: (r["Id"], r["Chat"], r["Type"], r["reject_reason"]) for r in parsed.collect()}
    assert got["5~hello~"][3] == "field_count"
    assert got["x~hello~c"][3] == "bad_id"
    assert got[""][3] == "field_count"
    assert got["6~a~b~c"] == (6, "a", "b", None)
    assert got[" 7~a~c"][3] == "bad_id"
    assert got["8~~c"] == (8, "", "c", None)
    assert got["~~~"][3] == "field_count"
    assert got["2147483648~a~c"][3] == "bad_id"


def test_stopwords_match_exactly(spark):
    # An empty stop-word line removes empty tokens; 'and ' matches only with its space.
    sw = spark.createDataFrame([("",), ("and ",), ("The",)], "stopword string")
    tokens = chats.keyword_tokens(chat_lines(spark, ["1~a  and The the~c"]), sw)
    assert sorted(r["chat_splits"] for r in tokens.collect()) == ["a", "and", "the"]


def test_lookup_repeats_tokens_for_repeated_stopwords(spark):
    sw = spark.createDataFrame([("is",), ("is",)], "stopword string")
    tokens = chats.all_tokens(chats.parsed_chats(chat_lines(spark, ["1~it is~c"])))
    joined = tokens.join(sw, tokens["chat_splits"] == sw["stopword"], "left").collect()
    assert sorted((r["chat_splits"], r["stopword"]) for r in joined) == [("is", "is"), ("is", "is"), ("it", None)]


def test_heavy_hitters_against_brute_force(spark):
    # Invented token stream with a few frequent values and a long tail.
    values = ["hot"] * 5000 + ["warm"] * 300 + ["edge"] * 95 + [f"t{i}" for i in range(20000)] + [""] * 120
    df = spark.createDataFrame([(v,) for v in values], "chat_splits string").repartition(7)
    n = len(values)
    truth = Counter(values)
    got = {r["chatkeywords"]: r["occurance_est"] for r in heavy_hitters(df, "chat_splits", 0.001, 0.0001).collect()}
    for value, count in truth.items():
        if count >= 0.001 * n:
            assert value in got
        if count < 0.0009 * n:
            assert value not in got
    for value, est in got.items():
        assert abs(est - truth[value]) <= 0.0001 * n


def test_heavy_hitters_on_table_against_exact_counts(spark, sf001):
    tokens = chats.keyword_tokens(
        spark.read.parquet(f"{sf001}/chat_lines.parquet"),
        spark.read.parquet(f"{sf001}/stopword_lines.parquet").select("stopword"),
    )
    exact = {r["chat_splits"]: r["count"] for r in tokens.groupBy("chat_splits").count().collect()}
    n = sum(exact.values())
    got = {r["chatkeywords"]: r["occurance_est"] for r in chats.chat_keywords_heavy_hitters(spark, sf001).collect()}
    assert {t for t, c in exact.items() if c >= 0.001 * n} <= set(got)
    assert all(exact[t] >= 0.0009 * n and abs(est - exact[t]) <= 0.0001 * n for t, est in got.items())


def test_distinct_tokens_within_tolerance(spark, sf001):
    tokens = chats.keyword_tokens(
        spark.read.parquet(f"{sf001}/chat_lines.parquet"),
        spark.read.parquet(f"{sf001}/stopword_lines.parquet").select("stopword"),
        keep=("arrived_at",),
    )
    day = F.to_date(F.from_utc_timestamp("arrived_at", "UTC"))
    exact = {
        r["d"]: (r["n"], r["c"])
        for r in tokens.groupBy(day.alias("d")).agg(F.count(F.lit(1)).alias("n"), F.count_distinct("chat_splits").alias("c")).collect()
    }
    for r in chats.chat_distinct_tokens_approx(spark, sf001).collect():
        n, c = exact[r["arrival_day"]]
        assert r["tokens"] == n and abs(r["distinct_tokens"] - c) <= 0.05 * c


def test_keywords_over_distinct_records_never_exceed_batch(spark, sf001):
    batch = {r[0]: r[1] for r in chats.chat_keywords_batch(spark, sf001).collect()}
    for word, count in chats.chat_keywords_distinct_lines(spark, sf001).collect():
        assert count <= batch[word]


def test_audit_laws(spark, sf001):
    audit = chats.chat_batch_audit(spark, sf001).collect()
    assert all(r["lines"] == r["parsed"] + r["rejected"] for r in audit)
    assert sum(r["tokens"] for r in audit) == chats.chat_tokens(spark, sf001).count()
