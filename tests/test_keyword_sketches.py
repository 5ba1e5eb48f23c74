"""Stored keyword sketches: the promised bounds at every grain, and days added one by one."""

from __future__ import annotations

import datetime as dt
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from feedkit.plans import keyword_sketches
from feedkit.plans.chats import keyword_tokens
from feedkit.session import run_folder


def period_starts(day: dt.date) -> dict[str, dt.date]:
    return {"day": day, "week": day - dt.timedelta(days=day.weekday()), "month": day.replace(day=1)}


def check_bounds(rows, tokens):
    counts = defaultdict(Counter)
    for day, word, n in tokens:
        for grain, start in period_starts(day).items():
            counts[grain, start][word] += n
    assert {(r.grain, r.period_start) for r in rows} == set(counts) and len(rows) == len(counts)
    for row in rows:
        exact = counts[row.grain, row.period_start]
        total = sum(exact.values())
        found = {item.chatkeywords: item.occurance_est for item in row.keywords}
        assert row.tokens == total and len(found) == len(row.keywords)
        assert abs(row.distinct_tokens - len(exact)) <= 0.05 * len(exact)
        assert {word for word, n in exact.items() if n >= 0.001 * total} <= set(found)
        for word, estimate in found.items():
            assert exact[word] >= 0.0009 * total
            assert abs(estimate - exact[word]) <= 0.0001 * total


def test_bounds_hold_when_days_are_added_one_by_one(spark, data_root):
    tables = f"{data_root}/sf0.1"
    lines = spark.read.parquet(f"{tables}/chat_lines.parquet")
    stopwords = spark.read.parquet(f"{tables}/stopword_lines.parquet")
    tokens = keyword_tokens(lines, stopwords, keep=("arrived_at",)).groupBy(F.to_date("arrived_at").alias("day"), "chat_splits").count().collect()
    folder = run_folder(spark, "sketches")
    days = sorted({row.day for row in tokens})
    for batch, day in enumerate([days[-1], *days[:-1]]):
        keyword_sketches.add_chats(lines.where(F.to_date("arrived_at") == F.lit(day)), stopwords, folder, batch)
    keyword_sketches.add_chats(lines.where(F.to_date("arrived_at") == F.lit(days[-1])), stopwords, folder, 0)  # again
    rows = keyword_sketches.keyword_periods(keyword_sketches.stored_sketches(spark, folder)).collect()
    check_bounds(rows, tokens)


def test_many_words_and_the_empty_word(spark):
    day = dt.date(2019, 9, 30)
    tokens = [(day, "", 300), (day, "é", 250), *((day, f"w{i}", 1 + 200 * (i < 5)) for i in range(150_000))]
    repeated = spark.createDataFrame(tokens, "day date, word string, n int").select(
        F.col("day").cast("timestamp").alias("arrived_at"), F.explode(F.array_repeat("word", F.col("n"))).alias("chat_splits")
    )
    sketches = keyword_sketches.daily_sketches(repeated.repartition(4))
    assert sketches.schema.simpleString() == spark.createDataFrame([], keyword_sketches.SKETCHES).schema.simpleString()
    check_bounds(keyword_sketches.keyword_periods(sketches).collect(), tokens)
