"""Benchmark overlaps and license notices: planted passages, changed words, odd rows, native plans."""

from __future__ import annotations

import itertools
import random
import re
from collections import Counter

import pytest

from feedkit.llm import decontamination, licenses

DOCS = "doc_id long, text string, item_id string, words int"
WORDS = [f"w{i}" for i in range(5000)]


def prose(rng, n):
    return [rng.choice(WORDS) for _ in range(n)]


def plainly_overlap(doc, item):
    """The longest rule-abiding stretch by trying every alignment."""
    a, b = (re.findall(r"[^\W_]+", (t or "").lower()) for t in (doc, item))
    n = min(13, len(b))
    least = 8 if n >= 7 else 10
    return n > 0 and any(
        10 * sum(x == y for x, y in zip(a[i : i + n], b[j : j + n], strict=False)) >= least * n
        for i in range(len(a) - n + 1)
        for j in range(len(b) - n + 1)
    )


def test_overlaps_match_a_search_of_all_alignments(spark):
    rng = random.Random(5)
    items = [prose(rng, n) for n in (6, 8, 15, 30, 60)]
    texts = []
    for item in items:
        for changed in (0, 1, 2, 8):
            copy = list(item)
            for i in rng.sample(range(len(copy)), min(changed, len(copy))):
                copy[i] = "other"
            texts.append(" ".join(prose(rng, 20) + copy + prose(rng, 5)))
    texts += [None, "", "...", " ".join(prose(rng, 40_000)), " ".join(items[3]).upper() + "!", " ".join(items[4][20:33])]
    docs = spark.createDataFrame([(i, t, "clash", 1) for i, t in enumerate(texts)], DOCS)
    benchmark = spark.createDataFrame(
        [(i, ", ".join(t)) for i, t in enumerate(items)] * 2 + [(None, None), (9, "")], "item_id long, text string"
    )
    found = {(r.doc_id, r.item_id) for r in decontamination.find_overlaps(docs, benchmark).collect()}
    short = [(d, t) for d, t in enumerate(texts) if len(t or "") < 9999]  # the long one is random words throughout
    expected = {(d, i) for d, t in short for i, item in enumerate(items) if plainly_overlap(t, " ".join(item))}
    assert found == expected and len(expected) > 12
    clean = decontamination.drop_contaminated(docs, benchmark)
    assert clean.columns == docs.columns
    assert {r.doc_id for r in clean.collect()} == set(range(len(texts))) - {d for d, _ in expected}


def test_any_of_the_words_that_may_differ(spark):
    rng = random.Random(8)
    items = {n: prose(rng, n) for n in (*range(1, 14), 20)}
    rows = []
    for n, item in items.items():
        size = min(n, 13)
        for places in itertools.combinations(range(size), size // 5 if n >= 7 else 0):
            copy = ["other" if i in places else word for i, word in enumerate(item[n - size :])]
            rows.append((len(rows), " ".join(copy), str(n), size))
            rows.append((len(rows), " ".join(["before", *copy, "after"]), str(n), size))
    docs = spark.createDataFrame(rows, DOCS)
    benchmark = spark.createDataFrame([(n, " ".join(item)) for n, item in items.items()], "item_id long, text string")
    found = {(r.doc_id, r.item_id): (r.first_word, r.last_word) for r in decontamination.find_overlaps(docs, benchmark).collect()}
    for i, _, item, size in rows:
        first, last = found[i, int(item)]
        assert first <= i % 2 and last >= i % 2 + size - 1


def test_benchmark_in_several_parts(spark, monkeypatch):
    rng = random.Random(6)
    items = [" ".join(prose(rng, 20)) for _ in range(9)]
    docs = spark.createDataFrame([(i, t, "", 1) for i, t in enumerate(items)], DOCS)
    benchmark = docs.selectExpr("doc_id as item_id", "text")
    monkeypatch.setattr(decontamination, "BROADCAST_WORDS", 60)
    found = decontamination.find_overlaps(docs, benchmark).collect()
    assert sorted((r.doc_id, r.item_id, r.first_word, r.last_word) for r in found) == [(i, i, 0, 19) for i in range(9)]
    assert decontamination.find_overlaps(docs, benchmark.limit(0)).count() == 0
    assert decontamination.find_overlaps(docs.limit(0), benchmark).count() == 0


def test_rows_without_an_id_are_judged_one_by_one(spark):
    rng = random.Random(9)
    item, mit = prose(rng, 30), licenses.NOTICES["mit"].split()
    leaked, clean = " ".join(["so", *item]), " ".join(prose(rng, 30))
    halves = [" ".join(mit[: len(mit) // 2 + 2]), " ".join(mit[len(mit) // 2 - 2 :])]
    rows = [(None, leaked), (None, clean), (None, clean), (5, leaked), (5, clean), (None, None), *((i, half) for i in (None, 6) for half in halves)]
    docs = spark.createDataFrame([(i, t, "", 1) for i, t in rows], DOCS)
    benchmark = spark.createDataFrame([(1, " ".join(item))], "item_id long, text string")
    kept = Counter((r.doc_id, r.text) for r in decontamination.drop_contaminated(docs, benchmark).collect())
    assert kept == Counter(row for row in rows if row[1] != leaked)
    assert licenses.find_notices(docs).count() == 0


def test_license_notices(spark):
    rng = random.Random(7)
    mit = licenses.NOTICES["mit"]
    texts = [
        " ".join(prose(rng, 50)) + "\n" + licenses.NOTICES["apache-2.0"],
        "x " + mit.replace("documentation files", "documents").upper() + " y",
        " ".join(mit.split()[:9]),
        None,
        "",
        "Licensed under the Apache License",
        " ".join(prose(rng, 30_000)) + " " + licenses.NOTICES["gpl-3.0"] * 2,
        "This agreement is licensed to nobody under any license at all, version or not.",
    ]
    docs = spark.createDataFrame([(i, t, "", 1) for i, t in enumerate(texts)], DOCS)
    rows = {(r.doc_id, r.license): r for r in licenses.find_notices(docs).collect()}
    assert set(rows) == {(0, "apache-2.0"), (1, "mit"), (6, "gpl-3.0")}
    assert rows[0, "apache-2.0"].containment == 1
    assert licenses.find_notices(docs.limit(0)).count() == 0


def test_notices_of_any_length(spark):
    words = "this text may be copied by anyone who asks the author first".split()
    notices = {str(n): " ".join(words[:n]) for n in range(1, 13)} | {"none": "..."}
    docs = spark.createDataFrame([(n, " ".join(words[:n]), "", 1) for n in range(13)], DOCS)
    found = {(r.doc_id, int(r.license)) for r in licenses.find_notices(docs, notices).collect() if r.containment == 1}
    assert found == {(n, m) for n in range(1, 13) for m in range(1, n + 1)}
    assert licenses.find_notices(docs, {}).count() == 0


def test_notices_equal_a_text_search(spark, data_root):
    tables = f"{data_root}/sf0.01"
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{tables}/documents.parquet").collect()}
    found = {(r.doc_id, r.license) for r in licenses.license_notices(spark, tables).collect()}
    for name in ("apache-2.0", "gpl-3.0", "mit-short", "cc-by-nc-4.0"):
        holding = {i for i, text in texts.items() if text and licenses.NOTICES[name] in text}
        assert holding and holding <= {i for i, license in found if license == name}


@pytest.mark.parametrize("query", [decontamination.benchmark_overlaps, licenses.license_notices])
def test_plans_have_no_python(spark, data_root, query):
    plan = query(spark, f"{data_root}/sf0.001")._jdf.queryExecution().toString()
    assert "Python" not in plan and "Arrow" not in plan and "CartesianProduct" not in plan
