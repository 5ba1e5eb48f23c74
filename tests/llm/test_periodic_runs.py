"""Periodic runs against a plain search of every period, and odd texts."""

from __future__ import annotations

import hashlib
import random

import numpy as np

from feedkit.llm import periodic_runs

DOCS = "doc_id long, text string, runs string"


def searched_plainly(words):
    """Every maximal stretch with its smallest period, by trying all periods at all places."""
    n, found = len(words), []
    for period in range(1, n // 4 + 1):
        i = 0
        while i + period < n:
            start = i
            while i + period < n and words[i] == words[i + period]:
                i += 1
            length = i + period - start
            smaller = any(all(words[k] == words[k + p] for k in range(start, start + length - p)) for p in range(1, period))
            if length >= max(6, 4 * period) and not smaller:
                found.append((start, length, period))
            i = max(i, start + 1)
    return sorted(found)


def random_words(rng, size):
    words = []
    while len(words) < size:
        words += [rng.randint(0, 2) for _ in range(rng.randint(1, 12))] * rng.choice([1, 1, 3, 4, 5])
        words = words[: len(words) - rng.randint(0, 2)]
    return words


def test_runs_equal_a_plain_search():
    rng = random.Random(5)
    for size in [*range(12), *(rng.randint(10, 90) for _ in range(600))]:
        words = random_words(rng, size)
        found = periodic_runs.find_runs(np.array(words, dtype=np.int64))
        assert [tuple(run) for run in found.tolist()] == searched_plainly(words), words


def test_documents_are_told_apart(spark, monkeypatch):
    monkeypatch.setattr(periodic_runs, "BATCH_WORDS", 200)
    rng = random.Random(6)
    texts = [" ".join("abc"[w] for w in random_words(rng, rng.randint(0, 60))) for _ in range(300)] + ["a a a"] * 6
    docs = spark.createDataFrame([(i, text, "clash") for i, text in enumerate(texts)], DOCS)
    for row in periodic_runs.collapse_runs(docs).collect():
        words = texts[row.doc_id].split()
        runs = searched_plainly(words)
        assert [tuple(run) for run in row.runs] == runs
        dropped = {i for start, length, period in runs for i in range(start + period, start + length)}
        assert row.collapsed == " ".join(word for i, word in enumerate(words) if i not in dropped)
        assert row.n_words == len(words)


def test_odd_texts(spark):
    texts = {
        1: None,
        2: "",
        3: " \n\t",
        4: "w " * 200_000,
        5: "é\x85 ü\x0bé\x85\tü " * 4,  # only ASCII white space separates words
        6: "Last words, last words, last words, last words,",
        7: " ".join(str(i) for i in range(5_000)) + " " + " ".join(str(i % 3_000) for i in range(12_000)),
    }
    docs = spark.createDataFrame([*((i, t, "") for i, t in texts.items()), (None, "a a a a a a", ""), (1, None, "")], DOCS)
    rows = {r.doc_id: r for r in periodic_runs.collapse_runs(docs).collect()}
    assert docs.count() == periodic_runs.collapse_runs(docs).count() == 9
    assert all(rows[i].collapsed == "" and rows[i].runs == [] for i in (1, 2, 3))
    assert rows[4].collapsed == "w" and [tuple(r) for r in rows[4].runs] == [(0, 200_000, 1)]
    assert rows[5].collapsed == "é\x85 ü" and rows[5].runs[0].period == 2
    assert rows[6].runs == []
    assert [tuple(r) for r in rows[7].runs] == [(5_000, 12_000, 3_000)]
    assert rows[None].collapsed == "a"
    assert periodic_runs.collapse_runs(docs.limit(0)).count() == 0


def test_report_names_the_longest_run(spark):
    text = "x x x x x x . a b a b a b a b . c c c c c c c c"
    docs = spark.createDataFrame([(1, text, ""), (2, "none here", "")], DOCS)
    first, second = periodic_runs.run_report(docs).orderBy("doc_id").collect()
    assert (first.n_runs, first.start, first.length, first.period, first.exponent_milli) == (3, 7, 8, 2, 4000)
    assert first.runs_sha256 == hashlib.sha256(b"0,6,1\n7,8,2\n16,8,1\n").hexdigest()
    assert first.collapsed_sha256 == hashlib.sha256(b"x . a b . c").hexdigest()
    assert (second.n_runs, second.start, second.length, second.period, second.exponent_milli) == (0, None, None, None, None)
    assert second.runs_sha256 == hashlib.sha256(b"").hexdigest()
