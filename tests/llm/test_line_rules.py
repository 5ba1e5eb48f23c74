"""Base counts against plain counting, the line model's decoding, and odd rows."""

from __future__ import annotations

import itertools
import re

import numpy as np
import pytest

from feedkit.llm import line_rules

PROSE = "Rivers carry sand to the sea, and the sea returns it.\nNobody keeps a count of the grains."
TEXTS = [
    None,
    "",
    " \n \t\n",
    "one two three",
    PROSE,
    PROSE + "\n" + PROSE,
    "a b c d e f a b c d e g a b c d e",
    "x x x x x x x x",
    "## price | 20% <b> & more $$\n\n## price | 20% <b> & more $$\r\n",
    "café   naïve\x0bword\x85here 中文",
    "long " * 60_000,
]


def counted_plainly(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    twice = {w for w, g in itertools.groupby(sorted(windows)) if len(list(g)) > 1}
    covered = {i + k for i, w in enumerate(windows) if w in twice for k in range(5)}
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return (
        len(words),
        sum(map(len, words)),
        len(re.findall(r"[#*$%&|<>]", text)),
        sum(line in lines[:i] for i, line in enumerate(lines)),
        len(covered),
    )


@pytest.mark.parametrize("text", TEXTS)
def test_base_counts(text):
    assert line_rules.base_counts(text) == counted_plainly(text)


def test_viterbi_finds_the_best_of_all_sequences():
    rng = np.random.default_rng(3)
    model = line_rules.LineModel(np.zeros(1), np.ones(1), np.ones(1), rng.normal(size=2), rng.normal(size=(2, 2)))
    emissions = [rng.normal(size=n) * 2 for n in (4, 0, 7, 1, 4)]

    def score(states, emit):
        steps = sum(model.steps[a, b] for a, b in zip(states, states[1:], strict=False))
        return model.start[states[0]] + steps + np.dot(states, emit)

    for found, emit in zip(line_rules.viterbi(model, emissions), emissions, strict=True):
        assert len(found) == len(emit)
        if len(emit):
            best = max(itertools.product((0, 1), repeat=len(emit)), key=lambda s: score(s, emit))
            assert tuple(found) == best


def test_clean_documents_stay_and_junk_goes(spark, data_root):
    tables = f"{data_root}/sf0.1"
    labels = spark.read.parquet(f"{tables}/labels.parquet").select("doc_id", "quality")
    rows = line_rules.line_rule_verdicts(spark, tables).where("not base_failed").join(labels, "doc_id").collect()
    assert np.mean([r.kept for r in rows if r.quality == 1]) > 0.97
    assert np.mean([r.kept for r in rows if r.quality == 0]) < 0.1


def test_odd_rows_and_empty_tables(spark):
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(TEXTS)], "doc_id long, text string, kept int")
    labels = spark.createDataFrame([(4, 1), (8, 0), (1, None)], "doc_id long, quality int")
    rows = {r.doc_id: r for r in line_rules.judge(docs, line_rules.train(docs, labels)).collect()}
    assert len(rows) == len(TEXTS)
    assert [rows[i].base_failed for i in range(4)] == [True] * 4 and not rows[0].kept
    assert not rows[4].base_failed
    empty = line_rules.train(docs.limit(0), labels.limit(0))
    assert line_rules.judge(docs.limit(0), empty).count() == 0
    assert line_rules.judge(docs, empty).where("doc_id = 4").first().kept
