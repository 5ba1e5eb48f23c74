"""The toxicity classifier: held-out accuracy, n-gram buckets, and defined results for odd rows."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest

from feedkit.llm import toxicity

DOCS = "doc_id long, text string, score string"
LABELS = "doc_id long, toxic int, text string"


def test_held_out_accuracy(spark, data_root):
    tables = f"{data_root}/sf0.1"
    labels = spark.read.parquet(f"{tables}/labels.parquet").select("doc_id", "toxic")
    rows = toxicity.toxicity_scores(spark, tables).where("held_out").join(labels, "doc_id").collect()
    toxic, other = ([r.predicted for r in rows if r.toxic == label] for label in (1, 0))
    assert len(toxic) > 80 and np.mean(toxic) > 0.75
    assert len(other) > 500 and np.mean(other) < 0.02


def test_an_insult_is_found_anywhere_in_a_long_text(spark):
    # Made-up texts: "grobnik" plays the insult.
    texts = [f"plain words about rivers and hills, part {i}{' by grobniks' * (i % 3 == 0)}" for i in range(300)]
    docs = spark.createDataFrame([(i, text, "") for i, text in enumerate(texts)], DOCS)
    labels = spark.createDataFrame([(i, int(i % 3 == 0), "") for i in range(300)], LABELS)
    model = toxicity.train(docs, labels)
    long_text = "plain words about rivers and hills " * 5_000
    scores = model.predict(pd.Series([long_text, long_text + "GROBNIKS " + long_text, "", None]))
    assert scores[1] > 0.5 > scores[0]
    assert scores[2] == scores[3]


def test_case_and_white_space_do_not_matter():
    assert toxicity.buckets(" Two\n\nWords").tolist() == toxicity.buckets("two words").tolist()
    assert toxicity.buckets(None).tolist() == toxicity.buckets(" \t").tolist()


def test_odd_rows_are_scored(spark):
    texts = [None, "", " \n\t", "\U0001f642", "word " * 30_000, "calm prose goes on here. " * 9, "vile grobnik talk"]
    docs = spark.createDataFrame([(i, t, "kept") for i, t in enumerate(texts * 6)] + [(None, "x", "")], DOCS)
    labels = spark.createDataFrame([(i, int(i % 7 == 6), "clash") for i in range(42)] * 2 + [(3, None, ""), (99, 1, ""), (None, 1, "")], LABELS)
    model = toxicity.train(docs, labels)
    rows = docs.select("doc_id", toxicity.held_out(docs.doc_id).alias("out"), toxicity.score(docs.text, model).alias("p")).collect()
    assert len(rows) == 43 and all(0 <= r.p <= 1 for r in rows)
    assert all((r.p >= 0.5) == (r.doc_id % 7 == 6) for r in rows if r.doc_id is not None)
    assert [r.out for r in rows if r.doc_id is None] == [True]


@pytest.mark.parametrize("rows", [[], [(1, "text", "")]])
def test_empty_tables(spark, rows):
    docs, labels = spark.createDataFrame(rows, DOCS), spark.createDataFrame([], LABELS)
    model = toxicity.train(docs, labels)
    assert [r.p for r in docs.select(toxicity.score(docs.text, model).alias("p")).collect()] == [0.5] * len(rows)
