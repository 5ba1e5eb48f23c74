"""The quality classifier: held-out accuracy, and defined results for odd rows."""

from __future__ import annotations

import numpy as np
import pytest

from feedkit.llm import boosting, quality

DOCS = "doc_id long, text string, score string"
LABELS = "doc_id long, quality int, text string"


def test_forest_learns_an_interaction():
    x = np.random.default_rng(1).random((4000, 3))
    y = ((x[:, 0] > 0.5) ^ (x[:, 1] > 0.3)).astype(float)
    model = boosting.fit(x[:3000], y[:3000])
    assert ((model.predict(x[3000:]) >= 0.5) == y[3000:]).mean() > 0.97


def test_forest_without_rows_or_with_one_label():
    none = boosting.fit(np.empty((0, 2)), np.empty(0))
    assert none.predict(np.zeros((2, 2))).tolist() == [0.5, 0.5]
    ones = boosting.fit(np.zeros((5, 2)), np.ones(5))
    assert (ones.predict(np.zeros((1, 2))) > 0.5).all()


def test_held_out_accuracy(spark, data_root):
    tables = f"{data_root}/sf0.1"
    labels = spark.read.parquet(f"{tables}/labels.parquet").select("doc_id", "quality")
    rows = quality.quality_scores(spark, tables).where("held_out").join(labels, "doc_id").collect()
    assert len(rows) > 1000
    assert np.mean([r.predicted == r.quality for r in rows]) > 0.95


def test_odd_rows_are_scored_and_kept_columns_survive(spark):
    texts = [None, "", " \n\t", "word", "word " * 30_000, "calm prose goes on here. " * 9, "#$% *** |||" * 50]
    docs = spark.createDataFrame([(i, t, "kept") for i, t in enumerate(texts * 6)], DOCS)
    labels = spark.createDataFrame([(i, int(i % 7 == 5), "clash") for i in range(42)] + [(3, None, ""), (99, 1, "")], LABELS)
    model = quality.train(docs, labels)
    scores = [r[0] for r in docs.select(quality.score(docs.text, model)).collect()]
    assert len(scores) == 42 and all(0 <= s <= 1 for s in scores)
    kept = quality.keep_good(docs, labels)
    assert kept.columns == docs.columns
    assert {r.doc_id % 7 for r in kept.collect()} <= {5}


@pytest.mark.parametrize("rows", [[], [(1, "text", "")]])
def test_empty_tables(spark, rows):
    docs, labels = spark.createDataFrame(rows, DOCS), spark.createDataFrame([], LABELS)
    assert quality.keep_good(docs, labels).count() == len(rows)
