"""Toxicity scores from a linear classifier over character n-grams scaled by naive Bayes log-count ratios.

A text is the set of its character n-grams, hashed into buckets.  Each bucket's
value is the logarithm of how much more often toxic texts hold it than others do,
and a logistic regression weighs these values.  N-grams find insults in any
inflection or compound, without a word list.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from feedkit.session import cut_lineage
from feedkit.sources import load_table

# About this many labelled documents train the classifier.
TRAINING_ROWS = 20_000
# The training documents are dealt to this many tasks.
TRAINING_PARTS = 16

SIZES = (3, 4, 5, 6)  # characters in an n-gram
BITS = 20  # n-grams are hashed into 2 ** BITS buckets
# The buckets that tell most about the label are kept; the others weigh nothing.
KEPT = 1024

_MIX = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class Model:
    """Log-odds of toxicity: ``base``, plus the weight of each bucket that a text holds."""

    base: float
    buckets: np.ndarray
    weights: np.ndarray

    def predict(self, texts: pd.Series) -> np.ndarray:
        """Probability that each text is toxic."""
        table = np.zeros(2**BITS)
        table[self.buckets] = self.weights
        total = np.empty(len(texts))
        for i, text in enumerate(texts):
            found = buckets(text)
            total[i] = self.base + table[np.unique(found[table[found] != 0])].sum()
        return 1 / (1 + np.exp(-np.clip(total, -500, 500)))


def buckets(text: str | None) -> np.ndarray:
    """The buckets of a text's n-grams, with repeats; case and the kind of white space don't matter.

    A null text counts as empty.  The text's ends count as white space.
    """
    plain = " ".join(["", *(text or "").lower().split(), ""])
    code = np.frombuffer(plain.encode("utf-32-le", "replace"), dtype=np.uint32).astype(np.uint64)
    found, gram = [], code
    for size in range(2, SIZES[-1] + 1):
        gram = gram[:-1] * _MIX + code[size - 1 :]
        if size in SIZES:
            found.append((gram ^ (gram >> np.uint64(32))) * _MIX >> np.uint64(64 - BITS))
    return np.concatenate(found).astype(np.int64)


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept out of training: a fifth of all, by checksum of its id; all rows without an id."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 5 == 0, F.lit(True))


def train(docs: DataFrame, labels: DataFrame, training_rows: int = TRAINING_ROWS) -> Model:
    """Fit the classifier to labelled documents that are not held out.

    When more than ``training_rows`` labels qualify, the ids' hashes pick about
    that many of them.  Null labels and labels without a document are ignored; a
    document labelled twice counts twice.  Without rows every score is 0.5.
    """
    usable = labels.where(F.col("toxic").isNotNull() & ~held_out(F.col("doc_id"))).select("doc_id", "toxic")
    share = training_rows / max(usable.count(), training_rows)
    chosen = usable.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < int(share * 1_000_000))
    found = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
    sample = cut_lineage(found.repartition(TRAINING_PARTS, "doc_id"))

    def holders(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """How many texts of each label hold a bucket, for the texts of one task."""
        counts = np.zeros((2, 2**BITS), dtype=np.int64)
        for batch in batches:
            for text, toxic in zip(batch["text"], batch["toxic"], strict=True):
                counts[int(toxic == 1)][np.unique(buckets(text))] += 1
        seen = np.flatnonzero(counts.any(axis=0))
        yield pd.DataFrame({"bucket": seen, "others": counts[0][seen], "toxic": counts[1][seen]})

    totals = sample.agg(F.count_if(F.col("toxic") != 1), F.count_if(F.col("toxic") == 1)).first()
    counted = sample.mapInPandas(holders, "bucket long, others long, toxic long")
    counted = counted.groupBy("bucket").agg(F.sum("others").alias("others"), F.sum("toxic").alias("toxic"))
    best = counted.orderBy(_evidence(*totals).desc(), "bucket").limit(KEPT).toPandas().sort_values("bucket")
    kept, holding = best["bucket"].to_numpy(), best[["others", "toxic"]].to_numpy(dtype=float) + 1
    ratios = np.log(holding[:, 1] / holding[:, 1].sum()) - np.log(holding[:, 0] / holding[:, 0].sum())

    @pandas_udf("array<int>")
    def features(texts: pd.Series) -> pd.Series:
        place = np.full(2**BITS, -1)
        place[kept] = np.arange(len(kept))
        return pd.Series([found[found >= 0] for found in (np.unique(place[buckets(text)]) for text in texts)])

    rows = sample.select("doc_id", "toxic", features("text").alias("x")).toPandas().sort_values(["doc_id", "toxic"])
    base, weights = fit(list(rows["x"]), (rows["toxic"] == 1).to_numpy(dtype=float), ratios)
    return Model(base, kept, weights * ratios)


def _evidence(n_others: int, n_toxic: int) -> Column:
    """The G statistic of a bucket: how far the labels of texts with and without it depart from all texts' labels."""
    total, holders = n_others + n_toxic, F.col("others") + F.col("toxic")
    cells = [
        (n, size, label)
        for count, label in ((F.col("others"), n_others), (F.col("toxic"), n_toxic))
        for n, size in ((count, holders), (label - count, total - holders))
    ]
    parts = [F.when(n > 0, n * F.log(n.cast("double") * total / (size.cast("double") * label))).otherwise(0.0) for n, size, label in cells]
    return sum(parts[1:], parts[0])


def fit(rows: list[np.ndarray], y: np.ndarray, values: np.ndarray, penalty: float = 1.0, steps: int = 12) -> tuple[float, np.ndarray]:
    """Logistic regression by Newton steps: the base log-odds, and a weight per feature.

    Each row lists the features that it holds; feature ``i`` then has the value
    ``values[i]``.  ``penalty`` is the L2 weight.
    """
    k, sizes = len(values), np.fromiter(map(len, rows), dtype=np.int64, count=len(rows))
    if not len(rows):
        return 0.0, np.zeros(k)
    at, owner = np.concatenate(rows).astype(np.int64), np.repeat(np.arange(len(rows)), sizes)

    def forward(w: np.ndarray) -> np.ndarray:
        return np.bincount(owner, (values * w[:k])[at], len(rows)) + w[k]

    def back(g: np.ndarray) -> np.ndarray:
        return np.append(np.bincount(at, g[owner], k) * values, g.sum())

    def loss(w: np.ndarray) -> float:
        score = forward(w)
        return np.logaddexp(0, score).sum() - score @ y + penalty / 2 * w @ w

    w = np.zeros(k + 1)
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(forward(w), -500, 500)))
        slope = back(p - y) + penalty * w
        step = _solved(lambda v, d=p * (1 - p): back(d * forward(v)) + penalty * v, slope)
        size = 1.0
        while size > 1e-3 and loss(w - size * step) > loss(w):
            size /= 2
        w = w - size * step
        if np.abs(step).max() < 1e-4:
            break
    return float(w[k]), w[:k]


def _solved(curve, slope: np.ndarray, steps: int = 25) -> np.ndarray:
    """Conjugate gradients for ``curve(x) = slope``."""
    x, rest = np.zeros_like(slope), slope.copy()
    way, size = rest.copy(), rest @ rest
    first = size
    for _ in range(steps):
        if size <= 1e-8 * first:
            break
        bent = curve(way)
        go = size / (way @ bent)
        x += go * way
        rest -= go * bent
        size, before = rest @ rest, size
        way = rest + size / before * way
    return x


def score(text: Column, model: Model) -> Column:
    """Probability that a text is toxic; null and empty texts are scored too."""

    @pandas_udf("double")
    def predicted(texts: pd.Series) -> pd.Series:
        return pd.Series(model.predict(texts))

    return predicted(text)


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score every document: ``doc_id, held_out, score, predicted``."""
    docs = load_table(spark, tables_dir, "documents")
    model = train(docs, load_table(spark, tables_dir, "labels"))
    return docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), score(F.col("text"), model).alias("score")).withColumn(
        "predicted", (F.col("score") >= 0.5).cast("int")
    )
