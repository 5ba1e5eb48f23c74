"""Quality rules: plain counts over a text, and a sequence model that tells content lines from boilerplate.

A linear-chain conditional random field labels the lines of a document in
order.  Documents whose content lines hold too small a share of the text go.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedkit.sources import load_table

# About this many labelled documents train the line model.
TRAINING_DOCUMENTS = 4_000
# A line found in more than this share of the training documents is boilerplate.
TEMPLATE_SHARE = 0.01
# Long documents are trained on in runs of this many lines.
RUN = 64
# Least share of a text's characters that content lines must hold.
CONTENT_SHARE = 0.4

SYMBOLS = "#*$%&|<>"
NGRAM = 5  # words in a window counted as repeated

_BYTES = np.arange(256)
_LINE_CLASSES = np.stack(
    [
        (_BYTES >= 65) & (_BYTES <= 90),
        ((_BYTES >= 97) & (_BYTES <= 122)) | (_BYTES >= 128),
        (_BYTES >= 48) & (_BYTES <= 57),
        _BYTES == 32,
        np.isin(_BYTES, list(b".,;:'\"()-?")),
        np.isin(_BYTES, list(b"!")),
        np.isin(_BYTES, list(SYMBOLS.encode() + b"=_{}[]\\/^~@+`")),
    ]
).astype(np.int64)
FEATURES = len(_LINE_CLASSES) + 5


@dataclass(frozen=True)
class LineModel:
    """Weights of the random field; state 1 is content, state 0 boilerplate."""

    mean: np.ndarray
    scale: np.ndarray
    weights: np.ndarray  # (FEATURES,) score of content against boilerplate
    start: np.ndarray  # (2,)
    steps: np.ndarray  # (2, 2) score of going from one state to the next

    def emissions(self, features: np.ndarray) -> np.ndarray:
        return ((features - self.mean) / self.scale) @ self.weights


def lines_of(text: str | None) -> list[str]:
    """The lines that hold a word, in order."""
    return [line for line in (text or "").split("\n") if line.strip(" \t\n\r\x0b\x0c")]


def line_features(lines: list[str]) -> np.ndarray:
    """One row per line: shares of character classes, lengths and how the line begins and ends."""
    if not lines:
        return np.zeros((0, FEATURES))
    raw = [line.encode("utf-8") for line in lines]
    data = np.frombuffer(b"".join(raw), dtype=np.uint8)
    sizes = np.fromiter(map(len, raw), dtype=np.int64, count=len(raw))
    ends = sizes.cumsum()
    counts = np.stack([np.add.reduceat(row[data], ends - sizes) for row in _LINE_CLASSES], axis=1)
    words = counts[:, 3] + 1
    last, first = data[ends - 1], data[ends - sizes]
    return np.column_stack(
        [
            counts / sizes[:, None],
            np.log1p(sizes),
            np.log1p(words),
            np.minimum(sizes / words, 40),
            np.isin(last, list(b".?!:;,")),
            (first >= 65) & (first <= 90),
        ]
    )


def _log_sum(a: np.ndarray, axis: int) -> np.ndarray:
    return np.logaddexp(a.take(0, axis), a.take(1, axis))


def fit(features: list[np.ndarray], labels: list[np.ndarray], rounds: int = 150, penalty: float = 1e-3) -> LineModel:
    """Fit the field by gradient ascent on the likelihood of the label sequences."""
    runs = [
        (x[i : i + RUN], y[i : i + RUN]) for x, y in zip(features, labels, strict=True) for i in range(0, len(x), RUN)
    ]
    if not runs:
        return LineModel(np.zeros(FEATURES), np.ones(FEATURES), np.zeros(FEATURES), np.array([0.0, 1.0]), np.zeros((2, 2)))
    every = np.concatenate([x for x, _ in runs])
    mean, scale = every.mean(axis=0), every.std(axis=0) + 1e-3
    x = np.zeros((len(runs), RUN, FEATURES))
    y = np.zeros((len(runs), RUN), dtype=np.int64)
    real = np.zeros((len(runs), RUN), dtype=bool)
    for i, (rows, states) in enumerate(runs):
        x[i, : len(rows)], y[i, : len(rows)], real[i, : len(rows)] = (rows - mean) / scale, states, True
    both = real[:, 1:]
    seen_steps = np.array([[((y[:, :-1] == a) & (y[:, 1:] == b) & both).sum() for b in (0, 1)] for a in (0, 1)])
    seen_start = np.bincount(y[:, 0], minlength=2)
    total = real.sum()

    w = np.zeros(FEATURES + 6)
    speed, size = np.zeros_like(w), np.zeros_like(w)
    for n in range(1, rounds + 1):
        weights, start, steps = w[:FEATURES], w[FEATURES : FEATURES + 2], w[FEATURES + 2 :].reshape(2, 2)
        emit = np.stack([np.zeros(y.shape), x @ weights], axis=2)
        ahead, behind = np.zeros_like(emit), np.zeros_like(emit)
        ahead[:, 0] = start + emit[:, 0]
        for t in range(1, RUN):
            step = _log_sum(ahead[:, t - 1, :, None] + steps, 1) + emit[:, t]
            ahead[:, t] = np.where(real[:, t, None], step, ahead[:, t - 1])
        for t in range(RUN - 2, -1, -1):
            step = _log_sum(steps + (emit[:, t + 1] + behind[:, t + 1])[:, None, :], 2)
            behind[:, t] = np.where(real[:, t + 1, None], step, 0)
        norm = _log_sum(ahead[:, -1], 1)[:, None, None]
        state = np.exp(ahead + behind - norm) * real[:, :, None]
        arrive = (emit + behind)[:, 1:, None, :] - norm[:, :, :, None]
        # Padding holds meaningless scores, so they are kept from overflowing before they are masked.
        pair = np.exp(np.minimum(ahead[:, :-1, :, None] + steps + arrive, 0)) * both[:, :, None, None]
        slope = np.concatenate(
            [
                np.tensordot((y * real) - state[:, :, 1], x, axes=([0, 1], [0, 1])),
                seen_start - state[:, 0].sum(axis=0),
                (seen_steps - pair.sum(axis=(0, 1))).ravel(),
            ]
        ) / total - penalty * w
        speed, size = 0.9 * speed + 0.1 * slope, 0.99 * size + 0.01 * slope**2
        w = w + 0.1 * (speed / (1 - 0.9**n)) / (np.sqrt(size / (1 - 0.99**n)) + 1e-8)
    return LineModel(mean, scale, w[:FEATURES], w[FEATURES : FEATURES + 2], w[FEATURES + 2 :].reshape(2, 2))


def viterbi(model: LineModel, emissions: list[np.ndarray]) -> list[np.ndarray]:
    """The likeliest label sequence of each document; all documents advance one line per step."""
    order = sorted(range(len(emissions)), key=lambda i: -len(emissions[i]))
    sizes = np.array([len(emissions[i]) for i in order])
    best, came = np.zeros((len(order), 2)), []
    for t in range(sizes[0] if len(sizes) else 0):
        active = int(np.searchsorted(-sizes, -t, side="left"))  # documents with more than t lines
        score = np.array([emissions[i][t] for i in order[:active]])
        if t == 0:
            best[:active] = model.start
            came.append(np.zeros((active, 2), dtype=np.int8))
        else:
            ways = best[:active, :, None] + model.steps
            came.append(ways.argmax(axis=1).astype(np.int8))
            best[:active] = ways.max(axis=1)
        best[:active, 1] += score
    found = [np.zeros(n, dtype=np.int8) for n in sizes]
    state = best.argmax(axis=1)
    for t in range(len(came) - 1, -1, -1):
        active = len(came[t])
        for i in range(active):
            found[i][t] = state[i]
        state[:active] = came[t][np.arange(active), state[:active]]
    labels = [np.zeros(0, dtype=np.int8)] * len(order)
    for place, i in enumerate(order):
        labels[i] = found[place]
    return labels


def base_counts(text: str | None) -> tuple[int, int, int, int, int]:
    """``n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words`` of a text; null counts as empty.

    Words are runs without ASCII white space.  Repeated words are those inside a
    five-word window that the text holds at least twice.
    """
    text = text or ""
    words = text.encode("utf-8").split()
    blank = sum(map(text.count, " \t\n\r\x0b\x0c"))
    lines = lines_of(text)
    windows = list(zip(*(words[i:] for i in range(NGRAM)), strict=False))
    repeated = 0
    if len(set(windows)) < len(windows):
        counts, end = Counter(windows), 0
        for i, window in enumerate(windows):
            if counts[window] > 1:
                repeated += i + NGRAM - max(end, i)
                end = i + NGRAM
    return len(words), len(text) - blank, sum(map(text.count, SYMBOLS)), len(lines) - len(set(lines)), repeated


def train(docs: DataFrame, labels: DataFrame, training_documents: int = TRAINING_DOCUMENTS) -> LineModel:
    """Fit the line model to about ``training_documents`` labelled documents, picked by the hash of their id.

    The lines of a document of low quality count as boilerplate, and so do lines
    that recur in many different training documents.  All other lines are content.
    """
    usable = labels.where("quality is not null").select("doc_id", "quality")
    share = training_documents / max(usable.count(), training_documents)
    chosen = usable.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < int(share * 1_000_000))
    rows = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").toPandas().sort_values("doc_id")
    rows = rows.dropna(subset=["text"]).drop_duplicates("text")
    lines = [lines_of(text) for text in rows["text"]]
    spread = Counter(line for found in lines for line in set(found))
    common = max(2, TEMPLATE_SHARE * len(lines))
    states = [
        np.array([int(quality == 1 and spread[line] <= common) for line in found], dtype=np.int64)
        for found, quality in zip(lines, rows["quality"], strict=True)
    ]
    return fit([line_features(found) for found in lines], states)


def judge(docs: DataFrame, model: LineModel, content_share: float = CONTENT_SHARE) -> DataFrame:
    """One row per document: the base counts, the share of content, and whether the document is kept.

    A document fails the base rules with under ten words, or with over a fifth of
    its words repeated.  Null and empty texts fail them, with a share of 0.
    """

    def judged(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            lines = [lines_of(text) for text in batch["text"]]
            sizes = np.cumsum([0, *map(len, lines)])
            scores = model.emissions(line_features([line for found in lines for line in found]))
            states = viterbi(model, [scores[a:b] for a, b in zip(sizes, sizes[1:], strict=False)])
            out = pd.DataFrame(
                [base_counts(text) for text in batch["text"]],
                columns=["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"],
                index=batch.index,
            )
            out.insert(0, "doc_id", batch["doc_id"])
            out["content_share"] = [
                float(np.dot(state, length := [len(line) for line in found]) / sum(length)) if found else 0.0
                for state, found in zip(states, lines, strict=True)
            ]
            out["base_failed"] = (out["n_words"] < 10) | (100 * out["n_repeat_words"] > 20 * out["n_words"])
            out["kept"] = ~out["base_failed"] & (out["content_share"] >= content_share)
            yield out

    return docs.select("doc_id", "text").mapInPandas(
        judged,
        "doc_id long, n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long,"
        " content_share double, base_failed boolean, kept boolean",
    )


def line_rule_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Judge every document by the base rules and the line model."""
    docs = load_table(spark, tables_dir, "documents")
    return judge(docs, train(docs, load_table(spark, tables_dir, "labels")))
