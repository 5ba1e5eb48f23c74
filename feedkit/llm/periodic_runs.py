"""Find the stretches of a text that repeat one passage over and over, and keep the passage once.

A run is a maximal stretch of words that repeats its first ``period`` words at
least four times.  A run agrees with itself, one period on, over a long passage.
So recurring passages are indexed, and only where one recurs at a fitting distance
are words compared one by one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

COPIES = 4  # a run is this many periods long at least
LEAST_WORDS = 6  # and holds this many words

# Words handled at a time; a longer document is handled alone.
BATCH_WORDS = 500_000


def find_runs(words: np.ndarray) -> np.ndarray:
    """Every run of a sequence of numbers: rows of start, length and period, sorted.

    Documents can lie end to end if none has a number of another: no run then
    crosses their borders.
    """
    found: list[tuple[int, int, int]] = []
    at, names, lag = np.arange(len(words)), words, 1  # `at`: where a passage of `lag` words begins that occurs again
    while len(at):
        # A run with a period from lag to 2 * lag - 1 agrees with itself for three periods,
        # so for 3 * lag words.  Passages of that length hold the whole period, and
        # therefore recur within the run first exactly one period on.
        twice, pairs = _joined(at, names, lag, names, lag)
        seeds, passages = _joined(twice, pairs, 2 * lag, names, lag)
        seeds = seeds[np.argsort(passages[seeds], kind="stable")]
        apart = np.diff(seeds) * (np.diff(passages[seeds]) == 0)
        fits = np.flatnonzero((apart >= lag) & (apart < 2 * lag))
        found += _extended(words, seeds[fits], apart[fits])
        at, names, lag = twice, pairs, 2 * lag
    return np.array(sorted(found), dtype=np.int64).reshape(-1, 3)


def _joined(at: np.ndarray, left: np.ndarray, size: int, right: np.ndarray, more: int) -> tuple[np.ndarray, np.ndarray]:
    """Join each passage of ``size`` words that begins in ``at`` with the ``more`` words behind it.

    Returns where joined passages begin that occur again, and a number for each, equal
    for equal passages.  ``left`` and ``right`` hold such numbers, -1 where a passage
    occurs once.
    """
    at = at[at + size + more <= len(left)]
    at = at[right[at + size] >= 0]
    keys = left[at] * (int(right.max(initial=0)) + 1) + right[at + size]
    _, which, counts = np.unique(keys, return_inverse=True, return_counts=True)
    again = counts[which] > 1
    names = np.full(len(left), -1)
    names[at[again]] = which[again]
    return at[again], names


def _extended(words: np.ndarray, seeds: np.ndarray, lags: np.ndarray) -> list[tuple[int, int, int]]:
    """The runs through ``seeds``, places that agree with the words ``lags`` further on."""
    order = np.lexsort((seeds, lags))
    seeds, lags = seeds[order], lags[order]
    first = (np.diff(seeds, prepend=-2) != 1) | (np.diff(lags, prepend=0) != 0)  # the next ones lie in the same run
    covered: dict[int, int] = {}  # how far each lag has been compared
    found = []
    for seed, lag in zip(seeds[first].tolist(), lags[first].tolist(), strict=True):
        if seed < covered.get(lag, 0):
            continue
        end = seed + lag + _agreeing(words[seed:], words[seed + lag :])
        start = seed - _agreeing(words[:seed][::-1], words[lag : seed + lag][::-1])
        covered[lag] = end - lag
        if end - start >= max(LEAST_WORDS, COPIES * lag):
            found.append((start, end - start, lag))
    return found


def _agreeing(a: np.ndarray, b: np.ndarray) -> int:
    """How many leading values of two sequences are equal."""
    done, step, most = 0, 64, min(len(a), len(b))
    while done < most:
        size = min(step, most - done)
        differ = np.flatnonzero(a[done : done + size] != b[done : done + size])
        if len(differ):
            return done + int(differ[0])
        done, step = done + size, 2 * step
    return most


def _repeats(runs: np.ndarray, n: int) -> np.ndarray:
    """Which of ``n`` words a run holds after its first period."""
    steps = np.zeros(n + 1, dtype=np.int64)
    np.add.at(steps, runs[:, 0] + runs[:, 2], 1)
    np.add.at(steps, runs[:, 0] + runs[:, 1], -1)
    return steps[:n].cumsum() > 0


def _collapsed(ids: list[int], texts: list[list[bytes]]) -> pa.RecordBatch:
    """The result rows of some documents, given as lists of words."""
    sizes = np.fromiter(map(len, texts), dtype=np.int64, count=len(texts))
    ends = np.cumsum(sizes)
    codes, distinct = pd.factorize(np.array([word for text in texts for word in text], dtype=object))
    runs = find_runs(codes + np.repeat(np.arange(len(texts)), sizes) * (len(distinct) + 1))
    doc = np.searchsorted(ends, runs[:, 0], side="right")
    offsets = np.append(0, np.bincount(doc, minlength=len(texts)).cumsum())
    dropped = _repeats(runs, len(codes))
    kept = []
    for i, text in enumerate(texts):
        if offsets[i] < offsets[i + 1]:
            text = [word for word, gone in zip(text, dropped[ends[i] - sizes[i] : ends[i]], strict=True) if not gone]
        kept.append(b" ".join(text).decode("utf-8"))
    starts = runs[:, 0] - (ends - sizes)[doc]
    rows = pa.StructArray.from_arrays([starts, runs[:, 1], runs[:, 2]], ["start", "length", "period"])
    return pa.RecordBatch.from_arrays(
        [pa.array(ids, pa.int64()), pa.array(sizes), pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), rows), pa.array(kept, pa.string())],
        ["doc_id", "n_words", "runs", "collapsed"],
    )


def collapse_runs(docs: DataFrame) -> DataFrame:
    """One row per document: ``doc_id, n_words, runs, collapsed``.

    Words are what ASCII white space separates.  ``runs`` lists the start (from 0),
    length and period of each run, by start, then period.  ``collapsed`` joins the words by single spaces, without
    those that a run holds after its first period.  Null and wordless texts have no
    runs and collapse to an empty text.  Repeated rows, and rows without an id, are
    each handled on their own.
    """

    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, texts, waiting = [], [], 0
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text"), strict=True):
                ids.append(doc_id)
                texts.append((text.as_py() or "").encode("utf-8").split())
                waiting += len(texts[-1])
                if waiting >= BATCH_WORDS:
                    yield _collapsed(ids, texts)
                    ids, texts, waiting = [], [], 0
            if ids:
                yield _collapsed(ids, texts)

    runs = "array<struct<start: long, length: long, period: long>>"
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(found, f"doc_id long, n_words long, runs {runs}, collapsed string")


def run_report(docs: DataFrame) -> DataFrame:
    """Each document's number of runs, its longest run, and checksums of all runs and of the collapsed text.

    Of equally long runs the first counts, then the one with the smallest period;
    without runs it is null.
    """
    longest = F.array_max(F.transform("runs", lambda run: F.struct(run["length"].alias("length"), (-run["start"]).alias("start"), (-run["period"]).alias("period"))))
    listed = F.transform("runs", lambda run: F.concat(F.concat_ws(",", run["start"], run["length"], run["period"]), F.lit("\n")))
    length, start, period = (F.col("longest")[name] for name in ("length", "start", "period"))
    return collapse_runs(docs).withColumn("longest", longest).select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        (-start).alias("start"),
        length.alias("length"),
        (-period).alias("period"),
        F.floor(1000 * length / -period).cast("long").alias("exponent_milli"),
        F.sha2(F.array_join(listed, ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
