"""Bounded-memory frequency sketches.

``heavy_hitters`` finds frequent values with a guaranteed count error using
Misra-Gries summaries.  Each task folds its Arrow batches into a summary of
at most ``k`` counters; the summaries are mergeable, so Spark sums them with
an ordinary partial-then-final aggregation.  Each estimate undercounts the
true count by at most ``N / (k + 1)`` and never overcounts, where ``N`` is the
number of values.  Task memory is ``O(k + batch)`` whatever the data size.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.barrier import pinned

_SUMMARY_SCHEMA = "value string, cnt bigint, is_total boolean"


def _misra_gries(col: str, counters: int):
    def summarize(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        summary = pd.Series(dtype="int64")
        n = 0
        for pdf in batches:
            values = pdf[col]
            n += len(values)
            summary = summary.add(values.value_counts(), fill_value=0).astype("int64")
            if len(summary) > counters:
                kth = summary.nlargest(counters + 1).iloc[-1]
                summary = summary[summary > kth] - kth
        yield pd.DataFrame(
            {"value": summary.index.astype(object), "cnt": summary.to_numpy(dtype="int64"), "is_total": False}
        )
        yield pd.DataFrame({"value": [None], "cnt": [n], "is_total": [True]})

    return summarize


def heavy_hitters(
    df: DataFrame,
    col: str,
    support: float = 0.001,
    error: float = 0.0001,
    value_name: str = "chatkeywords",
    estimate_name: str = "occurance_est",
) -> DataFrame:
    """Values occurring in at least ``support * N`` rows, with estimated counts.

    Every value with true count at least ``support * N`` is returned, no value
    with true count below ``(support - error) * N`` is, and each estimate is
    within ``error * N`` of the true count.  NULL values are ignored.
    """
    if not 0 < error < support:
        raise ValueError("need 0 < error < support")
    counters = math.ceil(1 / error)
    values = df.select(F.col(col).cast("string").alias(col)).where(F.col(col).isNotNull())
    partials = values.mapInPandas(_misra_gries(col, counters), _SUMMARY_SCHEMA)
    merged = partials.groupBy("value", "is_total").agg(F.sum("cnt").alias("cnt"))
    # Pinned, so that values and total are both read from the one aggregation.
    merged = merged.withColumn("is_total", pinned(F.col("is_total")))
    total = merged.where(F.col("is_total")).select(F.coalesce(F.sum("cnt"), F.lit(0))).scalar()
    return merged.where(~F.col("is_total") & (F.col("cnt") >= (support - error) * total)).select(
        F.col("value").alias(value_name), F.col("cnt").cast("bigint").alias(estimate_name)
    )
