"""Aggregates: duplicate audits, frequent values, top-k shares and segment statistics.

All of them aggregate partially before the shuffle, so a value repeated
millions of times (a hot issuer, a resent file) is combined inside each task
and never concentrates its raw rows on one reducer.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def row_counts(df: DataFrame, cols: list[str] | None = None, count_name: str = "copies") -> DataFrame:
    """Distinct rows over ``cols`` (default all) with their number of copies."""
    cols = cols or df.columns
    return df.groupBy(*cols).agg(F.count(F.lit(1)).alias(count_name))


def duplicate_summary(df: DataFrame) -> DataFrame:
    """One row: ``merged`` rows, ``distinct_rows`` and ``surplus`` copies (all 0 when empty)."""
    counts = row_counts(df, count_name="_n")
    return counts.agg(
        F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("merged"),
        F.count(F.lit(1)).alias("distinct_rows"),
    ).withColumn("surplus", F.col("merged") - F.col("distinct_rows"))


def repeated_rows(df: DataFrame, min_copies: int = 2) -> DataFrame:
    """Distinct rows occurring at least ``min_copies`` times, with ``copies``."""
    return row_counts(df).where(F.col("copies") >= min_copies)


def frequent_values(
    df: DataFrame,
    col: str,
    min_count: int = 2,
    keys: tuple[str, ...] = (),
    value_name: str = "chatkeywords",
    count_name: str = "occurance",
) -> DataFrame:
    """Values of ``col`` (per ``keys``) occurring at least ``min_count`` times."""
    return (
        df.groupBy(*keys, F.col(col).alias(value_name))
        .agg(F.count(F.lit(1)).alias(count_name))
        .where(F.col(count_name) >= min_count)
    )


def top_share(
    df: DataFrame,
    key: str,
    n: int = 10,
    count_name: str = "rows",
    share_name: str = "share",
) -> DataFrame:
    """The ``n`` most frequent values of ``key`` with their count and share of all rows.

    Ties go to the smaller key.  The top-n is taken per partition and merged,
    and the total is a scalar subquery, so neither step gathers all keys in
    one task.
    """
    counts = df.groupBy(key).agg(F.count(F.lit(1)).alias(count_name))
    total = counts.select(F.sum(count_name)).scalar()
    top = counts.orderBy(F.desc(count_name), F.asc(key)).limit(n)
    rank = F.row_number().over(Window.orderBy(F.desc(count_name), F.asc(key)))
    return top.select(
        rank.alias("rank"), key, count_name, (F.col(count_name) / total).alias(share_name)
    )


def number_rows(df: DataFrame, partition: list[str], order: list[Column], name: str = "seq_num") -> DataFrame:
    """Number rows 1, 2, ... within each partition in ``order``."""
    w = Window.partitionBy(*partition).orderBy(*order)
    return df.withColumn(name, F.row_number().over(w))


def segment_stats(df: DataFrame, keys: list[str], measure: Column, avg_name: str = "Avgage", count_name: str = "countage") -> DataFrame:
    """Average of ``measure`` (NULLs skipped) and row count per group of ``keys``."""
    return df.groupBy(*keys).agg(F.avg(measure).alias(avg_name), F.count(F.lit(1)).alias(count_name))


def approx_distinct(c: str | Column, lg_k: int = 14) -> Column:
    """Estimated number of distinct non-NULL values, as a double.

    Uses a DataSketches HLL sketch: small sets are kept as exact lists of
    hashed coupons, so few distinct values count exactly, and large sets carry
    a relative standard error of about ``1.04 / sqrt(2 ** lg_k)`` (0.8% at the
    default).  Sketches are small, partially aggregated before the shuffle and
    mergeable.
    """
    value = F.col(c) if isinstance(c, str) else c
    # The sketch ignores empty strings, so every value gets a character in front.
    return F.hll_sketch_estimate(F.hll_sketch_agg(F.concat(F.lit("="), value.cast("string")), lg_k)).cast("double")


def stage_counts(counts: dict[str, Column]) -> list[Column]:
    """``count_if`` aggregates, one per named condition, to run in a single pass."""
    return [F.count_if(cond).alias(name) for name, cond in counts.items()]
