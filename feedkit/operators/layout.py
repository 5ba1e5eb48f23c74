"""Physical layout: persistence, partition counts and partition profiles."""

from __future__ import annotations

from contextlib import contextmanager
from collections.abc import Iterator

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


@contextmanager
def persisted(df: DataFrame, level: StorageLevel = StorageLevel.MEMORY_AND_DISK) -> Iterator[DataFrame]:
    """Keep ``df`` cached while several actions reuse it, then release it."""
    df.persist(level)
    try:
        yield df
    finally:
        df.unpersist()


def rebalance(df: DataFrame, n: int = 8, *cols: str) -> DataFrame:
    """Spread rows over ``n`` partitions, by hash of ``cols`` when given."""
    return df.repartition(n, *cols) if cols else df.repartition(n)


def compact(df: DataFrame, n: int = 1) -> DataFrame:
    """Narrow to ``n`` partitions without a shuffle."""
    return df.coalesce(n)


def partition_profile(df: DataFrame) -> DataFrame:
    """Rows per partition (empty partitions do not appear)."""
    return df.groupBy(F.spark_partition_id().alias("partition")).agg(F.count(F.lit(1)).alias("rows"))
