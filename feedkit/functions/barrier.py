"""Keep an expensive parse from being copied into filters.

When a filter on a derived column is pushed below the projection that
computes it, Spark substitutes the column's whole expression into the filter,
once per reference.  For a classification built on a split or a CSV parse,
that repeats the parse several times per row.  ``pinned`` wraps a column in an
always-true test on the partition id; Spark treats it as nondeterministic, so
filters on the column stay above its projection and read the computed value.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def pinned(c: Column) -> Column:
    """``c`` unchanged, computed where it is defined and never copied into a filter."""
    return F.when(F.spark_partition_id() >= 0, c)
