"""Joins of facts to dimensions.

Dimensions are shipped to every task only when a row count check proves them
small; larger ones join by shuffle, and adaptive execution splits skewed
keys (a customer referenced by a large share of issuer rows, say) instead of
leaving one task with the whole key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import DEFAULT_BROADCAST_BYTES, DEFAULT_BROADCAST_ROWS, broadcast_if_small


def lookup(
    fact: DataFrame,
    dim: DataFrame,
    fact_key: str,
    dim_key: str,
    how: str = "inner",
    max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS,
) -> DataFrame:
    """Equi-join ``fact.fact_key = dim.dim_key``; the dimension's key column is dropped.

    NULL keys never match.  A key repeated in the dimension repeats the fact row.
    """
    d = broadcast_if_small(dim, max_broadcast_rows)
    return fact.join(d, fact[fact_key] == d[dim_key], how).drop(d[dim_key])


def exclude(
    df: DataFrame,
    col: str,
    values: DataFrame,
    value_col: str,
    null_aware: bool = False,
    broadcast: bool | None = None,
) -> DataFrame:
    """Rows of ``df`` whose ``col`` equals no value of ``values.value_col``.

    ``null_aware=True`` gives SQL ``NOT IN`` semantics: if ``values`` holds a
    NULL, no row survives, and a NULL ``col`` never survives.  ``broadcast``
    is ``None`` to check the size of ``values`` first, or the caller's own
    decision when it has already checked.
    """
    v = values.select(F.col(value_col).alias("_v"))
    if broadcast is None:
        v = broadcast_if_small(v)
    elif broadcast:
        v = F.broadcast(v)
    if not null_aware:
        return df.join(v, df[col] == v["_v"], "left_anti")
    # Spark recognises this form of NOT IN and plans a hash join for it.
    equal = df[col] == v["_v"]
    return df.join(v, equal | equal.isNull(), "left_anti")


def skew_safe_join(
    fact: DataFrame,
    dim: DataFrame,
    fact_key: str,
    dim_key: str,
    how: str = "inner",
    hot_share: float = 0.01,
    salts: int = 32,
    max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS,
    max_broadcast_bytes: int = DEFAULT_BROADCAST_BYTES,
) -> DataFrame:
    """Equi-join a large fact to a dimension, splitting keys that hold many fact rows.

    A dimension proven small is broadcast.  Otherwise the fact's hot keys,
    those with at least ``hot_share`` of its rows, are found with a bounded
    frequency sketch (at most ``1 / hot_share`` keys).  Fact rows of hot keys
    are spread over ``salts`` buckets by a hash of the whole row, and the
    dimension rows of those keys are copied once per bucket, so no task
    receives a whole hot key.  Other keys join by a plain shuffle.  The salt
    hashes the row together with its position, so identical copies of one row
    are spread too.  Any salt gives the same result, since every bucket holds
    all dimension rows of its key, and Spark reruns downstream stages when a
    retried task assigns salts anew.  ``how`` is ``inner`` or ``left``; the
    dimension's key column is dropped.
    """
    from .sketches import heavy_hitters

    if how not in ("inner", "left"):
        raise ValueError("skew_safe_join supports inner and left joins")
    small = broadcast_if_small(dim, max_broadcast_rows, max_broadcast_bytes)
    if small is not dim:
        return fact.join(small, fact[fact_key] == small[dim_key], how).drop(small[dim_key])

    key_type = dict(fact.dtypes)[fact_key]
    hot_keys = heavy_hitters(fact.select(fact_key), fact_key, support=hot_share, error=hot_share / 10)
    # At most 1 / (hot_share - error) keys can pass the sketch's threshold: a proven bound.
    hot = F.broadcast(hot_keys.select(F.col("chatkeywords").cast(key_type).alias("_hot_key")))

    fact_hot = fact.join(hot, fact[fact_key] == hot["_hot_key"], "left_semi")
    fact_cold = fact.join(hot, fact[fact_key] == hot["_hot_key"], "left_anti")
    dim_hot = dim.join(hot, dim[dim_key] == hot["_hot_key"], "left_semi")
    dim_cold = dim.join(hot, dim[dim_key] == hot["_hot_key"], "left_anti")

    position = F.monotonically_increasing_id()
    salted_fact = fact_hot.withColumn("_salt", F.pmod(F.xxhash64(*fact.columns, position), F.lit(salts)))
    salted_dim = dim_hot.withColumn("_salt", F.explode(F.sequence(F.lit(0), F.lit(salts - 1)).cast("array<bigint>")))
    hot_joined = salted_fact.join(
        salted_dim,
        (salted_fact[fact_key] == salted_dim[dim_key]) & (salted_fact["_salt"] == salted_dim["_salt"]),
        how,
    ).drop(salted_dim[dim_key]).drop("_salt")
    cold_joined = fact_cold.join(dim_cold, fact_cold[fact_key] == dim_cold[dim_key], how).drop(dim_cold[dim_key])
    return hot_joined.unionByName(cold_joined)
