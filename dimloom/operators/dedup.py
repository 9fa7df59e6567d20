"""Keeping one row per key: the latest delivered version or any copy."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_per_key(df: DataFrame, keys: Sequence[str], order_col: str,
                   check_ties: bool = False) -> DataFrame:
    """One row per key: the row with the greatest ``order_col``.

    Implemented as a grouped ``max`` of a struct led by ``order_col`` rather
    than a ``row_number`` window, so Spark combines map-side before the
    shuffle and a key delivered many times costs one row per task, not a
    sort of every copy.  Rows tying on (keys, order_col) must be identical;
    with ``check_ties`` the job fails when two different rows tie.
    """
    keys = list(keys)
    others = [c for c in df.columns if c not in keys and c != order_col]
    packed = F.struct(F.col(order_col).alias(order_col), *[F.col(c) for c in others])
    aggs = [F.max(packed).alias("_top")]
    if check_ties:
        # Greatest and least content hash among the rows at the greatest
        # order value; they agree exactly when those rows are identical.
        h = F.hash(*[F.col(c) for c in others]).cast("long")
        aggs.append(F.max(F.struct(F.col(order_col), h)).alias("_hi"))
        aggs.append(F.max(F.struct(F.col(order_col), -h)).alias("_lo"))
    out = df.groupBy(*keys).agg(*aggs)
    if check_ties:
        ok = F.col("_hi").getField("col2") == -F.col("_lo").getField("col2")
        msg = F.concat(F.lit(f"two different rows share the key and {order_col}: "),
                       F.to_json(F.struct(*[F.col(k) for k in keys])))
        out = out.withColumn("_top", F.when(ok, F.col("_top")).otherwise(F.raise_error(msg)))
    fields = {c: F.col("_top").getField(c) for c in [order_col] + others}
    return out.select(*[F.col(c) if c in keys else fields[c].alias(c) for c in df.columns])


def one_per_key(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """One row per key where all copies of a key are identical."""
    return df.dropDuplicates(list(keys))
