"""Joins on a key plus a date range.

Both joins keep the equality key, so Spark plans a sort-merge (or
broadcast) equi-join with a residual range filter, never a nested loop.
AQE splits a skewed key's partition on the larger side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def point_in_time_join(facts: DataFrame, dim: DataFrame, key: str, date_col: str,
                       from_col: str = "effective_from", to_col: str = "effective_to",
                       how: str = "inner") -> DataFrame:
    """Attach the version with equal key and ``from <= date <= to``."""
    d = dim.withColumnRenamed(key, "_dim_key")
    cond = ((facts[key] == d["_dim_key"])
            & (d[from_col] <= facts[date_col]) & (facts[date_col] <= d[to_col]))
    return facts.join(d, cond, how).drop("_dim_key")


def sliced_interval_join(facts: DataFrame, intervals: DataFrame, key: str, date_col: str,
                         start_col: str, end_col: str, how: str = "inner") -> DataFrame:
    """Attach every interval with equal key and ``start <= date <= end``, an open (null) end included.

    Both sides meet by key and month: an interval is copied into the months
    it shares with the facts, and a date lies in one month only, so no match
    occurs twice.  The facts of one key are so spread over its months instead
    of being tested in one task against all its intervals.
    """
    first, last = facts.agg(F.min(date_col), F.max(date_col)).first()
    end = F.coalesce(F.least(F.col(end_col), F.lit(last)), F.lit(last))
    shared = intervals.withColumn("_from", F.greatest(F.col(start_col), F.lit(first))).withColumn(
        "_to", end).filter(F.col("_from") <= F.col("_to"))
    by_month = shared.withColumn("_iv_month", F.explode(F.sequence(
        F.trunc("_from", "month"), F.trunc("_to", "month"), F.expr("INTERVAL 1 MONTH")))).drop(
        "_from", "_to").withColumnRenamed(key, "_iv_key")
    dated = facts.withColumn("_month", F.trunc(date_col, "month"))
    date = dated[date_col]
    cond = ((dated[key] == by_month["_iv_key"]) & (dated["_month"] == by_month["_iv_month"])
            & (by_month[start_col] <= date) & (by_month[end_col].isNull() | (date <= by_month[end_col])))
    return dated.join(by_month, cond, how).drop("_iv_key", "_iv_month", "_month")


def open_interval_join(facts: DataFrame, intervals: DataFrame, key: str, date_col: str,
                       start_col: str = "start_date", end_col: str = "end_date",
                       how: str = "inner") -> DataFrame:
    """Attach every interval with equal key, ``date >= start`` and ``date <= end``
    or an open (null) end."""
    return sliced_interval_join(facts, intervals, key, date_col, start_col, end_col, how)
