"""Data-quality rules as Spark jobs: nulls, duplicate keys, domains, orphans.

Each check returns violations as rows (an empty result means the rule
holds); counting them is one aggregate, never a driver-side loop.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def check_not_null(df: DataFrame, table: str, cols: Sequence[str]) -> DataFrame:
    """Nulls per required column in one pass: (table_name, column_name, n_null)."""
    agg = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in cols])
    return (agg.unpivot([], list(cols), "column_name", "n_null")
            .select(F.lit(table).alias("table_name"), "column_name", "n_null"))


def check_unique(df: DataFrame, table: str, keys: Sequence[str]) -> DataFrame:
    """Key values held by more than one row (nulls ignored).

    Output: table_name, key_columns, key_value (text; composite keys as a
    JSON array), n_rows.
    """
    keys = list(keys)
    not_null = F.lit(True)
    for k in keys:
        not_null = not_null & F.col(k).isNotNull()
    present = df.filter(not_null)
    g = present.groupBy(*keys).agg(F.count(F.lit(1)).alias("n_rows")).filter(F.col("n_rows") > 1)
    value = (F.col(keys[0]).cast("string") if len(keys) == 1
             else F.to_json(F.array(*[F.col(k).cast("string") for k in keys])))
    return g.select(F.lit(table).alias("table_name"), F.lit(",".join(keys)).alias("key_columns"),
                    value.alias("key_value"), "n_rows")


@dataclass(frozen=True)
class DomainRule:
    """A rule on one column: allowed values and/or a maximum length."""

    name: str
    column: str
    allowed: tuple[str, ...] | None = None
    max_length: int | None = None

    def failing(self) -> Column:
        c = F.col(self.column)
        bad = F.lit(False)
        if self.allowed is not None:
            bad = bad | ~c.isin(*self.allowed)
        if self.max_length is not None:
            bad = bad | (F.length(c) > self.max_length)
        return c.isNotNull() & bad


def check_domain(df: DataFrame, table: str, key: str, rules: Sequence[DomainRule]) -> DataFrame:
    """One row per failing row and rule: (table_name, row_key, rule, bad_value).

    All rules are tested in one scan; failures are exploded from an array.
    """
    fails = F.filter(
        F.array(*[F.when(r.failing(), F.struct(F.lit(r.name).alias("rule"),
                                                F.col(r.column).cast("string").alias("bad_value")))
                  for r in rules]),
        lambda x: x.isNotNull())
    return (df.select(F.col(key).cast("long").alias("row_key"), F.explode(fails).alias("_f"))
            .select(F.lit(table).alias("table_name"), "row_key",
                    F.col("_f.rule").alias("rule"), F.col("_f.bad_value").alias("bad_value")))


def check_foreign_key(child: DataFrame, child_table: str, child_id: str, column: str,
                      parent: DataFrame, parent_key: str) -> DataFrame:
    """Non-null references with no parent: (child_table, child_column, orphan_value, n_rows).

    Children are reduced to distinct (id, reference) pairs and then to
    distinct references with counts before the anti-join, so a reference
    held by many rows is one row on each side of the join.
    """
    refs = (child.select(child_id, F.col(column).alias("_ref")).filter(F.col("_ref").isNotNull())
            .distinct().groupBy("_ref").agg(F.count(F.lit(1)).alias("n_rows")))
    parents = parent.select(F.col(parent_key).alias("_ref")).distinct()
    return (refs.join(parents, "_ref", "left_anti")
            .select(F.lit(child_table).alias("child_table"), F.lit(column).alias("child_column"),
                    F.col("_ref").cast("long").alias("orphan_value"), "n_rows"))


def union_all(parts: Sequence[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
