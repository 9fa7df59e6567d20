"""Surrogate keys: dense numbering at any size, and keys that survive reloads.

A global ``row_number()`` window moves every row into a single task.  Here
rows are range-partitioned on the whole order, sorted, and written with their
partition and place; a row's position is its place plus the rows of the
partitions before it.  The range covers all order columns, so the rows of one
leading value can lie in several tasks, and only one count per partition is
gathered.  Keys that need no order are numbered as the rows come, without
the sort and the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dimloom.session import stored

# monotonically_increasing_id keeps the partition above this many bits for the place in it.
_PLACE_BITS = 33


def row_position(df: DataFrame, order_by: Sequence[str], pos_col: str = "_pos") -> DataFrame:
    """Add ``pos_col``: the 0-based position of each row in a global order.

    ``order_by`` names columns that together are a total order (end with a
    unique column), so the numbering is repeatable.
    """
    return stored_position(df.repartitionByRange(*order_by).sortWithinPartitions(*order_by), pos_col)


def stored_position(df: DataFrame, pos_col: str = "_pos") -> DataFrame:
    """Add ``pos_col``: the 0-based position of each row in the order in which the tasks write them.

    Each row's place is stored with it, so later reads see the same numbers.
    """
    placed = stored(df.withColumn("_place", F.monotonically_increasing_id()), "positions")
    part = F.shiftright("_place", _PLACE_BITS).alias("_part")
    counts = placed.groupBy(part).agg(F.count(F.lit(1)).alias("_n"))
    before = counts.select("_part", (F.sum("_n").over(Window.orderBy("_part")) - F.col("_n"))
                           .alias("_before"))
    return (placed.withColumn("_part", part).join(F.broadcast(before), "_part")
            .withColumn(pos_col, F.col("_before") + F.col("_place")
                        - F.shiftleft("_part", _PLACE_BITS))
            .select(*df.columns, pos_col))


def dense_keys(df: DataFrame, order_by: Sequence[str], sk_col: str,
               start_after: int = 0) -> DataFrame:
    """Number rows 1, 2, ... after ``start_after`` in ``order_by`` order."""
    return row_position(df, order_by, "_pos").withColumn(
        sk_col, (F.lit(int(start_after)) + F.col("_pos") + 1).cast("long")).drop("_pos")


def max_key(df: DataFrame | None, sk_col: str) -> int:
    """Greatest existing key, 0 for no table or an empty one (one scalar)."""
    if df is None:
        return 0
    row = df.agg(F.max(sk_col).alias("m")).first()
    return int(row["m"]) if row and row["m"] is not None else 0


def surrogate_keys(keys: DataFrame, key_cols: Sequence[str], sk_col: str = "sk",
                   existing: DataFrame | None = None) -> DataFrame:
    """Keys for every distinct natural key; existing keys never change.

    ``existing`` holds (key_cols, sk_col) already issued.  Natural keys not
    in it are numbered after its maximum in natural-key order.  Output:
    key_cols, sk_col and ``is_new``.
    """
    key_cols = list(key_cols)
    distinct = keys.select(*key_cols).distinct()
    if existing is None:
        fresh = dense_keys(distinct, key_cols, sk_col)
        return fresh.withColumn("is_new", F.lit(True))
    old = existing.select(*key_cols, sk_col)
    new = distinct.join(old.select(*key_cols), key_cols, "left_anti")
    fresh = dense_keys(new, key_cols, sk_col, start_after=max_key(old, sk_col))
    return (old.withColumn("is_new", F.lit(False))
            .unionByName(fresh.withColumn("is_new", F.lit(True))))


def fill_keys(rows: DataFrame, sk_col: str, start_after: int) -> DataFrame:
    """Give the rows without a key unique ones above ``start_after``; the others keep theirs.

    New keys follow no order and may leave gaps, so the rows are written once
    and neither sorted nor shuffled.
    """
    fresh = F.lit(int(start_after)) + F.col("_pos") + 1
    return stored_position(rows, "_pos").withColumn(
        sk_col, F.coalesce(F.col(sk_col), fresh).cast("long")).drop("_pos")


def missing_keys(sk_col: str, issued: int) -> Column:
    """``sk_col``, or where it is null a key above ``issued`` made of the task and the row's place in it.

    Only for rows that are written as they are numbered: another run of the
    same plan may number them otherwise.
    """
    fresh = F.lit(int(issued) + 1) + F.monotonically_increasing_id()
    return F.coalesce(F.col(sk_col), fresh).cast("long")


def known_keys(rows: DataFrame, natural: Sequence[str], sk_col: str, previous: DataFrame) -> DataFrame:
    """Add ``sk_col`` from the ``previous`` table, null for natural keys that it lacks."""
    return rows.join(previous.select(*natural, sk_col), list(natural), "left")


def lasting_keys(rows: DataFrame, natural: Sequence[str], sk_col: str,
                 previous: DataFrame | None = None, start_after: int | None = None,
                 ordered: bool = True) -> DataFrame:
    """Add ``sk_col``, unique per natural key and unchanged by reloads.

    A row whose natural key is in ``previous`` takes its key from there; the
    others are numbered above the greatest key issued so far, which is
    ``start_after`` where ``previous`` is only a part of the table.  With
    ``ordered`` new keys are gapless in natural-key order; large tables whose
    keys only have to be unique do without, which saves a global sort.
    """
    if previous is None:
        if ordered:
            return dense_keys(rows, natural, sk_col, start_after or 0)
        return fill_keys(rows.withColumn(sk_col, F.lit(None).cast("long")), sk_col, start_after or 0)
    issued = max_key(previous, sk_col) if start_after is None else start_after
    known = known_keys(rows, natural, sk_col, previous)
    if not ordered:
        return fill_keys(known, sk_col, issued)
    known = stored(known, "keyed-rows")
    fresh = dense_keys(known.filter(F.col(sk_col).isNull()).drop(sk_col), natural, sk_col, issued)
    return known.filter(F.col(sk_col).isNotNull()).unionByName(fresh)
