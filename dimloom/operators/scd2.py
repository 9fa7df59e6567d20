"""Type 2 history: building versions, detecting changes, merging a day.

Parquet has no ``MERGE``; the next dimension is computed as a DataFrame
from the current one and a snapshot, then written as a new version.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dimloom.operators.calendar import CALENDAR_START, OPEN_END
from dimloom.operators.keys import dense_keys, max_key

# Customer attributes whose changes open a new version.
CUSTOMER_TRACKED = ("msisdn", "region", "customer_type")


def _same(tracked: Sequence[str], left: str, right: str) -> Column:
    """Null-safe equality of every tracked column between two structs."""
    out = F.lit(True)
    for c in tracked:
        out = out & F.col(left).getField(c).eqNullSafe(F.col(right).getField(c))
    return out


def versions_from_history(rows: DataFrame, key: str, tracked: Sequence[str],
                          order_col: str, day_col: str,
                          history_start: dt.date = CALENDAR_START,
                          open_end: dt.date = OPEN_END,
                          check_cols: Sequence[str] = ()) -> DataFrame:
    """Type 2 versions from every delivered row of an entity.

    ``rows`` holds cleaned rows with ``key``, the tracked columns,
    ``order_col`` (when the source changed the record) and ``day_col`` (the
    load day that delivered it).  On each load day the state is the tracked
    columns of the row with the greatest ``order_col`` delivered on or
    before that day, so late rows older than an applied one change nothing.
    A version is a maximal run of load days with equal state (null equals
    null).  The first version starts at ``history_start``, later ones on the
    day their state first appears; the last stays open.

    Rows are first reduced to one per key and load day, so each window
    partition is bounded by the number of load days, not by deliveries.
    When two rows of a key share the greatest ``order_col`` seen so far but
    differ in ``check_cols`` (plus the tracked columns), that day's snapshot
    would hold two rows for the key, and the job fails.
    """
    tracked = list(tracked)
    guard = list(dict.fromkeys([*tracked, *check_cols]))
    h = F.hash(*[F.col(c) for c in guard]).cast("long")
    day_best = rows.groupBy(key, day_col).agg(
        F.max(F.struct(F.col(order_col), *[F.col(c) for c in tracked])).alias("_best"),
        F.max(F.struct(F.col(order_col), h.alias("h"))).alias("_hi"),
        F.max(F.struct(F.col(order_col), (-h).alias("h"))).alias("_lo"))
    w = Window.partitionBy(key).orderBy(day_col)
    upto = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    running = day_best.select(
        key, day_col,
        F.max("_best").over(upto).alias("_state"),
        F.max("_hi").over(upto).alias("_hi"),
        F.max("_lo").over(upto).alias("_lo"),
        F.row_number().over(w).alias("_rn"),
        F.lag(F.max("_best").over(upto)).over(w).alias("_prev"))
    tie_ok = F.col("_hi").getField("h") == -F.col("_lo").getField("h")
    running = running.withColumn("_rn", F.when(tie_ok, F.col("_rn")).otherwise(F.raise_error(F.concat(
        F.lit("two different rows in one snapshot for "), F.col(key).cast("string")))))
    starts = running.filter((F.col("_rn") == 1) | ~_same(tracked, "_state", "_prev"))
    nxt = F.lead(F.col(day_col)).over(w)
    versions = starts.select(
        F.col(key),
        *[F.col("_state").getField(c).alias(c) for c in tracked],
        F.when(F.col("_rn") == 1, F.lit(history_start)).otherwise(F.col(day_col)).alias("effective_from"),
        F.coalesce(F.date_sub(nxt, 1), F.lit(open_end)).alias("effective_to"),
        nxt.isNull().alias("is_current"),
    )
    return versions


def keep_history(published: DataFrame, rebuilt: DataFrame, since: dt.date, key: str,
                 tracked: Sequence[str], open_end: dt.date = OPEN_END) -> DataFrame:
    """Published versions up to ``since``, rebuilt ones from that day on.

    ``since`` is the last load day of the published versions, which say what
    held before it even if the feed no longer reaches back that far.  Keys
    that the rebuilt versions lack keep theirs whole.  A feed must hold the newest
    row of every key it mentions; its first version may start earlier than it
    is known from, and then only continues the published one.
    """
    cols = [key, *tracked, "effective_from", "effective_to"]
    day = F.lit(since)
    again = published.select(key).distinct().withColumn("_old", F.lit(True))
    renewed = rebuilt.select(key).distinct().withColumn("_new", F.lit(True))
    before = published.select(*cols).join(renewed, key, "left").filter(
        F.col("_new").isNull() | (F.col("effective_from") < day)).select(*cols)
    after = rebuilt.select(*cols).join(again, key, "left").filter(
        F.col("_old").isNull() | (F.col("effective_to") >= day)).withColumn(
        "effective_from", F.when(F.col("_old").isNull(), F.col("effective_from")).otherwise(
            F.greatest("effective_from", day))).select(*cols)
    order = Window.partitionBy(key).orderBy("effective_from")
    state = F.struct(*tracked)
    starts = before.unionByName(after).withColumn("_last", F.lag(state).over(order)).filter(
        F.col("_last").isNull() | ~F.col("_last").eqNullSafe(state))
    following = F.lead("effective_from").over(order)
    return starts.select(key, *tracked, "effective_from",
                         F.coalesce(F.date_sub(following, 1), F.lit(open_end)).alias("effective_to"),
                         following.isNull().alias("is_current"))


def number_versions(versions: DataFrame, key: str, sk_col: str, start_after: int = 0) -> DataFrame:
    """Dense version keys in (key, effective_from) order."""
    out = dense_keys(versions, [key, "effective_from"], sk_col, start_after)
    return out.select(sk_col, *[c for c in versions.columns])


def detect_changes(current: DataFrame, snapshot: DataFrame, key: str,
                   tracked: Sequence[str]) -> DataFrame:
    """Label each snapshot row new, changed or unchanged against current versions.

    Output: key, ``change_type`` and ``changed_columns`` (the differing
    tracked columns in declaration order; empty unless changed).
    """
    tracked = list(tracked)
    cur = current.select(F.col(key), F.struct(*[F.col(c) for c in tracked]).alias("_cur"))
    snap = snapshot.select(F.col(key), F.struct(*[F.col(c) for c in tracked]).alias("_new"))
    joined = snap.join(cur, key, "left")
    diffs = F.filter(
        F.array(*[F.when(~F.col("_cur").getField(c).eqNullSafe(F.col("_new").getField(c)), F.lit(c))
                  for c in tracked]),
        lambda x: x.isNotNull())
    change_type = (F.when(F.col("_cur").isNull(), F.lit("new"))
                   .when(F.size(diffs) > 0, F.lit("changed"))
                   .otherwise(F.lit("unchanged")))
    return joined.select(
        F.col(key),
        change_type.alias("change_type"),
        F.when(F.col("_cur").isNull(), F.array().cast("array<string>")).otherwise(diffs)
        .alias("changed_columns"))


def merge_day(dim: DataFrame, snapshot: DataFrame, load_day: dt.date, key: str,
              tracked: Sequence[str], sk_col: str,
              history_start: dt.date = CALENDAR_START,
              open_end: dt.date = OPEN_END,
              start_after: int | None = None) -> DataFrame:
    """Apply one load day's snapshot to a type 2 dimension.

    - no current version: insert version 1 from ``history_start``;
    - tracked columns equal: keep;
    - differ: close the current version at ``load_day - 1`` and open a new
      one from ``load_day``; when the current version began on
      ``load_day`` it is replaced in place and keeps its key;
    - key absent from the snapshot: keep;
    - ``load_day`` before the current version began: fail.

    Existing keys never change; new versions are numbered above the
    previous maximum (``start_after``, read from ``dim`` when not given).
    Applying the same snapshot twice changes nothing.
    """
    base = max_key(dim, sk_col) if start_after is None else start_after
    merged = merged_versions(dim, snapshot, load_day, key, tracked, sk_col, history_start, open_end)
    opened = dense_keys(merged.filter(F.col(sk_col).isNull()).drop(sk_col), [key, "effective_from"],
                        sk_col, start_after=base)
    return merged.filter(F.col(sk_col).isNotNull()).unionByName(opened)


def merged_versions(dim: DataFrame, snapshot: DataFrame, load_day: dt.date, key: str,
                    tracked: Sequence[str], sk_col: str, history_start: dt.date = CALENDAR_START,
                    open_end: dt.date = OPEN_END) -> DataFrame:
    """The rows of :func:`merge_day`, new versions still without a key.

    The dimension is read once and meets only the snapshot, which a day keeps small.
    """
    tracked = list(tracked)
    cols = [sk_col, key, *tracked, "effective_from", "effective_to", "is_current"]
    day, end = F.lit(load_day), F.lit(open_end)
    snap = snapshot.select(key, F.struct(*tracked).alias("_new"))
    changed = F.col("is_current") & F.col("_new").isNotNull() & ~F.struct(*tracked).eqNullSafe(F.col("_new"))
    began = F.col("effective_from")
    changed = F.when(changed & (began > day), F.raise_error(F.concat(
        F.lit("load day is before the current version of "), F.col(key).cast("string"))).cast("boolean")
    ).otherwise(changed)

    def version(sk: Column, state: str | None, since: Column, to: Column, current: Column) -> Column:
        values = [F.col(state).getField(c) if state else F.col(c) for c in tracked]
        return F.struct(*[v.alias(c) for v, c in zip(
            [sk, F.col(key), *values, since, to, current], cols, strict=True)])

    sk = F.col(sk_col)
    new_key = F.lit(None).cast(dim.schema[sk_col].dataType)
    kept = version(sk, None, began, F.col("effective_to"), F.col("is_current"))
    replaced = version(sk, "_new", began, F.col("effective_to"), F.col("is_current"))
    closed = version(sk, None, began, F.date_sub(day, 1), F.lit(False))
    opened = version(new_key, "_new", day, end, F.lit(True))
    known = dim.select(*cols).join(snap, key, "left").withColumn("_changed", changed).select(F.explode(
        F.when(~F.col("_changed"), F.array(kept)).when(began == day, F.array(replaced))
        .otherwise(F.array(closed, opened))).alias("_v")).select("_v.*")
    unseen = snap.join(dim.filter("is_current").select(key), key, "left_anti").select(
        version(new_key, "_new", F.lit(history_start), end, F.lit(True)).alias("_v")).select("_v.*")
    return known.unionByName(unseen)
