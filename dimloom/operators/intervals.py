"""Overlapping pairs of intervals that share a key, in output-sensitive time.

Time spans meet in time slices (``overlapping_spans``).  Date ranges, which are
long and few, are paired by position (``overlapping_pairs``): a self-join on the key would test every pair of a key's intervals, which
is quadratic for a key with many intervals.  Instead intervals are placed in
one global order (key, start, id); the partners of interval i that start
after it are exactly the consecutive positions P_i+1 .. Q_i, where Q_i is
the last interval of the same key starting on or before i's end.  Q_i is
found by ranking i's end among all starts, using positions only.  Pairs
are then produced by expanding those position ranges (in chunks spread over
tasks) and an equi-join on position, so work grows with the number of
overlapping pairs, not with the square of a group's size.
"""

from __future__ import annotations

import datetime as dt
import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dimloom.operators.calendar import OPEN_END
from dimloom.operators.keys import row_position

# Partner positions expanded per task unit; bounds the output of one row.
PAIR_CHUNK = 4096
# Slice widths of the join of time spans: ten minutes, and twelve times more per level.
SLICE_SECONDS = 600
SLICES_PER_SPAN = 12


def overlapping_pairs(intervals: DataFrame, key: str, id_col: str, start_col: str, end_col: str,
                      open_end: dt.date = OPEN_END, chunk: int = PAIR_CHUNK) -> DataFrame:
    """Pairs (first_id < second_id) of one key whose closed ranges share a day.

    An open (null) end counts as ``open_end``; intervals ending before they
    start cover no day and are skipped.  Output: key, first_id, second_id,
    overlap_days.
    """
    iv = (intervals.select(F.col(key).alias("_k"), F.col(id_col).alias("_id"),
                           F.col(start_col).alias("_s"),
                           F.coalesce(F.col(end_col), F.lit(open_end)).alias("_e"))
          .filter(F.col("_s").isNotNull() & (F.col("_e") >= F.col("_s")) & F.col("_k").isNotNull()))
    starts = row_position(iv, ["_k", "_s", "_id"], "_p")
    # Merge start points (kind 0) and end points (kind 1); a start on the end
    # day sorts first, so it counts as covered.
    points = (iv.select("_k", F.col("_s").alias("_d"), F.lit(0).alias("_kind"), "_id")
              .unionByName(iv.select("_k", F.col("_e").alias("_d"), F.lit(1).alias("_kind"), "_id")))
    merged = (row_position(points, ["_k", "_d", "_kind", "_id"], "_m")
              .filter(F.col("_kind") == 1))
    ends = row_position(iv.select("_k", F.col("_e").alias("_d"), "_id"), ["_k", "_d", "_id"], "_q")
    # Starts at or before i's end (same key or earlier keys), minus one: the last partner position.
    last = (merged.join(ends, ["_k", "_d", "_id"])
            .select("_id", (F.col("_m") - F.col("_q") - 1).alias("_last")))
    firsts = (starts.join(last, "_id").filter(F.col("_last") > F.col("_p"))
              .select(F.col("_k"), F.col("_id").alias("_i"), F.col("_e").alias("_ei"),
                      F.col("_p"), F.col("_last")))
    chunks = (firsts.withColumn("_lo", F.explode(F.sequence(F.col("_p") + 1, F.col("_last"),
                                                            F.lit(chunk).cast("long"))))
              .repartition("_i", "_lo"))
    partner_pos = chunks.withColumn(
        "_pj", F.explode(F.sequence(F.col("_lo"), F.least(F.col("_lo") + chunk - 1, F.col("_last")))))
    partners = starts.select(F.col("_p").alias("_pj"), F.col("_id").alias("_j"),
                             F.col("_s").alias("_sj"), F.col("_e").alias("_ej"))
    pairs = partner_pos.join(partners, "_pj")
    return pairs.select(
        F.col("_k").alias(key),
        F.least("_i", "_j").alias("first_id"), F.greatest("_i", "_j").alias("second_id"),
        (F.datediff(F.least("_ei", "_ej"), F.col("_sj")) + 1).cast("int").alias("overlap_days"))


def _seconds(at: Column) -> Column:
    """Seconds since 1970 on the timestamp's own clock, in any session time zone."""
    return (F.datediff(F.to_date(at), F.lit(dt.date(1970, 1, 1))).cast("long") * 86400
            + F.hour(at) * 3600 + F.minute(at) * 60 + F.second(at))


def overlapping_spans(spans: DataFrame, key: str, id_col: str, start_col: str, end_col: str,
                      carry: tuple[str, ...] = ()) -> DataFrame:
    """Pairs of time spans of one key that share some time.

    A span lasts from its start up to, but not at, its end; one without an end
    after its start, or without a key, is left out.  ``first`` starts earlier, at equal
    starts it has the smaller id.  Output: key, first_id, second_id, first_ and
    second_ of every ``carry`` column, overlap_start, overlap_end.

    A later start always lies inside the earlier span.  So spans are copied
    into the time slices they cover, and starts meet them by key and slice: each
    pair meets once, and a key with very many spans is spread over its
    slices.  Longer spans use wider slices, so no span is copied more than
    about a dozen times however long it lasts.
    """
    begins, ends = _seconds(F.col(start_col)), _seconds(F.col(end_col))
    valid = spans.filter((F.col(end_col) > F.col(start_col)) & F.col(key).isNotNull())
    steps = F.floor(F.log(F.greatest((ends - begins) / SLICE_SECONDS, F.lit(1.0))) / math.log(SLICES_PER_SPAN))
    sides = {
        side: valid.select(F.col(key).alias(f"{side}_key"), F.col(id_col).alias(f"{side}_id"),
                           *[F.col(c).alias(f"{side}_{c}") for c in carry],
                           F.col(start_col).alias(f"{side}_start"), F.col(end_col).alias(f"{side}_end"),
                           begins.alias(f"{side}_from"), ends.alias(f"{side}_to"), steps.cast("int").alias(f"{side}_level"))
        for side in ("first", "second")}

    def width(level: Column) -> Column:
        return F.lit(SLICE_SECONDS) * F.pow(F.lit(SLICES_PER_SPAN), level)

    # A dozen levels would span longer than any calendar; usually one or two occur.
    levels = sorted(r[0] for r in sides["first"].select("first_level").distinct().collect())
    covering = sides["first"].withColumn("slice", F.explode(F.sequence(
        F.floor(F.col("first_from") / width(F.col("first_level"))),
        F.floor(F.col("first_to") / width(F.col("first_level"))))))
    starting = sides["second"].withColumn(
        "level", F.explode(F.array(*[F.lit(n) for n in levels]).cast("array<int>"))).withColumn(
        "second_slice", F.floor(F.col("second_from") / width(F.col("level"))))
    met = covering.join(starting, (F.col("first_key") == F.col("second_key")) & (F.col("slice") == F.col("second_slice"))
                        & (F.col("first_level") == F.col("level")) & (F.col("second_start") < F.col("first_end"))
                        & (F.struct("first_start", "first_id") < F.struct("second_start", "second_id")))
    return met.select(F.col("first_key").alias(key), "first_id", "second_id",
                      *[f"{side}_{c}" for c in carry for side in ("first", "second")],
                      F.col("second_start").alias("overlap_start"),
                      F.least("first_end", "second_end").alias("overlap_end"))
