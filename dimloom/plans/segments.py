"""Customer segments by how they use the network."""

from __future__ import annotations

import datetime as dt

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dimloom.operators.sizing import broadcast_if_small
from dimloom.plans.dimensions import CATALOGUE_ROWS
from dimloom.plans.model import Warehouse
from dimloom.plans.reports import active_as_of
from dimloom.session import stored

AS_OF = dt.date(2025, 9, 10)
USAGE_DAYS = 90
SEGMENTS = 5
SEED = 42
MEASURES = {"minutes": ("MIN",), "data_mb": ("MB",), "messages": ("SMS", "MMS")}

# Coordinates are whole millionths, so their sums are exact and equal in any order.
UNIT = 1_000_000
# Starting points are searched on cells a quarter wide.  The greatest sum a column can hold
# is below e^35, so there are at most 140 cells a side, however many customers there are.
CELL = UNIT // 4
STARTS = 30
# Centres are settled once none moves further than this.
SETTLED = UNIT // 500


def usage_by_measure(records: DataFrame, services: DataFrame, customers: DataFrame,
                     as_of: dt.date = AS_OF, days: int = USAGE_DAYS) -> DataFrame:
    """Minutes, megabytes and messages of every given customer in the ``days`` before ``as_of``."""
    used = F.to_date("usage_start")
    units = broadcast_if_small(services.select("service_id", "unit_of_measure"), CATALOGUE_ROWS)
    sums = [F.coalesce(F.sum(F.when(F.col("unit_of_measure").isin(*kinds), F.col("quantity"))), F.lit(0))
            .cast("decimal(18,3)").alias(name) for name, kinds in MEASURES.items()]
    return records.filter((used < F.lit(as_of)) & (used >= F.date_sub(F.lit(as_of), days))).join(
        units, "service_id").groupBy("customer_id").agg(*sums).join(
        customers.select("customer_id"), "customer_id", "left_semi")


def _nearest(point: list[Column], centres: np.ndarray) -> tuple[Column, Column]:
    """Number of the nearest centre (from 1, the first of equals) and the squared distance to it."""
    best = F.least(*[F.struct(
        sum(((p - F.lit(float(c))) * (p - F.lit(float(c))) for p, c in zip(point, centre)), F.lit(0.0)).alias("d"),
        F.lit(i + 1).alias("n")) for i, centre in enumerate(centres)], F.lit(None).cast("struct<d:double,n:int>"))
    return best["n"], best["d"]


def _starting_centres(cells: np.ndarray, weights: np.ndarray, k: int, seed: int) -> np.ndarray:
    """The best of many seeded k-means runs over weighted cells; fewer than ``k`` if there are fewer cells."""
    rng, best, least = np.random.default_rng(seed), cells[:0], np.inf
    for _ in range(STARTS):
        centres = cells[rng.choice(len(cells), 1, p=weights / weights.sum())]
        gaps = ((cells - centres[0]) ** 2).sum(1)
        while len(centres) < k and gaps.any():  # far cells are likelier to become the next centre
            pull = gaps * weights
            centres = np.vstack([centres, cells[rng.choice(len(cells), p=pull / pull.sum())]])
            gaps = np.minimum(gaps, ((cells - centres[-1]) ** 2).sum(1))
        cost = np.inf
        while True:
            far = np.stack([((cells - c) ** 2).sum(1) for c in centres])
            own, now = far.argmin(0), float((far.min(0) * weights).sum())
            if now >= cost * (1 - 1e-6):
                break
            cost, size = now, np.bincount(own, weights, len(centres))
            sums = np.stack([np.bincount(own, weights * axis, len(centres)) for axis in cells.T], 1)
            centres = np.where(size[:, None] > 0, sums / np.maximum(size, 1)[:, None], centres)
        if cost < least:
            best, least = centres, cost
    return best


def usage_segments(usage: DataFrame, k: int = SEGMENTS, seed: int = SEED) -> DataFrame:
    """Segment 1 to ``k`` of every customer by k-means over the logarithms of its usage.

    ``usage`` has a customer id and the columns of ``MEASURES``; negative sums
    count as 0.  Starting centres come from counts of customers per
    cell of a grid, whose size does not grow with the customers.  Spark then moves the
    centres over all customers until they settle; each pass returns one row per
    segment.  Equal usage shares a segment, and the same seed gives the same
    segments however the rows are spread.  A segment is empty only if there
    are fewer than ``k`` different points.
    """
    axes = [f"_{name}" for name in MEASURES]
    points = stored(usage.select("*", *[
        F.round(F.log1p(F.greatest(F.col(name), F.lit(0)).cast("double")) * UNIT).cast("long").alias(axis)
        for name, axis in zip(MEASURES, axes)]), "usage-points")
    point = [F.col(a) for a in axes]
    grid = points.groupBy(*[F.floor(p / CELL).alias(f"c{i}") for i, p in enumerate(point)]).agg(
        F.count(F.lit(1)).alias("n"), *[F.sum(p).alias(a) for p, a in zip(point, axes)]).collect()
    if not grid:
        return usage.withColumn("segment", F.lit(None).cast("int"))
    cells = np.array([[r[a] / r["n"] for a in axes] for r in sorted(grid)])
    centres = _starting_centres(cells, np.array([float(r["n"]) for r in sorted(grid)]), k, seed)
    while True:
        number, distance = _nearest(point, centres)
        found = points.select(number.alias("segment"), distance.alias("d"), *axes).groupBy("segment").agg(
            F.count(F.lit(1)).alias("n"), *[F.sum(a).alias(a) for a in axes],
            F.max(F.struct("d", *axes)).alias("farthest")).collect()
        moved = np.array([[r[a] / r["n"] for a in axes] for r in sorted(found)])
        farthest = max(r["farthest"] for r in found)
        if len(moved) < k and farthest["d"] > 1:  # a free segment starts at the point that fits worst
            centres = np.vstack([moved, [farthest[a] for a in axes]])
        elif len(moved) == len(centres) and np.abs(moved - centres).max() <= SETTLED:
            break
        else:
            centres = moved
    return points.select(*usage.columns, number.alias("segment"))


def run_usage_segments(spark: SparkSession, source_dir: str) -> DataFrame:
    w = Warehouse.from_dir(spark, source_dir)
    return usage_segments(usage_by_measure(w.clean_cdr, w.feeds.network_service, active_as_of(w.clean_customer, AS_OF)))
