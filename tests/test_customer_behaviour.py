"""Overlapping calls, monthly snapshots and usage segments on small made-up rows."""

from __future__ import annotations

import datetime as dt
import random
from decimal import Decimal

import numpy as np
from pyspark.sql import functions as F

from dimloom.operators.intervals import overlapping_spans
from dimloom.plans import segments, snapshots
from dimloom.plans.model import Warehouse
from dimloom.session import scratch_path
from dimloom.sources.feeds import Feeds
from dimloom.sources.store import WarehouseStore, replace_table

T, D = dt.datetime, dt.date
SPANS = "customer_id long, cdr_id long, service_id long, usage_start timestamp_ntz, usage_end timestamp_ntz"
USAGE = "customer_id long, minutes decimal(18,3), data_mb decimal(18,3), messages decimal(18,3)"


def pairs(spark, rows) -> list[tuple]:
    found = overlapping_spans(spark.createDataFrame(rows, SPANS), "customer_id", "cdr_id", "usage_start", "usage_end",
                              carry=("service_id",))
    assert found.columns == ["customer_id", "first_id", "second_id", "first_service_id", "second_service_id",
                             "overlap_start", "overlap_end"]
    return sorted(map(tuple, found.collect()))


def test_overlaps_equal_brute_force_for_spans_of_any_length(spark):
    rng, rows = random.Random(4), []
    for i in range(700):
        begin = T(2025, 3, 30) + dt.timedelta(minutes=rng.randrange(6000))
        length = rng.choice([0, 5, 30, 119, 120, 121, 1440, 100_000]) if i % 9 == 0 else rng.randrange(-1, 30)
        # Half of all spans belong to one customer.
        rows.append((1 if i % 2 else i % 12, i, i % 3, begin, begin + dt.timedelta(minutes=length)))
    rows += [(1, 900, 1, T(2025, 4, 1), None), (None, 901, 1, T(2025, 4, 1), T(2025, 4, 2))]
    valid = [r for r in rows if r[0] is not None and r[4] and r[4] > r[3]]
    want = sorted((a[0], a[1], b[1], a[2], b[2], b[3], min(a[4], b[4])) for a in valid for b in valid
                  if a[0] == b[0] and (a[3], a[1]) < (b[3], b[1]) and b[3] < a[4])
    assert pairs(spark, rows) == want and len(want) > 500


def test_spans_that_only_touch_do_not_overlap(spark):
    rows = [(1, 1, 1, T(2025, 5, 1, 23), T(2025, 5, 2)), (1, 2, 1, T(2025, 5, 2), T(2025, 5, 2, 1)),
            (2, 3, 1, T(2025, 5, 1, 23), T(2025, 5, 2, 0, 0, 1)), (2, 4, 2, T(2025, 5, 2), T(2025, 5, 2, 1))]
    assert pairs(spark, rows) == [(2, 3, 4, 1, 2, T(2025, 5, 2), T(2025, 5, 2, 0, 0, 1))]
    assert pairs(spark, []) == []


def test_renewed_months_leave_earlier_folders(spark, sf_small):
    w = Warehouse(Feeds(spark, sf_small))
    store = WarehouseStore(spark, scratch_path(spark, "snapshot-test"))
    first = replace_table(snapshots.customer_months(w, D(2025, 5, 1)), snapshots.TABLE, "month", store)
    before, want = store.latest().tables[snapshots.TABLE], sorted(map(str, first.collect()))
    after = snapshots.renew_months(store, w, D(2025, 8, 1)).tables[snapshots.TABLE]
    assert set(after.months) == {"202505", "202506", "202507", "202508", "202509"}
    assert {m for m in after.months if after.months[m] != before.months[m]} == {"202508", "202509"}
    assert sorted(map(str, store.read_table(after).collect())) == want


def logs(rows) -> np.ndarray:
    return np.log1p(np.maximum(np.array([[float(x) for x in r[1:4]] for r in rows]), 0))


def test_segments_find_the_groups_at_any_partitioning(spark):
    rng = random.Random(3)
    kinds = [(0, 0, 5), (300, 0, 0), (2, 90_000, 0), (500, 40, 400), (0, 3, 0)]
    rows = [(i, *[Decimal(round(x * rng.uniform(0.7, 1.4), 3)).quantize(Decimal("0.001")) for x in kinds[i % 5]])
            for i in range(600)]
    usage = spark.createDataFrame(rows, USAGE)
    found = {r.customer_id: r.segment for r in segments.usage_segments(usage.repartition(3)).collect()}
    assert len({(i % 5, s) for i, s in found.items()}) == 5 and set(found.values()) == {1, 2, 3, 4, 5}
    again = segments.usage_segments(usage.repartition(11, F.col("minutes"))).collect()
    assert {r.customer_id: r.segment for r in again} == found


def test_points_lie_by_their_own_mean(spark, sf_small):
    rows = segments.run_usage_segments(spark, sf_small).collect()
    points, own = logs(rows), np.array([r.segment for r in rows])
    means = np.stack([points[own == s].mean(0) for s in range(1, 6)])
    far = np.sqrt(((points[:, None] - means[None]) ** 2).sum(2))
    assert (far[np.arange(len(rows)), own - 1] <= far.min(1) + 0.01).all()


def test_few_different_points_and_none(spark):
    close = [(i, Decimal(1000 + i % 3), Decimal(-5), Decimal(0)) for i in range(9)]
    found = {r.customer_id: r.segment for r in segments.usage_segments(spark.createDataFrame(close, USAGE)).collect()}
    assert sorted(set(found.values())) == [1, 2, 3] and all(found[i] == found[i % 3] for i in found)
    assert segments.usage_segments(spark.createDataFrame([], USAGE)).count() == 0
