"""Operators on small hand-built rows, edge cases and laws.

All customers, phone numbers and amounts below are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import itertools
import random
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from dimloom.operators.calendar import dim_date, fiscal_calendar
from dimloom.operators.dedup import latest_per_key
from dimloom.operators.intervals import overlapping_pairs
from dimloom.operators.keys import dense_keys, surrogate_keys
from dimloom.operators.quality import DomainRule, check_domain, check_foreign_key, check_unique
from dimloom.operators.sampling import random_pick
from dimloom.operators.scd2 import CUSTOMER_TRACKED, merge_day, versions_from_history
from dimloom.plans.billing import billing_periods
from dimloom.plans.cleanse import cleanse_billing

D = dt.date
TS = dt.datetime


def test_dense_keys_equal_row_number_at_any_partitioning(spark):
    rnd = random.Random(7)
    keys = [(rnd.randrange(10**9), rnd.randrange(5)) for _ in range(3000)]
    keys = list(dict.fromkeys(keys))
    base = spark.createDataFrame(keys, "a long, b long")
    want = sorted((a, b, i + 1) for i, (a, b) in enumerate(sorted(keys)))
    for parts in (1, 7, 16):
        got = dense_keys(base.repartition(parts), ["a", "b"], "sk")
        assert sorted(tuple(r) for r in got.collect()) == want


def test_dense_keys_after_an_offset(spark):
    df = spark.createDataFrame([(3,), (1,), (2,)], "k long")
    got = dense_keys(df, ["k"], "sk", start_after=10)
    assert sorted(tuple(r) for r in got.collect()) == [(1, 11), (2, 12), (3, 13)]


def test_surrogate_keys_keep_existing_and_number_new_above_max(spark):
    existing = spark.createDataFrame([(5, 1), (9, 2)], "k long, sk long")
    keys = spark.createDataFrame([(9,), (1,), (5,), (7,), (7,)], "k long")
    got = {r["k"]: (r["sk"], r["is_new"]) for r in surrogate_keys(keys, ["k"], "sk", existing).collect()}
    assert got == {5: (1, False), 9: (2, False), 1: (3, True), 7: (4, True)}


def test_latest_per_key_picks_greatest_and_checks_ties(spark):
    df = spark.createDataFrame(
        [(1, TS(2024, 1, 1), "a"), (1, TS(2024, 2, 1), "b"), (2, TS(2024, 1, 1), None),
         (2, TS(2024, 1, 1), None)], "k long, t timestamp_ntz, v string")
    got = sorted(tuple(r) for r in latest_per_key(df, ["k"], "t", check_ties=True).collect())
    assert got == [(1, TS(2024, 2, 1), "b"), (2, TS(2024, 1, 1), None)]
    clash = df.union(spark.createDataFrame([(1, TS(2024, 2, 1), "c")], df.schema))
    with pytest.raises(Exception, match="share the key"):
        latest_per_key(clash, ["k"], "t", check_ties=True).collect()


def _history(spark, rows):
    return spark.createDataFrame(
        rows, "customer_id long, msisdn string, region string, customer_type string, "
              "last_updated timestamp_ntz, load_day date")


def _versions(spark, rows):
    v = versions_from_history(_history(spark, rows), "customer_id", CUSTOMER_TRACKED,
                              "last_updated", "load_day")
    return sorted((r["customer_id"], r["region"], r["effective_from"], r["effective_to"], r["is_current"])
                  for r in v.collect())


def test_region_move_opens_a_version_on_the_load_day(spark):
    got = _versions(spark, [
        (1, "700", "Dar", "Prepaid", TS(2020, 5, 1, 9), D(2020, 5, 2)),
        (1, "700", "Khara", "Prepaid", TS(2024, 1, 15, 8), D(2024, 1, 15))])
    assert got == [(1, "Dar", D(2020, 1, 1), D(2024, 1, 14), False),
                   (1, "Khara", D(2024, 1, 15), D(9999, 12, 31), True)]


def test_same_state_again_or_name_only_change_makes_no_version(spark):
    got = _versions(spark, [
        (1, "700", "Dar", "Prepaid", TS(2020, 5, 1), D(2020, 5, 2)),
        (1, "700", "Dar", "Prepaid", TS(2021, 3, 1), D(2021, 3, 2))])
    assert got == [(1, "Dar", D(2020, 1, 1), D(9999, 12, 31), True)]


def test_two_moves_on_one_day_keep_the_latest(spark):
    got = _versions(spark, [
        (1, "700", "Dar", "Prepaid", TS(2020, 5, 1), D(2020, 5, 2)),
        (1, "700", "Zirah", "Prepaid", TS(2024, 1, 15, 8), D(2024, 1, 15)),
        (1, "700", "Khara", "Prepaid", TS(2024, 1, 15, 9), D(2024, 1, 15))])
    assert [g[1] for g in got] == ["Dar", "Khara"]


def test_late_row_older_than_applied_changes_nothing(spark):
    got = _versions(spark, [
        (1, "700", "Dar", "Prepaid", TS(2020, 5, 1), D(2020, 5, 2)),
        (1, "700", "Khara", "Prepaid", TS(2024, 1, 15), D(2024, 1, 15)),
        (1, "700", "Zirah", "Prepaid", TS(2023, 6, 1), D(2024, 2, 1))])
    assert [g[1] for g in got] == ["Dar", "Khara"]


def test_null_equals_null_in_tracked_columns(spark):
    got = _versions(spark, [
        (1, None, None, "Prepaid", TS(2020, 5, 1), D(2020, 5, 2)),
        (1, None, None, "Prepaid", TS(2021, 5, 1), D(2021, 5, 2))])
    assert len(got) == 1


def test_two_different_rows_in_one_snapshot_fail(spark):
    rows = _history(spark, [
        (1, "700", "Dar", "Prepaid", TS(2020, 5, 1), D(2020, 5, 2)),
        (1, "700", "Khara", "Prepaid", TS(2020, 5, 1), D(2020, 5, 2))])
    v = versions_from_history(rows, "customer_id", CUSTOMER_TRACKED, "last_updated", "load_day")
    with pytest.raises(Exception, match="two different rows"):
        v.collect()


DIM_SCHEMA = ("cust_sk long, customer_id long, msisdn string, region string, customer_type string, "
              "effective_from date, effective_to date, is_current boolean")
SNAP_SCHEMA = "customer_id long, msisdn string, region string, customer_type string"


def test_merge_day_rules(spark):
    dim = spark.createDataFrame([
        (1, 1, "700", "Dar", "Prepaid", D(2020, 1, 1), D(9999, 12, 31), True),
        (2, 2, "701", "Dar", "Prepaid", D(2020, 1, 1), D(2023, 12, 31), False),
        (3, 2, "701", "Kordo", "Prepaid", D(2024, 1, 1), D(9999, 12, 31), True),
        (4, 3, "702", "Dar", "Postpaid", D(2024, 1, 15), D(9999, 12, 31), True),
        (5, 4, "703", "Dar", "Prepaid", D(2020, 1, 1), D(9999, 12, 31), True)], DIM_SCHEMA)
    snap = spark.createDataFrame([
        (1, "700", "Khara", "Prepaid"),   # changed: close and open
        (2, "701", "Kordo", "Prepaid"),   # unchanged
        (3, "702", "Zirah", "Postpaid"),  # current began today: replaced in place
        (9, "709", "Dar", "Prepaid")],    # new customer
        SNAP_SCHEMA)
    day = D(2024, 1, 15)
    got = sorted(tuple(r) for r in merge_day(dim, snap, day, "customer_id", CUSTOMER_TRACKED,
                                             "cust_sk").collect())
    assert got == sorted([
        (1, 1, "700", "Dar", "Prepaid", D(2020, 1, 1), D(2024, 1, 14), False),
        (2, 2, "701", "Dar", "Prepaid", D(2020, 1, 1), D(2023, 12, 31), False),
        (3, 2, "701", "Kordo", "Prepaid", D(2024, 1, 1), D(9999, 12, 31), True),
        (4, 3, "702", "Zirah", "Postpaid", D(2024, 1, 15), D(9999, 12, 31), True),
        (5, 4, "703", "Dar", "Prepaid", D(2020, 1, 1), D(9999, 12, 31), True),
        (6, 1, "700", "Khara", "Prepaid", D(2024, 1, 15), D(9999, 12, 31), True),
        (7, 9, "709", "Dar", "Prepaid", D(2020, 1, 1), D(9999, 12, 31), True)])
    again = merge_day(spark.createDataFrame(got, DIM_SCHEMA), snap, day, "customer_id",
                      CUSTOMER_TRACKED, "cust_sk")
    assert sorted(tuple(r) for r in again.collect()) == got


def test_merge_day_before_current_version_fails(spark):
    dim = spark.createDataFrame([(1, 1, "700", "Dar", "Prepaid", D(2024, 2, 1), D(9999, 12, 31), True)],
                                DIM_SCHEMA)
    snap = spark.createDataFrame([(1, "700", "Khara", "Prepaid")], SNAP_SCHEMA)
    with pytest.raises(Exception, match="before the current version"):
        merge_day(dim, snap, D(2024, 1, 15), "customer_id", CUSTOMER_TRACKED, "cust_sk").collect()


@pytest.mark.parametrize("day,name,dow,doy,week,month_end,fiscal", [
    (D(2020, 1, 1), "Wednesday", 4, 1, 1, D(2020, 1, 31), (10, 4, 2020)),
    (D(2021, 1, 3), "Sunday", 1, 3, 53, D(2021, 1, 31), (10, 4, 2021)),
    (D(2024, 2, 29), "Thursday", 5, 60, 9, D(2024, 2, 29), (11, 4, 2024)),
    (D(2024, 12, 30), "Monday", 2, 365, 1, D(2024, 12, 31), (9, 3, 2025)),
    (D(2025, 3, 31), "Monday", 2, 90, 14, D(2025, 3, 31), (12, 4, 2025)),
    (D(2025, 4, 1), "Tuesday", 3, 91, 14, D(2025, 4, 30), (1, 1, 2026)),
])
def test_calendar_edge_days(spark, day, name, dow, doy, week, month_end, fiscal):
    r = dim_date(spark).filter(F.col("cal_date") == F.lit(day)).first()
    assert (r["day_name"], r["day_of_week"], r["day_of_year"], r["week_of_year"],
            r["last_day_of_month"]) == (name, dow, doy, week, month_end)
    assert (r["fiscal_month"], r["fiscal_quarter"], r["fiscal_year"]) == fiscal
    assert r["date_sk"] == int(day.strftime("%Y%m%d"))
    assert r["is_weekend"] == (dow in (1, 7))


def test_calendar_has_every_day_once(spark):
    cal = dim_date(spark)
    assert cal.count() == 2557 and cal.select("date_sk").distinct().count() == 2557
    assert len(cal.columns) == 20


def test_fiscal_calendar_columns(spark):
    df = spark.createDataFrame([(D(2025, 3, 31),), (D(2025, 4, 1),)], "d date")
    got = sorted(tuple(r) for r in fiscal_calendar(df, "d").collect())
    assert got == [(D(2025, 3, 31), 12, 4, 2025), (D(2025, 4, 1), 1, 1, 2026)]


@pytest.mark.parametrize("start,end,n,first,last", [
    (D(2025, 7, 15), None, 3, D(2025, 7, 1), D(2025, 9, 1)),
    (D(2025, 1, 20), D(2025, 3, 1), 2, D(2025, 1, 1), D(2025, 2, 1)),
    (D(2025, 1, 20), D(2025, 3, 2), 3, D(2025, 1, 1), D(2025, 3, 1)),
    (D(2024, 2, 29), D(2024, 2, 29), 1, D(2024, 2, 1), D(2024, 2, 1)),
    (D(2025, 9, 20), None, 1, D(2025, 9, 1), D(2025, 9, 1)),
    (D(2025, 10, 1), None, 0, None, None),
    (D(2010, 1, 1), None, 100, D(2010, 1, 1), D(2018, 4, 1)),
])
def test_billing_periods_edges(spark, start, end, n, first, last):
    a = spark.createDataFrame([(1, 10, 3, start, end, end is None)],
                              "cust_prod_id long, customer_id long, product_id long, start_date date, "
                              "end_date date, is_current boolean")
    plans = spark.createDataFrame([(3, "Postpaid", Decimal("50.00"))],
                                  "product_id long, product_type string, monthly_fee decimal(10,2)")
    customers = spark.createDataFrame([(10,)], "customer_id long")
    rows = sorted(r["billing_period_start"] for r in billing_periods(a, plans, customers).collect())
    assert len(rows) == n
    if n:
        assert (rows[0], rows[-1]) == (first, last)


def test_payment_status_rules(spark):
    df = spark.createDataFrame(
        [(i, 1, D(2024, 1, 1), D(2024, 1, 31), Decimal(c), Decimal(p), None, D(2024, 2, 1), TS(2024, 2, 2))
         for i, (c, p) in enumerate([("100.00", "100.00"), ("100.00", "120.00"), ("100.00", "80.00"),
                                     ("100.00", "0.00"), ("-5.00", "0.00")])],
        "billing_id long, customer_id long, billing_period_start date, billing_period_end date, "
        "total_charge decimal(12,2), amount_paid decimal(12,2), payment_date date, "
        "invoice_issued_date date, extracted_at timestamp_ntz")
    got = [r["payment_status"] for r in cleanse_billing(df).orderBy("billing_id").collect()]
    assert got == ["Paid", "Paid", "Partial", "Unpaid", "Paid"]


def _brute_overlaps(rows):
    out = set()
    far = D(9999, 12, 31)
    for (k1, i1, s1, e1), (k2, i2, s2, e2) in itertools.combinations(rows, 2):
        e1, e2 = e1 or far, e2 or far
        if k1 != k2 or e1 < s1 or e2 < s2:
            continue
        lo, hi = max(s1, s2), min(e1, e2)
        if lo <= hi:
            out.add((k1, min(i1, i2), max(i1, i2), (hi - lo).days + 1))
    return out


def test_overlapping_pairs_match_brute_force(spark):
    rnd = random.Random(3)
    rows = []
    for i in range(400):
        k = rnd.choice([1, 1, 1, 2, 3, 4])  # one key holds half the intervals
        s = D(2020, 1, 1) + dt.timedelta(days=rnd.randrange(2000))
        e = None if rnd.random() < 0.1 else s + dt.timedelta(days=rnd.randrange(-5, 200))
        rows.append((k, i, s, e))
    rows.append((5, 1000, D(2021, 1, 1), D(2021, 1, 1)))
    rows.append((5, 1001, D(2021, 1, 1), None))
    df = spark.createDataFrame(rows, "k long, id long, s date, e date")
    got = {tuple(r) for r in overlapping_pairs(df, "k", "id", "s", "e", chunk=7).collect()}
    assert got == _brute_overlaps(rows)
    from dimloom.operators import intervals
    spread = intervals.overlapping_pairs(df, "k", "id", "s", "e", chunk=3)
    got = {tuple(r) for r in spread.collect()}
    assert got == _brute_overlaps(rows)


def test_random_pick_is_uniform_and_repeatable(spark):
    events = spark.range(20000).withColumnRenamed("id", "event_id")
    cands = spark.createDataFrame([(c,) for c in range(100, 150)], "cid long")
    picks = random_pick(events, "event_id", cands, "cid", seed=11)
    counts = {r["picked"]: r["n"] for r in picks.groupBy("picked").agg(F.count("*").alias("n")).collect()}
    assert set(counts) == set(range(100, 150))
    expected = 20000 / 50
    chi2 = sum((n - expected) ** 2 / expected for n in counts.values())
    assert chi2 < 86.7  # chi-square critical value, 49 degrees of freedom, p = 0.001
    again = random_pick(events.repartition(5), "event_id", cands.repartition(3), "cid", seed=11)
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, picks.collect()))


def test_checks_find_planted_faults(spark):
    # Made-up rows with one duplicate key, one over-long value and one orphan.
    child = spark.createDataFrame([(1, 10), (2, 10), (3, 99), (4, None)], "id long, ref long")
    parent = spark.createDataFrame([(10,)], "key long")
    orphans = [tuple(r) for r in check_foreign_key(child, "c", "id", "ref", parent, "key").collect()]
    assert orphans == [("c", "ref", 99, 1)]
    dup = spark.createDataFrame([(1, "a"), (1, "b"), (2, None), (3, None)], "k long, v string")
    assert [r["key_value"] for r in check_unique(dup, "t", ["k"]).collect()] == ["1"]
    assert check_unique(dup, "t", ["v"]).count() == 0
    dom = spark.createDataFrame([(1, "Prepaid", "x" * 11), (2, "Hybrid", "ok"), (3, None, None)],
                                "k long, t string, code string")
    rules = [DomainRule("type_domain", "t", allowed=("Prepaid", "Postpaid")),
             DomainRule("code_length", "code", max_length=10)]
    got = sorted((r["row_key"], r["rule"]) for r in check_domain(dom, "t", "k", rules).collect())
    assert got == [(1, "code_length"), (2, "type_domain")]


def test_top_usage_ties_rank_by_id(spark):
    from dimloom.plans.reports import top_usage_customers
    recs = spark.createDataFrame([(1, Decimal("5")), (2, Decimal("5")), (3, None), (3, None)],
                                 "customer_id long, revenue decimal(10,4)")
    got = [(r["rank"], r["customer_id"], r["revenue"]) for r in
           top_usage_customers(recs, 3).orderBy("rank").collect()]
    assert got == [(1, 1, Decimal("5.0000")), (2, 2, Decimal("5.0000")), (3, 3, Decimal("0.0000"))]
