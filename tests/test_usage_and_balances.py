"""Capacity, receivables, activity, anomalies and profiles on small hand-made rows."""

from __future__ import annotations

import datetime as dt
import random
import re
from decimal import Decimal

from pyspark.sql import functions as F

from dimloom.operators.temporal import open_interval_join, sliced_interval_join
from dimloom.plans import activity, anomalies, capacity, profile, quality_jobs, quarantine, receivables
from dimloom.plans.model import Warehouse
from dimloom.session import scratch_path
from dimloom.sources.feeds import Feeds
from dimloom.sources.schemas import CDRS, INVOICE_FEED, SUBSCRIPTION_FEED
from dimloom.sources.store import WarehouseStore

T, D = dt.datetime, dt.date
SESSIONS = "service_id long, usage_start timestamp_ntz, usage_end timestamp_ntz"


def test_peaks_of_hand_made_sessions(spark):
    rows = [
        (1, T(2025, 5, 1, 10), T(2025, 5, 1, 11)), (1, T(2025, 5, 1, 11), T(2025, 5, 1, 12)),  # end meets start
        (2, T(2025, 5, 1, 23, 30), T(2025, 5, 2, 0, 30)), (2, T(2025, 5, 1, 23, 50), T(2025, 5, 2)),
        (3, T(2025, 5, 1, 5), T(2025, 5, 4, 1)),  # spans days on which nothing starts or ends
        (4, T(2025, 5, 1, 5), None), (4, T(2025, 5, 1, 6), T(2025, 5, 1, 6)), (4, T(2025, 5, 1, 6), T(2025, 5, 1, 5)),
        (5, T(2025, 5, 1), T(2025, 5, 1, 1)), (5, T(2025, 5, 1), T(2025, 5, 1, 2))]
    found = {(r.service_id, r.usage_date.day): (r.peak_sessions, r.peak_at)
             for r in capacity.peak_concurrent_sessions(spark.createDataFrame(rows, SESSIONS)).collect()}
    assert found == {
        (1, 1): (1, T(2025, 5, 1, 10)), (2, 1): (2, T(2025, 5, 1, 23, 50)), (2, 2): (1, T(2025, 5, 2)),
        (3, 1): (1, T(2025, 5, 1, 5)), (3, 2): (1, T(2025, 5, 2)), (3, 3): (1, T(2025, 5, 3)),
        (3, 4): (1, T(2025, 5, 4)), (5, 1): (2, T(2025, 5, 1))}


def test_peaks_of_random_sessions(spark):
    rng, start = random.Random(8), T(2025, 5, 1)
    rows = []
    for _ in range(400):
        begin = start + dt.timedelta(minutes=30 * rng.randrange(200))
        rows.append((rng.randrange(2), begin, begin + dt.timedelta(minutes=30 * rng.choice([1, 2, 3, 60]))))
    want = {}
    for service in range(2):
        for i in range(0, 300):
            at = start + dt.timedelta(minutes=30 * i)
            n = sum(s == service and a <= at < b for s, a, b in rows)
            if n > want.get((service, at.date()), (0,))[0]:
                want[service, at.date()] = (n, at)
    got = {(r.service_id, r.usage_date): (r.peak_sessions, r.peak_at)
           for r in capacity.peak_concurrent_sessions(spark.createDataFrame(rows, SESSIONS)).collect()}
    assert got == want


def invoice(number: int, charge: str, paid: str, extracted: dt.datetime, customer: int = 1) -> tuple:
    issued = D(2024, 3, 1)
    return (number, customer, D(2024, 2, 1), D(2024, 2, 29), Decimal(charge), Decimal(paid), None, issued, extracted)


def test_later_extracts_change_no_earlier_month_end(spark):
    early = [invoice(1, "10.00", "0.00", T(2024, 3, 2)), invoice(1, "10.00", "0.00", T(2024, 3, 2)),
             invoice(2, "8.00", "3.00", T(2024, 3, 31, 23)), invoice(3, "5.00", "9.00", T(2024, 3, 2), 2)]
    late = [invoice(1, "10.00", "10.00", T(2024, 5, 2))]

    def aged(rows) -> dict:
        feed = spark.createDataFrame(rows, INVOICE_FEED)
        return {(r.month_end, r.age_bucket): (r.n_invoices, r.n_customers, r.balance)
                for r in receivables.receivables_aging(feed, last_month=D(2024, 6, 1)).collect()}

    both = (2, 1, Decimal("15.00"))
    before = {(D(2024, 3, 31), "0-30"): both, (D(2024, 4, 30), "31-60"): both}
    one = (1, 1, Decimal("5.00"))
    assert aged(early) == before | {(D(2024, 5, 31), "over 90"): both, (D(2024, 6, 30), "over 90"): both}
    assert aged(early + late) == before | {(D(2024, 5, 31), "over 90"): one, (D(2024, 6, 30), "over 90"): one}


def test_a_late_record_renews_only_its_day(spark):
    def record(number: int, customer: int, day: int, received: int) -> tuple:
        return (number, customer, 1, T(2025, 3, day, 9), None, None, None, T(2025, 3, received))

    rows = [record(i, i % 7, 1 + i % 5, 6) for i in range(40)]
    late = [*rows, rows[0], record(99, 500, 2, 9)]
    store = WarehouseStore(spark, scratch_path(spark, "activity-test"))
    first = activity.store_summaries(store, spark.createDataFrame(rows, CDRS)).tables[activity.TABLE]
    then = activity.renew_days(store, spark.createDataFrame(late, CDRS), T(2025, 3, 7)).tables[activity.TABLE]
    changed = {m for m in first.months if first.months[m] != then.months[m]}
    assert changed == {str((D(2025, 3, 2) - D(1970, 1, 1)).days)}
    got = {r.usage_date: (r.approx_customers, r.n_records) for r in activity.rolling_active_subscribers(
        store.read_table(then), D(2025, 3, 1), D(2025, 4, 4), 30).collect()}
    known = {r[0]: r for r in late}.values()
    for day, found in got.items():
        window = [r for r in known if day - dt.timedelta(days=29) <= r[3].date() <= day]
        assert found == (len({r[1] for r in window}), len(window))


def test_planted_breaks_are_found_and_steady_use_is_not(spark):
    """Made-up customers with steady use; five of them multiply it on one day."""
    rng, rows = random.Random(2), []
    for customer in range(200):
        usual = rng.choice([0.5, 3.0, 20.0])
        for day in range(150):
            if rng.random() < 0.4:
                at = T(2025, 4, 12, 9) + dt.timedelta(days=day)
                minutes = rng.randrange(5, 20)
                rows.append((customer, at, at + dt.timedelta(minutes=minutes), usual * rng.uniform(0.5, 2)))
        if customer < 5:
            at = T(2025, 9, 3, 9)
            rows.append((customer, at, at + dt.timedelta(minutes=5), usual * 100))
    records = spark.createDataFrame(
        rows, "customer_id long, usage_start timestamp_ntz, usage_end timestamp_ntz, revenue double")
    customers = spark.range(200).select(F.col("id").alias("customer_id"), F.lit("Prepaid").alias("customer_type"),
                                        F.lit("Capital").alias("region"))
    found = anomalies.usage_anomalies(records, customers).collect()
    planted = {r.customer_id for r in found if r.measure == "revenue" and r.usage_date == D(2025, 9, 3)}
    assert planted == set(range(5))
    assert len({r.customer_id for r in found} - planted) <= 2  # at most 1 % of steady customers


def test_interval_join_spreads_a_heavy_key(spark):
    rng = random.Random(6)

    def day() -> dt.date:
        return D(2024, 1, 1) + dt.timedelta(days=rng.randrange(500))

    facts = [(i, 1 if i % 2 else i % 9, day()) for i in range(600)]
    spans = [(i, i % 9, *sorted([day(), day()])) for i in range(60)]
    spans = [(i, k, a, None if i % 5 == 0 else b) for i, k, a, b in spans] + [(99, 1, D(2030, 1, 1), None)]
    left = spark.createDataFrame(facts, "fact long, customer_id long, day date")
    right = spark.createDataFrame(spans, "span long, customer_id long, start_date date, end_date date")
    joined = open_interval_join(left, right, "customer_id", "day")
    want = sorted((f, s) for f, k, d in facts for s, other, a, b in spans
                  if k == other and a <= d and (b is None or d <= b))
    assert sorted((r.fact, r.span) for r in joined.select("fact", "span").collect()) == want
    assert joined.columns == ["fact", "customer_id", "day", "span", "start_date", "end_date"]
    plan = sliced_interval_join(left, right, "customer_id", "day", "start_date", "end_date")._jdf.queryExecution()
    keys = plan.executedPlan().toString()
    assert "trunc" in keys and "_month" in keys
    nothing = open_interval_join(left.limit(0), right, "customer_id", "day")
    assert nothing.count() == 0


def test_quarantine_accounts_for_every_rejected_record(spark, sf_small):
    store = WarehouseStore(spark, scratch_path(spark, "quarantine-test"))
    feeds = Feeds(spark, sf_small)
    published = quarantine.load_with_quarantine(store, feeds)
    rows = store.read_table(published.tables[quarantine.TABLE])
    found = {r.load_name: r.n for r in rows.groupBy("load_name").agg(F.count_distinct("record_id").alias("n")).collect()}
    counts = quality_jobs.load_row_counts(Warehouse(feeds)).collect()
    rejected = {r.load_name: r.n_rejected for r in counts if r.load_name in
                ("dim_customer_product", "fact_billing", "fact_usage")}
    assert {k: v for k, v in rejected.items() if v} == found and sum(found.values()) > 0
    assert store.read_table(published.tables["fact_usage"]).count() > 0  # accepted records are loaded


def test_profiles_shuffle_each_feed_once_by_customer(spark, sf_small):
    plan = profile.customer_profiles(Warehouse.from_dir(spark, sf_small))._jdf.queryExecution().executedPlan().toString()
    # One shuffle by customer for all feeds together and one for the version history, none after it.
    assert len(re.findall(r"hashpartitioning\(customer_id#\d+L, \d+\)", plan)) == 2


def test_an_invoice_on_two_plans_counts_twice_and_balances(spark, sf_small):
    feeds = Feeds(spark, sf_small)
    one = Warehouse(feeds).billing_in_force.filter(F.col("total_charge") > 0).select(
        "customer_id", "billing_id", "total_charge", "product_id", "invoice_issued_date").first()
    # A made-up second assignment that is in force on the invoice's day only.
    extra = spark.createDataFrame([(10**9, one.customer_id, one.product_id, one.invoice_issued_date,
                                    one.invoice_issued_date, T(2025, 9, 1), T(2025, 9, 1))], SUBSCRIPTION_FEED)
    doubled = feeds.restricted(lambda name, df: df.unionByName(extra) if name == "subscription_feed" else df)
    before, after = (quality_jobs.revenue_reconciliation(Warehouse(f)).filter("measure = 'billing'").first()
                     for f in (feeds, doubled))
    assert after.fact_total - before.fact_total >= one.total_charge
    assert after.fact_total - before.fact_total == after.duplicated_total - before.duplicated_total
    assert before.balanced and after.balanced
