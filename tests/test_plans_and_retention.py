"""Completeness of invoices, usage by plan, retention and plan moves on small hand-made rows."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from dimloom.plans import assurance, lifecycle
from dimloom.plans.model import Warehouse
from dimloom.session import scratch_path
from dimloom.sources.store import WarehouseStore
from dimloom.streaming.usage_ingest import stream_usage_ingest

T, D = dt.datetime, dt.date
ASSIGNMENTS = "cust_prod_id long, customer_id long, product_id long, start_date date, end_date date"


def test_retention_of_hand_made_customers(spark):
    customers = spark.createDataFrame([
        (D(2025, 5, 3), None), (D(2025, 5, 9), D(2025, 7, 1)),  # gone on the first of July: still counts for July
        (D(2025, 5, 9), D(2025, 6, 30)), (D(2025, 5, 9), D(2025, 4, 1)),  # the last one left before it came
        (D(2025, 8, 31), D(2025, 8, 31)), (D(2025, 9, 2), None)], "activation_date date, deactivation_date date")
    got = {(r.cohort_month.month, r.months_since): (r.cohort_size, r.retained, r.retention)
           for r in lifecycle.subscriber_retention(customers).collect()}
    assert got == {(5, 1): (4, 3, 0.75), (5, 2): (4, 2, 0.5), (5, 3): (4, 1, 0.25), (5, 4): (4, 1, 0.25),
                   (8, 1): (1, 0, 0.0)}


def test_moves_between_plans(spark):
    rows = [(1, 7, 1, D(2025, 1, 5), D(2025, 2, 1)), (2, 7, 1, D(2025, 2, 2), None),  # same plan again: no move
            (3, 7, 2, D(2025, 3, 1), None), (4, 7, 1, D(2025, 3, 9), D(2025, 3, 1)),  # ends before it starts
            (5, 8, 1, D(2025, 1, 1), None), (6, 8, 2, D(2025, 3, 1), None),
            (7, 9, 2, D(2025, 3, 1), None), (8, 9, 90, D(2025, 3, 1), None)]  # same day: by assignment id
    plans = spark.createDataFrame([(1, Decimal("30.00")), (2, Decimal("10.00"))],
                                  "product_id long, monthly_fee decimal(10,2)")
    got = {tuple(r) for r in lifecycle.plan_migrations(spark.createDataFrame(rows, ASSIGNMENTS), plans).collect()}
    assert got == {(D(2025, 3, 1), 1, 2, 2, 2, Decimal("-40.00")), (D(2025, 3, 1), 2, 90, 1, 1, None)}


def test_usage_falls_under_the_plan_that_started_last(spark):
    plans = [(1, 7, 1, D(2025, 1, 1), None), (2, 7, 2, D(2025, 3, 5), D(2025, 3, 6)),
             (3, 7, 3, D(2025, 3, 5), D(2025, 3, 5))]
    days = [(1, 7, 4), (2, 7, 5), (3, 7, 6), (4, 7, 6), (5, 8, 6)]
    records = spark.createDataFrame(
        [(i, c, 1, T(2025, 3, day, 23), None, Decimal(i)) for i, c, day in days],
        "cdr_id long, customer_id long, service_id long, usage_start timestamp_ntz, quantity decimal(12,3), "
        "revenue decimal(10,4)")
    got = {r.product_id: (r.n_records, r.n_customers, r.total_quantity, r.total_revenue)
           for r in assurance.usage_by_plan(records, spark.createDataFrame(plans, ASSIGNMENTS)).collect()}
    assert got == {1: (1, 1, 0, 1), 3: (1, 1, 0, 2), 2: (2, 1, 0, 7), None: (1, 1, 0, 5)}


def test_invoices_are_counted_against_owed_months(spark):
    month, issued, late = D(2025, 3, 1), D(2025, 4, 1), D(2025, 10, 1)
    fee, charge = Decimal("30.00"), Decimal("31.00")
    periods = spark.createDataFrame(
        [(1, month, issued, fee), (2, month, issued, fee), (2, month, issued, fee), (4, month, late, fee)],
        "customer_id long, billing_period_start date, invoice_issued_date date, monthly_fee decimal(10,2)")
    invoices = spark.createDataFrame(
        [(1, month, issued, charge), (2, month, issued, charge), (3, month, issued, charge)],
        "customer_id long, billing_period_start date, invoice_issued_date date, total_charge decimal(12,2)")
    got = {tuple(r)[:1] + tuple(r)[2:] for r in assurance.billing_completeness(periods, invoices).collect()}
    assert got == {(2, 2, 1, fee * 2, charge, "missing"), (3, 0, 1, Decimal(0), charge, "excess")}


def test_a_restarted_stream_keeps_customer_and_service_keys(spark, sf_small):
    w = Warehouse.from_dir(spark, sf_small)
    root = scratch_path(spark, "stream-keys")
    store = WarehouseStore(spark, f"{root}/warehouse")
    late = w.dim_customer.agg(F.min("customer_id")).first()[0]
    known = w.dim_customer.filter(F.col("customer_id") != late).withColumn("cust_sk", F.col("cust_sk") - 1)
    services = w.dim_service
    day = F.col("received_at") < F.lit(T(2025, 3, 20))
    w.feeds.cdrs.filter(day).coalesce(1).write.parquet(f"{root}/landing/one")
    first = stream_usage_ingest(store, f"{root}/landing/*", f"{root}/checkpoint", known, services)
    before = {(r.customer_id, r.date_sk, r.service_id): (r.usage_sk, r.cust_sk) for r in first.collect()}
    # The customer with the least id joins only now, so a plain numbering would move all others.
    w.feeds.cdrs.filter(~day).limit(200).coalesce(1).write.parquet(f"{root}/landing/two")
    again = stream_usage_ingest(store, f"{root}/landing/*", f"{root}/checkpoint", w.dim_customer, services)
    after = {(r.customer_id, r.date_sk, r.service_id): (r.usage_sk, r.cust_sk) for r in again.collect()}
    assert before and len(after) > len(before) and {k: after[k] for k in before} == before
    dim = store.read_table(store.latest().tables["dim_customer"])
    assert again.join(dim, ["cust_sk", "customer_id"], "left_anti").count() == 0
    assert dim.select("cust_sk").distinct().count() == dim.count() == w.dim_customer.count()
