"""The monthly snapshot of every subscriber, stored one folder per month."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dimloom.operators.temporal import point_in_time_join
from dimloom.plans.kpis import KPI_FIRST_MONTH, KPI_LAST_MONTH
from dimloom.plans.model import Warehouse
from dimloom.session import scratch_path
from dimloom.sources.store import Manifest, WarehouseStore, replace_table

TABLE = "fact_customer_month"

# What each source adds to a customer's month, by column.
PARTS = {"active": "int", "product_id": "bigint", "invoices": "bigint", "billed": "decimal(18,2)",
         "paid": "decimal(18,2)", "days": "bigint", "revenue": "decimal(18,4)"}


def _part(df: DataFrame, month: Column, **columns: Column) -> DataFrame:
    return df.select(month.alias("month"), "customer_id",
                     *[columns.get(c, F.lit(None)).cast(kind).alias(c) for c, kind in PARTS.items()])


def _each_month(first: Column, last: Column) -> Column:
    """One row for every month from ``first`` to ``last`` (first days), none if they are the wrong way round."""
    return F.explode(F.when(first <= last, F.sequence(first, last, F.expr("INTERVAL 1 MONTH"))))


def customer_months(w: Warehouse, first_month: dt.date = KPI_FIRST_MONTH,
                    last_month: dt.date = KPI_LAST_MONTH) -> DataFrame:
    """One row per known customer and month in which it is active, invoiced or uses a service.

    Region and type are those in force on the month's last day, and the plans
    those whose assignment covers it.  Usage is reduced to days first.  All
    sources then meet in one grouping by customer and month, so a customer
    with very many records or months is spread over tasks; the customer versions
    join what is left, which is one row a month.
    """
    lo, hi = F.lit(first_month), F.lit(last_month)

    def in_range(date: str) -> Column:
        return (F.col(date) >= lo) & (F.col(date) < F.add_months(hi, 1))

    start, left = F.col("activation_date"), F.col("deactivation_date")
    live = w.clean_customer.filter(left.isNull() | (left > start))
    active = _each_month(F.greatest(F.trunc(start, "month"), lo),
                         F.least(F.coalesce(F.trunc(F.date_sub(left, 1), "month"), hi), hi))
    # An assignment that ends within a month does not cover its last day.
    ended = F.add_months(F.trunc(F.date_add("end_date", 1), "month"), -1)
    covered = _each_month(F.greatest(F.trunc("start_date", "month"), lo), F.least(F.coalesce(ended, hi), hi))
    ordered = F.col("end_date").isNull() | (F.col("end_date") >= F.col("start_date"))
    daily = w.clean_cdr.select("customer_id", F.to_date("usage_start").alias("day"), "revenue").filter(
        in_range("day")).groupBy("customer_id", "day").agg(F.sum("revenue").alias("revenue"))
    parts = [
        _part(live, active, active=F.lit(1)),
        _part(w.clean_assignment.filter(ordered), covered, product_id=F.col("product_id")),
        _part(w.clean_invoice.filter(in_range("invoice_issued_date")), F.trunc("invoice_issued_date", "month"),
              invoices=F.lit(1), billed=F.col("total_charge"), paid=F.col("amount_paid")),
        _part(daily, F.trunc("day", "month"), days=F.lit(1), revenue=F.col("revenue")),
    ]
    rows = parts[0]
    for part in parts[1:]:
        rows = rows.unionByName(part)

    def total(name: str) -> Column:
        return F.coalesce(F.sum(name), F.lit(0)).cast(PARTS[name]).alias(name)

    months = rows.groupBy("customer_id", "month").agg(
        F.max("active").isNotNull().alias("is_active"), F.array_sort(F.collect_set("product_id")).alias("product_ids"),
        *[total(c) for c in ("invoices", "billed", "paid", "days", "revenue")]).filter(
        F.col("is_active") | (F.col("invoices") > 0) | (F.col("days") > 0)).withColumn("_last_day", F.last_day("month"))
    # Every known customer has one version for each day, so this join also leaves out unknown ones.
    return point_in_time_join(months, w.versions, "customer_id", "_last_day").select(
        "month", "customer_id", "is_active", "region", "customer_type", "product_ids",
        F.col("invoices").alias("n_invoices"), "billed", "paid",
        F.col("days").alias("usage_days"), F.col("revenue").alias("usage_revenue"))


def renew_months(store: WarehouseStore, w: Warehouse, first_month: dt.date,
                 last_month: dt.date = KPI_LAST_MONTH) -> Manifest:
    """Compute the months from ``first_month`` on anew; earlier ones keep their folders."""
    prev = store.latest()
    entry = store.write_table(customer_months(w, first_month, last_month), TABLE, store.new_run_id(), "month")
    renewed = [m for m in {*prev.tables[TABLE].months, *entry.months} if int(m) >= first_month.year * 100 + first_month.month]
    table = prev.tables[TABLE].with_months(entry, renewed)
    return store.publish(Manifest(tables=prev.tables | {TABLE: table}, marks=prev.marks))


def run_fact_customer_month(spark: SparkSession, source_dir: str) -> DataFrame:
    store = WarehouseStore(spark, scratch_path(spark, "customer-months"))
    return replace_table(customer_months(Warehouse.from_dir(spark, source_dir)), TABLE, "month", store)
