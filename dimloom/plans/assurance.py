"""Revenue assurance: invoices against what the plans call for, usage by plan, overlapping calls."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dimloom.operators.intervals import overlapping_spans
from dimloom.operators.sizing import broadcast_if_small
from dimloom.operators.temporal import sliced_interval_join
from dimloom.plans.billing import BILLING_AS_OF, billing_periods
from dimloom.plans.dimensions import CATALOGUE_ROWS
from dimloom.plans.model import Warehouse
from dimloom.session import stored


def billing_completeness(periods: DataFrame, invoices: DataFrame, as_of: dt.date = BILLING_AS_OF) -> DataFrame:
    """Customer months with fewer or more invoices than their postpaid plans owe.

    Owed periods and invoices issued by ``as_of`` are counted in one grouping,
    so months found on one side only need no outer join.
    """
    issued = F.col("invoice_issued_date") <= F.lit(as_of)
    key, none = ["customer_id", "billing_period_start"], F.lit(0)
    owed = periods.filter(issued).select(*key, F.lit(1).alias("owed"), none.alias("sent"),
                                         F.col("monthly_fee").alias("fee"), none.cast("decimal(12,2)").alias("charge"))
    sent = invoices.filter(issued).select(*key, none.alias("owed"), F.lit(1).alias("sent"),
                                          none.cast("decimal(10,2)").alias("fee"), F.col("total_charge").alias("charge"))
    return owed.unionByName(sent).groupBy(*key).agg(
        F.sum("owed").alias("n_expected"), F.sum("sent").alias("n_invoiced"),
        F.sum("fee").cast("decimal(18,2)").alias("expected_fees"),
        F.sum("charge").cast("decimal(18,2)").alias("billed")).filter(
        F.col("n_expected") != F.col("n_invoiced")).withColumn(
        "problem", F.when(F.col("n_invoiced") < F.col("n_expected"), F.lit("missing")).otherwise(F.lit("excess")))


def usage_by_plan(records: DataFrame, assignments: DataFrame) -> DataFrame:
    """Monthly usage under the plan in force on its day; a null plan where none was.

    Of several plans the one that started last counts, then the greatest
    assignment id.  Records are summed per customer, service and day first, so
    a heavy customer meets its plans with a few rows per day.
    """
    own = ["customer_id", "service_id", "usage_date"]
    daily = records.groupBy("customer_id", "service_id", F.to_date("usage_start").alias("usage_date")).agg(
        F.count(F.lit(1)).alias("n"), F.sum("quantity").alias("quantity"), F.sum("revenue").alias("revenue"))
    plans = assignments.select("customer_id", "cust_prod_id", "product_id", "start_date", "end_date")
    covered = sliced_interval_join(daily, plans, "customer_id", "usage_date", "start_date", "end_date", "left")
    latest = F.max_by("product_id", F.struct("start_date", "cust_prod_id"))
    sums = ["n", "quantity", "revenue"]
    in_force = covered.groupBy(*own).agg(latest.alias("product_id"), *[F.first(c).alias(c) for c in sums])
    key = [F.trunc("usage_date", "month").alias("month"), F.col("product_id"), F.col("service_id")]

    def total(name: str, kind: str) -> Column:
        return F.coalesce(F.sum(name), F.lit(0)).cast(kind)

    return in_force.groupBy(*key, "customer_id").agg(*[F.sum(c).alias(c) for c in sums]).groupBy(
        "month", "product_id", "service_id").agg(
        F.sum("n").alias("n_records"), F.count(F.lit(1)).alias("n_customers"),
        total("quantity", "decimal(18,3)").alias("total_quantity"),
        total("revenue", "decimal(18,4)").alias("total_revenue"))


def overlapping_calls(records: DataFrame, services: DataFrame) -> DataFrame:
    """Pairs of calls of one customer that overlap: a cloned SIM or a call charged twice.

    Calls are records of services billed by the minute, so home and roaming
    calls are compared with each other.  The calls are stored first, as both
    sides of the comparison read them.
    """
    by_minute = services.filter(F.col("unit_of_measure") == "MIN").select("service_id")
    calls = records.join(broadcast_if_small(by_minute, CATALOGUE_ROWS), "service_id", "left_semi").select(
        "customer_id", "cdr_id", "service_id", "usage_start", "usage_end")
    return overlapping_spans(stored(calls, "calls"), "customer_id", "cdr_id", "usage_start", "usage_end", carry=("service_id",))


def run_overlapping_calls(spark: SparkSession, source_dir: str) -> DataFrame:
    w = Warehouse.from_dir(spark, source_dir)
    return overlapping_calls(w.clean_cdr, w.feeds.network_service)


def run_billing_completeness(spark: SparkSession, source_dir: str) -> DataFrame:
    w = Warehouse.from_dir(spark, source_dir)
    periods = billing_periods(w.clean_assignment, w.feeds.tariff_plan, w.feeds.subscriber_feed)
    return billing_completeness(periods, w.clean_invoice)


def run_usage_by_plan(spark: SparkSession, source_dir: str) -> DataFrame:
    w = Warehouse.from_dir(spark, source_dir)
    return usage_by_plan(w.clean_cdr, w.clean_assignment)
