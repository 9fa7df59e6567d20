"""Reports on what customers bring in: payment delay, silence, revenue per segment."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dimloom.functions.dates import first_of_month, ntz
from dimloom.operators.temporal import point_in_time_join
from dimloom.plans.kpis import KPI_FIRST_MONTH
from dimloom.plans.model import Warehouse

AS_OF = dt.date(2025, 9, 10)
SILENT_DAYS = 30
LAST_MONTH = dt.date(2025, 9, 1)
SEGMENT = ["month", "customer_type", "region"]


def payment_delay_distribution(invoices: DataFrame) -> DataFrame:
    """Invoices of each issue month by days from issue to payment.

    Invoices without a dated payment are a group of their own.
    ``cumulative_share`` is the share of the month's invoices paid by then.
    """
    paid = F.col("payment_date").isNotNull() & (F.col("amount_paid") > 0)
    counts = invoices.groupBy(
        first_of_month(F.col("invoice_issued_date")).alias("issue_month"),
        F.when(paid, F.datediff("payment_date", "invoice_issued_date")).alias("days_to_payment")).agg(
        F.count(F.lit(1)).alias("n_invoices"),
        F.sum("amount_paid").cast("decimal(18,2)").alias("paid"))
    month = Window.partitionBy("issue_month")
    dated = F.when(F.col("days_to_payment").isNotNull(), F.col("n_invoices"))
    share = F.sum(dated).over(month.orderBy("days_to_payment")) / F.sum("n_invoices").over(month)
    return counts.withColumn("cumulative_share", F.when(F.col("days_to_payment").isNotNull(), share))


def dormant_subscribers(customers: DataFrame, cdrs: DataFrame, as_of: dt.date = AS_OF,
                        silent_days: int = SILENT_DAYS) -> DataFrame:
    """Active customers without usage in the ``silent_days`` days before ``as_of``.

    Delivered copies do not change a customer's latest day, so the raw
    records are reduced without deduplication.
    """
    before = dt.datetime.combine(as_of, dt.time())
    last = cdrs.filter(F.col("usage_start") < ntz(before)).groupBy("customer_id").agg(
        F.to_date(F.max("usage_start")).alias("last_usage_date"))
    left = F.col("deactivation_date")
    active = customers.filter(left.isNull() | (left > F.lit(as_of))).select(
        "customer_id", "customer_type", "region", "activation_date")
    silent = F.datediff(F.lit(as_of), F.col("last_usage_date"))
    return active.join(last, "customer_id", "left").withColumn("days_silent", silent).filter(
        F.col("days_silent").isNull() | (F.col("days_silent") > silent_days))


def arpu_by_segment(invoices: DataFrame, usage: DataFrame, customers: DataFrame, versions: DataFrame,
                    first: dt.date = KPI_FIRST_MONTH, last: dt.date = LAST_MONTH) -> DataFrame:
    """Monthly revenue and subscribers by the customer type and region in force.

    ``usage`` is the daily usage with each row's version type and region; only
    that of prepaid versions counts, as invoices bill the rest.  A customer
    counts in every segment held on an active day of the month.
    """
    segment = versions.select("customer_id", "effective_from", "effective_to", "customer_type", "region")
    billed = point_in_time_join(invoices, segment, "customer_id", "invoice_issued_date").select(
        first_of_month(F.col("invoice_issued_date")).alias("month"), "customer_type", "region",
        F.col("total_charge").cast("decimal(18,4)").alias("revenue"))
    used = usage.filter(F.col("customer_type") == "Prepaid").select(
        first_of_month(F.col("usage_date")).alias("month"), "customer_type", "region",
        F.col("total_revenue").cast("decimal(18,4)").alias("revenue"))
    revenue = billed.unionByName(used).groupBy(*SEGMENT).agg(F.sum("revenue").alias("revenue")).select(
        *SEGMENT, "revenue", F.lit(0).cast("long").alias("subscribers"))

    end = F.last_day(F.lit(last))
    start = F.greatest("effective_from", "activation_date", F.lit(first))
    stop = F.least("effective_to", F.date_sub("deactivation_date", 1), end)
    held = segment.join(customers.select("customer_id", "activation_date", "deactivation_date"),
                        "customer_id").withColumns({"_start": start, "_stop": stop}).filter(
        F.col("_start") <= F.col("_stop"))
    months = held.select("customer_id", "customer_type", "region", F.explode(F.sequence(
        F.trunc("_start", "month"), F.trunc("_stop", "month"), F.expr("INTERVAL 1 MONTH"))).alias("month"))
    present = months.distinct().groupBy(*SEGMENT).agg(F.count(F.lit(1)).alias("subscribers")).select(
        *SEGMENT, F.lit(0).cast("decimal(18,4)").alias("revenue"), "subscribers")
    both = revenue.unionByName(present).filter(F.col("month").between(F.lit(first), F.lit(last)))
    return both.groupBy(*SEGMENT).agg(
        F.coalesce(F.sum("revenue"), F.lit(0)).cast("decimal(18,4)").alias("revenue"),
        F.sum("subscribers").alias("subscribers")).withColumn(
        "arpu", F.when(F.col("subscribers") > 0, F.col("revenue").cast("double") / F.col("subscribers")))


def run_payment_delay_distribution(spark: SparkSession, source_dir: str) -> DataFrame:
    return payment_delay_distribution(Warehouse.from_dir(spark, source_dir).clean_invoice)


def run_dormant_subscribers(spark: SparkSession, source_dir: str) -> DataFrame:
    w = Warehouse.from_dir(spark, source_dir)
    return dormant_subscribers(w.clean_customer, w.feeds.cdrs)


def run_arpu_by_segment(spark: SparkSession, source_dir: str) -> DataFrame:
    w = Warehouse.from_dir(spark, source_dir)
    return arpu_by_segment(w.clean_invoice, w.usage_in_force, w.clean_customer, w.versions)
