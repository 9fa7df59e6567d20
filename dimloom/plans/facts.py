"""Fact loads: the invoice fact and the daily usage fact."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dimloom.functions.dates import date_key
from dimloom.operators.calendar import CALENDAR_END, CALENDAR_START, OPEN_END, in_calendar
from dimloom.operators.keys import lasting_keys
from dimloom.operators.sizing import broadcast_if_small
from dimloom.operators.temporal import point_in_time_join
from dimloom.plans.dimensions import CATALOGUE_ROWS
from dimloom.sources.store import replace_table

# Natural keys of the facts.
USAGE_KEY = ["customer_id", "service_id", "date_sk"]
BILLING_KEY = ["billing_id", "cust_prod_id"]


def daily_usage(records: DataFrame, cal_start: dt.date = CALENDAR_START,
                cal_end: dt.date = CALENDAR_END) -> DataFrame:
    """Cleaned records summed per customer, service and usage start day.

    Sessions count on their start day and are never split at midnight.
    Aggregating before any join collapses a heavy customer to one row per
    service and day, so the joins that follow see no hot key.
    """
    usage_date = F.to_date("usage_start")
    return (records
            .select("customer_id", "service_id", usage_date.alias("usage_date"), "quantity", "revenue")
            .filter(in_calendar(F.col("usage_date"), cal_start, cal_end))
            .groupBy("customer_id", "service_id", "usage_date")
            .agg(F.sum("quantity").alias("_q"), F.sum("revenue").alias("_r")))


def usage_rows(daily: DataFrame, dim_customer: DataFrame, dim_serv: DataFrame) -> DataFrame:
    """Daily usage under the customer version in force that day, without ``usage_sk``."""
    svc = broadcast_if_small(dim_serv.select("service_id", "service_sk"), CATALOGUE_ROWS)
    versions = dim_customer.select("customer_id", "cust_sk", "effective_from", "effective_to")
    j = point_in_time_join(daily.join(svc, "service_id"), versions, "customer_id", "usage_date")
    return j.select(
        "customer_id", "cust_sk", "service_id", "service_sk",
        date_key(F.col("usage_date")).alias("date_sk"),
        F.col("_q").cast("decimal(12,3)").alias("total_quantity"),
        F.col("_r").cast("decimal(12,4)").alias("total_revenue"))


def fact_usage_from_daily(daily: DataFrame, dim_customer: DataFrame, dim_serv: DataFrame,
                          previous: DataFrame | None = None,
                          start_after: int | None = None) -> DataFrame:
    """The usage fact; rows of a ``previous`` fact keep their ``usage_sk``."""
    rows = usage_rows(daily, dim_customer, dim_serv)
    return lasting_keys(rows, USAGE_KEY, "usage_sk", previous, start_after, ordered=False).select(
        "usage_sk", *rows.columns)


def usage_in_force(daily: DataFrame, versions: DataFrame, services: DataFrame) -> DataFrame:
    """Daily usage with service name and unit and the version's region and type."""
    svc = broadcast_if_small(services.select("service_id", "service_name", "unit_of_measure"),
                             CATALOGUE_ROWS)
    v = versions.select("customer_id", "effective_from", "effective_to", "region", "customer_type")
    j = point_in_time_join(daily.join(svc, "service_id"), v, "customer_id", "usage_date")
    return j.select(
        "customer_id", "service_id", "service_name", "unit_of_measure", "usage_date",
        date_key(F.col("usage_date")).alias("date_sk"),
        F.col("_q").cast("decimal(12,3)").alias("total_quantity"),
        F.col("_r").cast("decimal(12,4)").alias("total_revenue"),
        "region", "customer_type")


def fact_usage(records: DataFrame, dim_customer: DataFrame, dim_serv: DataFrame,
               previous: DataFrame | None = None, start_after: int | None = None) -> DataFrame:
    """Usage fact: one row per customer, service and day of cleaned records."""
    return fact_usage_from_daily(daily_usage(records), dim_customer, dim_serv, previous, start_after)


def billing_matches(invoices: DataFrame, bridge: DataFrame,
                    cal_start: dt.date = CALENDAR_START, cal_end: dt.date = CALENDAR_END) -> DataFrame:
    """Invoices joined to every bridge row in force on their issue date.

    The version must hold ``from <= d <= to`` and its assignment must cover
    ``d`` (open end allowed), that is ``d`` lies in the intersection of the
    two ranges.  Each bridge row is expanded to the calendar months that
    intersection touches (at most the calendar's months), and invoices join
    on customer and issue month with the exact range as a residual test.
    An invoice so meets only the rows covering its month instead of every
    row of its customer, and a customer with many invoices is spread over
    its months.  Output rows carry ``_issue_month``.
    """
    inv = (invoices.filter(in_calendar(F.col("invoice_issued_date"), cal_start, cal_end))
           .withColumn("_issue_month", F.trunc("invoice_issued_date", "month")))
    lo = F.greatest(F.col("effective_from"), F.col("start_date"))
    hi = F.least(F.col("effective_to"), F.coalesce(F.col("end_date"), F.lit(OPEN_END)), F.lit(cal_end))
    b = (bridge.withColumn("_cov_from", lo).withColumn("_cov_to", hi)
         .filter(F.col("_cov_from") <= F.col("_cov_to"))
         .withColumn("_issue_month", F.explode(F.sequence(
             F.trunc("_cov_from", "month"), F.trunc("_cov_to", "month"), F.expr("INTERVAL 1 MONTH"))))
         .withColumnRenamed("customer_id", "_b_customer_id")
         .withColumnRenamed("_issue_month", "_b_issue_month"))
    d = inv["invoice_issued_date"]
    cond = ((inv["customer_id"] == b["_b_customer_id"]) & (inv["_issue_month"] == b["_b_issue_month"])
            & (b["_cov_from"] <= d) & (d <= b["_cov_to"]))
    return inv.join(b, cond).drop("_b_customer_id", "_b_issue_month", "_cov_from", "_cov_to")


def billing_rows(invoices: DataFrame, bridge: DataFrame) -> DataFrame:
    """Invoices under every plan assignment in force at issue, without ``billing_sk``."""
    return billing_matches(invoices, bridge).select(
        "billing_id", "cust_prod_id", "cust_sk", "cust_prod_sk",
        date_key(F.col("invoice_issued_date")).alias("date_sk"),
        "total_charge", "amount_paid", "payment_status")


def fact_billing(invoices: DataFrame, bridge: DataFrame, previous: DataFrame | None = None,
                 start_after: int | None = None) -> DataFrame:
    """Invoice fact: one row per invoice and plan assignment in force at issue.

    Rows of a ``previous`` fact keep their ``billing_sk``.
    """
    rows = billing_rows(invoices, bridge)
    return lasting_keys(rows, BILLING_KEY, "billing_sk", previous, start_after, ordered=False).select(
        "billing_sk", *rows.columns)


def run_fact_usage(spark: SparkSession, source_dir: str) -> DataFrame:
    from dimloom.plans.model import Warehouse
    return replace_table(Warehouse.from_dir(spark, source_dir).fact_usage, "fact_usage", "date_sk")


def run_fact_billing(spark: SparkSession, source_dir: str) -> DataFrame:
    from dimloom.plans.model import Warehouse
    return replace_table(Warehouse.from_dir(spark, source_dir).fact_billing, "fact_billing", "date_sk")
