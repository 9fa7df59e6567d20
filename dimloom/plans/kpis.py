"""Monthly KPIs: ARPU, churn, new subscribers, revenue by plan and region, usage.

Subscriber counts per month come from monthly deltas (+1 when a customer's
first counted month starts, -1 after its last) summed along the month list,
so each customer contributes two rows however long its tenure is, instead
of one row per month.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dimloom.functions.dates import first_of_month
from dimloom.operators.calendar import CALENDAR_END, CALENDAR_START, month_list
from dimloom.operators.sizing import broadcast_if_small
from dimloom.plans.dimensions import CATALOGUE_ROWS
from dimloom.plans.model import Warehouse

# Months the KPIs report on (first days, inclusive).
KPI_FIRST_MONTH = dt.date(2020, 1, 1)
KPI_LAST_MONTH = dt.date(2025, 9, 1)


def _counts_along_months(months: DataFrame, lo: dt.date, first: Column, after_last: Column,
                         rows: DataFrame, name: str) -> DataFrame:
    """Rows counted in every month m with first <= m < after_last (null = open).

    ``months`` are consecutive month starts from ``lo``; deltas before ``lo``
    are folded onto it.
    """
    plus = rows.select(F.greatest(first, F.lit(lo)).alias("month"), F.lit(1).alias("_d"))
    minus = (rows.filter(after_last.isNotNull())
             .select(F.greatest(after_last, F.lit(lo)).alias("month"), F.lit(-1).alias("_d")))
    deltas = plus.unionByName(minus).groupBy("month").agg(F.sum("_d").alias("_d"))
    run = Window.orderBy("month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    # The month list has a few dozen rows, so the running sum runs in one small task.
    return (months.join(deltas, "month", "left")
            .select("month", F.sum(F.coalesce(F.col("_d"), F.lit(0))).over(run).cast("long").alias(name)))


def active_subscribers_by_month(customers: DataFrame, months: DataFrame,
                                first_month: dt.date = KPI_FIRST_MONTH) -> DataFrame:
    """Customers active on at least one day of each month.

    Active on day d: activation_date <= d and (no deactivation or d < deactivation).
    """
    a, e = F.col("activation_date"), F.col("deactivation_date")
    live = customers.filter(e.isNull() | (a < e))
    first = F.trunc(a, "month")
    after_last = F.add_months(F.trunc(F.date_sub(e, 1), "month"), 1)
    return _counts_along_months(months, first_month, first, after_last, live, "subscribers")


def kpi_churn_rate(customers: DataFrame, months: DataFrame,
                   first_month: dt.date = KPI_FIRST_MONTH) -> DataFrame:
    """Share of the opening base (activated before m, not gone before m) deactivated in m."""
    a, e = F.col("activation_date"), F.col("deactivation_date")
    first = F.add_months(F.trunc(a, "month"), 1)
    live = customers.filter(e.isNull() | (F.trunc(e, "month") >= first))
    opening = _counts_along_months(months, first_month, first, F.add_months(F.trunc(e, "month"), 1),
                                   live, "opening")
    churned = (live.filter(e.isNotNull()).groupBy(F.trunc(e, "month").alias("month"))
               .agg(F.count(F.lit(1)).alias("churned")))
    return (opening.join(churned, "month", "left")
            .select("month", "opening",
                    F.coalesce(F.col("churned"), F.lit(0)).cast("long").alias("churned"))
            .withColumn("rate", F.when(F.col("opening") > 0,
                                       F.col("churned").cast("double") / F.col("opening"))))


def kpi_new_subscribers(customers: DataFrame) -> DataFrame:
    """Activations by month, region and customer type."""
    return (customers.groupBy(first_of_month(F.col("activation_date")).alias("month"),
                              "region", "customer_type")
            .agg(F.count(F.lit(1)).alias("n_new")))


def prepaid_usage_revenue_by_month(usage: DataFrame) -> DataFrame:
    """Usage revenue of prepaid customer versions per month of the usage day."""
    return (usage.filter(F.col("customer_type") == "Prepaid")
            .groupBy(F.trunc("usage_date", "month").alias("month"))
            .agg(F.sum("total_revenue").alias("_usage")))


def kpi_arpu(invoices: DataFrame, usage: DataFrame, customers: DataFrame,
             months: DataFrame) -> DataFrame:
    """Postpaid invoice revenue plus prepaid usage revenue per active subscriber.

    ``usage`` is the usage fact with each row's version type.
    """
    billed = (invoices.groupBy(first_of_month(F.col("invoice_issued_date")).alias("month"))
              .agg(F.sum("total_charge").alias("_billed")))
    usage = prepaid_usage_revenue_by_month(usage)
    subs = active_subscribers_by_month(customers, months)
    revenue = (F.coalesce(F.col("_billed"), F.lit(0)).cast("decimal(18,4)")
               + F.coalesce(F.col("_usage"), F.lit(0)).cast("decimal(18,4)")).cast("decimal(18,4)")
    return (subs.join(billed, "month", "left").join(usage, "month", "left")
            .select("month", revenue.alias("revenue"), "subscribers")
            .withColumn("arpu", F.when(F.col("subscribers") > 0,
                                       F.col("revenue").cast("double") / F.col("subscribers"))))


def kpi_revenue_by_product_region(billing: DataFrame, plans: DataFrame) -> DataFrame:
    """Billed and paid by issue month, plan and region of the version in force.

    ``billing`` is the invoice fact with each row's plan and version region.
    """
    codes = broadcast_if_small(plans.select("product_id", "product_code"), CATALOGUE_ROWS)
    j = billing.join(codes, "product_id")
    return (j.groupBy(F.trunc("invoice_issued_date", "month").alias("month"), "product_code", "region")
            .agg(F.count(F.lit(1)).alias("n_invoices"),
                 F.sum("total_charge").cast("decimal(18,2)").alias("billed"),
                 F.sum("amount_paid").cast("decimal(18,2)").alias("paid")))


def kpi_network_usage(usage: DataFrame, customers: DataFrame, spark: SparkSession) -> DataFrame:
    """Voice minutes, data MB and messages per month, in total and per subscriber.

    ``usage`` is the usage fact with each row's service unit.
    """
    month = F.trunc("usage_date", "month")
    unit = F.col("unit_of_measure")

    def total(u: str) -> Column:
        return F.coalesce(F.sum(F.when(unit == u, F.col("total_quantity"))),
                          F.lit(0)).cast("decimal(18,3)")

    usage = (usage.groupBy(month.alias("month"))
             .agg(total("MIN").alias("voice_minutes"), total("MB").alias("data_mb"),
                  total("SMS").alias("sms")))
    # Usage lies in the calendar: count subscribers along its months and keep
    # the months that have usage.
    first = dt.date(CALENDAR_START.year, CALENDAR_START.month, 1)
    months = month_list(spark, first, dt.date(CALENDAR_END.year, CALENDAR_END.month, 1))
    subs = active_subscribers_by_month(customers, months, first)

    def per_sub(c: str) -> Column:
        return F.when(F.col("subscribers") > 0, F.col(c).cast("double") / F.col("subscribers"))

    return (usage.join(subs, "month", "left")
            .select("month", "voice_minutes", "data_mb", "sms",
                    F.coalesce(F.col("subscribers"), F.lit(0)).cast("long").alias("subscribers"))
            .select("*", per_sub("voice_minutes").alias("mou"), per_sub("data_mb").alias("mb_per_sub"),
                    per_sub("sms").alias("sms_per_sub")))


def report_months(spark: SparkSession) -> DataFrame:
    return month_list(spark, KPI_FIRST_MONTH, KPI_LAST_MONTH)


def run_kpi_churn_rate(spark: SparkSession, source_dir: str) -> DataFrame:
    return kpi_churn_rate(Warehouse.from_dir(spark, source_dir).clean_customer, report_months(spark))


def run_kpi_new_subscribers(spark: SparkSession, source_dir: str) -> DataFrame:
    return kpi_new_subscribers(Warehouse.from_dir(spark, source_dir).clean_customer)


def run_kpi_arpu(spark: SparkSession, source_dir: str) -> DataFrame:
    w = Warehouse.from_dir(spark, source_dir)
    return kpi_arpu(w.clean_invoice, w.usage_in_force, w.clean_customer, report_months(spark))


def run_kpi_revenue_by_product_region(spark: SparkSession, source_dir: str) -> DataFrame:
    w = Warehouse.from_dir(spark, source_dir)
    return kpi_revenue_by_product_region(w.billing_in_force, w.feeds.tariff_plan)


def run_kpi_network_usage(spark: SparkSession, source_dir: str) -> DataFrame:
    w = Warehouse.from_dir(spark, source_dir)
    return kpi_network_usage(w.usage_in_force, w.clean_customer, spark)
