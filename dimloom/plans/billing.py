"""Recurring billing periods and usage rating."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dimloom.operators.sizing import broadcast_if_small
from dimloom.plans.dimensions import CATALOGUE_ROWS
from dimloom.plans.model import Warehouse

# Day up to which periods are owed.
BILLING_AS_OF = dt.date(2025, 9, 10)
# Most monthly periods one assignment is billed for.
MAX_PERIODS = 100


def billing_periods(assignments: DataFrame, plans: DataFrame, customer_ids: DataFrame,
                    as_of: dt.date = BILLING_AS_OF, max_periods: int = MAX_PERIODS) -> DataFrame:
    """One period per calendar month owed by each postpaid assignment.

    Periods start at the first of the start month and every month after, at
    most ``max_periods``, while the period start is before ``as_of`` and
    before the end date.  No proration; issued the day after month end.
    The month list is expanded per row with ``sequence``, after filtering
    out rows with no period (a reversed range would count down).
    """
    post = broadcast_if_small(
        plans.filter(F.col("product_type") == "Postpaid").select("product_id", "monthly_fee"),
        CATALOGUE_ROWS)
    known = customer_ids.select("customer_id").distinct()
    a = assignments.join(post, "product_id").join(known, "customer_id", "left_semi")
    m0 = F.trunc(F.col("start_date"), "month")
    stop = F.when(F.col("end_date").isNull(), F.lit(as_of)).otherwise(F.least(F.lit(as_of), F.col("end_date")))
    last = F.least(F.trunc(F.date_sub(stop, 1), "month"), F.add_months(m0, max_periods - 1))
    periods = (a.withColumn("_m0", m0).withColumn("_last", last)
               .filter(F.col("_m0") < stop)
               .withColumn("billing_period_start",
                           F.explode(F.sequence(F.col("_m0"), F.col("_last"), F.expr("INTERVAL 1 MONTH")))))
    return periods.select(
        "cust_prod_id", "customer_id", "product_id", "billing_period_start",
        F.last_day("billing_period_start").alias("billing_period_end"),
        F.date_add(F.last_day("billing_period_start"), 1).alias("invoice_issued_date"),
        "monthly_fee")


def rate_usage(records: DataFrame, services: DataFrame, factor: Decimal = Decimal("1")) -> DataFrame:
    """Re-rate records: quantity x unit price x factor, rounded half away from zero."""
    svc = broadcast_if_small(services.select("service_id", "unit_price"), CATALOGUE_ROWS)
    rated = F.round(F.col("quantity") * F.col("unit_price") * F.lit(Decimal(factor)), 4)
    return (records.join(svc, "service_id")
            .select("cdr_id", "service_id", "quantity", "unit_price",
                    rated.cast("decimal(10,4)").alias("rated_charge"),
                    F.col("revenue").alias("charge")))


def run_billing_periods(spark: SparkSession, source_dir: str) -> DataFrame:
    w = Warehouse.from_dir(spark, source_dir)
    return billing_periods(w.clean_assignment, w.feeds.tariff_plan, w.feeds.subscriber_feed)


def run_rate_usage(spark: SparkSession, source_dir: str) -> DataFrame:
    w = Warehouse.from_dir(spark, source_dir)
    return rate_usage(w.clean_cdr, w.feeds.network_service)
