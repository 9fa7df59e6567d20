"""How long subscribers stay, and how they move between plans."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dimloom.operators.sizing import broadcast_if_small
from dimloom.plans.dimensions import CATALOGUE_ROWS
from dimloom.plans.model import Warehouse

LAST_MONTH = dt.date(2025, 9, 1)


def _months(first: Column, last: Column) -> Column:
    """The months from ``first`` to ``last``; none where the range is reversed."""
    return F.explode(F.when(first <= last, F.sequence(first, last, F.expr("INTERVAL 1 MONTH"))))


def subscriber_retention(customers: DataFrame, last_month: dt.date = LAST_MONTH) -> DataFrame:
    """Share of each activation month's customers still there at the start of every later month.

    Customers are first counted by activation month and the last month whose
    first day they reached.  Only these counts, at most one per pair of
    months, are expanded along the months.
    """
    reached = F.least(F.trunc(F.coalesce("deactivation_date", F.lit(last_month)), "month"), F.lit(last_month))
    counts = customers.filter(F.col("activation_date").isNotNull()).groupBy(
        F.trunc("activation_date", "month").alias("cohort_month"), reached.alias("reached")).agg(
        F.count(F.lit(1)).alias("n"))
    second = F.add_months("cohort_month", 1)
    grid = counts.groupBy("cohort_month").agg(F.sum("n").alias("cohort_size")).select(
        "*", _months(second, F.lit(last_month)).alias("month"))
    kept = counts.select("cohort_month", "n", _months(second, F.col("reached")).alias("month")).groupBy(
        "cohort_month", "month").agg(F.sum("n").alias("retained"))
    retained = F.coalesce("retained", F.lit(0)).cast("long")
    return grid.join(kept, ["cohort_month", "month"], "left").select(
        "cohort_month", F.months_between("month", "cohort_month").cast("int").alias("months_since"), "cohort_size",
        retained.alias("retained"), (retained / F.col("cohort_size")).cast("double").alias("retention"))


def plan_migrations(assignments: DataFrame, plans: DataFrame) -> DataFrame:
    """Moves between plans per month, with what they change in monthly fees.

    Neighbouring assignments of a customer, by start day, with different plans
    are a move in the month in which the later one starts.  The change in fees
    is null if one of the plans is not in the catalogue.
    """
    in_order = Window.partitionBy("customer_id").orderBy("start_date", "cust_prod_id")
    moves = assignments.filter(F.col("end_date").isNull() | (F.col("end_date") >= F.col("start_date"))).select(
        "customer_id", F.trunc("start_date", "month").alias("month"),
        F.lag("product_id").over(in_order).alias("from_product_id"), F.col("product_id").alias("to_product_id")).filter(
        F.col("from_product_id") != F.col("to_product_id"))
    key = ["month", "from_product_id", "to_product_id"]
    counted = moves.groupBy(*key, "customer_id").agg(F.count(F.lit(1)).alias("n")).groupBy(*key).agg(
        F.sum("n").alias("n_moves"), F.count(F.lit(1)).alias("n_customers"))

    def fees(side: str) -> DataFrame:
        return broadcast_if_small(plans.select(F.col("product_id").alias(f"{side}_product_id"),
                                               F.col("monthly_fee").alias(f"{side}_fee")), CATALOGUE_ROWS)

    change = F.col("n_moves") * (F.col("to_fee") - F.col("from_fee"))
    return counted.join(fees("from"), "from_product_id", "left").join(fees("to"), "to_product_id", "left").select(
        *key, "n_moves", "n_customers", change.cast("decimal(18,2)").alias("fee_change"))


def run_subscriber_retention(spark: SparkSession, source_dir: str) -> DataFrame:
    return subscriber_retention(Warehouse.from_dir(spark, source_dir).clean_customer)


def run_plan_migrations(spark: SparkSession, source_dir: str) -> DataFrame:
    w = Warehouse.from_dir(spark, source_dir)
    return plan_migrations(w.clean_assignment, w.feeds.tariff_plan)
