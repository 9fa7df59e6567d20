"""Customers whose usage breaks sharply with their own past."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dimloom.operators.quality import union_all
from dimloom.plans.model import Warehouse

AS_OF = dt.date(2025, 9, 10)
# Days judged, and days before them that give what is usual for a customer.
JUDGED_DAYS = 30
BASELINE_DAYS = 150
# A customer needs this many active days in the past; steady use still varies by MIN_SPREAD
# (in doublings); a break lies MIN_SCORE spreads above the median and MIN_RISE
# doublings above the customer's busy days, those at the HEAVY_DAY quantile.
MIN_PAST_DAYS = 8
MIN_SPREAD = 0.5
MIN_SCORE = 5.0
HEAVY_DAY = 0.95
MIN_RISE = 2.0
MEASURES = ("records", "revenue", "minutes")
# Turns the median distance from the median into a standard deviation for bell-shaped values.
SPREAD_OF_MEDIAN = 1.4826


def daily_measures(records: DataFrame) -> DataFrame:
    """Records, revenue and minutes of every customer and day."""
    seconds = F.unix_timestamp(F.col("usage_end").cast("timestamp")) - F.unix_timestamp(
        F.col("usage_start").cast("timestamp"))
    return records.groupBy("customer_id", F.to_date("usage_start").alias("usage_date")).agg(
        F.count(F.lit(1)).cast("double").alias("records"),
        F.coalesce(F.sum("revenue"), F.lit(0)).cast("double").alias("revenue"),
        (F.coalesce(F.sum(F.when(seconds > 0, seconds)), F.lit(0)) / 60).alias("minutes"))


def usage_anomalies(records: DataFrame, customers: DataFrame, as_of: dt.date = AS_OF,
                    min_score: float = MIN_SCORE) -> DataFrame:
    """Days of the last ``JUDGED_DAYS`` on which a customer used far more than is usual for it.

    What is usual is the median of the customer's own active days before
    these, and the spread is the median distance from it, both on a scale of
    doublings, so one earlier outlier moves neither and heavy and light users
    are judged alike.  Whoever has a heavy day now and then is not flagged for
    another one of that kind.  One row per customer, day and measure that breaks, with
    the usual value and how many spreads the day lies above it; customers
    with a short past or unknown to the CRM are not judged.
    """
    day = F.lit(as_of)
    first_judged, first_past = F.date_sub(day, JUDGED_DAYS), F.date_sub(day, JUDGED_DAYS + BASELINE_DAYS)
    used = F.to_date("usage_start")
    daily = daily_measures(records.filter((used >= first_past) & (used < day)))
    long = union_all([daily.select("customer_id", "usage_date", F.lit(m).alias("measure"), F.col(m).alias("value"),
                                   F.log2(F.col(m) + F.lit(1.0)).alias("level")) for m in MEASURES])
    key = ["customer_id", "measure"]
    past = long.filter(F.col("usage_date") < first_judged)
    usual = past.groupBy(*key).agg(F.median("level").alias("usual"),
                                   F.percentile("level", F.lit(HEAVY_DAY)).alias("heavy"),
                                   F.count(F.lit(1)).alias("past_days")).filter(
        F.col("past_days") >= F.lit(MIN_PAST_DAYS))
    spread = past.join(usual, key).groupBy(*key, "usual", "heavy", "past_days").agg(
        F.greatest(F.lit(MIN_SPREAD), F.lit(SPREAD_OF_MEDIAN) * F.median(F.abs(F.col("level") - F.col("usual"))))
        .alias("spread"))
    score = (F.col("level") - F.col("usual")) / F.col("spread")
    return long.filter(F.col("usage_date") >= first_judged).join(spread, key).withColumn("score", score).filter(
        (F.col("score") >= F.lit(min_score)) & (F.col("level") >= F.col("heavy") + F.lit(MIN_RISE))).join(
        customers.select("customer_id", "customer_type", "region"), "customer_id").select(
        "customer_id", "customer_type", "region", "usage_date", "measure", "value",
        (F.pow(F.lit(2.0), F.col("usual")) - F.lit(1.0)).alias("usual_value"), "past_days", "score")


def run_usage_anomalies(spark: SparkSession, source_dir: str) -> DataFrame:
    w = Warehouse.from_dir(spark, source_dir)
    return usage_anomalies(w.clean_cdr, w.clean_customer)
