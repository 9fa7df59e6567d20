"""Customer history jobs: keys, change detection, daily merge and integrity."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dimloom.functions.dates import ntz
from dimloom.operators.calendar import OPEN_END
from dimloom.operators.intervals import overlapping_pairs
from dimloom.operators.keys import dense_keys, surrogate_keys
from dimloom.operators.scd2 import CUSTOMER_TRACKED, detect_changes, merge_day
from dimloom.plans.cleanse import cleanse_customer
from dimloom.plans.dimensions import dim_customer_scd2
from dimloom.plans.model import Warehouse

# Customers activated before this day already hold keys in the key example.
KEYED_BEFORE = dt.date(2023, 1, 1)
# Extract day applied by the daily merge and the change detection.
MERGE_DAY = dt.date(2025, 6, 2)


def customer_keys(customers: DataFrame, keyed_before: dt.date = KEYED_BEFORE) -> DataFrame:
    """Keys of customers activated before ``keyed_before`` kept; others numbered after."""
    existing = dense_keys(customers.filter(F.col("activation_date") < F.lit(keyed_before))
                          .select("customer_id"), ["customer_id"], "sk")
    return surrogate_keys(customers.select("customer_id"), ["customer_id"], "sk", existing) \
        .select("customer_id", "sk", "is_new")


def extracted_before(subscriber_feed: DataFrame, day: dt.date) -> DataFrame:
    return subscriber_feed.filter(F.col("extracted_at") < ntz(day))


def extracted_through(subscriber_feed: DataFrame, day: dt.date) -> DataFrame:
    nxt = dt.datetime.combine(day + dt.timedelta(days=1), dt.time())
    return subscriber_feed.filter(F.col("extracted_at") < ntz(nxt))


def day_snapshot(subscriber_feed: DataFrame, day: dt.date) -> DataFrame:
    """Latest cleaned state, by day's end, of customers delivered on ``day``.

    Rows are narrowed to the day's customers before the latest-row aggregate.
    """
    start = dt.datetime.combine(day, dt.time())
    upto = extracted_through(subscriber_feed, day)
    delivered = upto.filter(F.col("extracted_at") >= ntz(start)).select("customer_id").distinct()
    return cleanse_customer(upto.join(delivered, "customer_id", "left_semi"))


def changes_on(subscriber_feed: DataFrame, day: dt.date = MERGE_DAY) -> DataFrame:
    """New, changed or unchanged label of each customer delivered on ``day``."""
    dim = dim_customer_scd2(extracted_before(subscriber_feed, day))
    current = dim.filter(F.col("is_current"))
    return detect_changes(current, day_snapshot(subscriber_feed, day), "customer_id",
                          CUSTOMER_TRACKED)


def merge_customer_day(dim: DataFrame, subscriber_feed: DataFrame, day: dt.date,
                       last_applied: dt.date | None = None,
                       max_sk: int | None = None) -> DataFrame:
    """The customer dimension after applying extract day ``day``.

    ``last_applied`` is the last day already merged; an earlier ``day`` is
    an error, and the same day again is a no-op.
    """
    if last_applied is not None and day < last_applied:
        raise ValueError(f"load day {day} is before the last applied day {last_applied}")
    merged = merge_day(dim, day_snapshot(subscriber_feed, day), day, "customer_id",
                       CUSTOMER_TRACKED, "cust_sk", start_after=max_sk)
    return merged.select("cust_sk", "customer_id", *CUSTOMER_TRACKED, "effective_from",
                         "effective_to", "is_current")


def scd2_integrity_check(dim: DataFrame, open_end: dt.date = OPEN_END) -> DataFrame:
    """Customers with other than one current version, gaps, overlaps or a closed current end."""
    w = Window.partitionBy("customer_id").orderBy("effective_from")
    prev_to = F.lag("effective_to").over(w)
    steps = dim.select("customer_id", "effective_from", "effective_to", "is_current",
                       prev_to.alias("_prev_to"))
    g = steps.groupBy("customer_id").agg(
        F.count_if(F.col("is_current")).alias("n_current"),
        F.count_if(F.col("effective_from") > F.date_add(F.col("_prev_to"), 1)).alias("n_gaps"),
        F.count_if(F.col("effective_from") <= F.col("_prev_to")).alias("n_overlaps"),
        F.coalesce(F.bool_and(F.when(F.col("is_current"), F.col("effective_to") == F.lit(open_end))),
                   F.lit(False)).alias("open_end_ok"))
    return g.filter((F.col("n_current") != 1) | (F.col("n_gaps") > 0) | (F.col("n_overlaps") > 0)
                    | ~F.col("open_end_ok"))


def overlapping_assignments(assignments: DataFrame) -> DataFrame:
    """Pairs of one customer's assignments sharing at least one day."""
    return overlapping_pairs(assignments, "customer_id", "cust_prod_id", "start_date", "end_date")


def run_surrogate_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    return customer_keys(Warehouse.from_dir(spark, source_dir).clean_customer)


def run_detect_changes(spark: SparkSession, source_dir: str) -> DataFrame:
    return changes_on(Warehouse.from_dir(spark, source_dir).feeds.subscriber_feed)


def run_dim_customer_scd2_incremental(spark: SparkSession, source_dir: str) -> DataFrame:
    feed = Warehouse.from_dir(spark, source_dir).feeds.subscriber_feed
    before = dim_customer_scd2(extracted_before(feed, MERGE_DAY))
    return merge_customer_day(before, feed, MERGE_DAY)


def run_scd2_integrity_check(spark: SparkSession, source_dir: str) -> DataFrame:
    return scd2_integrity_check(Warehouse.from_dir(spark, source_dir).dim_customer)


def run_overlapping_assignments(spark: SparkSession, source_dir: str) -> DataFrame:
    return overlapping_assignments(Warehouse.from_dir(spark, source_dir).clean_assignment)
