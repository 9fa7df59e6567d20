"""Distinct active customers over any window of days, from stored daily summaries."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dimloom.functions.dates import ntz
from dimloom.operators.dedup import one_per_key
from dimloom.session import scratch_path
from dimloom.sources.feeds import Feeds
from dimloom.sources.store import Manifest, WarehouseStore

TABLE = "daily_activity"
FIRST_DAY = dt.date(2025, 3, 1)
LAST_DAY = dt.date(2025, 9, 10)
WINDOW_DAYS = 30
# Size of a day's sketch: 2**14 registers, at most 16 kB, with a standard error below 1 %.
SKETCH_LOG_SIZE = 14


def day_number(date) -> F.Column:
    """Days since 1970; the stored summaries are split by it, one folder per day."""
    return F.datediff(date, F.lit(dt.date(1970, 1, 1)))


def daily_summaries(cdrs: DataFrame) -> DataFrame:
    """One row per usage day: a distinct-count sketch of its customers and its number of records."""
    records = one_per_key(cdrs.select("cdr_id", "customer_id", F.to_date("usage_start").alias("usage_date")),
                          ["cdr_id"])
    return records.groupBy("usage_date").agg(
        F.hll_sketch_agg("customer_id", SKETCH_LOG_SIZE).alias("customers"),
        F.count(F.lit(1)).alias("n_records")).withColumn("day_number", day_number("usage_date"))


def store_summaries(store: WarehouseStore, cdrs: DataFrame) -> Manifest:
    """Summarise all days and publish them."""
    prev = store.latest() or Manifest()
    entry = store.write_table(daily_summaries(cdrs), TABLE, store.new_run_id(), "day_number")
    return store.publish(Manifest(tables=prev.tables | {TABLE: entry}, marks=prev.marks))


def renew_days(store: WarehouseStore, cdrs: DataFrame, since: dt.datetime) -> Manifest:
    """Renew the summaries of the days that records received after ``since`` belong to.

    ``cdrs`` are all records so far.  The days are at most those of the usage
    history; only they are read again and only their folders change.
    """
    prev = store.latest()
    used = F.to_date("usage_start")
    days = [r[0] for r in cdrs.filter(F.col("received_at") > ntz(since)).select(
        day_number(used)).distinct().collect()]
    if not days:
        return prev
    fresh = daily_summaries(cdrs.filter(day_number(used).isin(days)))
    entry = store.write_table(fresh, TABLE, store.new_run_id(), "day_number")
    table = prev.tables[TABLE].with_months(entry, [str(d) for d in days])
    return store.publish(Manifest(tables=prev.tables | {TABLE: table}, marks=prev.marks))


def rolling_active_subscribers(summaries: DataFrame, first_day: dt.date = FIRST_DAY,
                               last_day: dt.date = LAST_DAY, window_days: int = WINDOW_DAYS) -> DataFrame:
    """Customers with usage in the ``window_days`` days up to each day, from the summaries alone.

    Every summary joins the windows of the days that follow it; merged
    sketches count a customer of several days once.
    """
    spark = summaries.sparkSession
    calendar = spark.range((last_day - first_day).days + 1).select(
        F.date_add(F.lit(first_day), F.col("id").cast("int")).alias("usage_date"))
    windows = summaries.select("customers", "n_records", F.explode(F.sequence(
        F.col("usage_date"), F.date_add("usage_date", window_days - 1))).alias("usage_date")).filter(
        F.col("usage_date").between(F.lit(first_day), F.lit(last_day))).groupBy("usage_date").agg(
        F.hll_sketch_estimate(F.hll_union_agg("customers")).alias("customers"), F.sum("n_records").alias("n"))
    return calendar.join(windows, "usage_date", "left").select(
        "usage_date", F.coalesce("customers", F.lit(0)).cast("long").alias("approx_customers"),
        F.coalesce("n", F.lit(0)).cast("long").alias("n_records"))


def run_rolling_active_subscribers(spark: SparkSession, source_dir: str) -> DataFrame:
    store = WarehouseStore(spark, scratch_path(spark, "activity"))
    published = store_summaries(store, Feeds(spark, source_dir).cdrs)
    return rolling_active_subscribers(store.read_table(published.tables[TABLE]))
