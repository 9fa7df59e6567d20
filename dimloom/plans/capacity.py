"""Sessions in progress at once, for sizing the network."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dimloom.plans.model import Warehouse

SLICE = ["service_id", "usage_date", "hour"]


def peak_concurrent_sessions(records: DataFrame) -> DataFrame:
    """Greatest number of sessions in progress at one instant, per service and day.

    A session counts from its start up to, but not at, its end; without an
    end after its start it never does.  ``peak_at`` is the first instant of
    the day with that number, midnight if sessions carried over reach it.

    Starts and ends are summed per instant first, then swept hour by hour: the
    sums of the hours give the sessions that each hour inherits, so hours of
    one service are counted in different tasks and no session is copied into
    the days it spans.
    """
    valid = records.filter(F.col("usage_end") > F.col("usage_start"))
    steps = valid.select("service_id", F.explode(F.array(
        F.struct(F.col("usage_start").alias("at"), F.lit(1).alias("step")),
        F.struct(F.col("usage_end").alias("at"), F.lit(-1).alias("step")))).alias("e")).groupBy(
        "service_id", "e.at").agg(F.sum("e.step").alias("step"))

    def sliced(df: DataFrame) -> DataFrame:
        return df.select("service_id", F.to_date("at").alias("usage_date"), F.hour("at").alias("hour"),
                         "at", "step")

    hours = Window.partitionBy("service_id").orderBy("usage_date", "hour")
    inherited = sliced(steps).groupBy(*SLICE).agg(F.sum("step").alias("change")).select(
        *SLICE, (F.sum("change").over(hours) - F.col("change")).alias("before"),
        F.sum("change").over(hours).alias("after"), F.lead("usage_date").over(hours).alias("next_date"))
    # Days that begin with sessions in progress get an instant at midnight that changes nothing.
    midnights = inherited.filter((F.col("after") > 0) & (F.col("next_date") > F.col("usage_date"))).select(
        "service_id", F.explode(F.sequence(F.date_add("usage_date", 1), F.col("next_date"))).alias("usage_date"),
        F.lit(0).alias("hour"), F.col("after").alias("before"))
    # A first hour without starts or ends inherits what the hours before it left.
    carried = inherited.select(*SLICE, "before").unionByName(
        midnights.join(inherited.select(*SLICE), SLICE, "left_anti").select(*SLICE, "before"))
    instants = sliced(steps).unionByName(midnights.select(
        *SLICE, F.col("usage_date").cast("timestamp_ntz").alias("at"), F.lit(0).cast("long").alias("step")))
    # Instants of equal time are peers: each sees the sum over all of them.
    within = Window.partitionBy(*SLICE).orderBy("at")
    running = instants.withColumn(
        "change", F.sum("step").over(within)).join(carried, SLICE).select(
        "service_id", "usage_date", "at", (F.col("before") + F.col("change")).alias("n"))
    return running.filter(F.col("n") > 0).groupBy("service_id", "usage_date", "n").agg(
        F.min("at").alias("at")).groupBy("service_id", "usage_date").agg(
        F.max("n").alias("peak_sessions"), F.max_by("at", "n").alias("peak_at"))


def run_peak_concurrent_sessions(spark: SparkSession, source_dir: str) -> DataFrame:
    return peak_concurrent_sessions(Warehouse.from_dir(spark, source_dir).clean_cdr)
