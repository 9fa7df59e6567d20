"""Staging: raw feeds appended as delivered, with audit columns."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from dimloom.functions.dates import ntz
from dimloom.session import scratch_path
from dimloom.sources.feeds import read_feed
from dimloom.sources.schemas import FEEDS, SOURCE_SYSTEMS

# Load time stamped on staged rows by the staging example.
STAGE_LOAD_TS = dt.datetime(2025, 9, 11, 2, 0, 0)


def stage_load(df: DataFrame, source_system: str, load_ts: dt.datetime) -> DataFrame:
    """The feed's rows unchanged, plus ``load_date`` and ``source_system``."""
    return df.select("*", ntz(load_ts).alias("load_date"),
                     F.lit(source_system).alias("source_system"))


def stage_sources(spark: SparkSession, source_dir: str, staging_root: str,
                  load_ts: dt.datetime) -> DataFrame:
    """Append every feed to staging; one row per feed with the rows appended.

    Each feed is read under its declared schema (a missing or retyped
    column fails the run before anything is written), and appended as
    delivered, repeated rows included.  Rows are counted while they are
    written.  Staging keeps every load, so running again appends again.
    """
    feeds = {name: read_feed(spark, source_dir, name) for name in FEEDS}
    counts = []
    for name, df in feeds.items():
        system = SOURCE_SYSTEMS[name]
        obs = Observation(f"staged_{name}_{load_ts.isoformat()}")
        (stage_load(df, system, load_ts).observe(obs, F.count(F.lit(1)).alias("n"))
         .write.mode("append").parquet(f"{staging_root.rstrip('/')}/{name}"))
        counts.append((name, system, int(obs.get["n"])))
    return spark.createDataFrame(counts, "table_name string, source_system string, n_rows bigint")


def run_stage_sources(spark: SparkSession, source_dir: str) -> DataFrame:
    return stage_sources(spark, source_dir, scratch_path(spark, "staging"), STAGE_LOAD_TS)
