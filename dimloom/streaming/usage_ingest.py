"""Continuous ingestion of usage records into the daily usage fact.

Records are deduplicated on ``cdr_id`` by the stream itself
(``dropDuplicates`` keeps every seen id in the checkpointed state store),
so a copy delivered months later is still dropped.  Each micro-batch is
summed per customer, service and day, joined to the dimensions, and added
to the fact rows of the months it touches; other months are not read or
rewritten.  Late records simply update their own day.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dimloom.operators.keys import fill_keys, lasting_keys, max_key
from dimloom.plans import facts
from dimloom.plans.dimensions import keep_customer_keys
from dimloom.sources.schemas import CDRS, FACT_USAGE
from dimloom.sources.store import WarehouseStore
from dimloom.streaming.common import BATCH_MARK, already_applied, publish_batch, run_file_stream


def _add(a: Column, b: Column, dtype: str) -> Column:
    """Null-skipping sum of two partial sums (null only when both are null)."""
    return (F.when(a.isNull() & b.isNull(), F.lit(None))
            .otherwise(F.coalesce(a, F.lit(0)) + F.coalesce(b, F.lit(0))).cast(dtype))


def add_to_fact(existing: DataFrame, fresh: DataFrame) -> DataFrame:
    """Fact rows with the fresh partial sums added to rows of equal key; new rows have no key yet."""
    e = existing.alias("e")
    f = fresh.alias("f")
    j = e.join(f, [e[k] == f[k] for k in facts.USAGE_KEY], "full_outer")

    def pick(c: str) -> Column:
        return F.coalesce(F.col(f"f.{c}"), F.col(f"e.{c}")).alias(c)

    return j.select(
        F.col("e.usage_sk").alias("usage_sk"), *[pick(k) for k in ("customer_id", "cust_sk", "service_id", "service_sk",
                                              "date_sk")],
        _add(F.col("e.total_quantity"), F.col("f.total_quantity"), "decimal(12,3)").alias("total_quantity"),
        _add(F.col("e.total_revenue"), F.col("f.total_revenue"), "decimal(12,4)").alias("total_revenue"))


def usage_batch_handler(store: WarehouseStore, dim_customer: DataFrame, dim_service: DataFrame):
    """The foreachBatch function that adds one deduplicated batch to the fact."""
    def handle(batch: DataFrame, batch_id: int) -> None:
        if already_applied(store, batch_id):
            return
        prev = store.latest()
        records = batch.select("cdr_id", "customer_id", "service_id", "usage_start", "usage_end",
                               "quantity", F.col("charge").alias("revenue"), "received_at")
        # Numbered and so stored, as both its months and its rows are needed.
        fresh = facts.fact_usage_from_daily(facts.daily_usage(records), dim_customer, dim_service)
        months = sorted(str(r["m"]) for r in
                        fresh.select(F.floor(F.col("date_sk") / 100).cast("int").alias("m"))
                        .distinct().collect())
        entry = prev.tables.get("fact_usage") if prev else None
        if not months:
            publish_batch(store, prev, {}, batch_id)
            return
        if entry is None:
            merged = fresh.select(*FACT_USAGE.fieldNames())
        else:
            issued = max_key(store.read_table(entry), "usage_sk")
            merged = fill_keys(add_to_fact(store.read_table(entry, months), fresh), "usage_sk", issued).select(
                *FACT_USAGE.fieldNames())
        written = store.write_table(merged, "fact_usage", f"b{batch_id:08d}-{store.new_run_id()}", "date_sk")
        table = written if entry is None else entry.with_months(written, months)
        publish_batch(store, prev, {"fact_usage": table}, batch_id)
    return handle


def stream_usage_ingest(store: WarehouseStore, landing_dir: str, checkpoint_dir: str,
                        dim_customer: DataFrame, dim_service: DataFrame, files_per_batch: int = 1) -> DataFrame:
    """Drain the usage records in ``landing_dir`` into the fact; returns the fact.

    The dimensions are written on every start, before the stream runs, so
    micro-batches join stored tables and a restart sees customers added since.
    Customer versions and services that an earlier start wrote keep their keys,
    so the fact rows stored by then still point to them.
    """
    spark = store.spark
    run = store.new_run_id()
    prev = store.latest()
    applied = int(prev.marks.get(BATCH_MARK, -1)) if prev else -1
    if prev and "dim_customer" in prev.tables:
        dim_customer = keep_customer_keys(dim_customer.drop("cust_sk"), store.read_table(prev.tables["dim_customer"]))
        dim_service = lasting_keys(dim_service.drop("service_sk"), ["service_id"], "service_sk",
                                   store.read_table(prev.tables["dim_service"])).select(dim_service.columns)
    dims = publish_batch(store, prev, {
        "dim_customer": store.write_table(dim_customer, "dim_customer", run),
        "dim_service": store.write_table(dim_service, "dim_service", run)}, applied)
    dim_customer = store.read_table(dims.tables["dim_customer"])
    dim_service = store.read_table(dims.tables["dim_service"])
    run_file_stream(spark, landing_dir, CDRS, checkpoint_dir,
                    usage_batch_handler(store, dim_customer, dim_service),
                    prepare=lambda s: s.dropDuplicates(["cdr_id"]), files_per_batch=files_per_batch)
    latest = store.latest()
    if latest is None or "fact_usage" not in latest.tables:
        return spark.createDataFrame([], FACT_USAGE)
    return store.read_table(latest.tables["fact_usage"])
