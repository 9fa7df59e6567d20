"""Continuous type 2 merge of CRM records into the customer dimension.

Each micro-batch is appended to a history of delivered CRM rows.  The
versions of the customers in the batch are then rebuilt from their whole
history with the same rule as the full load (state per load day, runs of
equal state), which applies the batch's load days in order and ignores
late rows older than an applied one.  Versions that already exist keep
their key; new versions are numbered above the previous maximum, so a key
never changes once written.  Customers absent from the batch keep their
rows untouched.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from dimloom.operators.scd2 import CUSTOMER_TRACKED, versions_from_history
from dimloom.plans.dimensions import (
    SNAPSHOT_CHECK_COLUMNS, customer_history_rows, keep_customer_keys)
from dimloom.sources.schemas import DIM_CUSTOMER, SUBSCRIBER_FEED
from dimloom.sources.store import TableEntry, WarehouseStore
from dimloom.streaming.common import already_applied, publish_batch, run_file_stream

HISTORY_TABLE = "crm_history"
DIM_TABLE = "dim_customer"


def customer_batch_handler(store: WarehouseStore):
    def handle(batch: DataFrame, batch_id: int) -> None:
        if already_applied(store, batch_id):
            return
        prev = store.latest()
        run = f"b{batch_id:08d}-{store.new_run_id()}"
        appended = store.write_table(batch.select(*SUBSCRIBER_FEED.fieldNames()), HISTORY_TABLE, run)
        old_hist = prev.tables.get(HISTORY_TABLE) if prev else None
        history = appended if old_hist is None else TableEntry(
            old_hist.paths + appended.paths, None, old_hist.schema_json)
        touched = batch.select("customer_id").distinct()
        rows = customer_history_rows(store.read_table(history).join(touched, "customer_id", "left_semi"))
        versions = versions_from_history(rows, "customer_id", CUSTOMER_TRACKED, "last_updated",
                                         "load_day", check_cols=SNAPSHOT_CHECK_COLUMNS)
        old_dim = store.read_table(prev.tables[DIM_TABLE]) if prev and DIM_TABLE in prev.tables else None
        keyed = keep_customer_keys(versions, old_dim)
        if old_dim is not None:
            keyed = old_dim.join(touched, "customer_id", "left_anti").unionByName(keyed)
        dim = store.write_table(keyed.select(*DIM_CUSTOMER.fieldNames()), DIM_TABLE, run)
        publish_batch(store, prev, {HISTORY_TABLE: history, DIM_TABLE: dim}, batch_id)
    return handle


def stream_customer_changes(store: WarehouseStore, landing_dir: str, checkpoint_dir: str,
                            files_per_batch: int = 1) -> DataFrame:
    """Drain CRM rows in ``landing_dir`` into the customer dimension; returns it."""
    spark = store.spark
    run_file_stream(spark, landing_dir, SUBSCRIBER_FEED, checkpoint_dir, customer_batch_handler(store),
                    files_per_batch=files_per_batch)
    latest = store.latest()
    if latest is None or DIM_TABLE not in latest.tables:
        return spark.createDataFrame([], DIM_CUSTOMER)
    return store.read_table(latest.tables[DIM_TABLE]).select(*DIM_CUSTOMER.fieldNames())
