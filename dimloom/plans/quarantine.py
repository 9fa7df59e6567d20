"""Records that the bridge and fact loads leave out, kept with the reason for repair."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dimloom.operators.calendar import in_calendar
from dimloom.operators.quality import union_all
from dimloom.operators.sizing import broadcast_if_small
from dimloom.plans import cleanse
from dimloom.plans.dimensions import CATALOGUE_ROWS
from dimloom.plans.warehouse import warehouse_refresh
from dimloom.session import scratch_path
from dimloom.sources.feeds import Feeds
from dimloom.sources.store import Manifest, WarehouseStore

TABLE = "quarantine"


def _known(df: DataFrame, key: str, flag: str) -> DataFrame:
    return df.select(key).distinct().withColumn(flag, F.lit(True))


def _rejects(load: str, records: DataFrame, record_id: str, date: Column, amount: Column,
             reasons: dict[str, Column]) -> DataFrame:
    """One row per record and reason that holds for it."""
    found = F.array_compact(F.array(*[F.when(rule, F.lit(name)) for name, rule in reasons.items()]))
    return records.select(
        F.lit(load).alias("load_name"), F.col(record_id).alias("record_id"), F.explode(found).alias("reason"),
        "customer_id", date.alias("record_date"), amount.cast("decimal(18,4)").alias("amount"))


def quarantine_rejects(feeds: Feeds, dim_customer: DataFrame, dim_product: DataFrame, dim_service: DataFrame,
                       fact_billing: DataFrame) -> DataFrame:
    """Cleaned records without a row in the bridge or the facts, by reason.

    The tables are those of a finished load.  An invoice that is otherwise in
    order lacks a plan in force if the billing fact does not hold it.
    """
    customers = _known(dim_customer, "customer_id", "known_customer")
    plans = broadcast_if_small(_known(dim_product, "product_id", "known_product"), CATALOGUE_ROWS)
    services = broadcast_if_small(_known(dim_service, "service_id", "known_service"), CATALOGUE_ROWS)

    def absent(flag: str) -> Column:
        return F.col(flag).isNull()

    start, issued, used = F.col("start_date"), F.col("invoice_issued_date"), F.to_date("usage_start")
    assignments = cleanse.cleanse_customer_product(feeds.subscription_feed).join(
        customers, "customer_id", "left").join(plans, "product_id", "left")
    invoices = cleanse.cleanse_billing(feeds.invoice_feed).join(customers, "customer_id", "left").join(
        _known(fact_billing, "billing_id", "billed"), "billing_id", "left")
    usage = cleanse.cleanse_cdr(feeds.cdrs).join(customers, "customer_id", "left").join(services, "service_id", "left")
    none = F.lit(None)
    return union_all([
        _rejects("dim_customer_product", assignments, "cust_prod_id", start, none, {
            "unknown_customer": absent("known_customer"), "unknown_product": absent("known_product"),
            "outside_calendar": ~in_calendar(start)}),
        _rejects("fact_billing", invoices, "billing_id", issued, F.col("total_charge"), {
            "unknown_customer": absent("known_customer"), "outside_calendar": ~in_calendar(issued),
            "no_assignment": ~absent("known_customer") & in_calendar(issued) & absent("billed")}),
        _rejects("fact_usage", usage, "cdr_id", used, F.col("revenue"), {
            "unknown_customer": absent("known_customer"), "unknown_service": absent("known_service"),
            "outside_calendar": ~in_calendar(used)})])


def load_with_quarantine(store: WarehouseStore, feeds: Feeds) -> Manifest:
    """Load the warehouse and publish, beside its tables, what the loads left out."""
    loaded = warehouse_refresh(store, feeds)
    tables = {name: store.read_table(loaded.tables[name])
              for name in ("dim_customer", "dim_product", "dim_service", "fact_billing")}
    entry = store.write_table(quarantine_rejects(feeds, **tables), TABLE, store.new_run_id())
    return store.publish(Manifest(tables=loaded.tables | {TABLE: entry}, marks=loaded.marks))


def run_quarantine_rejects(spark: SparkSession, source_dir: str) -> DataFrame:
    store = WarehouseStore(spark, scratch_path(spark, "quarantine"))
    return store.read_table(load_with_quarantine(store, Feeds(spark, source_dir)).tables[TABLE])
