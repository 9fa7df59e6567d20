"""One stored row per customer with status, plans, balance and recent usage."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dimloom.operators.sizing import broadcast_if_small
from dimloom.plans.cleanse import clean_customer_rows
from dimloom.plans.dimensions import CATALOGUE_ROWS
from dimloom.plans.model import Warehouse
from dimloom.sources.store import replace_table

AS_OF = dt.date(2025, 9, 10)
RECENT_DAYS = 90

# What each feed adds to a customer's profile, by column.
PARTS = {
    "crm": "struct<last_updated: timestamp_ntz, customer_type: string, region: string, activation_date: date, "
           "deactivation_date: date>",
    "product_code": "string", "invoices": "bigint", "billed": "decimal(18,2)",
    "outstanding": "decimal(18,2)", "days": "bigint", "revenue": "decimal(18,4)", "last_date": "date"}


def _part(df: DataFrame, **columns: Column) -> DataFrame:
    return df.select("customer_id", *[columns.get(c, F.lit(None)).cast(kind).alias(c) for c, kind in PARTS.items()])


def customer_profiles(w: Warehouse, as_of: dt.date = AS_OF, recent_days: int = RECENT_DAYS) -> DataFrame:
    """Profile of every customer of the CRM as of a day.

    Each feed is reduced by its own record id, and usage to one row per
    customer and day.  What is left of all feeds meets in a single grouping by
    customer, combined before it is shuffled, so a customer with very many
    records is a few rows by then.  The version history, which is built by customer
    too, joins where it lies.
    """
    day = F.lit(as_of)
    plans = broadcast_if_small(w.feeds.tariff_plan.select("product_id", "product_code"), CATALOGUE_ROWS)
    crm_type = [f.split(":")[0].strip() for f in PARTS["crm"][7:-1].split(",")]
    used = F.to_date("usage_start")
    daily = w.clean_cdr.filter(used < day).groupBy("customer_id", used.alias("date")).agg(
        F.sum("revenue").alias("revenue"))
    recent = F.col("date") >= F.date_sub(day, recent_days)
    parts = [
        _part(clean_customer_rows(w.feeds.subscriber_feed), crm=F.struct(*crm_type)),
        _part(w.clean_assignment.filter("is_current").join(plans, "product_id"),
              product_code=F.col("product_code")),
        _part(w.clean_invoice, invoices=F.lit(1), billed=F.col("total_charge"),
              outstanding=F.col("total_charge") - F.col("amount_paid")),
        _part(daily, days=F.when(recent, 1), revenue=F.when(recent, F.col("revenue")), last_date=F.col("date")),
    ]
    rows = parts[0]
    for part in parts[1:]:
        rows = rows.unionByName(part)

    def total(name: str) -> Column:
        return F.coalesce(F.sum(name), F.lit(0)).cast(PARTS[name]).alias(name)

    one = rows.groupBy("customer_id").agg(
        F.max("crm").alias("crm"), F.array_sort(F.collect_set("product_code")).alias("plan_codes"),
        *[total(c) for c in ("invoices", "billed", "outstanding", "days", "revenue")],
        F.max("last_date").alias("last_date")).filter(F.col("crm").isNotNull()).join(
        w.versions.groupBy("customer_id").agg(F.count(F.lit(1)).alias("n_versions")), "customer_id", "left")
    left = F.col("crm.deactivation_date")
    return one.select(
        "customer_id", "crm.customer_type", "crm.region", "crm.activation_date",
        (left.isNull() | (left > day)).alias("is_active"),
        F.coalesce("n_versions", F.lit(0)).cast("long").alias("n_versions"), "plan_codes",
        F.col("invoices").alias("n_invoices"), "billed", "outstanding", F.col("days").alias("usage_days"),
        F.col("revenue").alias("usage_revenue"), F.col("last_date").alias("last_usage_date"))


def run_customer_360(spark: SparkSession, source_dir: str) -> DataFrame:
    return replace_table(customer_profiles(Warehouse.from_dir(spark, source_dir)), "customer_profile")
