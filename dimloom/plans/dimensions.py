"""Dimension loads: plans, services, type 2 customers and the plan bridge."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dimloom.functions.dates import date_key
from dimloom.operators.calendar import CALENDAR_END, CALENDAR_START, OPEN_END, in_calendar
from dimloom.operators.keys import lasting_keys
from dimloom.operators.scd2 import CUSTOMER_TRACKED, number_versions, versions_from_history
from dimloom.operators.sizing import broadcast_if_small
from dimloom.plans.cleanse import clean_customer_rows
from dimloom.sources.feeds import Feeds
from dimloom.sources.store import replace_table

# Catalogue tables stay far below this; beyond it the join shuffles.
CATALOGUE_ROWS = 10_000


def dim_product(tariff_plan: DataFrame, previous: DataFrame | None = None) -> DataFrame:
    """Plans numbered 1, 2, ... in ``product_id`` order; a rerun gives the same keys.

    Plans of a ``previous`` dimension keep their key, later ones follow.
    """
    keyed = lasting_keys(tariff_plan, ["product_id"], "product_sk", previous)
    return keyed.select("product_sk", "product_id", "product_code", "product_name",
                        "product_type", "monthly_fee")


def dim_service(network_service: DataFrame, previous: DataFrame | None = None) -> DataFrame:
    """Services numbered 1, 2, ... in ``service_id`` order; keys last like those of plans."""
    keyed = lasting_keys(network_service, ["service_id"], "service_sk", previous)
    return keyed.select("service_sk", "service_id", "service_name", "unit_of_measure", "unit_price")


# Cleaned columns that must agree between rows sharing a customer and change time.
SNAPSHOT_CHECK_COLUMNS = ("customer_name", "activation_date", "deactivation_date")


def customer_history_rows(subscriber_feed: DataFrame) -> DataFrame:
    """Cleaned CRM rows with the load day that delivered each."""
    rows = clean_customer_rows(subscriber_feed)
    return rows.select("customer_id", *CUSTOMER_TRACKED, *SNAPSHOT_CHECK_COLUMNS, "last_updated",
                       F.to_date("extracted_at").alias("load_day"))


def dim_customer_versions(subscriber_feed: DataFrame,
                          history_start: dt.date = CALENDAR_START) -> DataFrame:
    """Type 2 versions of (msisdn, region, customer_type), without keys.

    Fails when two different cleaned rows share a customer and change time.
    """
    rows = customer_history_rows(subscriber_feed)
    return versions_from_history(rows, "customer_id", CUSTOMER_TRACKED,
                                 order_col="last_updated", day_col="load_day",
                                 history_start=history_start, open_end=OPEN_END,
                                 check_cols=SNAPSHOT_CHECK_COLUMNS)


def dim_customer_scd2(subscriber_feed: DataFrame,
                      history_start: dt.date = CALENDAR_START) -> DataFrame:
    """The customer dimension rebuilt from the whole CRM feed."""
    versions = dim_customer_versions(subscriber_feed, history_start)
    return number_versions(versions, "customer_id", "cust_sk").select(
        "cust_sk", "customer_id", *CUSTOMER_TRACKED, "effective_from", "effective_to", "is_current")


def keep_customer_keys(versions: DataFrame, previous: DataFrame | None) -> DataFrame:
    """Version keys that survive reloads.

    A version already published (same customer and start day) keeps its
    key; other versions are numbered above the previous maximum.
    """
    cols = ["cust_sk", "customer_id", *CUSTOMER_TRACKED, "effective_from", "effective_to", "is_current"]
    return lasting_keys(versions, ["customer_id", "effective_from"], "cust_sk",
                        previous).select(*cols)


def bridge_rows(assignments: DataFrame, dim_customer: DataFrame, dim_prod: DataFrame,
                cal_start: dt.date = CALENDAR_START, cal_end: dt.date = CALENDAR_END) -> DataFrame:
    """Assignments resolved to every version of their customer, with plan keys.

    Keeps the assignment's own dates and the version's range so the billing
    fact can match on them.  Assignments whose customer has no version,
    whose product is unknown, or whose start lies outside the calendar drop out.
    """
    a = assignments.filter(in_calendar(F.col("start_date"), cal_start, cal_end))
    sk = F.col("cust_sk") if "cust_sk" in dim_customer.columns else F.lit(None).cast("long")
    v = dim_customer.select("customer_id", sk.alias("cust_sk"), "effective_from", "effective_to",
                            "region", "customer_type")
    p = broadcast_if_small(dim_prod.select("product_id", "product_sk"), CATALOGUE_ROWS)
    return (a.join(v, "customer_id").join(p, "product_id")
            .select("cust_prod_id", "customer_id", "effective_from", "effective_to", "cust_sk",
                    "region", "customer_type",
                    "product_id", "product_sk", "start_date", "end_date", "is_current",
                    date_key(F.col("start_date")).alias("start_date_sk"),
                    F.when(in_calendar(F.col("end_date"), cal_start, cal_end),
                           date_key(F.col("end_date"))).alias("end_date_sk")))


def keyed_bridge_rows(assignments: DataFrame, dim_customer: DataFrame, dim_prod: DataFrame,
                      cal_start: dt.date = CALENDAR_START, cal_end: dt.date = CALENDAR_END,
                      previous: DataFrame | None = None) -> DataFrame:
    """Bridge rows with ``cust_prod_sk``; rows of a ``previous`` bridge keep their keys."""
    rows = bridge_rows(assignments, dim_customer, dim_prod, cal_start, cal_end)
    return lasting_keys(rows, ["cust_prod_id", "effective_from"], "cust_prod_sk", previous,
                        ordered=False)


def new_bridge_rows(assignments: DataFrame, dim_customer: DataFrame, new_plans: DataFrame,
                    start_after: int) -> DataFrame:
    """Bridge rows of plans that the bridge has no rows of yet, numbered after the stored ones."""
    return lasting_keys(bridge_rows(assignments, dim_customer, new_plans), ["cust_prod_id", "effective_from"],
                        "cust_prod_sk", start_after=start_after, ordered=False)


def dim_customer_product(assignments: DataFrame, dim_customer: DataFrame,
                         dim_prod: DataFrame) -> DataFrame:
    """The bridge table: one row per assignment and version of its customer."""
    keyed = keyed_bridge_rows(assignments, dim_customer, dim_prod)
    return keyed.select("cust_prod_sk", "cust_prod_id", "customer_id", "effective_from", "cust_sk",
                        "product_sk", "start_date_sk", "end_date_sk", "is_current")


def run_dim_product(spark: SparkSession, source_dir: str) -> DataFrame:
    return replace_table(dim_product(Feeds(spark, source_dir).tariff_plan), "dim_product")


def run_dim_service(spark: SparkSession, source_dir: str) -> DataFrame:
    return replace_table(dim_service(Feeds(spark, source_dir).network_service), "dim_service")


def run_dim_customer_scd2(spark: SparkSession, source_dir: str) -> DataFrame:
    return replace_table(dim_customer_scd2(Feeds(spark, source_dir).subscriber_feed), "dim_customer")


def run_dim_customer_product(spark: SparkSession, source_dir: str) -> DataFrame:
    from dimloom.plans.model import Warehouse
    return Warehouse.from_dir(spark, source_dir).dim_customer_product
