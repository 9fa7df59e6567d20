"""Cleansed views of the raw feeds: latest record per id, tidy text."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dimloom.functions.strings import clean_msisdn, clean_region, clean_type
from dimloom.operators.dedup import latest_per_key, one_per_key
from dimloom.sources.feeds import Feeds


def clean_customer_rows(subscriber_feed: DataFrame, per: Sequence[str] = ()) -> DataFrame:
    """Every delivered customer row with cleaned text (no deduplication)."""
    return subscriber_feed.select(
        *per,
        "customer_id",
        clean_msisdn(F.col("msisdn")).alias("msisdn"),
        F.trim(F.col("customer_name")).alias("customer_name"),
        clean_region(F.col("region")).alias("region"),
        clean_type(F.col("customer_type")).alias("customer_type"),
        "activation_date", "deactivation_date", "last_updated", "extracted_at")


def cleanse_customer(subscriber_feed: DataFrame, check_ties: bool = False, per: Sequence[str] = ()) -> DataFrame:
    """Latest cleaned record of every customer (greatest ``last_updated``).

    The columns ``per`` are kept, with one record for each of their values; so in the loads below.
    """
    rows = clean_customer_rows(subscriber_feed, per).drop("extracted_at")
    return latest_per_key(rows, [*per, "customer_id"], "last_updated", check_ties=check_ties)


def cleanse_customer_product(subscription_feed: DataFrame, per: Sequence[str] = ()) -> DataFrame:
    """Latest record of every plan assignment, flagged current when open-ended."""
    rows = subscription_feed.select(*per, "cust_prod_id", "customer_id", "product_id", "start_date", "end_date",
                                    "last_updated")
    latest = latest_per_key(rows, [*per, "cust_prod_id"], "last_updated")
    return latest.select(
        *per,
        "cust_prod_id", "customer_id", "product_id", "start_date", "end_date",
        F.col("end_date").isNull().alias("is_current"), "last_updated")


def payment_status(total_charge: F.Column, amount_paid: F.Column) -> F.Column:
    """Paid when paid >= charge, Unpaid when nothing is paid, else Partial."""
    return (F.when(amount_paid >= total_charge, F.lit("Paid"))
            .when(amount_paid == 0, F.lit("Unpaid"))
            .otherwise(F.lit("Partial")))


def cleanse_billing(invoice_feed: DataFrame, per: Sequence[str] = ()) -> DataFrame:
    """Latest delivered state of every invoice with its payment status."""
    latest = latest_per_key(invoice_feed, [*per, "billing_id"], "extracted_at")
    return latest.select(
        *per,
        "billing_id", "customer_id", "billing_period_start", "billing_period_end",
        "total_charge", "amount_paid", "payment_date", "invoice_issued_date",
        payment_status(F.col("total_charge"), F.col("amount_paid")).alias("payment_status"))


def cleanse_cdr(cdrs: DataFrame) -> DataFrame:
    """One row per usage record id; revenue is the network's rated charge."""
    return one_per_key(cdrs, ["cdr_id"]).select(
        "cdr_id", "customer_id", "service_id", "usage_start", "usage_end",
        "quantity", F.col("charge").alias("revenue"), "received_at")


def run_cleanse_customer(spark: SparkSession, source_dir: str) -> DataFrame:
    return cleanse_customer(Feeds(spark, source_dir).subscriber_feed)


def run_cleanse_customer_product(spark: SparkSession, source_dir: str) -> DataFrame:
    return cleanse_customer_product(Feeds(spark, source_dir).subscription_feed)


def run_cleanse_billing(spark: SparkSession, source_dir: str) -> DataFrame:
    return cleanse_billing(Feeds(spark, source_dir).invoice_feed)


def run_cleanse_cdr(spark: SparkSession, source_dir: str) -> DataFrame:
    return cleanse_cdr(Feeds(spark, source_dir).cdrs)
