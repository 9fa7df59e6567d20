"""Unpaid invoices by age at every month end, as known on that day."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dimloom.sources.feeds import Feeds

FIRST_MONTH = dt.date(2020, 1, 1)
LAST_MONTH = dt.date(2025, 8, 1)


def age_bucket(days: Column) -> Column:
    return (F.when(days <= 30, F.lit("0-30")).when(days <= 60, F.lit("31-60"))
            .when(days <= 90, F.lit("61-90")).otherwise(F.lit("over 90")))


def receivables_aging(invoice_feed: DataFrame, first_month: dt.date = FIRST_MONTH,
                      last_month: dt.date = LAST_MONTH) -> DataFrame:
    """Open invoices and their balance per month end and age.

    A delivered state of an invoice holds from its extraction day until the
    next one's, so each state is expanded only to the month ends in between at
    which the invoice was open, and a later extract can never change an
    earlier month end.
    """
    states = invoice_feed.dropDuplicates(["billing_id", "extracted_at"]).select(
        "billing_id", "customer_id", "invoice_issued_date", "extracted_at",
        (F.col("total_charge") - F.col("amount_paid")).alias("balance"))
    following = F.lead("extracted_at").over(Window.partitionBy("billing_id").orderBy("extracted_at"))
    # The last month at whose end a state is known, given the day the next one arrives.
    until = F.coalesce(F.add_months(F.trunc(following, "month"), -1), F.lit(last_month))
    held = states.withColumn("until", F.least(until, F.lit(last_month))).withColumn(
        "since", F.greatest(F.trunc("extracted_at", "month"), F.lit(first_month)))
    month_ends = held.filter((F.col("balance") > 0) & (F.col("since") <= F.col("until"))).select(
        "customer_id", "invoice_issued_date", "balance", F.explode(F.sequence(
            "since", "until", F.expr("INTERVAL 1 MONTH"))).alias("month")).withColumn(
        "month_end", F.last_day("month"))
    bucket = age_bucket(F.datediff("month_end", "invoice_issued_date"))
    return month_ends.groupBy("month_end", bucket.alias("age_bucket"), "customer_id").agg(
        F.count(F.lit(1)).alias("n"), F.sum("balance").alias("balance")).groupBy("month_end", "age_bucket").agg(
        F.sum("n").alias("n_invoices"), F.count(F.lit(1)).alias("n_customers"),
        F.sum("balance").cast("decimal(18,2)").alias("balance"))


def run_receivables_aging(spark: SparkSession, source_dir: str) -> DataFrame:
    return receivables_aging(Feeds(spark, source_dir).invoice_feed)
