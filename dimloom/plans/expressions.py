"""The scalar expressions the loads use, applied over whole tables.

These jobs exercise the text, date and numeric rules of the warehouse on
every customer, invoice and usage record, so a change in a rule shows up as
a changed column.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dimloom.functions.dates import date_key, day_name, days_between
from dimloom.functions.numbers import non_negative_mod
from dimloom.functions.strings import right_pad_zeros, text_concat
from dimloom.plans.model import Warehouse

# Width of zero-padded customer ids.
PADDED_ID_WIDTH = 12


def string_functions(customers: DataFrame) -> DataFrame:
    """Zero padding, prefixes, upper case and concatenation per customer."""
    padded = right_pad_zeros(F.col("customer_id"), PADDED_ID_WIDTH)
    code = F.upper(F.left(F.col("region"), F.lit(3)))
    return customers.select(
        "customer_id",
        padded.alias("padded_id"),
        code.alias("region_code"),
        F.upper(F.col("customer_name")).alias("name_upper"),
        text_concat(code, F.lit("-"), padded).alias("label"),
        F.length(F.col("customer_name")).cast("int").alias("name_length"))


def date_functions(invoices: DataFrame) -> DataFrame:
    """Date keys, month bounds, day names and day differences per invoice."""
    issued, start = F.col("invoice_issued_date"), F.col("billing_period_start")
    return invoices.select(
        "billing_id",
        date_key(issued).alias("date_sk"),
        F.trunc(start, "month").alias("month_start"),
        F.last_day(start).alias("month_end"),
        day_name(issued).alias("day_name"),
        F.dayofweek(issued).alias("day_of_week"),
        (days_between(start, F.col("billing_period_end")) + 1).cast("int").alias("period_days"),
        days_between(issued, F.col("payment_date")).cast("int").alias("days_to_payment"),
        F.add_months(start, 1).alias("next_period_start"))


def math_functions(records: DataFrame) -> DataFrame:
    """Durations, modular buckets, absolute values and exact products per record."""
    micros = F.timestamp_diff("MICROSECOND", F.col("usage_start"), F.col("usage_end"))
    # Floor division by 10^6 in integer arithmetic (exact for negative spans too).
    duration = ((micros - F.pmod(micros, F.lit(1_000_000))) / F.lit(1_000_000)).cast("long")
    factor = (F.lit(80) + non_negative_mod(F.col("cdr_id"), 41)).cast("int")
    scaled = (F.col("quantity") * factor.cast("decimal(10,0)") * F.lit(Decimal("0.01")))
    return records.select(
        "cdr_id",
        duration.alias("duration_s"),
        non_negative_mod(F.col("cdr_id"), 10).cast("int").alias("bucket"),
        F.abs(duration).alias("abs_duration_s"),
        factor.alias("factor_pct"),
        scaled.cast("decimal(16,5)").alias("scaled_quantity"))


def run_string_functions(spark: SparkSession, source_dir: str) -> DataFrame:
    return string_functions(Warehouse.from_dir(spark, source_dir).clean_customer)


def run_date_functions(spark: SparkSession, source_dir: str) -> DataFrame:
    return date_functions(Warehouse.from_dir(spark, source_dir).clean_invoice)


def run_math_functions(spark: SparkSession, source_dir: str) -> DataFrame:
    return math_functions(Warehouse.from_dir(spark, source_dir).clean_cdr)
