"""The date dimension and fiscal periods."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dimloom.functions.dates import date_key

# Calendar span of the warehouse, both ends included.
CALENDAR_START = dt.date(2020, 1, 1)
CALENDAR_END = dt.date(2026, 12, 31)
# Open end of type 2 versions.
OPEN_END = dt.date(9999, 12, 31)
# First month of the fiscal year (April).
FISCAL_START_MONTH = 4


def fiscal_month(d: Column, start_month: int = FISCAL_START_MONTH) -> Column:
    return (F.pmod(F.month(d) - F.lit(start_month), F.lit(12)) + 1).cast("int")


def fiscal_quarter(d: Column, start_month: int = FISCAL_START_MONTH) -> Column:
    return (F.floor((fiscal_month(d, start_month) - 1) / 3) + 1).cast("int")


def fiscal_year(d: Column, start_month: int = FISCAL_START_MONTH) -> Column:
    """Named for the calendar year in which the fiscal year ends."""
    if start_month == 1:
        return F.year(d).cast("int")
    return F.when(F.month(d) >= start_month, F.year(d) + 1).otherwise(F.year(d)).cast("int")


def fiscal_calendar(df: DataFrame, date_col: str, start_month: int = FISCAL_START_MONTH) -> DataFrame:
    """Add fiscal month, quarter and year of ``date_col``."""
    d = F.col(date_col)
    return df.withColumns({
        "fiscal_month": fiscal_month(d, start_month),
        "fiscal_quarter": fiscal_quarter(d, start_month),
        "fiscal_year": fiscal_year(d, start_month),
    })


def dim_date(spark: SparkSession, start: dt.date = CALENDAR_START, end: dt.date = CALENDAR_END,
             start_month: int = FISCAL_START_MONTH) -> DataFrame:
    """One row per day from ``start`` to ``end`` inclusive, 20 columns.

    Weekend is Saturday and Sunday, short names are upper case, and the ISO
    week number sits beside the calendar year.
    """
    n_days = (end - start).days + 1
    days = spark.range(n_days).select(
        F.date_add(F.lit(start), F.col("id").cast("int")).alias("cal_date"))
    d = F.col("cal_date")
    dim = days.select(
        date_key(d).alias("date_sk"),
        d,
        F.dayofmonth(d).alias("day"),
        F.date_format(d, "EEEE").alias("day_name"),
        F.upper(F.date_format(d, "EEE")).alias("day_short_name"),
        F.dayofweek(d).alias("day_of_week"),
        F.dayofyear(d).alias("day_of_year"),
        F.dayofweek(d).isin(1, 7).alias("is_weekend"),
        F.weekofyear(d).alias("week_of_year"),
        F.month(d).alias("month"),
        F.date_format(d, "MMMM").alias("month_name"),
        F.upper(F.date_format(d, "MMM")).alias("month_short_name"),
        F.quarter(d).alias("quarter"),
        F.concat(F.lit("Q"), F.quarter(d).cast("string")).alias("quarter_name"),
        F.year(d).alias("year"),
        F.trunc(d, "month").alias("first_day_of_month"),
        F.last_day(d).alias("last_day_of_month"),
        fiscal_month(d, start_month).alias("fiscal_month"),
        fiscal_quarter(d, start_month).alias("fiscal_quarter"),
        fiscal_year(d, start_month).alias("fiscal_year"),
    )
    return dim


def in_calendar(d: Column, start: dt.date = CALENDAR_START, end: dt.date = CALENDAR_END) -> Column:
    """True when ``d`` lies in the calendar (null dates give null)."""
    return d.between(F.lit(start), F.lit(end))


def month_list(spark: SparkSession, first: dt.date, last: dt.date) -> DataFrame:
    """First days of every month from ``first`` to ``last`` (a few dozen rows)."""
    return spark.range(1).select(F.explode(F.sequence(
        F.lit(first), F.lit(last), F.expr("INTERVAL 1 MONTH"))).alias("month"))
