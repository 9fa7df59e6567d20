"""Date expressions: keys, month bounds, names and differences."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def date_key(d: Column) -> Column:
    """``yyyyMMdd`` integer key of a date (arithmetic, no string round trip)."""
    return (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("int")


def first_of_month(d: Column) -> Column:
    return F.trunc(d, "month")


def last_of_month(d: Column) -> Column:
    return F.last_day(d)


def shift_months(d: Column, n: int | Column) -> Column:
    return F.add_months(d, n)


def day_name(d: Column) -> Column:
    """Full English weekday name."""
    return F.date_format(d, "EEEE")


def month_name(d: Column) -> Column:
    """Full English month name."""
    return F.date_format(d, "MMMM")


def days_between(start: Column, end: Column) -> Column:
    """Days from ``start`` to ``end`` (end minus start)."""
    return F.datediff(end, start)


def ntz(moment: dt.datetime | dt.date) -> Column:
    """A ``timestamp_ntz`` literal for a naive datetime (or date at midnight).

    Built from text, so it means the same wall-clock time in any session
    time zone, like the feeds' own timestamps.
    """
    if not isinstance(moment, dt.datetime):
        moment = dt.datetime.combine(moment, dt.time())
    return F.lit(moment.isoformat(sep=" ")).cast("timestamp_ntz")
