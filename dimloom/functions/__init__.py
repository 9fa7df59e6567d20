"""Column expressions shared by the loads (all built-in, JVM-side)."""

from dimloom.functions.dates import (
    date_key, day_name, days_between, first_of_month, last_of_month,
    month_name, shift_months)
from dimloom.functions.draws import uniform_index, uniform_unit
from dimloom.functions.numbers import non_negative_mod
from dimloom.functions.strings import (
    clean_msisdn, clean_region, clean_type, right_pad_zeros, text_concat)

__all__ = [
    "clean_msisdn", "clean_region", "clean_type", "date_key", "day_name",
    "days_between", "first_of_month", "last_of_month",
    "month_name", "non_negative_mod", "right_pad_zeros", "shift_months",
    "text_concat", "uniform_index", "uniform_unit",
]
