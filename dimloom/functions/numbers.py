"""Numeric expressions: modular buckets."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def non_negative_mod(c: Column, n: int) -> Column:
    """``c`` modulo ``n`` in ``0 .. n-1`` even for negative ``c``."""
    return F.pmod(c, F.lit(n))
