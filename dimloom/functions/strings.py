"""Text expressions: cleansing rules, zero padding and concatenation."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The two customer and plan types the warehouse accepts.
CUSTOMER_TYPES = ("Prepaid", "Postpaid")


def clean_msisdn(c: Column) -> Column:
    """Phone number without any white space and without a leading '+'."""
    return F.regexp_replace(F.regexp_replace(c, r"\s", ""), r"^\+", "")


def clean_region(c: Column) -> Column:
    """Trimmed region, first letter upper case and the rest lower case."""
    t = F.trim(c)
    return F.concat(F.upper(F.substring(t, 1, 1)), F.lower(F.substring(t, 2, 1 << 30)))


def clean_type(c: Column) -> Column:
    """Trimmed type, spelled canonically when it is a known type in any case."""
    t = F.trim(c)
    out = t
    for name in CUSTOMER_TYPES:
        out = F.when(F.lower(t) == name.lower(), F.lit(name)).otherwise(out)
    return out


def right_pad_zeros(c: Column, width: int) -> Column:
    """Left-pad with zeros and keep the rightmost ``width`` characters.

    Unlike ``lpad``, over-long input keeps its right end.
    """
    return F.right(F.concat(F.lit("0" * width), c.cast("string")), F.lit(width))


def text_concat(*cols: Column) -> Column:
    """Concatenation that is null when any part is null."""
    return F.concat(*cols)
