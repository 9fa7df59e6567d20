"""Seeded, repeatable random draws as column expressions.

A draw is a 64-bit hash of (seed, tag, row id), so every row gets the same
value at any partitioning or on recomputation after an executor is lost.
Each column uses its own tag, so draws are independent and each is taken
once per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_TWO_53 = float(1 << 53)


def _hash(seed: int, tag: str, *ids: Column) -> Column:
    return F.xxhash64(F.lit(int(seed)), F.lit(tag), *ids)


def uniform_unit(seed: int, tag: str, *ids: Column) -> Column:
    """Uniform double in [0, 1)."""
    return F.pmod(_hash(seed, tag, *ids), F.lit(1 << 53)).cast("double") / F.lit(_TWO_53)


def uniform_index(seed: int, tag: str, n: int | Column, *ids: Column) -> Column:
    """Uniform integer in ``0 .. n-1`` (n may be a column)."""
    n_col = n if isinstance(n, Column) else F.lit(int(n))
    return F.pmod(_hash(seed, tag, *ids), n_col.cast("long"))
