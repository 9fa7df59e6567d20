"""Broadcasting only what is proven small."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Row bound under which a side may be copied to every executor.
DEFAULT_BROADCAST_ROWS = 100_000


def has_at_most(df: DataFrame, max_rows: int) -> bool:
    """True when ``df`` has at most ``max_rows`` rows.

    Reads at most ``max_rows + 1`` rows, so the check stays cheap even when
    the answer is no.
    """
    return df.limit(max_rows + 1).count() <= max_rows


def broadcast_if_small(df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Hint a broadcast join for ``df`` only when its row count is bounded.

    Beyond the bound the DataFrame is returned unchanged and Spark plans a
    shuffle join (or AQE converts it at run time from real sizes).
    """
    if has_at_most(df, max_rows):
        return F.broadcast(df)
    return df
