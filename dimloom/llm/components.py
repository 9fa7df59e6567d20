"""Connected components of a graph given by its links."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from dimloom.session import stored


def _towards_smallest(links: DataFrame, larger_only: bool) -> DataFrame:
    """Relink the neighbours ``b`` of every node ``a`` to the smallest node around it."""
    smallest = links.groupBy("a").agg(F.min("b").alias("m"))
    least = F.least("a", "m")
    near = links.join(smallest, "a")
    if larger_only:
        return near.filter(F.col("b") > F.col("a")).select(F.col("b").alias("a"),
                                                           least.alias("b"))
    return near.select(F.col("b").alias("a"), least.alias("b")).union(
        smallest.select("a", F.col("m").alias("b")))


def components(links: DataFrame) -> DataFrame:
    """The smallest node reachable from every linked node: ``node``, ``component``.

    ``links`` has two columns of node numbers; nulls are ignored, repeated and
    self links are fine.  Large-star and small-star steps take turns until
    every node points straight at its component's smallest node, in a number
    of rounds that grows with the logarithm of the number of nodes.  Every
    round is written to the shared folder.
    """
    known = links.dropna()
    now = stored(known.select(F.greatest(*known.columns).alias("a"),
                              F.least(*known.columns).alias("b")).filter(
        F.col("a") != F.col("b")).distinct(), "links")
    state = None
    while True:
        both = now.union(now.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = _towards_smallest(both, larger_only=True).distinct()
        now = stored(_towards_smallest(large, larger_only=False).filter(
            F.col("a") != F.col("b")).distinct(), "links")
        before, state = state, now.agg(
            F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            return now.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
                now.select("b", "b").distinct())
