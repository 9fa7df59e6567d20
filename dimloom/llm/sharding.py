"""Shards of nearly equal size that keep copies of a text together."""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from itertools import accumulate

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from dimloom.session import stored
from dimloom.sources.feeds import feed_path

GROUPS = 1 << 16
CELLS = 256


def _fits(prefix: list[int], capacity: int, shards: int) -> bool:
    """Whether greedy filling places every group in ``shards`` shards."""
    at = 0
    for _ in range(shards):
        at = bisect_right(prefix, prefix[at] + capacity) - 1
    return at == len(prefix) - 1


def minimax_cuts(sizes: list[int], shards: int) -> list[int]:
    """First group of every shard but the first, for groups taken in order.

    The largest shard is as small as any contiguous partition allows: a
    binary search finds the smallest capacity for which greedy filling needs
    no more than ``shards`` shards.  Under that capacity each cut is placed
    as near to an even share of the rest as the remaining shards permit.
    """
    prefix = [0, *accumulate(sizes)]
    low, high = max(sizes, default=0), prefix[-1]
    while low < high:
        middle = (low + high) // 2
        low, high = (low, middle) if _fits(prefix, middle, shards) else (middle + 1, high)
    earliest = [len(sizes)]  # the first cut after which the rest fits in 0, 1, 2 ... shards
    for _ in range(shards - 1):
        earliest.append(bisect_left(prefix, prefix[earliest[-1]] - low))
    cuts, at = [], 0
    for left in range(shards, 1, -1):
        share = prefix[at] + (prefix[-1] - prefix[at]) / left
        nearest = bisect_left(prefix, share)
        if nearest > at and share - prefix[nearest - 1] < prefix[nearest] - share:
            nearest -= 1
        furthest = bisect_right(prefix, prefix[at] + low) - 1
        at = max(earliest[left - 1], min(nearest, furthest))
        cuts.append(at)
    return cuts


def shard_by_size(docs: DataFrame, shards: int, id_col: str = "doc_id",
                  text_col: str = "text") -> DataFrame:
    """Assign every document to one of ``shards`` shards of nearly equal bytes.

    A document's size is its text's UTF-8 bytes plus one.  Texts are ordered
    by a hash and gathered into at most ``GROUPS`` atomic groups, so copies of
    a text always share a shard and only a bounded list of group sizes
    reaches the driver.  A text whose copies exceed an even share sets the
    size of the largest shard.

    Null texts count as empty; null and repeated ids are kept as rows of
    their own; an empty table gives no rows; other columns are not carried.
    Returns ``id_col``, ``size``, ``text_crc32``, ``shard`` and ``slot``, the
    gapless place in the shard.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = stored(docs.select(
        F.col(id_col).alias("id"),
        (F.octet_length(text) + F.lit(1)).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        F.pmod(F.xxhash64(text), F.lit(GROUPS)).cast("int").alias("group")), "shard-sizes")
    sizes = [0] * GROUPS
    for group, size in rows.groupBy("group").agg(F.sum("size")).collect():
        sizes[group] = size
    cuts = F.array(*[F.lit(c) for c in minimax_cuts(sizes, shards)]).cast("array<int>")
    placed = rows.select(
        "*", F.size(F.filter(cuts, lambda c: c <= F.col("group"))).alias("shard"),
        F.pmod(F.xxhash64("id", "text_crc32"), F.lit(CELLS)).alias("cell"))
    # A shard is numbered cell by cell; one row per shard and cell holds what came before.
    before = placed.groupBy("shard", "cell").count().select(
        "shard", "cell", (F.sum("count").over(
            Window.partitionBy("shard").orderBy("cell")) - F.col("count")).alias("before"))
    within = F.row_number().over(
        Window.partitionBy("shard", "cell").orderBy("id", "text_crc32", "size"))
    return placed.join(F.broadcast(before), ["shard", "cell"]).select(
        F.col("id").alias(id_col), "size", "text_crc32", "shard",
        (F.col("before") + within - F.lit(1)).alias("slot"))


def run_sharding(spark: SparkSession, source_dir: str) -> DataFrame:
    """All documents in 16 shards of nearly equal bytes, copies together."""
    docs = spark.read.parquet(feed_path(source_dir, "documents"))
    return shard_by_size(docs, 16).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))
