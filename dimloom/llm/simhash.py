"""Near-duplicate documents by SimHash fingerprints."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate, combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, functions as F

from dimloom.llm.components import components
from dimloom.session import stored
from dimloom.sources.feeds import feed_path

SEED = 42
SHINGLE_WORDS = 3
MAX_DISTANCE = 2
PIVOTS = 16
FULL_COMPARISON = 2048

# Four 16-bit blocks: fingerprints that differ in two bits agree in at least two blocks.
BLOCKS = [0xFFFF << shift for shift in (0, 16, 32, 48)]


def fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """A bit is one if it is set in over half of the shingles' hashes."""
    words = text.lower().split()
    if not words:
        return 0
    line = b" ".join(words)
    ends = list(accumulate(len(w) + 1 for w in words))
    starts = [0, *ends][:max(1, len(words) - shingle_words + 1)]
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(line[a:b - 1], SEED)
                       for a, b in zip(starts, ends[min(shingle_words, len(words)) - 1:])], ">u8")
    ones = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > len(hashes)).tobytes(), "big")


def fingerprints(shingle_words: int = SHINGLE_WORDS):
    """A column function from text in bytes to its fingerprint as a signed long."""
    @F.arrow_udf("long")
    def of(texts: pa.Array) -> pa.Array:
        return pa.array(np.array([fingerprint(t.as_py() or b"", shingle_words) for t in texts],
                                 np.uint64).view(np.int64))
    return of


def _pivots() -> np.ndarray:
    return np.random.default_rng(64).integers(0, 2**64, PIVOTS, dtype=np.uint64)


def pivot_links(prints: np.ndarray, groups: np.ndarray, max_distance: int) -> np.ndarray:
    """For every fingerprint the position of the root it is linked to within its group.

    A table holds each fingerprint's Hamming distances to the pivots.  Two
    fingerprints whose distances to any pivot differ by more than
    ``max_distance`` cannot be near.  Sorted by the first distance, a
    fingerprint meets only followers within that difference; the other
    distances discard most of those, and the rest are verified.
    """
    table = np.bitwise_count(prints[:, None] ^ _pivots()[None, :]).astype(np.int8)
    order = np.lexsort((table[:, 0], groups))
    prints, groups, table = prints[order], groups[order], table[order]
    root = np.arange(len(prints))

    def find(i: int) -> int:
        while root[i] != i:
            root[i] = i = root[root[i]]
        return i

    left, step = np.arange(len(prints)), 1
    while len(left):
        left = left[left + step < len(prints)]
        right = left + step
        within = (groups[left] == groups[right]) & (
            table[right, 0] - table[left, 0] <= max_distance)
        left, right = left[within], right[within]
        near = np.abs(table[left] - table[right]).max(axis=1, initial=0) <= max_distance
        a, b = left[near], right[near]
        near = np.bitwise_count(prints[a] ^ prints[b]) <= max_distance
        a, b = a[near], b[near]
        fresh = root[a] != root[b]
        for i, j in zip(a[fresh].tolist(), b[fresh].tolist()):
            i, j = find(i), find(j)
            if i != j:
                root[max(i, j)] = min(i, j)
        step += 1
    while (root != root[root]).any():
        root = root[root]
    linked = np.empty_like(root)
    linked[order] = order[root]
    return linked


def _link_groups(max_distance: int):
    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column(0)
            prints = lists.flatten().to_numpy()
            groups = np.repeat(np.arange(len(lists)), lists.value_lengths().to_numpy())
            root = pivot_links(prints.view(np.uint64), groups, max_distance)
            moved = root != np.arange(len(root))
            yield pa.RecordBatch.from_arrays(
                [pa.array(prints[moved]), pa.array(prints[root[moved]])], ["a", "b"])
    return link


def near_fingerprints(prints: DataFrame, max_distance: int = MAX_DISTANCE) -> DataFrame:
    """Links that connect all fingerprints within ``max_distance`` (at most 2) bits.

    ``prints`` holds distinct fingerprints in its one column.  Fingerprints
    that agree in two of four blocks share a bucket, and every near pair does
    in one.  A bucket of up to ``FULL_COMPARISON`` members is searched with a
    pivot table and gives at most one link per member.  Members of larger
    buckets are linked through the fingerprints one bit away: two prints
    within two bits share one of these, and no print has more than 65.
    """
    if not 0 <= max_distance <= 2:
        raise ValueError("two shared blocks of four cover up to two differing bits")
    name, = prints.columns
    masks = [a | b for a, b in combinations(BLOCKS, 2)]
    signed = [m - 2**64 if m >= 2**63 else m for m in masks]
    buckets = stored(prints.select(F.col(name).alias("print"), F.posexplode(F.array(
        *[F.col(name).bitwiseAND(F.lit(m).cast("long")) for m in signed])).alias("mask", "part")),
        "fingerprint-buckets")
    sizes = stored(buckets.groupBy("mask", "part").count().filter(F.col("count") > F.lit(1)),
                   "bucket-sizes")
    shared = buckets.join(sizes, ["mask", "part"])
    links = shared.filter(F.col("count") <= F.lit(FULL_COMPARISON)).groupBy("mask", "part").agg(
        F.collect_list("print").alias("prints")).select("prints").mapInArrow(
        _link_groups(max_distance), "a long, b long")
    if max_distance == 0:
        return links
    bits = [F.lit((1 << b) - (2**64 if b == 63 else 0)).cast("long") for b in range(64)]
    crowded = shared.filter(F.col("count") > F.lit(FULL_COMPARISON)).select("print").distinct()
    hubs = crowded.select("print", F.explode(F.transform(
        F.array(F.lit(0).cast("long"), *bits), lambda b: F.col("print").bitwiseXOR(b))).alias(
        "hub")).groupBy("hub").agg(F.collect_set("print").alias("prints"))
    if max_distance == 1:  # then only a hub that is itself a fingerprint links those around it
        hubs = hubs.filter(F.array_contains("prints", F.col("hub")))
    return links.union(hubs.select(
        F.explode("prints").alias("a"),
        (F.array_min("prints") if max_distance == 2 else F.col("hub")).alias("b")).filter(
        F.col("a") != F.col("b")))


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    shingle_words: int = SHINGLE_WORDS,
                    max_distance: int = MAX_DISTANCE) -> DataFrame:
    """Fingerprint and group of every document: ``id_col``, ``fingerprint``, ``component_id``.

    Documents whose fingerprints differ in at most ``max_distance`` bits are
    linked; a group is everything reachable over links and is named by its
    smallest id.  Null and empty texts have fingerprint zero.  Repeated ids
    are rows of their own; rows with a null id keep their fingerprint's group,
    or none if no row of the group has an id.  An empty table gives no rows.
    """
    rows = stored(docs.select(F.col(id_col).cast("long").alias("id"), fingerprints(shingle_words)(
        F.coalesce(F.col(text_col), F.lit("")).cast("binary")).alias("print")), "fingerprints")
    classes = stored(rows.groupBy("print").agg(F.min("id").alias("first")), "fingerprint-classes")
    groups = components(near_fingerprints(classes.select("print"), max_distance))
    named = groups.join(classes, F.col("node") == F.col("print")).select(
        "component", "print", "first")
    smallest = named.groupBy("component").agg(F.min("first").alias("smallest"))
    linked = named.join(smallest, "component").select("print", "smallest")
    owner = stored(classes.join(linked, "print", "left").select(
        "print", F.coalesce("smallest", "first").alias("component_id")), "fingerprint-groups")
    return rows.join(owner, "print").select(
        F.col("id").alias(id_col), F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"),
        "component_id")


def run_near_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Near-duplicate group of every document."""
    return near_duplicates(spark.read.parquet(feed_path(source_dir, "documents")))
