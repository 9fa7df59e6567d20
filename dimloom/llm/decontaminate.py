"""Benchmark passages in training documents, found by a prefix-filtered set join."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from dimloom.llm.common import alnum_words
from dimloom.session import stored
from dimloom.sources.feeds import feed_path

WINDOW_WORDS = 10
SHINGLE_WORDS = 5
BLOCK_BYTES = 32 << 20
_STEP = np.uint64(0x9E3779B97F4A7C15)


class ItemWindows:
    """Windows of benchmark items, indexed by their rarest shingle.

    A window is ``WINDOW_WORDS`` consecutive words of an item, or all words of
    a shorter one.  A document holds a window only if it holds all of its
    shingles, so looking up the rarest is enough to find every occurrence.
    """

    def __init__(self, items: list[tuple[object, str | None]]):
        numbers: dict[bytes, int] = {}
        owners: dict[tuple[int, ...], set] = defaultdict(set)
        for item, text in items:
            words = [numbers.setdefault(w, len(numbers) + 1)
                     for w in alnum_words((text or "").encode())]
            for at in range(max(1, len(words) - WINDOW_WORDS + 1) if words else 0):
                owners[tuple(words[at:at + WINDOW_WORDS])].add(item)
        self.numbers = numbers
        self.windows = list(owners)
        self.owners = [sorted(o, key=lambda i: (i is None, i)) for o in owners.values()]
        self.lengths = np.array([len(w) for w in self.windows], np.int64)
        self.words = np.zeros((len(self.windows), WINDOW_WORDS), np.int64)
        for row, window in zip(self.words, self.windows):
            row[:len(window)] = window
        # Shingles of every window with their hash, window and offset, by shingle length.
        self.shingles: dict[int, tuple[np.ndarray, np.ndarray, np.ndarray]] = {}
        sizes = np.minimum(self.lengths, SHINGLE_WORDS)
        for size in np.unique(sizes).tolist():
            of = np.flatnonzero(sizes == size)
            offsets = np.arange(WINDOW_WORDS - size + 1)
            fits = offsets[None, :] + size <= self.lengths[of][:, None]
            hashes = np.stack([self.hashes(self.words[of, o:o + size], size)[:, 0]
                               for o in offsets], axis=1)
            window, offset = np.nonzero(fits)
            self.shingles[size] = hashes[window, offset], of[window], offset

    @staticmethod
    def hashes(words: np.ndarray, size: int) -> np.ndarray:
        """Hashes of all runs of ``size`` words along the last axis."""
        count = words.shape[-1] - size + 1
        found = np.zeros((*words.shape[:-1], count), np.uint64)
        for k in range(size):
            found = (found ^ words[..., k:k + count].astype(np.uint64)) * _STEP
            found ^= found >> np.uint64(29)
        return found

    def number(self, texts: Iterator[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Word numbers of all texts, 0 for words of no item, and every text's word count.

        A zero ends each text, so nothing found lies across two of them.
        """
        numbers, counts, found = self.numbers.get, [], []
        for text in texts:
            words = alnum_words(text)
            counts.append(len(words))
            found += map(numbers, words, repeat(0))
            found.append(0)
        return np.array(found, np.int64), np.array(counts, np.int64)

    def places(self, words: np.ndarray, size: int, wanted: np.ndarray
               ) -> tuple[np.ndarray, np.ndarray]:
        """Places in ``words`` of shingles in sorted ``wanted``, and which of them."""
        known = np.cumsum(np.append(0, words == 0))
        at = np.flatnonzero(known[size:] == known[:-size]) if len(words) >= size else known[:0]
        if not len(at) or not len(wanted):
            return at[:0], at[:0]
        hashes = self.hashes(words[at[:, None] + np.arange(size)], size)[:, 0]
        which = np.minimum(np.searchsorted(wanted, hashes), len(wanted) - 1)
        same = wanted[which] == hashes
        return at[same], which[same]


class PrefixIndex:
    """The rarest shingle of every window, given how often each occurs in the corpus."""

    def __init__(self, windows: ItemWindows, counts: dict[tuple[int, int], int]):
        self.windows, self.prefixes = windows, {}
        for size, (hashes, window, offset) in windows.shingles.items():
            often = np.array([counts.get((size, h), 0) for h in hashes.view(np.int64).tolist()])
            order = np.lexsort((offset, often, window))
            first = order[np.append(True, np.diff(window[order]) != 0)]
            first = first[np.argsort(hashes[first], kind="stable")]
            self.prefixes[size] = hashes[first], window[first], offset[first]

    def occurrences(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Start and window of every occurrence, verified word by word."""
        starts, found = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
        items = self.windows
        for size, (hashes, window, offset) in self.prefixes.items():
            wanted, first, copies = np.unique(hashes, return_index=True, return_counts=True)
            at, which = items.places(words, size, wanted)
            at, repeats = np.repeat(at, copies[which]), copies[which]
            nth = np.arange(len(at)) - np.repeat(np.cumsum(repeats) - repeats, repeats)
            entry = np.repeat(first[which], repeats) + nth
            start, candidate = at - offset[entry], window[entry]
            # Length and position bounds: the whole window must lie within the words.
            inside = (start >= 0) & (start + items.lengths[candidate] <= len(words))
            start, candidate = start[inside], candidate[inside]
            for k in range(WINDOW_WORDS):
                short = items.lengths[candidate] <= k
                same = short | (words[np.minimum(start + k, len(words) - 1)]
                                == items.words[candidate, k])
                start, candidate = start[same], candidate[same]
            starts.append(start)
            found.append(candidate)
        return np.concatenate(starts), np.concatenate(found)


def _shingle_counts(docs: DataFrame, windows: ItemWindows) -> dict[tuple[int, int], int]:
    """How often every shingle of the windows occurs in all documents."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = {size: np.unique(hashes) for size, (hashes, _, _) in windows.shingles.items()}
        seen = {size: np.zeros(len(wanted), np.int64) for size, wanted in totals.items()}
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                words, _ = windows.number(t.as_py() or b"" for t in batch.column(0)[at:at + 500])
                for size, wanted in totals.items():
                    _, which = windows.places(words, size, wanted)
                    seen[size] += np.bincount(which, minlength=len(wanted))
        for size, wanted in totals.items():
            some = seen[size] > 0
            yield pa.RecordBatch.from_arrays([
                pa.array(np.full(some.sum(), size, np.int32)),
                pa.array(wanted[some].view(np.int64)), pa.array(seen[size][some])],
                ["size", "shingle", "times"])

    rows = docs.mapInArrow(count, "size int, shingle long, times long")
    return {(r[0], r[1]): r[2]
            for r in rows.groupBy("size", "shingle").agg(F.sum("times")).collect()}


def _find(index: PrefixIndex, id_type: pa.DataType):
    @F.arrow_udf(f"n_words long, hits array<bigint>, items array<{id_type}>")
    def find(texts: pa.Array) -> pa.Array:
        counts, hits, items = [], [], []
        for at in range(0, len(texts), 500):
            words, lengths = index.windows.number(t.as_py() or b"" for t in texts[at:at + 500])
            ends = np.cumsum(lengths + 1)
            start, window = index.occurrences(words)
            of = np.searchsorted(ends, start, side="right")
            order = np.argsort(of, kind="stable")
            bounds = np.searchsorted(of[order], np.arange(len(lengths) + 1))
            for k, (a, b) in enumerate(zip(bounds[:-1], bounds[1:])):
                mine = order[a:b]
                first = ends[k] - lengths[k] - 1
                hits.append(sorted({p for s, w in zip((start[mine] - first).tolist(),
                                                      window[mine].tolist())
                                    for p in range(s, s + int(index.windows.lengths[w]))}))
                items.append(list({i for w in set(window[mine].tolist())
                                   for i in index.windows.owners[w]}))
            counts.append(lengths)
        kind = {"string": pa.string()}.get(id_type, pa.int64())
        return pa.StructArray.from_arrays(
            [pa.array(np.concatenate(counts) if counts else [], pa.int64()),
             pa.array(hits, pa.list_(pa.int64())), pa.array(items, pa.list_(kind))],
            ["n_words", "hits", "items"])
    return find


def find_benchmark_passages(docs: DataFrame, benchmark: DataFrame, text_col: str = "text",
                            item_col: str = "item_id", item_text_col: str = "text",
                            n_words: str = "n_words", hits: str = "hits",
                            items: str = "items") -> DataFrame:
    """Add the word count, the places of words within benchmark windows, and the items.

    The benchmark is taken in blocks of about ``BLOCK_BYTES`` of text, so its
    index always fits in a task; each further block costs one more scan.
    Null texts have no words and match nothing, nor do items without words;
    items that share an id count once; rows and other columns are kept.
    """
    item = benchmark.select(F.col(item_col).alias("item"), F.col(item_text_col).alias("text"))
    size = item.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = size // BLOCK_BYTES + 1
    kind = "string" if item.schema["item"].dataType.simpleString() == "string" else "bigint"
    raw = F.coalesce(F.col(text_col), F.lit("")).cast("binary")
    found, parts = docs, []
    for block in range(blocks):
        mine = item.filter(F.pmod(F.xxhash64("item", "text"), F.lit(blocks)) == F.lit(block))
        windows = ItemWindows([tuple(r) for r in mine.collect()])
        index = PrefixIndex(windows, _shingle_counts(docs.select(raw.alias("text")), windows))
        parts.append(f"_found_{block}")
        found = found.withColumn(parts[-1], _find(index, kind)(raw))
        if blocks > 1:
            found = stored(found, "benchmark-block")
    return found.select(
        *docs.columns, F.col(parts[0])["n_words"].alias(n_words),
        F.array_sort(F.array_distinct(F.concat(*[F.col(p)["hits"] for p in parts]))).alias(hits),
        F.array_distinct(F.concat(*[F.col(p)["items"] for p in parts])).alias(items))


def run_decontamination(spark: SparkSession, source_dir: str) -> DataFrame:
    """Words of every document that lie in passages of benchmark items."""
    found = find_benchmark_passages(
        spark.read.parquet(feed_path(source_dir, "documents")),
        spark.read.parquet(feed_path(source_dir, "benchmark")))
    names = F.array_sort(F.transform("items", lambda i: i.cast("string")))
    return found.select(
        "doc_id", "n_words", F.size("hits").cast("long").alias("n_hit"),
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join(names, ",").cast("binary"), 256).alias("items_sha256"),
        (F.size("hits") > F.lit(0)).alias("contaminated"))
