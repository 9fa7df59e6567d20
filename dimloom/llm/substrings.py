"""Removal of long passages that occur more than once in a corpus.

A passage counts when a window of bytes, by default ``WINDOW``, starts at two
places, in one document or in two.  Sorting every suffix of a corpus is not needed for that:

1. Every window names one of its strings of ``LEAD`` bytes, the one with the smallest hash.  Equal windows name it at the same offset, so
   only the suffixes at named places, about one in ninety, enter the index,
   each standing for the run of windows that named it.
2. A batch of documents gets a suffix array of those places, ordered by the hash
   of their first ``LEAD`` bytes.  It is merge-scanned against the arrays of
   earlier batches for equal leads; arrays of equal rank then merge, so an
   index over n batches is a family of about log n arrays.
3. Places whose lead does not recur are never stored: the texts are read again, and
   a filter of the recurring leads tells which of their places to keep.
4. Where leads match, whole runs are compared first.  Runs that have no equal
   are taken apart and their windows compared one by one.

One index serves windows of several lengths: the place that a window names is also
named by every shorter window around it, so the shortest windows name them all.

Hashes are 64-bit polynomials over random letter values; two runs or windows are
only compared below an equal lead.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from functools import cache, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from dimloom.llm.common import HashFilter
from dimloom.session import stored
from dimloom.sources.feeds import feed_path

WINDOW = 400
LEAD = 200
SEGMENT = 1 << 20
BATCHES = 4
RUNS_PER_ROW = 512
# Passages of over 50 words, reported beside the removed ones; a window is shorter than nearly all of them.
PASSAGE_WORDS = 51
PASSAGE_WINDOW = 200
PASSAGE_LEAD = 64

# A row without a lead is a stretch of windows that recur within their own segment.
PLACES = "doc long, start long, windows int, lead long, run long, copies int"
_ONE = np.uint64(1)
# The upper half of a lead's hash is the better mixed one.
_HALF = np.uint64(32)


@cache
def _tables(length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Random letter values, powers of an odd base, and their inverses modulo 2**64."""
    letters = np.random.default_rng(400).integers(0, 2**63, 256, dtype=np.uint64) * 2 + _ONE
    base = 0x9E3779B97F4A7C15
    powers = [np.cumprod(np.full(length, b, np.uint64))
              for b in (base, pow(base, -1, 2**64))]
    return letters, *powers


class Text:
    """Hashes of any substring of a text."""

    def __init__(self, data: bytes | np.ndarray):
        data = np.frombuffer(data, np.uint8) if isinstance(data, bytes) else data
        # Longer texts share tables by powers of two, as a worker keeps all it has made.
        length = SEGMENT + 2 * WINDOW
        letters, powers, self.inverse = _tables(length if len(data) < length else 1 << len(data).bit_length())
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(letters[data] * powers[:len(data)], out=self.sums[1:])

    def hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return (self.sums[ends] - self.sums[starts]) * self.inverse[starts]


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """Smallest of every ``width`` consecutive values, from minima within blocks."""
    padded = np.full(-(-len(values) // width) * width, np.iinfo(np.uint64).max, np.uint64)
    padded[:len(values)] = values
    blocks = padded.reshape(-1, width)
    ahead = np.minimum.accumulate(blocks, axis=1).ravel()
    behind = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(behind[:len(values) - width + 1], ahead[width - 1:len(values)])


def named_places(data: bytes, valid: np.ndarray | None = None, window: int = WINDOW,
                 lead: int = LEAD) -> tuple[np.ndarray, ...]:
    """Runs of windows that name one place: first window, count, lead hash, run hash.

    ``valid`` marks the windows to consider, by default all.
    """
    text = Text(data)
    count = len(data) - window + 1
    at = np.arange(len(data) - lead + 1)
    leads = text.hashes(at, at + lead)
    mixed = (leads ^ (leads >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    # The upper half orders by hash, the lower half settles ties by position.
    order = (mixed & np.uint64(0xFFFFFFFF00000000)) | at.astype(np.uint64)
    named = (_sliding_minimum(order, window - lead + 1) & np.uint64(0xFFFFFFFF)).astype(np.int64)
    if valid is not None:
        named[~valid[:count]] = -1
    starts = np.flatnonzero(np.diff(named, prepend=-2))
    ends = np.append(starts[1:], count)
    keep = named[starts] >= 0
    starts, ends = starts[keep], ends[keep]
    return starts, ends - starts, leads[named[starts]], text.hashes(starts, ends + window - 1)


def stretches(docs: np.ndarray, starts: np.ndarray, windows: np.ndarray
              ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Runs that follow one another in a document, joined: document, start and windows."""
    order = np.lexsort((starts, docs))
    docs, starts, windows = docs[order], starts[order], windows[order]
    breaks = (np.diff(docs) != 0) | (starts[1:] != (starts + windows)[:-1])
    first = np.flatnonzero(np.append(len(docs) > 0, breaks))
    total = np.add.reduceat(windows, first) if len(first) else windows[:0]
    return docs[first], starts[first], total


def _sample(batches: Iterator[pa.RecordBatch], window: int, lead: int,
            recurring: HashFilter | None = None) -> Iterator[pa.RecordBatch]:
    """Named places of every document, if given only those of recurring leads.

    Short documents share a segment, long ones are cut.
    """
    def places(parts: list[tuple[int, int, bytes]]) -> pa.RecordBatch:
        sizes = np.array([len(p) for _, _, p in parts])
        ends = np.cumsum(sizes)
        total = int(ends[-1])
        valid = np.ones(total, bool)
        for end in ends[:-1]:
            valid[max(0, end - window + 1):end] = False
        starts, windows, leads, runs = named_places(b"".join(p for _, _, p in parts), valid,
                                                   window, lead)
        if recurring:
            kept = recurring.has(leads >> _HALF)
            starts, windows, leads, runs = starts[kept], windows[kept], leads[kept], runs[kept]
        of = np.searchsorted(ends, starts, side="right")
        starts = starts + (np.array([o for _, o, _ in parts]) - (ends - sizes))[of]
        # Equal runs of one document, as in a word repeated over and over, enter the index once.
        order = np.lexsort((starts, runs, leads, of))
        of, starts, windows = of[order], starts[order], windows[order]
        leads, runs = leads[order], runs[order]
        first = np.flatnonzero(np.append(len(of) > 0, (np.diff(of) != 0) | (leads[1:] != leads[:-1])
                                         | (runs[1:] != runs[:-1])))
        copies = np.diff(np.append(first, len(of)))
        again = np.repeat(copies > 1, copies)
        own, at, count = stretches(of[again], starts[again], windows[again])
        docs = np.array([d for d, _, _ in parts], "i8")
        none = np.zeros(len(own), "i8")
        known = np.append(np.ones(len(first), bool), none > 0)
        return pa.RecordBatch.from_arrays([
            pa.array(docs[np.append(of[first], own)]), pa.array(np.append(starts[first], at)),
            pa.array(np.append(windows[first], count).astype("i4")),
            pa.array(np.append(leads[first].view("i8"), none), mask=~known),
            pa.array(np.append(runs[first].view("i8"), none), mask=~known),
            pa.array(np.append(copies, none).astype("i4"))],
            ["doc", "start", "windows", "lead", "run", "copies"])

    waiting, size = [], 0
    for batch in batches:
        for doc, text in zip(batch.column(0).to_pylist(), batch.column(1)):
            whole = text.as_buffer()
            if whole is None or len(whole) < window:
                continue
            for at in range(0, len(whole) - window + 1, SEGMENT):
                part = whole[at:at + SEGMENT + window - 1]
                if size + len(part) > SEGMENT + window:
                    yield places(waiting)
                    waiting, size = [], 0
                waiting.append((doc, at, part))
                size += len(part)
    if waiting:
        yield places(waiting)


@dataclass
class SuffixFamily:
    """Suffix arrays of earlier batches, each stored in order of its leads, with their ranks."""

    levels: list[tuple[int, DataFrame]] = field(default_factory=list)

    @staticmethod
    def array(leads: DataFrame) -> DataFrame:
        return stored(leads.groupBy("lead").agg(F.sum("copies").alias("copies"))
                      .sortWithinPartitions("lead"), "suffixes")

    def add(self, places: DataFrame) -> DataFrame:
        """Index a batch's places and return the leads that occur again through it.

        Arrays of equal rank merge before the next batch arrives, so the last
        batch costs no merge.
        """
        while len(self.levels) > 1 and self.levels[-1][0] == self.levels[-2][0]:
            (rank, one), (_, other) = self.levels.pop(), self.levels.pop()
            self.levels.append((rank + 1, self.array(one.union(other))))
        new = self.array(places.select("lead", F.col("copies").cast("long").alias("copies")))
        found = [new.filter(F.col("copies") > F.lit(1)).select("lead")]
        found += [new.join(old.select("lead"), "lead").select("lead") for _, old in self.levels]
        self.levels.append((0, new))
        return reduce(DataFrame.union, found)


def _take_apart(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The text of the runs asked for or, if their lead has several parts, the hashes of their windows."""
    for batch in batches:
        rows = []
        for doc, text, asked in zip(batch.column(0).to_pylist(), batch.column(1),
                                    batch.column(2).to_pylist()):
            whole = text.as_buffer()
            for run in asked:
                window, start, count, parts = (run[k] for k in ("window", "start", "windows", "parts"))
                piece = whole[start:start + count + window - 1].to_pybytes()
                if parts == 1:
                    rows.append((window, run["lead"], 0, doc, start, piece, None, None))
                    continue
                at = np.arange(count)
                hashes = Text(piece).hashes(at, at + window)
                part = (hashes >> np.uint64(40)) % np.uint64(parts)
                for k in np.unique(part):
                    mine = part == k
                    rows.append((window, run["lead"], int(k), doc, start, None, at[mine].tobytes(),
                                 hashes[mine].tobytes()))
        columns = zip(*rows) if rows else [[]] * 8
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (
            pa.int32(), pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.binary(), pa.binary(), pa.binary()))],
            ["window", "lead", "part", "doc", "start", "piece", "at", "hashes"])


def _equal_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Runs of windows that occur more than once below one lead."""
    for batch in batches:
        found = []
        for window, group in zip(batch.column(0).to_pylist(), batch.column(1)):
            members = group.values
            pieces = members.field("piece")
            if pieces.null_count:
                at = [np.frombuffer(b, "i8") for b in members.field("at").to_pylist()]
                hashes = np.concatenate([np.frombuffer(b, "u8")
                                         for b in members.field("hashes").to_pylist()])
            else:
                pieces = pieces.to_pylist()
                at = [np.arange(len(p) - window + 1) for p in pieces]
                places = np.concatenate([a + offset for a, offset in zip(
                    at, np.cumsum([0, *map(len, pieces)]).tolist())])
                hashes = Text(b"".join(pieces)).hashes(places, places + window)
            sizes = [len(a) for a in at]
            doc = np.repeat(members.field("doc").to_numpy(), sizes)
            start = np.repeat(members.field("start").to_numpy(), sizes) + np.concatenate(at)
            _, place, copies = np.unique(hashes, return_inverse=True, return_counts=True)
            again = copies[place] > 1
            doc, start = doc[again], start[again]
            doc, start, count = stretches(doc, start, np.ones(len(doc), np.int64))
            found.append((np.full(len(doc), window), doc, start, count))
        if found:
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.concatenate(c).astype(t)) for c, t in zip(zip(*found), ("i4", "i8", "i8", "i4"))],
                ["window", "doc", "start", "windows"])


def recurring_leads(rows: DataFrame, batches: int, window: int, lead: int) -> HashFilter:
    """A filter with the upper half of all leads that more than one place of ``rows`` has."""
    family = SuffixFamily()
    leads = [family.add(rows.filter(F.pmod(F.xxhash64("doc"), F.lit(batches)) == F.lit(number)).mapInArrow(
        lambda b: _sample(b, window, lead), PLACES).filter(F.col("lead").isNotNull()))
        for number in range(batches)]
    return HashFilter.of(reduce(DataFrame.union, leads).select(F.shiftrightunsigned("lead", int(_HALF))))


def _rows_with(rows: DataFrame, docs: DataFrame) -> DataFrame:
    """``rows`` without most of those whose ``doc`` is not in ``docs``, so that few texts are shuffled."""
    known = HashFilter.of(docs.select("doc"))
    return rows.filter(F.arrow_udf(
        lambda doc: pa.array(known.has(doc.to_numpy(zero_copy_only=False).view("u8"))), "boolean")("doc"))


def repeated_runs(rows: DataFrame, batches: int = BATCHES, windows: tuple[int, ...] = (WINDOW,),
                  lead: int = LEAD) -> DataFrame:
    """Runs of windows that start elsewhere too: ``window``, ``doc``, ``start``, ``windows``.

    ``rows`` holds ``doc``, a key without nulls, and ``text`` in bytes; ``windows``
    are the lengths to search for, all greater than ``lead``.
    """
    recurring = recurring_leads(rows, batches, min(windows), lead)

    def places_of(window: int) -> DataFrame:
        return rows.mapInArrow(lambda b: _sample(b, window, lead, recurring), PLACES).withColumn(
            "window", F.lit(window))

    sampled = stored(reduce(DataFrame.union, map(places_of, windows)), "places")
    places = sampled.filter(F.col("lead").isNotNull())
    within = sampled.filter(F.col("lead").isNull()).select("window", "doc", "start", "windows")
    runs = stored(places.groupBy("window", "lead", "run").agg(
        F.sum("copies").alias("copies"), F.min(F.struct("doc", "start", "windows")).alias("one")),
        "runs")
    leads_with_variants = runs.groupBy("window", "lead").agg(F.count(F.lit(1)).alias("variants")).filter(
        F.col("variants") > F.lit(1))
    whole = places.join(runs.filter(F.col("copies") > F.lit(1)).select("window", "lead", "run"),
                        ["window", "lead", "run"]).select("window", "doc", "start", "windows")
    # A lead with very many variants is compared in parts, equal windows in the same one.
    parts = F.ceil(F.col("variants") / F.lit(RUNS_PER_ROW)).cast("int").alias("parts")
    asked = stored(runs.join(leads_with_variants, ["window", "lead"]).groupBy("one.doc").agg(F.collect_list(
        F.struct("window", "lead", "one.start", "one.windows", parts)).alias("asked")), "variants")
    single = _rows_with(rows, asked).join(asked.hint("shuffle_hash"), "doc").select(
        "doc", "text", "asked").mapInArrow(
        _take_apart, "window int, lead long, part int, doc long, start long, piece binary, at binary, hashes binary")
    equal = single.groupBy("window", "lead", "part").agg(F.collect_list(F.struct(
        "doc", "start", "piece", "at", "hashes")).alias("members")).filter(
        F.size("members") > F.lit(1)).select("window", "members").mapInArrow(
        _equal_windows, "window int, doc long, start long, windows int")
    return whole.union(equal).union(within)


def merged_spans(starts: np.ndarray, windows: np.ndarray, window: int = WINDOW
                 ) -> list[tuple[int, int]]:
    """Maximal byte ranges covered by runs of windows."""
    order = np.argsort(starts, kind="stable")
    starts = starts[order]
    ends = np.maximum.accumulate(starts + windows[order] + window - 1)
    first = np.append(True, starts[1:] > ends[:-1])
    return list(zip(starts[first].tolist(), ends[np.append(first[1:], True)].tolist()))


def joined(spans: Iterable[tuple[int, int]]) -> list[tuple[int, int]]:
    """Sorted ranges with those that touch or overlap made one."""
    out: list[tuple[int, int]] = []
    for start, end in spans:
        if out and start <= out[-1][1]:
            out[-1] = (out[-1][0], max(end, out[-1][1]))
        else:
            out.append((start, end))
    return out


def whole_words(text: bytes, start: int, end: int) -> int:
    """Number of words of a text that lie in a byte range from their first to their last byte."""
    count = len(text[start:end].split())
    for edge in {start, end}:
        around = text[max(0, edge - 1):edge + 1]
        count -= 0 < edge < len(text) and len(around.split()) == 1 and around == around.strip()
    return max(0, count)


def to_characters(text: bytes, start: int, end: int) -> tuple[int, int]:
    """A byte range of UTF-8 text, widened by the rest of characters that its edges cut in two."""
    while 0 < start < len(text) and text[start] & 0xC0 == 0x80:
        start -= 1
    while end < len(text) and text[end] & 0xC0 == 0x80:
        end += 1
    return start, end


def _finder(window: int, min_words: int):
    """A function from texts and their runs of windows to the ranges of at least ``min_words`` words."""
    def find(text: pa.Array, starts: pa.Array, windows: pa.Array) -> pa.Array:
        spans = []
        for raw, of_start, of_windows in zip(text, starts, windows):
            found = []
            if of_start.is_valid and len(of_start):
                whole = raw.as_py()
                found = [s for s in merged_spans(of_start.values.to_numpy(), of_windows.values.to_numpy(), window)
                         if whole_words(whole, *s) >= min_words]
            spans.append([{"start": a, "end": b} for a, b in found])
        return pa.array(spans, pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())])))
    return find


def _cutter(window: int, min_words: int, whole_characters: bool):
    """A function from texts and their runs of windows to the remaining bytes and removed ranges."""
    def cut(text: pa.Array, starts: pa.Array, windows: pa.Array) -> pa.Array:
        kept, spans = [], []
        for raw, of_start, of_windows in zip(text, starts, windows):
            whole, found = raw.as_py(), []
            if of_start.is_valid and len(of_start):
                found = merged_spans(of_start.values.to_numpy(), of_windows.values.to_numpy(), window)
                if min_words:
                    found = [s for s in found if whole_words(whole, *s) >= min_words]
                if whole_characters:
                    found = joined(to_characters(whole, *s) for s in found)
                edges = [0, *(e for span in found for e in span), len(whole)]
                whole = b"".join(whole[a:b] for a, b in zip(edges[::2], edges[1::2]))
            kept.append(whole)
            spans.append([{"start": a, "end": b} for a, b in found])
        kind = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
        return pa.StructArray.from_arrays(
            [pa.array(kept, pa.binary()), pa.array(spans, kind)], ["kept", "spans"])
    return cut


def remove_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                   kept: str = "kept", spans: str = "spans", window: int = WINDOW,
                   lead: int = LEAD, min_words: int = 0, whole_characters: bool = False,
                   passages: str | None = None, passage_window: int = PASSAGE_WINDOW,
                   passage_words: int = PASSAGE_WORDS) -> DataFrame:
    """Add each text without the bytes of its repeated passages, and those passages.

    All copies of a passage go, judged on the input as it is.  A passage is a
    range of bytes whose windows of ``window`` bytes all occur elsewhere too;
    it must hold ``min_words`` whole words.  With ``whole_characters`` a character
    that a passage's edge cuts in two goes with it, so the rest is valid text.  ``lead``, less than any window,
    is the length of the strings the index compares first.  ``kept`` holds
    the remaining UTF-8 bytes, ``spans`` the maximal removed byte ranges.

    A column ``passages``, if named, reports ranges found with the shorter
    ``passage_window`` that hold ``passage_words`` whole words; they stay in the text.

    Null texts count as empty; rows are told apart by a hash of id and text,
    so null ids and repeated rows are fine, the latter being copies of each
    other; other columns are kept; an empty table gives no rows.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    doc = F.xxhash64(F.col(id_col), text)
    lengths = (window, passage_window) if passages else (window,)
    found = repeated_runs(docs.select(doc.alias("doc"), text.cast("binary").alias("text")),
                          windows=tuple(dict.fromkeys(lengths)), lead=lead)
    runs = found.groupBy(F.col("doc").alias("_doc")).agg(*(
        F.collect_list(F.when(F.col("window") == F.lit(length), F.col(column))).alias(f"_{column}_{length}")
        for length in dict.fromkeys(lengths) for column in ("start", "windows")))
    ranges = "array<struct<start: bigint, end: bigint>>"

    def of_runs(function, kind: str, length: int) -> Column:
        return F.arrow_udf(function, kind)(
            text.cast("binary"), F.col(f"_start_{length}"), F.col(f"_windows_{length}"))

    cut = of_runs(_cutter(window, min_words, whole_characters), f"kept binary, spans {ranges}", window)
    reported = [of_runs(_finder(passage_window, passage_words), ranges, passage_window).alias(
        passages)] if passages else []
    return docs.join(runs.hint("shuffle_hash"), doc == F.col("_doc"), "left").select(
        *docs.columns, cut.alias("_cut"), *reported).select(
        *docs.columns, F.col("_cut.kept").alias(kept), F.col("_cut.spans").alias(spans),
        *([passages] if passages else []))


def run_repeat_removal(spark: SparkSession, source_dir: str) -> DataFrame:
    """Bytes that every document loses to repeated passages, with a digest of the rest.

    The last columns tell of all repeated passages of over 50 words, short ones included.
    """
    docs = spark.read.parquet(feed_path(source_dir, "documents"))
    n_bytes = F.octet_length(F.coalesce("text", F.lit(""))).cast("long")
    return remove_repeats(docs, lead=PASSAGE_LEAD, passages="passages").select(
        "doc_id", n_bytes.alias("n_bytes"),
        (n_bytes - F.octet_length("kept")).alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"),
        F.size("passages").cast("long").alias("n_passages"),
        F.aggregate("passages", F.lit(0).cast("long"), lambda total, p: total + p["end"] - p["start"]).alias(
            "passage_bytes"))
