"""Tokenised documents packed into sequences of bounded length."""

from __future__ import annotations

import math
import os
import re
import threading
from collections.abc import Iterator
from contextlib import contextmanager
from functools import cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F, types as T

from dimloom.session import stored
from dimloom.sources.feeds import feed_path

END_ID = 0
MAX_TOKENS = 2048
OPEN_BINS = 1024
PIECES_PER_TASK = 50_000
KNOWN_WORDS = 680_000
# Seconds after which a Python worker gives up an encoder that no task uses.
IDLE_SECONDS = 3.0
# A full stop or comma after a letter or digit, at a word's end, is a token of its own.
_STOP = re.compile(rb"\.(?<=[0-9A-Za-z]\.)(?= |\Z)")
_COMMA = re.compile(rb",(?<=[0-9A-Za-z],)(?= |\Z)")

PIECE_FIELDS = "piece int, start long, length long, ids binary"


class WordTokens:
    """Token ids of texts, each distinct word encoded once.

    For vocabularies that drop white space and letter case: encoding the
    lower-cased words between blanks and joining the ids equals encoding the
    text.  At most ``KNOWN_WORDS`` words are remembered; then the memory
    starts anew.
    """

    MARK = "\x01"

    def __init__(self, tokenizer_file: str):
        # One encoding thread per task: Spark already runs a task on every core.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer
        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        self.mark, = self._ids(self.MARK)
        self.known: dict[bytes, bytes] = {}

    def _ids(self, text: str) -> list[int]:
        return self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids

    def _learn(self, words: list[bytes]) -> None:
        """Encode new words together, with a mark between any two that tells them apart."""
        plain = [w for w in words if self.MARK.encode() not in w]
        for start in range(0, len(plain), 1000):
            part = plain[start:start + 1000]
            ids = np.array(self._ids(f" {self.MARK} ".join(w.decode() for w in part)), "<u4")
            ends = [0, *(4 * np.flatnonzero(ids == self.mark) + 4).tolist(), 4 * len(ids) + 4]
            raw = ids.tobytes()
            self.known.update((w, raw[a:b - 4]) for w, a, b in zip(part, ends, ends[1:]))
        for word in set(words).difference(plain):
            self.known[word] = np.array(self._ids(word.decode()), "<u4").tobytes()

    def encode(self, texts: list[bytes]) -> Iterator[bytes]:
        """Little-endian 32-bit ids of every UTF-8 text, followed by the end id."""
        for start in range(0, len(texts), 200):
            # Only special tokens, which begin with "<|", tell upper from lower case.
            words = [_COMMA.sub(b" ,", _STOP.sub(b" .", (
                t if b"<|" in t else t.lower()).replace(b"\n", b" "))).split(b" ") for t in texts[start:start + 200]]
            if len(self.known) > KNOWN_WORDS:
                self.known.clear()
            self._learn(list(set(chain.from_iterable(words)).difference(self.known)))
            for of_text in words:
                yield b"".join(map(self.known.__getitem__, of_text)) + END_ID.to_bytes(4, "little")


@cache
def word_tokens(tokenizer_file: str) -> WordTokens:
    """One encoder per Python worker, so that its later tasks know the words of earlier ones."""
    return WordTokens(tokenizer_file)


_idle: list[threading.Timer] = []


@contextmanager
def lent_encoder(tokenizer_file: str) -> Iterator[WordTokens]:
    """The worker's encoder for one task.

    Python workers outlive the job, so the words would take memory from all
    later steps; they go once no task has asked for them for ``IDLE_SECONDS``.
    """
    while _idle:
        _idle.pop().cancel()
    try:
        yield word_tokens(tokenizer_file)
    finally:
        timer = threading.Timer(IDLE_SECONDS, word_tokens.cache_clear)
        timer.daemon = True
        _idle.append(timer)
        timer.start()


def tokenize(docs: DataFrame, tokenizer_file: str, id_col: str = "doc_id",
             text_col: str = "text", max_tokens: int = MAX_TOKENS) -> DataFrame:
    """Pieces of at most ``max_tokens`` token ids; only longer documents are cut.

    A document is its token ids and an end id; null texts count as empty, so
    every row, repeated ones too, gives at least one piece.  ``tokenizer_file``
    must lie at the same path on every executor.  Returns ``id_col``,
    ``piece``, ``start`` (ids before it), ``length`` and ``ids``
    (little-endian 32-bit).
    """
    width = 4 * max_tokens

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with lent_encoder(tokenizer_file) as encoder:
            for whole in batches:
                for at in range(0, whole.num_rows, 1000):
                    batch = whole.slice(at, 1000)
                    ids, of_row, piece = [], [], []
                    texts = [t or b"" for t in batch.column(1).to_pylist()]
                    for row, encoded in enumerate(encoder.encode(texts)):
                        for k in range(-(-len(encoded) // width)):
                            ids.append(encoded[k * width:(k + 1) * width])
                            of_row.append(row)
                            piece.append(k)
                    pieces = pa.array(piece, pa.int32())
                    yield pa.RecordBatch.from_arrays([
                        batch.column(0).take(pa.array(of_row, pa.int32())), pieces,
                        pa.array(np.array(piece, "i8") * max_tokens),
                        pa.array([len(i) // 4 for i in ids], pa.int64()),
                        pa.array(ids, pa.binary())], ["id", "piece", "start", "length", "ids"])

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("binary").alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(cut, f"id {kind}, {PIECE_FIELDS}").withColumnRenamed("id", id_col)


class OpenBins:
    """Best-fit with a bounded number of open bins.

    Bit ``f`` of ``spaces`` is set while a bin with ``f`` free places is open,
    so the tightest bin that still takes an item is one shift and one lowest
    set bit away.  When more than ``limit`` bins are open the fullest is closed.
    """

    def __init__(self, capacity: int, limit: int):
        self.capacity, self.limit = capacity, limit
        self.spaces, self.count, self.made = 0, 0, 0
        self.bins: dict[int, list[int]] = {}

    def _take(self, free: int) -> int:
        found = self.bins[free].pop()
        if not self.bins[free]:
            self.spaces ^= 1 << free
        self.count -= 1
        return found

    def place(self, size: int) -> tuple[int, int]:
        """The bin that takes an item of ``size`` and the item's offset there."""
        fitting = self.spaces >> size
        if fitting:
            free = size + (fitting & -fitting).bit_length() - 1
            number = self._take(free)
        else:
            free, number = self.capacity, self.made
            self.made += 1
        rest = free - size
        if rest:
            self.bins.setdefault(rest, []).append(number)
            self.spaces |= 1 << rest
            self.count += 1
            if self.count > self.limit:
                self._take((self.spaces & -self.spaces).bit_length() - 1)
        return number, self.capacity - free


def pack(pieces: DataFrame, keys: list[str], length_col: str = "length",
         capacity: int = MAX_TOKENS, open_bins: int = OPEN_BINS,
         per_task: int = PIECES_PER_TASK) -> DataFrame:
    """Add ``sequence_id`` and ``offset``: the place of every piece in a sequence.

    Pieces are dealt to tasks by a hash of ``keys`` and packed there by
    best-fit over ``open_bins`` open sequences.  About ``per_task`` pieces
    share a task, so the few sequences a task leaves part-filled do not
    count.  The order within a task is fixed by the hash, so a repeated task
    gives the same places.  Lengths must lie between 1 and ``capacity``;
    rows with equal keys and an empty table are fine; other columns are kept.
    """
    pieces = stored(pieces, "pieces")
    tasks = math.ceil(pieces.count() / per_task) or 1
    dealt = F.xxhash64(*keys)
    schema = T.StructType([*pieces.schema.fields, T.StructField("sequence_id", T.LongType()),
                           T.StructField("offset", T.LongType())])
    at = pieces.columns.index(length_col)

    def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext
        first = TaskContext.get().partitionId() << 40
        bins = OpenBins(capacity, open_bins)
        for batch in batches:
            places = np.array([bins.place(n) for n in batch.column(at).to_pylist()],
                              "i8").reshape(-1, 2)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(places[:, 0] + first), pa.array(places[:, 1])],
                names=schema.names)

    return (pieces.repartition(tasks, dealt)
            .sortWithinPartitions(dealt, *keys, length_col).mapInArrow(fill, schema))


def run_packing(spark: SparkSession, source_dir: str) -> DataFrame:
    """All documents in sequences of at most 2,048 tokens, with each piece's place."""
    docs = spark.read.parquet(feed_path(source_dir, "documents"))
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


def pack_documents(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """Places of all pieces of ``docs``, with a checksum of each piece's ids."""
    pieces = tokenize(docs, tokenizer_file).select(
        "doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"))
    return pack(pieces, ["doc_id", "piece"])
