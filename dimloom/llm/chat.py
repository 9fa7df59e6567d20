"""Conversations as training sequences in which shared openings appear once.

Conversations that begin with the same turns form a prefix tree.  A sequence
holds such a tree depth-first: a turn's tokens stand once, however many
conversations go through it.  Each turn knows its position in the conversation
and the stretches of the sequence that its tokens may attend to, its
ancestors, so a model sees every conversation as if it stood alone.
"""

from __future__ import annotations

import base64
import re
from collections.abc import Iterator
from functools import cache, partial

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, functions as F

from dimloom.operators.sizing import has_at_most
from dimloom.session import stored

MAX_TOKENS = 32_768
MAX_CONVERSATIONS = 4_096
LEARNT_ROLE = "assistant"
# Longer texts are encoded in parts, as some patterns take long over endless white space.
ENCODED_CHARS = 50_000

# The split pattern of the rank files.
SPLIT = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")

HEAD, AFTER_ROLE, END = "<turn ", ">\n", "</turn>\n"
_CONTROL = re.compile(r"\\|<(?=/?turn)")
_CONTROL_IN_ROLE = re.compile(r"[\\>]|<(?=/?turn)")
_ESCAPED = re.compile(r"\\(.)", re.DOTALL)
_TURN = re.compile(r"<turn ((?:[^\\>]++|\\.)*+)>\n((?:[^\\<]++|\\.|<(?!/turn>))*+)</turn>\n", re.DOTALL)

_SPAN = pa.struct([("start", pa.int32()), ("end", pa.int32())])
_TURNS = pa.list_(pa.struct([
    ("start", pa.int32()), ("end", pa.int32()), ("parent", pa.int32()), ("learnt", _SPAN),
    ("attends", pa.list_(_SPAN))]))
TURN_FIELDS = ("start int, end int, parent int, learnt struct<start: int, end: int>, "
               "attends array<struct<start: int, end: int>>")


def escape(text: str) -> str:
    """``text`` with a backslash before everything that the template could take for its own."""
    return _CONTROL.sub(r"\\\g<0>", text)


def unescape(text: str) -> str:
    return _ESCAPED.sub(r"\1", text)


def turn_parts(role: str, text: str) -> tuple[str, str, str]:
    """A turn as the template writes it: what precedes its text, the text, what follows."""
    return HEAD + _CONTROL_IN_ROLE.sub(r"\\\g<0>", role) + AFTER_ROLE, escape(text), END


def parse_turns(formatted: str) -> list[tuple[str, str]]:
    """Roles and texts of formatted turns."""
    return [(unescape(m[1]), unescape(m[2])) for m in _TURN.finditer(formatted)]


@cache
def byte_tokens(rank_file: str) -> tiktoken.Encoding:
    """The byte-level tokenizer of a rank file, made once per Python worker."""
    with open(rank_file, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding("chat", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})


class ChatSequence:
    """One training sequence, filled with conversations in order of their turns."""

    def __init__(self, tokens: tiktoken.Encoding):
        self.tokens = tokens
        self.ids: list[int] = []
        self.positions: list[np.ndarray] = []
        self.turns: list[dict] = []
        self.path: list[tuple[tuple[str, str], int]] = []
        self.ends: list[dict] = []

    def _append(self, text: str) -> int:
        for at in range(0, len(text), ENCODED_CHARS):
            self.ids += self.tokens.encode_ordinary(text[at:at + ENCODED_CHARS])
        return len(self.ids)

    def add(self, conversation, turns: list[tuple[str, str]]) -> None:
        """Append the turns that the previous conversation does not begin with."""
        shared = 0
        while shared < min(len(self.path), len(turns)) and self.path[shared][0] == turns[shared]:
            shared += 1
        del self.path[shared:]
        attends: list[dict] = []
        for _, number in self.path:
            self._extend(attends, self.turns[number])
        position = sum(s["end"] - s["start"] for s in attends)
        for role, text in turns[shared:]:
            head, body, end = turn_parts(role, text)
            start = len(self.ids)
            learnt = {"start": self._append(head), "end": self._append(body)}
            turn = {"start": start, "end": self._append(end),
                    "parent": self.path[-1][1] if self.path else -1,
                    "learnt": learnt if role == LEARNT_ROLE else None, "attends": [dict(s) for s in attends]}
            size = turn["end"] - start
            self.positions.append(np.arange(position, position + size, dtype=np.int32))
            position += size
            self._extend(attends, turn)
            self.path.append(((role, text), len(self.turns)))
            self.turns.append(turn)
        self.ends.append({"conversation": conversation, "last": self.path[-1][1] if self.path else -1})

    @staticmethod
    def _extend(spans: list[dict], turn: dict) -> None:
        if spans and spans[-1]["end"] == turn["start"]:
            spans[-1]["end"] = turn["end"]
        else:
            spans.append({"start": turn["start"], "end": turn["end"]})


def _lay_out(batches: Iterator[pa.RecordBatch], rank_file: str, branch: int, max_tokens: int,
             id_type: pa.DataType) -> Iterator[pa.RecordBatch]:
    from pyspark import TaskContext
    number = TaskContext.get().partitionId() << 33 | branch
    ends_type = pa.list_(pa.struct([("conversation", id_type), ("last", pa.int32())]))
    tokens = byte_tokens(rank_file)
    sequence = ChatSequence(tokens)

    def finished() -> pa.RecordBatch:
        positions = np.concatenate([np.empty(0, np.int32), *sequence.positions])
        return pa.RecordBatch.from_arrays([
            pa.array([number]), pa.array([np.array(sequence.ids, np.int32)], pa.list_(pa.int32())),
            pa.array([positions], pa.list_(pa.int32())), pa.array([sequence.turns], _TURNS),
            pa.array([sequence.ends], ends_type)],
            ["sequence_id", "ids", "positions", "turns", "conversations"])

    for whole in batches:
        for at in range(0, whole.num_rows, 100):
            part = whole.slice(at, 100)
            for conversation, turns in zip(part.column(0).to_pylist(), part.column(1).to_pylist()):
                sequence.add(conversation, [(t["role"], t["text"]) for t in turns])
                if len(sequence.ids) >= max_tokens or len(sequence.ends) >= MAX_CONVERSATIONS:
                    yield finished()
                    number, sequence = number + 2, ChatSequence(tokens)
    if sequence.ends:
        yield finished()


def format_conversations(turns: DataFrame, rank_file: str, conversation_col: str = "conv_id",
                         turn_col: str = "turn", role_col: str = "role", text_col: str = "text",
                         max_tokens: int = MAX_TOKENS) -> DataFrame:
    """Training sequences of all conversations, shared openings written once per sequence.

    Returns ``sequence_id``; ``ids`` and ``positions``, a token id and its place
    in the conversation for every token; ``turns``, each with its stretch of
    tokens, its parent turn (-1: none), the stretch to be ``learnt`` (the text of assistant turns,
    else null) and the stretches it ``attends`` to besides itself; and
    ``conversations``, each with its last turn.  A sequence is closed once it
    has ``max_tokens`` tokens or ``MAX_CONVERSATIONS`` conversations, so an
    opening that very many share is spread over sequences and tasks; a
    conversation is never cut.

    ``rank_file`` is a byte-level vocabulary at the same path on every
    executor.  Turns follow ``turn_col``, nulls first, ties by role and a hash of the text;
    null roles and texts count as empty; repeated rows are turns of their own; rows
    without a conversation id form one conversation; an empty table gives no rows.
    """
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in (role_col, text_col))
    rows = turns.select(F.struct(F.col(conversation_col).alias("id")).alias("key"), F.struct(
        F.col(turn_col).alias("turn"), role.alias("role"), F.xxhash64(text).alias("hash")).alias("order"),
        text.alias("text"))
    # Only conversations whose first turn occurs elsewhere can share anything and need a common order.
    first = stored(rows.groupBy("key").agg(F.min("order").alias("first")).select(
        "key", F.xxhash64("first.role", "first.hash").alias("opening")), "first-turns")
    sharing = stored(first.join(first.groupBy("opening").count().filter(F.col("count") > F.lit(1)), "opening")
                     .select("key", "opening"), "shared-openings")
    whole = rows.join(sharing, "key", "left").groupBy("key").agg(
        F.sort_array(F.collect_list(F.struct("order", "text"))).alias("turns"),
        F.max("opening").alias("opening"))
    id_type = rows.schema["key"].dataType["id"].dataType
    empty = turns.sparkSession.createDataFrame([], rows.select("key.id").schema).toArrow()
    schema = (f"sequence_id long, ids array<int>, positions array<int>, turns array<struct<{TURN_FIELDS}>>, "
              f"conversations array<struct<conversation: {id_type.simpleString()}, last: int>>")

    def laid_out(conversations: DataFrame, branch: int) -> DataFrame:
        return conversations.select("key.id", F.transform("turns", lambda t: F.struct(
            t["order"]["role"].alias("role"), t["text"].alias("text"))).alias("turns")).mapInArrow(
            partial(_lay_out, rank_file=rank_file, branch=branch, max_tokens=max_tokens,
                    id_type=empty.schema.field(0).type), schema)

    if has_at_most(sharing, 0):
        return laid_out(whole, 0)
    # Sorted by their turns, conversations follow one another as in a walk through the prefix tree.
    path = F.transform("turns", lambda t: F.xxhash64(t["order"]["role"], t["order"]["hash"]))
    together = whole.filter(F.col("opening").isNotNull()).withColumn("path", path).repartitionByRange(
        "path", "key").sortWithinPartitions("path", "key")
    return laid_out(whole.filter(F.col("opening").isNull()), 0).union(laid_out(together, 1))


def read_conversations(sequences: DataFrame, rank_file: str) -> DataFrame:
    """Conversations read back from :func:`format_conversations`.

    Returns ``conversation``, its ``turns`` (role and text), ``learnt``, the
    texts under the loss mask one after the other, and ``formatted_chars``, the
    length of the conversation as the template writes it.
    """
    kind = sequences.schema["conversations"].dataType.elementType["conversation"].dataType.simpleString()

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = byte_tokens(rank_file)
        for batch in batches:
            for row in range(batch.num_rows):
                ids = batch.column(0)[row].values.to_numpy()
                turns = batch.column(1)[row].as_py()
                ends = batch.column(2)[row].values

                def text(span: dict | None) -> str:
                    return tokens.decode(ids[span["start"]:span["end"]].tolist()) if span else ""

                written = [(text(t), unescape(text(t["learnt"]))) for t in turns]
                for at in range(0, len(ends), 100):
                    found, learnt, chars = [], [], []
                    for last in ends.field("last")[at:at + 100].to_pylist():
                        path = []
                        while last >= 0:
                            path.append(last)
                            last = turns[last]["parent"]
                        formatted = "".join(written[i][0] for i in reversed(path))
                        found.append([{"role": r, "text": t} for r, t in parse_turns(formatted)])
                        learnt.append("".join(written[i][1] for i in reversed(path)))
                        chars.append(len(formatted))
                    yield pa.RecordBatch.from_arrays([
                        ends.field("conversation")[at:at + 100],
                        pa.array(found, pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())]))),
                        pa.array(learnt, pa.string()), pa.array(chars, pa.int64())],
                        ["conversation", "turns", "learnt", "formatted_chars"])

    return sequences.select("ids", "turns", "conversations").mapInArrow(
        read, f"conversation {kind}, turns array<struct<role: string, text: string>>, learnt string, "
              "formatted_chars long")


def conversation_digests(turns: DataFrame, rank_file: str) -> DataFrame:
    """Format all conversations, read them back and give digests of what was read."""
    read = read_conversations(format_conversations(turns, rank_file), rank_file)
    said = F.array_join(F.transform("turns", lambda t: F.concat(
        t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read.select(
        F.col("conversation").alias("conv_id"), F.size("turns").cast("long").alias("n_turns"),
        F.sha2(said.cast("binary"), 256).alias("turns_sha256"),
        F.length("learnt").cast("long").alias("loss_chars"),
        F.sha2(F.col("learnt").cast("binary"), 256).alias("loss_sha256"), "formatted_chars")
