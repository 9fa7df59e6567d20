"""Language of documents by a bidirectional gated recurrent network over bytes."""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from dimloom.llm.common import alnum_words
from dimloom.sources.feeds import feed_path

HIDDEN = 16
SPAN = 32
TRAIN_DOCS = 2000
TRAIN_WORDS = 40_000
EPOCHS = 6
BATCH = 512
KNOWN_WORDS = 300_000
UNKNOWN = "und"
_LETTER = re.compile(r"[^\W\d_]")


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * x) + 0.5


class Direction:
    """One gated recurrent layer that reads byte columns from first to last."""

    NAMES = ("bytes", "gates", "fresh", "bias")

    def __init__(self, rng: np.random.Generator, hidden: int):
        self.bytes = (rng.normal(size=(256, 3 * hidden)) * 0.3).astype(np.float32)
        self.gates = (rng.normal(size=(hidden, 2 * hidden)) / hidden ** 0.5).astype(np.float32)
        self.fresh = (rng.normal(size=(hidden, hidden)) / hidden ** 0.5).astype(np.float32)
        self.bias = np.zeros(3 * hidden, np.float32)

    def forward(self, columns: np.ndarray, present: np.ndarray, keep: bool = False):
        """States after every step (steps, rows, hidden); absent bytes leave the state as it is."""
        hidden = len(self.fresh)
        state = np.zeros((columns.shape[1], hidden), np.float32)
        states, trace = np.empty((len(columns), *state.shape), np.float32), []
        for step, (column, there) in enumerate(zip(columns, present)):
            given = self.bytes[column] + self.bias
            both = _sigmoid(given[:, :2 * hidden] + state @ self.gates)
            update, reset = both[:, :hidden], both[:, hidden:]
            new = np.tanh(given[:, 2 * hidden:] + (reset * state) @ self.fresh)
            update = update * there[:, None]
            if keep:
                trace.append((column, there, state, update, reset, new))
            state = state + update * (new - state)
            states[step] = state
        return states, trace

    def backward(self, trace: list, grown: np.ndarray) -> dict[str, np.ndarray]:
        """Gradients by backpropagation through time; ``grown`` is that of every state."""
        grads = {n: np.zeros_like(getattr(self, n)) for n in self.NAMES}
        hidden, back = len(self.fresh), np.zeros_like(grown[0])
        for (column, there, state, update, reset, new), own in zip(reversed(trace), grown[::-1]):
            back = back + own
            d_new = back * update * (1 - new * new)
            # The update gate was multiplied by 0 or 1, so its slope is that of the gate itself.
            d_update = back * (new - state) * update * (1 - update)
            d_held = d_new @ self.fresh.T
            d_reset = d_held * state * reset * (1 - reset)
            d_gates = np.concatenate([d_update, d_reset], axis=1)
            given = np.concatenate([d_gates, d_new], axis=1)
            grads["fresh"] += (reset * state).T @ d_new
            grads["gates"] += state.T @ d_gates
            grads["bias"] += given.sum(axis=0)
            np.add.at(grads["bytes"], column, given)
            back = back * (1 - update) + d_held * reset + d_gates @ self.gates.T
        return grads


@dataclass
class ByteNetwork:
    """Two directions and an output layer that labels every byte of a word."""

    languages: list[str]
    ahead: Direction
    behind: Direction
    output: np.ndarray

    @staticmethod
    def columns(words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Bytes by position and row, and which of them exist."""
        sizes = np.array([len(w) for w in words])
        present = np.arange(sizes.max())[:, None] < sizes[None, :]
        columns = np.zeros(present.shape, np.uint8)
        columns.T[present.T] = np.frombuffer(b"".join(words), np.uint8)
        return columns, present

    def states(self, columns: np.ndarray, present: np.ndarray, keep: bool = False):
        first, trace = self.ahead.forward(columns, present, keep)
        last, back = self.behind.forward(columns[::-1], present[::-1], keep)
        ones = np.ones((*first.shape[:2], 1), np.float32)
        return np.concatenate([first, last[::-1], ones], axis=2), trace, back

    def label(self, words: list[bytes]) -> np.ndarray:
        """Log probabilities of the languages summed over the bytes of every word."""
        columns, present = self.columns(words)
        scores = self.states(columns, present)[0] @ self.output
        scores -= scores.max(axis=2, keepdims=True)
        scores -= np.log(np.exp(scores).sum(axis=2, keepdims=True))
        return (scores * present[:, :, None]).sum(axis=0)

    def learn(self, words: list[bytes], answers: np.ndarray, moments: dict, rate: float) -> None:
        """One step of Adam on the mean log loss over all bytes."""
        columns, present = self.columns(words)
        states, trace, back = self.states(columns, present, keep=True)
        scores = states @ self.output
        scores = np.exp(scores - scores.max(axis=2, keepdims=True))
        error = scores / scores.sum(axis=2, keepdims=True)
        error[:, np.arange(len(words)), answers] -= 1
        error *= present[:, :, None] / present.sum()
        grown = error @ self.output.T
        hidden = len(self.ahead.fresh)
        parts = [(self, {"output": np.tensordot(states, error, ((0, 1), (0, 1)))}),
                 (self.ahead, self.ahead.backward(trace, grown[:, :, :hidden])),
                 (self.behind, self.behind.backward(back, grown[::-1, :, hidden:2 * hidden]))]
        moments["step"] = step = moments.get("step", 0) + 1
        for owner, grads in parts:
            for name, grad in grads.items():
                mean, square = moments.get((id(owner), name), (0.0, 0.0))
                mean, square = 0.9 * mean + 0.1 * grad, 0.999 * square + 0.001 * grad * grad
                moments[id(owner), name] = mean, square
                change = rate * (mean / (1 - 0.9 ** step)) / (
                    np.sqrt(square / (1 - 0.999 ** step)) + 1e-8)
                setattr(owner, name, (getattr(owner, name) - change).astype(np.float32))


def spans(text: bytes) -> list[bytes]:
    """Words of a text, those over ``SPAN`` bytes in pieces: every letter is read once."""
    words = alnum_words(text)
    if len(text) > SPAN and len(max(words, key=len, default=b"")) > SPAN:
        words = [w[i:i + SPAN] for w in words for i in range(0, len(w), SPAN)]
    return words


def train(examples: list[tuple[str, bytes]], epochs: int = EPOCHS) -> ByteNetwork:
    """Train on pairs of language and word."""
    rng = np.random.default_rng(9)
    languages = sorted({lang for lang, _ in examples})
    network = ByteNetwork(languages, Direction(rng, HIDDEN), Direction(rng, HIDDEN),
                          (rng.normal(size=(2 * HIDDEN + 1, len(languages))) * 0.1).astype("f4"))
    answers = np.array([languages.index(lang) for lang, _ in examples])
    moments: dict = {}
    for epoch in range(epochs):
        order = rng.permutation(len(examples))
        for at in range(0, len(order), BATCH):
            chosen = order[at:at + BATCH]
            network.learn([examples[i][1] for i in chosen], answers[chosen], moments,
                          0.01 / (1 + epoch))
    return network


def training_words(docs: DataFrame, text_col: str, lang_col: str, order: Column,
                   max_docs: int = TRAIN_DOCS, max_words: int = TRAIN_WORDS
                   ) -> list[tuple[str, bytes]]:
    """At most ``max_words`` words from at most ``max_docs`` labelled documents.

    The documents are those first in ``order``; of their words the choice is
    by a hash, each distinct word of a language once.
    """
    chosen = docs.filter(F.col(lang_col).isNotNull() & F.col(text_col).isNotNull()).select(
        F.col(lang_col).alias("lang"), F.col(text_col).alias("text"), order.alias("o")).orderBy(
        "o").limit(max_docs)

    @F.arrow_udf("array<binary>")
    def words(texts: pa.Array) -> pa.Array:
        return pa.array([list(set(spans(t.as_py()))) for t in texts], pa.list_(pa.binary()))

    found = chosen.select("lang", F.explode(words(F.col("text").cast("binary"))).alias("word"))
    rows = found.distinct().orderBy(F.xxhash64("word", "lang"), "lang").limit(max_words).collect()
    return [(r[0], bytes(r[1])) for r in rows]


def predictor(network: ByteNetwork):
    """A column function from text in bytes to language and pooled probability."""
    languages = network.languages
    # Words read so far by a task and the sums of their labels.
    places: dict[bytes, int] = {}
    table = [np.zeros((8192, len(languages)), np.float32)]

    @F.arrow_udf("lang string, score double")
    def predict(texts: pa.Array) -> pa.Array:
        names, scores = [], []
        for at in range(0, len(texts), 500):
            words = [spans(t.as_py() or b"") for t in texts[at:at + 500]]
            new = sorted(set().union(*words).difference(places), key=len)
            if len(places) + len(new) > KNOWN_WORDS:
                places.clear()
                new = sorted(set().union(*words), key=len)
            if len(places) + len(new) > len(table[0]):
                table[0] = np.resize(table[0], (2 * (len(places) + len(new)), len(languages)))
            for start in range(0, len(new), 4096):
                part = new[start:start + 4096]
                first = len(places)
                table[0][first:first + len(part)] = network.label(part)
                places.update(zip(part, range(first, first + len(part))))
            for text, of_text in zip(texts[at:at + 500], words):
                if not _LETTER.search((text.as_py() or b"").decode()):
                    names.append(UNKNOWN)
                    scores.append(0.0)
                    continue
                # Tempered, as the labels of neighbouring bytes repeat the same evidence.
                total = table[0][[places[w] for w in of_text]].sum(axis=0, dtype=np.float64)
                odds = np.exp((total - total.max()) / 4)
                names.append(languages[int(total.argmax())])
                scores.append(float(odds.max() / odds.sum()))
        return pa.StructArray.from_arrays([pa.array(names, pa.string()),
                                           pa.array(scores, pa.float64())], ["lang", "score"])
    return predict


def predict_language(docs: DataFrame, learn_from: Column, order: Column, text_col: str = "text",
                     lang_col: str = "lang", predicted: str = "lang_pred",
                     score: str = "score") -> DataFrame:
    """Add the predicted language of every text and its probability.

    The network is trained on at most ``TRAIN_DOCS`` documents that have a
    language and for which ``learn_from`` holds, the first in ``order``.  It
    reads a text word by word and labels every byte; a document's language
    has the highest summed log probability.  Texts that are null or have no
    letter get ``und`` and score 0, as all do when there is nothing to learn
    from; rows and other columns are kept.
    """
    examples = training_words(docs.filter(learn_from), text_col, lang_col, order)
    if not examples:
        return docs.withColumns({predicted: F.lit(UNKNOWN), score: F.lit(0.0)})
    found = predictor(train(examples))(F.coalesce(F.col(text_col), F.lit("")).cast("binary"))
    return docs.withColumn("_found", found).select(
        *docs.columns, F.col("_found.lang").alias(predicted), F.col("_found.score").alias(score))


def run_language_id(spark: SparkSession, source_dir: str) -> DataFrame:
    """Predicted language of every document; a third is held out from training."""
    docs = spark.read.parquet(feed_path(source_dir, "documents"))
    held_out = F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(3)) == F.lit(1)
    return predict_language(docs, ~held_out, F.xxhash64("doc_id")).select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score")
