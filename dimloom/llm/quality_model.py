"""Quality classifier trained on the combined votes of heuristic labellers."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import reduce
from math import exp, log
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from dimloom.llm.weak_labels import GOOD, fit_vote_columns
from dimloom.session import stored
from dimloom.sources.feeds import feed_path

TRAIN_DOCS = 12_000
MIN_DOCS = 2
MIN_LOG_RATIO = 1.5
STEPS = 60
KEEP_PROBABILITY = 0.5
KNOWN_WORDS = 500_000

# Labellers that look for similar defects, so that their agreement tells how good each is.
LABELLERS = ("symbols", "marks", "capitals", "shouting", "variety", "echoes", "word_length")
# Kinds of low quality and the labellers that look for each.
LOW_QUALITY = {"signs": ("symbols", "marks"), "loudness": ("capitals", "shouting"),
               "repetition": ("variety", "echoes")}
_MARKS = bytes(range(0x21, 0x30)) + bytes(range(0x3A, 0x41)) + bytes(range(0x5B, 0x61)) + bytes(range(0x7B, 0x7F))


def text_votes(text: bytes, words: list[bytes]) -> list[bool | None]:
    """What every labeller says of a text: good, bad, or nothing."""
    count = len(words)
    if count < 5:
        return [None] * len(LABELLERS)
    letters = max(1, len(text) - text.count(b" "))

    def vote(value: float, good: float, bad: float) -> bool | None:
        return False if value > bad else True if value < good else None

    echoes = sum(map(bytes.__eq__, words, words[1:]))
    variety = len(set(words)) / count ** 0.9
    return [
        vote((len(text) - len(text.translate(None, b"#*$%&|<>"))) / count, 0.03, 0.15),
        vote((len(text) - len(text.translate(None, _MARKS))) / letters, 0.1, 0.15),
        vote((len(text) - len(text.translate(None, b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"))) / letters,
             0.12, 0.3),
        vote(text.count(b"!") / count, 0.03, 0.15),
        vote(1 - variety, 0.75, 0.9),
        vote(echoes / count, 0.05, 0.2),
        vote(letters / count, 8.0, 12.0),
    ]


def word_features(word: bytes) -> tuple[int, int, int]:
    """Hashed features of a word: itself, its first four and its first six bytes."""
    return crc32(word), crc32(word[:4], 4), crc32(word[:6], 6)


def vote_features(votes: list[bool | None]) -> list[int]:
    return [crc32(f"{name} {vote}".encode(), 1)
            for name, vote in zip(LABELLERS, votes) if vote is not None]


def _votes(texts: pa.Array) -> pa.Array:
    raw = (t.as_py() or b"" for t in texts)
    return pa.array([text_votes(t, t.split()) for t in raw], pa.list_(pa.bool_()))


def _features(texts: pa.Array) -> pa.Array:
    """32-bit feature numbers of every text, a word counting once."""
    found = []
    for text in texts:
        raw = text.as_py() or b""
        words = raw.split()
        numbers = [f for w in set(raw.lower().split()) for f in word_features(w)]
        found.append(np.array(numbers + vote_features(text_votes(raw, words)), "<u4").tobytes())
    return pa.array(found, pa.binary())


def _log_odds(share: float) -> float:
    share = min(0.99, max(0.01, share))
    return log(share / (1 - share))


@dataclass
class DefectScorer:
    """Logistic regression over hashed features: log odds that a text has one kind of defect."""

    weights: dict[int, float]
    bias: float

    @staticmethod
    def fit(rows: list[np.ndarray], telling: np.ndarray, defect: np.ndarray, prior: float) -> DefectScorer:
        """Fit to feature numbers and probabilities of having the defect.

        Only the sorted numbers in ``telling`` get a weight.  The sample may
        hold more defective texts than the corpus; ``prior``, their share in
        the corpus, corrects the bias.
        """
        of = np.repeat(np.arange(len(rows)), [len(r) for r in rows])
        features = np.concatenate(rows)
        known = np.isin(features, telling)
        of, features = of[known], np.searchsorted(telling, features[known])
        weights, squares = np.zeros(len(telling)), np.full(len(telling), 1e-8)
        start = _log_odds(float(defect.mean()))
        for _ in range(STEPS):
            odds = np.bincount(of, weights[features], len(rows)) + start
            error = 1 / (1 + np.exp(-np.clip(odds, -50, 50))) - defect
            slope = np.bincount(features, error[of], len(telling)) + 0.5 * weights
            squares += slope * slope
            weights -= 0.3 * slope / np.sqrt(squares)
        return DefectScorer(dict(zip(telling.tolist(), weights.tolist())), _log_odds(prior))


DEFECTS = ("low", "toxic")


def _count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How often defective and other texts have each feature, and how many defective ones do."""
    for whole in batches:
        for at in range(0, whole.num_rows, 500):
            batch = whole.slice(at, 500)
            rows = [np.frombuffer(r.as_py(), "<u4") for r in batch.column(0)]
            of = np.repeat(np.arange(len(rows)), [len(r) for r in rows])
            numbers, features = np.unique(np.concatenate(rows), return_inverse=True)
            for defect, name in enumerate(DEFECTS, 1):
                odds = np.array([np.nan if v is None else v for v in batch.column(defect).to_pylist()], float)[of]
                bad, rest = odds > 0.5, odds <= 0.5
                holders = np.unique(features[bad] * len(rows) + of[bad]) // len(rows)
                counts = [np.bincount(f, minlength=len(numbers)) for f in (features[bad], features[rest], holders)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([name] * len(numbers)), pa.array(numbers.astype("i8")), *map(pa.array, counts)],
                    ["defect", "feature", "in_bad", "in_rest", "holders"])


def telling_features(examples: DataFrame) -> dict[str, np.ndarray]:
    """The features that set each kind of defective text apart from the other examples.

    Counted only if at least ``MIN_DOCS`` defective texts have them and their
    smoothed log ratio per defective and per other text is over
    ``MIN_LOG_RATIO``, so the many words of a long text do not drown a few
    telling ones, and a rare language's signs count like those of a common one.
    """
    texts = examples.select([F.struct(*[F.coalesce(F.count_if(rule), F.lit(0)).alias(side) for side, rule in (
        ("bad", F.col(d) > F.lit(0.5)), ("rest", F.col(d) <= F.lit(0.5)))]).alias(d) for d in DEFECTS]).first()
    counts = examples.mapInArrow(
        _count_features, "defect string, feature long, in_bad long, in_rest long, holders long").groupBy(
        "defect", "feature").agg(*[F.sum(c).alias(c) for c in ("in_bad", "in_rest", "holders")])
    of = {side: F.when(F.col("defect") == F.lit("low"), F.lit(texts["low"][side])).otherwise(
        F.lit(texts["toxic"][side])) for side in ("bad", "rest")}
    ratio = F.log((F.col("in_bad") + F.lit(0.5)) / (of["bad"] + F.lit(1))) - F.log(
        (F.col("in_rest") + F.lit(0.5)) / (of["rest"] + F.lit(1)))
    rows = counts.filter((F.col("holders") >= F.lit(MIN_DOCS)) & (ratio > F.lit(MIN_LOG_RATIO))).select(
        "defect", "feature").toArrow()
    defects, numbers = np.array(rows["defect"].to_pylist(), object), rows["feature"].to_numpy()
    return {d: np.sort(numbers[defects == d]).astype("<u4") for d in DEFECTS}


class _WordWeights(dict):
    """Summed weights of every word seen so far, one per scorer; None for words without any."""

    def __init__(self, scorers: list[DefectScorer]):
        self.weights = {f: [s.weights.get(f, 0.0) for s in scorers]
                        for f in set().union(*(s.weights for s in scorers))}

    def total(self, features: Iterable[int]) -> list[float] | None:
        found = [self.weights[f] for f in features if f in self.weights]
        return [sum(w) for w in zip(*found)] or None

    def __missing__(self, word: bytes) -> list[float] | None:
        value = self.total(word_features(word))
        if len(self) < KNOWN_WORDS:
            self[word] = value
        return value


def scorer_column(scorers: list[DefectScorer]):
    """A column function from text in bytes to its probability of having no defect."""
    tables: list[_WordWeights] = []

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        if not tables:
            tables.append(_WordWeights(scorers))
        weight, found = tables[0], []
        for text in texts:
            raw = text.as_py() or b""
            words = raw.split()
            told = [w for w in map(weight.__getitem__, set(raw.lower().split())) if w]
            told.append(weight.total(vote_features(text_votes(raw, words))) or [0.0] * len(scorers))
            clean = 1.0 if words else 0.0
            for scorer, weights in zip(scorers, zip(*told)):
                clean /= 1 + exp(max(-50.0, min(50.0, scorer.bias + sum(weights))))
            found.append(clean)
        return pa.array(found, pa.float64())
    return score


def fit_scorers(docs: DataFrame, labels: DataFrame | None = None, id_col: str = "doc_id",
                text_col: str = "text", train_docs: int = TRAIN_DOCS) -> list[DefectScorer]:
    """Train one scorer for low quality and, where labels are given, one for toxic texts.

    The labellers' accuracies come from the votes on all documents.  Where
    ``labels`` (``id_col``, ``quality``, ``toxic``) holds a document, its
    quality is one more vote.  The first scorer learns the posterior
    probabilities; no labeller sees toxicity, so the second learns from the labels alone.  Both see at most
    ``train_docs`` documents, labelled ones if there are any: a third each
    of low quality, toxic and neither, where there are as many.  There are no
    scorers without documents.
    """
    raw = F.coalesce(F.col(text_col), F.lit("")).cast("binary")
    rows = docs.select(F.col(id_col).alias("id"), F.xxhash64(text_col).alias("hash"),
                       F.arrow_udf(_votes, "array<boolean>")(raw).alias("votes"))
    names = [f"says_{n}" for n in LABELLERS]
    kinds = {kind: [f"says_{n}" for n in own] for kind, own in LOW_QUALITY.items()}
    rows = rows.select("id", "hash", *[F.get("votes", F.lit(i)).alias(n) for i, n in enumerate(names)])
    if labels is not None:
        rows = rows.join(labels.groupBy(F.col(id_col).alias("id")).agg(
            F.min(F.col("quality") > F.lit(0)).alias("label"),
            F.max(F.col("toxic") > F.lit(0)).cast("int").cast("double").alias("toxic")), "id", "left")
        names.append("label")
        kinds["other"] = ["label"]
    else:
        rows = rows.withColumn("toxic", F.lit(None).cast("double"))
    rows = stored(rows, "label-votes")
    model = fit_vote_columns(rows, names, kinds)
    judged = rows.withColumn("low", F.lit(1.0) - model.probability([F.col(n) for n in names]))
    toxic_share = rows.agg(F.avg("toxic")).first()[0]
    if labels is not None:
        labelled = judged.filter(F.col("label").isNotNull() | F.col("toxic").isNotNull())
        judged = judged if labelled.isEmpty() else labelled
    harmful, low = F.coalesce(F.col("toxic") > F.lit(0.5), F.lit(False)), F.col("low") > F.lit(0.5)
    sample = reduce(DataFrame.union, [
        judged.filter(part).orderBy(F.xxhash64("hash", "id")).limit(train_docs // 3)
        for part in (harmful, low & ~harmful, ~low & ~harmful)])
    chosen = docs.select(raw.alias("_raw"), F.col(id_col).alias("_id"),
                         F.xxhash64(text_col).alias("_hash")).join(
        F.broadcast(sample.select("id", "hash", "low", "toxic").dropDuplicates(["id", "hash"])),
        F.col("_id").eqNullSafe(F.col("id")) & (F.col("_hash") == F.col("hash")))
    examples = stored(chosen.select(F.arrow_udf(_features, "binary")("_raw").alias("features"), "low", "toxic"),
                      "examples")
    if examples.isEmpty():
        return []
    # Features are counted and chosen by Spark; only the telling ones of each example are read here.
    telling = telling_features(examples)
    wanted = np.union1d(*telling.values())

    @F.arrow_udf("binary")
    def chosen_only(features: pa.Array) -> pa.Array:
        rows = (np.frombuffer(f.as_py(), "<u4") for f in features)
        return pa.array([r[np.isin(r, wanted)].tobytes() for r in rows], pa.binary())

    read = examples.select(chosen_only("features"), "low", "toxic").collect()
    features = [np.frombuffer(r[0], "<u4") for r in read]
    scorers = [DefectScorer.fit(features, telling["low"], np.array([r[1] for r in read]),
                                1 - model.share(GOOD))]
    known = [(f, r[2]) for f, r in zip(features, read) if r[2] is not None]
    if known:
        scorers.append(DefectScorer.fit([f for f, _ in known], telling["toxic"],
                                        np.array([t for _, t in known]), toxic_share))
    return scorers


def score_quality(docs: DataFrame, labels: DataFrame | None = None, id_col: str = "doc_id",
                  text_col: str = "text", probability: str = "quality") -> DataFrame:
    """Add every document's probability of being neither low in quality nor toxic.

    Null texts and texts without words score 0; null ids and repeated rows
    are scored like any other; all rows and columns are kept.
    """
    scorers = fit_scorers(docs, labels, id_col, text_col)
    if not scorers:
        return docs.withColumn(probability, F.lit(0.0))
    return docs.withColumn(probability, scorer_column(scorers)(
        F.coalesce(F.col(text_col), F.lit("")).cast("binary")))


def run_quality_classifier(spark: SparkSession, source_dir: str) -> DataFrame:
    """Quality probability of every document and whether it is kept."""
    docs = spark.read.parquet(feed_path(source_dir, "documents"))
    labels = spark.read.parquet(feed_path(source_dir, "labels"))
    return score_quality(docs, labels).select(
        "doc_id", "quality", (F.col("quality") >= F.lit(KEEP_PROBABILITY)).alias("kept"))
