"""Licence statements in documents, found by ordered signature rules."""

from __future__ import annotations

import re
from functools import cache

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from dimloom.llm.common import alnum_words
from dimloom.llm.license_rules import GRANTS, HINTS, NAMES
from dimloom.sources.feeds import feed_path

# Phrases whose every occurrence is reported, whatever the signatures say.
PHRASES = {
    b"gnu general public license": "gpl",
    b"apache license": "apache",
    b"cc by": "cc-by",
    b"mit license": "mit",
}
# Confidence of a detection by the group of its rule.
STRENGTH = ((GRANTS, 0.95), (NAMES, 0.7), (HINTS, 0.3))

FOUND = ("n_words long, detections array<struct<label: string, first_word: bigint, "
         "last_word: bigint, strength: double, phrase: boolean>>")


@cache
def signature_rules() -> dict[bytes, list[tuple[int, str, float, re.Pattern]]]:
    """Rules by keyword: priority, label, strength and compiled pattern."""
    rules: dict[bytes, list] = {}
    priority = 0
    for text, strength in STRENGTH:
        for line in text.strip().splitlines():
            label, keyword, pattern = line.split(" | ")
            rules.setdefault(keyword.encode(), []).append(
                (priority, label, strength, re.compile(rb"(?<= )(?:%b)(?= )" % pattern.encode())))
            priority += 1
    return rules


def without_contained(found: list[tuple[int, int, int, str, float]]) -> list[tuple]:
    """Detections in order of priority, minus those inside one already kept."""
    kept: list[tuple] = []
    for priority, start, end, label, strength in sorted(found):
        if not any(a <= start and end <= b for _, a, b, _, _ in kept):
            kept.append((priority, start, end, label, strength))
    return kept


def detect(words: list[bytes]) -> list[tuple[str, int, int, float, bool]]:
    """Label, first and last word, strength and whether a fixed phrase, by position."""
    rules = signature_rules()
    line = b" %b " % b" ".join(words)
    # Also within a word: "agplv3" and "freebsd" name licences without a blank.
    keywords = [k for k in rules if k in line]
    if not keywords:
        return []
    found = [(priority, m.start(), m.end(), label, strength)
             for word in keywords for priority, label, strength, pattern in rules[word]
             for m in pattern.finditer(line)]
    places = [(label, start, end, strength, False)
              for _, start, end, label, strength in without_contained(found)]
    for phrase, label in PHRASES.items():
        at = line.find(b" %b " % phrase)
        while at >= 0:
            places.append((label, at + 1, at + 1 + len(phrase), 0.5, True))
            at = line.find(b" %b " % phrase, at + 1)
    return sorted((label, line.count(b" ", 0, start) - 1, line.count(b" ", 0, end) - 1,
                   strength, phrase) for label, start, end, strength, phrase in places)


def _scan(texts: pa.Array) -> pa.Array:
    counts, found = [], []
    for text in texts:
        words = alnum_words(text.as_py() or b"")
        counts.append(len(words))
        found.append([dict(zip(("label", "first_word", "last_word", "strength", "phrase"), d))
                      for d in detect(words)])
    kind = pa.list_(pa.struct([("label", pa.string()), ("first_word", pa.int64()),
                               ("last_word", pa.int64()), ("strength", pa.float64()),
                               ("phrase", pa.bool_())]))
    return pa.StructArray.from_arrays(
        [pa.array(counts, pa.int64()), pa.array(found, kind)], ["n_words", "detections"])


def scan_licenses(docs: DataFrame, text_col: str = "text", n_words: str = "n_words",
                  detections: str = "detections") -> DataFrame:
    """Add the word count and all licence detections of every text.

    A rule runs only on texts that hold its keyword, alone or within a word.  Of overlapping
    detections the rule listed first wins, and what lies inside a kept
    detection is dropped; the fixed phrases in ``PHRASES`` are always
    reported.  Null and empty texts have no words and no detections; all
    rows and columns are kept.
    """
    found = F.col("_scan")
    return docs.withColumn("_scan", F.arrow_udf(_scan, FOUND)(
        F.coalesce(F.col(text_col), F.lit("")).cast("binary"))).select(
        *docs.columns, found["n_words"].alias(n_words), found["detections"].alias(detections))


def run_license_scan(spark: SparkSession, source_dir: str) -> DataFrame:
    """Licence labels of every document, with the places of the fixed phrases."""
    found = scan_licenses(spark.read.parquet(feed_path(source_dir, "documents")))
    phrases = F.filter("detections", lambda d: d["phrase"])
    starts = F.transform(phrases, lambda d: d["first_word"])

    def labels(detections):
        return F.array_join(F.array_sort(F.array_distinct(
            F.transform(detections, lambda d: d["label"]))), ",")

    return found.select(
        "doc_id", "n_words", F.size(phrases).cast("long").alias("n_base"),
        F.array_min(starts).alias("first_word"), F.array_max(starts).alias("last_word"),
        labels(phrases).alias("base_labels"), labels(F.col("detections")).alias("labels"),
        F.coalesce(F.array_max(F.transform("detections", lambda d: d["strength"])),
                   F.lit(0.0)).alias("score"))
