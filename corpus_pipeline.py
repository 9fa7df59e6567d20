"""Stages that turn raw documents into packed training sequences.

Every stage takes the session, the documents its predecessor kept and the folder
with the tables ``labels`` and ``benchmark``.  All but the last return documents
with the same columns.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, functions as F

from dimloom.llm import decontaminate, packing, quality_model, simhash, substrings
from dimloom.operators.sizing import has_at_most
from dimloom.session import stored
from dimloom.sources.feeds import feed_path


# Repeated passages of over 50 words go; a window is shorter than nearly all of them.
REPEAT_WORDS = 51
REPEAT_WINDOW = 200
REPEAT_LEAD = 100


def keep_good(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts; those without words go."""
    labels = spark.read.parquet(feed_path(source_dir, "labels"))
    return quality_model.score_quality(docs, labels, probability="_quality").filter(
        F.col("_quality") >= F.lit(quality_model.KEEP_PROBABILITY)).drop("_quality")


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """One document of every near-duplicate group.

    Rows are told apart by id and text, so documents that share an id, or have
    none, are judged each for itself; of fully repeated rows one stays.
    """
    key = F.xxhash64("doc_id", "text")
    keyed = docs.select(key.alias("_key"), "text")
    rows = stored(simhash.near_duplicates(keyed, id_col="_key").groupBy("_key", "component_id").count(), "near-copies")
    dropped = rows.filter((F.col("_key") != F.col("component_id")) | (F.col("count") > F.lit(1)))
    kept = docs.withColumn("_key", key).join(dropped.select("_key").hint("shuffle_hash"), "_key",
                                             "left_anti").select(docs.columns)
    doubled = rows.filter((F.col("_key") == F.col("component_id")) & (F.col("count") > F.lit(1))).select("_key")
    if has_at_most(doubled, 0):
        return kept
    return kept.union(docs.withColumn("_key", key).join(doubled, "_key", "left_semi").dropDuplicates(
        ["_key"]).select(docs.columns))


def cut_repeats(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """All documents without repeated passages of over 50 words; a character cut in two goes whole."""
    found = substrings.remove_repeats(docs, kept="_kept", spans="_spans", window=REPEAT_WINDOW,
                                      lead=REPEAT_LEAD, min_words=REPEAT_WORDS, whole_characters=True)
    text = F.when(F.size("_spans") > F.lit(0), F.col("_kept").cast("string")).otherwise(F.col("text"))
    return found.withColumn("text", text).withColumn(
        "n_chars", F.length("text").cast("long")).select(docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Documents without any passage of the benchmark."""
    benchmark = spark.read.parquet(feed_path(source_dir, "benchmark"))
    return decontaminate.find_benchmark_passages(
        docs, benchmark, n_words="_words", hits="_hits", items="_items").filter(
        F.size("_hits") == F.lit(0)).select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Every document's place in sequences of at most 2,048 tokens."""
    return packing.pack_documents(
        docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("quality_classifier", keep_good),
    ("simhash_near_dedup", keep_one_of_near_copies),
    ("suffix_array_dedup", cut_repeats),
    ("benchmark_decontamination", drop_contaminated),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """Apply all stages to the documents; each one's result is stored for the next."""
    docs = spark.read.parquet(feed_path(source_dir, "documents"))
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, source_dir), name)
    return docs
