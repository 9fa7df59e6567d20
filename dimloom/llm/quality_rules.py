"""Quality rules that vote, weighed by their estimated accuracies."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from dimloom.llm.weak_labels import fit_vote_columns
from dimloom.session import stored
from dimloom.sources.feeds import feed_path

SPACES = r"[ \t-\r]+"
MIN_WORDS = 50
KEEP_PROBABILITY = 0.5
# Kinds of defects and the rules that look for each.
DEFECTS = {"symbols": ("symbols", "marks"), "repetition": ("repeats", "variety", "lines"),
           "shouting": ("capitals", "exclamations")}


def _sorted_windows(windows: Column) -> Column:
    """Hashes of windows with their positions in order, so equal ones are neighbours.

    Empty where no hash occurs twice, as in most texts.
    """
    return F.when(F.size(F.array_distinct(windows)) < F.size(windows), F.array_sort(
        F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i")))))


def _covered_words(name: str) -> Column:
    """Words within repeated three-word windows, from the column of sorted windows.

    Each repeated window adds the words from the last one's end, at most three.
    The column is referred to by name: inside a lambda an expression would be
    evaluated anew for every element.
    """
    again = F.filter(F.transform(name, lambda x, k: F.when(
        (x["h"] == F.get(name, k - F.lit(1))["h"]) | (x["h"] == F.get(name, k + F.lit(1))["h"]),
        x["i"])), lambda i: i.isNotNull())
    return F.coalesce(F.aggregate(
        F.array_sort(again), F.struct(F.lit(0).alias("words"), F.lit(-3).alias("last")),
        lambda a, i: F.struct((a["words"] + F.least(F.lit(3), i - a["last"])).alias("words"),
                              i.alias("last")))["words"], F.lit(0))


def text_measures(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Add the counts that the rules look at; null texts have no words.

    Intermediate columns are named with a leading underscore and dropped.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^ \t-\r]"))
    split = docs.withColumn("_words", F.array_remove(F.split(text, SPACES), ""))
    windows = F.size("_words") - F.lit(2)
    hashed = split.withColumn("_lines", lines).withColumn("_windows", F.when(
        windows > F.lit(0), F.transform(F.sequence(F.lit(0), windows - F.lit(1)), lambda i: F.xxhash64(
            F.get("_words", i), F.get("_words", i + F.lit(1)), F.get("_words", i + F.lit(2))))
        ).otherwise(F.array().cast("array<bigint>")))
    return hashed.withColumn("_sorted", _sorted_windows(F.col("_windows"))).select(
        *docs.columns,
        F.size("_words").cast("long").alias("n_words"),
        F.length(F.array_join("_words", "")).cast("long").alias("word_chars"),
        F.regexp_count(text, F.lit(r"[#*$%&|<>]")).cast("long").alias("n_symbols"),
        (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long").alias("n_dup_lines"),
        _covered_words("_sorted").cast("long").alias("n_repeat_words"),
        F.size("_lines").cast("long").alias("n_lines"),
        F.regexp_count(text, F.lit("[A-Z]")).cast("long").alias("n_capitals"),
        F.regexp_count(text, F.lit("!")).cast("long").alias("n_exclamations"),
        F.regexp_count(text, F.lit(r"[^\p{L}\p{M}\s]")).cast("long").alias("n_marks"),
        F.size(F.array_distinct("_words")).cast("long").alias("n_distinct_words"),
        F.size(F.filter("_lines", lambda line: line.rlike(r"[.!?…:;][\"'»”)]?\s*$"))).cast("long").alias(
            "n_ended_lines"))


def _vote(bad: Column, good: Column) -> Column:
    """False where ``bad`` holds, true where ``good`` does, else null: an abstention."""
    return F.when(bad, F.lit(False)).when(good, F.lit(True))


def rule_votes() -> dict[str, Column]:
    """What every rule says of a document, from its measures.

    Each kind of defect is looked for by several rules, so their agreement
    tells how far each can be trusted.
    """
    words = F.col("n_words")

    def share(name: str, of: Column) -> Column:
        return F.try_divide(F.col(name).cast("double"), of)

    symbols, repeats = share("n_symbols", words), share("n_repeat_words", words)
    capitals, shouts = share("n_capitals", F.col("word_chars")), share("n_exclamations", words)
    lines, length = share("n_dup_lines", F.col("n_lines")), share("word_chars", words)
    marks, ended = share("n_marks", F.col("word_chars")), share("n_ended_lines", F.col("n_lines"))
    # Longer texts repeat more words.
    variety = share("n_distinct_words", F.pow(words, F.lit(0.9)))
    return {
        "symbols": _vote(symbols > 0.1, symbols < 0.03),
        "repeats": _vote(repeats > 0.3, repeats < 0.1),
        "capitals": _vote(capitals > 0.3, capitals < 0.15),
        "exclamations": _vote(shouts > 0.1, shouts < 0.03),
        "lines": _vote((lines > 0.3) & (F.col("n_lines") > 3), lines < 0.1),
        "word_length": _vote((length < 3) | (length > 10), length.between(3.5, 8)),
        "marks": _vote(marks > 0.15, marks < 0.1),
        "variety": _vote(variety < 0.25, variety > 0.5),
        "line_ends": _vote(ended < 0.5, ended > 0.8),
    }


def judge_quality(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Measures of every document, its probability of being good, and the verdict.

    Every rule votes or abstains; expectation-maximisation over the votes of
    all documents estimates how reliable each rule is, and the posterior
    replaces the demand that all rules pass.  Documents under ``MIN_WORDS``
    words or with over half of their words in repeated windows fail outright.
    Null and empty texts fail; repeated rows and null ids are kept as rows of
    their own; an empty table gives no rows.
    """
    measured = text_measures(docs.select(F.col(id_col).alias("_id"), F.col(text_col).alias("_text")),
                             "_text").drop("_text")
    votes = rule_votes()
    rows = stored(measured.withColumns({f"says_{k}": v for k, v in votes.items()}), "rule-votes")
    says = [f"says_{k}" for k in votes]
    model = fit_vote_columns(rows, says, {
        kind: [f"says_{rule}" for rule in rules] for kind, rules in DEFECTS.items()})
    failed = (F.col("n_words") < F.lit(MIN_WORDS)) | (
        F.lit(100) * F.col("n_repeat_words") > F.lit(50) * F.col("n_words"))
    return rows.withColumn("base_failed", failed).withColumn(
        "probability", model.probability([F.col(s) for s in says])).withColumn(
        "kept", ~F.col("base_failed") & (F.col("probability") >= F.lit(KEEP_PROBABILITY))
    ).withColumnRenamed("_id", id_col)


def run_quality_rules(spark: SparkSession, source_dir: str) -> DataFrame:
    """Quality measures and verdict of every document."""
    docs = spark.read.parquet(feed_path(source_dir, "documents"))
    return judge_quality(docs).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        "base_failed", "kept", "probability")
