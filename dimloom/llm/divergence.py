"""How the vocabulary of each source of documents differs from the other sources and its language."""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from dimloom.session import stored
from dimloom.sources.feeds import feed_path

MIN_DOCS = 3
TOP_TERMS = 200
SCALE = 1_000_000_000
# Distinct terms a task counts before it passes them on, and bytes of text it splits at a time.
HELD_TERMS = 400_000
SPLIT_BYTES = 1 << 20

# Lower-cases A-Z and turns every other ASCII byte but a-z into a space: a term is a run of the rest.
_TERM_BYTES = bytes(c if c >= 0x80 or chr(c).islower() else c + 32 if chr(c).isupper() else 0x20
                    for c in range(256))


def term_lists(text: bytes) -> Iterator[list[bytes]]:
    """The terms of a text, split piece by piece so that a long text needs little memory."""
    start = 0
    while start < len(text):
        end = text.find(b" ", start + SPLIT_BYTES)
        end = len(text) if end < 0 else end
        yield text[start:end].translate(_TERM_BYTES).split()
        start = end


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Occurrences of every term and documents holding it, per language and source."""
    counts, holders = defaultdict(Counter), defaultdict(Counter)

    def passed_on() -> Iterator[pa.RecordBatch]:
        for (lang, source), found in counts.items():
            terms = list(found)
            held = holders[lang, source]
            yield pa.RecordBatch.from_arrays([
                pa.array([lang] * len(terms), pa.string()), pa.array([source] * len(terms), pa.string()),
                pa.array(terms, pa.binary()).cast(pa.string()), pa.array(found.values(), pa.int64()),
                pa.array([held[t] for t in terms], pa.int64())], ["lang", "source", "term", "n", "docs"])
        counts.clear()
        holders.clear()

    for batch in batches:
        langs, sources = batch.column(0).to_pylist(), batch.column(1).to_pylist()
        for row, (lang, source) in enumerate(zip(langs, sources)):
            own: set[bytes] = set()
            for terms in term_lists(batch.column(2)[row].as_py()):
                counts[lang, source].update(terms)
                own.update(terms)
            holders[lang, source].update(own)
            if row % 200 == 0 and sum(map(len, counts.values())) > HELD_TERMS:
                yield from passed_on()
    yield from passed_on()


def _quotient(a: Column, b: Column) -> Column:
    return F.call_function("div", a, b)


def smoothed_share(count: Column, total: Column, terms: Column) -> Column:
    """Share of a term in billionths, one added to every count; exact for counts of any size."""
    wide = "decimal(38,0)"
    return F.lit(1).cast("long") + _quotient(
        F.lit(SCALE).cast("decimal(10,0)") * (count + F.lit(1)).cast("decimal(19,0)"),
        F.greatest(total + terms, F.lit(1).cast("long")).cast(wide))


def divergence(p: Column, q: Column) -> Column:
    return _quotient((p - q) * (p - q), q)


def kept_terms(rows: DataFrame, min_docs: int) -> DataFrame:
    """Terms in at least ``min_docs`` documents of their language: ``lang``, ``term``, ``lang_n``
    and ``holders``, the count in every source that has it.

    One shuffle on language and term serves both steps; a list is as long as
    the language has sources, of which every pair is a row of the result.
    """
    partial = rows.mapInArrow(_count_terms, "lang string, source string, term string, n long, docs long")
    per_source = partial.repartition("lang", "term").groupBy("lang", "term", "source").agg(
        F.sum("n").alias("n"), F.sum("docs").alias("docs"))
    return per_source.groupBy("lang", "term").agg(
        F.sum("n").alias("lang_n"), F.sum("docs").alias("docs"),
        F.array_sort(F.collect_list(F.struct("source", "n"))).alias("holders")).filter(
        F.col("docs") >= F.lit(min_docs)).drop("docs")


def source_pairs(kept: DataFrame, groups: DataFrame) -> DataFrame:
    """Summed divergence of every source from every other one of its language.

    ``groups`` holds ``lang``, ``source``, ``total`` and ``terms``.  The summand depends on a
    term only through its two counts, so terms are first counted per cell of equal counts and the
    summand is evaluated once per cell.  Only terms that both sources have are paired; cells in
    which a count is 0 follow from each source's own counts by inclusion and exclusion.
    """
    none = F.lit(0).cast("long")
    alike = kept.groupBy("lang", "holders").agg(F.count(F.lit(1)).alias("m"))
    both = alike.select("lang", "holders", "m", F.explode("holders").alias("a")).select(
        "lang", "m", "a", F.explode("holders").alias("b")).filter(
        F.col("a.source") != F.col("b.source")).groupBy(
        "lang", F.col("a.source").alias("source"), F.col("b.source").alias("item"),
        F.col("a.n").alias("x"), F.col("b.n").alias("y")).agg(F.sum("m").alias("m"))
    own = alike.select("lang", "m", F.explode("holders").alias("h")).groupBy(
        "lang", F.col("h.source").alias("holder"), F.col("h.n").alias("n")).agg(F.sum("m").alias("m"))
    one = groups.select("lang", "source", F.col("total").alias("p_total"), "terms")
    other = groups.select("lang", F.col("source").alias("item"), F.col("total").alias("q_total"))
    pairs = one.join(other, "lang").filter(F.col("source") != F.col("item"))

    def cells(df: DataFrame, *signed: tuple[Column, Column, Column]) -> DataFrame:
        """Rows of both sources' counts and the number of terms with them, some negative."""
        return df.select("lang", "source", "item", F.explode(F.array(*[
            F.struct(x.alias("x"), y.alias("y"), m.alias("m")) for x, y, m in signed])).alias("c")).select(
            "lang", "source", "item", "c.*")

    x, y, n, m = (F.col(c) for c in "xynm")
    names = pairs.select("lang", "source", "item")
    counted = cells(both, (x, y, m), (x, none, -m), (none, y, -m), (none, none, m)).union(
        cells(names.join(own.withColumnRenamed("holder", "source"), ["lang", "source"]),
              (n, none, m), (none, none, -m))).union(
        cells(names.join(own.withColumnRenamed("holder", "item"), ["lang", "item"]),
              (none, n, m), (none, none, -m))).union(
        cells(pairs, (none, none, F.col("terms")))).groupBy(
        "lang", "source", "item", "x", "y").agg(F.sum("m").alias("m"))
    p = smoothed_share(x, F.col("p_total"), F.col("terms"))
    q = smoothed_share(y, F.col("q_total"), F.col("terms"))
    return counted.join(pairs, ["lang", "source", "item"]).withColumns({"p": p, "q": q}).groupBy(
        "lang", "source", "item").agg(F.sum(
            divergence(F.col("p"), F.col("q")).cast("decimal(19,0)") * m.cast("decimal(19,0)")
        ).cast("long").alias("value"))


def telling_terms(kept: DataFrame, groups: DataFrame, top: int) -> DataFrame:
    """The ``top`` terms by which each source stands out most from its language.

    Terms are grouped into cells of equal counts in source and language.  Cells
    of equal value merge, and their cumulated sizes give the rank at which each
    value begins, so only terms of values that begin within ``top`` are ranked.
    """
    terms = kept.select("lang", "term", "lang_n", F.explode("holders").alias("h")).select(
        "lang", "h.source", "term", "h.n", "lang_n")
    cell = ["lang", "source", "n", "lang_n"]
    p = smoothed_share(F.col("n"), F.col("total"), F.col("terms"))
    q = smoothed_share(F.col("lang_n"), F.col("lang_total"), F.col("terms"))
    cells = terms.groupBy(*cell).agg(F.count(F.lit(1)).alias("m")).join(
        groups, ["lang", "source"]).withColumns({"p": p, "q": q}).filter(F.col("p") > F.col("q")).select(
        *cell, "m", divergence(F.col("p"), F.col("q")).alias("value"))
    ahead = Window.partitionBy("lang", "source").orderBy(F.desc("value")).rowsBetween(
        Window.unboundedPreceding, -1)
    values = cells.groupBy("lang", "source", "value").agg(F.sum("m").alias("m")).select(
        "lang", "source", "value", F.coalesce(F.sum("m").over(ahead), F.lit(0)).alias("before")).filter(
        F.col("before") < F.lit(top))
    place = F.row_number().over(Window.partitionBy("lang", "source", "value").orderBy("term"))
    return terms.join(cells.join(values, ["lang", "source", "value"]), cell).select(
        "lang", "source", F.col("term").alias("item"), "value", "before", place.alias("place")).filter(
        F.col("place") <= F.lit(top)).withColumn("rank", F.col("before") + F.col("place")).filter(
        F.col("rank") <= F.lit(top)).drop("before", "place")


def audit_sources(docs: DataFrame, lang_col: str = "lang", source_col: str = "source",
                  text_col: str = "text", min_docs: int = MIN_DOCS, top: int = TOP_TERMS) -> DataFrame:
    """Rank, for every source of a language, the other sources and its own telling terms.

    A term is a run of letters and non-ASCII characters, A-Z lower-cased; those
    in fewer than ``min_docs`` documents of the language do not count.  Returns
    ``lang``, ``source``, ``part``, ``item``, ``value`` and ``rank``: in part
    ``pair`` all other sources by how far this source's shares of the terms lie
    from theirs, in part ``term`` the ``top`` terms used more here than in the
    language.  Ranks start at 1; ties follow the item's UTF-8 order.

    Null texts, languages and sources count as empty strings.  A source
    without terms takes part in the pairs, one that is alone in its language has none; repeated
    rows count as often as they occur; an empty table gives no rows.
    """
    lang, source, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in (
        lang_col, source_col, text_col))
    kept = stored(kept_terms(docs.select(lang.alias("lang"), source.alias("source"),
                                         text.cast("binary").alias("text")), min_docs), "source-terms")
    langs = kept.groupBy("lang").agg(F.count(F.lit(1)).alias("terms"), F.sum("lang_n").alias("lang_total"))
    totals = kept.select("lang", F.explode("holders").alias("h")).groupBy("lang", "h.source").agg(
        F.sum("h.n").alias("total"))
    groups = stored(docs.select(lang.alias("lang"), source.alias("source")).distinct().join(
        langs, "lang", "left").join(totals, ["lang", "source"], "left").na.fill(0), "sources")
    by_value = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    pairs = source_pairs(kept, groups).withColumn("rank", F.row_number().over(by_value))
    columns = ["lang", "source", "part", "item", "value", F.col("rank").cast("int").alias("rank")]
    return pairs.withColumn("part", F.lit("pair")).select(*columns).union(
        telling_terms(kept, groups, top).withColumn("part", F.lit("term")).select(*columns))


def run_source_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Divergence of the sources of all documents, and the terms that set each apart."""
    return audit_sources(spark.read.parquet(feed_path(source_dir, "documents")))
