"""The corpus operators against brute-force versions, on small made-up rows with odd ones among them."""

from __future__ import annotations

import base64
import hashlib
import os
import random
import re
import time
import weakref
from collections import Counter, defaultdict

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

import corpus_pipeline
from dimloom.llm import (
    decontaminate, language, licenses, packing, quality_model, quality_rules, sharding, simhash,
    substrings, warc)
from dimloom.llm.components import components

DOCS = "doc_id long, text string, size int, shard string, id string"
ALNUM = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
PLAIN = re.compile(r"[^\x20\x09-\x0D]+")


def lower(text: str) -> str:
    return re.sub("[A-Z]", lambda m: m[0].lower(), text)


def made_up_texts() -> list[str | None]:
    rng = random.Random(5)
    words = ["river", "Stone", "übel", "cat", "lamp.", "été", "x", "42", "house,"]
    prose = [" ".join(rng.choice(words) for _ in range(n)) for n in (3, 12, 60, 90, 200, 300)]
    passage = " ".join(f"w{i}" for i in range(130))
    return [*prose, None, "", " \t\n", "one", "two words", "naïve – “quoted” ü", "a" * 900,
            "ab " * 500, "head " + passage + " tail", passage, passage + "!", prose[4], prose[4],
            "line\nline\n\nline\r\nother\n", "# * $ % & | < >", passage[:399], passage[:400]]


@pytest.fixture(scope="module")
def docs(spark):
    """Columns beside id and text bear names that the operators use themselves."""
    rows = [(i, t, 7, "s", "x") for i, t in enumerate(made_up_texts())]
    return spark.createDataFrame(rows + [(None, "no id", 1, None, None)], DOCS)


def texts_by_id(docs) -> dict:
    return {r.doc_id: r.text or "" for r in docs.collect()}


def test_shards_are_minimal_and_gapless(docs):
    rows = sharding.shard_by_size(docs, 4).collect()
    assert len(rows) == docs.count()
    shards = defaultdict(list)
    for r in rows:
        shards[r.shard].append(r.slot)
    assert all(sorted(slots) == list(range(len(slots))) for slots in shards.values())
    texts, shard_of = texts_by_id(docs), defaultdict(set)
    for r in rows:
        assert r["size"] == len(texts[r.doc_id].encode()) + 1
        shard_of[texts[r.doc_id]].add(r.shard)
    assert all(len(s) == 1 for s in shard_of.values())


def test_minimax_cuts_match_exhaustive_search():
    from itertools import combinations
    rng = random.Random(1)
    for _ in range(60):
        sizes = [rng.randrange(9) for _ in range(8)]

        def largest(cuts):
            edges = [0, *cuts, len(sizes)]
            return max(sum(sizes[a:b]) for a, b in zip(edges, edges[1:]))

        best = min(largest(c) for c in combinations(range(1, 8), 2))
        cuts = sharding.minimax_cuts(sizes, 3)
        assert cuts == sorted(cuts) and largest(cuts) == best


@pytest.fixture(scope="module")
def tokenizer_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def test_pieces_hold_the_tokens_of_the_whole_text(docs, tokenizer_file):
    from tokenizers import Tokenizer
    whole = Tokenizer.from_file(tokenizer_file)
    found = defaultdict(dict)
    for r in packing.tokenize(docs, tokenizer_file, max_tokens=64).collect():
        assert r.length == len(r.ids) // 4 <= 64 and r.start == r.piece * 64
        found[r.doc_id][r.piece] = r.ids
    for doc_id, text in texts_by_id(docs).items():
        ids = [*whole.encode(text, add_special_tokens=False).ids, 0]
        joined = b"".join(found[doc_id][k] for k in range(len(found[doc_id])))
        assert np.frombuffer(joined, "<u4").tolist() == ids


def test_an_idle_worker_gives_its_words_up(tokenizer_file, monkeypatch):
    monkeypatch.setattr(packing, "IDLE_SECONDS", 0.2)
    with packing.lent_encoder(tokenizer_file) as encoder:
        list(encoder.encode([b"some words"]))
    with packing.lent_encoder(tokenizer_file) as again:
        assert again is encoder and again.known
        time.sleep(0.5)
        assert packing.word_tokens(tokenizer_file) is encoder
    left = weakref.ref(encoder)
    del encoder, again
    time.sleep(0.5)
    assert left() is None


def test_long_texts_share_their_tables(monkeypatch):
    monkeypatch.setattr(substrings, "SEGMENT", 1)
    before = substrings._tables.cache_info().currsize
    for length in range(1100, 1200):
        hashes = substrings.Text(b"ab" * length).hashes(np.array([0, 2 * length - 2]), np.array([2, 2 * length]))
        assert hashes[0] == hashes[1]
    assert substrings._tables.cache_info().currsize <= before + 1


def test_sequences_are_gapless_and_few(spark):
    rng = random.Random(2)
    lengths = [(i, rng.choice([rng.randrange(1, 30), rng.randrange(1, 101)])) for i in range(3000)]
    rows = packing.pack(spark.createDataFrame(lengths, "id long, length long"), ["id"],
                        capacity=100, open_bins=64).collect()
    sequences = defaultdict(list)
    for r in rows:
        sequences[r.sequence_id].append((r.offset, r.length))
    for places in sequences.values():
        at = 0
        for offset, length in sorted(places):
            assert offset == at
            at += length
        assert at <= 100
    assert len(rows) == 3000 and len(sequences) <= 1.03 * sum(n for _, n in lengths) / 100 + 1


def test_full_bins_close_first():
    bins = packing.OpenBins(10, 2)
    assert [bins.place(n) for n in (6, 7, 8, 3, 4)] == [(0, 0), (1, 0), (2, 0), (1, 7), (0, 6)]


def test_archives_give_back_every_page(spark, tmp_path):
    pages = [(1, "http://a", "<p>same</p>"), (5, "http://b", "<p>same</p>"), (3, None, None),
             (4, "http://c", ""), (9, "http://d\r\nX: y", "ü" * 5000), (7, "http://e", "x\r\n\r\ny")]
    table = spark.createDataFrame(pages, "page_id long, url string, html string")
    folders = [str(tmp_path / name) for name in ("one", "two")]
    manifests = [warc.write_archives(table, f, file_bytes=200, range_bytes=4000) for f in folders]
    rows = {r.page_id: r for r in warc.read_archives(manifests[0], folders[0]).collect()}
    assert len(rows) == len(pages)
    last = {html or "": max(i for i, _, h in pages if (h or "") == (html or ""))
            for _, _, html in pages}
    for page_id, _, html in pages:
        raw, row = (html or "").encode(), rows[page_id]
        kept = last[html or ""]
        assert row.payload_bytes == len(raw)
        assert row.payload_digest == base64.b32encode(hashlib.sha1(raw).digest()).decode()
        assert (row.record_type, row.refers_to) == (
            ("response", None) if kept == page_id else ("revisit", kept))
        assert row.payload == (raw if kept == page_id else None)
    files = [{p.name: p.read_bytes() for p in (tmp_path / n).glob("*.warc.gz")}
             for n in ("one", "two")]
    assert files[0] == files[1] and len(files[0]) > 1
    assert {r.name for r in manifests[0].collect()} == set(files[0])


def test_repeated_passages_match_brute_force(docs):
    texts = [(r.doc_id, (r.text or "").encode()) for r in docs.collect()]
    width = substrings.WINDOW
    seen = Counter(t[s:s + width] for _, t in texts for s in range(len(t) - width + 1))
    found = {r.doc_id: r for r in substrings.remove_repeats(docs).collect()}
    assert len(found) == len(texts)
    removed = 0
    for doc_id, text in texts:
        gone = bytearray(len(text))
        for s in range(len(text) - width + 1):
            if seen[text[s:s + width]] > 1:
                gone[s:s + width] = b"\1" * width
        assert bytes(found[doc_id].kept) == bytes(c for c, g in zip(text, gone) if not g)
        assert [(s.start, s.end) for s in found[doc_id].spans] == [
            m.span() for m in re.finditer(b"\1+", bytes(gone))]
        removed += sum(gone)
    assert removed


def test_pipeline_cuts_repeated_passages_of_over_fifty_words(spark):
    rng = random.Random(8)

    def prose(count: int) -> str:
        return " ".join("".join(rng.choices("abcdefgh", k=5)) for _ in range(count))

    long, short = prose(51), prose(50)
    texts = [f"{prose(40)} {p} {prose(40)}" for p in (long, long, short, short)]
    docs = spark.createDataFrame([(i, t, len(t)) for i, t in enumerate(texts)],
                                 "doc_id long, text string, n_chars long")
    found = {r.doc_id: r.text for r in corpus_pipeline.cut_repeats(spark, docs, "").collect()}
    assert [len(found[i]) for i in (0, 1)] == [len(t) - len(long) - 2 for t in texts[:2]]
    assert [found[i] for i in (2, 3)] == texts[2:]


def test_repeat_removal_reports_short_passages_of_over_fifty_words(spark, tmp_path):
    rng = random.Random(9)

    def prose(count: int) -> str:
        return " ".join("".join(rng.choices("abcdefgh", k=5)) for _ in range(count))

    over, under, long = prose(51), prose(50), prose(90)
    texts = [f"{prose(40)}{i} {p} {i}{prose(40)}" for i, p in enumerate(
        (over, over, under, under, long, long, prose(60)))]
    spark.createDataFrame(list(enumerate([*texts, None])), "doc_id long, text string").write.parquet(
        str(tmp_path / "documents.parquet"))
    found = {r.doc_id: r for r in substrings.run_repeat_removal(spark, str(tmp_path)).collect()}
    assert [found[i].n_passages for i in range(8)] == [1, 1, 0, 0, 1, 1, 0, 0]
    assert [found[i].passage_bytes for i in range(8)] == [
        *[len(over) + 2] * 2, 0, 0, *[len(long) + 2] * 2, 0, 0]
    assert [found[i].n_removed for i in range(8)] == [0, 0, 0, 0, *[len(long) + 2] * 2, 0, 0]


def test_named_places_agree_between_copies():
    rng = np.random.default_rng(3)
    shared = rng.integers(0, 4, 700, dtype=np.uint8).tobytes()
    places = []
    for before in (b"", rng.integers(0, 4, 333, dtype=np.uint8).tobytes()):
        starts, windows, leads, _ = substrings.named_places(before + shared)
        assert windows.sum() == len(before) + len(shared) - substrings.WINDOW + 1
        places.append(set(leads.tolist()))
    assert places[0] <= places[1]


def test_suffix_family_finds_leads_across_batches(spark):
    family, batches = substrings.SuffixFamily(), [[1, 2], [2, 3], [4, 4], [5, 1], [5, 6]]
    found = [sorted({r.lead for r in family.add(spark.createDataFrame(
        [(n, 1) for n in batch], "lead long, copies int")).collect()}) for batch in batches]
    assert found == [[], [2], [4], [1], [5]]
    assert len(family.levels) < len(batches)


def brute_fingerprint(text: str) -> int:
    words = PLAIN.findall(lower(text))
    hashes = [xxhash.xxh64_intdigest(" ".join(words[k:k + 3]).encode(), 42)
              for k in range(max(1, len(words) - 2))] if words else []
    return sum(1 << b for b in range(64)
               if hashes and 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def brute_components(links: dict[int, set[int]]) -> dict[int, int]:
    smallest = {}
    for node in sorted(links):
        stack = [node]
        while stack:
            at = stack.pop()
            if at not in smallest:
                smallest[at] = node
                stack += links[at]
    return smallest


def test_near_duplicates_match_brute_force(docs):
    known = docs.filter("doc_id is not null")
    prints = {i: brute_fingerprint(t) for i, t in texts_by_id(known).items()}
    links = {i: {j for j in prints if (prints[i] ^ prints[j]).bit_count() <= 2} for i in prints}
    expected = {i: (f"{prints[i]:016x}", c) for i, c in brute_components(links).items()}
    assert {r.doc_id: (r.fingerprint, r.component_id)
            for r in simhash.near_duplicates(known).collect()} == expected
    assert simhash.near_duplicates(docs).filter("doc_id is null").count() == 1


@pytest.mark.parametrize("crowded", [False, True])
@pytest.mark.parametrize("distance", [1, 2])
def test_near_fingerprints_connect_the_same_groups(spark, monkeypatch, crowded, distance):
    if crowded:
        monkeypatch.setattr(simhash, "FULL_COMPARISON", 1)
    rng = random.Random(distance)
    prints = {0}
    for _ in range(12):
        at = rng.getrandbits(64)
        for _ in range(12):
            prints.add(at)
            at ^= sum(1 << b for b in rng.sample(range(64), rng.choice([1, 2, 3])))
    signed = {p - 2**64 if p >= 2**63 else p: p for p in prints}
    links = {i: {j for j, b in signed.items() if (a ^ b).bit_count() <= distance}
             for i, a in signed.items()}
    found = {s: s for s in signed} | {r.node: r.component for r in components(
        simhash.near_fingerprints(spark.createDataFrame(
            [(s,) for s in signed], "print long"), distance)).collect()}
    assert found == brute_components(links)


def test_components_of_a_long_chain(spark):
    chain = list(range(40))
    random.Random(4).shuffle(chain)
    links = [*zip(chain, chain[1:]), (50, 51), (51, 51), (60, None)]
    found = {r.node: r.component for r in components(
        spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {**dict.fromkeys(range(40), 0), 50: 50, 51: 50}


def test_licence_phrases_and_signatures(spark):
    # Licence lines made up for the test.
    texts = ["Licensed under the Apache License, Version 2.0.", None, "", "mit-license MIT License",
             "GNU General Public License gnu general public license", "smit licenses", "Plain prose.",
             "This work is licensed under the GNU General Public License, version 3.", "CC BY-NC 4.0"]
    found = licenses.scan_licenses(spark.createDataFrame(
        list(enumerate(texts)), "doc_id int, text string")).orderBy("doc_id").collect()
    for row, text in zip(found, texts):
        words = ALNUM.findall(lower(text or ""))
        places = [(label, k) for phrase, label in licenses.PHRASES.items()
                  for k in range(len(words)) if words[k:k + len(phrase.split())] == phrase.decode().split()]
        assert row.n_words == len(words)
        assert sorted((d.label, d.first_word) for d in row.detections if d.phrase) == sorted(places)
    labels = [{d.label for d in r.detections if not d.phrase} for r in found]
    assert labels[0] == {"apache-2.0"} and labels[7] == {"gpl-3.0"} and labels[8] == {"cc-by-nc"}
    assert labels[6] == labels[5] == labels[1] == set()


def test_every_signature_can_match_below_its_keyword():
    for keyword, rules in licenses.signature_rules().items():
        for _, label, _, pattern in rules:
            assert keyword.isalnum() or keyword.decode().isalpha(), label
            assert keyword in pattern.pattern or label in ("cddl", "gpl"), (label, keyword)


def spellings(parts) -> list[str]:
    """Texts that a parsed pattern matches: every alternative, with and without optional parts."""
    texts = [""]
    for kind, value in parts:
        match str(kind):
            case "LITERAL":
                own = [chr(value)]
            case "BRANCH":
                own = [t for branch in value[1] for t in spellings(branch)]
            case "SUBPATTERN":
                own = spellings(value[3])
            case "MAX_REPEAT" | "MIN_REPEAT":
                own = ([""] if value[0] == 0 else []) + [
                    t * max(1, value[0]) for t in spellings(value[2])]
            case "IN":
                own = [chr(value[0][1] if str(value[0][0]) == "LITERAL" else value[0][1][0])]
            case "ANY":
                own = ["x"]
            case "ASSERT" | "ASSERT_NOT":
                own = [""]
        texts = [a + b for a in texts for b in own]
    return texts


def test_every_spelling_of_a_signature_is_found():
    for keyword, rules in licenses.signature_rules().items():
        for _, label, _, pattern in rules:
            for text in spellings(re._parser.parse(pattern.pattern.decode("latin-1"))):
                raw = text.encode("latin-1")
                assert keyword in raw and licenses.detect(raw.split()), (label, text)
    # Licence lines made up for the test.
    for text, label, strength in (("AGPLv3", "agpl-3.0", 0.7), ("LGPLv2.1", "lgpl-2.1", 0.7),
                                  ("MPLv2", "mpl-2.0", 0.7), ("licensed under the GPLv3", "gpl-3.0", 0.95)):
        words = [w.encode() for w in ALNUM.findall(lower(text))]
        assert (label, strength) in {(d[0], d[3]) for d in licenses.detect(words)}


def test_benchmark_windows_match_brute_force(spark):
    rng = random.Random(6)
    words = [f"w{i}" for i in range(25)]
    items = [(i, " ".join(rng.choice(words) for _ in range(n)))
             for i, n in enumerate((30, 12, 10, 9, 4, 1))] + [(8, None), (9, ""), (2, "Q r")]
    texts = [" ".join(rng.choice(words[:20]) for _ in range(80)) for _ in range(6)]
    texts += ["x " + t + ", y" for _, t in items if t] + [items[0][1][:90], "q", None, ""]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    found = decontaminate.find_benchmark_passages(docs, spark.createDataFrame(
        items, "item_id long, text string")).collect()
    windows = defaultdict(set)
    for item, text in items:
        own = ALNUM.findall(lower(text or ""))
        for k in range(max(1, len(own) - 9) if own else 0):
            windows[tuple(own[k:k + 10])].add(item)
    for row in found:
        own, hit, of = ALNUM.findall(lower(row.text or "")), set(), set()
        for window, owners in windows.items():
            for k in range(len(own) - len(window) + 1):
                if tuple(own[k:k + len(window)]) == window:
                    hit |= set(range(k, k + len(window)))
                    of |= owners
        assert (row.n_words, row.hits, set(row["items"])) == (len(own), sorted(hit), of)


def test_blocks_of_a_benchmark_add_up(spark, monkeypatch):
    items = spark.createDataFrame([(i, f"a{i} b{i} c{i}") for i in range(9)],
                                  "item_id long, text string")
    docs = spark.createDataFrame([(0, "a1 b1 c1 a7 b7 c7 z a1 b2 c1")], "doc_id int, text string")
    monkeypatch.setattr(decontaminate, "BLOCK_BYTES", 30)
    row, = decontaminate.find_benchmark_passages(docs, items).collect()
    assert row.hits == [0, 1, 2, 3, 4, 5] and sorted(row["items"]) == [1, 7]


def test_quality_measures_match_brute_force(docs):
    texts = texts_by_id(docs)
    rows = quality_rules.judge_quality(docs).collect()
    assert len(rows) == docs.count()
    for r in rows:
        text = texts[r.doc_id]
        words = PLAIN.findall(text)
        lines = [line for line in text.split("\n") if PLAIN.search(line)]
        windows = [tuple(words[k:k + 3]) for k in range(len(words) - 2)]
        often = Counter(windows)
        covered = {k + j for k, w in enumerate(windows) if often[w] > 1 for j in range(3)}
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == (
            len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)),
            len(lines) - len(set(lines)), len(covered))
        assert r.base_failed == (len(words) < 50 or 2 * len(covered) > len(words))
        assert not (r.base_failed and r.kept)


def gradient_of(network, words, answers, owner, name, place, step=1e-2):
    def loss():
        columns, present = network.columns(words)
        scores = (network.states(columns, present)[0] @ network.output).astype(np.float64)
        scores -= np.log(np.exp(scores).sum(axis=2, keepdims=True))
        picked = scores[:, np.arange(len(words)), answers]
        return -(picked * present).sum() / present.sum()

    weights = getattr(owner, name)
    old = weights[place]
    weights[place] = old + step
    above = loss()
    weights[place] = old - step
    below = loss()
    weights[place] = old
    return (above - below) / (2 * step)


def test_backpropagation_matches_differences():
    rng = np.random.default_rng(0)
    network = language.ByteNetwork(["a", "b"], language.Direction(rng, 4),
                                   language.Direction(rng, 4),
                                   rng.normal(size=(9, 2)).astype(np.float32))
    words, answers = [b"abc", b"ba", b"cabba"], np.array([0, 1, 1])
    for owner in (network.ahead, network.behind):
        for name, place in (("bytes", (97, 1)), ("bytes", (98, 9)), ("gates", (1, 2)),
                            ("gates", (2, 6)), ("fresh", (0, 3)), ("bias", (5,))):
            seen = gradient_of(network, words, answers, owner, name, place)
            moments: dict = {}
            before = getattr(owner, name).copy()
            network.learn(words, answers, moments, 0.0)
            assert (getattr(owner, name) == before).all()
            mean, _ = moments[id(owner), name]
            assert mean[place] / 0.1 == pytest.approx(seen, abs=2e-3)


def test_language_of_unseen_documents(spark, sf_small):
    docs = spark.read.parquet(os.path.join(sf_small, "documents.parquet"))
    odd = docs.limit(1).select("doc_id", F.lit(None).cast("string").alias("text"), "lang", "source",
                               "n_chars").union(docs.limit(1).select(
                                   "doc_id", F.lit("12 ?!").alias("text"), "lang", "source", "n_chars"))
    unseen = F.pmod("doc_id", F.lit(3)) == F.lit(1)
    found = language.predict_language(docs.union(odd), ~unseen, F.xxhash64("doc_id"))
    right, total = found.filter(unseen & (F.length("text") > 50)).agg(
        F.sum((F.col("lang_pred") == F.col("lang")).cast("int")), F.count("*")).first()
    assert right >= 0.97 * total
    assert found.filter("lang_pred = 'und'").count() == 2
    assert {r.lang_pred for r in language.predict_language(
        odd.withColumn("lang", F.lit(None).cast("string")), F.lit(True), F.col("doc_id")).collect()
    } == {"und"}


def test_classifier_keeps_clean_held_out_documents(spark):
    docs = spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01", "documents.parquet"))
    labels = spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01", "labels.parquet"))
    seen = F.pmod(F.xxhash64("doc_id"), F.lit(2)) == F.lit(0)
    scored = quality_model.score_quality(docs, labels.filter(seen))
    held_out = scored.withColumnRenamed("quality", "score").join(labels.filter(~seen), "doc_id")
    kept = {(r.quality, r.toxic): r.kept for r in held_out.groupBy("quality", "toxic").agg(
        F.avg((F.col("score") >= 0.5).cast("int")).alias("kept")).collect()}
    assert kept[1, 0] >= 0.97 and kept[0, 0] <= 0.2


def test_classifier_rejects_toxic_documents_of_every_language(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    docs, labels = (spark.read.parquet(os.path.join(folder, f"{t}.parquet")) for t in ("documents", "labels"))
    seen = F.pmod(F.xxhash64("doc_id"), F.lit(2)) == F.lit(0)
    held_out = quality_model.score_quality(docs, labels.filter(seen), probability="score").join(
        labels.filter(~seen), "doc_id")
    kept = {(r.lang, r.toxic): r.kept for r in held_out.filter("quality = 1").groupBy("lang", "toxic").agg(
        F.avg((F.col("score") >= 0.5).cast("int")).alias("kept")).collect()}
    assert len(kept) == 8
    assert all(share <= 0.1 if toxic else share >= 0.97 for (_, toxic), share in kept.items()), kept


def test_empty_tables_and_texts(spark, docs, tokenizer_file, tmp_path):
    none = docs.limit(0)
    results = [
        sharding.shard_by_size(none, 3), packing.pack(packing.tokenize(none, tokenizer_file), ["doc_id"]),
        substrings.remove_repeats(none), simhash.near_duplicates(none), licenses.scan_licenses(none),
        quality_rules.judge_quality(none), quality_model.score_quality(none),
        decontaminate.find_benchmark_passages(docs.limit(0), spark.createDataFrame(
            [(1, "a b")], "item_id long, text string"))]
    assert [r.count() for r in results] == [0] * len(results)
    assert quality_model.score_quality(docs).count() == docs.count()
    pages = spark.createDataFrame([], "page_id long, url string, html string")
    folder = str(tmp_path / "none")
    assert warc.read_archives(warc.write_archives(pages, folder), folder).count() == 0
