"""The vote model on made-up votes, and the pipeline's stages on small made-up tables."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pytest

import corpus_pipeline
from dimloom.llm import quality_rules, substrings
from dimloom.llm.weak_labels import GOOD, fit_votes

KINDS = {"noise": [0, 1, 2], "echo": [3, 4, 5]}
# How often each of seven voters passes rows of each kind; the last one is no better than chance.
PASSES = {GOOD: [0.98, 0.97, 0.95, 0.99, 0.96, 0.97, 0.9], "noise": [0.1, 0.3, 0.2, 0.97, 0.95, 0.98, 0.9],
          "echo": [0.97, 0.98, 0.96, 0.2, 0.25, 0.1, 0.9]}


def made_up_votes(rows: int) -> tuple[list, list]:
    rng = random.Random(9)
    truth = rng.choices(list(PASSES), [0.8, 0.12, 0.08], k=rows)
    return truth, [tuple(None if rng.random() < 0.1 else rng.random() < p for p in PASSES[t]) for t in truth]


def test_known_accuracies_are_recovered():
    truth, votes = made_up_votes(20_000)
    model = fit_votes(list(Counter(votes).items()), KINDS)
    assert abs(model.share(GOOD) - 0.8) < 0.02
    for kind, expected in PASSES.items():
        found = model.passes[model.kinds.index(kind)]
        assert max(abs(f - e) for f, e in zip(found, expected)) < 0.06, kind
        assert ((0 < found) & (found < 1)).all()


def test_posteriors_as_columns_equal_those_of_the_model(spark):
    _, votes = made_up_votes(300)
    model = fit_votes(list(Counter(votes).items()), KINDS)
    table = spark.createDataFrame(sorted(set(votes), key=repr), ", ".join(f"v{i} boolean" for i in range(7)))
    for kind in model.kinds:
        for row in table.withColumn("p", model.probability([table[c] for c in table.columns], kind)).collect():
            good, bad = ([[float(v is side) for v in row[:7]]] for side in (True, False))
            want = model.posteriors(*map(np.array, (good, bad)))[0][model.kinds.index(kind)]
            assert row.p == pytest.approx(want, abs=1e-9)


def test_a_lone_vote_of_an_unreliable_rule_does_not_condemn(spark):
    """Made-up texts: whole lines without a full stop are common here and say nothing about quality."""
    rng = random.Random(1)
    words = [f"{a}{b}" for a in ("ha", "re", "mi", "lo", "tun") for b in ("ver", "sal", "dor", "ne", "kip", "gan")]

    def prose(end: str) -> str:
        return "\n".join(" ".join(rng.choice(words) for _ in range(12)) + end for _ in range(8))

    texts = ([("prose", prose(".")) for _ in range(150)] + [("verse", prose("")) for _ in range(40)]
             + [("noise", prose(".").replace(" ", "$$$ ")) for _ in range(20)]
             + [("echo", "one two three " * 60) for _ in range(20)])
    rows = quality_rules.judge_quality(spark.createDataFrame(
        [(i, t) for i, (_, t) in enumerate(texts)], "doc_id long, text string")).collect()
    kept = Counter((texts[r.doc_id][0], r.kept) for r in rows)
    assert kept == {("prose", True): 150, ("verse", True): 40, ("noise", False): 20, ("echo", False): 20}
    assert all(r.says_line_ends is False for r in rows if texts[r.doc_id][0] == "verse")


DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"


def documents(spark, rows):
    return spark.createDataFrame([(i, t, "en", "web", len(t or "")) for i, t in rows], DOCUMENTS)


def test_one_of_every_group_of_copies_stays(spark):
    one, two = (" ".join(f"{w}{i}" for i in range(80)) for w in ("a", "b"))
    rows = [(1, one), (2, one), (3, two), (3, one + " c"), (4, two), (4, two), (None, two), (None, "z y x"), (5, None)]
    kept = corpus_pipeline.keep_one_of_near_copies(spark, documents(spark, rows), "")
    assert kept.columns == ["doc_id", "text", "lang", "source", "n_chars"]
    texts = [r.text for r in kept.collect()]
    assert len(texts) == len(set(texts)) and {two, "z y x", None} <= set(texts)
    assert len([t for t in texts if t and t.startswith("a0")]) in (1, 2)  # one more word may move over two bits


def test_cutting_a_passage_keeps_the_source_characters(spark):
    passage = " ".join(f"wört{i}é" for i in range(70))
    rows = [(1, "keep � sign ü" + passage + "ü end"), (2, "é" + passage + "è"), (3, "a � b")]
    found = {r.doc_id: r.text for r in corpus_pipeline.cut_repeats(spark, documents(spark, rows), "").collect()}
    assert found[1].startswith("keep � sign") and found[1].endswith(" end") and "wört30" not in found[1]
    assert found[3] == "a � b" and "�" not in found[2]


def test_ranges_widen_to_characters():
    text = "aéb€c".encode()
    assert [substrings.to_characters(text, a, b) for a, b in ((0, 1), (2, 3), (1, 5), (5, 6))] == [
        (0, 1), (1, 3), (1, 7), (4, 7)]
    assert substrings.joined([(0, 3), (2, 5), (5, 6), (8, 9)]) == [(0, 6), (8, 9)]


def test_later_stages_on_small_tables(spark, tmp_path):
    item = " ".join(f"question{i}" for i in range(12))
    spark.createDataFrame([("b1", item)], "item_id string, text string").write.parquet(
        str(tmp_path / "benchmark.parquet"))
    docs = documents(spark, [(1, "before " + item + " after"), (2, "clean text"), (3, None), (2, "clean text")])
    clean = corpus_pipeline.drop_contaminated(spark, docs, str(tmp_path))
    assert sorted(r.doc_id for r in clean.collect()) == [2, 2, 3]
    packed = corpus_pipeline.pack_sequences(spark, clean, str(tmp_path)).collect()
    assert sorted(r.doc_id for r in packed) == [2, 2, 3] and len({(r.sequence_id, r.offset) for r in packed}) == 3
