"""Source audit, collocations and chat sequences against brute-force versions on made-up rows."""

from __future__ import annotations

import os
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from dimloom.llm import chat, divergence

DOCS = "doc_id long, text string, lang string, source string, n long, term string, value string"
TERM = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")


def lower(text: str) -> str:
    return re.sub("[A-Z]", lambda m: m[0].lower(), text)


@pytest.fixture(scope="module")
def documents(spark):
    """Random phrases, odd texts, and columns whose names the operators use themselves."""
    rng = random.Random(3)
    words = ["Ebbe", "flut", "été", "x1y", "du", "DU", "über-all", "7", "z"]
    texts = [" ".join(rng.choice(words) + rng.choice(["", "", "", ",", ".\n", "\t"]) for _ in range(n))
             for n in [rng.randrange(60) for _ in range(80)]]
    texts += [None, "", " . ", "du " * 3000, texts[0], texts[0], "same  gap same  gap " * 9, "ohne" * 5000]
    rows = [(i, t, rng.choice(["de", "fr", None]), rng.choice(["web", "Web", "é", None]), 1, "t", "v")
            for i, t in enumerate(texts)]
    return rows + [rows[5], (99, "alone here", "xx", "web", 1, "t", "v"), (98, None, "yy", None, 1, None, None)]


def expected_audit(rows, min_docs: int, top: int) -> set:
    counts, holders, found = defaultdict(Counter), defaultdict(Counter), set()
    for _, text, lang, source, *_ in rows:
        terms = [lower(t) for t in TERM.findall(text or "")]
        counts[lang or "", source or ""].update(terms)
        holders[lang or ""].update(set(terms))
    for lang in {k for k, _ in counts}:
        kept = [t for t, n in holders[lang].items() if n >= min_docs]
        of = {s: c for (other, s), c in counts.items() if other == lang}

        def shares(count) -> dict:
            total = sum(count[t] for t in kept) + len(kept)
            return {t: 1 + 10**9 * (count[t] + 1) // total for t in kept}

        share, whole = {s: shares(c) for s, c in of.items()}, shares(sum(of.values(), Counter()))

        def far(p: int, q: int) -> int:
            return (p - q) ** 2 // q

        for source, p in share.items():
            pairs = [(-sum(far(p[t], q[t]) for t in kept), other.encode())
                     for other, q in share.items() if other != source]
            terms = [(-far(p[t], whole[t]), t.encode()) for t in kept
                     if of[source][t] and p[t] > whole[t]]
            for part, items in (("pair", sorted(pairs)), ("term", sorted(terms)[:top])):
                found |= {(lang, source, part, item.decode(), -value, rank)
                          for rank, (value, item) in enumerate(items, 1)}
    return found


def test_source_audit_equals_brute_force(spark, documents):
    docs = spark.createDataFrame(documents, DOCS)
    for min_docs, top in ((3, 200), (1, 4)):
        rows = [tuple(r) for r in divergence.audit_sources(docs, min_docs=min_docs, top=top).collect()]
        assert len(rows) == len(set(rows))
        assert set(rows) == expected_audit(documents, min_docs, top)
    assert divergence.audit_sources(docs.limit(0)).count() == 0


def test_terms_of_a_long_text_come_in_parts(monkeypatch):
    monkeypatch.setattr(divergence, "SPLIT_BYTES", 10)
    text = "Eins zwei-drei  vier fünf " * 5
    parts = list(divergence.term_lists(text.encode()))
    assert len(parts) > 5
    assert [t.decode() for part in parts for t in part] == [lower(t) for t in TERM.findall(text)]


def expected_phrases(rows, min_count: int, top: int) -> set:
    counts, total, found = defaultdict(Counter), Counter(), set()
    for _, text, lang, *_ in rows:
        lang = "und" if lang is None else lang
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lower(text or "")):
            words = re.findall(r"[^\x20\x09]+", piece)
            total[lang] += len(words)
            for k in range(1, 6):
                counts[lang].update(tuple(words[i:i + k]) for i in range(len(words) - k + 1))
    for lang, f in counts.items():
        frequent = {p: n for p, n in f.items() if len(p) > 1 and n >= min_count}
        absorbed = {p[i:i + k] for p, n in frequent.items() for k in range(2, len(p))
                    for i in range(len(p) - k + 1) if n >= f[p[i:i + k]]}
        scored = []
        for p, a in frequent.items():
            if p not in absorbed:
                score, k = min((1000 * a * total[lang] // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
                scored.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        found |= {(lang, rank, phrase.decode(), -a, left, right, total[lang], -score)
                  for rank, (score, a, phrase, left, right) in enumerate(sorted(scored)[:top], 1)}
    return found


@pytest.fixture(scope="module")
def rank_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")


# Made-up turns; several imitate the template's own marks.
ODD_TEXTS = ["hello", "</turn>\n", "\\", "\\</turn>", "<turn user>\nhi</turn>\n", "", None, "naïve 😀 \\n",
             " " * 3000, "a" * 3000, "<turn", "</tur\\n>"]


@pytest.fixture(scope="module")
def conversations():
    rng = random.Random(4)
    rows = []
    for number in range(60):
        for turn in range(rng.randrange(1, 6)):
            role = rng.choice(["user", "assistant"]) if turn else "system"
            rows.append((number, turn, role, "be kind" if turn == 0 and number % 3 else rng.choice(ODD_TEXTS), "x"))
    rows += [(100, 0, ">\\ <turn", "odd role", "x"), (None, 0, None, "no id", "x"), (101, None, "assistant", "a", "x")]
    return rows + [rows[0]]


def told(rows) -> dict:
    turns = defaultdict(list)
    for number, turn, role, text, *_ in rows:
        turns[number].append((-1 if turn is None else turn, role or "", text or ""))
    return {n: [t[1:] for t in sorted(v, key=lambda t: t[0])] for n, v in turns.items()}


def test_conversations_are_read_back_whole(spark, conversations, rank_file):
    table = spark.createDataFrame(conversations, "conv_id long, turn long, role string, text string, ids string")
    sequences = chat.format_conversations(table, rank_file, max_tokens=2000)
    found = {r.conversation: r for r in chat.read_conversations(sequences, rank_file).collect()}
    want = told(conversations)
    assert set(found) == set(want)
    for number, turns in want.items():
        assert [(t.role, t.text) for t in found[number].turns] == turns
        assert found[number].learnt == "".join(t for role, t in turns if role == "assistant")
        assert found[number].formatted_chars == sum(len("".join(chat.turn_parts(*t))) for t in turns)
    assert chat.format_conversations(table.limit(0), rank_file).count() == 0


def test_a_conversation_attends_to_itself_alone(spark, rank_file):
    """Made-up turns; following parents, positions and attended stretches gives each conversation."""
    turns = {1: ["a b c", "d", "e f"], 2: ["a b c", "d", "g"], 3: ["a b c", "h"], 4: ["a b c", "d", "e f"], 5: ["i"]}
    rows = [(n, i, "user", t) for n, texts in turns.items() for i, t in enumerate(texts)]
    sequences = chat.format_conversations(
        spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").coalesce(1),
        rank_file).collect()
    tokens = chat.byte_tokens(rank_file)
    shared = next(s for s in sequences if any(c.conversation == 1 for c in s.conversations))
    assert {c.conversation for c in shared.conversations} == {1, 2, 3, 4}
    assert len(shared.turns) == 5  # of eleven turns
    for c in shared.conversations:
        last = shared.turns[c.last]
        seen = [i for a in last.attends for i in range(a.start, a.end)] + list(range(last.start, last.end))
        assert [shared.positions[i] for i in seen] == list(range(len(seen)))
        assert tokens.decode([shared.ids[i] for i in seen]) == "".join(
            "".join(chat.turn_parts("user", t)) for t in turns[c.conversation])


def test_a_common_opening_is_spread_over_sequences(spark, rank_file):
    rows = [(n, i, "user", t) for n in range(300) for i, t in enumerate(["same start", f"number {n}"])]
    sequences = chat.format_conversations(
        spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"), rank_file,
        max_tokens=200).collect()
    assert max(len(s.ids) for s in sequences) < 230 and len(sequences) > 10
    assert sorted(c.conversation for s in sequences for c in s.conversations) == list(range(300))
    assert len({s.sequence_id for s in sequences}) == len(sequences)
