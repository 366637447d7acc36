"""Removal of word sequences that an earlier document holds, against brute force."""

from __future__ import annotations

import random

import numpy as np
import pytest

from llm_rows import prose
from tidemart.llm import repeats, word_repeats


def brute_force(rows, window):
    first, out = {}, []
    split = [(i, (t or "").encode().split()) for i, t in rows]
    order = [float("inf") if i is None else i for i, _ in rows]
    for i, (_, words) in zip(order, split, strict=True):
        for s in range(len(words) - window + 1):
            key = tuple(words[s:s + window])
            first[key] = min(first.get(key, i), i)
    for i, (doc, words) in zip(order, split, strict=True):
        gone = set()
        for s in range(len(words) - window + 1):
            if first[tuple(words[s:s + window])] < i:
                gone.update(range(s, s + window))
        kept = b" ".join(w for n, w in enumerate(words) if n not in gone).decode()
        out.append((doc, len(words), len(gone), kept))
    return sorted(out, key=str)


def passages():
    """Documents that share passages, with near copies, runs of a word and odd rows."""
    draw = random.Random(5)
    shared = [prose(i, 40).split() for i in range(6)]
    rows = []
    for doc in range(60):
        words = []
        for _ in range(draw.randrange(5)):
            part = list(draw.choice(shared))
            if draw.random() < 0.5:
                part[draw.randrange(len(part))] = f"new{doc}"
            a = draw.randrange(20)
            words += part[a:a + draw.randrange(8, 40)] + prose(100 + doc, draw.randrange(20)).split()
            if draw.random() < 0.3:
                words += ["la"] * draw.randrange(30) + ["a", "b"] * draw.randrange(12)
        rows.append((doc, draw.choice([" ", "\n", " \t"]).join(words)))
    return rows


def test_matches_brute_force(documents):
    rows = passages() + [(None, prose(1, 60)), (None, passages()[7][1]), (100, None), (101, ""),
                         (102, " \n "), (103, "é x " * 20), (7, passages()[7][1]), (104, prose(3, 40))]
    for window in (13, 11, 20):
        got = word_repeats.remove_repeated_words(documents(rows), window).collect()
        assert sorted(map(tuple, got), key=str) == brute_force(rows, window)


def test_crowded_anchors(documents, monkeypatch):
    """One passage in very many documents, each time with other neighbours."""
    monkeypatch.setattr(repeats, "CROWD", 1)
    passage = prose(9, 30)
    rows = [(i, f"{prose(200 + i, 15)} {passage} {prose(400 + i, 15)}") for i in range(80)]
    got = word_repeats.remove_repeated_words(documents(rows)).collect()
    assert sorted(map(tuple, got), key=str) == brute_force(rows, 13)


def test_long_documents_are_searched_in_segments(documents, monkeypatch):
    monkeypatch.setattr(repeats, "SEGMENT", 50)
    rows = [(1, prose(1, 400)), (2, prose(2, 90) + " " + prose(1, 400)), (3, prose(1, 399))]
    got = word_repeats.remove_repeated_words(documents(rows)).collect()
    assert sorted(map(tuple, got), key=str) == brute_force(rows, 13)


def test_phrases_of_equal_text_agree_inside():
    """Phrase starts depend on no word more than the margin away."""
    draw = np.random.default_rng(0)
    inner = draw.integers(0, 3, 200).astype(np.uint64)
    starts = [set(word_repeats.phrase_starts(np.concatenate([edge, inner, edge]))[0] - len(edge))
              for edge in (draw.integers(0, 3, n).astype(np.uint64) for n in (5, 9, 14))]
    inside = [{s for s in found if 3 <= s <= 197} for found in starts]
    assert inside[0] == inside[1] == inside[2]
    assert max(np.diff(sorted(inside[0]))) <= word_repeats.PHRASE


def test_empty_table_and_clashing_columns(spark, documents):
    docs = documents([(1, prose(1, 30)), (2, prose(1, 30))]).withColumnsRenamed({"lang": "key", "source": "n_words"})
    got = {r.doc_id: r.n_removed for r in word_repeats.remove_repeated_words(docs).collect()}
    assert got == {1: 0, 2: 30}
    assert word_repeats.remove_repeated_words(docs.limit(0)).count() == 0
    with pytest.raises(ValueError):
        word_repeats.word_scheme(10)
