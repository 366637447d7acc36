"""Removal of byte strings that start more than once, against brute force."""

from __future__ import annotations

import random
from collections import Counter

from llm_rows import prose
from tidemart.llm import byte_repeats, repeats


def brute_force(rows, threshold):
    texts = [(i, (t or "").encode()) for i, t in rows]
    seen = Counter(t[s:s + threshold] for _, t in texts for s in range(len(t) - threshold + 1))
    out = []
    for i, text in texts:
        gone = bytearray(len(text))
        for s in range(len(text) - threshold + 1):
            if seen[text[s:s + threshold]] > 1:
                gone[s:s + threshold] = b"\1" * threshold
        kept = bytes(b for b, g in zip(text, gone, strict=True) if not g)
        out.append((i, len(text), sum(gone), len(bytes(gone).replace(b"\0", b" ").split()), kept))
    return sorted(out, key=str)


def rows_with_repeats():
    draw, rows = random.Random(2), []
    for doc in range(50):
        text = prose(1000 + doc, draw.randrange(40))
        for _ in range(draw.randrange(4)):
            part = prose(draw.randrange(4), 60)
            a = draw.randrange(100)
            part = part[a:a + draw.randrange(30, 300)]
            if draw.random() < 0.4:
                part = part.replace("w1", "é", 1)
            text += part + prose(2000 + doc, draw.randrange(9))
        rows.append((doc, text))
    return rows + [(90, "ab" * 150), (91, "x" * 70), (None, "x" * 50), (92, None), (93, ""),
                   (3, rows[3][1]), (None, prose(1, 60))]


def test_matches_brute_force(documents, monkeypatch):
    rows = rows_with_repeats()
    for threshold, crowd in ((64, 4), (100, 1)):
        monkeypatch.setattr(repeats, "CROWD", crowd)
        got = byte_repeats.remove_repeated_bytes(documents(rows), threshold).collect()
        assert sorted(((*r[:4], bytes(r[4])) for r in got), key=str) == brute_force(rows, threshold)


def test_long_documents_and_empty_table(documents, monkeypatch):
    monkeypatch.setattr(repeats, "SEGMENT", 77)
    rows = [(1, prose(1, 300)), (2, prose(2, 90) + prose(1, 300)), (3, "z" * 500)]
    got = byte_repeats.remove_repeated_bytes(documents(rows), 64).collect()
    assert sorted(((*r[:4], bytes(r[4])) for r in got), key=str) == brute_force(rows, 64)
    assert byte_repeats.remove_repeated_bytes(documents(rows).limit(0)).count() == 0
