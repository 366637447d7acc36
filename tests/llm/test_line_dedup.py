"""Removal of repeated line runs against brute force."""

from __future__ import annotations

import random
from collections import defaultdict

from llm_rows import prose
from tidemart.llm.line_dedup import remove_repeated_lines


def brute_force(rows, min_words):
    places = defaultdict(list)
    split = {(float("inf") if i is None else i, t or ""): [x for x in (t or "").split("\n") if x.split()] for i, t in rows}
    for (i, _), lines in split.items():
        for n in range(1, len(lines) + 1):
            for p in range(len(lines) - n + 1):
                places[tuple(lines[p:p + n])].append((i, p))
    out = []
    for doc, text in rows:
        i = float("inf") if doc is None else doc
        lines, gone = (text or "").split("\n"), set()
        full = [p for p, x in enumerate(lines) if x.split()]
        for n in range(1, len(full) + 1):
            for p in range(len(full) - n + 1):
                run = tuple(lines[q] for q in full[p:p + n])
                if min(places[run]) < (i, p) and sum(len(x.split()) for x in run) >= min_words:
                    gone.update(full[p:p + n])
        out.append((doc, len(lines), len(gone), "\n".join(x for p, x in enumerate(lines) if p not in gone)))
    return sorted(out, key=str)


def test_matches_brute_force(documents):
    draw = random.Random(3)
    stock = [prose(i, draw.choice([1, 2, 3, 8, 25])) for i in range(25)]
    rows = []
    for i in range(50):
        lines = [draw.choice([prose(100 + 10 * i + k, 4), ""]) for k in range(draw.randrange(4))]
        for _ in range(draw.randrange(4)):
            a = draw.randrange(20)
            lines += stock[a:a + draw.randrange(1, 9)]
        rows.append((i, "\n".join(lines)))
    rows += [(None, rows[4][1]), (60, None), (61, ""), (62, "\n\n"), (63, "\n".join(["x y"] * 30)), (4, rows[4][1])]
    table = documents(rows).withColumnsRenamed({"lang": "rank", "source": "key"})
    for min_words in (20, 3, 1):
        got = sorted(map(tuple, remove_repeated_lines(table, min_words).collect()), key=str)
        assert got == brute_force(rows, min_words)
    assert remove_repeated_lines(table.limit(0)).count() == 0


def test_blank_lines_do_not_interrupt_a_run(documents):
    passage = [prose(i, 8) for i in range(4)]
    rows = [(1, "\n".join(passage)), (2, "\n\n".join([prose(9, 5), *passage, "the end"]))]
    got = {r.doc_id: r for r in remove_repeated_lines(documents(rows)).collect()}
    assert got[1].text == rows[0][1]
    assert got[2].n_removed == 4 and got[2].text.split() == [*prose(9, 5).split(), "the", "end"]


def test_runs_of_any_length_count(documents):
    rows = []
    for lengths in ([8, 8, 8], [30, 12, 6], [6, 5, 4, 3, 2]):
        run = "\n".join(prose(100 * len(rows) + k, n) for k, n in enumerate(lengths))
        rows += [(len(rows), run), (len(rows) + 1, f"before\n{run}\nafter")]
    got = {r.doc_id: r.text for r in remove_repeated_lines(documents(rows)).collect()}
    assert got == {i: "before\nafter" if i % 2 else text for i, text in rows}
