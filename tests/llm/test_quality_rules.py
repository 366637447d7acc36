"""Quality rules: counts against brute force, verdicts on made-up lines."""

from __future__ import annotations

import random
import re

from llm_rows import prose
from tidemart.llm.quality_rules import check_quality


def counts(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    repeated = {k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(i, i + 3)}
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    failed = len(words) < 50 or 100 * len(repeated) > 50 * len(words)
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)),
            len(repeated), failed)


def test_counts_match_brute_force(documents):
    draw = random.Random(8)
    rows = []
    for i in range(60):
        text = ".\n".join(prose(draw.randrange(30), draw.randrange(25), 40) for _ in range(draw.randrange(8)))
        rows.append((i, text + draw.choice(["", "\n", " a b a b a b", " é😀 # $", "\x0b\x85 x"])))
    rows += [(None, None), (70, ""), (70, " \n\t"), (71, "la " * 500), (72, "a b")]
    table = documents(rows).withColumnsRenamed({"lang": "counts", "source": "lines"})
    names = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed")
    got = sorted(((r.doc_id, *(r[n] for n in names)) for r in check_quality(table).collect()), key=str)
    assert got == sorted(((i, *counts(t)) for i, t in rows), key=str)
    assert check_quality(table.limit(0)).count() == 0


def test_lines_are_removed_before_documents(documents):
    good = [prose(i, 20) + "." for i in range(5)]
    bad = ["Home | News | Sport | Contact us |", "© 2020 Acme. All rights reserved.", prose(40, 12),
           "buy!! now!! here!! cheap!!", "of%%% and*** the### x."]
    rows = [(1, "\n".join(good)), (2, "\n".join([bad[0], *good, "", *bad[1:]])), (3, "\n".join(good[:3] + bad * 6))]
    got = {r.doc_id: r for r in check_quality(documents(rows)).collect()}
    assert [got[i].kept for i in (1, 2, 3)] == [True, True, False]
    assert got[1].text == rows[0][1]
    assert got[2].text == "\n".join([*good, ""])


def test_long_clean_lines_stay(documents):
    start, end = prose(1, 60), prose(2, 60)
    rows = [(i, f"{start} {middle} {end}.") for i, middle in enumerate((
        "**bold** and **strong**", "what?! no!! really?? yes!!", "their privacy policy", "all rights reserved"))]
    got = {r.doc_id: r for r in check_quality(documents(rows)).collect()}
    assert [(got[i].kept, got[i].text) for i, _ in rows] == [(True, text) for _, text in rows]
