"""Packing: the pieces give back every document's tokens, and little room is left."""

from __future__ import annotations

import os
import random
import zlib
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from llm_rows import prose
from tidemart.llm import packing


@pytest.fixture(scope="module")
def tokenizer():
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return os.path.join(folder, "word_bpe_49k.json")


def check(rows, docs, tokenizer, size):
    own = Tokenizer.from_file(tokenizer)
    want = sorted((str(i), [*own.encode(t or "", add_special_tokens=False).ids, 1]) for i, t in docs)
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in rows:
        assert r.length == len(r.ids) > 0
        assert r.ids_crc32 == zlib.crc32(np.array(r.ids, "<u4").tobytes())
        sequences[r.sequence_id].append((r.offset, r.length))
        pieces[str(r.doc_id), r.doc_tokens].append((r.start, r.ids))
    for placed in sequences.values():
        ends = [0, *np.cumsum([n for _, n in sorted(placed)])]
        assert [o for o, _ in sorted(placed)] == ends[:-1] and ends[-1] <= size
    got = [(doc, [i for _, ids in sorted(found) for i in ids]) for (doc, _), found in pieces.items()]
    assert sorted(got) == want
    return sum(size - sum(n for _, n in placed) for placed in sequences.values())


def test_round_trip(documents, tokenizer, monkeypatch):
    draw = random.Random(1)
    docs = [(i, prose(i, draw.choice([1, 20, 300, 2000]))) for i in range(60)]
    docs += [(70, None), (None, "It's a 'TEST', naïve été x\x1cy 12.5 ΣΑΣ \x85 İ"), (72, "\n"), (73, "a" * 5000)]
    docs += [(74, "see <|endoftext|> here"), (75, "a<|startoftext|>b " + prose(5, 300)), (76, "<|ENDOFTEXT|> <|endoftext |>")]
    for pool in (4096, 5):
        monkeypatch.setattr(packing, "POOL", pool)
        table = documents(docs).withColumnRenamed("source", "start").coalesce(2)
        rows = packing.pack_documents(table, tokenizer, size=256).collect()
        assert check(rows, docs, tokenizer, 256) < 2 * 256
    assert packing.pack_documents(table.limit(0), tokenizer, with_ids=False).count() == 0


def test_best_fill_is_optimal():
    draw = random.Random(2)
    for _ in range(200):
        counts = {draw.randrange(1, 40): draw.randrange(1, 4) for _ in range(draw.randrange(1, 6))}
        room = draw.randrange(1, 90)
        sums = {0}
        for length, count in counts.items():
            sums = {s + length * n for s in sums for n in range(count + 1)}
        taken = defaultdict(int)
        for length, count in packing.best_fill(counts, room):
            taken[length] += count
        assert all(n <= counts[k] for k, n in taken.items())
        assert sum(k * n for k, n in taken.items()) == max(s for s in sums if s <= room)


def test_word_cache_is_bounded(tokenizer, monkeypatch):
    monkeypatch.setattr(packing, "CACHED_WORDS", 50)
    words = packing.WordTokens(tokenizer)
    texts = [prose(i, 30) for i in range(20)]
    own = Tokenizer.from_file(tokenizer)
    for text in texts:
        assert np.frombuffer(words.encode(text.encode()), "<u4").tolist() == own.encode(text, add_special_tokens=False).ids
    assert len(words) <= 50
