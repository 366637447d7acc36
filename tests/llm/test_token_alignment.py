"""Token alignment against a plain walk through each text."""

from __future__ import annotations

import hashlib
from collections import Counter, defaultdict

import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tidemart.llm import token_alignment
from tidemart.llm.jobs import tokenizer_file

FILES = "byte_bpe_50k.json", "piece_bpe_32k.model"


def plain_alignment(texts):
    """Per text: tokens of both kinds by group."""
    first = Tokenizer.from_file(tokenizer_file(FILES[0]))
    first.encode_special_tokens = True
    second = SentencePieceProcessor(model_file=tokenizer_file(FILES[1]))
    letters = token_alignment.byte_characters()
    found = []
    for text in texts:
        a = first.encode(" " + text, add_special_tokens=False).ids if text else []
        b = second.encode(text) if text else []
        spelled = [[bytes(letters[c] for c in first.id_to_token(i)) for i in a],
                   [bytes([int(p[3:5], 16)]) if second.is_byte(i) else p.replace("▁", " ").encode()
                    for i in b for p in [second.id_to_piece(i)]]]
        if not text or any(b"".join(x) != (" " + text).encode() for x in spelled):
            found.append([])
            continue
        ends = [[sum(map(len, x[:n + 1])) for n in range(len(x))] for x in spelled]
        cuts = sorted(set(ends[0]) & set(ends[1]))
        groups = [([], []) for _ in cuts]
        for side, ids in enumerate((a, b)):
            for token, end in zip(ids, ends[side]):
                groups[next(n for n, cut in enumerate(cuts) if end <= cut)][side].append(token)
        found.append(groups)
    return found


def expected(texts):
    aligned = plain_alignment(texts)
    links = [Counter((a, b) for x, y in groups for a in x for b in y) for groups in aligned]
    held = Counter(pair for found in links for pair in found)
    most = defaultdict(int)
    for (a, _), count in held.items():
        most[a] = max(most[a], count)
    rows = []
    for groups, found in zip(aligned, links):
        written = ";".join(",".join(map(str, x)) + "|" + ",".join(map(str, y)) for x, y in groups)
        rows.append((sum(len(x) for x, _ in groups), sum(len(y) for _, y in groups), len(groups), sum(found.values()),
                     sum(n for pair, n in found.items() if held[pair] == most[pair[0]]),
                     sum(n * held[pair] for pair, n in found.items()),
                     hashlib.sha256(written.encode()).hexdigest() if written else ""))
    return sorted(rows), held


@pytest.mark.parametrize("block", [40, 2_000_000])
def test_matches_a_plain_walk(spark, documents, monkeypatch, block):
    monkeypatch.setattr(token_alignment, "BLOCK_CHARS", block)
    texts = [None, "", " ", "Hello world", "Hello world", "word " * 50, "naïve café — 東京 🙂🙂", "see <|endoftext|> and <s>",
             "a\n\n\tb  c   d", "has ▁ inside", "-" * 700, " " * 90 + "x", "x\x00y", "12345678 1999.5", "ﬁ ligature",
             "internationalization's misalignment"]
    table = documents(list(enumerate(texts))).withColumnRenamed("source", "pair")
    found, pairs = token_alignment.align_tokens(table, *map(tokenizer_file, FILES))
    rows, held = expected([t or "" for t in texts])
    assert sorted(tuple(r)[1:] for r in found.collect()) == rows
    assert {(r.a_id, r.b_id): r.documents for r in pairs.collect()} == held


def test_null_and_repeated_ids_and_an_empty_table(spark, documents):
    table = documents([(None, "one two"), (2**60 + 1, "one two"), (2**60 + 1, "three")])
    found, _ = token_alignment.align_tokens(table, *map(tokenizer_file, FILES), with_groups=True)
    assert sorted((str(r.doc_id), r.groups.count(";")) for r in found.collect()) == [
        (str(2**60 + 1), 0), (str(2**60 + 1), 1), ("None", 1)]
    assert token_alignment.align_tokens(table.limit(0), *map(tokenizer_file, FILES))[0].count() == 0
