"""SentencePiece ids: exact round trip, and the best path against brute force."""

from __future__ import annotations

import os
import random
import time
from functools import cache

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor

from llm_rows import prose
from tidemart.llm import piece_encoding as pe


@pytest.fixture(scope="module")
def model():
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return os.path.join(folder, "piece_bpe_32k.model")


def test_round_trip(documents, model):
    texts = ["Hello world", "  two  spaces ", "\nline\n\tTab\r\n", "é😀漢字 \x85 ñandú", " ", "", None, "a" * 3000,
             *(prose(i, 50) for i in range(20))]
    rows = [(i if i != 3 else None, t) for i, t in enumerate(texts)] + [(0, "same id")]
    table = documents(rows).withColumnsRenamed({"lang": "ids", "source": "pieces"})
    got = pe.decode_pieces(pe.encode_pieces(table, model), model).collect()
    assert sorted(((r.doc_id, r.text) for r in got), key=str) == sorted(((i, t or "") for i, t in rows), key=str)
    assert pe.encode_pieces(table.limit(0), model).count() == 0


def test_path_has_the_best_score(model):
    table = pe.piece_table(model)
    score = {table.pieces[i]: s for _, ids, scores in table.by_length.values() for i, s in zip(ids, scores, strict=True)}

    def best(word):
        @cache
        def up_to(end):
            return max((up_to(a) + score.get(word[a:end], table.unknown_score if end - a == 1 else -np.inf)
                        for a in range(max(0, end - 16), end)), default=0.0) if end else 0.0
        return up_to(len(word))

    words = [pe.SPACE + w for w in ["the", "tokenization", "Übergrößen", "internationalisation", "qzx", "x"]]
    for word, ids in zip(words, pe.encode_words(words, table, unigram=True), strict=True):
        pieces = [table.pieces[i] for i in np.frombuffer(ids, "<i4")]
        assert "".join(pieces) == word
        assert sum(score[p] for p in pieces) == best(word)


def test_byte_pair_ids_equal_the_library(model):
    texts = ["Hello world", "  two   spaces ", "\nline\n\tTab\r\n", "é😀漢字 ñandú", "a" * 300, "aaabaaab" * 9,
             "internationalisation of tokenization-based systems (2024), etc.", *(prose(i, 200) for i in range(20))]
    own = SentencePieceProcessor(model_file=model)
    got = pe.Encoder(pe.piece_table(model), unigram=False).encode(texts)
    assert [ids.tolist() for ids in got] == own.encode(texts)


def test_long_words_equal_the_library(model):
    """Unbroken text: made-up encoded data, one repeated letter, and scripts without spaces."""
    draw = random.Random(8)
    letters = "abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789+/"
    texts = ["".join(draw.choices(letters, k=5000)), "a" * 3001, "漢字仮名交じり文" * 200, "สวัสดีครับ" * 150, " " * 900 + "end",
             "".join(prose(3, 900).split()), "😀é\n" * 300, "internationalisationoftokenization" * 30]
    own = SentencePieceProcessor(model_file=model)
    got = pe.Encoder(pe.piece_table(model), unigram=False).encode(texts)
    assert [ids.tolist() for ids in got] == own.encode(texts)


def test_time_grows_with_the_length_of_a_word(model):
    encoder, draw = pe.Encoder(pe.piece_table(model), unigram=False), random.Random(9)

    def seconds(size):
        text = "".join(draw.choices("etaoinshrdlucmfw", k=size))
        start = time.process_time()
        encoder.encode([text])
        return time.process_time() - start

    seconds(1000)
    assert seconds(400_000) < 40 * seconds(40_000)
