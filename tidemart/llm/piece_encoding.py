"""Encode texts into SentencePiece ids and back.

Text is cut into words, white space at the front.  All substrings of a word that are in
the piece table form a lattice; the path with the best total score is the encoding.  The
lattices of a batch's new words are built and solved as columns: every substring of bounded
length is an edge candidate, a join with the piece table keeps the real ones, and a fold
over positions carries the best path of all words at once.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from heapq import heapify, heappop, heappush
from itertools import chain

import numpy as np
import pandas as pd
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from tidemart.llm.repeats import Names, mix

SPACE = "▁"
WORD = regex.compile(f"{SPACE}+[^{SPACE}]*|[^{SPACE}]+")
CACHED_WORDS = 400_000
LONG_WORD = 200                # characters; longer words are joined one by one and not remembered
LATTICE_TEXTS = 300            # texts whose new words are solved at once
LAST = 2**63 - 1               # stands for a missing id


@dataclass(frozen=True)
class PieceTable:
    """The pieces of a model: by length, their names in order with ids and scores, and by text
    their negative scores and ids."""
    pieces: list[str]
    by_length: dict[int, tuple[np.ndarray, np.ndarray, np.ndarray]]
    known: dict[str, tuple[float, int]]
    byte_ids: np.ndarray
    unknown_score: float


def symbols(text: str) -> np.ndarray:
    return mix(np.frombuffer(text.encode("utf-32-le", "replace"), "<u4").astype(np.uint64) + np.uint64(1))


@lru_cache(maxsize=1)
def piece_table(path: str) -> PieceTable:
    """Read a SentencePiece model that has a piece for every byte."""
    model = SentencePieceProcessor(model_file=path)
    ids = range(model.get_piece_size())
    pieces = [model.id_to_piece(i) for i in ids]
    own = [i for i in ids if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i) or model.is_unused(i))]
    by_length = {}
    for length in sorted({len(pieces[i]) for i in own}):
        some = np.array([i for i in own if len(pieces[i]) == length])
        names = np.array([Names(symbols(pieces[i])).all_of(length)[0] for i in some], np.uint64)
        order = np.argsort(names)
        scores = np.array([model.get_score(int(i)) for i in some[order]])
        by_length[length] = (names[order], some[order], scores)
    byte_ids = np.array([model.piece_to_id(f"<0x{b:02X}>") for b in range(256)])
    known = {pieces[i]: (-model.get_score(i), i) for i in own}
    return PieceTable(pieces, by_length, known, byte_ids, min(s.min() for *_, s in by_length.values()) - 10)


@dataclass(frozen=True)
class Lattice:
    """All pieces in a list of words: ``begin`` and ``end`` in the joined text, ids, scores."""
    text: str
    starts: np.ndarray
    ends: np.ndarray
    word: np.ndarray            # of each character
    begin: np.ndarray
    end: np.ndarray
    ids: np.ndarray
    scores: np.ndarray


def lattice(words: list[str], table: PieceTable) -> Lattice:
    """Explode all substrings of a piece's length and join them with the piece table."""
    lengths = np.array([len(w) for w in words])
    ends, text = np.cumsum(lengths), "".join(words)
    word, names, place = np.repeat(np.arange(len(words)), lengths), Names(symbols(text)), np.arange(len(text))
    room, edges = ends[word] - place, []
    for length, (known, ids, scores) in table.by_length.items():
        begin = place[room >= length]
        if len(begin):
            found = names(begin, begin + length)
            at = np.minimum(np.searchsorted(known, found), len(known) - 1)
            hit = known[at] == found
            edges.append((begin[hit], begin[hit] + length, ids[at[hit]], scores[at[hit]]))
    return Lattice(text, ends - lengths, ends, word, *map(np.concatenate, zip(*edges, strict=True)))


def best_paths(found: Lattice, table: PieceTable) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ids of the pieces on each word's path with the best total score, as
    unigram models choose it.  The fold advances by one character in all words at once."""
    text, word, place = found.text, found.word, np.arange(len(found.text))
    # Any single character may be spelled in bytes, at a low score.
    begin, end = np.append(found.begin, place), np.append(found.end, place + 1)
    ids, scores = np.append(found.ids, place * 0 - 1), np.append(found.scores, place * 0 + table.unknown_score)
    depth = end - found.starts[word[begin]]
    order = np.lexsort((end, depth))
    begin, end, ids, scores, depth = (x[order] for x in (begin, end, ids, scores, depth))
    best, chosen, first = np.zeros(len(text) + 1), np.zeros(len(text) + 1, np.int64), np.zeros(len(text) + 1, bool)
    first[found.starts] = True
    cuts = np.flatnonzero(np.diff(depth, prepend=0, append=-1))
    for a, b in zip(cuts[:-1], cuts[1:], strict=True):
        total = scores[a:b] + np.where(first[begin[a:b]], 0, best[begin[a:b]])
        rank = np.lexsort((-total, end[a:b]))
        top = rank[np.diff(end[a:b][rank], prepend=-1) > 0]
        best[end[a:b][top]], chosen[end[a:b][top]] = total[top], top + a
    used, at = np.zeros(len(text) + 1, bool), found.ends
    while len(at):
        used[at] = True
        at = begin[chosen[at]]
        at = at[~first[at]]
    path = chosen[used]
    return begin[path], ids[path]


def joined_paths(found: Lattice, table: PieceTable) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ids of the pieces that byte-pair models choose: from single characters
    on, the two neighbours that form the best-scoring piece are joined, the leftmost first.
    The fold makes one such step in all words at once."""
    size = found.end - found.begin
    piece = np.full(len(found.text), -1)
    piece[found.begin[size == 1]] = found.ids[size == 1]
    order = np.lexsort((found.begin, -found.scores, found.word[found.begin]))
    order = order[size[order] > 1]
    begin, end, ids = found.begin[order], found.end[order], found.ids[order]
    word = found.word[begin]
    following, cut = np.arange(1, len(found.text) + 2), np.ones(len(found.text) + 1, bool)
    while len(begin):
        ready = np.flatnonzero(following[following[begin]] == end)
        ready = ready[np.diff(word[ready], prepend=-1) > 0]
        left, right = begin[ready], end[ready]
        cut[following[left]] = False
        following[left], piece[left] = right, ids[ready]
        moved = np.zeros(len(found.starts), bool)
        moved[word[ready]] = True
        stay = moved[word] & cut[begin] & cut[end]
        stay[ready] = False
        begin, end, ids, word = begin[stay], end[stay], ids[stay], word[stay]
    starts = np.flatnonzero(cut[:-1])
    return starts, piece[starts]


def joined_word(word: str, table: PieceTable) -> bytes:
    """The ids that ``joined_paths`` chooses for one word, as 32-bit numbers.  Neighbours that
    form a piece wait in a heap, so time grows in proportion to the length of the word."""
    size, known = len(word), table.known
    after, before = [*range(1, size + 1), -1], list(range(-1, size))      # neighbours of each start
    ids = [known[c][1] if c in known else -1 for c in word]
    found = ((a, known.get(word[a:a + 2])) for a in range(size - 1))
    pairs = [(pair[0], a, a + 2, pair[1]) for a, pair in found if pair]
    heapify(pairs)
    while pairs:
        _, a, end, piece = heappop(pairs)
        middle = after[a]
        if middle < 0 or after[middle] != end:
            continue                                                      # a neighbour was joined elsewhere
        after[a], before[end], ids[a], after[middle] = end, a, piece, -1
        for left, right in ((before[a], end), (a, after[end])):
            if left >= 0 and right > left and (found := known.get(word[left:right])):
                heappush(pairs, (found[0], left, right, found[1]))
    starts = [a for a in range(size) if after[a] > 0]
    parts = ([ids[a]] if ids[a] >= 0 else table.byte_ids[list(word[a].encode())] for a in starts)
    return np.fromiter(chain.from_iterable(parts), "<i4").tobytes()


def encode_words(words: list[str], table: PieceTable, unigram: bool) -> Iterator[bytes]:
    """Each word's ids as 32-bit numbers."""
    found = lattice(words, table)
    starts, ids = (best_paths if unigram else joined_paths)(found, table)
    ids = ids.astype("<i4")
    cuts = np.searchsorted(starts, np.append(found.starts, len(found.text))).tolist()
    spelled = set(found.word[starts[ids < 0]].tolist())
    packed = ids.tobytes()
    for n, (a, b) in enumerate(zip(cuts[:-1], cuts[1:], strict=True)):
        if n in spelled:
            parts = [table.byte_ids[list(found.text[s].encode())] if i < 0 else [i]
                     for i, s in zip(ids[a:b], starts[a:b], strict=True)]
            yield np.concatenate(parts).astype("<i4").tobytes()
        else:
            yield packed[4 * a:4 * b]


class Encoder:
    """Encodes texts, remembering the ids of a bounded number of words."""

    def __init__(self, table: PieceTable, unigram: bool):
        self.table, self.unigram, self.known = table, unigram, {}

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        if len(self.known) > CACHED_WORDS:
            self.known.clear()
        split = [WORD.findall(SPACE + t.replace(" ", SPACE)) if t else [] for t in texts]
        new = list({w for words in split for w in words if self.remembers(w)} - self.known.keys())
        if new:
            self.known.update(zip(new, encode_words(new, self.table, self.unigram), strict=True))
        return [np.frombuffer(b"".join(self.known[w] if self.remembers(w) else joined_word(w, self.table) for w in words),
                              "<i4") for words in split]

    def remembers(self, word: str) -> bool:
        return self.unigram or len(word) <= LONG_WORD


@lru_cache(maxsize=1)
def encoder(path: str, unigram: bool) -> Encoder:
    return Encoder(piece_table(path), unigram)


def encode_pieces(docs: DataFrame, model: str, unigram: bool = False, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Whole texts as the ids that a SentencePiece model gives them.

    ``model`` is the path, on every executor, of a model with byte pieces and no
    normalization; ``unigram`` tells a unigram model from a byte-pair one.  Returns one row per input row: the id column and ``ids``.  A null or
    empty text has no ids; ids may be null or repeated; other input columns are left out.
    """
    def encoded(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for a in range(0, len(batch), LATTICE_TEXTS):
                some = batch.iloc[a:a + LATTICE_TEXTS]
                yield pd.DataFrame({"id": some["id"], "ids": encoder(model, unigram).encode(some["text"].tolist())})

    return (docs.select(F.coalesce(F.col(id_column).cast("long"), F.lit(LAST)).alias("id"),
                        F.coalesce(F.col(text_column), F.lit("")).alias("text"))
            .mapInPandas(encoded, "id long, ids array<int>")
            .select(F.nullif(F.col("id"), F.lit(LAST)).alias(id_column), "ids"))


def decode_pieces(encoded: DataFrame, model: str, ids_column: str = "ids") -> DataFrame:
    """Add ``text``: the text that the ids stand for.  Null ids give a null text."""
    @F.pandas_udf("string")
    def decoded(column: pd.Series) -> pd.Series:
        table = piece_table(model)
        parts = [p.encode() for p in table.pieces]
        for byte, i in enumerate(table.byte_ids.tolist()):
            parts[i] = bytes([byte])
        space = SPACE.encode()
        return pd.Series([None if ids is None else b"".join(map(parts.__getitem__, ids.tolist()))
                          .replace(space, b" ")[1:].decode("utf-8", "replace") for ids in column])

    return encoded.withColumn("text", decoded(ids_column))
