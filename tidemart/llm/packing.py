"""Pack tokenized documents into training sequences of fixed length.

Documents longer than a sequence fill whole sequences first.  What remains of each goes
into a pool, and each further sequence starts with the longest piece of the pool.  A
subset-sum over the lengths in the pool, kept as the bits of one integer, then finds the
pieces that fill it best (minimum bin slack).  Only if no choice fills a sequence is one
more piece cut.  Every task packs its own documents, so nothing is shuffled and at most
one sequence per task is left with room.
"""

from __future__ import annotations

import json
import zlib
from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache
from pathlib import Path

import numpy as np
import pandas as pd
import regex
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

POOL = 4096                    # pieces that wait to be combined, in one task
CACHED_WORDS = 500_000
ID_BYTES = 4


class WordTokens(dict):
    """Token ids of white-space separated words, as little-endian 32-bit numbers.

    Only for tokenizers that drop white space, so that words do not affect each other.
    Holds a bounded number of words and is shared by the tasks of one Python worker.
    """

    # Text on which lower case, white space and letter classes are beyond doubt.
    PLAIN = regex.compile("[!-~\xa1-\u024f]+")
    PLAIN_STEPS = {"NFC", "Replace", "Lowercase"}

    def __init__(self, path: str):
        super().__init__()
        self.tokenizer = Tokenizer.from_file(path)
        self.added = [t.content.lower().encode() for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.model, self.pieces = self.tokenizer.model, {}
        self.bytes = ByteLevel(add_prefix_space=False, use_regex=False)
        self.split, self.lower = self.own_split(json.loads(Path(path).read_text("utf-8")))

    def own_split(self, setup: dict):
        """The tokenizer's pattern for splitting words, and whether it lowers their case,
        if plain text needs no other step; else None."""
        steps = (setup["normalizer"] or {}).get("normalizers", [setup["normalizer"]])
        first, *others = (setup["pre_tokenizer"] or {}).get("pretokenizers", [setup["pre_tokenizer"]])
        kinds = {s["type"] for s in steps if s}
        known = (kinds <= self.PLAIN_STEPS and first and first["type"] == "Split" and first["invert"]
                 and first["behavior"] == "Removed" and [o["type"] for o in others] == ["ByteLevel"]
                 and not others[0]["use_regex"] and not others[0]["add_prefix_space"])
        return (regex.compile(first["pattern"]["Regex"]).findall, "Lowercase" in kinds) if known else (None, False)

    def __missing__(self, word: bytes) -> bytes:
        if len(self) >= CACHED_WORDS:
            self.clear()
            self.pieces.clear()
        text = word.decode("utf-8", "replace")
        if self.split and self.PLAIN.fullmatch(text):
            ids = b"".join(map(self.piece, self.split(text.lower() if self.lower else text)))
        else:
            ids = np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()
        self[word] = ids
        return ids

    def piece(self, text: str) -> bytes:
        found = self.pieces.get(text)
        if found is None:
            shown = text if text.isascii() else self.bytes.pre_tokenize_str(text)[0][0]
            found = self.pieces[text] = b"".join(t.id.to_bytes(4, "little") for t in self.model.tokenize(shown))
        return found

    def encode(self, text: bytes) -> bytes:
        lower = text.lower()
        if any(token in lower for token in self.added):     # these may stand within words or reach beyond them
            ids = self.tokenizer.encode(text.decode("utf-8", "replace"), add_special_tokens=False).ids
            return np.array(ids, "<u4").tobytes()
        return b"".join(map(self.__getitem__, text.split()))


@lru_cache(maxsize=1)
def word_tokens(path: str) -> WordTokens:
    return WordTokens(path)


def best_fill(counts: dict[int, int], room: int) -> list[tuple[int, int]]:
    """Lengths and how many of each to take so that their sum comes closest to ``room``."""
    reachable, within, steps = 1, (1 << room + 1) - 1, []
    for length, count in counts.items():
        left, part = min(count, room // length), 1
        while left:
            take = min(part, left)
            steps.append((reachable, length, take))
            reachable |= reachable << length * take & within
            left, part = left - take, part * 2
        if reachable >> room:
            break
    total, chosen = reachable.bit_length() - 1, []
    for before, length, take in reversed(steps):
        if not before >> total & 1:
            total -= length * take
            chosen.append((length, take))
    return chosen


class Packer:
    """Turns documents' token ids into pieces with a place in a sequence."""

    def __init__(self, size: int, first_sequence: int):
        self.size, self.sequence = size, first_sequence
        self.pool: dict[int, list[tuple]] = defaultdict(list)
        self.waiting = 0

    def place(self, pieces: list[tuple]) -> Iterator[tuple]:
        """Give these pieces (document, start, ids, document's tokens) the next sequence."""
        offset = 0
        for document, start, ids, total in pieces:
            length = len(ids) // ID_BYTES
            yield document, start, length, zlib.crc32(ids), total, self.sequence, offset, ids
            offset += length
        self.sequence += 1

    def add(self, document, ids: bytes) -> Iterator[tuple]:
        total, step = len(ids) // ID_BYTES, self.size * ID_BYTES
        whole = total // self.size
        for n in range(whole):
            yield from self.place([(document, n * self.size, ids[n * step:(n + 1) * step], total)])
        if len(ids) > whole * step:
            self.wait((document, whole * self.size, ids[whole * step:], total))
        while self.waiting > POOL:
            yield from self.combine()

    def wait(self, piece: tuple) -> None:
        self.pool[len(piece[2]) // ID_BYTES].append(piece)
        self.waiting += 1

    def take(self, length: int) -> tuple:
        pieces = self.pool[length]
        piece = pieces.pop()
        if not pieces:
            del self.pool[length]
        self.waiting -= 1
        return piece

    def combine(self) -> Iterator[tuple]:
        longest = max(self.pool)
        pieces, room = [self.take(longest)], self.size - longest
        for length, count in best_fill({k: len(v) for k, v in self.pool.items() if k <= room}, room) if room else ():
            pieces += [self.take(length) for _ in range(count)]
            room -= length * count
        if room and self.pool:
            # Nothing shorter is left, or sums leave a gap: cut the longest piece to fit.
            document, start, ids, total = self.take(max(self.pool))
            pieces.append((document, start, ids[:room * ID_BYTES], total))
            self.wait((document, start + room, ids[room * ID_BYTES:], total))
        yield from self.place(pieces)

    def finish(self) -> Iterator[tuple]:
        while self.pool:
            yield from self.combine()


PIECES = "start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long"


def pack_documents(docs: DataFrame, tokenizer: str, size: int = 2048, end_id: int = 1, with_ids: bool = True,
                   id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Tokenize whole texts, end each with ``end_id`` and pack them into sequences.

    ``tokenizer`` is the path, on every executor, of a tokenizer file whose tokenizer drops
    white space.  Returns one row per piece of a document: the id column, ``start`` (tokens
    of the document before it), ``length``, ``ids_crc32`` (of its ids as little-endian
    32-bit numbers), ``doc_tokens``, ``sequence_id``, ``offset`` in that sequence and, if
    asked for, ``ids``.  Each token lies in exactly one piece.  A null or empty text is
    ``end_id`` alone; ids may be null or repeated; other input columns are left out.
    Read ``docs`` from a stored table: a task that runs again must find the same rows.
    """
    end = np.array([end_id], "<u4").tobytes()
    names = ["doc", *(c.split()[0] for c in PIECES.split(", ")), "ids"]

    def frame(rows: list[tuple]) -> pd.DataFrame:
        found = pd.DataFrame(rows, columns=names)
        found["doc"] = found["doc"].astype("Int64")
        if with_ids:
            found["ids"] = [np.frombuffer(ids, "<u4").astype(np.int32) for ids in found["ids"]]
            return found
        return found.drop(columns="ids")

    def packed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        words, rows = word_tokens(tokenizer), []
        packer = Packer(size, TaskContext.get().partitionId() << 32)
        for batch in batches:
            known = np.where(batch["missing"], None, batch["doc"].astype(object))
            for document, text in zip(known, batch["text"], strict=True):
                rows += packer.add(document, words.encode(text) + end)
                if len(rows) >= POOL:
                    yield frame(rows)
                    rows = []
        rows += packer.finish()
        yield frame(rows)

    row_id = F.col(id_column).cast("long")
    return (docs.select(F.coalesce(row_id, F.lit(0)).alias("doc"), row_id.isNull().alias("missing"),
                        F.coalesce(F.col(text_column), F.lit("")).cast("binary").alias("text"))
            .mapInPandas(packed, f"doc long, {PIECES}" + ", ids array<int>" * with_ids)
            .withColumnRenamed("doc", id_column))
