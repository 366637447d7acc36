"""Align the tokens of two tokenizers and count which tokens stand for each other.

Both token sequences spell the same bytes.  Where a token of each ends at the same byte,
the text can be cut; the tokens between two cuts form a group, and each token of one
tokenizer is linked with each of the other in its group.

A task walks through many documents at once: one NumPy array holds, for every document, the
places reached in both sequences, and each step moves all of them on.  Documents that are
finished leave the array.  Spark then counts in how many documents each pair of tokens is
linked.  Links stay packed by blocks of documents, so only one row per block and pair is
shuffled for that, however common the pair is.
"""

from __future__ import annotations

import hashlib
import json
from collections.abc import Iterator
from functools import lru_cache
from pathlib import Path

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tiktoken import Encoding

from tidemart.session import ensure_checkpoint_dir

# How byte-level tokenizers of this kind split a text before they merge bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
BLOCK_CHARS = 2_000_000        # of text aligned together, about
STRETCH = 512                  # longer documents are walked in stretches of about so many tokens
TRIED = 32                     # tokens among which a stretch may start
IDS = 1 << 32                  # a pair of ids is one number: first id * IDS + second id


class TokenTable:
    """What each id of a tokenizer spells, and how it is written in a list of groups."""

    def __init__(self, spelled: list[bytes], last_end: str):
        self.spelled = np.array(spelled, object)
        self.lengths = np.array([len(x) for x in spelled])
        written = [str(i) for i in range(len(spelled))]
        self.written = np.array([x + "," for x in written] + [x + last_end for x in written], object)

    def spells(self, ids: np.ndarray, text: bytes) -> bool:
        return self.lengths[ids].sum() == len(text) and b"".join(self.spelled[ids]) == text


def byte_characters() -> dict[str, int]:
    """The byte behind each character of a byte-level vocabulary: printable characters of
    Latin-1 stand for themselves, characters from 256 on for the other bytes in order."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + n): b for n, b in enumerate(others)}


@lru_cache(maxsize=1)
def load_tokenizers(byte_level: str, pieces: str) -> tuple[Encoding, TokenTable, SentencePieceProcessor, TokenTable]:
    """Both tokenizers and their tables, loaded once per Python worker.

    If the byte-level tokenizer merges tokens in the order of their ids, those ids are all
    that the faster encoder needs.
    """
    model = json.loads(Path(byte_level).read_text("utf-8"))["model"]
    shown, vocabulary = byte_characters(), model["vocab"]
    merged = [vocabulary["".join(m.split(" ") if isinstance(m, str) else m)] for m in model["merges"]]
    if merged != sorted(merged):
        raise ValueError(f"{byte_level} does not merge tokens in the order of their ids")
    spelled = [b""] * (max(vocabulary.values()) + 1)
    for name, i in vocabulary.items():
        spelled[i] = bytes(shown[c] for c in name) if all(c in shown for c in name) else name.encode()
    known = {*merged, *(vocabulary[c] for c in shown)}
    first = Encoding("byte level", pat_str=SPLIT, mergeable_ranks={spelled[i]: i for i in known}, special_tokens={})
    second = SentencePieceProcessor(model_file=pieces)
    parts = [bytes([int(second.id_to_piece(i)[3:5], 16)]) if second.is_byte(i)
             else second.id_to_piece(i).replace("\u2581", " ").encode() for i in range(second.get_piece_size())]
    return first, TokenTable(spelled, "|"), second, TokenTable(parts, ";")


def cut_groups(first_ends: np.ndarray, second_ends: np.ndarray, first_starts: np.ndarray,
               second_starts: np.ndarray) -> np.ndarray:
    """Walk through all documents in step and cut where tokens of both kinds end.

    Long documents are walked in stretches that start at such cuts, so none of them keeps the
    walk going when all others are finished.
    Ends are byte offsets in the joined texts; starts are each document's first tokens, and
    the end of the last document's.  Returns the groups in order, as four rows: start and
    stop among the first tokenizer's tokens, start and stop among the second's.
    """
    # Rows: place in both sequences, start of the open group in both, end of the document.
    tried = np.arange(STRETCH, max(len(first_ends) - TRIED, STRETCH), STRETCH)[:, None] + np.arange(TRIED)
    found = np.searchsorted(second_ends, first_ends[tried])
    both = second_ends[found] == first_ends[tried]
    row, at = np.flatnonzero(both.any(axis=1)), both.argmax(axis=1)
    first_starts, chosen = np.unique(np.append(first_starts, tried[row, at[row]] + 1), return_index=True)
    second_starts = np.append(second_starts, found[row, at[row]] + 1)[chosen]
    state = np.stack([first_starts[:-1], second_starts[:-1], first_starts[:-1], second_starts[:-1], first_starts[1:]])
    state = state[:, state[0] < state[4]]
    groups = [np.zeros((4, 0), np.int64)]
    while state.shape[1]:
        first, second = first_ends[state[0]], second_ends[state[1]]
        state[0] += first <= second
        state[1] += second <= first
        cut = first == second
        if cut.any():
            groups.append(state[:, cut][[2, 0, 3, 1]])
            state[2:4, cut] = state[:2, cut]
            going = state[0] < state[4]
            if not going.all():
                state = state[:, going]
    groups = np.concatenate(groups, axis=1)
    order = np.full(len(first_ends), -1)
    order[groups[0]] = np.arange(groups.shape[1])
    return groups[:, order[order >= 0]]


def ids_in_groups(ids: np.ndarray, start: np.ndarray, stop: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Different ids of each group, one group after another, how often each occurs there, and
    how many there are in each group."""
    sizes = stop - start
    group = np.repeat(np.arange(len(start)), sizes)
    at = np.arange(len(group)) - np.repeat(np.cumsum(sizes) - sizes, sizes) + start[group]
    found, times = np.unique(group * IDS + ids[at], return_counts=True)
    return found % IDS, times, np.bincount(found // IDS, minlength=len(start))


def link_ids(first: np.ndarray, second: np.ndarray, groups: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Linked pairs of ids, the group of each and how many links it stands for.

    Equal ids of a group are counted before they are paired, so a long run of one sign that
    the tokenizers cut differently gives few pairs.
    """
    single = (groups[1] - groups[0] == 1) & (groups[3] - groups[2] == 1)
    pairs = first[groups[0, single]] * IDS + second[groups[2, single]]
    others = np.flatnonzero(~single)
    a, a_times, a_sizes = ids_in_groups(first, *groups[:2, others])
    b, b_times, b_sizes = ids_in_groups(second, *groups[2:, others])
    sizes = a_sizes * b_sizes
    group = np.repeat(np.arange(len(others)), sizes)
    within = np.arange(len(group)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    a_at = (np.cumsum(a_sizes) - a_sizes)[group] + within // b_sizes[group]
    b_at = (np.cumsum(b_sizes) - b_sizes)[group] + within % b_sizes[group]
    return (np.concatenate([pairs, a[a_at] * IDS + b[b_at]]), np.concatenate([np.flatnonzero(single), others[group]]),
            np.concatenate([np.ones(len(pairs), np.int64), a_times[a_at] * b_times[b_at]]))


def write_groups(first: np.ndarray, second: np.ndarray, groups: np.ndarray, tables: tuple[TokenTable, TokenTable],
                 starts: np.ndarray) -> list[str]:
    """Each document's groups as text: ids joined by commas, both sides by a bar, groups by
    semicolons.  ``starts`` are the documents' places among the tokens of both sequences."""
    written = np.empty(len(first) + len(second), object)
    for ids, start, stop, before, table in ((first, groups[0], groups[1], groups[2], tables[0]),
                                            (second, groups[2], groups[3], groups[1], tables[1])):
        at, group = np.arange(len(ids)), np.repeat(np.arange(len(start)), stop - start)
        ends = at + 1 == stop[group]
        written[at + before[group]] = table.written[ids + ends * len(table.spelled)]
    return ["".join(written[a:b])[:-1] for a, b in zip(starts[:-1], starts[1:], strict=True)]


DOCUMENT = {"doc": "string", "n_a": "long", "n_b": "long", "n_groups": "long", "n_links": "long",
            "groups_sha256": "string", "groups": "string"}
PACKED = {"doc_links": "int", "place": "int", "links": "long", "pair": "long", "held": "long"}


def align_block(docs: list, texts: list[str], files: tuple[str, str], with_groups: bool) -> dict[str, np.ndarray]:
    """Align some documents: a list per column of ``DOCUMENT``, and their links packed.

    ``pair`` holds the block's linked pairs and ``held`` the documents that link each.
    ``place`` and ``links`` hold, document by document, the places of its pairs there and
    their numbers of links; ``doc_links`` says how many belong to each document.
    """
    tokenizer, first_table, pieces, second_table = load_tokenizers(*files)
    first, second = [], []
    spaced = [" " + text if text else "" for text in texts]
    for text, b in zip(spaced, pieces.encode(texts, num_threads=1), strict=True):
        a, b, spelled = np.array(tokenizer.encode_ordinary(text), np.int64), np.array(b, np.int64), text.encode()
        same = bool(text) and first_table.spells(a, spelled) and second_table.spells(b, spelled)
        first.append(a if same else a[:0])
        second.append(b if same else b[:0])
    first_starts, second_starts = (np.cumsum([0, *map(len, ids)]) for ids in (first, second))
    first, second = np.concatenate(first), np.concatenate(second)
    groups = cut_groups(np.cumsum(first_table.lengths[first]), np.cumsum(second_table.lengths[second]), first_starts,
                        second_starts)
    owner = np.searchsorted(first_starts, groups[0], "right") - 1
    pairs, group, times = link_ids(first, second, groups)
    pair, place = np.unique(pairs, return_inverse=True)
    by_document = owner[group] * len(pair) + place
    found, links = np.unique(by_document, return_counts=True)
    several = times > 1
    np.add.at(links, np.searchsorted(found, by_document[several]), times[several] - 1)
    owner_of_pair, place = np.divmod(found, max(len(pair), 1))
    written = write_groups(first, second, groups, (first_table, second_table), first_starts + second_starts)

    def per_document(owners: np.ndarray, weights: np.ndarray | None = None) -> np.ndarray:
        return np.bincount(owners, weights, len(docs)).astype(np.int64)

    return {"doc": docs, "n_a": np.diff(first_starts), "n_b": np.diff(second_starts), "n_groups": per_document(owner),
            "n_links": per_document(owner_of_pair, links),
            "groups_sha256": [hashlib.sha256(x.encode()).hexdigest() if x else "" for x in written],
            "groups": written if with_groups else [None] * len(docs), "doc_links": per_document(owner_of_pair),
            "place": place, "links": links, "pair": pair, "held": np.bincount(place, minlength=len(pair))}


def align_tokens(docs: DataFrame, byte_level: str, pieces: str, with_groups: bool = False, id_column: str = "doc_id",
                 text_column: str = "text") -> tuple[DataFrame, DataFrame]:
    """Align a byte-level tokenizer (a) with a SentencePiece model (b) over whole texts.

    Both are the paths of files that every executor can read.  Each text is read with one
    space before it; names of special tokens in it are plain text.  Returns two tables:

    - per document: the id column, ``n_a`` and ``n_b`` (tokens), ``n_groups``, ``n_links``,
      ``n_best`` (links to the token that ``a``'s token is linked with in most documents,
      ties included), ``count_sum`` (documents that hold a link's pair, summed over links),
      ``groups_sha256`` and, if asked for, ``groups`` (``a1,a2|b1;a3|b2,b3``).
    - per linked pair: ``a_id``, ``b_id``, ``documents`` and ``best``.

    A text that is null or empty, or that a tokenizer does not spell byte for byte, has no
    tokens: its counts are zero and its hash is empty.  Ids may be null or repeated; each row
    counts as a document.  Other input columns are left out.
    """
    ensure_checkpoint_dir(docs.sparkSession)

    def aligned(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        number = TaskContext.get().partitionId() << 32
        for batch in batches:
            for _, some in batch.groupby(batch["text"].str.len().cumsum() // BLOCK_CHARS, sort=False):
                found = align_block(some["doc"].tolist(), some["text"].tolist(), (byte_level, pieces), with_groups)
                yield pd.DataFrame({"block": [number]} | {name: [values] for name, values in found.items()})
                number += 1

    def summed(block: pd.DataFrame) -> pd.DataFrame:
        row = block.iloc[0]
        found = pd.DataFrame({name: row[name] for name in DOCUMENT})
        owner = np.repeat(np.arange(len(found)), row["doc_links"])
        for name in ("best", "count"):
            known = np.zeros(len(owner)) if row[name] is None else row[name][row["place"]] * row["links"]
            total = np.zeros(len(found), np.int64)
            np.add.at(total, owner, known.astype(np.int64))
            found[name] = total
        return found

    # As text, since pandas turns whole numbers beside nulls into floating ones.
    rows = docs.select(F.col(id_column).cast("string").alias("doc"), F.coalesce(text_column, F.lit("")).alias("text"))
    columns = ", ".join(f"{name} array<{kind}>" for name, kind in (DOCUMENT | PACKED).items())
    blocks = rows.mapInPandas(aligned, f"block long, {columns}").checkpoint()
    first_id = F.shiftright("pair", 32)
    pairs = (blocks.select(F.explode(F.arrays_zip("pair", "held")).alias("x")).groupBy("x.pair")
             .agg(F.sum("x.held").alias("count"))
             .withColumn("best", F.col("count") == F.max("count").over(Window.partitionBy(first_id))))
    known = (blocks.select("block", F.posexplode("pair").alias("at", "pair")).join(pairs, "pair").groupBy("block")
             .agg(F.sort_array(F.collect_list(F.struct("at", "count", F.col("best").cast("long").alias("best"))))
                  .alias("known"))
             .select("block", "known.count", "known.best"))
    result = (blocks.drop("pair", "held").join(known, "block", "left").groupBy("block")
              .applyInPandas(summed, ", ".join(f"{name} {kind}" for name, kind in
                                               (DOCUMENT | {"best": "long", "count": "long"}).items())))
    return result.select(
        F.col("doc").cast(docs.schema[id_column].dataType).alias(id_column), "n_a", "n_b", "n_groups", "n_links",
        F.col("best").alias("n_best"), F.col("count").alias("count_sum"), "groups_sha256",
        *["groups"] * with_groups), pairs.select(
        first_id.alias("a_id"), F.col("pair").bitwiseAND(IDS - 1).alias("b_id"), F.col("count").alias("documents"),
        "best")
