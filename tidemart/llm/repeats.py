"""Find every repeated window of a fixed length in a corpus, exactly.

A window is ``length`` consecutive symbols (words, bytes) of one document.  Naming
every window of a corpus would move many times its size, so the search runs in two
rounds, each of them one shuffle of packed arrays:

1. Every window has an *anchor*: a position inside it that its own content selects.
   Neighbouring windows share anchors, so a document has few.  Equal windows have
   equal anchors.  An anchor whose surroundings (all windows that it serves) are found
   elsewhere settles all those windows at once; an anchor whose content is found
   nowhere else settles them as unique.
2. What is left lies at the edges of repeated passages.  There each window gets a
   name of its own, and equal names decide.

Rows are collapsed per batch before each shuffle, so that a passage held by a third of
all documents sends one entry per batch, not one per document.  Names are 64-bit
hashes.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemart.session import ensure_checkpoint_dir

SETTLE, WHOLE, OPEN = 0, 1, 2   # kinds of packed rows: to be compared; repeated; to be named
SEEN, CROWDED = 1, 2            # flags of an entry: it has a copy; its anchor has more surroundings
SHARE = 4                       # buckets of entries for each bucket of findings, which are smaller
CROWD = 4                       # surroundings of one anchor that a batch sends singly
PORTION = 4 << 20               # bytes of text whose entries are held at once
SEGMENT = 1 << 20               # windows of a long document handled at once
POSITION = np.uint64((1 << 24) - 1)
LAST = 2**63 - 1               # stands for a missing id
MAX = np.uint64(2**64 - 1)

COLUMNS = {"anchors": np.uint64, "names": np.uint64, "ids": np.int64, "flags": np.uint8,
           "keys": np.int64, "starts": np.uint32, "sizes": np.uint32}
PACKED = "bucket int, kind int, " + ", ".join(f"{c} binary" for c in COLUMNS)
FINDINGS = "key long, starts binary, sizes binary"
FILTER_BITS = 1 << 23


@dataclass(frozen=True)
class Scheme:
    """How documents turn into symbols and anchors.

    ``symbols(text)`` gives a 64-bit number per symbol, ``priorities(symbols)`` one per
    position: the anchor of the window at ``i`` is the least priority among positions
    ``i + first`` to ``i + last``.  ``names(symbols, starts)`` names the windows at these
    starts.  ``earlier_only``: a window counts as repeated only
    in documents with a larger id than the first that holds it.
    """
    length: int
    first: int
    last: int
    symbols: Callable[[bytes], np.ndarray]
    priorities: Callable[[np.ndarray], np.ndarray]
    names: Callable[[np.ndarray, np.ndarray], np.ndarray]
    earlier_only: bool


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit numbers so that all their bits depend on all bits."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


class Names:
    """Names of substrings of one symbol sequence, from its polynomial prefix sums."""

    BASE = 0x9E3779B97F4A7C15
    powers = np.ones(1, np.uint64)
    inverses = np.ones(1, np.uint64)

    def __init__(self, symbols: np.ndarray):
        n = len(symbols)
        if n >= len(Names.powers):
            steps = np.ones(n + n // 2 + 2, np.uint64)
            steps[1:] = np.uint64(self.BASE)
            Names.powers = np.cumprod(steps)
            steps[1:] = np.uint64(pow(self.BASE, -1, 2**64))
            Names.inverses = np.cumprod(steps)
        self.sums = np.concatenate([[np.uint64(0)], np.cumsum(symbols * Names.powers[:n])])

    def __call__(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix((self.sums[ends] - self.sums[starts]) * Names.inverses[starts]
                   + (ends - starts).astype(np.uint64))

    def all_of(self, length: int) -> np.ndarray:
        """The names of every substring of this length, by start."""
        sums = self.sums
        return mix((sums[length:] - sums[:-length]) * Names.inverses[:len(sums) - length]
                   + np.uint64(length))


def sliding_min(x: np.ndarray, width: int) -> np.ndarray:
    """The least of each ``width`` neighbouring values."""
    count = len(x) - width + 1
    blocks = np.concatenate([x, np.full(-len(x) % width, MAX)]).reshape(-1, width)
    before = np.minimum.accumulate(blocks, axis=1).ravel()
    after = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(after[:count], before[width - 1:width - 1 + count])


def anchored(symbols: np.ndarray, scheme: Scheme):
    """Anchor, surroundings' name, first window and number of windows, per anchor."""
    names, n = Names(symbols), len(symbols)
    priorities = scheme.priorities(symbols)
    places = np.arange(len(priorities), dtype=np.uint64) & POSITION
    ranked = (priorities & ~POSITION) | places
    ranked[priorities == MAX] = MAX
    for begin in range(0, n - scheme.length + 1, SEGMENT):
        end = min(begin + SEGMENT, n - scheme.length + 1)
        least = sliding_min(ranked[begin + scheme.first:end + scheme.last],
                            scheme.last - scheme.first + 1)
        starts = np.flatnonzero(np.concatenate([[True], least[1:] != least[:-1]]))
        sizes = np.diff(np.append(starts, len(least)))
        starts = starts + begin
        low = starts + scheme.first
        at = low + (((least[starts - begin] & POSITION).astype(np.int64) - low) & int(POSITION))
        yield (priorities[at], names(starts, starts + sizes + scheme.length - 1), starts, sizes)


def portions(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Cut batches so that each holds texts of bounded total length (or one long text)."""
    for batch in batches:
        size = np.cumsum(batch["text"].map(len)) // PORTION
        for _, some in batch.groupby(size.to_numpy(), sort=False):
            yield some


def _groups(*sorted_columns: np.ndarray) -> np.ndarray:
    """The number of each row's group, for rows sorted by these columns."""
    new = np.zeros(len(sorted_columns[0]), np.int64)
    for c in sorted_columns:
        new[1:] |= c[1:] != c[:-1]
    return np.cumsum(new)


def _compare(entries: dict, earlier_only: bool):
    """Sort entries by anchor and name.  Tell which are repeated, which stand for their
    group in later comparisons, and which share their anchor with other groups."""
    e = entries
    order = np.lexsort((e["starts"], e["keys"], e["ids"], e["names"], e["anchors"]))
    e = {c: v[order] for c, v in e.items()}
    group, anchor = _groups(e["anchors"], e["names"]), _groups(e["anchors"])
    first = np.flatnonzero(np.diff(group, prepend=-1))
    if earlier_only:
        repeated = e["ids"] > e["ids"][first][group]
        stands = ~repeated
    else:
        seen = np.logical_or.reduceat(e["flags"] & SEEN > 0, first)
        repeated = (seen | (np.bincount(group) > 1))[group]
        stands = np.zeros(len(group), bool)
        stands[first] = True
    return e, repeated, stands, np.bincount(anchor[first])[anchor], anchor


def _runs(keys, starts, sizes):
    """Join windows that follow each other in one document."""
    order = np.lexsort((starts, keys))
    keys, starts, sizes = keys[order], starts[order].astype(np.int64), sizes[order].astype(np.int64)
    new = np.ones(len(keys), bool)
    new[1:] = (keys[1:] != keys[:-1]) | (starts[1:] != starts[:-1] + sizes[:-1])
    first = np.flatnonzero(new)
    sizes = np.add.reduceat(sizes, first) if len(first) else sizes
    return {"keys": keys[first], "starts": starts[first].astype(np.uint32),
            "sizes": sizes.astype(np.uint32)}


def _packed(kind: int, to: np.ndarray, columns: dict) -> Iterator[dict]:
    """One row per bucket that holds its entries as arrays."""
    to = to.astype(np.int64)
    order = np.argsort(to, kind="stable")
    edges = np.flatnonzero(np.diff(to[order], prepend=-1, append=-1))
    columns = {c: v[order] for c, v in columns.items()}
    for a, b in zip(edges[:-1], edges[1:], strict=True):
        yield {"bucket": int(to[order[a]]), "kind": kind,
               **{c: columns[c][a:b].tobytes() if c in columns else b"" for c in COLUMNS}}


def _found(buckets: int, kind: int, keys: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> Iterator[dict]:
    """Rows with the runs of these windows, dealt by document to every ``SHARE``-th bucket.

    Each task sends a row to each of these buckets, so few buckets keep the rows few.
    """
    runs = _runs(keys, starts, sizes)
    return _packed(kind, mix(runs["keys"].view(np.uint64)) % np.uint64(buckets // SHARE) * np.uint64(SHARE), runs)


def _condense(entries: dict, buckets: int, earlier_only: bool) -> pd.DataFrame:
    """Settle what one batch can settle by itself; send one entry for each group, and
    one for an anchor with many groups."""
    rows: list[dict] = []
    if len(entries["keys"]):
        e, repeated, stands, groups, anchor = _compare(entries, earlier_only)
        crowd = groups > CROWD
        send = stands & (~crowd | (np.diff(anchor, prepend=-1) > 0))
        e["flags"] = (SEEN * repeated + CROWDED * crowd).astype(np.uint8)
        rows += _packed(SETTLE, e["anchors"][send] % np.uint64(buckets), {c: v[send] for c, v in e.items()})
        for kind, chosen in ((WHOLE, repeated & ~send), (OPEN, crowd & stands & ~send)):
            rows += _found(buckets, kind, *(e[c][chosen] for c in ("keys", "starts", "sizes")))
    return pd.DataFrame(rows, columns=["bucket", "kind", *COLUMNS])


def _entries(parts: list[tuple]) -> dict:
    """Entries of a batch from (anchors, names, starts, sizes, key, id) of its documents."""
    anchors, names, starts, sizes, keys, ids = zip(*parts, strict=True) if parts else [()] * 6
    each = [len(a) for a in anchors]
    whole = {"anchors": anchors, "names": names, "starts": starts, "sizes": sizes}
    whole = {c: np.concatenate(v).astype(COLUMNS[c]) if v else np.empty(0, COLUMNS[c])
             for c, v in whole.items()}
    return whole | {"keys": np.repeat(np.array(keys, np.int64), each),
                    "ids": np.repeat(np.array(ids, np.int64), each),
                    "flags": np.zeros(len(whole["starts"]), np.uint8)}


def covered(starts: bytes | None, sizes: bytes | None, length: int, reach: int) -> np.ndarray:
    """Mark the positions below ``length`` that lie in windows of these runs; each
    window covers ``reach`` positions."""
    edges = np.zeros(length + 1, np.int64)
    begin = np.frombuffer(starts or b"", np.uint32).astype(np.int64)
    np.add.at(edges, begin, 1)
    np.add.at(edges, begin + np.frombuffer(sizes or b"", np.uint32) + reach - 1, -1)
    return np.cumsum(edges[:-1]) > 0


def _gathered(rows: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """One row per document with all its runs."""
    parts = list(rows)
    columns = ("keys", "starts", "sizes")
    runs = _runs(*(np.frombuffer(b"".join(b"".join(p[c]) for p in parts), COLUMNS[c]) for c in columns))
    keys = runs["keys"]
    edges = np.flatnonzero(np.diff(_groups(keys), prepend=-1, append=-1)).tolist() if len(keys) else [0]
    pairs = list(zip(edges[:-1], edges[1:], strict=True))
    yield pd.DataFrame({"key": keys[edges[:-1]], **{c: [runs[c][a:b].tobytes() for a, b in pairs]
                                                    for c in ("starts", "sizes")}})


def _with_findings(docs: DataFrame, findings: DataFrame, buckets: int, others: bool) -> DataFrame:
    """Add each document's packed findings as ``starts`` and ``sizes``; ``others``: keep
    documents without.

    A bitmap of fixed size sorts out most documents without findings before the join, so
    their texts are not shuffled.  A full bitmap only costs time.
    """
    spans = (findings.repartitionById(buckets // SHARE, F.expr(f"int(bucket div {SHARE})"))
             .mapInPandas(_gathered, FINDINGS).checkpoint())
    words = (spans.selectExpr(f"pmod(key, {FILTER_BITS}) AS place")
             .groupBy(F.expr("int(place div 64)").alias("word"))
             .agg(F.expr("bit_or(shiftleft(1L, int(place % 64)))").alias("bits")).toPandas())
    bitmap = np.zeros(FILTER_BITS // 64, np.uint64)
    bitmap[words["word"].to_numpy(np.int64)] = words["bits"].to_numpy(np.int64).view(np.uint64)

    @F.pandas_udf("boolean")
    def may_have(keys: pd.Series) -> pd.Series:
        at = keys.to_numpy(np.int64) % FILTER_BITS
        return pd.Series((bitmap[at // 64] >> (at % 64).astype(np.uint64)) & np.uint64(1) > 0)

    marked = docs.withColumn("marked", may_have("key"))
    found = marked.where("marked").drop("marked").join(spans, "key", "left" if others else "inner")
    if not others:
        return found
    return found.unionByName(marked.where("not marked").drop("marked"), allowMissingColumns=True)


def with_repeats(docs: DataFrame, row_id: Column, text: Column, scheme: Scheme) -> DataFrame:
    """Each row's ``id`` and ``text`` (as bytes), with the runs of its repeated windows.

    ``starts`` and ``sizes`` hold packed arrays that ``covered`` reads; they are null where no
    window is repeated.  Rows are told apart by a hash of id and text, so repeated rows and rows
    without an id are fine; a missing id counts as the largest.
    """
    buckets = SHARE * -(-int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")) // 2)
    docs = docs.select(F.xxhash64(row_id, text).alias("key"),
                       F.coalesce(row_id.cast("long"), F.lit(LAST)).alias("id"),
                       F.coalesce(text, F.lit("")).cast("binary").alias("text"))

    def anchors(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in portions(batches):
            parts = []
            for key, row, body in zip(batch["key"], batch["id"], batch["text"], strict=True):
                symbols = scheme.symbols(body)
                if len(symbols) >= scheme.length:
                    parts += ((*found, key, row) for found in anchored(symbols, scheme))
            yield _condense(_entries(parts), buckets, scheme.earlier_only)

    def windows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in portions(batches):
            parts = []
            for key, row, body, *runs in zip(*(batch[c] for c in ("key", "id", "text", "starts", "sizes")),
                                             strict=True):
                symbols = scheme.symbols(body)
                starts = np.flatnonzero(covered(*runs, len(symbols), 1))
                if len(starts):
                    names = scheme.names(symbols, starts)
                    same = np.zeros(len(starts), np.uint64)
                    parts.append((names, same, starts, same + np.uint64(1), key, row))
            yield _condense(_entries(parts), buckets, scheme.earlier_only)

    def settle(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held = {c: [] for c in COLUMNS}
        for batch in batches:
            ready = batch["kind"] != SETTLE
            if ready.any():
                yield batch[ready]
            for c, kept in held.items():
                kept.append(b"".join(batch[c][~ready]))
        entries = {c: np.frombuffer(b"".join(held.pop(c)), COLUMNS[c]) for c in COLUMNS}
        if not len(entries["keys"]):
            return
        e, repeated, stands, groups, anchor = _compare(entries, scheme.earlier_only)
        crowd = np.bincount(anchor, e["flags"] & CROWDED)[anchor] > 0
        for kind, chosen in ((WHOLE, repeated), (OPEN, stands & (crowd | (groups > 1)))):
            rows = list(_found(buckets, kind, *(e[c][chosen] for c in ("keys", "starts", "sizes"))))
            yield pd.DataFrame(rows, columns=["bucket", "kind", *COLUMNS])

    ensure_checkpoint_dir(docs.sparkSession)
    first = docs.mapInPandas(anchors, PACKED).repartitionById(buckets, "bucket").mapInPandas(settle, PACKED).checkpoint()
    open_docs = _with_findings(docs, first.where(F.col("kind") == OPEN), buckets, others=False)
    second = open_docs.mapInPandas(windows, PACKED).repartitionById(buckets, "bucket").mapInPandas(settle, PACKED)
    whole = first.unionByName(second).where(F.col("kind") == WHOLE)
    return _with_findings(docs, whole, buckets, others=True).drop("key")


def restored_id(name: str) -> Column:
    """The id column under its own name, with missing ids missing again."""
    return F.nullif(F.col("id"), F.lit(LAST)).alias(name)
