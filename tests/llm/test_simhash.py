"""SimHash groups against a comparison of all pairs."""

from __future__ import annotations

import random

import numpy as np
import xxhash
from pyspark.sql import functions as F

from llm_rows import prose
from tidemart.llm import simhash
from tidemart.llm.components import connected_components


def groups(nodes, linked):
    least = {n: n for n in nodes}
    moved = True
    while moved:
        moved = False
        for a, b in linked:
            low = min(least[a], least[b])
            moved |= least[a] != low or least[b] != low
            least[a] = least[b] = low
    return least


def slow_fingerprint(text):
    words = "".join(c.lower() if c.isascii() else c for c in text or "").encode().split()
    shingles = [b" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_matches_all_pairs(documents):
    rows = []
    for i in range(40):
        words = prose(i % 8, 300).split()
        if i % 3:
            words[i] = "changed"
        rows.append((i, " ".join(words)))
    rows += [(50, None), (51, ""), (52, "one"), (53, "ÉCOLE Two"), (54, "École two"), (55, " one\n"), (56, rows[3][1])]
    got = {r.doc_id: r for r in simhash.simhash_groups(documents(rows)).collect()}
    prints = {i: slow_fingerprint(t) for i, t in rows}
    assert {i: int(r.fingerprint, 16) for i, r in got.items()} == prints
    near = [(a, b) for a in prints for b in prints if a < b and (prints[a] ^ prints[b]).bit_count() <= 3]
    assert {i: r.component_id for i, r in got.items()} == groups(prints, near)
    assert any(prints[a] != prints[b] for a, b in near)


def test_close_fingerprints_of_every_kind(spark):
    """Chains, dense clusters and copies, with fingerprints made up for the test."""
    draw = random.Random(3)
    values = []
    for _ in range(40):
        value = draw.getrandbits(64)
        for _ in range(draw.randrange(12)):
            values.append(value)
            for _ in range(draw.randrange(5)):
                value ^= 1 << draw.randrange(64)
    rows = [(i, v - (v >> 63 << 64)) for i, v in enumerate(values)]
    found = simhash.near_duplicates(spark.createDataFrame(rows, "id long, bits long"), 3).collect()
    near = [(a, b) for a in range(len(values)) for b in range(a) if (values[a] ^ values[b]).bit_count() <= 3]
    assert {r.id: r.component_id for r in found} == groups(range(len(values)), near)


def test_missing_and_repeated_ids_and_empty_table(documents):
    docs = documents([(None, prose(1, 30)), (None, prose(2, 30)), (5, prose(1, 30)), (5, prose(3, 30))])
    docs = docs.withColumnRenamed("lang", "bits")
    got = sorted((str(r.doc_id), str(r.component_id)) for r in simhash.simhash_groups(docs).collect())
    assert got == [("5", "5"), ("5", "5"), ("None", "5"), ("None", "None")]
    assert simhash.simhash_groups(docs.limit(0)).count() == 0


def test_components_of_a_long_chain_and_a_star(spark):
    draw = np.random.default_rng(1).permutation(400).tolist()
    chain = list(zip(draw[:200], draw[1:201], strict=True))
    star = [(1000, n) for n in range(1001, 1300)]
    got = connected_components(spark.createDataFrame(chain + star + [(7000, 7000)], "a long, b long"))
    want = groups({n for pair in chain + star for n in pair}, chain + star)
    assert {r.node: r.component for r in got.where(F.col("node") != F.col("component")).collect()} == {
        n: c for n, c in want.items() if n != c}
