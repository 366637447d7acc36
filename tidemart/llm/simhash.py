"""SimHash near-duplicates: texts whose 64-bit fingerprints differ in few bits.

Any two fingerprints within the allowed distance agree on some blocks of bits, so each
fingerprint joins one shard for every choice of blocks, and every link lies inside a
shard.  A shard is ordered by Hamming distance from a vantage point in it.  By the triangle
inequality two fingerprints can be linked only if those distances differ by no more than
the allowed number of bits, so each is compared with its neighbours in that order only.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemart.llm.components import connected_components, spread_join, unite
from tidemart.session import ensure_checkpoint_dir

SEED = 42
LAST = 2**63 - 1               # stands for a missing id
BITS = np.arange(64, dtype=np.uint64)


def fingerprint(text: bytes, shingle: int) -> int:
    """SimHash of a text's word shingles: a bit is set if over half the hashes set it."""
    words = text.lower().split()      # on bytes: lowers A-Z, splits at ASCII white space
    if not words:
        return 0
    parts = [words[i:] for i in range(shingle)] if len(words) >= shingle else [[b" ".join(words)]]
    shingles = map(b" ".join, zip(*parts, strict=False))
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(SEED)), np.uint64)
    bits = np.unpackbits(hashes.astype("<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    set_in = bits.sum(axis=0, dtype=np.int64)
    return int((np.uint64(1) << BITS[2 * set_in > len(hashes)]).sum(dtype=np.uint64))


def with_fingerprints(docs: DataFrame, row_id: Column, text: Column, shingle: int) -> DataFrame:
    """``id`` and ``bits`` (the fingerprint as a signed long) of every row."""
    def hashed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            bits = [fingerprint(t, shingle) for t in batch["text"]]
            yield pd.DataFrame({"id": batch["id"], "bits": np.array(bits, np.uint64).view(np.int64)})

    return (docs.select(F.coalesce(row_id.cast("long"), F.lit(LAST)).alias("id"),
                        F.coalesce(text, F.lit("")).cast("binary").alias("text"))
            .mapInPandas(hashed, "id long, bits long"))


def shard_masks(distance: int) -> list[int]:
    """Bit masks of which any two fingerprints within ``distance`` agree on at least one."""
    blocks = np.array_split(np.arange(64), distance + 2)
    return [sum(1 << int(bit) for block in chosen for bit in block) for chosen in combinations(blocks, 2)]


def links_in_shards(shards: np.ndarray, bits: np.ndarray, distance: int) -> tuple[np.ndarray, np.ndarray]:
    """Links within shards, as one link from each fingerprint to the least row of its group."""
    order = np.lexsort((bits, shards))
    shards, bits = shards[order], bits[order]
    first = np.flatnonzero(np.concatenate([[True], shards[1:] != shards[:-1]]))
    vantage = np.repeat(bits[first], np.diff(np.append(first, len(bits))))
    away = np.bitwise_count(bits ^ vantage).astype(np.int16)
    order = np.lexsort((away, shards))
    shards, bits, away = shards[order], bits[order], away[order]
    root, near, step = np.arange(len(bits)), np.arange(len(bits)), 0
    while len(near):
        step += 1
        near = near[near + step < len(bits)]
        other = near + step
        near = near[(shards[near] == shards[other]) & (away[other] - away[near] <= distance)]
        linked = near[np.bitwise_count(bits[near] ^ bits[near + step]) <= distance]
        unite(root, linked, linked + step)
    tied = np.flatnonzero(root != np.arange(len(root)))
    return bits[tied], bits[root[tied]]


def near_duplicates(fingerprints: DataFrame, distance: int) -> DataFrame:
    """Group stored rows of ``id`` and ``bits`` whose fingerprints are linked, directly or not."""
    def linked(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows = pd.concat([pd.DataFrame({"shard": [], "bits": []}, dtype=np.int64), *batches])
        a, b = links_in_shards(rows["shard"].to_numpy(np.int64), rows["bits"].to_numpy(np.int64).view(np.uint64),
                               distance)
        yield pd.DataFrame({"a": a.view(np.int64), "b": b.view(np.int64)})

    classes = fingerprints.groupBy("bits").agg(F.min("id").alias("first"), F.count("*").alias("copies"))
    shards = F.array(*[F.xxhash64(F.lit(n), F.col("bits").bitwiseAND(F.lit(m - (m >> 63 << 64))))
                       for n, m in enumerate(shard_masks(distance))])
    links = (classes.select("bits", F.explode(shards).alias("shard")).repartition("shard")
             .mapInPandas(linked, "a long, b long"))
    groups = connected_components(links).withColumnRenamed("node", "bits")
    classes = (classes.join(groups, "bits", "left").withColumn("component", F.coalesce("component", "bits"))
               .checkpoint())
    total = fingerprints.count()
    least = classes.groupBy("component").agg(F.min("first").alias("component_id"), F.count("*").alias("members"))
    found = spread_join(classes, least, "component", total).select("bits", "component_id", F.col("copies").alias("members"))
    return spread_join(fingerprints, found, "bits", total)


def simhash_groups(docs: DataFrame, shingle: int = 3, distance: int = 3, id_column: str = "doc_id",
                   text_column: str = "text") -> DataFrame:
    """Fingerprint every text and group those within ``distance`` bits of each other.

    Texts are lower-cased (A-Z), split at ASCII white space and hashed by ``shingle``-word
    sequences, repeats included; a shorter text is one sequence, and one without words
    (null, empty) has fingerprint zero.  Returns one row per input row: the id column,
    ``fingerprint`` (16 hex digits) and ``component_id``, the least id that links reach.
    Rows may share an id; a null id counts as larger than all others.  Other input columns
    are left out.
    """
    # A reliable copy: fingerprints cost far more than they take up, and three steps read them.
    found = with_fingerprints(docs, F.col(id_column), F.col(text_column), shingle)
    ensure_checkpoint_dir(docs.sparkSession)
    return near_duplicates(found.checkpoint(), distance).select(
        F.nullif(F.col("id"), F.lit(LAST)).alias(id_column),
        F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"),
        F.nullif(F.col("component_id"), F.lit(LAST)).alias("component_id"))
