"""Near-duplicate embeddings by cosine similarity.

Signs of randomly rotated vectors put similar vectors into the same shards, several times
over, so vectors are compared within small shards only.  There each vector has a binary
code (the signs after one more random rotation) and a stored correction factor.  Together
they estimate its inner product with any other vector without bias, and with a bound on
the error.  Only pairs that the bound cannot rule out are computed exactly.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemart.llm.components import connected_components, spread_join, unite
from tidemart.session import ensure_checkpoint_dir

LAST = 2**63 - 1               # stands for a missing id
SHARD_ROWS = 50                # rows of unrelated vectors that a shard should hold
TILE_ROWS = 1000               # rows of a large shard compared at once
ERROR_WIDTH = 5.0              # estimates may be off by so many standard deviations
SEED = 20_11


def rotation(dimensions: int, seed: int) -> np.ndarray:
    """A random orthogonal matrix."""
    square = np.random.default_rng(seed).standard_normal((dimensions, dimensions))
    return np.linalg.qr(square)[0]


def plan_shards(rows: int, similarity: float, recall: float) -> tuple[int, int]:
    """Sign bits per shard key, so that shards stay small as the table grows, and how many
    keys each vector needs for pairs at the threshold to meet with this probability."""
    bits = max(4, math.ceil(math.log2(max(rows, 1) / SHARD_ROWS)))
    agree = (1 - math.acos(similarity) / math.pi) ** bits
    return bits, math.ceil(math.log(1 - recall) / math.log(1 - agree))


def shard_keys(vectors: np.ndarray, bits: int, keys: int) -> np.ndarray:
    """One row of shard keys per vector."""
    planes = np.random.default_rng(SEED).standard_normal((vectors.shape[1], bits * keys))
    signs = (vectors @ planes > 0).reshape(len(vectors), keys, bits)
    return signs @ (1 << np.arange(bits, dtype=np.int64))


def similar_pairs(left: np.ndarray, right: np.ndarray, similarity: float) -> tuple[np.ndarray, np.ndarray]:
    """Index pairs of unit vectors with at least this cosine."""
    size = left.shape[1]
    turn = rotation(size, SEED + size)
    turned = (left @ turn).astype(np.float32)
    codes = np.where(turned > 0, np.float32(1), np.float32(-1)) / np.float32(math.sqrt(size))
    factor = np.einsum("ij,ij->i", codes, turned)[:, None]
    estimate = codes @ (right @ turn).astype(np.float32).T / factor
    error = ERROR_WIDTH * np.sqrt(np.maximum(1 - factor**2, 0)) / factor / math.sqrt(max(size - 1, 1))
    a, b = np.nonzero(estimate + error + 1e-4 >= similarity)
    near = np.einsum("ij,ij->i", left[a], right[b]) >= similarity
    return a[near], b[near]


def compare_shard(rows: pd.DataFrame, similarity: float, kind: str) -> pd.DataFrame | None:
    """Links between the distinct vectors of one shard (or one tile of it), leaving out
    pairs that an earlier shard key brings together."""
    vectors = np.frombuffer(b"".join(rows["vector"]), kind).reshape(len(rows), -1).astype(np.float64)
    vectors /= np.abs(vectors).max(axis=1, keepdims=True)
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    keys = np.frombuffer(b"".join(rows["keys"]), np.int64).reshape(len(rows), -1)
    part, at = rows["part"].to_numpy(), int(rows["at"].iloc[0])
    one, two = np.flatnonzero(part == part.min()), np.flatnonzero(part == part.max())
    if rows["crossed"].iloc[0] and part.min() == part.max():
        return None
    a, b = similar_pairs(vectors[one], vectors[two], similarity)
    a, b = one[a], two[b]
    new = (a < b if part.min() == part.max() else True) & ~(keys[a, :at] == keys[b, :at]).any(axis=1)
    a, b = a[new], b[new]
    if not len(a):
        return None
    copies = rows["copies"].to_numpy()
    links = np.bincount(a, copies[b], len(rows)) + np.bincount(b, copies[a], len(rows))
    root = np.arange(len(rows))
    unite(root, a, b)
    linked, nodes = links > 0, rows["node"].to_numpy()
    return pd.DataFrame({"a": nodes[linked], "b": nodes[root[linked]], "links": links[linked].astype(np.int64)})


def embedding_groups(vectors: DataFrame, similarity: float = 0.9, recall: float = 0.99,
                     id_column: str = "vec_id", vector_column: str = "embedding") -> DataFrame:
    """Link vectors whose cosine is at least ``similarity`` and group what links reach.

    ``recall`` is the probability of finding a pair that lies right at the threshold;
    closer pairs are found more surely, and no pair below the threshold is linked.  Returns
    one row per input row: the id column, ``n_links`` (other rows linked directly),
    ``component_id`` (the least id reachable) and ``kept`` (true for that row).  Rows whose
    vector is null, empty, zero or has a missing or non-finite component link with nothing,
    nor do vectors of different lengths.  A null id counts as larger than all others.
    Other input columns are left out.
    """
    ensure_checkpoint_dir(vectors.sparkSession)
    element = vectors.schema[vector_column].dataType.elementType.typeName()
    kind = "<f4" if element == "float" else "<f8"
    finite = F.forall("v", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    value = F.col(vector_column) if element == "float" else F.col(vector_column).cast("array<double>")
    rows = (vectors.select(F.coalesce(F.col(id_column).cast("long"), F.lit(LAST)).alias("id"), value.alias("v"))
            .withColumn("v", F.when(finite & F.exists("v", lambda x: x != 0), F.col("v")))
            .withColumn("node", F.when(F.col("v").isNotNull(), F.xxhash64("v"))))
    classes = (rows.where("v IS NOT NULL").groupBy("node").agg(
        F.first("v").alias("v"), F.count("*").alias("copies"), F.min("id").alias("first")).checkpoint())
    bits, keys = plan_shards(classes.count(), similarity, recall)

    def keyed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for size, some in batch.groupby(batch["v"].map(len)):
                found = np.stack(some["v"].to_numpy())
                numbers = shard_keys(found.astype(np.float64), bits, keys)
                yield pd.DataFrame({"node": some["node"], "copies": some["copies"], "size": size,
                                    "vector": [v.astype(kind).tobytes() for v in found],
                                    "numbers": list(numbers), "keys": [k.tobytes() for k in numbers]})

    def compared(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        parts = list(batches)
        for _, shard in pd.concat(parts).groupby(["shard", "tile"], sort=False) if parts else ():
            if len(shard) > 1 and (links := compare_shard(shard, similarity, kind)) is not None:
                yield links

    # Large shards are cut into parts, and each pair of parts is compared as one tile.
    placed = (classes.select("node", "copies", "v")
              .mapInPandas(keyed, "node long, copies long, size int, vector binary, numbers array<long>, keys binary")
              .select("*", F.posexplode("numbers").alias("at", "number"))
              .withColumn("shard", F.xxhash64("size", "at", "number")).drop("numbers", "number", "size"))
    large = (placed.groupBy("shard").count().where(F.col("count") > TILE_ROWS)
             .select("shard", F.ceil(F.col("count") / TILE_ROWS).cast("int").alias("parts")))
    part, other = F.col("part"), F.col("other")
    tiles = (placed.join(large, "shard", "left").withColumn("parts", F.coalesce("parts", F.lit(1)))
             .withColumn("part", F.pmod("node", "parts").cast("int"))
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
             .withColumn("tile", F.least(part, other) * F.col("parts") + F.greatest(part, other))
             .withColumn("crossed", part != other).drop("parts", "other"))
    links = tiles.repartition("shard", "tile").mapInPandas(compared, "a long, b long, links long").checkpoint()
    groups = connected_components(links.select("a", "b"))
    classes = (classes.drop("v").join(links.groupBy("a").agg(F.sum("links").alias("links")).withColumnRenamed("a", "node"),
                                      "node", "left")
               .join(groups, "node", "left").withColumn("component", F.coalesce("component", "node")).checkpoint())
    # Only ids and hashes from here on.
    rows = rows.select("id", "node").checkpoint()
    total = rows.count()
    least = classes.groupBy("component").agg(F.min("first").alias("component_id"), F.count("*").alias("members"))
    found = spread_join(classes, least, "component", total).select(
        "node", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), "component_id",
        F.col("copies").alias("members"))
    joined = spread_join(rows.where("node IS NOT NULL"), found, "node", total).select("id", "n_links", "component_id")
    alone = rows.where("node IS NULL").select("id", F.lit(0).cast("long").alias("n_links"), F.col("id").alias("component_id"))
    return joined.union(alone).select(
        F.nullif(F.col("id"), F.lit(LAST)).alias(id_column), "n_links",
        F.nullif(F.col("component_id"), F.lit(LAST)).alias("component_id"),
        (F.col("id") == F.col("component_id")).alias("kept"))
