"""Hard negatives for training embeddings: close rows that carry another label.

Rows are dealt into shards, and each shard becomes a cover tree.  One more coordinate
gives all of its vectors the same length, so a node is a cap on a sphere: a centre and an
angle that covers everything below it.  The angles bound the inner product of an anchor
with all rows of a node.  A search goes down level by level, leaves out nodes whose bounds
miss the wanted scores, and opens the most promising leaves first; what it returns is
computed exactly.
"""

from __future__ import annotations

import math
import pickle
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemart.session import ensure_checkpoint_dir

SHARD_ROWS = 4096              # rows of one tree, about
TILE_ROWS = 500                # anchors that search a tree together, about
LEAF_ROWS = 16                 # nodes of so few rows are not split
SHRINK = 0.75                  # radius of a child, as a share of its parent's
OPENED_ROWS = 256              # rows of leaves scored between two looks at the best scores
MOST_NORM = 2**25              # integer vectors up to this length have exact scores
QUERY = ["key", "anchor_id", "positive_id", "positive_score"]
SOUGHT = ["label", "v", "low", "high"]
NONE = np.iinfo(np.int64).min  # stands for a place without a match


@dataclass
class CoverTree:
    """Rows in tree order, and nodes level by level; a leaf holds rows ``start`` to ``stop``."""

    ids: np.ndarray
    labels: np.ndarray
    vectors: np.ndarray
    norm: float                # length of every vector with its added coordinate
    centre: np.ndarray
    angle: np.ndarray
    parent: np.ndarray
    level: np.ndarray
    leaf: np.ndarray
    start: np.ndarray
    stop: np.ndarray


def build_tree(ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray) -> CoverTree:
    whole, vectors = vectors, vectors.astype(np.float64)
    squares = np.einsum("ij,ij->i", vectors, vectors)
    norm = math.sqrt(squares.max())
    points = np.column_stack([vectors, np.sqrt(np.maximum(norm**2 - squares, 0))])
    order, nodes = np.arange(len(ids)), []
    waiting = [(0, 0, len(ids), 0)]
    while waiting:
        below = []
        for parent, start, stop, level in waiting:
            rows = order[start:stop]
            distances = apart(points[rows], points[rows[0]], norm)
            radius = distances.max()
            leaf = stop - start <= LEAF_ROWS or radius <= norm * 1e-6
            nodes.append((rows[0], radius, parent, level, leaf, start, stop))
            if leaf:
                continue
            # The node's centre comes first, so the farthest row never joins the first child.
            near, number = distances <= radius * SHRINK, len(nodes) - 1
            while True:
                child, rows = rows[near], rows[~near]
                order[start:start + len(child)] = child
                below.append((number, start, start + len(child), level + 1))
                start += len(child)
                if not len(rows):
                    break
                near = apart(points[rows], points[rows[0]], norm) <= radius * SHRINK
                near[0] = True
        waiting = below
    centre, radius, parent, level, leaf, start, stop = map(np.array, zip(*nodes, strict=True))
    angle = 2 * np.arcsin(np.minimum(radius / (2 * norm), 1)) if norm else np.zeros(len(nodes))
    place = np.empty_like(order)
    place[order] = np.arange(len(order))
    return CoverTree(ids[order], labels[order], whole[order], norm, place[centre], angle, parent, level, leaf,
                     start, stop)


def apart(points: np.ndarray, centre: np.ndarray, norm: float) -> np.ndarray:
    """Distances to one of these points, all of which have this length."""
    return np.sqrt(np.maximum(2 * (norm**2 - points @ centre), 0))


def search(tree: CoverTree, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray, low: np.ndarray,
           high: np.ndarray, same_label: bool, keep: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The ``keep`` best rows of the tree for each query, among those with a score from its
    ``low`` to its ``high`` and with the query's own label, or with another one.

    Returns the matches' query numbers, ids and scores.
    """
    vectors, rows_at = vectors.astype(np.float64), tree.vectors.astype(np.float64)
    reach = np.linalg.norm(vectors, axis=1)[:, None] * tree.norm
    slack = reach * 1e-6 + 1e-6
    best_case = np.full((len(ids), len(tree.angle)), -np.inf)
    for level in range(tree.level.max() + 1):
        nodes = np.flatnonzero(tree.level == level)
        reached = best_case[:, tree.parent[nodes]] > -np.inf if level else np.ones((len(ids), 1), bool)
        some = reached.any(axis=0)
        nodes, reached = nodes[some], reached[:, some]
        scores = vectors @ rows_at[tree.centre[nodes]].T
        angle = np.arccos(np.clip(np.divide(scores, reach, out=np.zeros_like(scores), where=reach > 0), -1, 1))
        most = reach * np.cos(np.maximum(angle - tree.angle[nodes], 0)) + slack
        least = reach * np.cos(np.minimum(angle + tree.angle[nodes], np.pi)) - slack
        wanted = reached & (most >= low[:, None]) & (least <= high[:, None])
        best_case[:, nodes] = np.where(wanted, most, -np.inf)

    # One number holds a row's score and, for equal scores, puts smaller ids first.
    size = len(tree.ids)
    place = np.empty(size, np.int64)
    place[np.argsort(tree.ids, kind="stable")] = np.arange(size)[::-1]
    best = np.full((len(ids), keep), NONE)
    leaves = np.flatnonzero(tree.leaf)
    leaves = leaves[np.argsort(-best_case[:, leaves].max(axis=0), kind="stable")]
    rows_before = np.cumsum(tree.stop[leaves] - tree.start[leaves]) // OPENED_ROWS
    for some in np.split(leaves, np.flatnonzero(np.diff(rows_before)) + 1):
        worst = np.where(best[:, -1] == NONE, -np.inf, best[:, -1] // size)
        opened = (best_case[:, some] > -np.inf) & (best_case[:, some] >= worst[:, None])
        who = np.flatnonzero(opened.any(axis=1))
        if not len(who):
            continue
        rows = np.concatenate([np.arange(a, b) for a, b in zip(tree.start[some], tree.stop[some], strict=True)])
        scores = np.rint(vectors[who] @ rows_at[rows].T).astype(np.int64)
        fits = ((tree.labels[rows] == labels[who, None]) == same_label) & (tree.ids[rows] != ids[who, None])
        fits &= (scores >= low[who, None]) & (scores <= high[who, None])
        ranked = np.where(fits, scores * size + place[rows], NONE)
        best[who] = ~np.sort(np.partition(~np.column_stack([best[who], ranked]), keep - 1)[:, :keep])
    query, at = np.nonzero(best != NONE)
    found = best[query, at]
    by_place = np.empty(size, np.int64)
    by_place[place] = tree.ids
    return query, by_place[found % size], found // size


def hard_negatives(rows: DataFrame, anchor: Column, positives: int = 5, negatives: int = 5, low_percent: int = 80,
                   high_percent: int = 100, scale: int = 256, id_column: str = "vec_id",
                   vector_column: str = "embedding", label_column: str = "label") -> DataFrame:
    """For each anchor and each of its closest rows of the same label, find the closest rows
    of other labels whose score lies between two percentages of the positive's score.

    ``anchor`` is the condition that makes a row an anchor.  A score is the inner product of
    two vectors whose components were multiplied by ``scale`` and rounded down; equal scores
    are ordered by smaller id.  Returns ``anchor_id``, ``positive_id``, ``rank`` (from 1),
    ``negative_id``, ``positive_score`` and ``negative_score``.  Positives without such a
    negative give no row.

    Rows with a null id or label, or a vector that is null, empty or has a null or non-finite
    component, take no part.  Repeated rows count once.  Vectors of different lengths never
    meet.  Vectors too large for exact scores (longer than 2**25 after scaling) raise an error.
    Other input columns are left out.
    """
    ensure_checkpoint_dir(rows.sparkSession)
    finite = F.forall("v", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    length = F.sqrt(F.aggregate("v", F.lit(0.0), lambda total, x: total + x * x))
    usable = (rows.select(F.col(id_column).cast("long").alias("id"), F.col(label_column).alias("named"),
                          F.col(vector_column).cast("array<double>").alias("v"),
                          F.coalesce(anchor, F.lit(False)).alias("anchor"))
              .where(F.col("id").isNotNull() & F.col("named").isNotNull() & (F.size("v") > 0) & finite)
              .withColumn("v", F.transform("v", lambda x: F.floor(x * scale).cast("double")))
              .withColumn("v", F.when(length < MOST_NORM, F.col("v").cast("array<int>")).otherwise(
                  F.raise_error(F.lit("a vector is too long for exact integer scores"))))
              .select("id", F.xxhash64("named").alias("label"), "v", "anchor", F.size("v").alias("size"),
                      F.xxhash64("id", "named", "v").alias("key"))
              .dropDuplicates(["key"]).checkpoint())
    shards = max(1, math.ceil(usable.count() / SHARD_ROWS))

    def planted(shard: pd.DataFrame) -> pd.DataFrame:
        tree = build_tree(shard["id"].to_numpy(), shard["label"].to_numpy(), np.stack(shard["v"]))
        return pd.DataFrame({"size": [shard["size"].iloc[0]], "shard": [shard["shard"].iloc[0]],
                             "tree": [pickle.dumps(tree)]})

    trees = (usable.withColumn("shard", F.pmod("key", F.lit(shards)).cast("int")).groupBy("size", "shard")
             .applyInPandas(planted, "size int, shard int, tree binary").checkpoint())

    def best_rows(queries: DataFrame, same_label: bool, keep: int) -> DataFrame:
        """Search all trees with all queries, in blocks of both."""
        tiles = max(1, math.ceil(queries.count() / TILE_ROWS))

        def found(tree: pd.DataFrame, tile: pd.DataFrame) -> pd.DataFrame:
            if not len(tree) or not len(tile):
                return pd.DataFrame(columns=[*QUERY, "id", "score"])
            query = {name: np.stack(tile[name].iloc[0]) for name in [*QUERY, *SOUGHT]}
            at, ids, scores = search(pickle.loads(tree["tree"].iloc[0]), query["anchor_id"],
                                     *(query[name] for name in SOUGHT), same_label, keep)
            return pd.DataFrame({name: query[name][at] for name in QUERY} | {"id": ids, "score": scores})

        tile = F.pmod(F.xxhash64("key", "positive_id"), F.lit(tiles)).cast("int").alias("tile")
        blocks = (queries.groupBy("size", tile).agg(F.collect_list(F.struct(*QUERY, *SOUGHT)).alias("rows"))
                  .select("size", "tile", *(f"rows.{name}" for name in [*QUERY, *SOUGHT]),
                          F.explode(F.sequence(F.lit(0), F.lit(shards - 1))).alias("shard")))
        matches = (trees.withColumn("tile", F.explode(F.sequence(F.lit(0), F.lit(tiles - 1))))
                   .groupBy("size", "shard", "tile").cogroup(blocks.groupBy("size", "shard", "tile"))
                   .applyInPandas(found, ", ".join(f"{name} long" for name in [*QUERY, "id", "score"])))
        order = Window.partitionBy("key", "positive_id").orderBy(F.desc("score"), "id")
        return matches.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= keep)

    anchors = usable.where("anchor").select("key", F.col("id").alias("anchor_id"), "label", "v", "size")
    any_score = float(2**60)
    near = best_rows(anchors.select("*", F.lit(0).cast("long").alias("positive_id"),
                                    F.lit(0).cast("long").alias("positive_score"), F.lit(-any_score).alias("low"),
                                    F.lit(any_score).alias("high")), True, positives)
    pairs = (near.select("key", F.col("id").alias("positive_id"), F.col("score").alias("positive_score"))
             .join(anchors, "key")
             .withColumn("low", F.ceil(F.col("positive_score") * low_percent / 100).cast("double"))
             .withColumn("high", F.floor(F.col("positive_score") * high_percent / 100).cast("double"))
             .checkpoint())
    return best_rows(pairs, False, negatives).select(
        "anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score",
        F.col("score").alias("negative_score"))
