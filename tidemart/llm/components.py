"""Connected components of a graph of links, in Spark jobs."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemart.session import ensure_checkpoint_dir

FREQUENT = 1000                # a key with more than one in so many rows is handled apart


def unite(root: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Join the groups of each ``a[i]`` and ``b[i]``; ``root`` names each row's group by
    its least row and is changed in place."""
    while True:
        x, y = root[a], root[b]
        differ = x != y
        if not differ.any():
            return
        a, b, x, y = a[differ], b[differ], x[differ], y[differ]
        np.minimum.at(root, np.maximum(x, y), np.minimum(x, y))
        while not np.array_equal(up := root[root], root):
            root[:] = up


def spread_join(rows: DataFrame, lookup: DataFrame, key: str, total: int) -> DataFrame:
    """Join ``rows`` with ``lookup`` so that no task gets all rows of a frequent key.

    ``lookup`` has each key once, with its number of ``members`` among at most ``total`` rows.
    Keys with over one in ``FREQUENT`` rows are fewer than ``FREQUENT``, so these are broadcast
    and their rows stay where they are.
    """
    frequent = lookup.where(F.col("members") > total / FREQUENT)
    others = rows.join(F.broadcast(frequent.select(key)), key, "left_anti")
    return rows.join(F.broadcast(frequent), key).unionByName(others.join(lookup, key)).drop("members")


def connected_components(links: DataFrame) -> DataFrame:
    """The least node reachable from each node that has a link.

    ``links`` has two long columns, ``a`` and ``b``.  Every round hangs a node's larger
    neighbours below its least neighbour, then each node below the least of its smaller
    ones; paths shrink geometrically, and edges never grow in number.  Rounds end when
    nothing moves.  Returns ``node`` and ``component``, without the least nodes themselves.
    """
    ensure_checkpoint_dir(links.sparkSession)
    edges = links.where("a <> b").select(F.greatest("a", "b").alias("node"),
                                         F.least("a", "b").alias("component")).distinct().checkpoint()
    before = None
    while True:
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("node", "component").cast("decimal(38,0)"))).first()
        if state == before:
            return edges
        before, total = state, state[0]
        both = edges.unionByName(edges.select(F.col("component").alias("node"), F.col("node").alias("component")))
        least = both.groupBy("node").agg(F.least("node", F.min("component")).alias("least"),
                                         F.count_if(F.col("component") > F.col("node")).alias("members"))
        edges = (spread_join(both.where("component > node"), least, "node", total)
                 .select(F.col("component").alias("node"), F.col("least").alias("component")).checkpoint())
        least = edges.groupBy("node").agg(F.min("component").alias("least"), F.count("*").alias("members"))
        edges = (spread_join(edges, least, "node", total).where("component <> least")
                 .select(F.col("component").alias("node"), F.col("least").alias("component"))
                 .union(least.select("node", "least")).distinct().checkpoint())
