"""Management hierarchies: walk each node's chain of parents to the top.

The walk is iterative: every round joins the nodes still climbing with the
parent table and moves them one level up, so the number of rounds is the
depth of the deepest chain and every round is a distributed join.  Each
round's state is checkpointed to keep the plan short.  A chain that meets a
node it already passed is a cycle; its nodes get NULL results.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemart.session import ensure_checkpoint_dir

HIERARCHY_SCHEMA = "node_id string, depth int, top_id string, chain array<string>"


def walk_hierarchy(nodes: DataFrame, id_col: str = "node_id", parent_col: str = "parent_id",
                   max_rounds: int | None = None) -> DataFrame:
    """For every node: depth (steps to the top), top node and the chain of
    parents from the direct parent up to the top.

    A parent that is NULL or names no node makes its child a top.  Columns:
    node_id, depth, top_id, chain.
    """
    spark = nodes.sparkSession
    ensure_checkpoint_dir(spark)
    base = nodes.select(F.col(id_col).alias("node_id"), F.col(parent_col).alias("parent_id"))
    ids = base.select(F.col("node_id").alias("_known"))
    # Parents that name no node count as missing.
    edges = (base.join(ids, base["parent_id"] == ids["_known"], "left")
             .select("node_id", F.when(F.col("_known").isNotNull(), F.col("parent_id"))
                     .alias("parent_id"))
             .checkpoint(eager=True))

    state = edges.select(
        "node_id", F.col("parent_id").alias("cur"),
        F.array().cast("array<string>").alias("chain"),
        F.lit(False).alias("cycle")).checkpoint(eager=True)
    finished = []
    rounds = 0
    while True:
        done = state.filter(F.col("cur").isNull() | F.col("cycle"))
        finished.append(done.checkpoint(eager=True))
        active = state.filter(F.col("cur").isNotNull() & ~F.col("cycle"))
        if active.isEmpty():
            break
        rounds += 1
        if max_rounds is not None and rounds > max_rounds:
            raise RuntimeError(f"hierarchy deeper than {max_rounds} levels")
        step = (active.join(edges.select(F.col("node_id").alias("_up"),
                                         F.col("parent_id").alias("_next")),
                            active["cur"] == F.col("_up"), "inner"))
        chain = F.concat(F.col("chain"), F.array(F.col("cur")))
        revisit = F.col("_next").isNotNull() & (
            (F.col("_next") == F.col("node_id")) | F.array_contains(chain, F.col("_next")))
        state = step.select(
            "node_id",
            F.col("_next").alias("cur"),
            chain.alias("chain"),
            revisit.alias("cycle")).checkpoint(eager=True)

    out = finished[0]
    for f in finished[1:]:
        out = out.unionByName(f)
    top = F.when(F.size("chain") == 0, F.col("node_id")).otherwise(F.element_at("chain", -1))
    return out.select(
        "node_id",
        F.when(~F.col("cycle"), F.size("chain")).cast("int").alias("depth"),
        F.when(~F.col("cycle"), top).alias("top_id"),
        F.when(~F.col("cycle"), F.col("chain")).alias("chain"))


def team_rollup(hierarchy: DataFrame, own: DataFrame, value_col: str = "value") -> DataFrame:
    """Sum a per-node value over each node's team: itself and every node whose
    chain contains it.  ``own`` holds (node_id, value).

    The (member, leader) pairs number the sum of depths, never all pairs of a
    group.
    """
    members = hierarchy.select(
        F.col("node_id").alias("member"),
        F.array_union(F.array(F.col("node_id")),
                      F.coalesce(F.col("chain"), F.array().cast("array<string>"))).alias("_leaders"))
    pairs = members.select("member", F.explode("_leaders").alias("leader"))
    valued = pairs.join(own.select(F.col("node_id").alias("member"), F.col(value_col).alias("_v")),
                        "member", "left")
    return valued.groupBy(F.col("leader").alias("node_id")).agg(
        F.count(F.lit(1)).alias("team_size"),
        F.coalesce(F.sum("_v"), F.lit(0.0)).alias("team_value"))
