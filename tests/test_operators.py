"""Keys, de-duplication, hierarchy and snapshot comparison against brute force."""

from __future__ import annotations

import random

from tidemart.operators.dedup import keep_last
from tidemart.operators.diff import snapshot_diff
from tidemart.operators.hierarchy import team_rollup, walk_hierarchy
from tidemart.operators.keys import dense_keys


def test_dense_keys_follow_the_order_without_gaps(spark):
    rng = random.Random(3)
    rows = [(rng.choice(["b", "a"]), rng.randint(0, 10_000), i) for i in range(2000)]
    df = spark.createDataFrame(rows, "s string, n int, i int").repartition(6)
    keyed = dense_keys(df, ["s", "n", "i"], key_name="k", start=10001, partitions=4)
    got = [(r.s, r.n, r.i) for r in keyed.orderBy("k").collect()]
    assert got == sorted(rows)
    assert sorted(r.k for r in keyed.collect()) == list(range(10001, 10001 + len(rows)))


def test_keep_last_matches_brute_force(spark):
    rng = random.Random(4)
    rows = [(i, rng.randint(1, 30), rng.choice([1, 2, 3, None]), rng.random()) for i in range(500)]
    rows += [rows[7], rows[8]]  # whole-row copies
    df = spark.createDataFrame(rows, "line long, ord int, prod int, price double")
    best = {}
    for line, ord_, prod, price in rows:
        if ord_ is None or prod is None:
            continue
        if (ord_, prod) not in best or line > best[(ord_, prod)][0]:
            best[(ord_, prod)] = (line, ord_, prod, price)
    got = sorted(tuple(r) for r in keep_last(df, ["ord", "prod"], "line").collect())
    assert got == sorted(best.values())
    again = keep_last(keep_last(df, ["ord", "prod"], "line"), ["ord", "prod"], "line")
    assert sorted(tuple(r) for r in again.collect()) == got


def test_hierarchy_depths_tops_cycles_and_unknown_managers(spark):
    nodes = [("a", None), ("b", "a"), ("c", "b"), ("d", "zz"),  # zz names no node
             ("x", "y"), ("y", "x"), ("w", "x")]  # x and y form a cycle; w hangs below it
    df = spark.createDataFrame(nodes, "node_id string, parent_id string")
    got = {r.node_id: (r.depth, r.top_id, r.chain) for r in walk_hierarchy(df).collect()}
    assert got["a"] == (0, "a", [])
    assert got["c"] == (2, "a", ["b", "a"])
    assert got["d"] == (0, "d", [])
    assert got["x"] == (None, None, None) and got["w"] == (None, None, None)
    own = spark.createDataFrame([("a", 1.0), ("b", 2.0), ("c", 4.0)], "node_id string, value double")
    teams = {r.node_id: (r.team_size, r.team_value)
             for r in team_rollup(walk_hierarchy(df), own).collect()}
    assert teams["a"] == (3, 7.0) and teams["b"] == (2, 6.0) and teams["c"] == (1, 4.0)


def test_snapshot_diff(spark):
    before = spark.createDataFrame([(1, "a", None), (2, "b", 1.0), (3, "c", None)],
                                   "id int, v string, x double")
    after = spark.createDataFrame([(1, "a", None), (2, "B", 1.0), (4, "d", None)],
                                  "id int, v string, x double")
    got = sorted(tuple(r) for r in snapshot_diff(before, after, ["id"]).collect())
    assert got == [(2, "changed"), (3, "removed"), (4, "added")]


def test_null_keys_skip_the_join(spark):
    from tidemart.operators.joins import anti_join_on_key, left_join_on_key
    left = spark.createDataFrame([(1, 10), (2, None), (3, 99), (4, None)], "id int, k int")
    right = spark.createDataFrame([(10, "a"), (11, "b")], "rk int, name string")
    got = sorted(tuple(r) for r in left_join_on_key(left, right, "k", "rk").collect())
    assert got == [(1, 10, 10, "a"), (2, None, None, None), (3, 99, None, None),
                   (4, None, None, None)]
    keys = spark.createDataFrame([(10,)], "k int")
    assert sorted(r.id for r in anti_join_on_key(left, keys, "k").collect()) == [2, 3, 4]
