"""Hard negatives against a search that scores every pair of rows."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from tidemart.llm import hard_negatives as mining

SCHEMA = "vec_id long, embedding array<float>, label int"


def every_pair(rows, step, positives=5, negatives=5):
    rows = [(i, [int(np.floor(256 * float(np.float32(x)))) for x in v], label) for i, v, label in set(
        (i, tuple(v), label) for i, v, label in rows
        if i is not None and label is not None and v and all(x is not None and np.isfinite(x) for x in v))]
    found = []
    for i, v, label in rows:
        if i % step:
            continue
        scored = sorted((-sum(a * b for a, b in zip(v, w)), j, other) for j, w, other in rows
                        if j != i and len(w) == len(v))
        for minus, j, _ in [s for s in scored if s[2] == label][:positives]:
            fits = [s for s in scored if s[2] != label and -80 * minus <= -100 * s[0] <= -100 * minus][:negatives]
            found += [(i, j, n, k, -minus, -other) for n, (other, k, _) in enumerate(fits, 1)]
    return sorted(found)


def mined(rows, step, **options):
    found = mining.hard_negatives(rows, F.col("vec_id") % step == 0, **options)
    return sorted(tuple(r) for r in found.select("anchor_id", "positive_id", "rank", "negative_id", "positive_score",
                                                 "negative_score").collect())


@pytest.fixture
def small_blocks(monkeypatch):
    monkeypatch.setattr(mining, "SHARD_ROWS", 60)
    monkeypatch.setattr(mining, "TILE_ROWS", 7)


def test_clustered_rows_match_a_search_of_every_pair(spark, small_blocks):
    random = np.random.default_rng(3)
    centres = random.standard_normal((6, 8))
    rows = [(i, (centres[i % 6] + random.standard_normal(8) * (0.02 if i % 3 else 0.5)).tolist(), int(i % 4))
            for i in range(400)]
    rows += [(1000 + i, rows[5][1], i % 2) for i in range(80)]              # copies: equal scores
    assert mined(spark.createDataFrame(rows, SCHEMA), 10) == every_pair(rows, 10)


def test_odd_rows(spark):
    rows = [(0, [1.0, 0.5], 1), (0, [1.0, 0.5], 1), (1, [1.0, 0.4], 1), (2, [0.9, 0.5], 2), (3, None, 1), (4, [], 2),
            (5, [1.0, None], 2), (6, [1.0, float("nan")], 2), (7, [1.0, float("inf")], 1), (8, [0.9, 0.4], None),
            (None, [0.9, 0.4], 2), (9, [0.9], 2), (10, [0.0, 0.0], 1), (12, [0.0, 0.0], 2), (20, [-1.0, 0.1], 2)]
    table = spark.createDataFrame(rows, SCHEMA).withColumn("key", F.lit("x")).withColumn("tile", F.lit(1))
    found = mined(table, 10)
    assert found == every_pair(rows, 10)
    assert found[0][:4] == (0, 1, 1, 2)


def test_empty_table(spark):
    assert mined(spark.createDataFrame([], SCHEMA), 10) == []


def test_nodes_cover_their_rows_and_most_are_skipped():
    random = np.random.default_rng(5)
    centres = random.standard_normal((20, 6)) * 900
    vectors = np.floor(np.repeat(centres, 60, axis=0) + random.standard_normal((1200, 6)) * 20)
    tree = mining.build_tree(np.arange(1200), np.zeros(1200, int), vectors.astype(np.int32))
    norms = np.sqrt(np.maximum(tree.norm**2 - (tree.vectors.astype(float)**2).sum(axis=1), 0))
    points = np.column_stack([tree.vectors, norms]) / tree.norm
    for centre, angle, start, stop in zip(tree.centre, tree.angle, tree.start, tree.stop):
        inside = np.arccos(np.clip(points[start:stop] @ points[centre], -1, 1))
        assert (inside <= angle + 1e-6).all()
    leaves = tree.leaf
    covered = np.concatenate([np.arange(a, b) for a, b in zip(tree.start[leaves], tree.stop[leaves])])
    assert sorted(covered) == list(range(1200))


def test_a_vector_too_long_for_exact_scores_is_an_error(spark):
    rows = spark.createDataFrame([(0, [1e30], 1), (1, [1.0], 1)], SCHEMA)
    with pytest.raises(Exception, match="too long for exact"):
        mined(rows, 10)
