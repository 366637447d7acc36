"""Embedding groups against a comparison of all pairs in double precision."""

from __future__ import annotations

import numpy as np

from tidemart.llm import embedding_dedup

SCHEMA = "vec_id long, embedding array<float>, label int"


def clustered(seed=0, clusters=40, size=16):
    draw = np.random.default_rng(seed)
    rows = []
    for _ in range(clusters):
        centre = draw.standard_normal(size)
        for _ in range(draw.integers(1, 12)):
            rows.append((centre * draw.uniform(0.5, 2) + draw.standard_normal(size) * 0.3).astype(np.float32))
    return rows + rows[:9]


def brute_force(vectors):
    x = np.array(vectors, np.float64)
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    linked = x @ x.T >= 0.9
    np.fill_diagonal(linked, False)
    least = np.arange(len(x))
    while True:
        new = np.array([min([least[i], *least[linked[i]]]) for i in range(len(x))])
        if (new == least).all():
            return linked.sum(axis=1), least
        least = new


def test_matches_all_pairs(spark, monkeypatch):
    vectors = clustered()
    links, least = brute_force(vectors)
    rows = spark.createDataFrame([(i, v.tolist(), 1) for i, v in enumerate(vectors)], SCHEMA)
    for tile in (1000, 7):
        monkeypatch.setattr(embedding_dedup, "TILE_ROWS", tile)
        got = embedding_dedup.embedding_groups(rows, recall=0.99999).orderBy("vec_id").collect()
        assert [r.n_links for r in got] == links.tolist()
        assert [r.component_id for r in got] == least.tolist()
        assert [r.kept for r in got] == (least == np.arange(len(least))).tolist()


def test_recall_of_pairs_near_the_threshold(spark):
    """Pairs made up to lie just above the threshold."""
    draw = np.random.default_rng(4)
    vectors = []
    for _ in range(400):
        a, b = np.linalg.qr(draw.standard_normal((64, 2)))[0].T
        vectors += [a, 0.905 * a + np.sqrt(1 - 0.905**2) * b]
    rows = spark.createDataFrame([(i, v.tolist(), 1) for i, v in enumerate(vectors)], SCHEMA)
    got = embedding_dedup.embedding_groups(rows).where("n_links > 0").count()
    assert got >= 0.97 * len(vectors)


def test_odd_vectors(spark):
    nan, inf = float("nan"), float("inf")
    rows = [(1, [1.0, 0.0]), (None, [2.0, 0.0]), (3, None), (4, []), (5, [0.0, 0.0]), (6, [1.0, None]),
            (7, [nan, 1.0]), (8, [inf, 1.0]), (9, [1.0, 0.0, 0.0]), (1, [3e38, 0.0]), (10, [1e-40, 0.0])]
    table = spark.createDataFrame([(i, v, 0) for i, v in rows], SCHEMA).withColumnRenamed("label", "node")
    got = sorted((str(r.vec_id), r.n_links, r.component_id, r.kept)
                 for r in embedding_dedup.embedding_groups(table).collect())
    assert got == sorted([("1", 3, 1, True), ("1", 3, 1, True), ("None", 3, 1, False), ("10", 3, 1, False)]
                         + [(str(i), 0, i, True) for i in (3, 4, 5, 6, 7, 8, 9)])
    assert embedding_dedup.embedding_groups(table.limit(0)).count() == 0
