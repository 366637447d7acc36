"""Connected components and joins with frequent keys, against plain Python."""

from __future__ import annotations

import random

import pytest

from tidemart.llm import components


def brute_force(links):
    least = {n: n for link in links if link[0] != link[1] for n in link}
    moved = True
    while moved:
        moved = False
        for a, b in links:
            if a != b and least[a] != least[b]:
                least[a] = least[b] = min(least[a], least[b])
                moved = True
    return {node: root for node, root in least.items() if node != root}


@pytest.mark.parametrize("frequent", [1000, 4])
def test_components_match_brute_force(spark, monkeypatch, frequent):
    monkeypatch.setattr(components, "FREQUENT", frequent)
    draw = random.Random(5)
    links = [(draw.randrange(-300, 300), draw.randrange(-300, 300)) for _ in range(200)]
    links += [(1000, 1000 + i) for i in range(1, 200)]                    # a hub below its neighbours
    links += [(3000, 3000 - i) for i in range(1, 200)]                    # and one above
    links += [(5000 + i, 5001 + i) for i in range(60)] + [(7, 7), (9000, 9000)]
    found = components.connected_components(spark.createDataFrame(links, "a long, b long")).collect()
    assert {r.node: r.component for r in found} == brute_force(links)
    assert len(found) == len({r.node for r in found})


def test_rows_of_a_frequent_key_stay_in_place(spark, monkeypatch):
    monkeypatch.setattr(components, "FREQUENT", 10)
    rows = spark.range(0, 10_000, 1, 8).selectExpr("id", "IF(id % 3 = 0, -1, id) AS key")
    lookup = rows.groupBy("key").agg({"*": "count"}).selectExpr("key", "`count(1)` AS members", "key * 2 AS twice")
    found = components.spread_join(rows, lookup, "key", 10_000)
    assert found.count() == 10_000 and found.where("twice <> key * 2").count() == 0
    largest = found.selectExpr("spark_partition_id() AS task", "key").where("key = -1").groupBy("task").count()
    assert largest.agg({"count": "max"}).first()[0] < 500
