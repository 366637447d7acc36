"""Tasks hold a bounded number of rows, whatever their size in bytes."""

from __future__ import annotations

from pyspark.sql import functions as F

from tidemart.operators import spread
from tidemart.plans.checks import repeated_ids, sales_key_hash
from tidemart.plans.star import trade_fact


def test_fact_tasks_hold_a_bounded_number_of_lines(spark, monkeypatch):
    monkeypatch.setattr(spread, "ROWS_PER_TASK", 200)
    orders = spark.range(2000).selectExpr("id AS OrderID", "'ABCDEF' AS CustomerID", "id % 9 AS EmployeeID",
                                          "'2024-05-01' AS OrderDate")
    details = spark.range(6000).selectExpr("id AS LineId", "id % 2000 AS OrderID", "id % 50 AS ProductID",
                                           "1.5D AS UnitPrice", "2 AS Quantity", "0D AS Discount")
    fact = trade_fact(orders.union(orders.limit(5)), details.union(details.limit(5)))
    sizes = [r["count"] for r in fact.groupBy(F.spark_partition_id()).count().collect()]
    assert sum(sizes) == 6000
    assert max(sizes) < 400


def test_repeated_ids_are_counted_in_bounded_tasks(spark, monkeypatch):
    monkeypatch.setattr(spread, "ROWS_PER_TASK", 200)
    rows = spark.range(6000).selectExpr("id % 3000 AS OrderID", "id % 2 AS Freight")
    sizes = [r["count"] for r in repeated_ids(rows, "t").groupBy(F.spark_partition_id()).count().collect()]
    assert sum(sizes) == 3000
    assert max(sizes) < 200


def test_sales_keys_are_compared_in_bounded_tasks(spark, monkeypatch):
    monkeypatch.setattr(spread, "ROWS_PER_TASK", 200)
    fact = spark.range(6000).selectExpr("2 AS source_system_id", "concat('NW_', id % 3000) AS source_order_id",
                                        "'NW_1' AS product_id")
    sizes = [r["count"] for r in sales_key_hash(fact).groupBy(F.spark_partition_id()).count().collect()]
    assert sum(sizes) == 3000
    assert max(sizes) < 200


def test_tasks_of_medium_tables_are_as_full_as_those_of_large_ones(spark):
    shares = [rows / spread.task_count(spark, rows) for rows in (4_000_000, 400_000_000)]
    assert shares[1] < 1.1 * shares[0] <= 1.1 * 250_000
