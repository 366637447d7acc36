"""Pairs of products, purchasing, reconciliation and ad-hoc SQL on hand-built rows."""

from __future__ import annotations

import itertools

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from tidemart import jobs
from tidemart.plans.purchasing import recent_demand
from tidemart.plans.reconciliation import reconcile, source_outcomes
from tidemart.sources.catalog import TRADE, Tables
from tidemart.sources.sql import query_sources
from tidemart.storage import mart


def test_demand_counts_the_days_up_to_the_latest_order(spark):
    orders = [(1, "2025-03-31 10:00:00.000"), (1, "2025-03-31 10:00:00.000"), (2, "2025-03-22"), (3, "2025-03-21"),
              (4, None), (None, "2025-03-30")]
    lines = [(1, 1, 7, 2), (1, 1, 7, 2), (2, 2, 7, 10), (3, 3, 7, 100), (4, 4, 7, 1000), (5, 1, 7, -1), (6, 1, 8, None),
             (7, 99, 7, 5), (8, None, 7, 5)]
    found = recent_demand(spark.createDataFrame(orders, "OrderID long, OrderDate string"),
                          spark.createDataFrame(lines, "LineId long, OrderID long, ProductID long, Quantity int"), 10)
    assert [tuple(r) for r in found.collect()] == [(7, 11)]


def test_a_line_missing_from_the_mart_is_an_error(spark, small_dir, work_dir):
    tables = Tables(spark, small_dir)
    assert jobs.mart_reconciliation(spark, small_dir, work_dir).count() == 10
    stored = mart.read_table(spark, f"{work_dir}/mart", "fact_orders")
    for name, changed in (("removed", stored.where("line_id <> 40 OR source_system_id = 1")),
                          ("swapped", stored.withColumn("line_id", F.when(F.col("line_id") == 40, 41).otherwise(
                              F.col("line_id"))))):
        mart.full_refresh(spark, f"{work_dir}/{name}", "fact_orders", changed, stored.schema)
        with pytest.raises(ValueError, match="should be in the mart"):
            reconcile(spark, tables, f"{work_dir}/{name}")


def test_any_query_text_runs_and_keeps_the_callers_views(spark, small_dir):
    spark.range(3).createOrReplaceTempView("media_genre")
    text = """WITH g AS (SELECT GenreId FROM `media_genre`)
              SELECT count(*) AS n FROM Media_Track t LEFT ANTI JOIN g ON g.GenreId = t.GenreId"""
    assert query_sources(spark, small_dir, text).first().n > 0
    assert spark.table("media_genre").count() == 3
    spark.catalog.dropTempView("media_genre")
    with pytest.raises(AnalysisException, match="TABLE_OR_VIEW_NOT_FOUND"):
        query_sources(spark, small_dir, "SELECT * FROM media_customer, no_such_table")


def test_lines_are_accounted_for_without_carrying_counts_of_copies(spark):
    lines = spark.createDataFrame([(1, 1, 7, 2.0, 1), (1, 1, 7, 2.0, 1), (2, 9, 7, 3.0, 1)],
                                  "LineId long, OrderID long, ProductID long, UnitPrice double, Quantity int")
    found = source_outcomes(lines, spark.createDataFrame([(1,)], "OrderID long"), TRADE, "LineId", "OrderID", "ProductID")
    assert {o.outcome: (o.line_count, o.gross_amount) for o in found.first().outcomes} == {
        "copy": (1, 2.0), "no_header": (1, 3.0), "no_product": (0, 0.0), "replaced": (0, 0.0), "loaded": (1, 2.0)}
    plan = found._jdf.queryExecution().executedPlan().toString()
    per_line = [row for row in plan.splitlines() if "partial_max(" in row and "LineId" in row]
    assert per_line and not any("partial_count(" in row or "partial_sum(" in row for row in per_line)
