"""Physical plan shapes that matter at scale."""

from __future__ import annotations

from tidemart import jobs
from tidemart.operators.dedup import keep_last
from tidemart.operators.keys import dense_keys


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_sequential_keys_use_no_global_window(spark):
    df = spark.range(0, 1000).withColumnRenamed("id", "n")
    assert "Window" not in _plan(dense_keys(df, ["n"], key_name="k"))


def test_sales_reports_shuffle_lines_by_order_and_skip_customers(spark, small_dir):
    plan = _plan(jobs.sales_by_source_year(spark, small_dir))
    assert "hashpartitioning(InvoiceId#" in plan and "hashpartitioning(OrderID#" in plan
    assert "hashpartitioning(InvoiceLineId#" not in plan and "hashpartitioning(LineId#" not in plan
    assert "SupportRepId" not in plan


def test_top_k_is_limited_before_the_shuffle(spark, small_dir):
    plan = jobs.top_products_by_revenue(spark, small_dir)._jdf.queryExecution() \
        .optimizedPlan().toString()
    assert "WindowGroupLimit" in plan


def test_keep_last_is_an_aggregation(spark):
    df = spark.createDataFrame([(1, 1, 1, 0.5)], "line long, o int, p int, v double")
    plan = _plan(keep_last(df, ["o", "p"], "line"))
    assert "Aggregate" in plan and "Window" not in plan


def test_scans_are_pruned_and_filtered(spark, small_dir):
    df = jobs.sales_by_source_year(spark, small_dir)
    df.collect()
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(InvoiceId)]" in plan
    assert "BillingAddress" not in plan
