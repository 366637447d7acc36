"""Approximate profiles and quantiles checked against exact answers."""

from __future__ import annotations

import math

from oracle import duck
from tidemart import jobs
from tidemart.plans import reports, star


def _rank_ok(conn, table_sql, column, value, p, n, tolerance=0.01):
    """True when ``value`` occurs in the column and its rank lies within
    ``tolerance`` x n of the exact rank of quantile ``p``."""
    lo, hi, present = conn.execute(
        f"SELECT COUNT(*) FILTER (WHERE v < ?), COUNT(*) FILTER (WHERE v <= ?), "
        f"COUNT(*) FILTER (WHERE v = ?) FROM (SELECT {column} AS v FROM ({table_sql})) "
        f"WHERE v IS NOT NULL AND NOT isnan(v)", [value, value, value]).fetchone()
    # The exact rank of a quantile: interpolated position p x (n - 1), or the
    # smallest value with at least p x n values at or below it.
    targets = (p * (n - 1), math.ceil(p * n) - 1)
    return present > 0 and any(lo - tolerance * n <= t <= hi - 1 + tolerance * n
                               for t in targets)


def test_approx_column_profile(spark, medium_dir):
    conn = duck(medium_dir)
    rows = jobs.approx_column_profile(spark, medium_dir).collect()
    assert {r.column_name for r in rows} == {"LineId", "OrderID", "ProductID", "UnitPrice",
                                             "Quantity", "Discount"}
    for r in rows:
        c = r.column_name
        exact_n, exact_d = conn.execute(
            f"SELECT COUNT(v), COUNT(DISTINCT v) FROM (SELECT CAST({c} AS DOUBLE) AS v "
            f"FROM trade_order_details) WHERE v IS NOT NULL AND NOT isnan(v)").fetchone()
        assert r.non_null_count == exact_n
        assert abs(r.approx_distinct - exact_d) <= 0.05 * exact_d
        for p, v in ((0.25, r.p25), (0.5, r.p50), (0.75, r.p75)):
            assert _rank_ok(conn, "SELECT * FROM trade_order_details", f"CAST({c} AS DOUBLE)",
                            v, p, exact_n)


def test_approx_distinct_customers(spark, medium_dir):
    conn = duck(medium_dir)
    exact = {(r[0], r[1]): (r[2], r[3])
             for r in conn.execute(reports.APPROX_DISTINCT_CUSTOMERS_EXACT_SQL).fetchall()}
    got = jobs.approx_distinct_customers(spark, medium_dir).collect()
    assert len(got) == len(exact)
    for r in got:
        rows, customers = exact[(r.source_system, r.month)]
        assert r.order_rows == rows
        assert abs(r.approx_customers - customers) <= max(1, 0.05 * customers)


def test_approx_sales_quantiles(spark, medium_dir):
    conn = duck(medium_dir)
    fact = f"SELECT * FROM ({star.FACT_ORDERS_SQL}) WHERE date_key IS NOT NULL"
    for r in jobs.approx_sales_quantiles(spark, medium_dir).collect():
        group = (f"SELECT sales_amount FROM ({fact}) WHERE source_system_id = {r.source_system_id} "
                 f"AND date_key // 10000 = {r.year}")
        n = conn.execute(f"SELECT COUNT(*) FROM ({group}) WHERE sales_amount IS NOT NULL "
                         f"AND NOT isnan(sales_amount)").fetchone()[0]
        assert r.line_count == n
        assert _rank_ok(conn, group, "sales_amount", r.p50, 0.5, n)
        assert _rank_ok(conn, group, "sales_amount", r.p90, 0.9, n)


def test_customer_segments_figures_are_exact(spark, small_dir):
    conn = duck(small_dir)
    exact = dict(conn.execute("""
        SELECT customer_id, COUNT(DISTINCT source_order_id) FROM (""" + star.FACT_ORDERS_SQL + """)
        WHERE customer_id IS NOT NULL AND date_key IS NOT NULL GROUP BY 1""").fetchall())
    rows = jobs.customer_segments(spark, small_dir).collect()
    assert {r.customer_id for r in rows} == set(exact)
    for r in rows:
        assert r.frequency == exact[r.customer_id]
        assert 1 <= r.r_score <= 5 and 1 <= r.f_score <= 5 and 1 <= r.m_score <= 5
        assert r.segment in {"champions", "loyal", "new", "at_risk", "lost", "regular"}
