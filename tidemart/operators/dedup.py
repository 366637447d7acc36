"""Deduplication operators: collapse copies and keep the last entry per key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def keep_last(df: DataFrame, keys: Sequence[str], order_by: str | Column,
              drop_null_keys: bool = True) -> DataFrame:
    """One row per key: the row with the greatest ``order_by`` value.

    Written as a group-by with ``max_by`` over the packed row, so the work is a
    partial aggregation: each task keeps only its best row per key before the
    shuffle, and a key holding a large share of the rows is reduced map-side
    instead of being gathered into one task.  Rows with a NULL key field are
    left out unless ``drop_null_keys`` is False.
    """
    keys = list(keys)
    rows = df
    if drop_null_keys:
        cond = None
        for k in keys:
            c = F.col(k).isNotNull()
            cond = c if cond is None else cond & c
        rows = rows.filter(cond)
    order = F.col(order_by) if isinstance(order_by, str) else order_by
    others = [c for c in df.columns if c not in keys]
    packed = F.struct(*[F.col(c) for c in others]) if others else F.lit(1)
    best = rows.groupBy(*keys).agg(F.max_by(packed, order).alias("_row"))
    return best.select(*[F.col(c) for c in keys],
                       *[F.col(f"_row.{c}").alias(c) for c in others]).select(*df.columns)


def distinct_by_id(df: DataFrame, id_column: str) -> DataFrame:
    """Collapse rows that repeat an id; such rows are whole-row copies."""
    return df.dropDuplicates([id_column])


# --- reference SQL (DuckDB) ------------------------------------------------------

KEEP_LAST_ORDER_LINES_SQL = """
SELECT LineId, OrderID, ProductID, UnitPrice, Quantity, Discount
FROM (SELECT *, row_number() OVER (PARTITION BY OrderID, ProductID ORDER BY LineId DESC) AS rn
      FROM trade_order_details WHERE OrderID IS NOT NULL AND ProductID IS NOT NULL)
WHERE rn = 1
"""
