"""Compare Spark results with DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import glob
import math
import os
from collections import Counter
from decimal import Decimal

import duckdb


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    conn = duckdb.connect()
    conn.execute("SET TimeZone = 'UTC'")
    for path in sorted(glob.glob(os.path.join(folder, "*.parquet"))):
        name = os.path.basename(path)[: -len(".parquet")]
        conn.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return conn


def _norm(v, digits: int):
    if isinstance(v, Decimal):
        v = float(v)
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return round(v, digits)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    return v


def rows_of(records, digits: int) -> Counter:
    return Counter(tuple(_norm(v, digits) for v in r) for r in records)


def assert_same(spark_df, conn, sql: str, digits: int = 4, columns=None) -> None:
    """Same columns and the same multiset of rows (floats to ``digits``)."""
    result = conn.execute(sql)
    names = [d[0] for d in result.description]
    expected = result.fetchall()
    cols = list(columns or names)
    actual = spark_df.select(*cols).collect()
    assert spark_df.columns[: len(cols)] == cols or columns, (spark_df.columns, cols)
    got, want = rows_of(actual, digits), rows_of(expected, digits)
    if got != want:
        missing = list((want - got).items())[:5]
        extra = list((got - want).items())[:5]
        raise AssertionError(f"{len(actual)} rows vs {len(expected)} expected; "
                             f"missing {missing}; unexpected {extra}")
