"""Joins that keep NULL keys out of the shuffle.

A row whose join key is NULL can never match, yet a left or anti join still
shuffles it, and every such row hashes to the same partition: if NULL keys
hold a large share of the rows, one task receives them all.  These helpers
send NULL-key rows around the join and union them back, so only matchable
keys are shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def left_join_on_key(left: DataFrame, right: DataFrame, left_key: str,
                     right_key: str) -> DataFrame:
    """``left`` LEFT JOIN ``right`` ON left_key = right_key, NULL keys kept
    out of the shuffle; their right-side columns are NULL."""
    cond = left[left_key] == right[right_key]
    matched = left.filter(F.col(left_key).isNotNull()).join(right, cond, "left")
    unmatched = left.filter(F.col(left_key).isNull()).select(
        *[F.col(c) for c in left.columns],
        *[F.lit(None).cast(f.dataType).alias(f.name) for f in right.schema.fields])
    return matched.unionByName(unmatched)


def anti_join_on_key(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """Rows of ``left`` whose ``key`` is NULL or matches no row of ``right``;
    NULL-key rows skip the shuffle."""
    present = left.filter(F.col(key).isNotNull()).join(right.select(key), key, "left_anti")
    return present.unionByName(left.filter(F.col(key).isNull()))
