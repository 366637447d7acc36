"""Compare two snapshots of a keyed table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def snapshot_diff(before: DataFrame, after: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keys added (only after), removed (only before) or changed (some column
    differs, NULL equal to NULL) between two snapshots.

    One full outer join on the key; each side's columns are packed into a
    struct and compared with null-safe equality.
    """
    keys = list(keys)
    others = [c for c in before.columns if c not in keys]
    a = before.select(*keys, F.struct(*others).alias("_a"), F.lit(True).alias("_in_a"))
    b = after.select(*keys, F.struct(*others).alias("_b"), F.lit(True).alias("_in_b"))
    joined = a.join(b, keys, "full_outer")
    change = (F.when(F.col("_in_a").isNull(), "added")
              .when(F.col("_in_b").isNull(), "removed")
              .when(~F.col("_a").eqNullSafe(F.col("_b")), "changed"))
    return joined.select(*keys, change.alias("change")).filter(F.col("change").isNotNull())
