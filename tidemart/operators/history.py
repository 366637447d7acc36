"""Validity periods from dated snapshots: each row as long as it stayed the same."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def snapshot_versions(history: DataFrame, run_dates: Sequence[dt.date], date_column: str = "run_date") -> DataFrame:
    """One row per unbroken run of successive snapshots that hold a row unchanged.

    ``history`` holds all snapshots with the date of each in ``date_column``; ``run_dates``
    lists every date on which a snapshot was taken, empty ones included.  NULL equals NULL;
    case and spaces count.  Adds ``valid_from`` (the run's first date), ``valid_to`` (the date
    of the first snapshot after it, NULL if it reaches the newest) and ``is_current``.  A row
    that goes and returns, or returns to old values, gets a new version.  Equal rows of one
    snapshot count once.

    Rows are grouped by their own content, so a group holds one number per snapshot at most.
    """
    dates = sorted(run_dates)
    columns = [c for c in history.columns if c != date_column]
    days = F.array(*[F.lit(d) for d in dates])
    seen = (history.groupBy(*columns)
            .agg(F.sort_array(F.collect_set(F.array_position(days, F.col(date_column)).cast("int"))).alias("_seen")))
    # A run starts where the snapshot before is absent and ends where the next one is.
    starts = F.filter("_seen", lambda n: ~F.array_contains("_seen", n - 1))
    ends = F.filter("_seen", lambda n: ~F.array_contains("_seen", n + 1))
    runs = seen.select(*columns, F.explode(F.arrays_zip(starts.alias("first"), ends.alias("last"))).alias("_run"))
    valid_to = F.get(days, F.col("_run.last"))
    return runs.select(*columns, F.get(days, F.col("_run.first") - 1).alias("valid_from"), valid_to.alias("valid_to"),
                       valid_to.isNull().alias("is_current"))


def as_of(versions: DataFrame, day: dt.date) -> DataFrame:
    """The rows that were valid on a day, without their validity columns."""
    return versions.where((F.col("valid_from") <= F.lit(day)) & (F.col("valid_to").isNull() | (
        F.col("valid_to") > F.lit(day)))).drop("valid_from", "valid_to", "is_current")
