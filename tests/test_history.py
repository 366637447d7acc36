"""Validity periods against the snapshots that they were built from."""

from __future__ import annotations

import datetime as dt

from tidemart.operators.history import as_of, snapshot_versions
from tidemart.storage import snapshots

SCHEMA = "id long, name string"
DAYS = {"2026-01-01": [(1, "a"), (2, None), (3, "c")], "2026-01-02": [(1, "a"), (2, None)], "2026-01-05": [],
        "2026-01-06": [(1, "a"), (2, "b"), (3, "c")], "2026-01-09": [(1, "A"), (2, "b"), (3, "c")]}


def test_every_snapshot_can_be_rebuilt(spark, work_dir):
    for day, rows in DAYS.items():
        snapshots.write_snapshot(spark.createDataFrame(rows, SCHEMA), work_dir, "t", day)
    versions = snapshots.table_history(spark, work_dir, "t")
    for day, rows in DAYS.items():
        assert sorted(map(tuple, as_of(versions, dt.date.fromisoformat(day)).collect())) == sorted(rows)
    found = sorted((r.id, r.name, str(r.valid_from), str(r.valid_to)) for r in versions.where("id = 1").collect())
    assert found == [(1, "A", "2026-01-09", "None"), (1, "a", "2026-01-01", "2026-01-05"),
                     (1, "a", "2026-01-06", "2026-01-09")]
    assert {r.id for r in versions.where("is_current").collect()} == {1, 2, 3}


def test_a_single_snapshot(spark):
    day = dt.date(2026, 1, 1)
    rows = spark.createDataFrame([(1, "a", day), (1, "a", day)], "id long, name string, run_date date")
    assert [tuple(r) for r in snapshot_versions(rows, [day]).collect()] == [(1, "a", day, None, True)]


def test_tables_without_run_dates_are_read_whole(spark, work_dir):
    rows = spark.createDataFrame([(1, "a"), (2, "b")], SCHEMA)
    rows.write.parquet(f"{work_dir}/plain")
    rows.write.parquet(f"{work_dir}/plain/deep/er")
    snapshots.write_snapshot(rows, work_dir, "dated", "2026-01-01")
    snapshots.write_snapshot(rows.limit(1), work_dir, "newer", "2026-01-04")
    found = {r.table_name: (str(r.run_date), r.row_count, r.days_behind)
             for r in snapshots.freshness(spark, work_dir, ["plain", "dated", "newer"]).collect()}
    assert found == {"plain": ("None", 4, None), "dated": ("2026-01-01", 2, 3), "newer": ("2026-01-04", 1, 0)}
