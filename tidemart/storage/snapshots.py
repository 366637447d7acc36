"""Dated snapshots of cleaned tables.

Layout: ``<root>/<table>/run_date=YYYY-MM-DD/v=<n>/``.  Each run date of a
table is a versioned folder (see ``versioned``): a *replacing* write adds a
new version that hides the earlier ones, so a same-day rerun replaces the
date's content without touching other dates and without deleting anything;
an *appending* write (the archived behaviour) adds a version that readers
combine with the ones before it, so reruns add rows.  An empty write is a
real, empty snapshot.  Table names with spaces are stored with underscores.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemart.operators.history import snapshot_versions
from tidemart.storage import fs, versioned

RUN_DATE = "run_date"


def storage_name(table_name: str) -> str:
    return table_name.replace(" ", "_")


def _date_text(run_date) -> str:
    if isinstance(run_date, (dt.date, dt.datetime)):
        return run_date.strftime("%Y-%m-%d")
    return dt.date.fromisoformat(str(run_date)).isoformat()


def date_root(root: str, table_name: str, run_date) -> str:
    return f"{root.rstrip('/')}/{storage_name(table_name)}/{RUN_DATE}={_date_text(run_date)}"


def write_snapshot(df: DataFrame, root: str, table_name: str, run_date,
                   append: bool = False) -> str:
    """Write a snapshot of ``df`` for ``run_date``; returns the date folder.

    By default the write replaces that date's snapshot; ``append=True`` adds
    to it instead, so reruns add rows.
    """
    folder = date_root(root, table_name, run_date)
    versioned.write_version(df, folder, append=append)
    return folder


def _table_dir(spark: SparkSession, root: str, table_name: str) -> str:
    """The table's folder; falls back to a case-insensitive name match."""
    base = root.rstrip("/")
    name = storage_name(table_name)
    if fs.exists(spark, f"{base}/{name}"):
        return f"{base}/{name}"
    for candidate in fs.child_dirs(spark, base):
        if candidate.lower() == name.lower():
            return f"{base}/{candidate}"
    return f"{base}/{name}"


def run_dates(spark: SparkSession, root: str, table_name: str) -> list[str]:
    """Run dates with at least one complete snapshot version, oldest first."""
    table = _table_dir(spark, root, table_name)
    dates = []
    for name in fs.child_dirs(spark, table):
        if name.startswith(f"{RUN_DATE}=") and versioned.complete_versions(spark, f"{table}/{name}"):
            dates.append(name.split("=", 1)[1])
    return sorted(dates)


def read_snapshot(spark: SparkSession, root: str, table_name: str, run_date) -> DataFrame:
    """The snapshot of one run date."""
    folder = f"{_table_dir(spark, root, table_name)}/{RUN_DATE}={_date_text(run_date)}"
    chosen = versioned.visible_versions(spark, folder)
    if not chosen:
        raise FileNotFoundError(f"no snapshot of {table_name} for {run_date} under {root}")
    return _read_versions(spark, [(folder, v, None) for v in chosen])


def read_latest_snapshot(spark: SparkSession, root: str, table_name: str) -> DataFrame:
    """The snapshot of the greatest run date present, even if it is empty.

    A table stored without run dates is read whole, sub-folders included.  Raises
    ``FileNotFoundError`` when the table has no file at all.
    """
    return latest_snapshot(spark, root, table_name)[1]


def latest_snapshot(spark: SparkSession, root: str, table_name: str) -> tuple[str | None, DataFrame]:
    """As ``read_latest_snapshot``, with the run date that was read (None without dates)."""
    dates = run_dates(spark, root, table_name)
    if dates:
        return dates[-1], read_snapshot(spark, root, table_name, dates[-1])
    folder = _table_dir(spark, root, table_name)
    if not fs.has_files_below(spark, folder):
        raise FileNotFoundError(f"no snapshot of {table_name} under {root}")
    return None, spark.read.option("recursiveFileLookup", "true").parquet(folder)


def freshness(spark: SparkSession, root: str, table_names: Sequence[str]) -> DataFrame:
    """What a reader of the latest snapshots gets of each table: ``table_name``, ``run_date``
    (NULL if undated), ``row_count`` and ``days_behind`` the newest run date of any table."""
    latest = {name: latest_snapshot(spark, root, name) for name in table_names}
    newest = max((date for date, _ in latest.values() if date), default=None)
    counts = [rows.agg(F.count("*").alias("row_count")).select(
        F.lit(name).alias("table_name"), F.lit(date).cast("date").alias("run_date"), "row_count",
        F.datediff(F.lit(newest).cast("date"), F.lit(date).cast("date")).alias("days_behind"))
        for name, (date, rows) in latest.items()]
    return reduce(DataFrame.unionByName, counts)


def read_snapshot_history(spark: SparkSession, root: str, table_name: str) -> DataFrame:
    """Every run date's snapshot at once, with ``run_date`` as a date column.

    All chosen versions are read in a single scan; the run date comes from
    each file's folder, and schemas of different dates are merged by name.
    """
    table = _table_dir(spark, root, table_name)
    leaves = []
    for date in run_dates(spark, root, table_name):
        folder = f"{table}/{RUN_DATE}={date}"
        for v in versioned.visible_versions(spark, folder):
            leaves.append((folder, v, date))
    if not leaves:
        raise FileNotFoundError(f"no snapshot of {table_name} under {root}")
    return _read_versions(spark, leaves, with_date=True)


def table_history(spark: SparkSession, root: str, table_name: str) -> DataFrame:
    """Every version of every row with its validity dates; see ``snapshot_versions``."""
    dates = [dt.date.fromisoformat(date) for date in run_dates(spark, root, table_name)]
    return snapshot_versions(read_snapshot_history(spark, root, table_name), dates, RUN_DATE)


def _read_versions(spark: SparkSession, leaves, with_date: bool = False) -> DataFrame:
    schema = None
    for folder, v, _ in leaves:
        s = versioned.version_schema(spark, folder, v)
        if schema is None:
            schema = s
        else:
            for field in s.fields:
                if field.name not in schema.fieldNames():
                    schema = schema.add(field)
    paths = [f"{folder}/v={v}" for folder, v, _ in leaves if fs.has_data_files(spark, f"{folder}/v={v}")]
    if paths:
        df = spark.read.schema(schema).parquet(*paths)
        if with_date:
            df = df.withColumn(RUN_DATE, F.to_date(F.regexp_extract(
                F.col("_metadata.file_path"), rf"{RUN_DATE}=(\d{{4}}-\d{{2}}-\d{{2}})", 1)))
    else:
        df = spark.createDataFrame([], schema)
        if with_date:
            df = df.withColumn(RUN_DATE, F.lit(None).cast("date"))
    return df
