"""Versioned Parquet folders: each write is a new complete version.

A table folder holds ``v=<n>`` sub-folders.  A write goes to a version number
never used before and becomes visible when Spark's commit protocol leaves its
``_SUCCESS`` marker; readers take the newest complete version.  Nothing is
overwritten or deleted, so a reader never sees a half-written table, a job
stopped mid-write leaves only an ignored incomplete folder, and reading the
current version while writing the next is safe.  The schema is stored beside
the data (written before it) so an empty version reads back with its
columns.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tidemart.storage import fs

def _schema_path(root: str, version: int) -> str:
    return f"{root}/_schema_v{version}.json"


def versions(spark: SparkSession, root: str) -> list[int]:
    """All version numbers present, complete or not."""
    out = []
    for name in fs.child_dirs(spark, root):
        if name.startswith("v=") and name[2:].isdigit():
            out.append(int(name[2:]))
    return sorted(out)


def complete_versions(spark: SparkSession, root: str) -> list[int]:
    return [v for v in versions(spark, root) if fs.is_complete(spark, f"{root}/v={v}")]


def current_version(spark: SparkSession, root: str) -> int | None:
    done = complete_versions(spark, root)
    return done[-1] if done else None


def _used_numbers(spark: SparkSession, root: str) -> list[int]:
    used = set(versions(spark, root))
    for name in fs.child_names(spark, root):
        if name.startswith("_schema_v") and name.endswith(".json"):
            number = name[len("_schema_v"):-len(".json")]
            if number.isdigit():
                used.add(int(number))
    return sorted(used)


def write_version(df: DataFrame, root: str, sort_by: list[str] | None = None,
                  append: bool = False) -> int:
    """Write ``df`` as the next version of the table at ``root``; returns it.

    The number is one above any number used before, complete or not, so an
    attempt never touches files of an earlier one.
    """
    spark = df.sparkSession
    used = _used_numbers(spark, root)
    version = (used[-1] + 1) if used else 1
    meta = {"schema": json.loads(df.schema.json()), "append": append}
    fs.write_text(spark, _schema_path(root, version), json.dumps(meta))
    out = df.sortWithinPartitions(*sort_by) if sort_by else df
    out.write.mode("errorifexists").option("compression", "zstd").parquet(f"{root}/v={version}")
    return version


def _meta(spark: SparkSession, root: str, version: int) -> dict:
    return json.loads(fs.read_text(spark, _schema_path(root, version)))


def version_schema(spark: SparkSession, root: str, version: int) -> StructType:
    return StructType.fromJson(_meta(spark, root, version)["schema"])


def is_append(spark: SparkSession, root: str, version: int) -> bool:
    """True for a version written to add to the one before it."""
    return bool(_meta(spark, root, version).get("append", False))


def visible_versions(spark: SparkSession, root: str) -> list[int]:
    """The versions a reader combines: the newest complete replacing version
    and every complete appending version after it."""
    done = complete_versions(spark, root)
    start = 0
    for i, v in enumerate(done):
        if not is_append(spark, root, v):
            start = i
    return done[start:]


def read_version(spark: SparkSession, root: str, version: int) -> DataFrame:
    """Read one complete version, empty or not."""
    schema = version_schema(spark, root, version)
    path = f"{root}/v={version}"
    if not fs.has_data_files(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path)


def read_current(spark: SparkSession, root: str) -> DataFrame | None:
    """The newest complete version, or None when the table has none."""
    version = current_version(spark, root)
    if version is None:
        return None
    return read_version(spark, root, version)
