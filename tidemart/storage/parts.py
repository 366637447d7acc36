"""Tables stored in parts, so that a merge writes only the parts that it touches.

Each write puts the parts it replaces into a new folder and then publishes a new list that
names the current folder of every part.  The list appears in one step, after all files are
complete: readers see the table before a write or after it, and a stopped write leaves only
files that no list names.  Folders are never changed, so all other parts keep their files.
One writer per table at a time.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Collection
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType

from tidemart.storage import fs

PART = "part"
LIST_PREFIX, LIST_SUFFIX = "_parts_", ".json"


@dataclass
class PartList:
    """One state of a table: its schema, the folder of each part, and settings that hold as
    long as the table exists."""

    number: int = 0
    schema: StructType = field(default_factory=StructType)
    folders: dict[str, str] = field(default_factory=dict)
    settings: dict = field(default_factory=dict)


def current_list(spark: SparkSession, root: str) -> PartList | None:
    """The newest state of the table, or None if it was never written."""
    numbers = [int(name[len(LIST_PREFIX):-len(LIST_SUFFIX)]) for name in fs.child_names(spark, root)
               if name.startswith(LIST_PREFIX) and name.endswith(LIST_SUFFIX)]
    if not numbers:
        return None
    found = json.loads(fs.read_text(spark, f"{root}/{LIST_PREFIX}{max(numbers)}{LIST_SUFFIX}"))
    return PartList(max(numbers), StructType.fromJson(found["schema"]), found["folders"], found["settings"])


def read_parts(spark: SparkSession, root: str, state: PartList, names: Collection[str] | None = None) -> DataFrame:
    """The rows of the table in this state, or of some of its parts only."""
    folders = [f"{root}/{folder}" for name, folder in state.folders.items() if names is None or name in names]
    if not folders:
        return spark.createDataFrame([], state.schema)
    return spark.read.schema(state.schema).parquet(*folders)


def write_parts(rows: DataFrame, root: str, part: Column, settings: dict | None = None,
                kept_from: PartList | None = None, sort_by: Collection[str] = ()) -> PartList:
    """Write rows, dealt into parts, as the table's next state.

    Parts of ``kept_from`` that the rows do not touch stay as they are; without it the rows
    are the whole table.  Large parts are written by several tasks and small ones together.
    Rows that have the column ``part`` already lie together by part, and are not dealt again.
    """
    spark = rows.sparkSession
    before = current_list(spark, root)
    folder = f"data/{uuid.uuid4().hex}"
    dealt = rows if PART in rows.columns else rows.withColumn(PART, part).hint("rebalance", PART)
    rows = rows.drop(PART)
    (dealt.sortWithinPartitions(PART, *sort_by).write.option("compression", "zstd")
     .partitionBy(PART).parquet(f"{root}/{folder}"))
    written = {name.split("=", 1)[1]: f"{folder}/{name}" for name in fs.child_dirs(spark, f"{root}/{folder}")
               if name.startswith(f"{PART}=")}
    state = PartList((before.number if before else 0) + 1, rows.schema,
                     (kept_from.folders if kept_from else {}) | written,
                     (kept_from.settings if kept_from else None) or settings or {})
    text = json.dumps({"schema": json.loads(state.schema.json()), "folders": state.folders, "settings": state.settings})
    fs.publish_text(spark, f"{root}/{LIST_PREFIX}{state.number}{LIST_SUFFIX}", text)
    return state
