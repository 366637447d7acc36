"""Dense sequential keys in a stated total order, without a global window.

A window ordered over the whole table runs in a single task.  Instead the rows
are range-partitioned on the order, sorted within partitions and checkpointed
(so partition contents are stable if a task is retried), each partition's row
count is gathered (one small row per partition) and turned into a starting
offset, and every row gets ``start + offset + position within partition``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemart.session import ensure_checkpoint_dir


def dense_keys(df: DataFrame, order: Sequence[str | Column], key_name: str = "key",
               start: int = 1, partitions: int | None = None) -> DataFrame:
    """Number rows ``start, start+1, ...`` with no gaps in the given order.

    The order must be total (no ties) for the numbering to be reproducible.
    """
    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    order = [F.col(c) if isinstance(c, str) else c for c in order]
    ranged = (df.repartitionByRange(*([partitions] if partitions else []), *order)
              .sortWithinPartitions(*order)
              .withColumn("_pid", F.spark_partition_id())
              .withColumn("_pos", F.monotonically_increasing_id())
              .checkpoint(eager=True))
    counts = ranged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"),
                                        F.min("_pos").alias("_first")).collect()
    offsets = []
    running = 0
    for row in sorted(counts, key=lambda r: r["_pid"]):
        offsets.append((row["_pid"], running, row["_first"]))
        running += row["_n"]
    offset_df = spark.createDataFrame(offsets, "_pid int, _offset long, _first long")
    # One row per partition: a bounded lookup, broadcast to every task.
    keyed = ranged.join(F.broadcast(offset_df), "_pid")
    key = (F.lit(start) + F.col("_offset") + F.col("_pos") - F.col("_first")).cast("long")
    return keyed.withColumn(key_name, key).drop("_pid", "_pos", "_offset", "_first")
