"""Deal rows to tasks in bounded shares.

Adaptive execution sizes tasks by their compressed bytes.  Narrow rows of ids compress so well
that such a task holds many millions of them and needs gigabytes to sort or group them.  Here
the number of tasks follows the number of rows, so a task's memory stays the same however
large the tables are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

ROWS_PER_TASK = 250_000


def task_count(spark: SparkSession, rows: int) -> int:
    """Tasks for this many rows: no fewer than run at once, none with more than its share."""
    return max(spark.sparkContext.defaultParallelism, -(-rows // ROWS_PER_TASK))


def spread(df: DataFrame, key: str, tasks: int | None = None) -> DataFrame:
    """``df`` hash-partitioned by ``key`` over enough tasks for its rows.

    Joins and groupings by the key need no further shuffle; tables that are to meet in a join
    take the same number of ``tasks``.  Without one the rows are counted, which reads no column
    of a Parquet table.
    """
    return df.repartition(tasks or task_count(df.sparkSession, df.count()), key)
