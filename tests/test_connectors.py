"""The JDBC export and exactly-once ingestion."""

from __future__ import annotations

import os
from tidemart.streaming.ingest import ingest_new_files, read_raw


def test_ingest_reads_each_landed_file_once(spark, work_dir):
    schema = "id long, v string"
    landing, raw, ck = (os.path.join(work_dir, p) for p in ("landing", "raw", "ck"))
    spark.createDataFrame([(1, "a"), (2, "b")], schema).write.parquet(f"{landing}/f1")
    ingest_new_files(spark, landing, spark.createDataFrame([], schema).schema, raw, ck)
    ingest_new_files(spark, landing, spark.createDataFrame([], schema).schema, raw, ck)
    assert read_raw(spark, raw, spark.createDataFrame([], schema).schema).count() == 2
    spark.createDataFrame([(3, "c"), (3, "c")], schema).write.parquet(f"{landing}/f2")
    ingest_new_files(spark, landing, spark.createDataFrame([], schema).schema, raw, ck)
    got = sorted(tuple(r) for r in read_raw(spark, raw, spark.createDataFrame([], schema).schema).collect())
    assert got == [(1, "a"), (2, "b"), (3, "c"), (3, "c")]
