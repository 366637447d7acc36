"""Ingest landed extract files exactly once.

The landing folder is read as a file stream with a declared schema; Spark's
file source log in the checkpoint remembers which files were taken, and the
Parquet sink commits each micro-batch exactly once.  Running again after new
files land reads only those; running with nothing new adds nothing; a run
stopped at any point resumes from the last committed batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tidemart.streaming.common import run_available


def ingest_new_files(spark: SparkSession, landing_dir: str, schema: StructType, raw_dir: str,
                     checkpoint_dir: str, max_files_per_trigger: int | None = None) -> None:
    """Append the rows of every not-yet-ingested landed file to the raw table."""
    reader = spark.readStream.schema(schema).option("recursiveFileLookup", "true")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    query = (reader.parquet(landing_dir).writeStream.format("parquet").outputMode("append")
             .option("path", raw_dir).option("checkpointLocation", checkpoint_dir)
             .trigger(availableNow=True).start())
    run_available(query)


def read_raw(spark: SparkSession, raw_dir: str, schema: StructType) -> DataFrame:
    """The raw table: every ingested row, read through the sink's commit log."""
    return spark.read.schema(schema).parquet(raw_dir)
