"""Streaming sources."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from bidscope.schema import LOG_SCHEMA


def read_log_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The typed log as a stream of Parquet files.

    ``path`` is a folder or a glob; every file that matches is read once, in
    arrival order, and files that appear later become later batches.
    """
    reader = spark.readStream.schema(LOG_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(path)
