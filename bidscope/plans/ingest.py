"""Ingest jobs over the raw log lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from bidscope.operators import ingest as I
from bidscope.plans import inputs
from bidscope.plans.workspace import new_run_dir
from bidscope.sinks.files import write_log, write_log_partitioned
from bidscope.sources.tables import read_log, read_partitioned_log, read_raw_log


def ingest_log(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
               partitioned: bool = False, raw_path: str | None = None) -> DataFrame:
    """Typed log from the raw lines, written as Parquet and read back.

    ``raw_path`` reads text files, bzip2 or plain, instead of the table of lines.

    ``partitioned`` writes a directory per province and city.
    """
    path = out_dir or new_run_dir(spark, "ingest")
    lines = read_raw_log(spark, raw_path) if raw_path else inputs.raw_lines(spark, tables_dir)
    log = I.ingest_log(lines)
    if partitioned:
        write_log_partitioned(log, path)
        return read_partitioned_log(spark, path)
    write_log(log, path)
    return read_log(spark, path)


def ingest_rejects(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Dropped raw lines with their field counts, written to a quarantine folder."""
    path = out_dir or new_run_dir(spark, "quarantine")
    I.ingest_rejects(inputs.raw_lines(spark, tables_dir)).write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def ingest_coercions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Numeric fields of ingested lines whose text was invalid and stored as 0."""
    return I.ingest_coercions(inputs.raw_lines(spark, tables_dir))
