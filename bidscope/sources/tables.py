"""Reading the Parquet tables a job works on."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bidscope.schema import LOG_COLUMNS, LOG_SCHEMA


def table_path(tables_dir: str, name: str) -> str:
    """Location of table ``name`` inside a folder of Parquet tables."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read table ``name`` (``<tables_dir>/<name>.parquet``)."""
    return spark.read.parquet(table_path(tables_dir, name))


def read_log(spark: SparkSession, path: str) -> DataFrame:
    """Read a typed ad log written by ``write_log`` or ``write_log_partitioned``.

    The schema is supplied and the columns come back in log order.
    """
    return spark.read.schema(LOG_SCHEMA).parquet(path).select(*LOG_COLUMNS)


def read_partitioned_log(spark: SparkSession, path: str) -> DataFrame:
    """Read a log written with a directory per province and city.

    Partition directories cannot hold '' (it is written as the default
    partition and read back as null), so null is turned back into ''.
    """
    df = spark.read.schema(LOG_SCHEMA).parquet(path)
    return df.select(*[
        F.coalesce(F.col(n), F.lit("")).alias(n) if n in ("provincename", "cityname") else F.col(n)
        for n in LOG_COLUMNS
    ])


def read_raw_log(spark: SparkSession, path: str) -> DataFrame:
    """Read raw log text (plain or bzip2, any Hadoop file system) as ``value`` lines."""
    return spark.read.text(path)
