"""JDBC sinks for report tables."""

from __future__ import annotations

from pyspark.sql import DataFrame

# Rows per insert batch when appending.
DEFAULT_BATCH_SIZE = 1000


def overwrite_jdbc(report: DataFrame, url: str, table: str, properties: dict | None = None) -> None:
    """Replace database table ``table`` with the report's rows."""
    report.write.mode("overwrite").jdbc(url, table, properties=properties or {})


def append_jdbc(
    report: DataFrame, url: str, table: str, properties: dict | None = None,
    batch_size: int = DEFAULT_BATCH_SIZE,
) -> None:
    """Insert the report's rows into an existing table in batches."""
    (report.write.mode("append").option("batchsize", str(batch_size))
     .jdbc(url, table, properties=properties or {}))
