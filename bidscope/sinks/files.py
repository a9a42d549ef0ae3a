"""File sinks."""

from __future__ import annotations

import math
from decimal import Decimal

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def write_log(log: DataFrame, path: str) -> None:
    """Write the typed log as Parquet; fails when ``path`` exists."""
    log.write.mode("errorifexists").parquet(path)


def write_log_partitioned(log: DataFrame, path: str) -> None:
    """Write the typed log with a directory per province and city.

    ``rebalance`` evens out file sizes without a full sort, so one big
    city does not become one huge task.  Read it back with
    ``read_partitioned_log``.
    """
    (log.hint("rebalance", "provincename", "cityname")
     .write.mode("errorifexists").partitionBy("provincename", "cityname").parquet(path))


def write_snapshot(df: DataFrame, path: str, source_paths: tuple[str, ...] = ()) -> str:
    """Write ``df`` as a new Parquet snapshot at ``path`` and return the path.

    Refuses to write over an existing folder or over one of the snapshots
    the data was read from, so readers of the old snapshot are never cut off.
    """
    norm = path.rstrip("/")
    if any(norm == p.rstrip("/") for p in source_paths):
        raise ValueError(f"refusing to write snapshot over its own input: {path}")
    df.write.mode("errorifexists").parquet(path)
    return path


def write_json_lines(report: DataFrame, path: str) -> None:
    """Write a small report as one JSON-lines file, replacing the folder's earlier file.

    Only for results whose size is bounded by their number of groups.  The
    finished rows move to one task; ``repartition`` rather than ``coalesce``
    keeps the aggregation before it running on all tasks.
    """
    report.repartition(1).write.mode("overwrite").option("ignoreNullFields", "false").json(path)


def write_text_lines(lines: DataFrame, path: str) -> None:
    """Write a ``line`` column as text files into a new folder."""
    lines.select("line").write.mode("errorifexists").text(path)


def shortest_double_text(v: float) -> str:
    """The shortest decimal that reads back as ``v``, laid out as Java prints doubles.

    Plain notation with at least one fraction digit for 0.001 <= |v| < 10^7
    (``12.5``, ``0.001``), otherwise ``d.dddE<exp>`` (``1.0E-4``, ``1.2345E7``).
    """
    if math.isnan(v):
        return "NaN"
    if math.isinf(v):
        return "Infinity" if v > 0 else "-Infinity"
    if v == 0:
        return "-0.0" if math.copysign(1.0, v) < 0 else "0.0"
    sign = "-" if v < 0 else ""
    parts = Decimal(repr(abs(v))).normalize().as_tuple()
    digits = "".join(str(d) for d in parts.digits)
    point = len(digits) - 1 + parts.exponent
    if 1e-3 <= abs(v) < 1e7:
        if point >= 0:
            whole = digits[: point + 1].ljust(point + 1, "0")
            frac = digits[point + 1:] or "0"
        else:
            whole, frac = "0", "0" * (-point - 1) + digits
        return f"{sign}{whole}.{frac}"
    return f"{sign}{digits[0]}.{digits[1:] or '0'}E{point}"


@F.pandas_udf(T.StringType())
def _double_text(values: pd.Series) -> pd.Series:
    # Nulls arrive as NaN; the caller keeps only the results of non-null inputs.
    return values.astype("float64").map(shortest_double_text)


def java_text(col: Column, dtype: T.DataType) -> Column:
    """A value as text: decimal integers, shortest round-trip doubles, null as ``null``."""
    if isinstance(dtype, (T.DoubleType, T.FloatType)):
        text = F.when(col.isNotNull(), _double_text(col.cast("double")))
    else:
        text = col.cast("string")
    return F.coalesce(text, F.lit("null"))


def tuple_lines(report: DataFrame) -> DataFrame:
    """Each row as ``(v1,v2,...)`` text: unquoted, null as ``null``, no spaces."""
    fields = [java_text(F.col(f.name), f.dataType) for f in report.schema.fields]
    return report.select(F.concat(F.lit("("), F.concat_ws(",", *fields), F.lit(")")).alias("line"))

