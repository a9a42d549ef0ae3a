"""Ingest: raw comma-separated log lines to the typed 85-column log.

The log is not CSV: quotes are ordinary characters, every comma splits,
empty trailing fields count and fields past the 85th are ignored.  A line is
split with a limit equal to its length, so a line made only of commas keeps
its last commas in the final field; in particular a line of exactly 84
commas yields 84 fields and is dropped.  A number that does not parse under
Java's rules is stored as 0.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bidscope.functions.text import parse_double, parse_int
from bidscope.schema import LOG_FIELDS, NUM_LOG_FIELDS


def _fields(value: Column) -> Column:
    return F.split(value, ",", F.length(value))


def split_log(lines: DataFrame) -> DataFrame:
    """Lines (``value``) to ``fields`` arrays, keeping lines with at least 85 fields.

    The filter counts commas, so that only lines that stay are split, and once.
    """
    value = F.col("value")
    pieces = F.length(value) - F.length(F.replace(value, F.lit(","))) + 1
    return lines.where(F.least(pieces, F.length(value)) >= NUM_LOG_FIELDS).select(_fields(value).alias("fields"))


def _typed(name: str, kind: str, text: Column) -> Column:
    if kind == "i":
        return F.coalesce(parse_int(text), F.lit(0)).alias(name)
    if kind == "d":
        return F.coalesce(parse_double(text), F.lit(0.0)).alias(name)
    return text.alias(name)


def type_log(fields: DataFrame) -> DataFrame:
    """Name and type the first 85 fields; a bad int or double becomes 0."""
    return fields.select(*[
        _typed(name, kind, F.get(F.col("fields"), i)) for i, (name, kind) in enumerate(LOG_FIELDS)
    ])


def ingest_log(lines: DataFrame) -> DataFrame:
    """Raw lines to the typed log: ``split_log`` then ``type_log``."""
    return type_log(split_log(lines))


def ingest_rejects(lines: DataFrame) -> DataFrame:
    """Lines that ingest drops, with their number of comma-separated fields.

    ``fields`` counts every comma (an empty line has 1, the 84-comma line
    85).  Every line is either ingested or returned here.
    """
    value = F.col("value")
    return (
        lines.where(F.size(_fields(value)) < NUM_LOG_FIELDS)
        .select(value, F.size(F.split(value, ",", -1)).alias("fields"))
    )


def ingest_coercions(lines: DataFrame) -> DataFrame:
    """One row per numeric field of an ingested line whose text was stored as 0.

    Columns: ``sessionid`` (the line's first field), ``field`` (column name)
    and ``raw`` (the text unchanged).  Repeated lines repeat their rows.
    """
    checks = []
    for i, (name, kind) in enumerate(LOG_FIELDS):
        if kind == "s":
            continue
        text = F.get(F.col("fields"), i)
        valid = (parse_int(text) if kind == "i" else parse_double(text)).isNotNull()
        checks.append(F.struct(F.lit(name).alias("field"), text.alias("raw"), valid.alias("ok")))
    bad = F.filter(F.array(*checks), lambda c: ~F.coalesce(c["ok"], F.lit(False)))
    return (
        split_log(lines)
        .select(F.get(F.col("fields"), 0).alias("sessionid"), F.explode(bad).alias("c"))
        .select("sessionid", F.col("c.field").alias("field"), F.col("c.raw").alias("raw"))
    )
