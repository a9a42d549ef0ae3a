"""Joins that hold up when a few keys have most of the rows.

A shuffle sends all rows of one key to one task.  Here the rows of frequent
keys stay where they are and meet a broadcast of the few table rows that
belong to them; only the others are shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TRACKED = 10_000  # items that the sketch of frequent keys may hold
MOST_KEYS = 1_000
SMALL_ROWS = 500_000  # of ids, names or numbers: some tens of megabytes


def task_share(rows: DataFrame) -> float:
    """The part of all rows that one shuffle task should have."""
    return 1 / int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def frequent_keys(rows: DataFrame, *keys: str) -> list[list]:
    """For each column its values that alone would fill a task, most frequent first.

    A sketch of frequent items finds them in one pass that shuffles no rows.
    """
    sketches = [F.expr(f"approx_top_k(`{key}`, {MOST_KEYS}, {TRACKED})") for key in keys]
    total, *found = rows.agg(F.count(F.lit(1)), *sketches).first()
    least = total * task_share(rows)
    return [[r["item"] for r in top if r["item"] is not None and r["count"] > least] for top in found]


def join_frequent(rows: DataFrame, table: DataFrame, key: str, how: str, frequent: list,
                  size: int | None = None) -> DataFrame:
    """Join ``table``, which has each ``key`` once, to ``rows``; those of ``frequent`` keys are not moved.

    Nor are rows without a key.  ``how`` may be any join that keeps only rows
    of the left side.  At most one table row per frequent key is broadcast,
    unless ``size``, which the table's rows must not exceed, is small enough to
    broadcast them all.
    """
    if size is not None and size <= SMALL_ROWS:
        return rows.join(F.broadcast(table), key, how)
    if not frequent:
        return rows.join(table, key, how)
    stays = F.col(key).isNull() | F.col(key).isin(frequent)
    few = F.broadcast(table.where(F.col(key).isin(frequent)))
    return rows.where(~stays).join(table, key, how).unionByName(rows.where(stays).join(few, key, how))


def look_up(rows: DataFrame, table: DataFrame, key: str) -> DataFrame:
    """Left join of a side table that has each ``key`` once, of any size.

    A table of up to ``SMALL_ROWS`` rows is broadcast.  With a larger one only
    the entries of frequent keys are.  A stream cannot be searched for
    frequent keys, so its join is left to Spark then.
    """
    size = table.count()
    search = size > SMALL_ROWS and not rows.isStreaming
    return join_frequent(rows, table, key, "left", frequent_keys(rows, key)[0] if search else [], size)
