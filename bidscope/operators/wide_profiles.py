"""Profiles of any length, spread over numbered cells.

One text per profile ends at the largest value that a store can hold, and a
placeholder id can glue millions of devices into one profile.  Here the text
is cut between its pairs, so every cell can be read alone, and a giant profile
is laid out by many tasks: its pairs are sorted over ranges, whose sizes then
give the offset at which each range starts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bidscope.operators.profiles import format_profiles
from bidscope.operators.skew import SMALL_ROWS, frequent_keys, join_frequent
from bidscope.operators.store import tag_pairs

CELL_BYTES = 16_384


def profile_cells(profiles: DataFrame, cell_bytes: int = CELL_BYTES) -> DataFrame:
    """Cells ``(profile_id, cell, value)`` of ``profiles (profile_id, tag, weight)``.

    A profile's text is its ``tag:weight`` pairs sorted by tag and joined by
    ','.  A pair that starts at byte ``p`` of it lies in cell ``p //
    cell_bytes``; pairs are never cut.  Needs a checkpoint folder.

    Most profiles fit into one cell and are simply gathered; only the pairs of
    longer ones are sorted over ranges.
    """
    profiles = profiles.where("profile_id IS NOT NULL")
    size = F.octet_length(_pair()) + 1
    long = profiles.groupBy("profile_id").agg(F.sum(size).alias("_size")).where(
        F.col("_size") > cell_bytes).select("profile_id").checkpoint()
    n = long.count()
    frequent = frequent_keys(profiles, "profile_id")[0] if n > SMALL_ROWS else []
    short = format_profiles(join_frequent(profiles, long, "profile_id", "left_anti", frequent, n)).select(
        "profile_id", F.lit(0).cast("long").alias("cell"), F.col("tags").alias("value"))
    if not n:
        return short
    return short.unionByName(_cells_by_range(
        join_frequent(profiles, long, "profile_id", "left_semi", frequent, n), cell_bytes))


def _pair() -> Column:
    return F.concat("tag", F.lit(":"), F.col("weight").cast("string"))


def _cells_by_range(profiles: DataFrame, cell_bytes: int) -> DataFrame:
    """Cells of profiles of any length, laid out by many tasks each."""
    rows = profiles.select("profile_id", "tag", _pair().alias("pair")).withColumn("size", F.octet_length("pair") + 1)
    # The checkpoint fixes the ranges, which a recomputation could cut elsewhere.
    ranged = rows.repartitionByRange("profile_id", "tag").withColumn("range", F.spark_partition_id()).checkpoint()
    earlier = Window.partitionBy("profile_id").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    starts = ranged.groupBy("profile_id", "range").agg(F.sum("size").alias("_size")).select(
        "profile_id", "range", F.coalesce(F.sum("_size").over(earlier), F.lit(0)).alias("_start"))
    before = Window.partitionBy("profile_id", "range").orderBy("tag").rowsBetween(Window.unboundedPreceding, -1)
    offset = F.col("_start") + F.coalesce(F.sum("size").over(before), F.lit(0))
    placed = ranged.join(starts, ["profile_id", "range"]).select(
        "profile_id", F.floor(offset / cell_bytes).alias("cell"), "tag", "pair")
    pairs = F.array_sort(F.collect_list(F.struct("tag", "pair")))
    return placed.groupBy("profile_id", "cell").agg(
        F.array_join(F.transform(pairs, lambda p: p["pair"]), ",").alias("value"))


def tags_of_cells(cells: DataFrame) -> DataFrame:
    """Read cells back into ``(profile_id, tag, weight)``, each cell by itself."""
    return cells.select("profile_id", F.explode(tag_pairs(F.col("value"))).alias("_p")).select(
        "profile_id", F.col("_p.tag").alias("tag"), F.col("_p.weight").cast("long").alias("weight"))
