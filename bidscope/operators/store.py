"""The profile store as a table of versioned cells.

The store holds cells ``(row_key, qualifier, value, written_at)``; a key may
hold several versions of a qualifier and the one with the latest
``written_at`` is current.  Every operation here returns a new table and is
meant to be written as a new snapshot, never over the snapshot it read.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Qualifier under which a profile's tag text is stored.
USER_TAGS = "userTags"

_CELL = ["row_key", "qualifier", "value", "written_at"]


def current_cells(cells: DataFrame) -> DataFrame:
    """The latest version of each ``(row_key, qualifier)``: value and written_at."""
    latest = F.max_by(F.struct("value", "written_at"), F.col("written_at"))
    return (
        cells.groupBy("row_key", "qualifier").agg(latest.alias("_c"))
        .select("row_key", "qualifier", F.col("_c.value").alias("value"),
                F.col("_c.written_at").alias("written_at"))
    )


def scan_profiles(cells: DataFrame, qualifier: str = USER_TAGS) -> DataFrame:
    """Every row key with the current value of ``qualifier`` (null when it has none)."""
    mine = F.col("qualifier") == F.lit(qualifier)
    value = F.max_by(F.when(mine, F.col("value")), F.when(mine, F.col("written_at")))
    return cells.groupBy("row_key").agg(value.alias("value"))


def delete_profiles(cells: DataFrame, removals: DataFrame) -> DataFrame:
    """Apply removal requests; returns every version that is left.

    Each request removes the then-latest version of its exact
    ``(row_key, qualifier)``, so k requests remove the k latest versions and
    the next older one becomes current.  Only cells with a request are ranked.
    """
    keys = ["row_key", "qualifier"]
    counts = removals.groupBy(*keys).agg(F.count(F.lit(1)).alias("_removed"))
    newest_first = Window.partitionBy(*keys).orderBy(F.col("written_at").desc())
    asked = cells.join(counts, keys).withColumn("_rank", F.row_number().over(newest_first))
    left = asked.where(F.col("_rank") > F.col("_removed"))
    return cells.join(counts, keys, "left_anti").select(*_CELL).unionByName(left.select(*_CELL))


def upsert_profiles(cells: DataFrame, profile_text: DataFrame, written_at=None) -> DataFrame:
    """Add each profile's text as the latest ``userTags`` version; returns every version.

    ``profile_text`` has columns ``(profile_id, tags)``.  A text that is
    current already is not written again.  A new version gets ``written_at``
    (default now), or a moment after the version before it if that is later.
    """
    stamp = F.current_timestamp() if written_at is None else F.lit(written_at)
    new = profile_text.select(F.col("profile_id").alias("row_key"), F.lit(USER_TAGS).alias("qualifier"), "tags")
    changed = new.join(current_cells(cells), ["row_key", "qualifier"], "left").where(~F.col("tags").eqNullSafe(F.col("value")))
    after = F.col("written_at") + F.expr("INTERVAL 0.000001 SECOND")
    return cells.select(*_CELL).unionByName(changed.select(
        "row_key", "qualifier", F.col("tags").alias("value"),
        F.greatest(stamp.cast("timestamp_ntz"), after).alias("written_at")))


def refresh_profiles(cells: DataFrame, profile_text: DataFrame, written_at=None) -> DataFrame:
    """As :func:`upsert_profiles`, but keys without a new profile lose their ``userTags``."""
    fresh = profile_text.select(F.col("profile_id").alias("row_key"))
    others = cells.where(F.col("qualifier") != F.lit(USER_TAGS))
    kept = cells.where(F.col("qualifier") == F.lit(USER_TAGS)).join(fresh, "row_key", "left_semi")
    return upsert_profiles(others.select(*_CELL).unionByName(kept.select(*_CELL)), profile_text, written_at)


# A pair ends at the first ':' before 1 to 18 digits and a ',' or the end; tags may hold ':' and ','.
_PAIR = r"(?s)\G(.*?):([0-9]{1,18})(?:,|\z)"


def tag_pairs(text: Column) -> Column:
    """The pairs ``(tag, weight)`` of a tag text, both as text."""
    tags, weights = (F.regexp_extract_all(text, F.lit(_PAIR), F.lit(k)) for k in (1, 2))
    return F.arrays_zip(tags.alias("tag"), weights.alias("weight"))


def stored_profile_tags(cells: DataFrame) -> DataFrame:
    """The current tag texts as rows ``(row_key, tag, weight)``; a tag listed twice is summed.

    What follows the last complete pair of a text is left out.  Grouping by the
    qualifier too, though there is only one, keeps the tags where their text is.
    """
    current = current_cells(cells.where(F.col("qualifier") == F.lit(USER_TAGS)))
    pairs = current.select("row_key", "qualifier", F.explode(tag_pairs(F.col("value"))).alias("_p"))
    return pairs.groupBy("row_key", "qualifier", F.col("_p.tag").alias("tag")).agg(
        F.sum(F.col("_p.weight").cast("long")).alias("weight")).drop("qualifier")
