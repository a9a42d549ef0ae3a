"""Device identifiers of an event: filters, the id list and the primary id.

An event is *identified* when any of the 15 id columns is not '' (a value
of white space counts here).  Its *ids* are the non-blank ones, prefixed by
kind, in priority order; an identified event may still have none.  Ids are
never trimmed, case-folded or hashed, so raw and hashed forms stay apart.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bidscope.functions.text import not_blank, parse_double
from bidscope.schema import ID_COLUMNS, ID_PREFIXES, PRIMARY_ID_PREFIXES

# Inclusive coordinate boxes around the country: the loose one used to
# filter located events and the tight one used for business areas.
LOOSE_BOX = (73.0, 136.0, 3.0, 54.0)
TIGHT_BOX = (73.66, 135.05, 3.86, 53.55)


def identified() -> Column:
    """A filter for events with any id column that is not '' (null does not count).

    Plain comparisons reach the Parquet scan.  They give null, not false, where
    all ids are null or '', which a filter treats alike.
    """
    return reduce(Column.__or__, [F.col(c) != "" for c in ID_COLUMNS])


def filter_identified(log: DataFrame) -> DataFrame:
    """Events with at least one id column that is not ''."""
    return log.where(identified())


def in_box(lon_text: Column, lat_text: Column, box: tuple[float, float, float, float]) -> Column:
    """True when both texts read as numbers inside the inclusive box."""
    lon_min, lon_max, lat_min, lat_max = box
    lon = parse_double(lon_text)
    lat = parse_double(lat_text)
    # The explicit null tests reach the Parquet scan as pushed filters.
    inside = F.coalesce(lon.between(lon_min, lon_max) & lat.between(lat_min, lat_max), F.lit(False))
    return lon_text.isNotNull() & lat_text.isNotNull() & inside


def filter_identified_located(log: DataFrame, box=LOOSE_BOX) -> DataFrame:
    """Identified events whose coordinates lie inside ``box`` (bounds included)."""
    return log.where(identified() & in_box(F.col("long"), F.col("lat"), box))


def ids_column() -> Column:
    """Array of the event's non-blank ids, prefixed by kind, in priority order."""
    return F.array_compact(F.array(*[
        F.when(not_blank(c), F.concat(F.lit(p), F.col(c))) for c, p in ID_PREFIXES
    ]))


def with_ids(log: DataFrame) -> DataFrame:
    """Identified events with column ``ids`` added (possibly empty)."""
    return filter_identified(log).withColumn("ids", ids_column())


def primary_id_column() -> Column:
    """The first non-blank id in primary-id order with its prefix, or null."""
    return F.coalesce(*[
        F.when(not_blank(c), F.concat(F.lit(p), F.col(c))) for c, p in PRIMARY_ID_PREFIXES
    ])


def with_primary_id(log: DataFrame) -> DataFrame:
    """Every event with column ``primary_id`` added (null when it has no usable id)."""
    return log.withColumn("primary_id", primary_id_column())
