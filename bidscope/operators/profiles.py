"""Audience profiles: tags summed over every event of a linked group of ids.

A profile is a connected component of the identity graph, named by its
smallest id.  Each event's tags belong to the profile of its first id.  Tags
are summed per (first id, tag) before the join to the component labels, or
only per profile after it (see :func:`profiles_from_tag_rows`).  Profiles stay
rows ``(profile_id, tag, weight)``; only the export views gather a profile into
one value.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bidscope.functions.text import java_string_hash
from bidscope.operators.graph import attach_component, connected_components, identity_components, identity_edges
from bidscope.operators.identity import identified, ids_column
from bidscope.operators.tags import business_tags, identified_tag_rows


def merge_tags(rows: DataFrame) -> DataFrame:
    """Sum weights per ``(profile_id, tag)``."""
    return rows.groupBy("profile_id", "tag").agg(F.sum("weight").cast("long").alias("weight"))


def profiles_from_tag_rows(tag_rows: DataFrame, components: DataFrame, sum_devices: bool = True) -> DataFrame:
    """Profiles from ``(first_id, tag, weight)`` rows and ``(id, component)`` labels.

    ``sum_devices`` sums tags per device before they meet the labels.  That costs
    a shuffle of all tags and pays only if devices have many events in each task.
    The profiles are the same without it.
    """
    rows = tag_rows.where(F.col("first_id").isNotNull())
    if sum_devices:
        rows = rows.groupBy("first_id", "tag").agg(F.sum("weight").alias("weight"))
    return profiles_from_device_tags(rows, components)


def profiles_from_device_tags(device_tags: DataFrame, components: DataFrame) -> DataFrame:
    """Profiles from tags of devices, ``(first_id, tag, weight)``, and ``(id, component)`` labels.

    Devices without a label are left out.  Each task looks its share of the
    tags up in a hash table of its share of the labels: a label is one short row
    per id, while sorting or broadcasting the tags would take many times more.
    """
    labelled = attach_component(device_tags, components.hint("shuffle_hash"), key="first_id")
    return merge_tags(labelled.select(F.col("component").alias("profile_id"), "tag", "weight"))


def business_tag_rows(log: DataFrame, areas: DataFrame) -> DataFrame:
    """Business tags of identified events keyed by the event's first id."""
    ev = log.where(identified()).select(
        F.get(ids_column(), 0).alias("first_id"), "long", "lat")
    return business_tags(ev.where(F.col("first_id").isNotNull()), areas, key="first_id")


def event_profiles(log: DataFrame, components: DataFrame | None = None) -> DataFrame:
    """Each identified event with ids and the profile of its first id: ``(sessionid, profile_id)``."""
    if components is None:
        components = identity_components(log)
    ev = log.where(identified()).select("sessionid", F.get(ids_column(), 0).alias("first_id"))
    ev = ev.where(F.col("first_id").isNotNull())
    return attach_component(ev, components, key="first_id").select(
        "sessionid", F.col("component").alias("profile_id"))


def user_profiles(
    log: DataFrame, dictionary: DataFrame, stop: DataFrame, areas: DataFrame | None = None,
    components: DataFrame | None = None, sum_devices: bool = True,
) -> DataFrame:
    """The whole profile computation: ``(profile_id, tag, weight)``.

    ``dictionary`` is the tag-mode app dictionary and ``stop`` the stop-word
    set; with ``areas`` (the business-area store) business tags of each
    event's location are included.  Member ids appear at weight 0.  See
    :func:`profiles_from_tag_rows` for ``sum_devices``.
    """
    tag_rows = identified_tag_rows(log, dictionary, stop).select("first_id", "tag", "weight")
    if areas is not None:
        tag_rows = tag_rows.unionByName(business_tag_rows(log, areas))
    if components is None:
        components = identity_components(log)
    return profiles_from_tag_rows(tag_rows, components, sum_devices)


def merge_profile_history(
    log: DataFrame, dictionary: DataFrame, stop: DataFrame, history: DataFrame,
) -> DataFrame:
    """Profiles of the log and of the store together: ``(profile_id, tag, weight)``.

    ``history`` has rows ``(row_key, tag, weight)``.  Its tags of weight 0 are
    the ids that a stored profile had, so they link its key to today's ids, and
    stored weights go to the profile that holds the key now.  Several steps read
    the history, so it is checkpointed first.
    """
    history = history.checkpoint()
    keys = history.select(F.col("row_key").alias("src")).distinct()
    members = history.where("weight = 0").select(F.col("row_key").alias("src"), F.col("tag").alias("dst"))
    links = identity_edges(log).unionByName(members).unionByName(keys.withColumn("dst", F.col("src"))).checkpoint()
    components = connected_components(links.where("src != dst"), links.select(F.col("dst").alias("id")))
    rows = identified_tag_rows(log, dictionary, stop).select("first_id", "tag", "weight").unionByName(
        history.select(F.col("row_key").alias("first_id"), "tag", "weight")).unionByName(
        keys.select(F.col("src").alias("first_id"), F.col("src").alias("tag"), F.lit(0).alias("weight")))
    return profiles_from_tag_rows(rows, components, sum_devices=False)


def format_profiles(profiles: DataFrame) -> DataFrame:
    """Each profile as ``tag:weight`` pairs sorted by tag and joined by ','.

    No escaping: tags may hold ':' or ',', so the text is for export only.
    """
    pairs = F.array_sort(F.collect_list(F.struct("tag", "weight")))
    text = F.array_join(
        F.transform(pairs, lambda p: F.concat(p["tag"], F.lit(":"), p["weight"].cast("string"))), ",")
    return profiles.groupBy("profile_id").agg(text.alias("tags"))


def profile_tag_map(profiles: DataFrame) -> DataFrame:
    """Each profile's tags as a map from tag to summed weight."""
    return profiles.groupBy("profile_id").agg(
        F.map_from_entries(F.collect_list(F.struct("tag", "weight"))).alias("tags"))


def profile_legacy_ids(components: DataFrame) -> DataFrame:
    """Each profile's smallest 32-bit string hash among its member ids.

    This is the numeric key an older store used; unrelated profiles can
    share it because the hash collides.
    """
    return components.groupBy(F.col("component").alias("profile_id")).agg(
        F.min(java_string_hash(F.col("id"))).alias("legacy_id"))
