"""Audience questions over profiles: who can be reached, where and how often.

All counts are exact.  Rows are summed per device before they meet the
component labels, so a device or channel with much of the log costs one row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bidscope.operators.identity import identified, ids_column
from bidscope.operators.profiles import event_profiles
from bidscope.operators.skew import frequent_keys, join_frequent

IMPRESSION, CLICK = 2, 3  # values of requestmode


def _effective(mode: int) -> Column:
    return (F.col("requestmode") == mode) & (F.col("iseffective") == 1)


def shared_ids(log: DataFrame) -> DataFrame:
    """How many events hold each id, and with how many other ids it occurs: ``(id, events, partners)``.

    An id with very many partners is likely a placeholder that merges
    strangers.  Equal id lists are counted first, so a hot id is not moved
    once per event.
    """
    lists = log.where(identified()).groupBy(F.array_distinct(ids_column()).alias("ids")).agg(F.count(F.lit(1)).alias("n"))
    rows = lists.select("n", "ids", F.explode("ids").alias("id"))
    events = rows.groupBy("id").agg(F.sum("n").alias("events"))
    partners = (
        rows.select("id", F.explode("ids").alias("_other")).where(F.col("id") != F.col("_other")).distinct()
        .groupBy("id").agg(F.count(F.lit(1)).alias("partners"))
    )
    return events.join(partners, "id", "left").select("id", "events", F.coalesce("partners", F.lit(0)).alias("partners"))


def channel_reach(log: DataFrame, components: DataFrame) -> DataFrame:
    """Impressions and people per ad channel.

    Returns ``(adplatformproviderid, impressions, reach, exclusive_reach,
    frequency)``: impressions with or without a known person, distinct people,
    people that no other channel reached, and impressions per person (null
    without people).
    """
    channel = "adplatformproviderid"
    per_device = (
        log.where(_effective(IMPRESSION)).groupBy(channel, F.get(ids_column(), 0).alias("id"))
        .agg(F.count(F.lit(1)).alias("n"))
    )
    per_person = per_device.join(components, "id", "left").groupBy(channel, "component").agg(F.sum("n").alias("n"))
    known = F.col("component").isNotNull()
    reach = per_person.groupBy(channel).agg(
        F.sum("n").alias("impressions"), F.count("component").alias("reach"), F.sum(F.when(known, F.col("n"))).alias("_seen"))
    only = (
        per_person.where(known).groupBy("component").agg(F.count(F.lit(1)).alias("_channels"), F.min(channel).alias(channel))
        .where("_channels = 1").groupBy(channel).agg(F.count(F.lit(1)).alias("exclusive_reach"))
    )
    return reach.join(only, channel, "left").select(
        channel, "impressions", "reach", F.coalesce("exclusive_reach", F.lit(0)).alias("exclusive_reach"),
        F.try_divide(F.col("_seen"), F.col("reach")).alias("frequency"))


def clickers(log: DataFrame, components: DataFrame) -> DataFrame:
    """Profiles that clicked an ad at least once: ``(profile_id)``."""
    return event_profiles(log.where(_effective(CLICK)), components).select("profile_id").distinct()


def tag_audiences(log: DataFrame, profiles: DataFrame, components: DataFrame) -> DataFrame:
    """Profiles that carry each tag with a weight, and how many of them ever clicked: ``(tag, profiles, clickers)``."""
    clicked = clickers(log, components).withColumn("_clicked", F.lit(1))
    return (
        profiles.where("weight > 0").join(clicked, "profile_id", "left")
        .groupBy("tag").agg(F.count(F.lit(1)).alias("profiles"), F.count("_clicked").alias("clickers"))
    )


def lookalike_profiles(profiles: DataFrame, clicked: DataFrame) -> DataFrame:
    """How much profiles that never clicked resemble those in ``clicked``: ``(profile_id, score)``.

    ``profiles (profile_id, tag, weight)`` is read three times, so it should be
    a written table.  A tag counts when its weight is above 0.  Its score is the
    share of clickers among its profiles, drawn towards the share ``s`` among
    all: ``(c + s) / (c + n)`` with ``c`` clickers and ``n`` others.  A profile
    has the average of its tags' scores, and ``s`` if it has no tag.
    """
    marked = profiles.groupBy("profile_id").agg(F.lit(1).alias("_")).join(
        clicked.withColumn("clicked", F.lit(True)), "profile_id", "left").select(
        "profile_id", F.coalesce("clicked", F.lit(False)).alias("clicked")).checkpoint()
    share = marked.agg(F.coalesce(F.avg(F.col("clicked").cast("double")), F.lit(0.0))).first()[0]
    tags = profiles.where("weight > 0").select("profile_id", "tag").join(marked, "profile_id")
    scores = tags.groupBy("tag").agg(
        ((F.count_if("clicked") + F.lit(share)) / F.count(F.lit(1))).alias("_score"))
    # Some tags are on most profiles, so their rows are not moved by tag.
    others = tags.where("NOT clicked").select("profile_id", "tag")
    scored = join_frequent(others, scores, "tag", "inner", frequent_keys(others, "tag")[0])
    average = scored.groupBy("profile_id").agg(F.avg("_score").alias("score"))
    return marked.where("NOT clicked").join(average, "profile_id", "left").select(
        "profile_id", F.coalesce("score", F.lit(share)).alias("score"))
