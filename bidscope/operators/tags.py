"""Event tagging: each tagger turns events into ``(sessionid, tag, weight)`` rows.

Tags share one namespace and repeats are kept: a city named like its
province gives the same tag twice, and place, business and dictionary app
tags carry no prefix.  ``event_tags`` computes every tag of an identified
event in a single pass: one array per event, one ``explode`` and one
broadcast anti join for stop words.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bidscope.functions.geohash import with_geohash
from bidscope.functions.text import not_blank, parse_double, utf16_length
from bidscope.operators.identity import TIGHT_BOX, ids_column, identified, in_box
from bidscope.operators.skew import SMALL_ROWS, look_up
from bidscope.schema import ID_COLUMNS

# Keyword pieces are kept when 3 to 8 UTF-16 code units long.
KEYWORD_MIN_UNITS = 3
KEYWORD_MAX_UNITS = 8

_WEIGHT = "weight"


def ad_tag_array() -> Column:
    """Slot type (LC, zero-padded below 10), slot name (LN, if not blank), channel (CN)."""
    slot = F.col("adspacetype")
    return F.array_compact(F.array(
        F.concat(F.lit("LC"), F.when(slot < 10, F.lit("0")).otherwise(F.lit("")), slot.cast("string")),
        F.when(not_blank("adspacetypename"), F.concat(F.lit("LN"), F.col("adspacetypename"))),
        F.concat(F.lit("CN"), F.col("adplatformproviderid").cast("string")),
    ))


def device_tag_array() -> Column:
    """Operating system, network type and carrier codes; always three tags."""
    client = F.col("client")
    net = F.col("networkmannerid")
    isp = F.col("ispname")
    os_tag = (
        F.when(client == 1, "D00010001").when(client == 2, "D00010002")
        .when(client == 3, "D00010003").otherwise("D00010004")
    )
    net_tag = (
        F.when(net == 1, "D00020001").when(net == 2, "D00020002").when(net == 3, "D00020003")
        .when(net == 4, "D00020004").otherwise("D00020005")
    )
    isp_tag = (
        F.when(isp == "移动", "D00030001").when(isp == "联通", "D00030002")
        .when(isp == "电信", "D00030003").otherwise("D00030004")
    )
    return F.array(os_tag, net_tag, isp_tag)


def location_tag_array() -> Column:
    """Province and city names, each when not blank, unprefixed."""
    return F.array_compact(F.array(
        F.when(not_blank("provincename"), F.col("provincename")),
        F.when(not_blank("cityname"), F.col("cityname")),
    ))


def keyword_pieces() -> Column:
    """Keyword pieces of suitable length (split at '|'; null keywords give none)."""
    pieces = F.coalesce(F.split(F.col("keywords"), r"\|", -1), F.array().cast("array<string>"))
    return F.filter(pieces, lambda w: utf16_length(w).between(KEYWORD_MIN_UNITS, KEYWORD_MAX_UNITS))


def _spread_key(key: Column, df: DataFrame) -> Column:
    """``key``, or where it is null a text that differs from row to row.

    Rows that need no lookup would otherwise meet in one task when the side
    table is too large to broadcast.  No looked-up text holds a line break.
    """
    return F.coalesce(key, F.concat(F.lit("\n"), F.xxhash64(df["sessionid"]).cast("string")))


def lookup_app_name(log: DataFrame, dictionary: DataFrame, key: str = "appid") -> DataFrame:
    """Add ``app_name``: the tag-mode dictionary name of the id in ``key``, or the id itself when unlisted."""
    names = dictionary.select(F.col("appid").alias(key), F.struct("name").alias("_entry"))
    name = F.when(F.col("_entry").isNotNull(), F.col("_entry.name")).otherwise(F.col(key))
    return look_up(log, names, key).withColumn("app_name", name).drop("_entry")


def _with_app_tag(log: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Add ``_app_tag``: APP + logged name, else the dictionary name of the id, else the id."""
    unnamed = F.when(~not_blank("appname") & not_blank("appid"), F.col("appid"))
    tag = F.when(not_blank("appname"), F.concat(F.lit("APP"), F.col("appname"))).otherwise(F.col("app_name"))
    return lookup_app_name(log.withColumn("_unnamed", unnamed), dictionary, "_unnamed").withColumn(
        "_app_tag", tag).drop("_unnamed", "app_name")


def _explode_tags(df: DataFrame, tags: Column, key: str = "sessionid") -> DataFrame:
    return df.select(key, F.explode(tags).alias("tag"), F.lit(1).cast("long").alias(_WEIGHT))


def ad_tags(log: DataFrame) -> DataFrame:
    """Slot type, slot name and channel tags of every event."""
    return _explode_tags(log, ad_tag_array())


def device_tags(log: DataFrame) -> DataFrame:
    """Operating-system, network and carrier tags of every event."""
    return _explode_tags(log, device_tag_array())


def location_tags(log: DataFrame) -> DataFrame:
    """Province and city tags of every event."""
    return _explode_tags(log, location_tag_array())


def app_tags(log: DataFrame, dictionary: DataFrame) -> DataFrame:
    """App tag of every event, naming it through the tag-mode dictionary when needed."""
    tagged = _with_app_tag(log.select("sessionid", "appname", "appid"), dictionary)
    return (
        tagged.where(F.col("_app_tag").isNotNull())
        .select("sessionid", F.col("_app_tag").alias("tag"), F.lit(1).cast("long").alias(_WEIGHT))
    )


def drop_stopwords(rows: DataFrame, stop: DataFrame, key: str = "word") -> DataFrame:
    """Rows whose ``key`` is not exactly a stop word (anti join; null keys are kept).

    Repeated words stay repeated, unlike a set difference.
    """
    s = stop.select(F.col("word").alias("_stop"))
    if stop.count() <= SMALL_ROWS:
        return rows.join(F.broadcast(s), rows[key] == s["_stop"], "left_anti")
    return rows.join(s, _spread_key(rows[key], rows) == s["_stop"], "left_anti")


def keyword_tags(log: DataFrame, stop: DataFrame) -> DataFrame:
    """K + each keyword piece of 3 to 8 UTF-16 units that is not a stop word; repeats kept."""
    pieces = log.select("sessionid", F.explode(keyword_pieces()).alias("_word"))
    kept = drop_stopwords(pieces, stop, "_word")
    return kept.select("sessionid", F.concat(F.lit("K"), F.col("_word")).alias("tag"),
                       F.lit(1).cast("long").alias(_WEIGHT))


def business_tags(log: DataFrame, areas: DataFrame, box=TIGHT_BOX, key: str = "sessionid") -> DataFrame:
    """One tag per non-empty ';' piece of the stored business areas of the event's cell.

    Only events whose coordinates read as numbers inside ``box`` are looked
    up; the area store joins by shuffle unless its size is within the
    broadcast bound.  Rows carry column ``key`` of the event.
    """
    located = log.select(key, "long", "lat").where(in_box(F.col("long"), F.col("lat"), box))
    located = with_geohash(located, parse_double(F.col("long")), parse_double(F.col("lat")))
    a = areas.select(F.col("geohash").alias("_gh"), F.col("business"))
    joined = located.join(a, located["geohash"] == a["_gh"], "inner")
    pieces = F.filter(F.split(F.col("business"), ";", -1), lambda p: p != "")
    return _explode_tags(joined, pieces, key)


# Columns the full tagger reads from the log.
TAG_INPUT_COLUMNS = [
    "sessionid", "adspacetype", "adspacetypename", "adplatformproviderid", "appname", "appid",
    "client", "networkmannerid", "ispname", "keywords", "provincename", "cityname",
]


def identified_tag_rows(log: DataFrame, dictionary: DataFrame, stop: DataFrame) -> DataFrame:
    """All tags of identified events with their first id.

    Rows ``(sessionid, first_id, tag, weight)``: ad, app, device, keyword and
    location tags at weight 1 and each id at weight 0.  ``first_id`` is null
    for an identified event whose ids are all blank.
    """
    ev = log.select(*TAG_INPUT_COLUMNS, *ID_COLUMNS).where(identified())
    ev = ev.withColumn("_ids", ids_column())
    ev = _with_app_tag(ev, dictionary)

    def weighted(arr: Column, weight: int) -> Column:
        return F.transform(arr, lambda t: F.struct(
            t.alias("tag"), F.lit(weight).cast("long").alias(_WEIGHT),
            F.lit(None).cast("string").alias("word")))

    plain = F.concat(ad_tag_array(), F.array_compact(F.array(F.col("_app_tag"))),
                     device_tag_array(), location_tag_array())
    words = F.transform(keyword_pieces(), lambda w: F.struct(
        F.concat(F.lit("K"), w).alias("tag"), F.lit(1).cast("long").alias(_WEIGHT), w.alias("word")))
    rows = ev.select(
        "sessionid",
        F.get(F.col("_ids"), 0).alias("first_id"),
        F.explode(F.concat(weighted(F.col("_ids"), 0), weighted(plain, 1), words)).alias("t"),
    ).select("sessionid", "first_id", "t.tag", "t.weight", "t.word")
    return drop_stopwords(rows, stop, "word").drop("word")


def event_tags(
    log: DataFrame, dictionary: DataFrame, stop: DataFrame, extra_taggers=(),
) -> DataFrame:
    """Every profile tag of each identified event, ids included at weight 0.

    ``extra_taggers`` are further taggers, each a function from the
    identified events to ``(sessionid, tag, weight)`` rows, such as
    ``lambda ev: business_tags(ev, areas)``.
    """
    rows = identified_tag_rows(log, dictionary, stop).select("sessionid", "tag", "weight")
    identified_events = log.where(identified())
    for tagger in extra_taggers:
        rows = rows.unionByName(tagger(identified_events).select("sessionid", "tag", "weight"))
    return rows


def event_tags_with_business(
    log: DataFrame, dictionary: DataFrame, stop: DataFrame, areas: DataFrame
) -> DataFrame:
    """``event_tags`` plus business-area tags of the same identified events."""
    return event_tags(log, dictionary, stop, extra_taggers=[lambda ev: business_tags(ev, areas)])
