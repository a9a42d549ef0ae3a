"""Tagging rules on small rows built here, including odd values."""

from __future__ import annotations

from bidscope.operators import tags as TG
from bidscope.schema import LOG_SCHEMA


def _log(spark, rows):
    """Events from dicts of column values; unset strings are '' and numbers 0."""
    full = []
    for r in rows:
        vals = []
        for f in LOG_SCHEMA.fields:
            if f.name in r:
                vals.append(r[f.name])
            elif f.dataType.simpleString() == "string":
                vals.append("")
            elif f.dataType.simpleString() == "int":
                vals.append(0)
            else:
                vals.append(0.0)
        full.append(tuple(vals))
    return spark.createDataFrame(full, LOG_SCHEMA)


def _tags(df):
    return sorted((r.sessionid, r.tag, r.weight) for r in df.collect())


def test_slot_type_padding(spark):
    log = _log(spark, [{"sessionid": str(v), "adspacetype": v, "adplatformproviderid": 7} for v in (9, 12, 123, -1)])
    got = {(s, t) for s, t, _ in _tags(TG.ad_tags(log)) if t.startswith("LC")}
    assert got == {("9", "LC09"), ("12", "LC12"), ("123", "LC123"), ("-1", "LC0-1")}


def test_keywords_count_utf16_and_keep_repeats(spark):
    stop = spark.createDataFrame([("news",)], "word string")
    log = _log(spark, [{"sessionid": "s", "keywords": "ab|abc|abc|😀😀|news|News|123456789|😀😀😀😀"}, {"sessionid": "n", "keywords": None}])
    got = [t for _, t, _ in _tags(TG.keyword_tags(log, stop))]
    assert sorted(got) == sorted(["Kabc", "Kabc", "K😀😀", "KNews", "K😀😀😀😀"])


def test_location_tags_repeat_equal_names(spark):
    log = _log(spark, [{"sessionid": "s", "provincename": "上海市", "cityname": "上海市"},
                       {"sessionid": "b", "provincename": "　", "cityname": None}])
    assert _tags(TG.location_tags(log)) == [("s", "上海市", 1), ("s", "上海市", 1)]


def test_app_tags_fall_back_through_dictionary(spark):
    dictionary = spark.createDataFrame([("a1", "Maps"), ("a2", " ")], "appid string, name string")
    log = _log(spark, [
        {"sessionid": "named", "appname": "Chat", "appid": "a1"},
        {"sessionid": "listed", "appname": " ", "appid": "a1"},
        {"sessionid": "blankname", "appname": "", "appid": "a2"},
        {"sessionid": "unlisted", "appname": None, "appid": "x9"},
        {"sessionid": "none", "appname": "", "appid": "\t"},
    ])
    assert _tags(TG.app_tags(log, dictionary)) == [
        ("blankname", " ", 1), ("listed", "Maps", 1), ("named", "APPChat", 1), ("unlisted", "x9", 1)]


def test_device_codes(spark):
    log = _log(spark, [{"sessionid": "s", "client": 4, "networkmannerid": 3, "ispname": "移动 "}])
    assert [t for _, t, _ in _tags(TG.device_tags(log))] == ["D00010004", "D00020003", "D00030004"]


def test_event_tags_of_one_event(spark):
    dictionary = spark.createDataFrame([("app7", "Weather")], "appid string, name string")
    stop = spark.createDataFrame([("sale",)], "word string")
    log = _log(spark, [{
        "sessionid": "e", "mac": "m-5", "idfasha1": "f-9", "adspacetype": 3, "adspacetypename": "banner",
        "adplatformproviderid": 77, "appname": "", "appid": "app7", "client": 2, "networkmannerid": 1,
        "ispname": "移动", "provincename": "North", "cityname": "Harbour", "keywords": "sale|running",
    }])
    got = {(t, w) for _, t, w in _tags(TG.event_tags(log, dictionary, stop))}
    assert got == {("MC:m-5", 0), ("IDS:f-9", 0), ("LC03", 1), ("LNbanner", 1), ("CN77", 1), ("Weather", 1),
                   ("D00010002", 1), ("D00020001", 1), ("D00030001", 1), ("North", 1), ("Harbour", 1), ("Krunning", 1)}


def test_unidentified_and_blank_id_events(spark):
    from bidscope.operators.identity import with_ids, with_primary_id

    log = _log(spark, [
        {"sessionid": "none"},
        {"sessionid": "blank", "idfa": " "},
        {"sessionid": "hashed", "idfamd5": "a", "openudidmd5": "b"},
    ])
    ids = {r.sessionid: list(r.ids) for r in with_ids(log).collect()}
    assert ids == {"blank": [], "hashed": ["IDM:a", "ODM:b"]}
    primary = {r.sessionid: r.primary_id for r in with_primary_id(log).collect()}
    assert primary == {"none": None, "blank": None, "hashed": "MD5ODb"}
    dictionary = spark.createDataFrame([], "appid string, name string")
    stop = spark.createDataFrame([], "word string")
    sessions = {r.sessionid for r in TG.event_tags(log, dictionary, stop).collect()}
    assert sessions == {"blank", "hashed"}


def test_located_filter_uses_the_loose_box(spark):
    from bidscope.operators.identity import TIGHT_BOX, filter_identified_located

    log = _log(spark, [
        {"sessionid": "in", "imei": "i1", "long": "73.0", "lat": "54"},
        {"sessionid": "edge", "imei": "i2", "long": " 136 ", "lat": "3.0"},
        {"sessionid": "out", "imei": "i3", "long": "136.01", "lat": "30"},
        {"sessionid": "junk", "imei": "i4", "long": "1,2", "lat": "30"},
        {"sessionid": "noid", "long": "100", "lat": "30"},
    ])
    got = sorted(r.sessionid for r in filter_identified_located(log).collect())
    assert got == ["edge", "in"]
    assert [r.sessionid for r in filter_identified_located(log, TIGHT_BOX).collect()] == []


def test_side_inputs_read_from_text_files(spark, scratch):
    from bidscope.sources.side_inputs import read_app_dictionary, read_stopwords

    with open(f"{scratch}/dict.txt", "w", encoding="utf-8") as fh:
        fh.write("1\tMaps\tTools\thttp://x\ta1\n2\tMaps2\tTools\thttp://y\ta1\t\n3\tEmpty\tTools\thttp://z\t\n")
    with open(f"{scratch}/stop.txt", "w", encoding="utf-8") as fh:
        fh.write("news\nnews\n News\n\n")
    report = sorted(tuple(r) for r in read_app_dictionary(spark, f"{scratch}/dict.txt", "report").collect())
    assert report == [("a1", "Maps"), ("a1", "Maps2")]
    tags = sorted(tuple(r) for r in read_app_dictionary(spark, f"{scratch}/dict.txt", "tags").collect())
    assert tags == [("", "Empty"), ("a1", "Maps")]
    words = sorted(r.word for r in read_stopwords(spark, f"{scratch}/stop.txt").collect())
    assert words == ["", " News", "news"]
