"""Audience questions and stored profiles, on small logs with answers worked out by hand."""

from __future__ import annotations

import re
from collections import Counter
from datetime import datetime

from bidscope.operators import audience as A
from bidscope.operators import graph as G
from bidscope.operators import profiles as P
from bidscope.operators.store import stored_profile_tags
from bidscope.plans import profiles
from bidscope.schema import ID_COLUMNS

# Made-up events: (mac, imei, channel, requestmode, iseffective).
EVENTS = [
    ("m1", "i1", 7, 2, 1), ("m1", "i1", 7, 2, 1), ("m1", "", 8, 2, 1), ("m2", "", 7, 2, 1),
    ("", "i3", 9, 2, 0), (" ", None, 8, 2, 1), (None, None, 6, 2, 1), ("m2", "i3", 9, 3, 1), ("m4", "", 9, 1, 1),
]


def _log(spark):
    ids = ", ".join(f"{c} string" for c in ID_COLUMNS if c not in ("mac", "imei"))
    rows = [(str(k), *e, *[None] * (len(ID_COLUMNS) - 2)) for k, e in enumerate(EVENTS)]
    return spark.createDataFrame(
        rows, f"sessionid string, mac string, imei string, adplatformproviderid int, requestmode int, iseffective int, {ids}")


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_shared_ids(spark):
    assert _rows(A.shared_ids(_log(spark))) == [
        ("IM:i1", 2, 1), ("IM:i3", 2, 1), ("MC:m1", 3, 1), ("MC:m2", 2, 1), ("MC:m4", 1, 0)]


def test_channel_reach(spark):
    log = _log(spark)
    assert _rows(A.channel_reach(log, G.identity_components(log))) == [
        (6, 1, 0, 0, None), (7, 3, 2, 1, 1.5), (8, 2, 1, 0, 1.0)]


def test_tag_audiences_count_clickers_by_profile(spark):
    log = _log(spark)
    tags = spark.createDataFrame(
        [("IM:i1", "red", 2), ("IM:i3", "red", 1), ("IM:i3", "", 1), ("IM:i3", "IM:i3", 0)],
        "profile_id string, tag string, weight long")
    assert _rows(A.tag_audiences(log, tags, G.identity_components(log))) == [("", 1, 1), ("red", 2, 1)]


def test_tag_audiences_do_not_sum_tags_per_device(spark, tables_small):
    found = profiles.tag_audiences(spark, tables_small)
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert not re.search(r"hashpartitioning\(first_id#\d+, tag#", plan)
    counts = Counter(r.tag for r in profiles.user_profiles(spark, tables_small).collect() if r.weight > 0)
    assert {r.tag: r.profiles for r in found.collect()} == counts


def test_members_by_rows_hold_what_members_hold(spark, tables_small):
    rows = profiles.component_members_by_rows(spark, tables_small).collect()
    lists = profiles.component_members(spark, tables_small).collect()
    assert sorted((r.component, r.id, r.size) for r in rows) == sorted(
        (r.component, m, r.size) for r in lists for m in r.members)


def test_stored_tags_with_separators_inside(spark):
    old, new = datetime(2020, 1, 1), datetime(2021, 1, 1)
    cells = spark.createDataFrame([
        ("k", "userTags", "old:9", old), ("k", "userTags", "IM:1:0,a,b:2,a,b:3,:4,x\ny:5,rest:6z", new),
        ("k", "other", "no:1", new), ("e", "userTags", "", new), ("d", "userTags", "a:1234567890123456789,b:1", new),
    ], "row_key string, qualifier string, value string, written_at timestamp")
    assert _rows(stored_profile_tags(cells)) == [
        ("d", "a:1234567890123456789,b", 1), ("k", "", 4), ("k", "IM:1", 0), ("k", "a,b", 5), ("k", "x\ny", 5)]
    # Only cells are shuffled, not the tags in them.
    assert stored_profile_tags(cells)._jdf.queryExecution().executedPlan().toString().count("Exchange") == 1


def _history(spark, rows):
    return spark.createDataFrame(rows, "row_key string, tag string, weight long")


def test_history_follows_its_ids_and_keeps_all_weight(spark, tables_small):
    fresh = {(r.profile_id, r.tag): r.weight for r in profiles.user_profiles(spark, tables_small).collect()}

    def merged(history):
        frame = P.merge_profile_history(
            profiles.inputs.log(spark, tables_small), profiles.inputs.dict_tags(spark, tables_small),
            profiles.inputs.stop(spark, tables_small), _history(spark, history))
        return {(r.profile_id, r.tag): r.weight for r in frame.collect()}

    assert merged([]) == fresh
    profile, member = next((p, t) for (p, t), w in sorted(fresh.items()) if w == 0 and p != t)
    # The stored profile has a key that no event holds any more, but a member that one does.
    got = merged([("~gone", member, 0), ("~gone", "kept", 5), ("~alone", "kept", 2)])
    assert got == fresh | {(profile, "~gone"): 0, (profile, "kept"): 5, ("~alone", "~alone"): 0, ("~alone", "kept"): 2}
