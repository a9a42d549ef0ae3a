"""Identity graph and profiles checked against a union-find and a Python fold."""

from __future__ import annotations

import os
from collections import defaultdict

import duckdb
import pytest

from bidscope.operators.graph import component_members, connected_components
from bidscope.operators.profiles import profiles_from_tag_rows
from bidscope.plans import profiles as plans
from bidscope.plans.reference_sql import load


def union_find_labels(edges, vertices):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for v in vertices:
        find(v)
    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    groups = defaultdict(list)
    for v in list(parent):
        groups[find(v)].append(v)
    return {v: min(members) for members in groups.values() for v in members}


def _edges_df(spark, pairs):
    return spark.createDataFrame(pairs, "src string, dst string")


def test_known_graph(spark):
    edges = [("dog", "cat"), ("dog", "emu"), ("emu", "cat"), ("fox", "emu"), ("yak", "pig"), ("ox", "pig")]
    got = {r.id: r.component for r in connected_components(_edges_df(spark, edges)).collect()}
    assert got == {"cat": "cat", "dog": "cat", "emu": "cat", "fox": "cat", "ox": "ox", "pig": "ox", "yak": "ox"}


@pytest.mark.parametrize("shape", ["chain", "star", "loop_and_isolated", "empty", "ladder", "pairs_and_stars"])
def test_shapes(spark, shape):
    if shape == "chain":
        edges = [(f"v{i:04d}", f"v{i + 1:04d}") for i in range(200)][::-1]
        vertices = []
    elif shape == "star":
        edges = [("hub", f"leaf{i}") for i in range(300)]
        vertices = []
    elif shape == "loop_and_isolated":
        edges = [("a", "a"), ("b", "c"), ("c", "b"), ("b", "c")]
        vertices = ["z", "a"]
    elif shape == "pairs_and_stars":
        # Leaf pairs, a star whose centre is larger than its leaves, and a
        # chain whose smallest vertex is a leaf.
        edges = [("p1", "p2"), ("q9", "q1"), ("z", "a1"), ("z", "a2"), ("z", "b"), ("b", "c"), ("c", "0")]
        vertices = []
    elif shape == "ladder":
        edges = [(f"x{i}", f"y{i}") for i in range(50)] + [(f"y{i}", f"x{i + 1}") for i in range(49)]
        vertices = []
    else:
        edges, vertices = [], ["only"]
    vdf = spark.createDataFrame([(v,) for v in vertices], "id string")
    all_v = vertices + [v for e in edges for v in e]
    vdf = spark.createDataFrame([(v,) for v in all_v], "id string")
    got = {r.id: r.component
           for r in connected_components(_edges_df(spark, edges), vdf).collect()}
    assert got == union_find_labels(edges, all_v)


def _duck(tables_dir, sql):
    con = duckdb.connect()
    for t in ["bid_events", "app_dict_lines", "stopword_lines"]:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(tables_dir, t)}.parquet')")
    return con.execute(sql).fetchall()


def test_profile_views_agree(spark, tables_mid):
    rows = plans.user_profiles(spark, tables_mid).collect()
    by_profile = defaultdict(dict)
    for r in rows:
        by_profile[r.profile_id][r.tag] = r.weight
    text = {r.profile_id: r.tags for r in plans.format_profiles(spark, tables_mid).collect()}
    maps = {r.profile_id: dict(r.tags) for r in plans.profile_tag_map(spark, tables_mid).collect()}
    assert maps == by_profile
    for pid, tags in by_profile.items():
        assert text[pid] == ",".join(f"{t}:{w}" for t, w in sorted(tags.items(), key=lambda x: x[0].encode("utf-8")))
    total_events = sum(w for tags in by_profile.values() for w in tags.values())
    assert total_events > 0


def java_hash(s: str) -> int:
    h = 0
    data = s.encode("utf-16-be")
    for i in range(0, len(data), 2):
        h = (31 * h + int.from_bytes(data[i:i + 2], "big")) & 0xFFFFFFFF
    return h - (1 << 32) if h >= 1 << 31 else h


def test_legacy_ids(spark, tables_mid):
    comps = {r.id: r.component for r in plans.identity_components(spark, tables_mid).collect()}
    expected = defaultdict(lambda: None)
    for v, c in comps.items():
        h = java_hash(v)
        expected[c] = h if expected[c] is None else min(expected[c], h)
    got = {r.profile_id: r.legacy_id for r in plans.profile_legacy_ids(spark, tables_mid).collect()}
    assert got == dict(expected)


def test_colliding_ids_keep_separate_profiles(spark):
    from bidscope.operators.profiles import profile_legacy_ids

    comps = spark.createDataFrame([("IM:Aa", "IM:Aa"), ("IM:BB", "IM:BB")], "id string, component string")
    got = {r.profile_id: r.legacy_id for r in profile_legacy_ids(comps).collect()}
    assert got == {"IM:Aa": 69768790, "IM:BB": 69768790}


def test_component_members_of_a_hub(spark):
    edges = [("hub", f"d{i:03d}") for i in range(120)]
    labels = connected_components(_edges_df(spark, edges))
    rows = component_members(labels).collect()
    assert len(rows) == 1 and rows[0].size == 121 and rows[0].component == "d000"


def _keyed_duckdb(tables_dir):
    """DuckDB copy of the tables with every event keyed uniquely."""
    con = duckdb.connect()
    con.execute(
        "CREATE TABLE bid_events AS SELECT * REPLACE (sessionid || '#' || "
        f"CAST(row_number() OVER () AS VARCHAR) AS sessionid) FROM read_parquet('{tables_dir}/bid_events.parquet')")
    for t in ["app_dict_lines", "stopword_lines", "area_store"]:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(tables_dir, t)}.parquet')")
    return con


def test_tags_are_neither_broadcast_nor_sorted_to_find_their_profile(spark):
    tags = spark.createDataFrame([("a", "x", 1), ("b", "x", 2), ("b", "y", 3), ("c", "x", 4), ("d", "x", 5)],
                                 "first_id string, tag string, weight long")
    labels = spark.createDataFrame([("a", "a"), ("b", "a"), ("c", "c")], "id string, component string")
    found = profiles_from_tag_rows(tags, labels)
    assert sorted(tuple(r) for r in found.collect()) == [("a", "x", 3), ("a", "y", 3), ("c", "x", 4)]
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "ShuffledHashJoin" in plan and "BuildRight" in plan
    assert "SortMergeJoin" not in plan and "Broadcast" not in plan


def test_tags_are_shuffled_once_to_their_label_and_once_to_their_sum(spark):
    tags = spark.createDataFrame([("a", "x", 1), ("a", "x", 1), ("b", "x", 2), (None, "x", 7), ("a", None, 1), ("b", None, 2), ("d", "x", 5)],
                                 "first_id string, tag string, weight long")
    labels = spark.createDataFrame([("a", "a"), ("b", "a")], "id string, component string")
    found = profiles_from_tag_rows(tags, labels, sum_devices=False)
    assert {tuple(r) for r in found.collect()} == {("a", "x", 4), ("a", None, 3)}
    assert {tuple(r) for r in profiles_from_tag_rows(tags, labels).collect()} == {("a", "x", 4), ("a", None, 3)}
    # Tags to labels, labels to tags, and partial sums to their profile.
    plan = found._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[-1]
    assert plan.count("Exchange hashpartitioning") == 3
