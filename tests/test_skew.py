"""Joins and components whose rows mostly share one key."""

from __future__ import annotations

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from bidscope.operators import graph, skew
from bidscope.operators.graph import _large_star, _peel_leaves, _small_star, connected_components
from bidscope.operators.tags import app_tags, lookup_app_name
from tests.helpers import spark_bag


def largest_task(df) -> int:
    return df.groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()[0]


def smallest_reachable(edges):
    root = {}

    def find(x):
        root.setdefault(x, x)
        while root[x] != x:
            x = root[x]
        return x

    for a, b in edges:
        a, b = sorted((find(a), find(b)))
        root[b] = a
    return {x: find(x) for x in list(root)}


@pytest.mark.parametrize("small", [0, skew.SMALL_ROWS])
def test_hub_with_a_third_of_all_edges(spark, monkeypatch, small):
    for module in (skew, graph):
        monkeypatch.setattr(module, "SMALL_ROWS", small)
    draw = random.Random(3)
    edges = [("hub", f"v{i:05}") for i in range(6000)] + [(f"v{draw.randrange(40000):05}", f"v{draw.randrange(40000):05}") for _ in range(12000)]
    edges += [("v99999", "hub"), ("x", "x"), ("y", "z"), ("y", "z")]
    found = connected_components(spark.createDataFrame(edges, "src string, dst string"))
    assert {r.id: r.component for r in found.collect()} == smallest_reachable(edges)


def test_edges_of_a_hub_stay_in_many_tasks(spark):
    # A hub, and vertices that also link each other, so that none is a leaf.
    size = 16_000
    ring = [(i, i % (size - 1) + 1) for i in range(1, size)] + [(i, 0) for i in range(1, size)]
    edges = spark.createDataFrame(ring, "a long, b long").select(
        F.greatest("a", "b").alias("src"), F.least("a", "b").alias("dst")).distinct().repartition(8).checkpoint()
    leaves, core, hubs, total, _ = _peel_leaves(edges)
    assert hubs == [0] and leaves.count() == 0 and core.count() == total
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        for step in (_large_star, _small_star):
            joined = step(edges, hubs)
            assert spark_bag(joined) == spark_bag(step(edges, []))
        spread = skew.join_frequent(edges, spark.createDataFrame([(0, 1)], "dst long, m long"), "dst", "left", hubs)
        piled = edges.join(spark.createDataFrame([(0, 1)], "dst long, m long").hint("merge"), "dst", "left")
        assert largest_task(spread) < 0.3 * 2 * size and largest_task(piled) > 0.45 * 2 * size
    finally:
        spark.conf.unset("spark.sql.adaptive.enabled")


def test_frequent_keys_join_like_any_other(spark, monkeypatch):
    rows = spark.createDataFrame([("hot",)] * 500 + [(f"k{i}",) for i in range(300)] + [(None,)] * 200, "k string")
    table = spark.createDataFrame([("hot", 1), ("k1", 2), ("k2", None), ("other", 4)], "k string, v long")
    assert skew.frequent_keys(rows, "k") == [["hot"]]
    for how in ("inner", "left", "left_semi", "left_anti"):
        assert spark_bag(skew.join_frequent(rows, table, "k", how, ["hot"])) == spark_bag(rows.join(table, "k", how)), how
    monkeypatch.setattr(skew, "SMALL_ROWS", 0)
    assert spark_bag(skew.look_up(rows, table, "k")) == spark_bag(rows.join(table, "k", "left"))


def test_app_names_from_a_dictionary_of_any_size(spark, monkeypatch):
    apps = [("s1", "", "a1"), ("s2", None, "a1"), ("s3", "Named", "a1"), ("s4", " ", "a2"), ("s5", "", ""), ("s6", "", None)] + [("s7", "", "a1")] * 40
    log = spark.createDataFrame(apps, "sessionid string, appname string, appid string")
    names = spark.createDataFrame([("a1", "One"), ("a3", "Three")], "appid string, name string")
    want = Counter({("s1", "One", 1): 1, ("s2", "One", 1): 1, ("s3", "APPNamed", 1): 1, ("s4", "a2", 1): 1, ("s7", "One", 1): 40})
    for rows in (skew.SMALL_ROWS, 0):
        monkeypatch.setattr(skew, "SMALL_ROWS", rows)
        assert spark_bag(app_tags(log, names)) == want
        assert {r.appid: r.app_name for r in lookup_app_name(log, names).collect()} == {"a1": "One", "a2": "a2", "": "", None: None}
