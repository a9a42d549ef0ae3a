"""The bucketed profile store and profiles of many cells."""

from __future__ import annotations

import datetime as dt
import os
import random

import pytest

from bidscope.operators import store as S
from bidscope.operators.wide_profiles import profile_cells, tags_of_cells
from bidscope.plans import inputs
from bidscope.plans import profiles as profile_plans
from bidscope.sinks import profile_store as PS
from tests.helpers import assert_same_bag, spark_bag

CELLS = "row_key string, qualifier string, value string, written_at timestamp_ntz"


def day(n):
    return dt.datetime(2026, 1, n)


def files(path):
    return {os.path.join(top, f): os.stat(os.path.join(top, f)).st_mtime_ns
            for top, _, names in os.walk(f"{path}/cells") for f in names if f.endswith(".parquet")}


def bucket_of(file):
    return int(file.split("bucket=")[1].split("/")[0])


@pytest.fixture()
def store(spark, scratch):
    rows = [(f"k{i}", "userTags", f"v{n}", day(n)) for i in range(60) for n in (1, 2, 3)]
    rows += [(f"k{i}", "lastSeen", "x", day(1)) for i in range(60)]
    PS.create_store(spark.createDataFrame(rows, CELLS), f"{scratch}/store", buckets=8)
    return f"{scratch}/store"


def test_an_upsert_leaves_other_buckets_alone(spark, store):
    before = files(store)
    assert {bucket_of(f) for f in before} == set(range(8))
    fresh = spark.createDataFrame([("k7", "new:1"), ("k8", "v3")], "profile_id string, tags string")
    touched = PS.upsert_texts(spark, store, fresh, written_at=day(2))
    after = files(store)
    assert len(touched) == 1 and {f: after[f] for f in before} == before
    assert {bucket_of(f) for f in after.keys() - before.keys()} == set(touched)
    view = {(r.row_key, r.qualifier): r.value for r in S.current_cells(PS.read_store(spark, store)).collect()}
    assert view == {(f"k{i}", q): v for i in range(60) for q, v in (("userTags", "v3"), ("lastSeen", "x"))} | {("k7", "userTags"): "new:1"}
    assert PS.upsert_texts(spark, store, fresh) == [] and files(store) == after


def test_removal_marks_and_compaction(spark, store):
    gone = [("k1", "userTags")] * 2 + [("k2", "userTags")] * 9 + [("none", "userTags"), ("k3", "lastSeen")]
    removals = spark.createDataFrame(gone, "row_key string, qualifier string")
    want = spark_bag(S.delete_profiles(PS.read_store(spark, store), removals))
    old = PS.folders(spark, store)
    before = files(store)
    PS.remove_cells(spark, store, removals)
    assert before.items() <= files(store).items()
    assert_same_bag(spark_bag(PS.read_store(spark, store)), want, "removed")
    # A version stamped like a removed one must not vanish behind its mark.
    PS.upsert_texts(spark, store, spark.createDataFrame([("k1", "back")], "profile_id string, tags string"), written_at=day(3))
    marked = spark_bag(PS.read_store(spark, store))
    assert sum(marked.values()) == sum(want.values()) + 1
    worn = PS.compact_store(spark, store)
    assert 0 < len(worn) < 8 and before.items() <= files(store).items()
    assert_same_bag(spark_bag(PS.read_store(spark, store)), marked, "compacted")
    assert PS.compact_store(spark, store) == [] and set(PS.folders(spark, store)) & set(old)
    assert not spark.read.parquet(*PS.folders(spark, store)).where("removed").count()


def test_store_of_nothing(spark, scratch):
    none = spark.createDataFrame([], CELLS)
    PS.create_store(none, f"{scratch}/store")
    assert PS.read_store(spark, f"{scratch}/store").count() == 0
    assert PS.remove_cells(spark, f"{scratch}/store", none) == [] == PS.compact_store(spark, f"{scratch}/store")
    assert len(PS.upsert_texts(spark, f"{scratch}/store", spark.createDataFrame([("a", "b:1")], "profile_id string, tags string"))) == 1
    assert [r.value for r in PS.read_store(spark, f"{scratch}/store").collect()] == ["b:1"]
    with pytest.raises(Exception, match="exists"):
        PS.create_store(none, f"{scratch}/store")


@pytest.mark.parametrize("which", ["tables_mid", "tables_odd"])
def test_store_job_equals_the_snapshot_operations(spark, request, which):
    tables = request.getfixturevalue(which)
    cells = S.delete_profiles(inputs.cells(spark, tables), inputs.removals(spark, tables))
    want = S.current_cells(S.upsert_profiles(cells, profile_plans.format_profiles(spark, tables)))
    assert_same_bag(spark_bag(profile_plans.update_profile_store(spark, tables)),
                    spark_bag(want.select("row_key", "qualifier", "value")), which)


def test_a_profile_of_many_cells_reads_back_whole(spark):
    draw = random.Random(2)
    rows = {("giant", f"tag,{i}:é{'x' * draw.randint(0, 40)}"): draw.randint(0, 999) for i in range(5000)}
    rows |= {("long", "y" * 400): 1, ("long", "z"): 2, ("small", "a"): 0}
    table = spark.createDataFrame([(p, t, w) for (p, t), w in rows.items()], "profile_id string, tag string, weight long").repartition(8)
    cells = profile_cells(table, 100)
    assert_same_bag(spark_bag(tags_of_cells(cells)), spark_bag(table), "tags")
    found = {}
    for r in cells.orderBy("profile_id", "cell").collect():
        found.setdefault(r.profile_id, []).append((r.cell, r.value))
    for profile in ("giant", "long", "small"):
        text, want = b"", {}
        for (_, tag), weight in sorted((k, w) for k, w in rows.items() if k[0] == profile):
            pair = f"{tag}:{weight}".encode()
            start = len(text) + (1 if text else 0)
            want.setdefault(start // 100, []).append(pair.decode())
            text += (b"," if text else b"") + pair
        assert found[profile] == [(cell, ",".join(pairs)) for cell, pairs in sorted(want.items())]
        assert ",".join(v for _, v in found[profile]).encode() == text


def test_profiles_that_fit_one_cell_are_not_sorted_over_ranges(spark):
    # Made-up profiles whose texts end just below, at and above the size of a cell.
    rows = [(f"p{n:03}", f"t{k:03}", k) for n in range(1, 30) for k in range(n)]
    table = spark.createDataFrame(rows, "profile_id string, tag string, weight long")
    want = set()
    for n in range(1, 30):
        cells, at = {}, 0
        for pair in (f"t{k:03}:{k}" for k in range(n)):
            cells.setdefault(at // 69, []).append(pair)
            at += len(pair) + 1
        want |= {(f"p{n:03}", cell, ",".join(pairs)) for cell, pairs in cells.items()}
    assert sorted(tuple(r) for r in profile_cells(table, 69).collect()) == sorted(want)
    plan = lambda size: profile_cells(table, size)._jdf.queryExecution().executedPlan().toString()
    assert "Window" in plan(69) and "Window" not in plan(10_000)
