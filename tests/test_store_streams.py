"""Profile store operations, streaming jobs and file sinks."""

from __future__ import annotations

import json
import os
from collections import Counter, defaultdict


from bidscope.operators import store as S
from bidscope.plans import profiles as profile_plans
from bidscope.plans import reports as report_plans
from bidscope.plans import streams
from bidscope.sinks.files import shortest_double_text
from tests.helpers import spark_bag


def _current(cells):
    latest = {}
    for r in cells:
        k = (r.row_key, r.qualifier)
        if k not in latest or r.written_at > latest[k].written_at:
            latest[k] = r
    return latest


def test_upsert_and_refresh(spark, tables_mid):
    cells = spark.read.parquet(f"{tables_mid}/profile_cells.parquet").collect()
    texts = {r.profile_id: r.tags for r in profile_plans.format_profiles(spark, tables_mid).collect()}
    current = {k: r.value for k, r in _current(cells).items()}

    upserted = {(r.row_key, r.qualifier): r.value for r in profile_plans.upsert_profiles(spark, tables_mid).collect()}
    want = dict(current)
    want.update({(pid, "userTags"): t for pid, t in texts.items()})
    assert upserted == want

    refreshed = {(r.row_key, r.qualifier): r.value
                 for r in profile_plans.profile_snapshot_refresh(spark, tables_mid).collect()}
    want = {k: v for k, v in current.items() if k[1] != "userTags"}
    want.update({(pid, "userTags"): t for pid, t in texts.items()})
    assert refreshed == want


def test_upsert_twice_changes_nothing(spark):
    import datetime as dt

    t0 = dt.datetime(2026, 1, 1)
    cells = spark.createDataFrame(
        [("k1", "userTags", "a:1", t0), ("k1", "lastSeen", "5", t0), ("k2", "userTags", "old", t0)],
        "row_key string, qualifier string, value string, written_at timestamp_ntz")
    fresh = spark.createDataFrame([("k1", "b:2")], "profile_id string, tags string")
    once = S.upsert_profiles(cells, fresh, written_at=dt.datetime(2026, 2, 1))
    twice = S.upsert_profiles(once, fresh, written_at=dt.datetime(2026, 3, 1))
    view = lambda df: sorted((r.row_key, r.qualifier, r.value) for r in S.current_cells(df).collect())
    assert view(once) == view(twice) == [("k1", "lastSeen", "5"), ("k1", "userTags", "b:2"), ("k2", "userTags", "old")]


def test_store_keeps_its_versions(spark):
    import datetime as dt

    day = lambda n: dt.datetime(2026, 1, n)
    cells = spark.createDataFrame(
        [("k", "userTags", f"v{n}", day(n)) for n in (1, 2, 3)] + [("other", "lastSeen", f"{n}", day(n)) for n in (1, 2)],
        "row_key string, qualifier string, value string, written_at timestamp_ntz")
    removal = lambda n: spark.createDataFrame(
        [("k", "userTags", day(9))] * n, "row_key string, qualifier string, requested_at timestamp_ntz")
    view = lambda df: sorted(tuple(r) for r in df.collect())
    one_by_one = S.delete_profiles(S.delete_profiles(cells, removal(1)), removal(1))
    assert view(one_by_one) == view(S.delete_profiles(cells, removal(2)))
    assert [r[2] for r in view(one_by_one)] == ["v1", "1", "2"]
    fresh = spark.createDataFrame([("k", "new")], "profile_id string, tags string")
    # The clock is behind the stored versions, and the new text still is the latest.
    stored = S.upsert_profiles(cells, fresh, written_at=day(1))
    assert stored.count() == 6
    assert {r.row_key: r.value for r in S.current_cells(stored).collect()} == {"k": "new", "other": "2"}


def test_missing_profile_state_fails(spark, tables_small, scratch):
    import pytest
    from pyspark.errors import AnalysisException

    from bidscope.plans import inputs
    from bidscope.streaming.profiles import update_profiles

    with pytest.raises(AnalysisException):
        update_profiles(inputs.log(spark, tables_small), 5, inputs.dict_tags(spark, tables_small),
                        inputs.stop(spark, tables_small), f"{scratch}/state")


def test_reports_publish_once_computed(spark, tables_small, monkeypatch):
    sent = []
    monkeypatch.setattr(report_plans, "overwrite_jdbc", lambda df, url, table, props: sent.append((table, df.dtypes[0], df.count())))
    for job in (report_plans.kpi_by_carrier, report_plans.kpi_by_network, report_plans.kpi_by_os,
                report_plans.kpi_by_device_type, report_plans.kpi_by_app, report_plans.kpi_by_channel):
        assert job(spark, tables_small, jdbc_url="jdbc:none").count() == sent[-1][2] > 0
    assert [s[0] for s in sent] == ["ispname", "networkmannername", "client", "devicetype", "appname", "adplatformproviderid"]
    report_plans.media_channel_reports(spark, tables_small, jdbc_url="jdbc:none")
    assert sent[-1][:2] == ("adplatformproviderid", ("adplatformproviderid", "int"))


def test_delete_and_scan(spark, tables_odd):
    cells = spark.read.parquet(f"{tables_odd}/profile_cells.parquet").collect()
    removals = spark.read.parquet(f"{tables_odd}/profile_removals.parquet").collect()
    versions = defaultdict(list)
    for r in cells:
        versions[(r.row_key, r.qualifier)].append(r)
    for req in sorted(removals, key=lambda r: r.requested_at):
        vs = versions.get((req.row_key, req.qualifier))
        if vs:
            vs.remove(max(vs, key=lambda r: r.written_at))
    want = {k: (max(v, key=lambda r: r.written_at).value, max(v, key=lambda r: r.written_at).written_at)
            for k, v in versions.items() if v}
    got = {(r.row_key, r.qualifier): (r.value, r.written_at)
           for r in profile_plans.delete_profiles(spark, tables_odd).collect()}
    assert got == want

    latest = _current(cells)
    keys = {r.row_key for r in cells}
    want_scan = {k: (latest[(k, "lastSeen")].value if (k, "lastSeen") in latest else None) for k in keys}
    got_scan = {r.row_key: r.value for r in profile_plans.scan_profiles(spark, tables_odd, "lastSeen").collect()}
    assert got_scan == want_scan


def _split_log(spark, tables_dir, folder, parts=3):
    """Copy the log into a folder as several files so a stream sees several batches."""
    os.makedirs(folder, exist_ok=True)
    log = spark.read.parquet(f"{tables_dir}/bid_events.parquet")
    for piece in log.randomSplit([1.0] * parts, seed=3):
        piece.write.mode("append").parquet(f"{folder}/bid_events.parquet")
    log.limit(5).write.parquet(f"{folder}/bid_events_backup.parquet")  # not part of the table
    return folder


def test_volume_report_json_file(spark, tables_small, scratch):
    out = f"{scratch}/json"
    report = report_plans.region_volume_report(spark, tables_small, json_dir=out)
    files = [f for f in os.listdir(out) if f.endswith(".json")]
    assert len(files) == 1
    with open(os.path.join(out, files[0]), encoding="utf-8") as fh:
        rows = [json.loads(line) for line in fh]
    assert all(list(r) == ["ct", "provincename", "cityname"] for r in rows)
    assert Counter((r["ct"], r["provincename"], r["cityname"]) for r in rows) == spark_bag(report)
    # Publishing again replaces the earlier file.
    report_plans.region_volume_report(spark, tables_small, json_dir=out)
    assert len([f for f in os.listdir(out) if f.endswith(".json")]) == 1


def test_tuple_lines(spark, tables_mid, scratch):
    lines = [r.line for r in report_plans.write_tuples(spark, tables_mid, out_dir=f"{scratch}/t").collect()]
    report = report_plans.region_kpi_report_strict(spark, tables_mid).collect()

    def text(v):
        if v is None:
            return "null"
        if isinstance(v, float):
            return shortest_double_text(v)
        return str(v)

    want = ["(" + ",".join(text(v) for v in r) + ")" for r in report]
    assert sorted(lines) == sorted(want)


def test_shortest_double_text():
    cases = [(0.0, "0.0"), (12.5, "12.5"), (1e7, "1.0E7"), (9999999.0, "9999999.0"), (0.001, "0.001"),
             (0.0009, "9.0E-4"), (1e-4, "1.0E-4"), (1.2345e7, "1.2345E7"), (float("nan"), "NaN"),
             (float("inf"), "Infinity"), (-0.0, "-0.0"), (1e23, "1.0E23"), (100.0, "100.0")]
    for v, want in cases:
        assert shortest_double_text(v) == want


def test_streams_without_input_give_empty_results(spark, tables_mid, scratch):
    folder = f"{scratch}/tables"
    os.makedirs(f"{folder}/bid_events.parquet")
    for t in ["app_dict_lines", "stopword_lines"]:
        spark.read.parquet(f"{tables_mid}/{t}.parquet").write.parquet(f"{folder}/{t}.parquet")
    run = f"{scratch}/run"
    vol = streams.stream_region_volume(spark, folder, run_dir=f"{run}/vol")
    assert vol.columns == ["ct", "provincename", "cityname"] and vol.count() == 0
    kpi = streams.stream_region_kpi(spark, folder, run_dir=f"{run}/kpi")
    assert kpi.count() == 0
    tags = streams.stream_event_tags(spark, folder, run_dir=f"{run}/tags")
    assert tags.columns == ["sessionid", "tag", "weight"] and tags.count() == 0
    prof = streams.incremental_user_profiles(spark, folder, run_dir=f"{run}/prof")
    assert prof.columns == ["profile_id", "tag", "weight"] and prof.count() == 0
