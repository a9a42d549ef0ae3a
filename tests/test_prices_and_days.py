"""Price forecasts, lookalikes, daily sums, and answers and reports that are written once."""

from __future__ import annotations

import datetime as dt
import os
from collections import defaultdict
from statistics import median

import pytest

from bidscope.operators import audience, daily, prices
from bidscope.plans import inputs
from bidscope.plans import profiles as profile_plans
from bidscope.plans import reports
from bidscope.streaming import reports as stream_reports
from tests.helpers import assert_same_bag, spark_bag


@pytest.mark.parametrize("which", ["tables_mid", "tables_odd", "tables_small"])
def test_forecasts_beat_the_median_by_half(spark, request, which):
    tables = request.getfixturevalue(which)
    bids = [r for r in prices.auctions(inputs.log(spark, tables)).collect() if r.requestdate is not None]
    last = max(r.requestdate for r in bids)[:10]
    found = defaultdict(list)
    for r in reports.forecast_win_price(spark, tables).collect():
        found[r.sessionid, r.bidprice].append(r.forecast)
    today = [r for r in bids if r.requestdate[:10] == last]
    assert sum(map(len, found.values())) == len(today)
    assert all(0 <= f < float("inf") for fs in found.values() for f in fs)
    usual = median(r.winprice for r in bids if r.iswin == 1 and r.requestdate[:10] < last)
    wins = [r for r in today if r.iswin == 1]
    error = lambda guess: sum(abs(guess(r) - r.winprice) for r in wins)
    assert error(lambda r: found[r.sessionid, r.bidprice][0]) <= 0.5 * error(lambda r: usual)


BIDS = ("sessionid string, requestdate string, bidprice double, winprice double, iswin int, adplatformproviderid int,"
        " requestmode int, iseffective int, isbilling int, isbid int")


def test_forecast_without_wins_or_bids(spark):
    made_up = [("a", "2026-03-02 01:00:00", 100.0, 0.0, 0, 1, 1, 1, 1, 1), ("b", "2026-03-02 01:00:00", 0.0, 0.0, 0, 1, 1, 1, 1, 1)]
    table = spark.createDataFrame(made_up, BIDS)
    assert sorted(map(tuple, prices.forecast_win_price(table).collect())) == [("a", 100.0, 100.0), ("b", 0.0, 0.0)]
    assert prices.forecast_win_price(table.limit(0)).count() == 0


def test_lookalikes_by_hand_and_by_force(spark, tables_mid):
    # Made-up profiles: a and b clicked, so s = 2/5.
    rows = [("a", "x", 3), ("b", "x", 1), ("b", "y", 1), ("c", "x", 1), ("c", "y", 9), ("c", "id", 0), ("d", "z", 1), ("e", "id", 0)]
    table = spark.createDataFrame(rows, "profile_id string, tag string, weight long")
    clicked = spark.createDataFrame([("a",), ("b",)], "profile_id string")
    got = {r.profile_id: round(r.score, 9) for r in audience.lookalike_profiles(table, clicked).collect()}
    assert got == {"c": round((2.4 / 3 + 1.4 / 2) / 2, 9), "d": 0.4, "e": 0.4}
    assert {r.score for r in audience.lookalike_profiles(table, clicked.limit(0)).collect()} == {0.0}

    log = inputs.log(spark, tables_mid)
    profile_of = {r.id: r.component for r in profile_plans.identity_components(spark, tables_mid).collect()}
    from bidscope.operators.identity import with_ids
    clicks = with_ids(log.where("requestmode = 3 AND iseffective = 1")).collect()
    clicked = {profile_of[r.ids[0]] for r in clicks if r.ids}
    tags = defaultdict(set)
    for r in profile_plans.user_profiles(spark, tables_mid).collect():
        tags[r.profile_id] |= {r.tag} if r.weight > 0 else set()
    share = len(clicked) / len(tags)
    holders = defaultdict(list)
    for profile, mine in tags.items():
        for tag in mine:
            holders[tag].append(profile in clicked)
    score = {t: (sum(h) + share) / len(h) for t, h in holders.items()}
    want = {p: round(sum(score[t] for t in mine) / len(mine), 9) for p, mine in tags.items() if p not in clicked}
    assert {r.profile_id: round(r.score, 9) for r in profile_plans.lookalike_profiles(spark, tables_mid).collect()} == want


def test_one_day_is_replaced_alone(spark, tables_odd, scratch):
    store = f"{scratch}/days"
    all_days = spark_bag(reports.daily_funnel_sums(spark, tables_odd, store))
    day = "2026-03-03"
    folders = {f: os.stat(f"{store}/{f}").st_mtime_ns for f in os.listdir(store) if f.startswith("folder=")}
    daily.store_days(daily.read_days(spark, store).where(f"day = '{day}'").limit(1).checkpoint(), store)
    assert daily.read_days(spark, store).where(f"day = '{day}'").count() == 1
    changed = {f for f, t in folders.items() if os.stat(f"{store}/{f}").st_mtime_ns != t}
    assert len(changed) == 1 and len(folders) > 5
    assert_same_bag(spark_bag(reports.daily_funnel_sums(spark, tables_odd, store, days=[day])), all_days, "mended day")


def test_a_report_counts_when_it_is_complete(spark, scratch):
    result = f"{scratch}/result"
    stream = spark.readStream.schema("k string").parquet(f"{scratch}/inpu[t]")
    spark.createDataFrame([("a",), ("a",)], "k string").write.parquet(f"{scratch}/input")
    run = lambda: stream_reports.start_report_stream(
        stream.groupBy("k").count(), result, f"{scratch}/checkpoint", available_now=True).awaitTermination()
    run()
    # A later batch that broke off while it was written.
    spark.createDataFrame([("half", 1)], "k string, count long").write.parquet(f"{result}/reports/7-broken")
    assert [tuple(r) for r in stream_reports.read_current_report(spark, result).collect()] == [("a", 2)]
    spark.createDataFrame([("b",)], "k string").write.mode("append").parquet(f"{scratch}/input")
    run()
    assert sorted(map(tuple, stream_reports.read_current_report(spark, result).collect())) == [("a", 2), ("b", 1)]
