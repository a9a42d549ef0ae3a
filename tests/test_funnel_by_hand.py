"""Funnel reports with numbers worked out by hand, located events, and appending to a database table."""

from __future__ import annotations

from pyspark.sql import functions as F

from bidscope.operators import reports as R
from bidscope.operators.identity import filter_identified_located
from bidscope.schema import ID_COLUMNS
from bidscope.sinks.jdbc import append_jdbc

# Made-up events of one city: requestmode, processnode, iseffective, isbilling, isbid, iswin, adorderid, winprice, adpayment.
EVENTS = [
    (1, 1, 0, 0, 0, 0, 0, 0.0, 0.0),
    (1, 2, 0, 0, 0, 0, 0, 0.0, 0.0),
    (1, 3, 1, 1, 1, 0, 0, 0.0, 0.0),
    (1, 3, 1, 1, 1, 1, 9, 1500.0, 2500.0),
    (1, 3, 1, 1, 0, 1, 9, 500.0, 500.0),  # a win without a bid
    (1, 0, 1, 1, 1, 1, 0, 250.0, 0.0),  # a win without an order, at node 0
    (2, 0, 1, 0, 0, 0, 0, 0.0, 0.0),
    (2, 0, 1, 0, 0, 0, 0, 0.0, 0.0),
    (2, 0, 0, 0, 0, 0, 0, 0.0, 0.0),
    (3, 0, 1, 0, 0, 0, 0, 0.0, 0.0),
]


def funnel_log(spark):
    kinds = ["int"] * 7 + ["double"] * 2
    table = spark.createDataFrame(EVENTS, ", ".join(f"{c} {k}" for c, k in zip(R.KPI_INPUT_COLUMNS[:7] + R.KPI_INPUT_COLUMNS[7:], kinds)))
    return table.select("*", F.lit("P").alias("provincename"), F.lit("C").alias("cityname"), F.lit("tel").alias("ispname"),
                        F.lit(3).alias("client"), F.lit("App").alias("appname"), F.lit("a1").alias("appid"))


def test_reports_by_hand(spark):
    log = funnel_log(spark)
    rest = (2, 1, 0.5, 2.25, 3.0)  # impressions, clicks, click rate, cost, spend
    assert [tuple(r) for r in R.kpi_by_region(log).collect()] == [("P", "C", 5, 4, 3, 3, 2, 2 / 3, *rest)]
    assert [tuple(r) for r in R.kpi_by_region_strict(log).collect()] == [("P", "C", 5, 4, 3, 3, 1, 1 / 3, *rest)]
    assert [tuple(r) for r in R.kpi_by_carrier(log).collect()] == [("tel", 6, 4, 3, 3, 2, 2 / 3, *rest)]
    assert [tuple(r) for r in R.kpi_by_os(log).collect()] == [("wp", 6, 4, 3, 3, 2, 2 / 3, *rest)]
    requests = log.where("requestmode = 1 AND isbilling = 0")
    assert tuple(R.kpi_by_region(requests).first())[5:] == (0, 0, None, 0, 0, None, 0.0, 0.0)
    assert tuple(R.kpi_by_region_strict(requests).first())[5:] == (0, 0, 0.0, 0, 0, 0.0, 0.0, 0.0)


def test_identified_located_events(spark):
    ids = {c: "" for c in ID_COLUMNS}
    rows = [("in", "116.4", "39.9", "m"), ("edge", "73", "54.0", "m"), ("out", "72.9", "39.9", "m"), ("no id", "116.4", "39.9", ""),
            ("text", "x", "39.9", "m"), ("null", None, "39.9", "m")]
    table = spark.createDataFrame(rows, "sessionid string, long string, lat string, mac string").select(
        "*", *[F.lit(v).alias(c) for c, v in ids.items() if c != "mac"])
    assert {r.sessionid for r in filter_identified_located(table).collect()} == {"in", "edge"}


def test_append_writes_in_batches(spark, monkeypatch):
    from pyspark.sql.readwriter import DataFrameWriter

    calls = []
    real = DataFrameWriter.option
    monkeypatch.setattr(DataFrameWriter, "option", lambda self, k, v: (calls.append((k, v)), real(self, k, v))[1])
    monkeypatch.setattr(DataFrameWriter, "mode", lambda self, m: (calls.append(m), self)[1])
    monkeypatch.setattr(DataFrameWriter, "jdbc", lambda self, url, table, properties: calls.append((url, table, properties)))
    append_jdbc(spark.range(3), "jdbc:none", "area_distribution", {"user": "u"}, batch_size=50)
    assert calls == ["append", ("batchsize", "50"), ("jdbc:none", "area_distribution", {"user": "u"})]
