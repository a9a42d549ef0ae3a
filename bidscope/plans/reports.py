"""Report jobs: event volume and funnel reports, with their publishing steps.

Reports are small (one row per group), so after one computation they are
published from the written copy instead of being recomputed per sink.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from bidscope.operators import daily, prices
from bidscope.operators import reports as R
from bidscope.plans import inputs
from bidscope.plans.workspace import new_run_dir
from bidscope.sinks.files import tuple_lines, write_json_lines, write_text_lines
from bidscope.sinks.jdbc import append_jdbc, overwrite_jdbc

VOLUME_SCHEMA = T.StructType([
    T.StructField("ct", T.LongType()),
    T.StructField("provincename", T.StringType()),
    T.StructField("cityname", T.StringType()),
])


def _publish_volume(spark: SparkSession, report: DataFrame, json_dir: str | None) -> DataFrame:
    path = json_dir or new_run_dir(spark, "region-volume")
    write_json_lines(report, path)
    return spark.read.schema(VOLUME_SCHEMA).json(path)


def region_volume_report(
    spark: SparkSession, tables_dir: str, json_dir: str | None = None,
    jdbc_url: str | None = None, jdbc_properties: dict | None = None,
) -> DataFrame:
    """Events per province and city, published as one JSON-lines file and,
    when ``jdbc_url`` is given, as table ``provinces_cities_data_distribution``."""
    published = _publish_volume(spark, R.region_volume(inputs.log(spark, tables_dir)), json_dir)
    if jdbc_url:
        overwrite_jdbc(published, jdbc_url, "provinces_cities_data_distribution", jdbc_properties)
    return published


def region_volume_report_append(
    spark: SparkSession, tables_dir: str, json_dir: str | None = None,
    jdbc_url: str | None = None, jdbc_properties: dict | None = None,
) -> DataFrame:
    """As ``region_volume_report`` but appending to the existing database table."""
    published = _publish_volume(spark, R.region_volume(inputs.log(spark, tables_dir)), json_dir)
    if jdbc_url:
        append_jdbc(published, jdbc_url, "provinces_cities_data_distribution", jdbc_properties)
    return published


def _written(report: DataFrame) -> DataFrame:
    """The report computed once, for all that read it."""
    path = new_run_dir(report.sparkSession, "report")
    report.write.parquet(path)
    return report.sparkSession.read.parquet(path)


def _published(report: DataFrame, table: str, jdbc_url, jdbc_properties, append=False) -> DataFrame:
    """The report, written to its database table first when there is one."""
    if jdbc_url:
        report = _written(report)
        (append_jdbc if append else overwrite_jdbc)(report, jdbc_url, table, jdbc_properties)
    return report


def region_kpi_report(spark, tables_dir, jdbc_url=None, jdbc_properties=None) -> DataFrame:
    """Funnel report per province and city (table ``area_distribution``, replaced)."""
    return _published(R.kpi_by_region(inputs.log(spark, tables_dir)), "area_distribution", jdbc_url, jdbc_properties)


def region_kpi_report_strict(spark, tables_dir, jdbc_url=None, jdbc_properties=None) -> DataFrame:
    """Strict funnel report per province and city (appended to ``area_distribution``)."""
    report = R.kpi_by_region_strict(inputs.log(spark, tables_dir))
    return _published(report, "area_distribution", jdbc_url, jdbc_properties, append=True)


def terminal_kpi_reports(spark, tables_dir, jdbc_url=None, jdbc_properties=None) -> DataFrame:
    """Carrier, network, operating-system and device-type reports, each to its own table."""
    reports = R.terminal_kpi_reports(inputs.log(spark, tables_dir))
    if jdbc_url:
        reports = _written(reports)
        for name in R.TERMINAL_REPORTS:
            one = reports.where(F.col("report") == name).drop("report").withColumnRenamed("label", name)
            overwrite_jdbc(one, jdbc_url, name, jdbc_properties)
    return reports


def media_channel_reports(spark, tables_dir, jdbc_url=None, jdbc_properties=None) -> DataFrame:
    """App report (through the dictionary) and channel report, each to its own table."""
    reports = R.media_channel_reports(inputs.log(spark, tables_dir), inputs.dict_report(spark, tables_dir))
    if jdbc_url:
        reports = _written(reports)
        for report, table in (("appname", "appname"), ("channel", "adplatformproviderid")):
            one = reports.where(F.col("report") == report).drop("report").withColumnRenamed("label", table)
            if report == "channel":
                one = one.withColumn(table, F.col(table).cast("int"))
            overwrite_jdbc(one, jdbc_url, table, jdbc_properties)
    return reports


def kpi_by_carrier(spark, tables_dir, jdbc_url=None, jdbc_properties=None) -> DataFrame:
    """Funnel report per carrier name (table ``ispname``, replaced)."""
    report = R.kpi_by_carrier(inputs.log(spark, tables_dir))
    return _published(report, "ispname", jdbc_url, jdbc_properties)


def kpi_by_network(spark, tables_dir, jdbc_url=None, jdbc_properties=None) -> DataFrame:
    """Funnel report per network type name (table ``networkmannername``, replaced)."""
    report = R.kpi_by_network(inputs.log(spark, tables_dir))
    return _published(report, "networkmannername", jdbc_url, jdbc_properties)


def kpi_by_os(spark, tables_dir, jdbc_url=None, jdbc_properties=None) -> DataFrame:
    """Funnel report per client code, labelled by operating system (table ``client``, replaced)."""
    report = R.kpi_by_os(inputs.log(spark, tables_dir))
    return _published(report, "client", jdbc_url, jdbc_properties)


def kpi_by_device_type(spark, tables_dir, jdbc_url=None, jdbc_properties=None) -> DataFrame:
    """Funnel report per device-type code, labelled by name (table ``devicetype``, replaced)."""
    report = R.kpi_by_device_type(inputs.log(spark, tables_dir))
    return _published(report, "devicetype", jdbc_url, jdbc_properties)


def kpi_by_app(spark, tables_dir, jdbc_url=None, jdbc_properties=None) -> DataFrame:
    """Funnel report per app, named through the dictionary (table ``appname``, replaced)."""
    report = R.kpi_by_app(inputs.log(spark, tables_dir), inputs.dict_report(spark, tables_dir))
    return _published(report, "appname", jdbc_url, jdbc_properties)


def kpi_by_app_name(spark, tables_dir) -> DataFrame:
    """Funnel report per logged app name."""
    return R.kpi_by_app_name(inputs.log(spark, tables_dir))


def kpi_by_channel(spark, tables_dir, jdbc_url=None, jdbc_properties=None) -> DataFrame:
    """Funnel report per ad channel (table ``adplatformproviderid``, replaced)."""
    report = R.kpi_by_channel(inputs.log(spark, tables_dir))
    return _published(report, "adplatformproviderid", jdbc_url, jdbc_properties)


def write_tuples(spark, tables_dir, out_dir: str | None = None) -> DataFrame:
    """Strict regional report as ``(v1,...)`` text lines in a new folder; returns the lines."""
    path = out_dir or new_run_dir(spark, "region-tuples")
    # Returned from the computed lines: a name may hold a line break.
    lines = _written(tuple_lines(R.kpi_by_region_strict(inputs.log(spark, tables_dir))))
    write_text_lines(lines, path)
    return lines


def daily_funnel_sums(spark, tables_dir, store_dir: str | None = None, days: list[str] | None = None) -> DataFrame:
    """Funnel sums per day, stored so that one day can be replaced; with ``days`` only those are read and replaced."""
    log = inputs.log(spark, tables_dir)
    path = store_dir or new_run_dir(spark, "daily-sums")
    daily.store_days(daily.daily_funnel_sums(log if days is None else log.where(daily.log_day().isin(days))), path)
    return daily.read_days(spark, path)


def region_kpi_from_days(spark, tables_dir, store_dir: str | None = None) -> DataFrame:
    """The funnel report per province and city, made from stored daily sums."""
    sums = daily.read_days(spark, store_dir) if store_dir else daily_funnel_sums(spark, tables_dir)
    return daily.region_report(sums)


def forecast_win_price(spark, tables_dir) -> DataFrame:
    """What each bid of the log's last day will pay if it wins, learned from the days before."""
    return prices.forecast_win_price(inputs.log(spark, tables_dir))


def win_rate_by_bid(spark, tables_dir) -> DataFrame:
    """The share of auctions that a bid of each price would win, per ad channel."""
    return prices.win_rate_by_bid(inputs.log(spark, tables_dir))
