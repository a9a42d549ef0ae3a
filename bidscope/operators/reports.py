"""Funnel (KPI) reports and event volume reports.

Every KPI report groups the log by some keys and computes the same eleven
metrics in one aggregation: counts are ``count_if`` and money is a
conditional sum, so Spark aggregates partially on the map side and shuffles
one small row per group and task.  Labels such as operating-system names are
applied after grouping on the raw code, so two codes with one label give two
rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bidscope.schema import KPI_METRICS

# Which requests count as raw requests: those that reached processing node 1
# (the regional, app and channel reports) or every request (the carrier,
# network, operating-system and device-type reports).
RAW_REACHED_NODE = "reached_node"
RAW_ANY = "any"

# The columns a KPI report reads besides its keys.
KPI_INPUT_COLUMNS = [
    "requestmode", "processnode", "iseffective", "isbilling", "isbid", "iswin",
    "adorderid", "winprice", "adpayment",
]


def counts(raw_rule: str, strict: bool) -> list[Column]:
    """The sums that a funnel report is made of; those of several parts can be added."""
    c = F.col
    request = c("requestmode") == 1
    billed = (c("iseffective") == 1) & (c("isbilling") == 1)
    win = billed & (c("iswin") == 1)
    raw = request & (c("processnode") >= 1) if raw_rule == RAW_REACHED_NODE else request
    succ = win & (c("adorderid") != 0)
    if strict:
        succ = succ & (c("isbid") == 1)
    return [
        F.count_if(raw).alias("rawrequest"),
        F.count_if(request & (c("processnode") >= 2)).alias("validrequest"),
        F.count_if(request & (c("processnode") == 3)).alias("adrequest"),
        F.count_if(billed & (c("isbid") == 1)).alias("joinbidding"),
        F.count_if(succ).alias("succbidding"),
        F.count_if((c("requestmode") == 2) & (c("iseffective") == 1)).alias("showcount"),
        F.count_if((c("requestmode") == 3) & (c("iseffective") == 1)).alias("clickcount"),
        F.sum(F.when(win, c("winprice"))).alias("_cost"),
        F.sum(F.when(win, c("adpayment"))).alias("_spend"),
    ]


def _rate(num: str, den: str, strict: bool) -> Column:
    ratio = F.col(num).cast("double") / F.col(den).cast("double")
    fallback = F.lit(0.0) if strict else F.lit(None).cast("double")
    return F.when(F.col(den) == 0, fallback).otherwise(ratio)


def metrics(strict: bool) -> list[Column]:
    """The eleven metrics from the sums of :func:`counts`."""
    return [
        F.col("rawrequest"), F.col("validrequest"), F.col("adrequest"), F.col("joinbidding"),
        F.col("succbidding"),
        _rate("succbidding", "joinbidding", strict).alias("biddingsuccrate"),
        F.col("showcount"), F.col("clickcount"),
        _rate("clickcount", "showcount", strict).alias("clickrate"),
        (F.coalesce(F.col("_cost"), F.lit(0.0)) / 1000).alias("adcost"),
        (F.coalesce(F.col("_spend"), F.lit(0.0)) / 1000).alias("adconsumer"),
    ]


def kpi_report(
    log: DataFrame,
    keys: list[str],
    raw_rule: str = RAW_REACHED_NODE,
    strict: bool = False,
) -> DataFrame:
    """Group ``log`` by ``keys`` and compute the eleven funnel metrics.

    ``strict`` makes a win also need a bid and gives 0.0 instead of null for
    a rate without a denominator; cost and spend are the same either way.
    Keys compare exactly and null is a group of its own.
    """
    return (
        log.groupBy(*keys)
        .agg(*counts(raw_rule, strict))
        .select(*[F.col(k) for k in keys], *metrics(strict))
    )


def region_volume(log: DataFrame) -> DataFrame:
    """Events per province and city: ``(ct, provincename, cityname)``."""
    return (
        log.groupBy("provincename", "cityname")
        .agg(F.count(F.lit(1)).alias("ct"))
        .select("ct", "provincename", "cityname")
    )


def kpi_by_region(log: DataFrame) -> DataFrame:
    """Funnel report per province and city."""
    return kpi_report(log, ["provincename", "cityname"])


def kpi_by_region_strict(log: DataFrame) -> DataFrame:
    """Funnel report per province and city where a win needs a bid and rates default to 0."""
    return kpi_report(log, ["provincename", "cityname"], strict=True)


def kpi_by_carrier(log: DataFrame) -> DataFrame:
    """Funnel report per carrier name; every request counts as raw."""
    return kpi_report(log, ["ispname"], raw_rule=RAW_ANY)


def kpi_by_network(log: DataFrame) -> DataFrame:
    """Funnel report per network type name; every request counts as raw."""
    return kpi_report(log, ["networkmannername"], raw_rule=RAW_ANY)


def os_label(code: Column) -> Column:
    """Operating-system name of a client code: 1 android, 2 ios, 3 and 4 wp, else 其他."""
    return (
        F.when(code == 1, "android").when(code == 2, "ios")
        .when(code.isin(3, 4), "wp").otherwise("其他")
    )


def device_type_label(code: Column) -> Column:
    """Device-type name of a code: 1 手机 (phone), 2 平板 (tablet), else 其他 (other)."""
    return F.when(code == 1, "手机").when(code == 2, "平板").otherwise("其他")


def kpi_by_os(log: DataFrame) -> DataFrame:
    """Funnel report per client code, shown by operating-system name (names repeat)."""
    report = kpi_report(log, ["client"], raw_rule=RAW_ANY)
    return report.select(os_label(F.col("client")).alias("client"), *KPI_METRICS)


def kpi_by_device_type(log: DataFrame) -> DataFrame:
    """Funnel report per device-type code, shown by name (names repeat)."""
    report = kpi_report(log, ["devicetype"], raw_rule=RAW_ANY)
    return report.select(device_type_label(F.col("devicetype")).alias("devicetype"), *KPI_METRICS)


def kpi_by_app_name(log: DataFrame) -> DataFrame:
    """Funnel report per logged app name, without the dictionary."""
    return kpi_report(log, ["appname"])


def kpi_by_channel(log: DataFrame) -> DataFrame:
    """Funnel report per ad channel (``adplatformproviderid``)."""
    return kpi_report(log, ["adplatformproviderid"])


def join_app_dictionary(log: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Left join of the log to the report-mode dictionary on ``appid``.

    An event whose id is on two dictionary lines appears twice.
    """
    d = dictionary.select(F.col("appid").alias("_dict_appid"), "dict_name")
    return log.join(d, log["appid"] == d["_dict_appid"], "left").drop("_dict_appid")


def app_label(appname: Column, dict_name: Column) -> Column:
    """The logged app name, or the dictionary name when the logged one is exactly ''."""
    return F.when(appname == "", dict_name).otherwise(appname)


def kpi_by_app(log: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Funnel report per (appname, appid, dict_name), shown by app label.

    ``dictionary`` is the report-mode dictionary (repeats kept).  Labels may
    repeat because the id and dictionary name are grouped but not shown.  The
    log is summed per app before it meets the dictionary, so a hot app is one
    row by then.
    """
    per_app = log.groupBy("appname", "appid").agg(*counts(RAW_REACHED_NODE, False))
    sums = [F.sum(c).alias(c) for c in per_app.columns if c not in ("appname", "appid")]
    report = (
        join_app_dictionary(per_app, dictionary).groupBy("appname", "appid", "dict_name").agg(*sums)
        .select("appname", "dict_name", *metrics(False))
    )
    return report.select(app_label(F.col("appname"), F.col("dict_name")).alias("appname"), *KPI_METRICS)


# The four terminal reports, by the table each one replaces.
TERMINAL_REPORTS = ["ispname", "networkmannername", "client", "devicetype"]


def terminal_kpi_reports(log: DataFrame) -> DataFrame:
    """Carrier, network, operating-system and device-type reports in one scan.

    Rows are ``(report, label, metrics)``.  The four groupings share a
    single scan and aggregation through grouping sets; ``grouping_id``
    tells them apart, so a null key stays a group of its own.
    """
    keys = TERMINAL_REPORTS
    narrow = log.select(*keys, *KPI_INPUT_COLUMNS)
    grouped = (
        narrow.groupingSets([[k] for k in keys], *keys)
        .agg(*counts(RAW_ANY, False), F.grouping_id().alias("_gid"))
    )
    # grouping_id has one bit per key, the first key in the highest bit; the
    # key that is grouped has its bit cleared.
    n = len(keys)
    report = F.lit(None).cast("string")
    label = F.lit(None).cast("string")
    for i, k in enumerate(keys):
        gid = ((1 << n) - 1) ^ (1 << (n - 1 - i))
        is_k = F.col("_gid") == gid
        if k == "client":
            lab = os_label(F.col(k))
        elif k == "devicetype":
            lab = device_type_label(F.col(k))
        else:
            lab = F.col(k)
        report = F.when(is_k, F.lit(k)).otherwise(report)
        label = F.when(is_k, lab).otherwise(label)
    return grouped.select(report.alias("report"), label.alias("label"), *metrics(False))


def media_channel_reports(log: DataFrame, dictionary: DataFrame) -> DataFrame:
    """App report (through the report-mode dictionary) and channel report together.

    Rows are ``(report, label, metrics)`` with report ``appname`` or
    ``channel``; the channel label is the channel id in decimal.
    """
    app = kpi_by_app(log, dictionary).select(
        F.lit("appname").alias("report"), F.col("appname").alias("label"), *KPI_METRICS)
    channel = kpi_by_channel(log).select(
        F.lit("channel").alias("report"),
        F.col("adplatformproviderid").cast("string").alias("label"), *KPI_METRICS)
    return app.unionByName(channel)
