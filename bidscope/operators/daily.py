"""Funnel sums per day, so that a report over many days reads each log day once.

The sums of a day can be added to those of any other.  Rates cannot, so they
are only computed when a report is made.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bidscope.operators.reports import KPI_INPUT_COLUMNS, RAW_REACHED_NODE, counts, metrics

# Reports on one code or name each, by the column that they group by.
CODES = ["ispname", "networkmannername", "client", "devicetype", "adplatformproviderid"]
COUNTS = ["requests", "rawrequest", "validrequest", "adrequest", "joinbidding", "succbidding", "showcount", "clickcount"]
MONEY = {"adcost": "_cost", "adconsumer": "_spend"}
KEYS = ["day", "report", "key1", "key2"]
SCHEMA = ", ".join([*(f"{k} string" for k in KEYS), *(f"{c} bigint" for c in COUNTS), *(f"{m} double" for m in MONEY)])


def log_day():
    """The day of an event: the first ten characters of its request date."""
    return F.substring("requestdate", 1, 10)


def daily_funnel_sums(log: DataFrame) -> DataFrame:
    """Funnel sums of seven reports: ``(day, report, key1, key2, counts, adcost, adconsumer)``.

    ``region`` has province and city as keys, ``appname`` name and id, and the
    others the column of their name.  Null is a key of its own.  The log is
    summed once by place, by app and by all codes together; the five reports on
    codes then share the few rows of the last.
    """
    place, app = ["provincename", "cityname"], ["appname", "appid"]
    narrow = log.select(log_day().alias("day"), *place, *app, *CODES, *KPI_INPUT_COLUMNS)
    grouped = narrow.groupingSets(
        [["day", *keys] for keys in (place, app, CODES)], "day", *place, *app, *CODES,
    ).agg(F.count_if(F.col("requestmode") == 1).alias("requests"), *counts(RAW_REACHED_NODE, False),
          F.grouping("cityname").alias("_no_place"), F.grouping("appid").alias("_no_app"))

    def keyed(report: str, key1: str, key2: str | None = None):
        second = F.col(key2) if key2 else F.lit(None)
        return F.struct(F.lit(report).alias("report"), F.col(key1).cast("string").alias("key1"), second.cast("string").alias("key2"))

    keys = F.when(F.col("_no_place") == 0, F.array(keyed("region", *place))).when(
        F.col("_no_app") == 0, F.array(keyed("appname", *app))).otherwise(F.array(*[keyed(c, c) for c in CODES]))
    rows = grouped.select("day", F.inline(keys), *COUNTS, *MONEY.values())
    return rows.groupBy(*KEYS).agg(
        *[F.sum(c).alias(c) for c in COUNTS],
        *[(F.coalesce(F.sum(total), F.lit(0.0)) / 1000).alias(name) for name, total in MONEY.items()])


def store_days(sums: DataFrame, path: str) -> None:
    """Write sums with a folder per day; a day that is there already is replaced, all others stay."""
    folder = F.coalesce(F.concat(F.lit("day "), F.col("day")), F.lit("none"))  # a null day and any text stay apart
    (sums.withColumn("folder", folder).repartition("folder").write.partitionBy("folder").mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").parquet(path))


def read_days(spark: SparkSession, path: str) -> DataFrame:
    """The stored sums of all days."""
    return spark.read.schema(SCHEMA).parquet(path).drop("folder")


def region_report(sums: DataFrame) -> DataFrame:
    """The funnel report per province and city from daily sums."""
    totals = sums.where("report = 'region'").groupBy(F.col("key1").alias("provincename"), F.col("key2").alias("cityname")).agg(
        *[F.sum(c).alias(c) for c in COUNTS], *[(F.sum(name) * 1000).alias(total) for name, total in MONEY.items()])
    return totals.select("provincename", "cityname", *metrics(False))
