"""The tables the jobs read, by name."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from bidscope.sources.side_inputs import app_dictionary_report, app_dictionary_tags, stopwords
from bidscope.sources.tables import read_table

LOG = "bid_events"
RAW_LOG = "raw_log_lines"
APP_DICT = "app_dict_lines"
STOPWORDS = "stopword_lines"
GEO_RESPONSES = "geo_responses"
AREA_STORE = "area_store"
PROFILE_CELLS = "profile_cells"
PROFILE_REMOVALS = "profile_removals"


def log(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, LOG)


def raw_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, RAW_LOG)


def dict_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return app_dictionary_report(read_table(spark, tables_dir, APP_DICT))


def dict_tags(spark: SparkSession, tables_dir: str) -> DataFrame:
    return app_dictionary_tags(read_table(spark, tables_dir, APP_DICT))


def stop(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stopwords(read_table(spark, tables_dir, STOPWORDS))


def responses(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, GEO_RESPONSES)


def areas(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, AREA_STORE)


def cells(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, PROFILE_CELLS)


def removals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, PROFILE_REMOVALS)
