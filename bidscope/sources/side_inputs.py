"""Side inputs of the jobs: the app dictionary and the stop-word list.

Both arrive as text lines (a ``value`` column), one entry per line.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# The two readings of the app dictionary.
REPORT_MODE = "report"
TAG_MODE = "tags"

# Dictionary lines are tab-separated: number, app name, category, page URL, app id.
_DICT_FIELDS = 5
_NAME_FIELD = 1
_ID_FIELD = 4


def app_dictionary_report(lines: DataFrame) -> DataFrame:
    """Dictionary as the app report reads it: ``(appid, dict_name)``, repeats kept.

    Trailing empty fields are dropped before counting, so a line with a
    trailing tab after five fields counts and a line whose fifth field is
    empty does not.  Values are kept unchanged.
    """
    fields = F.split(F.regexp_replace(F.col("value"), r"\t+\z", ""), "\t", -1)
    return (
        lines.select(fields.alias("f"))
        .where(F.size("f") == _DICT_FIELDS)
        .select(F.get("f", _ID_FIELD).alias("appid"), F.get("f", _NAME_FIELD).alias("dict_name"))
    )


def app_dictionary_tags(lines: DataFrame) -> DataFrame:
    """Dictionary as the tagger reads it: one ``(appid, name)`` per id.

    Every tab splits, trailing empty fields included, and only lines of
    exactly five fields count.  When an id has several names the greatest
    in code-point order wins, so the result does not depend on line order.
    """
    fields = F.split(F.col("value"), "\t", -1)
    return (
        lines.select(fields.alias("f"))
        .where(F.size("f") == _DICT_FIELDS)
        .select(F.get("f", _ID_FIELD).alias("appid"), F.get("f", _NAME_FIELD).alias("name"))
        .groupBy("appid")
        .agg(F.max("name").alias("name"))
    )


def stopwords(lines: DataFrame) -> DataFrame:
    """Stop words as a set of exact words: no trimming, case kept, '' included."""
    return lines.select(F.col("value").alias("word")).distinct()


def read_app_dictionary(spark: SparkSession, path: str, mode: str = TAG_MODE) -> DataFrame:
    """Read dictionary text files at ``path`` in ``report`` or ``tags`` mode."""
    lines = spark.read.text(path)
    if mode == REPORT_MODE:
        return app_dictionary_report(lines)
    if mode == TAG_MODE:
        return app_dictionary_tags(lines)
    raise ValueError(f"unknown dictionary mode {mode!r}")


def read_stopwords(spark: SparkSession, path: str) -> DataFrame:
    """Read stop-word text files at ``path`` (one word per line)."""
    return stopwords(spark.read.text(path))
