"""Column expressions and small steps that several text operators share."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bidscope.plans.workspace import shared_dir

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once, however often ``body`` uses it."""
    return F.transform(F.array(value), body)[0]


def text_of(column: str = "text") -> Column:
    """The text, null as empty."""
    return F.coalesce(F.col(column), F.lit(""))


def words_of(text: Column) -> Column:
    """The words of a text, in order.

    All white space becomes a space first, because Spark splits at a single
    character several times faster than at a regular expression.
    """
    for blank in "\t\n\v\f\r":
        text = F.replace(text, F.lit(blank), F.lit(" "))
    return F.array_remove(F.split(text, " "), "")


def saved(frame: DataFrame) -> DataFrame:
    """Checkpoint in the folder that all executors share, so that lost executors cost no rework."""
    spark: SparkSession = frame.sparkSession
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(shared_dir(spark))
    return frame.checkpoint()


def documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The table of documents in ``tables_dir``."""
    return spark.read.parquet(f"{tables_dir}/documents.parquet")


def keeping_columns(docs: DataFrame, used: list[str], step: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Apply ``step`` to the columns it uses, and give back those of ``docs``, in order.

    All others travel in one struct, so that no column that ``step`` adds can take their names.
    """
    aside = "_aside"
    while aside in docs.columns:
        aside += "_"
    others = [c for c in docs.columns if c not in used]
    packed = docs.select(*[c for c in docs.columns if c in used],
                         F.struct(*[docs[f"`{c}`"] for c in others] or [F.lit(0).alias("none")]).alias(aside))
    return step(packed).select(*[F.col(aside).getField(c).alias(c) if c in others else c for c in docs.columns])


BROADCAST_ROWS = 1 << 21


def small_side(ids: DataFrame) -> DataFrame:
    """Broadcast rows of a few numbers if there are few enough; otherwise leave the join to Spark."""
    return F.broadcast(ids) if ids.count() <= BROADCAST_ROWS else ids
