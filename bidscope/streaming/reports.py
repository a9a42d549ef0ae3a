"""Continuously updated reports.

The report is a streaming aggregation whose state (one row per group) lives
in the checkpoint.  After every micro-batch the complete report is written to
a new folder under ``<result_dir>/reports``, and only then is the folder named
in ``<result_dir>/published``, in a single file that appears at once.  So a
reader sees the report before or after a batch, never half of one.  A replayed
batch publishes the same report again, and a restart from the checkpoint
neither loses nor repeats output.  Late rows count like any other: there is no
watermark, because nothing is dropped for its date.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from bidscope.operators import reports as R

PUBLISHED = "batch_id long, folder string"


def start_report_stream(
    report: DataFrame, result_dir: str, checkpoint_dir: str, available_now: bool = False,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Run a streaming report, publishing the whole report after each batch."""

    def publish(batch: DataFrame, batch_id: int) -> None:
        folder = f"{result_dir}/reports/{batch_id}-{uuid.uuid4().hex}"
        batch.write.parquet(folder)
        batch.sparkSession.createDataFrame([(batch_id, folder)], PUBLISHED).coalesce(1).write.mode("append").parquet(
            f"{result_dir}/published")

    writer = (
        report.writeStream.outputMode("complete").foreachBatch(publish)
        .option("checkpointLocation", checkpoint_dir)
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()


def read_current_report(spark: SparkSession, result_dir: str, schema=None) -> DataFrame:
    """The newest complete report published under ``result_dir``.

    Before the first batch has been published the report is empty; pass the
    report's ``schema`` to get an empty table with its columns then.
    """
    try:
        published = spark.read.schema(PUBLISHED).parquet(f"{result_dir}/published")
    except AnalysisException:
        if schema is None:
            raise
        return spark.createDataFrame([], schema)
    newest = published.agg(F.max_by("folder", F.struct("batch_id", "folder"))).first()[0]
    return spark.read.parquet(newest)


def region_volume_stream(events: DataFrame) -> DataFrame:
    """Streaming event counts per province and city."""
    return R.region_volume(events)


def region_kpi_stream(events: DataFrame) -> DataFrame:
    """Streaming funnel report per province and city."""
    return R.kpi_by_region(events.select("provincename", "cityname", *R.KPI_INPUT_COLUMNS))
