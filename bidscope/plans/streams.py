"""Streaming jobs run over a log folder until all present input is processed.

Each run gets fresh checkpoint and output folders under the session's
shared directory unless the caller names them; rerunning with the same
folders resumes from the checkpoint.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from bidscope.plans import inputs
from bidscope.plans.workspace import new_run_dir
from bidscope.streaming import profiles as SP
from bidscope.streaming import reports as SR
from bidscope.streaming import tags as ST
from bidscope.streaming.sources import read_log_stream


def _log_stream(spark: SparkSession, tables_dir: str, max_files_per_trigger: int | None) -> DataFrame:
    # A stream takes a folder or a pattern, but no single file: this pattern
    # matches the log table alone, whether it is a file or a folder of files.
    pattern = f"{tables_dir.rstrip('/')}/{inputs.LOG}.parque[t]"
    return read_log_stream(spark, pattern, max_files_per_trigger)


def stream_region_volume(spark: SparkSession, tables_dir: str, run_dir: str | None = None,
                         max_files_per_trigger: int | None = None) -> DataFrame:
    """Event counts per province and city, maintained while the log streams in."""
    run = run_dir or new_run_dir(spark, "stream-region-volume")
    report = SR.region_volume_stream(_log_stream(spark, tables_dir, max_files_per_trigger))
    SR.start_report_stream(report, f"{run}/result", f"{run}/checkpoint", available_now=True).awaitTermination()
    return SR.read_current_report(spark, f"{run}/result", report.schema)


def stream_region_kpi(spark: SparkSession, tables_dir: str, run_dir: str | None = None,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """Funnel report per province and city, maintained while the log streams in."""
    run = run_dir or new_run_dir(spark, "stream-region-kpi")
    report = SR.region_kpi_stream(_log_stream(spark, tables_dir, max_files_per_trigger))
    SR.start_report_stream(report, f"{run}/result", f"{run}/checkpoint", available_now=True).awaitTermination()
    return SR.read_current_report(spark, f"{run}/result", report.schema)


def stream_event_tags(spark: SparkSession, tables_dir: str, run_dir: str | None = None,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """Tags of identified events appended to a Parquet folder as the log streams in."""
    run = run_dir or new_run_dir(spark, "stream-event-tags")
    ST.start_event_tag_stream(
        _log_stream(spark, tables_dir, max_files_per_trigger),
        inputs.dict_tags(spark, tables_dir), inputs.stop(spark, tables_dir),
        f"{run}/tags", f"{run}/checkpoint", available_now=True).awaitTermination()
    return spark.read.schema(ST.TAG_SCHEMA).parquet(f"{run}/tags")


def incremental_user_profiles(spark: SparkSession, tables_dir: str, run_dir: str | None = None,
                              max_files_per_trigger: int | None = None) -> DataFrame:
    """User profiles kept current batch by batch as the log streams in."""
    run = run_dir or new_run_dir(spark, "incremental-profiles")
    SP.start_profile_stream(
        _log_stream(spark, tables_dir, max_files_per_trigger),
        inputs.dict_tags(spark, tables_dir), inputs.stop(spark, tables_dir),
        f"{run}/state", f"{run}/checkpoint", available_now=True).awaitTermination()
    return SP.read_current_profiles(spark, f"{run}/state")
