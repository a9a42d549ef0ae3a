"""Output folders for jobs that write files."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder: the session's checkpoint directory.

    Raises when none is configured, because a machine-local folder would be
    invisible to the other executors.
    """
    found = spark.sparkContext.getCheckpointDir()
    if not found:
        found = spark.conf.get("spark.checkpoint.dir", None)
    if not found:
        raise ValueError("set spark.checkpoint.dir to a folder shared by all executors")
    return found.rstrip("/")


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh, not yet existing folder for one run of ``job``."""
    return f"{shared_dir(spark)}/bidscope-runs/{job}-{uuid.uuid4().hex}"
