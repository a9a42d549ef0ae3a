"""Continuous event tagging into an append-only Parquet folder.

The dictionary and stop words are static tables joined to each micro-batch;
tag rows go to a Parquet file sink whose commit log makes every row appear
exactly once, also across restarts from the checkpoint.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from bidscope.operators.tags import event_tags

# Columns of the appended tag rows.
TAG_SCHEMA = "sessionid string, tag string, weight bigint"


def start_event_tag_stream(
    events: DataFrame, dictionary: DataFrame, stop: DataFrame, out_dir: str, checkpoint_dir: str,
    available_now: bool = False,
) -> StreamingQuery:
    """Append the tags of identified events to ``out_dir`` as they arrive."""
    writer = (
        event_tags(events, dictionary, stop).writeStream.format("parquet").outputMode("append")
        .option("checkpointLocation", checkpoint_dir)
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start(out_dir)
