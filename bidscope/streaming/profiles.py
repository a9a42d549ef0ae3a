"""Incrementally maintained user profiles.

State after batch n lives in ``<state_dir>/v=<n>``:

* ``tags``: summed ``(first_id, tag, weight)`` over all events so far,
* ``labels``: ``(id, component)`` for every id so far,
* ``profiles``: ``(profile_id, tag, weight)``, the published result.

``<state_dir>/versions`` lists the completed versions.

A batch merges its own per-device tag sums into ``tags`` and re-links only
the components it touches: their old labelling is fed back as star edges
``id -> component`` together with the batch's new edges, so a new link
merges profiles and the merged profile takes the smallest id of the union.
Untouched components keep their labels and profiles as they are, so the
graph work of a batch grows with what the batch reaches, not with the
history.
Batch n reads only version n-1 and overwrites version n, so a batch replayed
after a restart produces the same state and nothing is counted twice.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from bidscope.operators.graph import connected_components
from bidscope.operators.identity import ids_column, identified
from bidscope.operators.profiles import profiles_from_device_tags
from bidscope.operators.tags import identified_tag_rows


def _version(state_dir: str, n: int) -> str:
    return f"{state_dir}/v={n}"


def update_profiles(
    batch: DataFrame, batch_id: int, dictionary: DataFrame, stop: DataFrame, state_dir: str
) -> None:
    """Fold one batch of events into the profile state (version ``batch_id``).

    Only the components the batch touches are re-linked and re-summed: the
    batch's ids, the previous components of those ids and every id in them.
    Labels and profiles of untouched components are carried over unchanged.
    """
    spark = batch.sparkSession
    prev = _version(state_dir, batch_id - 1)
    # A later batch without the state before it fails here: starting anew
    # would publish profiles that forget all earlier batches.
    prev_tags, prev_labels, prev_profiles = (
        spark.read.parquet(f"{prev}/{part}") if batch_id > 0 else None for part in ("tags", "labels", "profiles"))

    rows = identified_tag_rows(batch, dictionary, stop).where(F.col("first_id").isNotNull())
    batch_tags = rows.groupBy("first_id", "tag").agg(F.sum("weight").alias("weight"))
    ids = batch.where(identified()).select(ids_column().alias("ids"))
    pairs = ids.select(F.get("ids", 0).alias("src"), F.explode("ids").alias("dst"))
    batch_edges = pairs.where(F.col("src") != F.col("dst")).select("src", "dst")
    batch_ids = pairs.select(F.col("dst").alias("id")).distinct()

    out = _version(state_dir, batch_id)
    if prev_tags is None or prev_labels is None or prev_profiles is None:
        tags, edges, vertices = batch_tags, batch_edges, batch_ids
        kept_labels = kept_profiles = None
    else:
        tags = (prev_tags.unionByName(batch_tags)
                .groupBy("first_id", "tag").agg(F.sum("weight").alias("weight")))
        touched = (prev_labels.join(batch_ids, "id", "left_semi")
                   .select(F.col("component").alias("_touched")).distinct())
        old = prev_labels.join(touched, prev_labels["component"] == touched["_touched"], "left_semi")
        edges = batch_edges.unionByName(old.select(F.col("id").alias("src"), F.col("component").alias("dst")))
        vertices = batch_ids.unionByName(old.select("id"))
        kept_labels = prev_labels.join(touched, prev_labels["component"] == touched["_touched"], "left_anti")
        kept_profiles = prev_profiles.join(
            touched, prev_profiles["profile_id"] == touched["_touched"], "left_anti")

    tags.write.mode("overwrite").parquet(f"{out}/tags")
    tags = spark.read.parquet(f"{out}/tags")
    fresh_labels = connected_components(edges, vertices)
    fresh_labels.write.mode("overwrite").parquet(f"{out}/fresh_labels")
    fresh_labels = spark.read.parquet(f"{out}/fresh_labels")
    labels = fresh_labels if kept_labels is None else kept_labels.unionByName(fresh_labels)
    labels.write.mode("overwrite").parquet(f"{out}/labels")

    profiles = profiles_from_device_tags(tags, fresh_labels)
    if kept_profiles is not None:
        profiles = kept_profiles.unionByName(profiles)
    profiles.write.mode("overwrite").parquet(f"{out}/profiles")
    spark.createDataFrame([(batch_id,)], "batch_id long").write.mode("append").parquet(
        f"{state_dir}/versions")


def start_profile_stream(
    events: DataFrame, dictionary: DataFrame, stop: DataFrame, state_dir: str, checkpoint_dir: str,
    available_now: bool = False,
) -> StreamingQuery:
    """Keep profiles current as event batches arrive."""
    writer = (
        events.writeStream
        .foreachBatch(lambda b, i: update_profiles(b, i, dictionary, stop, state_dir))
        .option("checkpointLocation", checkpoint_dir)
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


PROFILE_SCHEMA = "profile_id string, tag string, weight bigint"


def read_current_profiles(spark: SparkSession, state_dir: str) -> DataFrame:
    """Profiles of the newest completed version (empty before the first batch).

    Each completed batch appends its id to ``<state_dir>/versions`` after
    its state is written, so the newest id there names a complete version.
    """
    try:
        versions = spark.read.parquet(f"{state_dir}/versions")
    except AnalysisException:
        versions = None
    if versions is None:
        return spark.createDataFrame([], PROFILE_SCHEMA)
    newest = versions.agg(F.max("batch_id")).first()[0]
    return spark.read.parquet(f"{_version(state_dir, newest)}/profiles")
