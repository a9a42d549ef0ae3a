"""Identity-graph and profile jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from bidscope.operators import audience as A
from bidscope.operators import graph as G
from bidscope.operators import profiles as P
from bidscope.operators import store as S
from bidscope.operators.wide_profiles import profile_cells
from bidscope.plans import inputs
from bidscope.plans.workspace import new_run_dir
from bidscope.sinks import profile_store
from bidscope.sinks.files import write_snapshot
from bidscope.sources.tables import table_path


def identity_vertices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct ids of identified events."""
    return G.identity_vertices(inputs.log(spark, tables_dir))


def identity_edges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct (first id, id) links of identified events."""
    return G.identity_edges(inputs.log(spark, tables_dir))


def identity_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each id with the smallest id connected to it."""
    return G.identity_components(inputs.log(spark, tables_dir))


def component_members(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each component's sorted member ids and their number."""
    return G.component_members(G.identity_components(inputs.log(spark, tables_dir)))


def component_members_by_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each component's member ids, one row each, with their number."""
    return G.component_members_by_rows(G.identity_components(inputs.log(spark, tables_dir)))


def shared_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each id's events and the number of other ids it occurs with."""
    return A.shared_ids(inputs.log(spark, tables_dir))


def channel_reach(spark: SparkSession, tables_dir: str) -> DataFrame:
    """People that each ad channel reached, how often, and how many only it reached."""
    log = inputs.log(spark, tables_dir)
    return A.channel_reach(log, G.identity_components(log))


def tag_audiences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Profiles that each tag can target, and how many of them have clicked."""
    log = inputs.log(spark, tables_dir)
    components = G.identity_components(log)
    profiles = P.user_profiles(log, inputs.dict_tags(spark, tables_dir), inputs.stop(spark, tables_dir),
                               components=components, sum_devices=False)
    return A.tag_audiences(log, profiles, components)


def lookalike_profiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Profiles that never clicked, scored by how much their tags resemble those of profiles that did."""
    log = inputs.log(spark, tables_dir)
    components = G.identity_components(log).checkpoint()
    path = f"{new_run_dir(spark, 'lookalikes')}/profiles"
    P.user_profiles(log, inputs.dict_tags(spark, tables_dir), inputs.stop(spark, tables_dir),
                    components=components).write.parquet(path)
    return A.lookalike_profiles(spark.read.parquet(path), A.clickers(log, components))


def event_profiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each identified event with the profile of its first id."""
    return P.event_profiles(inputs.log(spark, tables_dir))


def _profiles(spark: SparkSession, tables_dir: str, with_business: bool = False) -> DataFrame:
    areas = inputs.areas(spark, tables_dir) if with_business else None
    return P.user_profiles(inputs.log(spark, tables_dir), inputs.dict_tags(spark, tables_dir),
                           inputs.stop(spark, tables_dir), areas)


def user_profiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Profiles ``(profile_id, tag, weight)`` without storing them."""
    return _profiles(spark, tables_dir)


def user_profiles_with_business(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Profiles with business-area tags of each event's location."""
    return _profiles(spark, tables_dir, with_business=True)


def format_profiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each profile's tags as one ``tag:weight,...`` text."""
    return P.format_profiles(_profiles(spark, tables_dir))


def profile_tag_map(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each profile's tags as a map."""
    return P.profile_tag_map(_profiles(spark, tables_dir))


def profile_legacy_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each profile's smallest 32-bit string hash among its ids."""
    return P.profile_legacy_ids(G.identity_components(inputs.log(spark, tables_dir)))


def _written_profiles(spark: SparkSession, tables_dir: str, run_dir: str) -> DataFrame:
    """Compute profiles once and write them, so later steps read the table."""
    path = f"{run_dir}/profiles"
    _profiles(spark, tables_dir).write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def user_profiles_job(spark: SparkSession, tables_dir: str, store_dir: str | None = None) -> DataFrame:
    """The profile job: build profiles and store them in a new store snapshot.

    Each profile's text replaces the ``userTags`` value under its key; every
    other cell keeps its current value.  Returns the profiles.
    """
    run = new_run_dir(spark, "user-profiles")
    profiles = _written_profiles(spark, tables_dir, run)
    store = S.upsert_profiles(inputs.cells(spark, tables_dir), P.format_profiles(profiles))
    write_snapshot(store, store_dir or f"{run}/store", (table_path(tables_dir, inputs.PROFILE_CELLS),))
    return profiles


def upsert_profiles(spark: SparkSession, tables_dir: str, store_dir: str | None = None) -> DataFrame:
    """New store snapshot with fresh profile texts upserted; returns its current view."""
    run = new_run_dir(spark, "upsert-profiles")
    profiles = _written_profiles(spark, tables_dir, run)
    store = S.upsert_profiles(inputs.cells(spark, tables_dir), P.format_profiles(profiles))
    path = write_snapshot(store, store_dir or f"{run}/store", (table_path(tables_dir, inputs.PROFILE_CELLS),))
    return S.current_cells(spark.read.parquet(path)).select("row_key", "qualifier", "value")


def profile_snapshot_refresh(spark: SparkSession, tables_dir: str, store_dir: str | None = None) -> DataFrame:
    """New store snapshot whose profile texts are exactly a full recomputation."""
    run = new_run_dir(spark, "refresh-profiles")
    profiles = _written_profiles(spark, tables_dir, run)
    store = S.refresh_profiles(inputs.cells(spark, tables_dir), P.format_profiles(profiles))
    path = write_snapshot(store, store_dir or f"{run}/store", (table_path(tables_dir, inputs.PROFILE_CELLS),))
    return S.current_cells(spark.read.parquet(path)).select("row_key", "qualifier", "value")


def scan_profiles(spark: SparkSession, tables_dir: str, qualifier: str = S.USER_TAGS) -> DataFrame:
    """Every store key with its current value of ``qualifier``."""
    return S.scan_profiles(inputs.cells(spark, tables_dir), qualifier)


def delete_profiles(spark: SparkSession, tables_dir: str, store_dir: str | None = None) -> DataFrame:
    """Apply removal requests and write the store as a new snapshot; returns its current view."""
    run = new_run_dir(spark, "delete-profiles")
    store = S.delete_profiles(inputs.cells(spark, tables_dir), inputs.removals(spark, tables_dir))
    path = write_snapshot(store, store_dir or f"{run}/store", (table_path(tables_dir, inputs.PROFILE_CELLS),))
    return S.current_cells(spark.read.parquet(path))


def stored_profile_tags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The store's current tag texts, one row per key and tag."""
    return S.stored_profile_tags(inputs.cells(spark, tables_dir))


def merge_profile_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Add the log's tags to the stored profiles and write the result as a new table."""
    path = f"{new_run_dir(spark, 'merge-profiles')}/profiles"
    P.merge_profile_history(
        inputs.log(spark, tables_dir), inputs.dict_tags(spark, tables_dir), inputs.stop(spark, tables_dir),
        S.stored_profile_tags(inputs.cells(spark, tables_dir))).write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def user_profiles_cells(spark: SparkSession, tables_dir: str, store_dir: str | None = None) -> DataFrame:
    """Profiles of any size, written as a new snapshot of numbered cells and read back."""
    run = new_run_dir(spark, "profile-cells")
    path = write_snapshot(profile_cells(_written_profiles(spark, tables_dir, run)), store_dir or f"{run}/cells")
    return spark.read.parquet(path)


def update_profile_store(spark: SparkSession, tables_dir: str, store_dir: str | None = None) -> DataFrame:
    """Apply removal requests and then the log's profiles to a bucketed store; returns its current view.

    Without ``store_dir`` a new store is made of the table of cells.  Only
    buckets that change are written, and the worn ones are compacted.
    """
    run = new_run_dir(spark, "profile-store")
    if store_dir is None:
        store_dir = f"{run}/store"
        profile_store.create_store(inputs.cells(spark, tables_dir), store_dir)
    profile_store.remove_cells(spark, store_dir, inputs.removals(spark, tables_dir))
    profile_store.upsert_texts(spark, store_dir, P.format_profiles(_written_profiles(spark, tables_dir, run)))
    profile_store.compact_store(spark, store_dir, most_files=8)
    return S.current_cells(profile_store.read_store(spark, store_dir)).select("row_key", "qualifier", "value")
