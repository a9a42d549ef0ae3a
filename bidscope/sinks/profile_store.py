"""A profile store that changes in place of being rewritten.

Cells ``(row_key, qualifier, value, written_at)`` lie in buckets by a hash of
their key.  A change writes new files for the buckets that it touches and then
one row per file folder into the store's manifest, which names the files of
every version.  The manifest's single new file appears at once, so readers see
a change whole or not at all, and a version that is being read stays complete.

Nothing is deleted when cells are removed: a mark with the exact version goes
into the same bucket and hides it from readers.  Compaction rewrites buckets
with marks or many files without what is hidden.  Folders that no version in
use names (see :func:`folders`) are left for the operator to clear.

One writer at a time may change a store.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bidscope.operators.store import USER_TAGS

BUCKETS = 256
CELL = ["row_key", "qualifier", "value", "written_at"]
VERSION_KEY = ["row_key", "qualifier", "written_at"]
FILE_SCHEMA = "row_key string, qualifier string, value string, written_at timestamp_ntz, removed boolean"
MANIFEST_SCHEMA = "version long, buckets int, bucket int, folder string"


def manifest(spark: SparkSession, path: str) -> DataFrame:
    """The folders of the newest version: ``(version, buckets, bucket, folder)``."""
    versions = spark.read.schema(MANIFEST_SCHEMA).parquet(f"{path}/manifest")
    return versions.where(F.col("version") == versions.agg(F.max("version")).first()[0])


def folders(spark: SparkSession, path: str) -> list[str]:
    """The folders that the newest version consists of."""
    return [r.folder for r in manifest(spark, path).where("folder IS NOT NULL").select("folder").distinct().collect()]


def _bucket(buckets: int):
    return F.pmod(F.xxhash64("row_key"), F.lit(buckets)).cast("int")


def _write(cells: DataFrame, path: str, buckets: int) -> dict[int, str]:
    """Write cells with marks into a new folder per bucket; returns the folder of each."""
    new = f"{path}/cells/{uuid.uuid4().hex}"
    rows = cells.select(*CELL, "removed").withColumn("bucket", _bucket(buckets))
    rows.hint("rebalance", "bucket").write.partitionBy("bucket").parquet(new)
    written = cells.sparkSession.read.schema(f"{FILE_SCHEMA}, bucket int").parquet(new)
    return {r.bucket: f"{new}/bucket={r.bucket}" for r in written.select("bucket").distinct().collect()}


def _commit(spark: SparkSession, path: str, version: int, buckets: int, parts: list[tuple[int | None, str | None]]) -> None:
    rows = [(version, buckets, bucket, folder) for bucket, folder in parts or [(None, None)]]
    spark.createDataFrame(rows, MANIFEST_SCHEMA).coalesce(1).write.mode("append").parquet(f"{path}/manifest")


def create_store(cells: DataFrame, path: str, buckets: int = BUCKETS) -> None:
    """Make a new store of ``cells``; fails if there is one at ``path``."""
    spark = cells.sparkSession
    spark.createDataFrame([], MANIFEST_SCHEMA).write.mode("errorifexists").parquet(f"{path}/manifest")
    _commit(spark, path, 0, buckets, list(_write(cells.withColumn("removed", F.lit(False)), path, buckets).items()))


def _files(spark: SparkSession, parts: list) -> DataFrame:
    found = [r.folder for r in parts if r.folder]
    return spark.read.schema(FILE_SCHEMA).parquet(*found) if found else spark.createDataFrame([], FILE_SCHEMA)


def _visible(files: DataFrame) -> DataFrame:
    marks = files.where("removed").select(*VERSION_KEY)
    return files.where("NOT removed").join(marks, VERSION_KEY, "left_anti").select(*CELL)


def read_store(spark: SparkSession, path: str) -> DataFrame:
    """Every version of every cell that is not removed."""
    return _visible(_files(spark, manifest(spark, path).collect()))


def _append(spark: SparkSession, path: str, parts: list, rows: DataFrame) -> list[int]:
    """Add the files of ``rows`` to their buckets; returns the buckets."""
    new = _write(rows, path, parts[0].buckets)
    if new:
        old = [(r.bucket, r.folder) for r in parts if r.folder]
        _commit(spark, path, parts[0].version + 1, parts[0].buckets, old + list(new.items()))
    return sorted(new)


def _touched(spark: SparkSession, parts: list, keys: DataFrame) -> DataFrame:
    """All files of the buckets that hold one of ``keys``."""
    wanted = {r[0] for r in keys.select(_bucket(parts[0].buckets)).distinct().collect()}
    return _files(spark, [r for r in parts if r.bucket in wanted])


def upsert_texts(spark: SparkSession, path: str, profile_text: DataFrame, written_at=None) -> list[int]:
    """Make ``profile_text (profile_id, tags)`` the current ``userTags`` values.

    A text that is current already is not written again, and each key should
    occur once.  Only buckets with a changed key get a file; they are returned.
    A new version is later than all others of its cell, removed ones included.
    """
    parts = manifest(spark, path).collect()
    new = profile_text.select(F.col("profile_id").alias("row_key"), F.lit(USER_TAGS).alias("qualifier"), "tags")
    files = _touched(spark, parts, new).where(F.col("qualifier") == USER_TAGS)
    key = ["row_key", "qualifier"]
    current = _visible(files).groupBy(*key).agg(F.max_by("value", "written_at").alias("_old"))
    latest = files.groupBy(*key).agg(F.max("written_at").alias("_latest"))
    changed = new.join(current, key, "left").where(~F.col("tags").eqNullSafe(F.col("_old"))).join(latest, key, "left")
    stamp = (F.current_timestamp() if written_at is None else F.lit(written_at)).cast("timestamp_ntz")
    return _append(spark, path, parts, changed.select(
        *key, F.col("tags").alias("value"),
        F.greatest(stamp, F.col("_latest") + F.expr("INTERVAL 0.000001 SECOND")).alias("written_at"),
        F.lit(False).alias("removed")))


def remove_cells(spark: SparkSession, path: str, removals: DataFrame) -> list[int]:
    """Hide for each request ``(row_key, qualifier)`` the then-latest version of that cell.

    So k requests hide the k latest versions.  Only marks are written, into
    the buckets returned.
    """
    parts = manifest(spark, path).collect()
    key = ["row_key", "qualifier"]
    asked = removals.groupBy(*key).agg(F.count(F.lit(1)).alias("_asked"))
    newest = Window.partitionBy(*key).orderBy(F.col("written_at").desc())
    hidden = _visible(_touched(spark, parts, asked)).select(*VERSION_KEY).join(asked, key).withColumn(
        "_rank", F.row_number().over(newest)).where(F.col("_rank") <= F.col("_asked"))
    return _append(spark, path, parts, hidden.select(
        *key, F.lit(None).cast("string").alias("value"), "written_at", F.lit(True).alias("removed")))


def compact_store(spark: SparkSession, path: str, most_files: int = 1) -> list[int]:
    """Rewrite buckets with marks, or more than ``most_files`` folders, without what is hidden.

    Readers see the same cells before and after.  Returns the buckets rewritten.
    """
    parts = manifest(spark, path).collect()
    folders_of: dict[int, list] = {}
    for part in parts:
        if part.folder:
            folders_of.setdefault(part.bucket, []).append(part)
    files = _files(spark, parts)
    marked = {r[0] for r in files.where("removed").select(_bucket(parts[0].buckets)).distinct().collect()}
    worn = {b for b, found in folders_of.items() if b in marked or len(found) > most_files}
    if worn:
        new = _write(_visible(_files(spark, [r for r in parts if r.bucket in worn])).withColumn("removed", F.lit(False)),
                     path, parts[0].buckets)
        kept = [(r.bucket, r.folder) for r in parts if r.folder and r.bucket not in worn]
        _commit(spark, path, parts[0].version + 1, parts[0].buckets, kept + list(new.items()))
    return sorted(worn)
