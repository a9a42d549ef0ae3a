"""Exact search for the highest inner products, skipping blocks of vectors.

Vectors are put in an order that brings similar ones together and are cut into
shards, and shards into blocks.  Every block knows the largest and smallest
value of each component (its term maxima), which bound the score of a query
with any vector in it.  A query takes a shard's blocks by falling bound and
scores them whole until no bound reaches its k-th best score.

Each query first visits the shard that it lies in itself, which usually holds
its closest neighbours, and carries the k-th score found there to the others.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bidscope.llm.native import saved

BLOCK = 64
SHARD = 1 << 16  # vectors that one task holds
VISITORS = 1 << 14  # queries that it holds at the same time
EXACT = 2.0 ** 53  # up to here doubles are exact integers

FOUND = "query long, query_id long, vec_id long, score long"


def _matrix(vectors: pa.ChunkedArray, width: int) -> np.ndarray:
    """Rows of equal width; missing components are 0."""
    vectors = vectors.combine_chunks()
    out = np.zeros((len(vectors), width))
    out[np.arange(width) < pc.list_value_length(vectors).to_numpy()[:, None]] = vectors.flatten().to_numpy()
    return out


def _products(rows: np.ndarray, query: np.ndarray) -> np.ndarray:
    """Integer inner products; beyond the range of a long, its nearest end."""
    if np.abs(rows).max(initial=0) * np.abs(query).max(initial=0) * len(query) < EXACT:
        return (rows @ query).astype(np.int64)
    whole = [int(v) for v in query]
    exact = [sum(int(v) * w for v, w in zip(row, whole)) for row in rows]
    return np.array([min(max(s, -(1 << 63)), (1 << 63) - 1) for s in exact], np.int64)


def _best(shard: pa.Table, visitors: pa.Table, k: int) -> pa.Table:
    """The k best vectors of one shard for each visiting query, if they reach its least score."""
    width = max((pc.max(pc.list_value_length(t["vector"])).as_py() or 0 for t in (shard, visitors)), default=0)
    shard = shard.sort_by("row")
    rows, ids = shard["row"].to_numpy(), shard["vec_id"].to_numpy()
    vectors, queries = _matrix(shard["vector"], width), _matrix(visitors["vector"], width)
    found = [[np.zeros(0, np.int64)] for _ in range(4)]
    if len(rows) and len(queries):
        starts = np.arange(0, len(rows), BLOCK)
        highs, lows = np.maximum.reduceat(vectors, starts), np.minimum.reduceat(vectors, starts)
        bounds = np.maximum(queries, 0) @ highs.T + np.minimum(queries, 0) @ lows.T
        if np.abs(vectors).max(initial=0) * np.abs(queries).max(initial=0) * width >= EXACT:
            bounds[:] = np.inf  # sums may be rounded, so no bound is safe
        least = visitors["least"].fill_null(-(1 << 63)).to_numpy()
        own, names = visitors["row"].to_numpy(), visitors["vec_id"].to_numpy()
        for q, bound in enumerate(bounds):
            order = np.argsort(-bound, kind="stable")
            kth, at, step = least[q], 0, 1
            scores, places = np.zeros(0, np.int64), np.zeros(0, np.int64)
            while at < len(order) and bound[order[at]] >= kth:
                near = (order[at:at + step, None] * BLOCK + np.arange(BLOCK)).ravel()
                near = near[near < len(rows)]
                new = _products(vectors[near], queries[q])
                good = (new >= kth) & (rows[near] != own[q])
                scores, places = np.concatenate([scores, new[good]]), np.concatenate([places, near[good]])
                top = np.lexsort((ids[places], ~scores))[:k]
                scores, places = scores[top], places[top]
                if len(scores) == k:
                    kth = max(kth, scores[-1])
                at, step = at + step, 2 * step
            for column, values in zip(found, (np.full(len(scores), own[q]), np.full(len(scores), names[q]), ids[places], scores)):
                column.append(values)
    return pa.table([np.concatenate(c) for c in found], ["query", "query_id", "vec_id", "score"])


def _visit(index: DataFrame, visits: DataFrame, k: int) -> DataFrame:
    cell = ["shard", "part"]
    visits = visits.select(*[F.col(c).alias(c) for c in visits.columns])  # both sides stem from one table
    return index.groupBy(*cell).cogroup(visits.groupBy(*cell)).applyInArrow(
        lambda shard, visitors: _best(shard, visitors, k), FOUND)


def top_k(vectors: DataFrame, is_query: Column, k: int) -> DataFrame:
    """The ``k`` vectors of highest inner product for each row where ``is_query`` holds.

    ``vectors`` has columns ``vec_id`` and ``vector`` (whole numbers as
    doubles).  Returns ``(query_id, rank, vec_id, score)`` with ties to the
    smaller id.  A query is compared with every row but its own; repeated rows
    are rows of their own.  Rows without an id, and vectors that are null or
    hold null or non-finite components, take no part.  Of vectors of different
    length the longer one's further components do not count.
    """
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    usable = vectors.where(F.col("vec_id").isNotNull() & F.col("vector").isNotNull() & finite).select(
        F.col("vec_id").cast("long"), F.col("vector").cast("array<double>"), F.coalesce(is_query, F.lit(False)).alias("asks"))
    spark = vectors.sparkSession
    count, asking = usable.agg(F.count(F.lit(1)), F.count_if("asks")).first()
    shards = max(spark.sparkContext.defaultParallelism, -(-count // SHARD))
    # Vectors with the same strongest components lie together; the id parts large groups of them.
    strongest = [F.array_position("vector", edge("vector")) for edge in (F.array_max, F.array_min)]
    index = saved(usable.repartitionByRange(shards, *strongest, "vec_id").sortWithinPartitions(*strongest, "vec_id").select(
        "*", F.spark_partition_id().alias("shard"), F.monotonically_increasing_id().alias("row")))
    queries = index.where("asks").select("row", "vec_id", "vector", F.col("shard").alias("home"))

    zero = F.lit(0).alias("part")
    least = F.lit(None).cast("long").alias("least")
    at_home = saved(_visit(index.select("*", zero), queries.select("*", F.col("home").alias("shard"), zero, least), k))
    kth = at_home.groupBy(F.col("query").alias("row")).agg(
        F.when(F.count(F.lit(1)) == k, F.min("score")).alias("least"))

    parts = -(-asking // VISITORS) or 1
    others = F.explode(F.array_except(F.sequence(F.lit(0), F.lit(index.agg(F.max("shard")).first()[0] or 0)), F.array("home")))
    visits = queries.join(kth, "row", "left").select(
        "*", others.alias("shard"), F.pmod(F.xxhash64("row"), F.lit(parts)).cast("int").alias("part"))
    away = _visit(index.select("*", F.explode(F.sequence(F.lit(0), F.lit(parts - 1))).alias("part")), visits, k)

    best = Window.partitionBy("query").orderBy(F.col("score").desc(), "vec_id")
    return at_home.unionByName(away).withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score")


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten nearest of all embeddings to every hundredth, by their components in steps of 1/1024."""
    table = spark.read.parquet(f"{tables_dir}/embeddings.parquet")

    def step(x: Column) -> Column:
        x = x.cast("double") * 1024
        return F.when(F.abs(x) < EXACT, F.floor(x).cast("double")).otherwise(x)  # larger ones are whole

    steps = F.transform("embedding", step)
    return top_k(table.select("vec_id", steps.alias("vector")), F.col("vec_id") % 100 == 0, 10)
