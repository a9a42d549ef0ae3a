"""Identity graph: vertices, edges and connected components.

Components use the alternating large-star / small-star rounds of Kiveris et
al., "Connected Components in MapReduce and Beyond" (SoCC 2014), written as
DataFrame aggregations and joins.  Ids are numbered once, so the rounds move
longs, not texts.  Vertices with a single neighbour (most ids of an id graph)
are peeled off first and labelled after the rounds.  Edges are kept as
``(src, dst)`` with ``src > dst``.  Each round's edges are checkpointed to the
session's checkpoint directory, so the lineage stays one round deep and a lost
executor recomputes at most one round.  The loop ends when the edges form a
star forest: every vertex has at most one parent and no parent has a
parent.  Each star's centre is then the smallest id of its component.

A placeholder id shared by many devices makes a hub and a giant component.
Both stay spread over all tasks: per-vertex minima are partial aggregations,
and edges of vertices that would fill a task are not shuffled by them (see
:mod:`bidscope.operators.skew`).  The driver sees only counts and those few
vertices.  While a graph has few enough vertices to broadcast a row for each,
edges are not shuffled to meet them at all.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bidscope.operators.identity import with_ids
from bidscope.operators.skew import SMALL_ROWS, frequent_keys, join_frequent, task_share


def identity_vertices(log: DataFrame) -> DataFrame:
    """Every distinct id of identified events: ``(id)``."""
    return with_ids(log).select(F.explode("ids").alias("id")).distinct()


def identity_edges(log: DataFrame) -> DataFrame:
    """Distinct ``(src, dst)`` pairs linking each event's first id to each of its ids.

    An event whose id list is empty explodes to no pair.
    """
    ev = with_ids(log)
    return ev.select(F.get("ids", 0).alias("src"), F.explode("ids").alias("dst")).distinct()


def _canonical(edges: DataFrame) -> DataFrame:
    return (
        edges.select(F.greatest("src", "dst").alias("src"), F.least("src", "dst").alias("dst"))
        .where(F.col("src") != F.col("dst"))
        .distinct()
    )


def _smallest_neighbour(edges: DataFrame, key: str) -> DataFrame:
    return edges.groupBy(F.col("src").alias(key)).agg(F.min("dst").alias("_m"))


def _large_star(edges: DataFrame, hubs: list[int], size: int | None = None) -> DataFrame:
    # Each vertex u links its larger neighbours v to m(u), the smallest of u
    # and its neighbours.  Larger neighbours of u are the src of edges into u.
    joined = join_frequent(edges, _smallest_neighbour(edges, "dst"), "dst", "left", hubs, size)
    return joined.select("src", F.coalesce(F.col("_m"), F.col("dst")).alias("dst")).distinct()


def _small_star(edges: DataFrame, hubs: list[int], size: int | None = None) -> DataFrame:
    # Each vertex u links itself and its smaller neighbours to m(u), the
    # smallest of them.  Both links of an edge come out of one pass.
    joined = join_frequent(edges, _smallest_neighbour(edges, "src"), "src", "inner", hubs, size)
    links = F.array(
        F.struct(F.col("src").alias("src"), F.col("_m").alias("dst")),
        F.struct(F.col("dst").alias("src"), F.col("_m").alias("dst")),
    )
    return (
        joined.select(F.inline(links))
        .where(F.col("src") != F.col("dst"))
        .distinct()
    )


def _shape(edges: DataFrame, total: int) -> tuple[int, int, list[int]]:
    """Vertices that break the star-forest shape, edges, and hubs: vertices with a task's share of ``total`` edges."""
    as_child = edges.select(F.col("src").alias("v"), F.col("dst").alias("p"), F.lit(1).alias("c"))
    as_parent = edges.select(F.col("dst").alias("v"), F.lit(None).cast("long").alias("p"),
                             F.lit(0).alias("c"))
    per_vertex = as_child.unionByName(as_parent).groupBy("v").agg(
        (F.min("p") != F.max("p")).alias("many_parents"),
        (F.max("c") == 1).alias("is_child"),
        (F.min("c") == 0).alias("is_parent"),
        F.sum("c").alias("parents"), F.count(F.lit(1)).alias("degree"),
    )
    bad = F.coalesce(F.col("many_parents"), F.lit(False)) | (F.col("is_child") & F.col("is_parent"))
    hub = F.col("degree") > total * task_share(edges)
    found = per_vertex.agg(F.count_if(bad), F.sum("parents"), F.collect_list(F.when(hub, F.col("v")))).first()
    return found[0], found[1] or 0, found[2]


def _require_checkpoint_dir(edges: DataFrame) -> None:
    spark = edges.sparkSession
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        configured = spark.conf.get("spark.checkpoint.dir", None)
        if configured:
            sc.setCheckpointDir(configured)
            return
        raise ValueError(
            "connected components need a checkpoint directory: set spark.checkpoint.dir "
            "to a folder every executor can reach")


def _peel_leaves(edges: DataFrame) -> tuple[DataFrame, DataFrame, list[int], int, int]:
    """Split off vertices with a single neighbour that itself has several.

    Returns ``(leaves, core, hubs, edges, vertices)``: ``leaves`` is ``(leaf,
    anchor)``, ``core`` the edges between the remaining vertices, ``hubs`` the
    vertices with a task's share of all edges, and then both counts.  In an id
    graph most ids are seen only next to one other id, so the rounds then move
    a fraction of the edges.  Degree and neighbour come from one partial
    aggregation.
    """
    ends = edges.select(F.col("src").alias("v"), F.col("dst").alias("n")).unionByName(
        edges.select(F.col("dst").alias("v"), F.col("src").alias("n")))
    info = ends.groupBy("v").agg(F.count(F.lit(1)).alias("deg"), F.min("n").alias("n")).checkpoint()
    size, degrees = info.agg(F.count(F.lit(1)), F.coalesce(F.sum("deg"), F.lit(0))).first()
    total = degrees // 2
    hubs = [r.v for r in info.where(F.col("deg") > max(1, total * task_share(edges))).select("v").collect()]
    single = info.where(F.col("deg") == 1).select(F.col("v").alias("leaf"), F.col("n").alias("anchor"))
    anchors = info.where(F.col("deg") > 1).select(F.col("v").alias("anchor"))
    leaves = join_frequent(single, anchors, "anchor", "left_semi", hubs, size).checkpoint()
    core = edges
    for end in ("src", "dst"):
        core = join_frequent(core, leaves.select(F.col("leaf").alias(end)), end, "left_anti", hubs, size)
    return leaves, core.select("src", "dst").checkpoint(), hubs, total, size


def _star_rounds(edges: DataFrame, total: int, size: int) -> DataFrame:
    """Labels ``(id, component)`` of every vertex on ``edges`` (canonical, at most ``total`` of ``size`` vertices)."""
    e = edges
    while True:
        # A step adds no edge to the larger end of others, so the hubs hold for both steps.
        bad, total, hubs = _shape(e, total)
        if not bad:
            break
        # Each star step reads its input twice (edges and per-vertex minima),
        # so both read a checkpoint instead of recomputing the step before.
        e = _large_star(e, hubs, size).checkpoint()
        e = _small_star(e, hubs, size).checkpoint()
    children = e.select(F.col("src").alias("id"), F.col("dst").alias("component"))
    roots = e.select(F.col("dst").alias("id"), F.col("dst").alias("component")).distinct()
    return children.unionByName(roots)


def numbered_components(edges: DataFrame) -> DataFrame:
    """Label every vertex of ``(src, dst)``, both long, with the smallest reachable one.

    Direction, self-loops and repeats do not matter.  Returns ``(id,
    component)`` for the vertices that have an edge to another.  A leaf takes
    its anchor's component, and a component's label becomes the smaller of its
    core label and its smallest leaf.
    """
    _require_checkpoint_dir(edges)
    leaves, core, hubs, total, size = _peel_leaves(_canonical(edges).checkpoint())
    # An anchor whose neighbours were all peeled is a component of its own.
    own = leaves.select(F.col("anchor").alias("id"), F.col("anchor").alias("component"))
    anchored = _star_rounds(core, total, size).unionByName(own).groupBy("id").agg(F.min("component").alias("component"))
    attached = join_frequent(leaves, anchored.withColumnRenamed("id", "anchor"), "anchor", "inner", hubs, size).select(
        F.col("leaf").alias("id"), "component")
    labels = anchored.unionByName(attached.withColumn("leaf", F.col("id")), allowMissingColumns=True).checkpoint()
    smallest_leaf = labels.groupBy("component").agg(F.min("leaf").alias("_leaf"))
    frequent = frequent_keys(labels, "component")[0] if size > SMALL_ROWS else []
    return join_frequent(labels, smallest_leaf, "component", "inner", frequent, size).select(
        "id", F.least("component", F.coalesce("_leaf", "component")).alias("component"))


def connected_components(edges: DataFrame, vertices: DataFrame | None = None) -> DataFrame:
    """Label every vertex with the smallest vertex reachable from it.

    ``edges`` has text columns ``src`` and ``dst`` (direction, self-loops and
    repeats do not matter); ``vertices`` (column ``id``) adds isolated
    vertices.  Returns ``(id, component)``.
    """
    _require_checkpoint_dir(edges)
    ends = edges.select(F.explode(F.array("src", "dst")).alias("id"))
    names = ends if vertices is None else ends.unionByName(vertices.select("id"))
    # The checkpoint fixes the numbers, which a recomputation could deal anew.
    names = names.distinct().select("id", F.monotonically_increasing_id().alias("n")).checkpoint()
    size = names.count()
    numbered = edges.where("src != dst").select("src", "dst")
    for end, frequent in zip(("src", "dst"), frequent_keys(numbered, "src", "dst") if size > SMALL_ROWS else ([], [])):
        number = names.select(F.col("id").alias(end), F.col("n").alias(f"{end}_n"))
        numbered = join_frequent(numbered, number, end, "inner", frequent, size)
    labels = numbered_components(numbered.select(F.col("src_n").alias("src"), F.col("dst_n").alias("dst")))
    labelled = names.join(labels.withColumnRenamed("id", "n"), "n", "left").select(
        "id", F.coalesce("component", "n").alias("_c")).checkpoint()
    smallest = labelled.groupBy("_c").agg(F.min("id").alias("component"))
    frequent = frequent_keys(labelled, "_c")[0] if size > SMALL_ROWS else []
    return join_frequent(labelled, smallest, "_c", "inner", frequent, size).select("id", "component")


def identity_components(log: DataFrame) -> DataFrame:
    """Each id of identified events with the smallest id connected to it.

    The distinct (first id, id) pairs are checkpointed once; they give both
    the edges and the vertices (a pair of an id with itself keeps an id
    that is linked to nothing else), so the log is scanned once.
    """
    _require_checkpoint_dir(log)
    pairs = identity_edges(log).checkpoint()
    edges = pairs.where(F.col("src") != F.col("dst"))
    vertices = pairs.select(F.col("dst").alias("id"))
    return connected_components(edges, vertices)


def attach_component(rows: DataFrame, components: DataFrame, key: str = "id") -> DataFrame:
    """Inner join of component labels onto rows keyed by ``key``."""
    c = components.select(F.col("id").alias("_cid"), "component")
    return rows.join(c, rows[key] == c["_cid"], "inner").drop("_cid")


def component_members(components: DataFrame) -> DataFrame:
    """One row per component: its ids sorted in code-point order and their number."""
    return components.groupBy("component").agg(
        F.array_sort(F.collect_list("id")).alias("members"),
        F.count(F.lit(1)).alias("size"),
    )


def component_members_by_rows(components: DataFrame) -> DataFrame:
    """One row per member, ``(component, id, size)``, so that a component may have any number of them."""
    sizes = components.groupBy("component").agg(F.count(F.lit(1)).alias("size"))
    return components.join(sizes, "component").select("component", "id", "size")
