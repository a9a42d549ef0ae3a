"""What conversations have in common, as a trie of their turns.

Serving and training can compute a shared beginning once; the trie says how
many conversations share each one and how much work that saves.

It is a burst trie.  All conversations start in one container under the root.
A container with too many different conversations bursts: each next turn
becomes the head of a container of its own.  What remains fits in a task, is
sorted, and is swept into nodes in one pass that holds only the current path.
The few nodes above the containers are summed up from their heads.

Turns travel as digests: the id of a node is a digest of all turns up to it,
so equal ids mean equal beginnings.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bidscope.llm.native import saved, small_side, text_of, words_of

CONTAINER = 1024
ROOT = b""
NO_ENDS = hashlib.sha256(b"").hexdigest()
BATCH = 10_000

NODE = ("conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long,"
        " saved_tokens long, ends_sha256 string")
COLUMNS = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]


def _batches(rows: Iterator[tuple], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    held = []
    for row in rows:
        held.append(row)
        if len(held) == BATCH:
            yield pa.RecordBatch.from_pylist([dict(zip(schema.names, r)) for r in held], schema)
            held = []
    yield pa.RecordBatch.from_pylist([dict(zip(schema.names, r)) for r in held], schema)


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(column.to_pylist() for column in batch.columns))


PATHS = pa.schema([("conv_id", pa.int64()), ("nodes", pa.list_(pa.binary())), ("words", pa.list_(pa.int64()))])


def _paths(rows: Iterator[tuple]) -> Iterator[tuple]:
    """Gather the sorted turns of each conversation into the ids of the nodes that it passes."""
    conv, nodes, words, path = None, [], [], None
    for conv_id, turn, size in rows:
        if path is None or conv_id != conv:
            if path is not None:
                yield conv, nodes, words
            conv, nodes, words, path = conv_id, [], [], hashlib.md5()
        if turn is not None:
            path.update(turn)
            nodes.append(path.digest())
            words.append(size)
    if path is not None:
        yield conv, nodes, words


ENDS = pa.schema([("end", pa.binary()), ("conv_id", pa.int64()), ("n_convs", pa.int64()), ("ends_sha256", pa.string())])


def _ends(rows: Iterator[tuple]) -> Iterator[tuple]:
    """Count and digest the sorted ids of equal conversations, one id at a time."""
    end, first, count, digest = None, None, 0, None
    for node, conv_id in rows:
        if digest is None or node != end:
            if digest is not None:
                yield end, first, count, digest.hexdigest()
            end, first, count, digest = node, conv_id, 0, hashlib.sha256()
        digest.update(b",%d" % conv_id if count else b"%d" % conv_id)
        count += 1
    if digest is not None:
        yield end, first, count, digest.hexdigest()


SWEPT = pa.schema([
    ("conv_id", pa.int64()), ("depth", pa.int64()), ("parent_conv_id", pa.int64()), ("n_convs", pa.int64()),
    ("n_children", pa.int64()), ("n_leaves", pa.int64()), ("saved_tokens", pa.int64()), ("ends_sha256", pa.string()),
    ("path", pa.list_(pa.binary())), ("path_words", pa.list_(pa.int64()))])


class _Node:
    """An open node of the sweep, with the finished rows of its children."""

    __slots__ = ("id", "depth", "words", "conv_id", "n_convs", "n_leaves", "saved", "ends", "children")

    def __init__(self, node: bytes, depth: int, words: int):
        self.id, self.depth, self.words = node, depth, words
        self.conv_id, self.n_convs, self.n_leaves, self.saved = None, 0, 0, 0
        self.ends, self.children = NO_ENDS, []

    def add(self, conv_id: int, n_convs: int) -> None:
        self.conv_id = conv_id if self.conv_id is None else min(self.conv_id, conv_id)
        self.n_convs += n_convs

    def close(self) -> list:
        self.saved += (self.n_convs - 1) * self.words
        self.n_leaves = self.n_leaves or 1
        return [self.conv_id, self.depth, None, self.n_convs, len(self.children), self.n_leaves, self.saved, self.ends]


def _sweep(rows: Iterator[tuple]) -> Iterator[tuple]:
    """Nodes of containers whose conversations come sorted; only heads carry the path that leads to them."""
    open_nodes: list[_Node] = []
    head_path: tuple = ()

    def close(depth: int) -> Iterator[tuple]:
        while open_nodes and open_nodes[-1].depth >= depth:
            node = open_nodes.pop()
            row = node.close()
            for child in node.children:
                child[2] = node.conv_id
                yield (*child, None, None)
            if open_nodes:
                above = open_nodes[-1]
                above.add(node.conv_id, node.n_convs)
                above.n_leaves += node.n_leaves
                above.saved += node.saved
                above.children.append(row)
            else:
                yield (*row, *head_path)

    head = None
    for found, at, nodes, words, conv_id, n_convs, ends in rows:
        nodes, words = [ROOT, *nodes], [0, *words]
        if not open_nodes or found != head:
            yield from close(0)
            head, head_path = found, (nodes[:at], words[:at])
        shared = at
        while shared - at < len(open_nodes) and shared < len(nodes) and open_nodes[shared - at].id == nodes[shared]:
            shared += 1
        yield from close(shared)
        for depth in range(shared, len(nodes)):
            open_nodes.append(_Node(nodes[depth], depth, words[depth]))
        open_nodes[-1].add(conv_id, n_convs)
        open_nodes[-1].ends = ends
    yield from close(0)


def _burst(texts: DataFrame, container: int) -> DataFrame:
    """Give every conversation the head of a container that is not too large.

    ``at`` is the depth of the head.  A conversation that ends where its
    container bursts belongs to no container any more (``head`` is null).
    """
    while True:
        large = saved(texts.where(F.col("head").isNotNull()).groupBy("head").count()
                      .where(F.col("count") > container).select("head", F.lit(True).alias("bursts")))
        if large.isEmpty():
            return texts
        bursts = F.coalesce("bursts", F.lit(False))
        texts = saved(texts.join(small_side(large), "head", "left").select(
            "end", "conv_id", "n_convs", "ends_sha256", "nodes", "words",
            F.when(bursts, F.get("nodes", F.col("at"))).otherwise(F.col("head")).alias("head"),
            F.when(bursts, F.col("at") + 1).otherwise(F.col("at")).alias("at")))


def _upper_nodes(heads: DataFrame, ended: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The nodes above all containers: ``(id, parent, ...)`` and the ids with their smallest conversation."""
    none = F.lit(0).cast("long")
    below = heads.select("path", "path_words", "conv_id", "n_convs", "n_leaves", "saved_tokens",
                         F.lit(None).cast("string").alias("ends"))
    at_end = ended.select(
        F.concat(F.array(F.lit(ROOT)), "nodes").alias("path"), F.concat(F.array(none), "words").alias("path_words"),
        "conv_id", "n_convs", none.alias("n_leaves"), none.alias("saved_tokens"), F.col("ends_sha256").alias("ends"))
    steps = below.unionByName(at_end).select(
        "*", F.posexplode("path").alias("depth", "id")).select(
        "id", F.col("depth").cast("long").alias("depth"), F.get("path", F.col("depth") - 1).alias("parent"),
        F.get("path_words", F.col("depth")).alias("words"), "conv_id", "n_convs", "n_leaves", "saved_tokens",
        F.when(F.col("depth") == F.size("path") - 1, F.col("ends")).alias("ends"))
    upper = saved(steps.groupBy("id", "depth", "parent", "words").agg(
        F.min("conv_id").alias("conv_id"), F.sum("n_convs").alias("n_convs"), F.sum("n_leaves").alias("n_leaves"),
        F.sum("saved_tokens").alias("below"), F.coalesce(F.max("ends"), F.lit(NO_ENDS)).alias("ends_sha256")))
    return upper, upper.select(F.col("id").alias("parent"), F.col("conv_id").alias("parent_conv_id"))


def _own_savings(upper: DataFrame) -> DataFrame:
    """What the upper nodes of each upper subtree save themselves: ``(id, own)``, found level by level."""
    level = upper.agg(F.max("depth")).first()[0]
    total = upper.select("id", "parent", "depth", ((F.col("n_convs") - 1) * F.col("words")).alias("own"))
    while level:
        sums = total.where(F.col("depth") == level).groupBy(F.col("parent").alias("id")).agg(F.sum("own").alias("more"))
        total = saved(total.join(small_side(sums), "id", "left").select(
            "id", "parent", "depth", (F.col("own") + F.coalesce("more", F.lit(0))).alias("own")))
        level -= 1
    return total.select("id", "own")


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None, container: int = CONTAINER) -> DataFrame:
    """One row per distinct beginning of the conversations in ``turns (conv_id, turn, role, text)``.

    Turns go by ``turn``, null first, and equal ones by role and text; a null
    role or text is empty, and repeated rows are repeated turns.  Rows without
    a ``conv_id`` are left out.  ``conversations (conv_id)`` may add ones
    without turns, which end at the root.  No conversation, no node.

    Returns ``conv_id`` (the smallest member, which with ``depth`` names the
    node), ``parent_conv_id``, ``n_convs``, ``n_children``, ``n_leaves``,
    ``saved_tokens`` (words that need not be computed again below and at the
    node) and ``ends_sha256`` (digest of the sorted ids that end here).
    """
    role, text = text_of("role"), text_of("text")
    turn = F.unhex(F.md5(F.concat(F.length(role).cast("string"), F.lit(":"), role, text)))
    rows = turns.select(F.col("conv_id").cast("long"), "turn", role.alias("role"), text.alias("text"), F.lit(True).alias("said"))
    if conversations is not None:
        rows = rows.unionByName(conversations.select(F.col("conv_id").cast("long"), F.lit(False).alias("said")), True)
    # Texts are only moved to put the turns in order.
    ordered = rows.where("conv_id IS NOT NULL").repartition("conv_id").sortWithinPartitions(
        "conv_id", "turn", "role", "text").select(
        "conv_id", F.when(F.col("said"), turn), F.size(words_of(F.col("text"))).cast("long"))
    paths = saved(ordered.mapInArrow(lambda b: _batches(_paths(_rows(b)), PATHS),
                                     "conv_id long, nodes array<binary>, words array<long>"))

    end = F.coalesce(F.get("nodes", F.size("nodes") - 1), F.lit(ROOT)).alias("end")
    ends = paths.select(end, "conv_id").repartition("end").sortWithinPartitions("end", "conv_id").mapInArrow(
        lambda b: _batches(_ends(_rows(b)), ENDS), "end binary, conv_id long, n_convs long, ends_sha256 string")
    # Equal conversations go on as one row, that of their smallest id.
    texts = _burst(saved(ends.join(paths, "conv_id").select(
        "*", F.lit(ROOT).alias("head"), F.lit(0).alias("at"))), container)

    swept = saved(texts.where(F.col("head").isNotNull()).repartition("head").sortWithinPartitions("head", "nodes").select(
        "head", "at", "nodes", "words", "conv_id", "n_convs", "ends_sha256").mapInArrow(
        lambda b: _batches(_sweep(_rows(b)), SWEPT), NODE + ", path array<binary>, path_words array<long>"))
    lower = swept.where(F.coalesce(F.size("path"), F.lit(0)) < 1)
    heads = swept.where(F.size("path") > 0).withColumn("parent", F.get("path", F.size("path") - 1))
    upper, members = _upper_nodes(heads, texts.where(F.col("head").isNull()))
    members = small_side(members)
    children = heads.select("parent").unionByName(upper.select("parent")).groupBy(
        F.col("parent").alias("id")).agg(F.count(F.lit(1)).alias("n_children"))
    above = upper.join(children, "id", "left").join(_own_savings(upper), "id").join(members, "parent", "left").withColumns({
        "saved_tokens": F.col("below") + F.col("own"),
        "n_children": F.coalesce("n_children", F.lit(0))})
    return lower.select(*COLUMNS).unionByName(
        heads.drop("parent_conv_id").join(members, "parent", "left").select(*COLUMNS)).unionByName(above.select(*COLUMNS))
