"""Exact Jaccard join of documents on word shingles, using relations between sets.

Two sets can only be similar if they share one of their first shingles in an
order common to all; frequent shingles come last in it, so boilerplate makes
no candidates.  The index lists of those shingles are cut into blocks by set
size, and the position of a shingle in its set says how many blocks can hold a
partner; the others are skipped.

Sets that are close to another set are not searched for on their own.  Their
list entries merge with those of that head set, so a group of many near copies
has one entry per list and block.  What a member has in common with anything
follows from what its head has, up to the few shingles in which they differ;
only where that leaves a doubt is the member itself compared.

Shingles are 60-bit hashes.  Nothing but bits of the most frequent
shingles, at most ``FREQUENT`` of them, is held on the driver.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bidscope.llm import textbytes as tb
from bidscope.llm.native import documents, saved, small_side
from bidscope.operators.graph import numbered_components

WIDTH = 5
PERCENT = 75
FREQUENT = 1 << 20
OFTEN = 16  # times that make a shingle frequent
COUNTED_AT_ONCE = 1 << 22
SHINGLE_BITS = 60  # above them stands how frequent a shingle is, so that frequent ones sort last
BLOCK = math.log(1.1)
SKETCH_LONGS = 16


def _shingles(column: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Shingle hashes of all texts, and the range of them per text.

    A text of fewer words is one shingle; one without words has none.
    """
    data, offsets = tb.utf8(column)
    data = tb.LOWER[data]
    words = tb.runs(~tb.BLANK[data], offsets)
    hashed = tb.span_hash(tb.prefix_hash(data), words.starts, words.ends)
    n = np.diff(words.first)
    inside = np.ones(len(hashed), bool)
    for k in range(1, width):  # the last words of a text start no shingle
        inside[words.first[1:][n >= k] - k] = False
    out = np.zeros(len(hashed), np.uint64)
    out[:max(len(hashed) - width + 1, 0)] = tb.window_hash(hashed, width)
    for k in range(1, width):
        short = words.first[:-1][n == k]
        if len(short):
            out[short] = tb.window_hash(hashed, k)[short]
            inside[short] = True
    counts = np.where(n >= width, n - width + 1, np.minimum(n, 1))
    return out[inside] >> np.uint64(64 - SHINGLE_BITS), np.concatenate([[0], np.cumsum(counts)])


@dataclass
class Frequent:
    """The leading bits of frequent shingles, sorted; ``shift`` is the number of bits that follow.

    ``level`` goes up by one each time that a shingle is twice as frequent.
    """

    leading: np.ndarray
    level: np.ndarray
    shift: int

    def levels(self, shingles: np.ndarray) -> np.ndarray:
        """The level of each shingle; 0 if it is not frequent."""
        if not len(self.leading):
            return np.zeros(len(shingles), np.uint64)
        leading = shingles >> np.uint64(self.shift)
        at = np.minimum(np.searchsorted(self.leading, leading), len(self.leading) - 1)
        return np.where(self.leading[at] == leading, self.level[at], np.uint64(0))


def _packed(batches: Iterator[pa.RecordBatch], width: int, shift: int) -> Iterator[pa.RecordBatch]:
    """Leading bits of a few million neighbouring shingles: a row per group, three bytes per shingle."""

    def packed(parts: list[np.ndarray]) -> pa.RecordBatch:
        found = np.sort(np.concatenate(parts) >> np.uint64(shift))
        # More repeats than make a shingle frequent say nothing new.
        found = found[np.concatenate([np.ones(len(found[:OFTEN]), bool), found[OFTEN:] != found[:-OFTEN]])]
        groups, first = np.unique(found >> np.uint64(24), return_index=True)
        low = found.astype("<u4").view(np.uint8).reshape(-1, 4)[:, :3].tobytes()
        ends = np.append(first, len(found)).astype(np.int32) * np.int32(3)
        packs = pa.Array.from_buffers(pa.binary(), len(groups), [None, pa.py_buffer(ends), pa.py_buffer(low)])
        return pa.RecordBatch.from_arrays([pa.array(groups.astype(np.int64)), packs], ["part", "pack"])

    parts, size = [], 0
    for batch in tb.slices(batches, "text"):
        parts.append(_shingles(batch.column("text"), width)[0])
        size += len(parts[-1])
        if size > COUNTED_AT_ONCE:
            yield packed(parts)
            parts, size = [], 0
    if size:
        yield packed(parts)


def _often(table: pa.Table) -> pa.Table:
    """Count the shingles of one group."""
    low = np.frombuffer(b"".join(table.column("pack").to_pylist()), np.uint8).reshape(-1, 3).astype(np.int64)
    found, n = np.unique(low @ np.array([1, 1 << 8, 1 << 16]), return_counts=True)
    leading = (table.column("part")[0].as_py() << 24) + found[n >= OFTEN]
    return pa.table({"leading": leading, "n": n[n >= OFTEN]})


def frequent_shingles(docs: DataFrame, width: int = WIDTH) -> Frequent:
    """The most frequent shingles of all documents; they decide the order of shingles only.

    Every shingle is counted, by its leading bits.  Each group of them is
    counted in one task, so there are more groups where the session has more
    shuffle partitions.
    """
    partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    shift = SHINGLE_BITS - 24 - max(12, (8 * partitions).bit_length())
    packs = docs.select("text").mapInArrow(lambda b: _packed(b, width, shift), "part long, pack binary")
    totals = packs.groupBy("part").applyInArrow(_often, "leading long, n long")
    top = totals.orderBy(F.desc("n"), "leading").limit(FREQUENT).toArrow().sort_by("leading")
    leading, n = (top.column(c).to_numpy().astype(np.uint64) for c in ("leading", "n"))
    highest = (1 << 64 - SHINGLE_BITS) - 1
    return Frequent(leading, np.minimum(np.log2(n // OFTEN) + 1, highest).astype(np.uint64), shift)


def _sets(column: pa.Array, width: int, frequent: Frequent) -> Iterator[np.ndarray]:
    """The distinct shingles of each text in the common order."""
    found, first = _shingles(column, width)
    found = found | frequent.levels(found) << np.uint64(SHINGLE_BITS)
    for start, end in zip(first[:-1], first[1:]):
        yield np.unique(found[start:end])


def _signed(x: np.ndarray) -> np.ndarray:
    return x.view(np.int64)


def _sketch(found: np.ndarray) -> np.ndarray:
    """One bit per bucket of shingles: whether the set has an odd number of them.

    Two sketches differ in at most as many bits as their sets differ in shingles.
    """
    bits = 64 * SKETCH_LONGS
    odd = np.bincount((tb.mix(found) % np.uint64(bits)).astype(np.int64), minlength=bits) & 1
    return np.packbits(odd.astype(bool)).view(np.int64)


def _prefixes(batches: Iterator[pa.RecordBatch], width: int, percent: int, frequent: Frequent) -> Iterator[pa.RecordBatch]:
    for batch in tb.slices(batches, "text"):
        sizes, digests, sketches, prefixes = [], [], [], []
        for found in _sets(batch.column("text"), width, frequent):
            n = len(found)
            sizes.append(n)
            digests.append(int(_signed(tb.mix(found).sum(dtype=np.uint64).reshape(1))[0]))
            sketches.append(_sketch(found))
            prefixes.append(_signed(found[:n + percent * n // -100 + 1] if n else found))
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(digests, pa.int64()),
             pa.array(sketches, pa.list_(pa.int64())), pa.array(prefixes, pa.list_(pa.int64()))],
            ["doc_id", "n", "digest", "sketch", "prefix"])


def _needed(a: Column, b: Column, percent: int) -> Column:
    """Shingles that sets of these sizes must share."""
    return F.ceil(percent * (a + b) / (100 + percent))


def _unread(n: Column, percent: int) -> Column:
    """Shingles of a set that are not among its first, which the index lists hold."""
    return F.ceil(percent * n / 100) - 1


def _with_sets(batches: Iterator[pa.RecordBatch], width: int, frequent: Frequent) -> Iterator[pa.RecordBatch]:
    for batch in tb.slices(batches, "text"):
        rows = [(pivot, doc, found.tobytes()) for pivots, doc, found in zip(
            batch.column("pivots").to_pylist(), batch.column("doc_id").to_pylist(),
            _sets(batch.column("text"), width, frequent)) for pivot in pivots]
        for at in range(0, len(rows), 1000):
            yield pa.RecordBatch.from_arrays(
                [pa.array(x) for x in zip(*rows[at:at + 1000])], ["pivot", "doc", "shingles"])


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each pivot's rows come in a row, its own set first."""
    pivot, own = None, None
    for batch in batches:
        out = []
        for p, doc, raw in zip(*[c.to_pylist() for c in batch.columns[:3]]):
            found = np.frombuffer(raw, np.uint64)
            if p != pivot:
                pivot, own = p, found
            else:
                both = np.sort(np.concatenate([own, found]))
                out.append((p, doc, len(own), len(found), int((both[1:] == both[:-1]).sum())))
        if out:
            yield pa.RecordBatch.from_arrays(
                [pa.array(x, pa.int64()) for x in zip(*out)], ["a", "b", "n_a", "n_b", "shared"])


def count_shared(docs: DataFrame, pairs: DataFrame, width: int, frequent) -> DataFrame:
    """Sizes and common shingles of document pairs ``(a, b)``: ``(a, b, n_a, n_b, shared)``.

    Each set travels once for every pair it is in, to the task of the pair's ``a``.
    """
    pairs = saved(pairs.select("a", "b"))  # read several times below
    own = pairs.select(F.col("a").alias("doc_id"), F.col("a").alias("pivot"))
    tasks = pairs.select(F.col("b").alias("doc_id"), F.col("a").alias("pivot")).unionByName(own).groupBy("doc_id").agg(
        F.collect_set("pivot").alias("pivots"))
    sets = docs.select("doc_id", "text").join(small_side(tasks), "doc_id").mapInArrow(
        lambda b: _with_sets(b, width, frequent.value), "pivot long, doc long, shingles binary")
    ordered = sets.withColumn("_other", F.col("doc") != F.col("pivot")).repartition("pivot").sortWithinPartitions(
        "pivot", "_other")
    return saved(ordered.mapInArrow(_compare, "a long, b long, n_a long, n_b long, shared long"))


def _linked(percent: int) -> Column:
    return F.col("shared") >= _needed(F.col("n_a"), F.col("n_b"), percent)


def members_in_doubt(apart: DataFrame, follows: DataFrame, sketches: DataFrame, percent: int) -> DataFrame:
    """Pairs ``(a, b)`` of members that can be similar although their heads are not.

    ``apart`` has pairs of heads and what they ``shared``.  Members share at
    most that and what each has of its own, and the sketches bound from below
    in how many shingles they differ.  An excerpt of its head has nothing of its
    own, but as the smaller set it needs less in common, so only the pair of the
    heads themselves is left out.  A member is first held against the other
    head, whose followers lie within a known distance, so the members of two
    groups meet only where that leaves a doubt.
    """
    heads = apart.select(F.explode(F.array("a", "b")).alias("doc")).distinct().select(
        "doc", F.col("doc").alias("head"), F.lit(0).alias("own"), F.lit(0).alias("far"))
    known = saved(follows.unionByName(heads).join(sketches, "doc"))
    around = known.groupBy("head").agg(
        F.max("n").alias("high"), F.count(F.lit(1)).alias("held"), F.max("far").alias("radius"),
        F.max(F.when(F.col("doc") == F.col("head"), F.col("sketch"))).alias("centre"))
    mine, other = (known.select(*[F.col(c).alias(f"{c}_{k}") for c in known.columns]) for k in "ab")

    def differ(x: str, y: str) -> Column:
        return reduce(Column.__add__, [F.bit_count(F.col(x)[i].bitwiseXOR(F.col(y)[i])) for i in range(SKETCH_LONGS)])

    def allowed(a: str, b: str) -> Column:
        return (F.col(a) + F.col(b)) * (100 - percent) / (100 + percent)

    near = apart.join(around, F.col("b") == F.col("head")).drop("head").join(mine, (F.col("a") == F.col("head_a")) & (
        (F.col("doc_a") != F.col("head_a")) | (F.col("held") > 1)) & (differ("sketch_a", "centre") <= allowed("n_a", "high") + F.col("radius")))
    return near.join(other, (F.col("b") == F.col("head_b")) & (
        (F.col("doc_a") != F.col("head_a")) | (F.col("doc_b") != F.col("head_b"))) & (
        F.col("shared") + F.col("own_a") + F.col("own_b") >= _needed(F.col("n_a"), F.col("n_b"), percent)) & (
        differ("sketch_a", "sketch_b") <= allowed("n_a", "n_b"))).select(F.col("doc_a").alias("a"), F.col("doc_b").alias("b"))


def similar_sets(docs: DataFrame, entries: DataFrame, sketches: DataFrame, width: int, percent: int, frequent) -> DataFrame:
    """Links ``(src, dst)`` that connect all similar sets.

    ``entries`` are the index lists: ``(shingle, doc, n, at)``, one document
    per set, lists of one left out; ``sketches`` are ``(doc, n, sketch)``.  Where two sets are similar, a path of
    links leads from one to the other.
    """
    # Every set is compared with the list head that it meets most often.
    head = F.min(F.struct("doc", "n")).over(Window.partitionBy("shingle"))
    met = (
        entries.withColumn("h", head).where(F.col("h.doc") != F.col("doc"))
        .groupBy(F.col("h.doc").alias("a"), F.col("doc").alias("b"), F.col("h.n").alias("n_a"), F.col("n").alias("n_b"))
        # Similar sets have most of their first shingles in common.
        .count().where(3 * F.col("count") >= F.least("n_a", "n_b") - _unread(F.least("n_a", "n_b"), percent))
    )
    best = met.groupBy("b").agg(F.max_by("a", F.struct("count", -F.col("a"))).alias("a"))
    links = count_shared(docs, best, width, frequent).where(_linked(percent))
    # Sets that follow another are no heads themselves.
    follows = links.join(links.select(F.col("b").alias("a")), "a", "left_anti").select(
        F.col("b").alias("doc"), F.col("a").alias("head"), (F.col("n_b") - F.col("shared")).alias("own"),
        (F.col("n_a") + F.col("n_b") - 2 * F.col("shared")).alias("far"))
    # A set can share what follows a shingle, and what stands in lists before it.
    before = F.row_number().over(Window.partitionBy("doc").orderBy("at")) - 1
    leads = follows.select(F.col("head").alias("doc")).distinct().withColumn("leads", F.lit(True))
    members = saved(entries.join(leads, "doc", "left").withColumn("reach", F.col("n") - F.col("at") + before).join(
        follows.select("doc", "head"), "doc", "left").select(
        "shingle", "doc", "n", "reach", F.when(F.col("leads").isNull() & F.col("head").isNull(), F.col("n") - F.col("at") - 1)
        .alias("rest"), F.coalesce("head", "doc").alias("head")))

    # List entries of one head and size block merge.
    def block(size: Column) -> Column:
        return F.floor(F.log(size) / BLOCK)

    merged = members.groupBy("shingle", "head", block(F.col("n")).alias("block")).agg(
        F.min("n").alias("n"), F.max("reach").alias("reach"), F.max("rest").alias("rest"))
    # The later a shingle stands in its set, the smaller its largest partner.
    largest = F.greatest(F.col("n"), F.col("reach") * ((100 + percent) / percent) - F.col("n"))
    seek = merged.select(
        "shingle", F.col("head").alias("a"), F.col("n").alias("n_a"), F.col("reach").alias("reach_a"),
        F.col("rest").alias("rest_a"), F.col("block").alias("from"),
        F.explode(F.sequence(F.col("block"), F.greatest(F.col("block"), block(largest)))).alias("block"))
    sizes = members.groupBy("head").agg(F.min("n").alias("low"), F.max("n").alias("high"))
    of = [sizes.select(F.col("head").alias(k), F.col("low").alias(f"low_{k}"), F.col("high").alias(f"high_{k}")) for k in "ab"]
    once = (F.col("from") < F.col("block")) | (F.col("a") < F.col("head"))
    swap = F.col("a") > F.col("head")
    met = (
        seek.join(merged, ["shingle", "block"])
        .where(once & (F.col("a") != F.col("head")) & (F.least("reach_a", "reach") >= _needed(F.col("n_a"), F.col("n"), percent)))
        .groupBy(F.least("a", "head").alias("a"), F.greatest("a", "head").alias("b"))
        .agg(F.count(F.lit(1)).alias("count"), F.min(F.when(swap, F.col("rest")).otherwise(F.col("rest_a"))).alias("rest_a"),
             F.min(F.when(swap, F.col("rest_a")).otherwise(F.col("rest"))).alias("rest_b"))
        .join(of[0], "a").join(of[1], "b")
    )
    # Beyond the shingles met in lists, sets can share what follows the last of
    # these in each (known where the head is alone), and only unread ones of one.
    more = F.least(F.coalesce("rest_a", "high_a"), F.coalesce("rest_b", "high_b"),
                   F.greatest(_unread(F.col("high_a"), percent), _unread(F.col("high_b"), percent)))
    met = met.where(F.col("count") + more >= _needed(F.col("low_a"), F.col("low_b"), percent)).select("a", "b")
    heads = count_shared(docs, met, width, frequent)
    edges = [links.select("a", "b"), heads.where(_linked(percent)).select("a", "b")]

    # Members of two heads share at most what the heads share and what each has
    # of its own.  Where that is enough, and nothing else links them, compare.
    label = saved(numbered_components(edges[0].unionByName(edges[1]).toDF("src", "dst")))
    tag = [label.select(F.col("id").alias(k), F.col("component").alias(f"in_{k}")) for k in "ab"]
    apart = heads.where(~_linked(percent)).join(tag[0], "a", "left").join(tag[1], "b", "left").where(
        F.coalesce("in_a", "a") != F.coalesce("in_b", "b")).select("a", "b", "shared")
    doubt = members_in_doubt(apart, follows, sketches, percent)
    edges.append(count_shared(docs, doubt, width, frequent).where(_linked(percent)).select("a", "b"))
    return edges[0].unionByName(edges[1]).unionByName(edges[2]).toDF("src", "dst")


def similarity_classes(docs: DataFrame, width: int = WIDTH, percent: int = PERCENT) -> DataFrame:
    """Group documents whose shingle sets are similar: ``(doc_id, n_shingles, component_id)``.

    Two documents link when their sets have a Jaccard similarity of at least
    ``percent`` per cent.  ``component_id`` is the smallest id reachable by
    links.  Documents without words, or with a null text, link with nothing.
    ``doc_id`` must be an integer; rows with a null id are left out, and rows
    that share an id must be equal.
    """
    docs = docs.select(F.col("doc_id").cast("long"), "text").where("doc_id is not null")
    top = frequent_shingles(docs, width)
    frequent = docs.sparkSession.sparkContext.broadcast(top)
    sets = saved(docs.mapInArrow(
        lambda b: _prefixes(b, width, percent, frequent.value), "doc_id long, n long, digest long, sketch array<long>, prefix array<long>"))
    # Equal sets are one: the smallest document stands for all.
    equal = saved(sets.where("n > 0").groupBy("digest", "n").agg(F.min("doc_id").alias("first"), F.count(F.lit(1)).alias("copies")))
    copies = sets.select("doc_id", "digest", "n").join(equal.where("copies > 1"), ["digest", "n"]).where("doc_id != first")
    entries = (
        sets.join(small_side(copies.select("doc_id").distinct()), "doc_id", "left_anti")
        .select(F.col("doc_id").alias("doc"), "n", F.posexplode("prefix").alias("at", "shingle"))
        .withColumn("_held", F.count(F.lit(1)).over(Window.partitionBy("shingle"))).where("_held > 1").drop("_held")
    )
    links = similar_sets(docs, saved(entries), sets.select(F.col("doc_id").alias("doc"), "n", "sketch"), width, percent, frequent)
    every = links.unionByName(copies.select(F.col("doc_id").alias("src"), F.col("first").alias("dst")))
    label = numbered_components(every).select(F.col("id").alias("doc_id"), "component")
    return sets.select("doc_id", F.col("n").alias("n_shingles")).join(label, "doc_id", "left").select(
        "doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id"))


def near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Classes of documents that share three quarters of their five-word shingles."""
    return similarity_classes(documents(spark, tables_dir))
