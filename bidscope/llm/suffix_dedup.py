"""Removing long passages that occur earlier in the corpus, by sorting suffixes.

Sorting every suffix of a large corpus would ship each text a hundred times.
So first every window of ``length`` bytes names its anchor, the 32-byte string
in it with the smallest hash; equal windows name equal anchors.  Neighbouring
windows with one anchor form a stretch.  Three cases are left:

* an anchor that occurs once: its windows occur once;
* a stretch equal to an earlier one: all its windows are repeats;
* different stretches around one anchor: their windows are cut out and sorted as
  suffixes, so that equal ones become neighbours.

A frequent phrase can be the anchor of very many stretches.  So the windows that
are sorted meet by more than the anchor: those that hold enough text before it
by the anchor and that text, the others by the anchor and the text after it.

The sort is deep-shallow: a multikey sort on eight-byte keys to a shallow
depth, then a blind trie for every group that still ties, which looks at the
bytes where suffixes branch and compares each suffix in full only once.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bidscope.llm import textbytes as tb
from bidscope.llm.native import documents, saved, small_side, text_of

LENGTH = 100
ANCHOR = 32
SHALLOW = 24
SORTED_AT_ONCE = 1 << 20


def stretches(data: np.ndarray, offsets: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """Runs of windows that share an anchor: document, first and last start, anchor hash, content hash."""
    n, width = len(data), length - ANCHOR + 1
    starts = np.ones(n, bool)
    for k in offsets[1:]:
        starts[max(k - length + 1, 0):k] = False
    starts = np.flatnonzero(starts)
    if not len(starts):
        return (np.zeros(0, np.int64),) * 5
    sums = tb.prefix_hash(data)
    at = np.arange(n - ANCHOR + 1)
    hashes = tb.span_hash(sums, at, at + ANCHOR)
    # The place in the low bits settles ties to the left, and comes with the minimum.
    least = hashes >> np.uint64(32) << np.uint64(32) | at.astype(np.uint64)
    step = 1
    while 2 * step <= width:
        least = np.minimum(least[:-step], least[step:])
        step *= 2
    if width > step:
        least = np.minimum(least[:step - width], least[width - step:])
    anchor = (least[starts] & np.uint64(0xFFFFFFFF)).astype(np.int64)
    new = np.flatnonzero(np.concatenate([[True], (anchor[1:] != anchor[:-1]) | (starts[1:] != starts[:-1] + 1)]))
    first, last = starts[new], starts[np.append(new[1:], len(starts)) - 1]
    anchor = anchor[new]
    content = tb.mix(tb.span_hash(sums, first, last + length) + (anchor - first).astype(np.uint64))
    return np.searchsorted(offsets, first, "right") - 1, first, last, hashes[anchor], content


class BlindTrie:
    """Orders suffixes that share a long prefix; equal ones share a leaf."""

    def __init__(self, text: bytes, depth: int, length: int):
        self.text, self.depth, self.length = text, depth, length
        self.root: list | None = None  # a leaf is a list of starts, a branch (depth, children by byte)

    def _common(self, a: int, b: int) -> int:
        low, high, text = self.depth, self.length, self.text
        if text[a + low:a + high] == text[b + low:b + high]:
            return high
        while high - low > 1:
            middle = (low + high) // 2
            if text[a + low:a + middle] == text[b + low:b + middle]:
                low = middle
            else:
                high = middle
        return low

    def add(self, start: int) -> None:
        """Find a leaf by branching bytes alone, then place the suffix where it really differs."""
        node = self.root
        if node is None:
            self.root = [start]
            return
        while isinstance(node, tuple):
            kids = node[1]
            node = kids.get(self.text[start + node[0]]) or next(iter(kids.values()))
        common = self._common(start, node[0])
        if common == self.length:
            node.append(start)
            return
        other, above, node = node[0], None, self.root
        while isinstance(node, tuple) and node[0] < common:
            above, node = node, node[1][self.text[start + node[0]]]
        if isinstance(node, tuple) and node[0] == common:
            node[1][self.text[start + common]] = [start]
            return
        branch = (common, {self.text[other + common]: node, self.text[start + common]: [start]})
        if above is None:
            self.root = branch
        else:
            above[1][self.text[start + above[0]]] = branch

    def leaves(self) -> Iterator[list[int]]:
        """Groups of equal suffixes in order."""
        todo = [self.root]
        while todo:
            node = todo.pop()
            if isinstance(node, tuple):
                todo += [node[1][k] for k in sorted(node[1], reverse=True)]
            else:
                yield node


def equal_suffixes(text: bytes, starts: np.ndarray, length: int) -> Iterator[list[int]]:
    """Groups of two or more ``starts`` whose next ``length`` bytes are equal, in suffix order."""
    data = np.frombuffer(text, np.uint8)
    order, group = np.arange(len(starts)), np.zeros(len(starts), np.int64)
    for depth in range(0, SHALLOW, 8):
        key = np.zeros(len(order), np.uint64)
        for k in range(8):
            key = key << np.uint64(8) | data[starts[order] + depth + k]
        by = np.lexsort((key, group))
        order, group, key = order[by], group[by], key[by]
        new = np.concatenate([[True], (group[1:] != group[:-1]) | (key[1:] != key[:-1])])
        group = np.cumsum(new)
        tied = ~new | np.append(~new[1:], False)  # only ties need the next key
        order, group = order[tied], group[tied]
    for tie in np.split(starts[order], np.flatnonzero(np.diff(group)) + 1):
        trie = BlindTrie(text, SHALLOW, length)
        for start in tie.tolist():
            trie.add(start)
        yield from (leaf for leaf in trie.leaves() if leaf and len(leaf) > 1)


def _find_stretches(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    for batch in tb.slices(batches, "text"):
        data, offsets = tb.utf8(batch.column("text"))
        doc, first, last, anchor, content = stretches(data, offsets, length)
        ids = batch.column("doc_id").to_numpy(zero_copy_only=False)
        yield pa.RecordBatch.from_arrays([pa.array(x) for x in (
            ids[doc], first - offsets[doc], last - offsets[doc], anchor.view(np.int64), content.view(np.int64))],
            ["doc_id", "first", "last", "anchor", "content"])


def _cut_out(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    """The bytes of disputed stretches, in two parts: windows that hold ``beside`` bytes before the anchor, and others."""
    beside = (length - ANCHOR) // 2
    for batch in tb.slices(batches, "text"):
        data, offsets = tb.utf8(batch.column("text"))
        sums, places = tb.prefix_hash(data), batch.column("places")
        doc = np.repeat(np.arange(batch.num_rows), pc.list_value_length(places).to_numpy(zero_copy_only=False))
        anchor, first, last = (c.to_numpy(zero_copy_only=False) for c in places.flatten().flatten())
        first, last = first + offsets[doc], last + offsets[doc]
        at, ahead = last.copy(), np.arange(len(last))  # every window of a stretch holds the anchor, the last one too
        while len(ahead):
            ahead = ahead[tb.span_hash(sums, at[ahead], at[ahead] + ANCHOR) != anchor[ahead].view(np.uint64)]
            at[ahead] += 1
        ids = batch.column("doc_id").to_numpy(zero_copy_only=False)
        for side, low, high, context in ((0, first, np.minimum(last, at - beside), at - beside),
                                         (1, np.maximum(first, at - beside + 1), last, at)):
            some = np.flatnonzero(low <= high)
            low, high, context, owner = low[some], high[some], context[some], doc[some]
            shared = tb.span_hash(sums, context, context + ANCHOR + beside) + np.uint64(side)
            cut = [data[start:end].tobytes() for start, end in zip(low.tolist(), (high + length).tolist())]
            yield pa.RecordBatch.from_arrays(
                [pa.array(shared.view(np.int64)), pa.array(ids[owner]), pa.array(low - offsets[owner]), pa.array(cut, pa.binary())],
                ["context", "doc_id", "first", "bytes"])


def _sort_windows(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    """Spans of windows that occur earlier; rows come in order of context, and equal windows have one context."""

    def repeats(rows: list[tuple]) -> pa.RecordBatch:
        rows = sorted(rows, key=lambda r: r[1:3])  # so an earlier place in the text is an earlier occurrence
        sizes = np.array([len(r[3]) for r in rows])
        base = np.cumsum(sizes) - sizes
        starts = np.concatenate([b + np.arange(n - length + 1) for b, n in zip(base, sizes)])
        later = np.sort(np.array([s for same in equal_suffixes(b"".join(r[3] for r in rows), starts, length)
                                  for s in sorted(same)[1:]], np.int64))
        owner = np.searchsorted(base, later, "right") - 1
        new = np.flatnonzero((np.diff(later, prepend=-2) != 1) | (np.diff(owner, prepend=-1) != 0))
        out = [(rows[owner[i]][1], rows[owner[i]][2] + later[i] - base[owner[i]],
                rows[owner[i]][2] + later[j - 1] - base[owner[i]] + length) for i, j in zip(new, [*new[1:], len(later)])]
        return pa.RecordBatch.from_arrays([pa.array([r[k] for r in out], pa.int64()) for k in range(3)],
                                          ["doc_id", "start", "end"])

    rows, size = [], 0
    every = (row for batch in batches for row in zip(*[c.to_pylist() for c in batch.columns]))
    for _, same in groupby(every, itemgetter(0)):
        same = list(same)
        if len(same) > 1:  # windows of one stretch differ
            rows += same
            size += sum(len(row[3]) for row in same)
        if size > SORTED_AT_ONCE:
            yield repeats(rows)
            rows, size = [], 0
    if rows:
        yield repeats(rows)


def _remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in tb.slices(batches, "text"):
        kept, removed, runs = [], [], []
        for text, spans in zip(batch.column("text").to_pylist(), batch.column("_spans").to_pylist()):
            raw, at, parts, n = text.encode(), 0, [], 0
            for span in sorted(spans, key=lambda s: s["start"]):
                if span["start"] > at or not at:
                    parts.append(raw[at:span["start"]])
                    n += 1
                at = max(at, span["end"])
            kept.append(b"".join([*parts, raw[at:]]))
            removed.append(len(raw) - len(kept[-1]))
            runs.append(n)
        new = {"kept": pa.array(kept, pa.binary()), "n_removed": pa.array(removed, pa.int64()),
               "n_spans": pa.array(runs, pa.int64())}
        yield pa.RecordBatch.from_arrays(
            [new.get(c, batch.column(i)) for i, c in enumerate(batch.schema.names)], batch.schema.names)


def repeated_spans(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """Byte spans ``(doc_id, start, end)`` covered by strings of ``length`` bytes that start earlier."""
    found = docs.mapInArrow(lambda b: _find_stretches(b, length),
                            "doc_id long, first long, last long, anchor long, content long")
    anchor = Window.partitionBy("anchor")
    equal = Window.partitionBy("anchor", "content").orderBy("doc_id", "first")
    shared = saved(
        found.withColumn("_held", F.count(F.lit(1)).over(anchor)).where("_held > 1")
        .withColumn("earliest", F.row_number().over(equal) == 1)
        .withColumn("contested", F.count_if("earliest").over(anchor) > 1)
        .select("doc_id", "first", "last", "anchor", "earliest", "contested"))
    copies = shared.where("not earliest").select("doc_id", F.col("first").alias("start"), (F.col("last") + length).alias("end"))
    places = shared.where("earliest and contested").groupBy("doc_id").agg(
        F.collect_list(F.struct("anchor", "first", "last")).alias("places"))
    involved = docs.join(small_side(places.select("doc_id")), "doc_id", "left_semi")
    cut = involved.join(places, "doc_id").mapInArrow(
        lambda b: _cut_out(b, length), "context long, doc_id long, first long, bytes binary")
    sorted_out = cut.repartition("context").sortWithinPartitions("context").mapInArrow(
        lambda b: _sort_windows(b, length), "doc_id long, start long, end long")
    return copies.unionByName(sorted_out)


def drop_repeated_passages(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """Remove every byte covered by a ``length``-byte string that also starts earlier.

    Earlier means in a document of smaller ``doc_id``, or before in the same
    one; overlaps count, and matches never cross documents.  New columns,
    which replace others of their names: ``kept``, the remaining bytes (a cut
    may fall inside a character), ``n_removed`` and ``n_spans``, the number of
    runs removed.  A null text is empty.  Ids must be unique integers; rows
    with a null id stay as they are.
    """
    docs = docs.drop("kept", "n_removed", "n_spans").withColumn("text", text_of())
    rows = docs.select(F.col("doc_id").cast("long"), "text").where("doc_id is not null")
    spans = saved(repeated_spans(rows, length).groupBy("doc_id").agg(F.collect_list(F.struct("start", "end")).alias("_spans")))
    ids = small_side(spans.select("doc_id"))
    zero = F.lit(0).cast("long")
    whole = docs.select("*", F.encode("text", "UTF-8").alias("kept"), zero.alias("n_removed"), zero.alias("n_spans"))
    hit = whole.join(ids, "doc_id", "left_semi").join(spans, "doc_id")
    cut = hit.mapInArrow(_remove, hit.schema).select(*whole.columns)
    return whole.join(ids, "doc_id", "left_anti").select(*whole.columns).unionByName(cut)


def passage_dedup_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What each document loses when passages of 100 bytes stay only where they first occur."""
    out = drop_repeated_passages(documents(spark, tables_dir).select("doc_id", "text"))
    return out.select("doc_id", F.octet_length("text").cast("long").alias("n_bytes"), "n_removed", "n_spans",
                      F.sha2("kept", 256).alias("kept_sha256"))
