"""Finding benchmark passages in training text.

The normalised ten-word windows of the benchmark form a hash set that every
task holds.  Tasks slide the same window over the documents, look its hash up,
and compare the words themselves when it is found.  Documents are not shuffled.

A benchmark whose texts exceed ``part_bytes`` is cut into parts, and the
documents are scanned once for each, so a task never holds more than one.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bidscope.llm import textbytes as tb
from bidscope.llm.native import documents, keeping_columns, saved

WIDTH = 10
PART_BYTES = 32 << 20

ROW = np.dtype([("hash", np.uint64), ("start", np.int64), ("end", np.int64), ("item", np.int32)])

# Word bytes: digits, letters and everything beyond ASCII.
IN_WORD = np.arange(256) >= 0x80
IN_WORD[[*b"0123456789abcdefghijklmnopqrstuvwxyz"]] = True


def _words(column: pa.Array) -> tuple[np.ndarray, tb.Words, np.ndarray]:
    data, offsets = tb.utf8(column)
    data = tb.LOWER[data]
    words = tb.runs(IN_WORD[data], offsets)
    return data, words, tb.span_hash(tb.prefix_hash(data), words.starts, words.ends)


def _joined(text: np.ndarray) -> bytes:
    """The words in a span of bytes, one space between them."""
    text = text.copy()
    text[~IN_WORD[text]] = 32
    return b" ".join(text.tobytes().split())


class NgramSet:
    """The benchmark's windows by number of words, as arrays: a few times the size of its text.

    Each window is a row of ``windows[n]``, in order of its hash, with its
    place in ``text`` and the item that holds it.
    """

    def __init__(self, items: list[tuple[int | None, str | None]], width: int = WIDTH):
        self.ids = [item for item, _ in items]
        numbered = pa.record_batch({"item": pa.array(range(len(items)), pa.int32()),
                                    "text": pa.array([text for _, text in items], pa.string())})
        texts, size, found = [np.zeros(0, np.uint8)], 0, defaultdict(list)
        for part in tb.slices(iter([numbered]), "text"):
            data, words, hashed = _words(part.column("text"))
            item = np.repeat(np.arange(part.num_rows), np.diff(words.first))
            end = words.first[item + 1]
            length = np.minimum(end - words.first[item], width)
            for n in np.unique(length).tolist():
                at = np.flatnonzero((length == n) & (np.arange(len(item)) + n <= end))
                rows = np.empty(len(at), ROW)
                rows["hash"] = tb.window_hash(hashed, n)[at]
                rows["start"], rows["end"] = words.starts[at] + size, words.ends[at + n - 1] + size
                rows["item"] = part.column("item").to_numpy()[item[at]]
                found[n].append(rows)
            texts.append(data)
            size += len(data)
        self.text = np.concatenate(texts)
        self.windows = {}
        for n in sorted(found):
            rows = np.concatenate(found.pop(n))
            self.windows[n] = rows[np.argsort(rows["hash"])]
        self.hashes = {n: rows["hash"].copy() for n, rows in self.windows.items()}
        # Most windows fail at one look into a table of hash prefixes.
        self.prefixes = {n: np.zeros(1 << 22, bool) for n in self.hashes}
        for n, known in self.hashes.items():
            self.prefixes[n][known >> np.uint64(42)] = True

    def find(self, hashed: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Places of windows whose hash is in the set, and the first row of that hash."""
        windows, known = tb.window_hash(hashed, width), self.hashes[width]
        maybe = np.flatnonzero(self.prefixes[width][windows >> np.uint64(42)])
        row = np.minimum(np.searchsorted(known, windows[maybe]), len(known) - 1)
        same = known[row] == windows[maybe]
        return maybe[same], row[same]

    def holders(self, width: int, row: int) -> dict[bytes, set]:
        """Items by the words of their windows, for all windows that share the hash of ``row``."""
        known, held = self.hashes[width], defaultdict(set)
        for _, start, end, item in self.windows[width][row:np.searchsorted(known, known[row], "right")].tolist():
            held[_joined(self.text[start:end])].add(self.ids[item])
        return held


def _scan(batches: Iterator[pa.RecordBatch], grams: NgramSet) -> Iterator[pa.RecordBatch]:
    for batch in tb.slices(batches, "text"):
        data, words, hashed = _words(batch.column("text"))
        first = words.first
        opened = np.zeros(len(hashed) + 1, np.int64)
        found: list[set] = [set(x or ()) for x in batch.column("items").to_pylist()]
        for doc, spans in enumerate(batch.column("hits").to_pylist()):
            for start, end in spans or ():
                opened[first[doc] + start] += 1
                opened[first[doc] + end] -= 1
        for width in grams.hashes:
            at, rows = grams.find(hashed, width)
            doc = np.searchsorted(first, at, "right") - 1
            inside = at + width <= first[doc + 1]
            holders = {row: grams.holders(width, row) for row in np.unique(rows[inside]).tolist()}
            for i, d, row in zip(at[inside].tolist(), doc[inside].tolist(), rows[inside].tolist()):
                if items := holders[row].get(_joined(data[words.starts[i]:words.ends[i + width - 1]])):
                    found[d] |= items
                    opened[i] += 1
                    opened[i + width] -= 1
        hit = np.zeros(len(hashed) + 1, bool)
        hit[:-1] = np.cumsum(opened[:-1]) > 0
        total = np.concatenate([[0], np.cumsum(hit[:-1])])
        n_hit = total[first[1:]] - total[first[:-1]]
        spans = []
        for d in range(batch.num_rows):
            flags = np.concatenate([[False], hit[first[d]:first[d + 1]], [False]])
            spans.append(np.flatnonzero(flags[1:] != flags[:-1]).reshape(-1, 2).tolist() if n_hit[d] else [])
        new = {"n_words": pa.array(np.diff(first), pa.int64()), "n_hit": pa.array(n_hit, pa.int64()),
               "hits": pa.array(spans, pa.list_(pa.list_(pa.int64()))),
               "items": pa.array([sorted(x - {None}) for x in found], pa.list_(pa.int64()))}
        yield pa.RecordBatch.from_arrays(
            [new.get(name, batch.column(i)) for i, name in enumerate(batch.schema.names)], batch.schema.names)


def find_contamination(docs: DataFrame, benchmark: DataFrame, width: int = WIDTH,
                       part_bytes: int = PART_BYTES) -> DataFrame:
    """Add what each document shares with ``benchmark (item_id, text)``.

    New columns: ``n_words``; ``n_hit``, the words inside benchmark windows;
    ``hits``, their runs as ``[first word, end]``; ``items``, the item ids.
    They replace columns of those names.  An item of fewer than ``width``
    words is one window; one without words, or a null text, matches nothing.
    Repeated items count once, and items without an id are not listed.  An
    empty benchmark leaves every document clean.
    """
    spark = docs.sparkSession
    out = docs.drop("n_words", "n_hit", "hits", "items").select(
        "*", F.lit(0).cast("long").alias("n_words"), F.lit(0).cast("long").alias("n_hit"),
        F.array().cast("array<array<bigint>>").alias("hits"), F.array().cast("array<bigint>").alias("items"))
    size = benchmark.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = size // part_bytes + 1
    for part in range(parts):
        mine = benchmark.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(parts)) == part)
        items = [(r.item_id, r.text) for r in mine.select("item_id", "text").distinct().toLocalIterator()]
        grams = spark.sparkContext.broadcast(NgramSet(items, width))
        out = out.mapInArrow(lambda batches, grams=grams: _scan(batches, grams.value), out.schema)
        if part + 1 < parts:
            out = saved(out)
    return out


def drop_hits(text: str | None, hits: list[list[int]]) -> str | None:
    """The text without the words in ``hits``."""
    if not hits:
        return text
    raw = text.encode()
    _, words, _ = _words(pa.array([text], pa.string()))
    kept, at = [], 0
    for start, end in hits:
        kept.append(raw[at:words.starts[start]])
        at = words.ends[end - 1]
    return b"".join([*kept, raw[at:]]).decode()


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        at = batch.schema.get_field_index("text")
        texts = map(drop_hits, batch.column(at).to_pylist(), batch.column("hits").to_pylist())
        yield batch.set_column(at, "text", pa.array(texts, pa.string()))


def decontaminate(docs: DataFrame, benchmark: DataFrame, spans_only: bool = False, **options) -> DataFrame:
    """Remove documents that hold benchmark windows, or only the words inside them.

    All columns of ``docs`` stay as they are, whatever their names.
    """

    def clean(packed: DataFrame) -> DataFrame:
        found = find_contamination(packed, benchmark, **options)
        return found.mapInArrow(_cut, found.schema) if spans_only else found.where("n_hit = 0")

    return keeping_columns(docs, ["text"], clean)


def contamination_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which documents repeat benchmark passages, and which items."""
    docs = documents(spark, tables_dir).select("doc_id", "text")
    found = find_contamination(docs, spark.read.parquet(f"{tables_dir}/benchmark.parquet"))
    ids = F.array_join(F.array_sort(F.col("items").cast("array<string>")), ",")
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(ids, 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))
