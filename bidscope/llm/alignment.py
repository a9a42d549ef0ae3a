"""Which tokens of one tokenizer stand for which tokens of another.

Both tokenizers cut the same bytes.  Wherever a token of each ends at one
offset, the text falls apart into groups that can be compared, for example to
carry what a model learned about one vocabulary over to another.

The common offsets are found by galloping: the shorter list of ends drives an
exponential and then binary search into the longer one.  Their ranks in both
lists slice the groups, and differences of ranks give each group's tokens.
"""

from __future__ import annotations

import base64
import hashlib
import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bidscope.llm import textbytes as tb
from bidscope.llm.native import documents, saved, small_side
from bidscope.plans.workspace import new_run_dir

# How the byte-level tokenizer cuts a text before merging bytes.
SPLIT = r"""'(?:[sdmt]|ll|ve|re)| ?\p{L}++| ?\p{N}++| ?[^\s\p{L}\p{N}]++|\s++$|\s+(?!\S)|\s"""
BLANK = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
LONG_BLANK = re.compile(f"[{BLANK}]{{1000,}}")
STRIDE = 16
SLICE_BYTES = 1 << 20


class BytePairs:
    """Byte-level tokenizer from a file of ranks; control strings are plain text."""

    def __init__(self, path: str):
        import tiktoken

        with open(path, "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self.tokenizer = tiktoken.Encoding("ranks", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
        self.bytes = [b""] * (max(ranks.values()) + 1)
        for token, rank in ranks.items():
            self.bytes[rank] = token

    def encode(self, text: str) -> np.ndarray:
        """Ids of a space and the text.

        The tokenizer cannot take very long blanks, so these are cut where SPLIT cuts too.
        """
        text = " " + text
        cuts = [0, len(text)]
        if len(text) > 10_000:
            cuts[1:1] = [run.end() - 1 for run in LONG_BLANK.finditer(text) if run.end() < len(text)]
        return np.concatenate([self.tokenizer.encode_to_numpy(text[start:end], disallowed_special=())
                               for start, end in zip(cuts, cuts[1:])]).astype(np.int32)


class Pieces:
    """Piece tokenizer that puts a space before a text by itself."""

    def __init__(self, path: str):
        import sentencepiece

        self.tokenizer = sentencepiece.SentencePieceProcessor(model_file=path)
        ids = range(self.tokenizer.get_piece_size())
        self.bytes = [
            bytes([int(piece[3:-1], 16)]) if self.tokenizer.is_byte(i) else piece.replace("▁", " ").encode()
            for i, piece in zip(ids, map(self.tokenizer.id_to_piece, ids))]

    def encode(self, text: str) -> np.ndarray:
        """Ids of a space and the text, or none if they do not give the text back byte for byte."""
        ids = self.tokenizer.encode(text)
        if b"".join(map(self.bytes.__getitem__, ids)) != b" " + text.encode():
            ids = []
        return np.array(ids, np.int32)


def gallop(targets: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Index of the first of ``ends`` that is not below each target; both ascend.

    Every sixteenth target is placed first.  The others gallop on from there in
    doubling steps until they reach or pass their target, then halve the last step.
    """
    n = len(ends)
    low = np.zeros(len(targets), np.int64)
    if len(targets) > STRIDE:
        low = np.repeat(gallop(targets[::STRIDE], ends), STRIDE)[:len(targets)]
    high, step = low.copy(), 1
    behind = np.flatnonzero(high < n)
    while len(behind := behind[ends[high[behind]] < targets[behind]]):
        low[behind] = high[behind] + 1
        high[behind] = np.minimum(high[behind] + step, n)
        behind, step = behind[high[behind] < n], 2 * step
    while len(apart := np.flatnonzero(low < high)):
        middle = (low[apart] + high[apart]) >> 1
        below = ends[middle] < targets[apart]
        low[apart[below]] = middle[below] + 1
        high[apart[~below]] = middle[~below]
    return low


def common_ends(ends_a: np.ndarray, first_a: np.ndarray, ends_b: np.ndarray, first_b: np.ndarray):
    """Indexes in both lists of the offsets that they share.

    ``first`` are the bounds of each document's tokens; in every document its
    shorter list drives the search.
    """
    n_a, n_b = np.diff(first_a), np.diff(first_b)
    by_a = np.flatnonzero(np.repeat(n_a <= n_b, n_a))
    by_b = np.flatnonzero(np.repeat(n_b < n_a, n_b))
    in_b, in_a = gallop(ends_a[by_a], ends_b), gallop(ends_b[by_b], ends_a)
    hit_a = np.append(ends_b, -1)[in_b] == ends_a[by_a]
    hit_b = np.append(ends_a, -1)[in_a] == ends_b[by_b]
    return (np.sort(np.concatenate([by_a[hit_a], in_a[hit_b]])),
            np.sort(np.concatenate([in_b[hit_a], by_b[hit_b]])))


NONE = np.zeros(0, np.int32)

_tokenizers: dict[tuple[str, str], tuple[BytePairs, Pieces]] = {}


def _encoded(text: str | None, a: BytePairs, b: Pieces) -> tuple[np.ndarray, np.ndarray]:
    ids = b.encode(text) if text else NONE
    return (a.encode(text), ids) if len(ids) else (NONE, NONE)


def _lists(values: np.ndarray, first: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(first, pa.int32()), pa.array(values, pa.int32()))


def _aligned(batches: Iterator[pa.RecordBatch], path_a: str, path_b: str) -> Iterator[pa.RecordBatch]:
    if (path_a, path_b) not in _tokenizers:
        _tokenizers[path_a, path_b] = BytePairs(path_a), Pieces(path_b)
    both = _tokenizers[path_a, path_b]
    size_a, size_b = (np.array(list(map(len, t.bytes))) for t in both)
    for batch in tb.slices(batches, "text", SLICE_BYTES):
        found = [_encoded(text, *both) for text in batch.column("text").to_pylist()]
        ids_a, ids_b = (np.concatenate([pair[side] for pair in found]) for side in (0, 1))
        first_a, first_b = (np.cumsum([0, *(len(pair[side]) for pair in found)]) for side in (0, 1))
        # Both sides cover the same bytes, so offsets may run on from document to document.
        at_a, at_b = common_ends(np.cumsum(size_a[ids_a]), first_a, np.cumsum(size_b[ids_b]), first_b)
        first = np.searchsorted(at_a, first_a)
        groups = np.diff(first)
        yield pa.RecordBatch.from_arrays([
            batch.column("doc_id"), _lists(ids_a, first_a), _lists(ids_b, first_b),
            _lists(at_a + 1 - np.repeat(first_a[:-1], groups), first),
            _lists(at_b + 1 - np.repeat(first_b[:-1], groups), first),
        ], ["doc_id", "a_ids", "b_ids", "a_ends", "b_ends"])


def aligned_tokens(docs: DataFrame, path_a: str, path_b: str) -> DataFrame:
    """Tokens of ``docs (doc_id, text)`` under two tokenizers, cut where both end.

    ``path_a`` is a file of byte-pair ranks, ``path_b`` a piece model; both must
    exist on every executor.  Returns ``(doc_id, a_ids, b_ids, a_ends, b_ends)``:
    group ``i`` holds the ids of each side from end ``i - 1`` (or 0) to end ``i``.
    A null or empty text, and one that a tokenizer does not give back byte for
    byte, has no tokens.  Rows stay as they are, also with null or repeated ids.
    """
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        lambda batches: _aligned(batches, path_a, path_b),
        "doc_id long, a_ids array<int>, b_ids array<int>, a_ends array<int>, b_ends array<int>")


_names: list[str] = []


def _grouped_text(a: np.ndarray, b: np.ndarray, ends_a: np.ndarray, ends_b: np.ndarray) -> str:
    """Groups as ``a1,a2|b1;a3|b2,b3``."""
    top = max(a.max(initial=0), b.max(initial=0))
    _names.extend(f"{i}{mark}" for i in range(len(_names) // 3, top + 1) for mark in ",|;")
    marked_a, marked_b = 3 * a, 3 * b
    marked_a[ends_a - 1] += 1
    marked_b[ends_b - 1] += 2
    # A group's a ids stand after all b ids of earlier groups, its b ids after its own a ids.
    sizes_a, sizes_b = np.diff(ends_a, prepend=0), np.diff(ends_b, prepend=0)
    order = np.empty(len(a) + len(b), np.int32)
    order[np.arange(len(a)) + np.repeat(ends_b - sizes_b, sizes_a)] = marked_a
    order[np.arange(len(b)) + np.repeat(ends_a, sizes_b)] = marked_b
    return "".join(map(_names.__getitem__, order.tolist()))[:-1]


def _summaries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        digests, pairs = [], []
        for row in zip(*(batch.column(c) for c in ("a_ids", "b_ids", "a_ends", "b_ends"))):
            a, b, ends_a, ends_b = (x.values.to_numpy() for x in row)
            text = _grouped_text(a, b, ends_a, ends_b)
            digests.append(hashlib.sha256(text.encode()).hexdigest() if text else "")
            pairs.append(np.unique(a[ends_a - 1].astype(np.int64) << 32 | b[ends_b - 1], return_counts=True))
        first = np.cumsum([0, *(len(codes) for codes, _ in pairs)])
        codes, times = (np.concatenate([p[k] for p in pairs]) if pairs else np.zeros(0, np.int64) for k in (0, 1))
        sizes = [pa.compute.list_value_length(batch.column(c)).cast(pa.int64()) for c in ("a_ids", "b_ids", "a_ends")]
        links = pa.StructArray.from_arrays(
            [pa.array(codes >> 32, pa.int32()), pa.array(codes & 0xFFFFFFFF, pa.int32()), pa.array(times, pa.int32())],
            ["a", "b", "n"])
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), *sizes, pa.array(digests, pa.string()),
             pa.ListArray.from_arrays(pa.array(first, pa.int32()), links)],
            ["doc_id", "n_a", "n_b", "n_groups", "groups_sha256", "links"])


def alignment_summary(docs: DataFrame, path_a: str, path_b: str) -> DataFrame:
    """How well the tokens of each document match, judged by the whole corpus.

    Two tokens that end together are linked, and a pair of ids counts as often
    as it is linked anywhere.  Adds to the sizes of :func:`aligned_tokens`
    ``n_links``, ``n_best`` (links whose pair no other id linked with the same
    b id outnumbers) and ``count_sum``.  Documents are tokenized once; their
    links are kept in a table in the session's shared folder.
    """
    folder = new_run_dir(docs.sparkSession, "alignment")
    # Summed up where they are made, because the tokens are larger than the texts.
    docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        lambda batches: _summaries(_aligned(batches, path_a, path_b)), "doc_id long, n_a long, n_b long, n_groups long, groups_sha256 string,"
                    " links array<struct<a:int,b:int,n:int>>"
    ).withColumn("row", F.monotonically_increasing_id()).write.parquet(folder)
    kept = docs.sparkSession.read.parquet(folder)
    counts = saved(kept.select(F.inline("links")).groupBy("a", "b").agg(F.sum("n").alias("count")))
    best = counts.groupBy("b").agg(F.max("count").alias("most"))
    pairs = small_side(counts.join(best, "b"))
    sizes = ["row", "doc_id", "n_a", "n_b", "n_groups", "groups_sha256"]
    links = kept.select(*sizes, F.inline_outer("links")).join(pairs, ["a", "b"], "left")
    total = lambda value: F.coalesce(F.sum(value), F.lit(0))
    return links.groupBy(*sizes).agg(
        total(F.col("n")).alias("n_links"), total(F.when(F.col("count") == F.col("most"), F.col("n"))).alias("n_best"),
        total(F.col("n") * F.col("count")).alias("count_sum"),
    ).select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")


def alignment_report(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Align two public tokenizers over all documents; their folder defaults to ``TOKENIZER_DIR``."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return alignment_summary(documents(spark, tables_dir), os.path.join(folder, "byte_bpe_50k.tiktoken"),
                             os.path.join(folder, "piece_bpe_32k.model"))
