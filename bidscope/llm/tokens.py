"""Token ids in compact binary files.

Documents are sorted by id over many tasks, tokenized, and written as blocks.
Within a block ids are replaced by their frequency rank, so that most take one
byte, and the ranks are written in a byte-aligned variable-length code: control
bytes hold the lengths of four values each, apart from the data bytes, so numpy
decodes a block with one table lookup and no loop.  Every block carries its own
ranks and can be read alone, on any executor.

A block is, little-endian: five uint32 counts (documents, tokens, ranks, data
bytes, then the block's own magic number), int64 document ids, uint32 tokens per document, uint32
ids by rank, control bytes, data bytes, and a line feed.
"""

from __future__ import annotations

import os
import re
import zlib
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bidscope.llm import textbytes as tb
from bidscope.llm.native import documents, saved
from bidscope.plans.workspace import new_run_dir

MAGIC = 0x314B4254
BLOCK_BYTES = 2 << 20
BLOCKS_PER_FILE = 128  # a file is read back as one value, of 2 GB at most
END_ID = 1
NO_ID = -(1 << 63)  # stands for a null document id
CACHED_WORDS = 1_000_000

# Lengths of the four values that a control byte describes, two bits each.
LENGTHS = (np.arange(256)[:, None] >> np.array([0, 2, 4, 6]) & 3) + 1

LETTER = np.zeros(256, bool)
LETTER[[*range(65, 91), *range(97, 123)]] = True
MARK = np.zeros(256, bool)
MARK[[*b'!"#$%&()*+,-./:;<=>?@[]^_`{|}~', 92]] = True


# Lower-case letters that no normalization form changes.
LETTERS = "abcdefghijklmnopqrstuvwxyzßàáâãäåæçèéêëìíîïðñòóôõöøùúûüýþÿ"
LETTERS_ONLY = re.compile(f"[{LETTERS}]+")


class WordTokenizer:
    """Token ids of whole texts, tokenizing each distinct word once.

    For tokenizers that drop white space and never join letters with ASCII
    marks other than the apostrophe: then a text's ids are those of its pieces.
    Most words are letters alone.  Where the tokenizer takes such a word as one
    piece, its model gets the word directly, which skips most of the work.
    """

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.model = self.tokenizer.model
        spelled = {letter: "".join(self._pieces(letter)) for letter in LETTERS}
        added = self.tokenizer.get_added_tokens_decoder().values()
        self.direct = (self._pieces(LETTERS) == ["".join(spelled.values())]
                       and not any(LETTERS_ONLY.fullmatch(token.content.lower()) for token in added))
        self.spelling = str.maketrans(spelled)
        self._forget()

    def _pieces(self, text: str) -> list[str]:
        """The pieces that the model would get of a text."""
        if self.tokenizer.normalizer:
            text = self.tokenizer.normalizer.normalize_str(text)
        steps = self.tokenizer.pre_tokenizer
        return [piece for piece, _ in steps.pre_tokenize_str(text)] if steps else [text]

    def _forget(self) -> None:
        # Hashes of known words, ascending, with the place and number of each word's ids.
        # The largest possible one, without ids, ends them, so that every search stops at one.
        self.known = np.array([np.iinfo(np.uint64).max], np.uint64)
        self.first, self.sizes, self.ids = np.zeros(1, np.int64), np.zeros(1, np.int64), np.zeros(0, np.uint32)

    def _learn(self, hashes: np.ndarray, words: list[str]) -> None:
        """Add words that are not known yet, given by ascending hash."""
        found = [[token.id for token in self.model.tokenize(word.translate(self.spelling))]
                 if self.direct and LETTERS_ONLY.fullmatch(word) else None for word in words]
        others = [i for i, ids in enumerate(found) if ids is None]
        for i, one in zip(others, self.tokenizer.encode_batch([words[i] for i in others], add_special_tokens=False)):
            found[i] = one.ids
        sizes = np.array([len(ids) for ids in found], np.int64)
        at = np.searchsorted(self.known, hashes)
        self.known = np.insert(self.known, at, hashes)
        self.first = np.insert(self.first, at, len(self.ids) + np.cumsum(sizes) - sizes)
        self.sizes = np.insert(self.sizes, at, sizes)
        self.ids = np.concatenate([self.ids, np.fromiter(chain.from_iterable(found), np.uint32, sizes.sum())])

    def encode(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts and the offsets of each text's ids."""
        data, offsets = tb.utf8(column)
        inside, cuts = ~tb.BLANK[data], None
        raw = data.tobytes()
        # Control strings such as <|endoftext|> are one token: keep them whole.
        if b"<|" not in raw:
            after = np.append(data[1:], 0)
            data = np.where(after < 0x80, tb.LOWER[data], data).astype(np.uint8)  # an accent may follow
            cuts = np.zeros(len(data), bool)
            letter, mark = LETTER[data], MARK[data]
            cuts[1:] = letter[:-1] & mark[1:] | mark[:-1] & letter[1:]
            raw = data.tobytes()
        words = tb.runs(inside, offsets, cuts)
        hashes = tb.span_hash(tb.prefix_hash(data), words.starts, words.ends)
        order = np.argsort(hashes)
        fresh = np.diff(hashes[order], prepend=~hashes[order[:1]]) != 0
        which = np.empty(len(order), np.int64)
        which[order] = np.cumsum(fresh) - 1
        at = order[fresh]  # one place of each distinct word
        if len(self.known) > CACHED_WORDS:
            self._forget()
        new = at[self.known[np.searchsorted(self.known, hashes[at])] != hashes[at]]
        if len(new):
            spans = zip(words.starts[new].tolist(), words.ends[new].tolist())
            self._learn(hashes[new], [raw[start:end].decode() for start, end in spans])
        slot = np.searchsorted(self.known, hashes[at])[which]
        sizes = self.sizes[slot]
        ends = np.append(0, np.cumsum(sizes))
        places = np.repeat(self.first[slot] - ends[:-1], sizes) + np.arange(ends[-1])
        return self.ids[places], ends[words.first]


def pack(doc_ids: np.ndarray, counts: np.ndarray, ids: np.ndarray) -> bytes:
    """One block of documents' token ids."""
    often = np.bincount(ids)
    used = np.flatnonzero(often)
    used = used[np.argsort(-often[used], kind="stable")]
    rank = np.zeros(len(often), np.uint32)
    rank[used] = np.arange(len(used))
    values = rank[ids]
    sizes = 1 + (values > 0xFF) + (values > 0xFFFF) + (values > 0xFFFFFF)
    codes = np.zeros(-(-len(values) // 4) * 4, np.uint8)
    codes[:len(values)] = sizes - 1
    control = (codes.reshape(-1, 4) << np.array([0, 2, 4, 6], np.uint8)).sum(1, dtype=np.uint8)
    parts = values.astype("<u4").view(np.uint8).reshape(-1, 4)
    data = parts[np.arange(4) < sizes[:, None]]
    head = np.array([len(doc_ids), len(ids), len(used), len(data), MAGIC], "<u4")
    return b"".join(x.tobytes() for x in (
        head, doc_ids.astype("<i8"), counts.astype("<u4"), used.astype("<u4"), control, data))


def unpack(content: bytes) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Document ids, token counts and ids of each block of a file."""
    at = 0

    def take(kind: str, n: int) -> np.ndarray:
        nonlocal at
        found = np.frombuffer(content, kind, n, at)
        at += found.nbytes
        return found

    while at < len(content):
        docs, tokens, ranks, size, magic = take("<u4", 5).tolist()
        if magic != MAGIC:
            raise ValueError("not a block of token ids")
        doc_ids, counts, by_rank = take("<i8", docs), take("<u4", docs), take("<u4", ranks)
        sizes = LENGTHS[take("u1", -(-tokens // 4))].reshape(-1)[:tokens]
        data = np.concatenate([take("u1", size), np.zeros(3, np.uint8)])
        starts = np.cumsum(sizes) - sizes
        values = np.zeros(tokens, np.uint32)
        for k in range(int(sizes.max(initial=0))):
            values |= np.where(sizes > k, data[starts + k], 0).astype(np.uint32) << np.uint32(8 * k)
        at += 1
        yield doc_ids, counts, by_rank[values]


_tokenizers: dict[str, WordTokenizer] = {}


def _blocks(batches: Iterator[pa.RecordBatch], path: str) -> Iterator[pa.RecordBatch]:
    if path not in _tokenizers:
        _tokenizers[path] = WordTokenizer(path)
    for batch in tb.slices(batches, "text", BLOCK_BYTES):
        ids, offsets = _tokenizers[path].encode(batch.column("text"))
        ids = np.insert(ids, offsets[1:], END_ID)
        doc_ids = batch.column("doc_id").fill_null(NO_ID).to_numpy(zero_copy_only=False)
        yield pa.RecordBatch.from_arrays(
            [pa.array([pack(doc_ids, np.diff(offsets) + 1, ids)], pa.binary())], ["block"])


def write_tokens(docs: DataFrame, folder: str, tokenizer_path: str) -> None:
    """Write the token ids of ``docs (doc_id, text)`` in ascending order of doc_id.

    Every document ends with id 1; a null or empty text has that id alone.
    Files follow each other in the order of their first document, then of their
    names, and hold at most ``BLOCKS_PER_FILE`` blocks.  Null ids
    come first, and rows that share an id stay neighbours, ordered by text.
    ``tokenizer_path`` must exist on every executor.
    """
    rows = docs.select(F.col("doc_id").cast("long"), "text").repartitionByRange("doc_id")
    blocks = rows.sortWithinPartitions("doc_id", "text").mapInArrow(
        lambda batches: _blocks(batches, tokenizer_path), "block binary")
    # The text writer copies bytes as they are and commits each file once.
    blocks.select(F.col("block").cast("string")).write.option("maxRecordsPerFile", BLOCKS_PER_FILE).text(folder)


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for path, content in zip(batch.column("path").to_pylist(), batch.column("content")):
            before = 0
            for doc_ids, counts, ids in unpack(content.as_buffer().to_pybytes()):
                ends = np.cumsum(counts, dtype=np.int64)
                raw = ids.astype("<u4").tobytes()
                sums = [zlib.crc32(raw[4 * (e - n):4 * e]) for e, n in zip(ends.tolist(), counts.tolist())]
                yield pa.RecordBatch.from_arrays([
                    pa.array([path] * len(counts)), pa.array(doc_ids, mask=doc_ids == NO_ID),
                    pa.array(before + ends - counts), pa.array(counts, pa.int64()), pa.array(sums, pa.int64()),
                ], ["path", "doc_id", "at", "n_tokens", "ids_crc32"])
                before += int(ends[-1])


def read_token_index(spark: SparkSession, folder: str) -> DataFrame:
    """Read the files back: ``(doc_id, start, n_tokens, ids_crc32)`` of every document.

    ``start`` counts the ids of all documents before; files are put in order
    by one row each.
    """
    rows = saved(spark.read.format("binaryFile").load(folder).where("length > 0").select("path", "content").mapInArrow(
        _read, "path string, doc_id long, at long, n_tokens long, ids_crc32 long"))
    files = rows.groupBy("path").agg(F.min("doc_id").alias("_first"), F.sum("n_tokens").alias("_n"),
                                     F.count_if(F.col("doc_id").isNull()).alias("_nulls"))
    before = Window.orderBy((F.col("_nulls") > 0).desc(), "_first", "path").rowsBetween(Window.unboundedPreceding, -1)
    files = files.select("path", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before"))
    return rows.join(files, "path").select(
        "doc_id", (F.col("_before") + F.col("at")).alias("start"), "n_tokens", "ids_crc32")


def encode_documents(docs: DataFrame, tokenizer_path: str | None = None, folder: str | None = None) -> DataFrame:
    """Write documents as token files and return the index read back from them.

    The tokenizer defaults to ``word_bpe_49k.json`` in ``TOKENIZER_DIR``, the
    folder to a new one under the session's shared folder.
    """
    spark = docs.sparkSession
    folder = folder or new_run_dir(spark, "tokens")
    write_tokens(docs, folder, tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    return read_token_index(spark, folder)


def token_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Encode all documents for training and list where each one lies in the files."""
    return encode_documents(documents(spark, tables_dir))
