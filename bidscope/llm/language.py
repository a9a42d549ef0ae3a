"""Language identification with error-correcting output codes.

Every language has a codeword of bits.  For each bit a binary classifier on
byte trigrams says on which side of the bit a text lies; the language whose
codeword fits all answers best wins, and answers that the classifiers give with
little certainty weigh little.  One weak classifier is outvoted by the others.

Training counts trigrams by language in Spark, over at most ``per_language``
expected documents of each; only the table of counts reaches the driver.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bidscope.llm import textbytes as tb
from bidscope.llm.native import documents

UNKNOWN = "und"
PER_LANGUAGE = 2000
BUCKETS = 1 << 15
ALL_SPLITS = 5  # up to so many languages, every way to part them is a bit
SHARPNESS = 12.0
AMBIGUOUS = 0.6

# Letters in lower case; digits, marks and white space are all alike.
FOLD = np.full(256, 32, np.uint8)
FOLD[128:] = np.arange(128, 256)
FOLD[97:123] = FOLD[65:91] = np.arange(97, 123)


def _trigrams(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Bucket of the trigram at each byte, and the range of them per document."""
    data, offsets = tb.utf8(column)
    x = np.concatenate([FOLD[data], np.full(2, 32, np.uint8)]).astype(np.uint32)
    packed = x[:-2] | x[1:-1] << np.uint32(8) | x[2:] << np.uint32(16)
    return packed * np.uint32(0x9E3779B1) >> np.uint32(17), offsets


def codewords(languages: int, seed: int = 0) -> np.ndarray:
    """Rows of +1 and -1, one per language, that differ in as many bits as can be had."""
    if not languages:
        return np.zeros((0, 0), int)
    if languages <= ALL_SPLITS:
        bits = [[1 if k == 0 or not s >> (k - 1) & 1 else -1 for k in range(languages)]
                for s in range(1, 1 << max(languages - 1, 0))]
        return np.array(bits, int).reshape(-1, languages).T
    rng, best, apart = np.random.default_rng(seed), None, -1
    for _ in range(200):
        code = rng.choice([-1, 1], (languages, int(np.ceil(10 * np.log2(languages)))))
        differ = (code.shape[1] - code @ code.T) // 2 + code.shape[1] * np.eye(languages, dtype=int)
        if differ.min() > apart and (abs(code.sum(0)) < languages).all():
            best, apart = code, differ.min()
    return best


@dataclass
class Model:
    """Trigram weights by bit, the bits' reliability, and the languages' codewords."""

    languages: list[str]
    code: np.ndarray
    weights: np.ndarray
    trust: np.ndarray

    @classmethod
    def from_counts(cls, counts: dict[str, np.ndarray]) -> Model:
        """Fit one classifier per bit on trigram counts by language."""
        languages = sorted(counts)
        code = codewords(len(languages))
        share = np.array([counts[k] + 0.5 for k in languages]).reshape(-1, BUCKETS)
        share /= np.maximum(share.sum(1, keepdims=True), 1)
        weights = np.array([np.log(share[bit > 0].mean(0) / share[bit < 0].mean(0)) for bit in code.T])
        weights = weights.reshape(-1, BUCKETS)
        # A bit is as reliable as its answer for the language it knows worst.
        trust = np.maximum((code * (share @ weights.T)).min(0), 1e-3) if code.size else np.ones(0)
        return cls(languages, code, weights.astype(np.float32), trust / max(trust.sum(), 1e-9))

    def predict(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Index of the best language per text, and how clearly it beats the others (0 to 1)."""
        if not self.languages:
            return np.zeros(len(column), int), np.zeros(len(column))
        buckets, offsets = _trigrams(column)
        n = np.maximum(np.diff(offsets), 1)
        loss = np.zeros((len(column), len(self.languages)))
        for bit, weights in enumerate(self.weights):
            sums = np.concatenate([[0], np.cumsum(weights[buckets], dtype=np.float64)])
            margin = (sums[offsets[1:]] - sums[offsets[:-1]]) / n
            loss += self.trust[bit] * np.logaddexp(0, -SHARPNESS * margin[:, None] * self.code[:, bit])
        fit = np.exp(-len(self.languages) * (loss - loss.min(1, keepdims=True)))
        return loss.argmin(1), fit.max(1) / fit.sum(1)


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in tb.slices(batches, "text"):
        buckets, offsets = _trigrams(batch.column("text"))
        names = batch.column("lang").dictionary_encode()
        owner = np.repeat(names.indices.to_numpy(), np.diff(offsets)).astype(np.int64)
        cells, n = np.unique(owner * BUCKETS + buckets, return_counts=True)
        yield pa.RecordBatch.from_arrays([
            names.dictionary.take(pa.array(cells // BUCKETS)), pa.array(cells % BUCKETS), pa.array(n)],
            ["lang", "bucket", "n"])


def train(labelled: DataFrame, per_language: int = PER_LANGUAGE) -> Model:
    """Fit a model to ``labelled (doc_id, text, lang)``; null languages and texts teach nothing.

    Of a language with more than ``per_language`` documents a hash of doc_id
    picks about that many; their whole texts count.
    """
    known = labelled.where("lang is not null and text is not null")
    sizes = {r.lang: r["count"] for r in known.groupBy("lang").count().toLocalIterator()}
    if not sizes:
        return Model.from_counts({})
    share = F.create_map(*[F.lit(x) for k, n in sizes.items() for x in (k, int(1e6 * min(1.0, per_language / n)))])
    drawn = known.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < share[F.col("lang")])
    cells = drawn.select("text", "lang").mapInArrow(_count, "lang string, bucket long, n long")
    counts = {k: np.zeros(BUCKETS) for k in sizes}
    for row in cells.groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toLocalIterator():
        counts[row.lang][row.bucket] = row.n
    return Model.from_counts(counts)


def _label(batches: Iterator[pa.RecordBatch], model: Model) -> Iterator[pa.RecordBatch]:
    for batch in tb.slices(batches, "text"):
        best, score = model.predict(batch.column("text"))
        letters = batch.column("_letters").to_numpy(zero_copy_only=False).astype(bool)
        names = np.array([*model.languages, UNKNOWN], object)
        new = {"lang_pred": pa.array(np.where(letters, names[best], UNKNOWN), pa.string()),
               "score": pa.array(np.where(letters, score, 0.0)),
               "ambiguous": pa.array(~letters | (score < AMBIGUOUS))}
        yield pa.RecordBatch.from_arrays(
            [new.get(c, batch.column(i)) for i, c in enumerate(batch.schema.names)], batch.schema.names)


def identify(docs: DataFrame, model: Model) -> DataFrame:
    """Add ``lang_pred``, ``score`` (0 to 1) and ``ambiguous`` to documents.

    Only the text is looked at.  A null text, or one without a letter, is
    ``und`` with score 0, and so is everything under a model without
    languages.  The new columns replace others of their names.
    """
    letters = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False)) & F.lit(bool(model.languages))
    rows = docs.drop("lang_pred", "score", "ambiguous").select(
        "*", F.lit("").alias("lang_pred"), F.lit(0.0).alias("score"), F.lit(False).alias("ambiguous"),
        letters.alias("_letters"))
    shared = docs.sparkSession.sparkContext.broadcast(model)
    return rows.mapInArrow(lambda batches: _label(batches, shared.value), rows.schema).drop("_letters")


def held_out() -> Column:
    """A quarter of the documents, by checksum of the id, kept out of training."""
    return F.crc32(F.col("doc_id").cast("string")) % 4 == 2


def identify_languages(docs: DataFrame) -> DataFrame:
    """Train on the labelled three quarters of ``docs`` and label all of them."""
    return identify(docs, train(docs.where(~held_out())))


def language_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted language of each document, and whether it was held out of training."""
    found = identify_languages(documents(spark, tables_dir).select("doc_id", "text", "lang"))
    return found.select("doc_id", held_out().alias("held_out"), "lang_pred", "score", "ambiguous")
