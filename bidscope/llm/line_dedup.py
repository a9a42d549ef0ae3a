"""Removing lines that many documents repeat, with levelled sorted runs of line hashes.

A corpus arrives in batches, newest documents first.  Each batch's long lines
become a run: their hashes, sorted, with the number of documents holding the
line and the largest document id.  Runs of one level are merged into one of
the next level when there are ``fanout`` of them.  Before a batch adds its run,
it merge-anti-joins the runs there are: a line that is frequent already needs
no more counting, so a line found everywhere enters the runs only once or twice.

Only DataFrame functions are used.  A run has a row per distinct line, however
often the line occurs, and is written to the folder that all executors share.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bidscope.llm.native import LOWER, UPPER, documents, let, text_of
from bidscope.plans.workspace import new_run_dir

MIN_CHARS = 40
MIN_DOCS = 5
BATCHES = 4
FANOUT = 3
HASH = ["h1", "h2"]


def line_key(line: Column) -> Column:
    """The line without white space at its ends, A-Z in lower case."""
    line = F.btrim(line, F.lit(" \t\n\v\f\r"))
    ascii_only = F.length(line) == F.octet_length(line)
    return F.when(ascii_only, F.lower(line)).otherwise(F.translate(line, UPPER, LOWER))


def _hashes(key: Column) -> list[Column]:
    return [F.xxhash64(key).alias("h1"), F.xxhash64(F.lit(1), key).alias("h2")]


class LineRuns:
    """Runs of line hashes by level; each has ``(h1, h2, n_docs, last_doc)``."""

    def __init__(self, spark: SparkSession, folder: str, min_chars: int = MIN_CHARS,
                 min_docs: int = MIN_DOCS, fanout: int = FANOUT):
        self.spark, self.folder = spark, folder
        self.min_chars, self.min_docs, self.fanout = min_chars, min_docs, fanout
        self.levels: list[list[str]] = [[]]
        self._written = 0

    def _merged(self, paths: list[str]) -> DataFrame:
        runs = reduce(DataFrame.unionByName, [self.spark.read.parquet(p) for p in paths])
        return runs.groupBy(*HASH).agg(F.sum("n_docs").alias("n_docs"), F.max("last_doc").alias("last_doc"))

    def _write(self, run: DataFrame, level: int) -> None:
        self._written += 1
        path = f"{self.folder}/level{level}-run{self._written}"
        run.repartitionByRange(*HASH).sortWithinPartitions(*HASH).write.parquet(path)
        if level == len(self.levels):
            self.levels.append([])
        self.levels[level].append(path)

    def frequent(self) -> DataFrame | None:
        """Lines held by ``min_docs`` documents or more so far; None before the first batch."""
        paths = [p for level in self.levels for p in level]
        return self._merged(paths).where(F.col("n_docs") >= self.min_docs) if paths else None

    def add(self, docs: DataFrame) -> None:
        """Count the lines of a batch; its ids must not exceed those of earlier batches."""
        keys = F.array_distinct(F.filter(
            F.transform(F.split(text_of(), "\n"), line_key), lambda k: F.length(k) >= self.min_chars))
        run = (
            docs.select("doc_id", F.explode(keys).alias("key")).select("doc_id", *_hashes(F.col("key")))
            .groupBy(*HASH).agg(F.count(F.lit(1)).alias("n_docs"), F.max("doc_id").alias("last_doc"))
        )
        known = self.frequent()
        self._write(run if known is None else run.join(known, HASH, "left_anti"), 0)
        for level, paths in enumerate(self.levels):
            if len(paths) < self.fanout:
                break
            self.levels[level] = []
            self._write(self._merged(paths), level + 1)


def newest_first(docs: DataFrame, batches: int) -> list[DataFrame]:
    """Cut a table into ranges of doc_id, largest first; null ids come last.

    Where files or row groups hold ranges of ids, each batch reads only its own.
    """
    shares = [k / batches for k in range(1, batches)]
    bounds = sorted(set(docs.select("doc_id").approxQuantile("doc_id", shares, 0.01)))
    doc_id, cuts = F.col("doc_id"), [None, *map(int, bounds), None]
    parts = []
    for low, high in zip(cuts, cuts[1:]):
        part = docs if high is None else docs.where(doc_id.isNull() | (doc_id <= high) if low is None else doc_id <= high)
        parts.append(part if low is None else part.where(doc_id > low))
    return parts[::-1]


def drop_repeated_lines(docs: DataFrame, min_chars: int = MIN_CHARS, min_docs: int = MIN_DOCS,
                        batches: int = BATCHES) -> DataFrame:
    """Remove lines of ``min_chars`` characters found in ``min_docs`` documents.

    Lines are compared by :func:`line_key`; the document with the largest id
    keeps its copies.  ``text`` becomes the remaining lines joined by line
    breaks; ``n_lines`` (before) and ``n_dropped`` are new, and replace columns
    of those names.  A null or empty text is one empty line.  Rows that share
    an id count as documents of their own, and those with the largest id all
    keep the line; a null id counts as the smallest.
    """
    spark = docs.sparkSession
    docs = docs.drop("n_lines", "n_dropped").withColumn("text", text_of())
    runs = LineRuns(spark, new_run_dir(spark, "lines"), min_chars, min_docs)
    for batch in newest_first(docs, batches):
        runs.add(batch)
    # A row is known by its id and text, so that ids may repeat.
    row = [F.col("doc_id").alias("_id"), F.xxhash64("text").alias("_text")]
    lines = (
        docs.select(*row, F.posexplode(F.split("text", "\n")).alias("at", "line"))
        .select("_id", "_text", "at", line_key(F.col("line")).alias("key"))
        .where(F.length("key") >= min_chars)
        .select("_id", "_text", "at", *_hashes(F.col("key")))
    )
    older = F.coalesce(F.col("_id") < F.col("last_doc"), F.col("last_doc").isNotNull())
    dropped = (
        lines.join(runs.frequent(), HASH).where(older)
        .groupBy("_id", "_text").agg(F.sort_array(F.collect_set("at")).alias("_dropped"))
    )
    found = docs.withColumn("_key", F.xxhash64("text")).join(
        dropped, (F.col("_key") == F.col("_text")) & F.col("doc_id").eqNullSafe(F.col("_id")), "left")

    def kept(lines: Column) -> Column:
        """Join what lies between the dropped lines."""
        cuts = F.concat(F.array(F.lit(-1)), F.col("_dropped"), F.array(F.size(lines)))
        return let(cuts, lambda at: F.array_join(F.flatten(F.transform(
            F.sequence(F.lit(0), F.size(at) - 2),
            lambda i: F.slice(lines, at[i] + 2, at[i + 1] - at[i] - 1))), "\n"))

    text = F.when(F.col("_dropped").isNull(), F.col("text")).otherwise(let(F.split("text", "\n"), kept))
    return found.select(
        *[c for c in docs.columns if c != "text"], text.alias("text"),
        F.size(F.split("text", "\n")).cast("long").alias("n_lines"),
        F.coalesce(F.size("_dropped"), F.lit(0)).cast("long").alias("n_dropped"))


def line_dedup_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What each document loses when lines found in five documents stay only in the newest."""
    kept = drop_repeated_lines(documents(spark, tables_dir).select("doc_id", "text"))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))
