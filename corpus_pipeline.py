"""From raw documents to token files, stage by stage.

Each stage is a function of ``(spark, docs, tables_dir)``; what it returns is
written as Parquet and read again as the next stage's documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bidscope.llm.decontaminate import decontaminate
from bidscope.llm.jaccard import similarity_classes
from bidscope.llm.language import UNKNOWN, identify_languages
from bidscope.llm.mixing import mixed_texts
from bidscope.llm.native import documents, keeping_columns
from bidscope.llm.tokens import encode_documents
from bidscope.plans.workspace import new_run_dir


def known_language(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents without a letter, and label the others with the language identified.

    Where no label teaches a language, documents keep what they have.
    """

    def labelled(packed: DataFrame) -> DataFrame:
        found = identify_languages(packed).where(F.col("text").rlike(r"\p{L}"))
        return found.withColumn("lang", F.when(F.col("lang_pred") == UNKNOWN, F.col("lang")).otherwise(F.col("lang_pred")))

    return keeping_columns(docs, ["doc_id", "text", "lang"], labelled)


def one_of_each(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the document of smallest id from every class of near duplicates, and those without an id."""
    others = similarity_classes(docs).where("doc_id != component_id").select("doc_id")
    return docs.join(others, "doc_id", "left_anti").select(*docs.columns)


def without_benchmarks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that hold benchmark passages."""
    return decontaminate(docs, spark.read.parquet(f"{tables_dir}/benchmark.parquet"))


def mixed_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Take documents by their source's weight: some not at all, some up to three times."""
    return mixed_texts(docs)


def token_files(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Write token files and list where each document lies in them."""
    return encode_documents(docs)


STAGES = [
    ("language identification", known_language),
    ("near-duplicate removal", one_of_each),
    ("benchmark decontamination", without_benchmarks),
    ("source mixing", mixed_sources),
    ("token files", token_files),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the table of documents and return the token index."""
    docs = documents(spark, tables_dir)
    for at, (_, stage) in enumerate(STAGES):
        path = new_run_dir(spark, f"corpus-{at}")
        stage(spark, docs, tables_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
