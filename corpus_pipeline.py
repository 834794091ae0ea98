"""From raw documents to packed training batches, stage by stage.

Each stage takes the documents its predecessor kept, as a stored table, and the
folder with the corpus tables.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadledger.llm.benchmark_leaks import without_leaks
from roadledger.llm.importance import select_quality_documents
from roadledger.llm.near_duplicates import without_near_duplicates
from roadledger.llm.packing import packed
from roadledger.llm.repeated_lines import without_repeated_lines
from roadledger.llm.tables import corpus_table, written

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def keep_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents that importance resampling does not select."""
    return select_quality_documents(docs, corpus_table(spark, sf_dir, "labels"))


def delete_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deletes runs of lines that stand earlier in the corpus and updates the text's length, where it is a column."""
    cut = without_repeated_lines(docs).select(*docs.columns)
    if "n_chars" not in docs.columns:
        return cut
    return cut.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps the first document of each group of near copies."""
    return without_near_duplicates(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents that hold items of the benchmark."""
    return without_leaks(docs, corpus_table(spark, sf_dir, "benchmark"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cuts documents into sequences and arranges them into training batches."""
    return packed(docs)


STAGES: list[tuple[str, Stage]] = [
    ("quality", keep_quality),
    ("repeated lines", delete_lines),
    ("near duplicates", drop_near_duplicates),
    ("benchmark leaks", drop_benchmark_leaks),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the corpus's documents; each result is stored before the next stage reads it."""
    docs = corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
