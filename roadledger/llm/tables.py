"""Reading corpus tables, telling documents apart, and keeping intermediate results.

Documents are told apart by ``doc_id`` together with their text. Rows that
repeat both are one document. Rows without an id sort after all others.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roadledger.session import scratch_path

#: Stands for a missing doc_id, so that such documents come last.
LAST = 2**63 - 1


def corpus_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One table of the corpus folder."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def written(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` stored under the shared checkpoint folder and read back.

    Later steps then neither repeat its work nor depend on one executor's disk,
    and Spark knows the stored size when it plans joins.
    """
    path = scratch_path(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def quoted(name: str) -> str:
    """A column name usable where dots and spaces have a meaning."""
    return "`" + name.replace("`", "``") + "`"


def unused(df: DataFrame, name: str) -> str:
    """``name``, lengthened until no column of ``df`` has it."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def doc_order() -> Column:
    """The document's place in the corpus: its id, or the last place without one."""
    return F.coalesce(F.col("doc_id").cast("long"), F.lit(LAST))


def text_digest() -> Column:
    """64-bit digest of the text; a missing text counts as empty."""
    return F.xxhash64(F.coalesce(F.col("text"), F.lit("")))


def with_document_columns(docs: DataFrame, facts: DataFrame, names: list[str]) -> DataFrame:
    """``docs`` with the columns ``names`` of ``facts`` (doc_order, text_digest, ...), null where it has no row."""
    order, digest = unused(docs, "doc_order"), unused(docs, "text_digest")
    fresh = {n: unused(docs, n) for n in names}
    facts = facts.select(
        F.col("doc_order").alias(order), F.col("text_digest").alias(digest), *[F.col(n).alias(fresh[n]) for n in names]
    )
    keyed = docs.withColumns({order: doc_order(), digest: text_digest()})
    return keyed.join(facts, [order, digest], "left").drop(order, digest)
