"""Code-to-description dimensions extracted from staged rows.

A code may arrive with several spellings of its description (accents
stripped, lower case, a trailing space). The dimension keeps the greatest
one by UTF-8 byte order, which is Spark's default string order. With several
attributes each is maximised on its own, so a stored row may combine values
that never occur together in one input row. ``max`` is computed partially on
every map task, so the shuffle carries at most one row per code and task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadledger.model import DimensionSpec


def extract_dimension(df: DataFrame, code: str, attributes: Sequence[tuple[str, str]]) -> DataFrame:
    """One row per non-null ``code``; each ``(output, source)`` attribute is the max of ``source``."""
    return (
        df.select(code, *{src for _, src in attributes})
        .filter(F.col(code).isNotNull())
        .groupBy(code)
        .agg(*[F.max(src).alias(out) for out, src in attributes])
    )


def build_dimension(staged: DataFrame, spec: DimensionSpec) -> DataFrame:
    """The dimension table ``spec.table`` from its family's staged rows."""
    return extract_dimension(staged, spec.code, spec.attributes)
