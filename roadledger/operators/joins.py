"""Joins the load and the analyses share.

Sizes decide strategy at run time: Spark's adaptive execution measures each
shuffle's output and turns a sort-merge join into a broadcast only when the
measured side is under its threshold, and splits skewed partitions (the
busiest avenue holds a tenth of all street mentions).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def drop_orphans(child: DataFrame, parents: DataFrame, key: str = "numero_boletim") -> DataFrame:
    """Child rows whose ``key`` matches, exactly, a key of ``parents`` (semi-join semantics).

    Written as an inner join with the parents' distinct keys rather than a
    ``left_semi`` join: the optimizer pushes semi joins below a child's
    per-key aggregate, which would shuffle raw child rows by ``key`` before
    any map-side combining, so one hot key would land whole in one task. With
    the inner join the child's own aggregate stays first and its partial
    step collapses repeats before the shuffle.
    """
    return child.join(parents.select(key).distinct(), on=key, how="inner")


def without_match(rows: DataFrame, known: DataFrame, keys: Sequence[str]) -> DataFrame:
    """``rows`` whose ``keys`` do not occur in ``known``.

    An outer join with the distinct known keys instead of a ``left_anti`` join,
    which the optimizer would push below an aggregate in ``rows``: its input
    would then be shuffled before it is combined.
    """
    found = known.select(*keys).distinct().withColumn("_conhecido", F.lit(True))
    return rows.join(found, list(keys), "left").filter(F.col("_conhecido").isNull()).drop("_conhecido")


def insert_if_absent(target: DataFrame, rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """The rows to append so that stored rows win: ``rows`` whose key is not in ``target``.

    ``rows`` must already hold one row per key.
    """
    return rows.join(target.select(*keys).distinct(), on=list(keys), how="left_anti")
