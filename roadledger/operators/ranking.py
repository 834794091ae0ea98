"""Top-k and share-of-total over aggregated rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roadledger.functions.numeric import round_half_away


def top_k(df: DataFrame, order: Sequence[Column], k: int) -> DataFrame:
    """The first ``k`` rows under ``order``; plans as a per-task top-k merged once."""
    return df.orderBy(*order).limit(k)


def share_of_total(df: DataFrame, column: str, output: str, digits: int = 1) -> DataFrame:
    """Adds ``output`` = 100 * column / sum(column) over all rows, rounded half away from zero.

    Meant for a few aggregated rows: the total is a window over all of them.
    """
    total = F.sum(column).over(Window.partitionBy())
    share = F.col(column).cast("double") * F.lit(100.0) / F.nullif(total.cast("double"), F.lit(0.0))
    return df.withColumn(output, round_half_away(share, digits))
