"""One row per key, chosen by an explicit order, reduced on the map side before the shuffle.

``first_per_key`` keeps, for every key, the row that sorts first under a
given order (ascending or descending per column, nulls last, text by UTF-8
bytes). It is ``row_number() = 1`` over a window partitioned by the key,
which Spark plans as a *partial* group limit on every map task (each task
keeps one row per key), a shuffle on the key, then the final limit. A key
repeated millions of times (a hot report id, a flood of re-sends) therefore
travels as one row per map task instead of landing whole in one reducer, and
both steps run on code-generated sorts.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

OrderItem = str | tuple[str, bool]

_RANK = "_ordem_na_chave"


def _sort_columns(order: Sequence[OrderItem]) -> list[Column]:
    cols = []
    for item in order:
        name, ascending = (item, True) if isinstance(item, str) else item
        cols.append(F.col(name).asc_nulls_last() if ascending else F.col(name).desc_nulls_last())
    return cols


def first_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[OrderItem],
    columns: Sequence[str] | None = None,
) -> DataFrame:
    """Keep one whole row per key: the first under ``order`` (nulls last).

    ``order`` items are column names (ascending) or ``(name, ascending)``
    pairs. ``columns`` are the output columns, all of ``df`` by default.
    Rows tied on every order column are interchangeable only if they agree
    on the output columns, so callers order by all non-key output columns.
    """
    columns = list(columns) if columns is not None else df.columns
    window = Window.partitionBy(*keys).orderBy(*_sort_columns(order))
    return df.withColumn(_RANK, F.row_number().over(window)).filter(F.col(_RANK) == 1).select(*columns)
