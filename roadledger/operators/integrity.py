"""Primary- and foreign-key audits for Parquet tables, which enforce no constraints.

Each check counts offending rows; a correct warehouse gives zero everywhere.
``audit_keys`` and ``audit_references`` run many checks at once:
every table's key goes into one ``groupBy(table, key)`` and every reference
with its parent's keys into one ``groupBy(parent, value)``, so a whole audit
costs two shuffles instead of one or two per check. Repeated keys are counted
on the map side before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def audit_keys(tables: dict[str, DataFrame], keys: dict[str, Sequence[str]]) -> DataFrame:
    """Per table: (table_name, violations, row_count) for its primary key, all tables in one pass.

    Keys compare as text part by part; rows with a null key part are
    violations on their own.
    """
    parts = [f"_parte{i}" for i in range(max(map(len, keys.values())))]
    encoded = [
        tables[name].select(
            F.lit(name).alias("table_name"),
            *[(F.col(cols[i]) if i < len(cols) else F.lit(None)).cast("string").alias(p) for i, p in enumerate(parts)],
            reduce(lambda a, b: a | b, [F.col(k).isNull() for k in cols]).alias("_nulo"),
        )
        for name, cols in keys.items()
    ]
    per_key = reduce(DataFrame.union, encoded).groupBy("table_name", *parts, "_nulo").agg(F.count(F.lit(1)).alias("_linhas"))
    bad = F.col("_nulo") | (F.col("_linhas") > 1)
    return per_key.groupBy("table_name").agg(
        F.coalesce(F.sum(F.when(bad, F.col("_linhas"))), F.lit(0)).cast("bigint").alias("violations"),
        F.sum("_linhas").cast("bigint").alias("row_count"),
    )


def audit_references(tables: dict[str, DataFrame], references: Sequence[tuple[str, str, str, str, str]]) -> DataFrame:
    """Per reference with violations: (check, violations) for ``(check, child, column, parent, parent_key)``.

    The values of every parent key and of all columns that refer to it are
    counted together, so a value that no parent row holds shows without a
    join. Rows are counted per value on the map side first, so a common code
    travels as one row per task.

    Values compare as text within a check, which is exact for the integer and
    text codes of the warehouse.
    """
    checks: dict[tuple[str, str], list[tuple[str, str, str]]] = {}
    for check, child, column, parent, key in references:
        checks.setdefault((parent, key), []).append((check, child, column))

    def values(table: str, column: str, target: int, position: int | None) -> DataFrame:
        return tables[table].select(
            F.lit(target).alias("_alvo"),
            F.col(column).cast("string").alias("_valor"),
            F.lit(position).cast("int").alias("_posicao"),
        )

    found, names = [], []
    for target, ((parent, key), columns) in enumerate(checks.items()):
        found.append(values(parent, key, target, None))
        found += [values(child, column, target, i) for i, (_, child, column) in enumerate(columns)]
        names.append(F.array(*[F.lit(check) for check, _, _ in columns]))
    rows = [F.count_if(F.col("_posicao") == i).alias(f"_linhas{i}") for i in range(max(map(len, checks.values())))]
    per_value = (
        reduce(DataFrame.union, found)
        .filter(F.col("_valor").isNotNull())
        .groupBy("_alvo", "_valor")
        .agg(F.count_if(F.col("_posicao").isNull()).alias("_pais"), *rows)
    )
    return (
        per_value.filter(F.col("_pais") == 0)
        .select("_alvo", F.posexplode(F.array(*[f"_linhas{i}" for i in range(len(rows))])).alias("_posicao", "_linhas"))
        .filter(F.col("_linhas") > 0)
        .groupBy(F.get(F.get(F.array(*names), F.col("_alvo")), F.col("_posicao")).alias("check"))
        .agg(F.sum("_linhas").cast("bigint").alias("violations"))
    )


class IntegrityError(RuntimeError):
    """Raised when an audit finds violations."""
