"""The register as it stood earlier: every version of a report, and the monthly figures of the time.

Reports and people are sent again when something about them changes. A row
counts from the moment it was included until a later one of the same key
arrives. Rows of one key and moment (or month) are first reduced to one on the
map side, so repeated deliveries of a report travel as one row per task.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roadledger.model import FATAL_SEVERITY, PEOPLE_FACT, REPORTS_FACT, FactSpec
from roadledger.operators.dedup import first_per_key

INCLUDED = "data_inclusao"


def report_version_history(staged: DataFrame) -> DataFrame:
    """One row per version of a report, numbered from 1 in ``versao``, with the period in which it was valid.

    A version begins (``valido_de``) with the first row that differs from the
    one before it, also when earlier values return, and ends (``valido_ate``,
    null for the current one) when the next begins.
    """
    columns = REPORTS_FACT.columns
    known = staged.filter(F.col("numero_boletim").isNotNull())
    rows = first_per_key(known, (*REPORTS_FACT.key, INCLUDED), REPORTS_FACT.order, (*columns, INCLUDED))
    in_time = Window.partitionBy(*REPORTS_FACT.key).orderBy(INCLUDED)
    values = F.struct(*columns)
    versions = rows.withColumn("_anterior", F.lag(values).over(in_time)).filter(~F.col("_anterior").eqNullSafe(values))
    return versions.select(
        *columns,
        F.row_number().over(in_time).alias("versao"),
        F.col(INCLUDED).alias("valido_de"),
        F.lead(INCLUDED).over(in_time).alias("valido_ate"),
    )


def _standing(staged: DataFrame, spec: FactSpec, columns: Sequence[str]) -> DataFrame:
    """The row that counted for each key of ``spec`` at the ends of the months from ``desde`` until before ``ate``."""
    known = reduce(lambda rows, key: rows.filter(F.col(key).isNotNull()), spec.key, staged)
    rows = known.withColumn("desde", F.trunc(F.col(INCLUDED).cast("date"), "month"))
    latest = first_per_key(rows, (*spec.key, "desde"), ((INCLUDED, False), *spec.order), (*spec.key, "desde", *columns))
    return latest.withColumn("ate", F.lead("desde").over(Window.partitionBy(*spec.key).orderBy("desde")))


def published_figures_history(reports: DataFrame, people: DataFrame) -> DataFrame:
    """Accidents, people and deaths by month of the accident, as known at the end of each later month.

    One row per month (``mes``) and publication (``publicacao``) at which a
    figure changed; the last row up to a date holds what was known then. Takes
    staged rows with their inclusion times.
    """
    month = F.trunc(F.col("data_hora_boletim").cast("date"), "month")
    counted = _standing(reports, REPORTS_FACT, ["data_hora_boletim"]).withColumn("mes", month)
    counted = counted.filter(F.col("mes").isNotNull()).select("numero_boletim", "mes", "desde", "ate")
    involved = (
        _standing(people, PEOPLE_FACT, ["cod_severidade"])
        .groupBy("numero_boletim", F.col("desde").alias("_desde"), F.col("ate").alias("_ate"))
        .agg(F.count(F.lit(1)).alias("pessoas"), F.count_if(F.col("cod_severidade") == FATAL_SEVERITY).alias("obitos"))
    )
    # People count while both their own row and their report's stand. least() and greatest() skip nulls.
    together = (
        counted.join(involved, "numero_boletim")
        .withColumns({"desde": F.greatest("desde", "_desde"), "ate": F.least("ate", "_ate")})
        .filter(F.col("ate").isNull() | (F.col("desde") < F.col("ate")))
        .select("mes", "desde", "ate", F.lit(0).alias("acidentes"), "pessoas", "obitos")
    )
    alone = counted.select("mes", "desde", "ate", F.lit(1).alias("acidentes"), F.lit(0).alias("pessoas"), F.lit(0).alias("obitos"))
    figures = ("acidentes", "pessoas", "obitos")
    standing = alone.unionByName(together)
    starts = standing.select("mes", F.col("desde").alias("publicacao"), *figures)
    ends = standing.filter(F.col("ate").isNotNull()).select("mes", F.col("ate").alias("publicacao"), *[-F.col(c) for c in figures])
    changes = starts.union(ends).groupBy("mes", "publicacao").agg(*[F.sum(c).alias(c) for c in figures])
    changes = changes.filter(reduce(lambda a, b: a | b, [F.col(c) != 0 for c in figures]))
    so_far = Window.partitionBy("mes").orderBy("publicacao").rowsBetween(Window.unboundedPreceding, 0)
    names = dict(zip(figures, ("total_acidentes", "total_pessoas", "obitos"), strict=True))
    return changes.select("mes", "publicacao", *[F.sum(c).over(so_far).cast("bigint").alias(n) for c, n in names.items()])


def table_changes(table: str, before: DataFrame, after: DataFrame, key: Sequence[str]) -> DataFrame:
    """Rows of ``after`` that ``before`` lacks (``incluida``) or holds with other values (``alterada``).

    ``chave`` is the key's values joined by ``/``; ``colunas`` names what differs.
    """
    others = [c for c in after.columns if c not in key]
    old = before.select(*key, F.struct(*others).alias("_antes"))
    differing = F.array_compact(F.array(*[F.when(~F.col(c).eqNullSafe(F.col(f"_antes.{c}")), F.lit(c)) for c in others]))
    new_key = F.col("_antes").isNull()
    return (
        after.join(old, list(key), "left")
        .withColumn("_colunas", differing)
        .filter(new_key | (F.size("_colunas") > 0))
        .select(
            F.lit(table).alias("table_name"),
            F.concat_ws("/", *[F.col(k).cast("string") for k in key]).alias("chave"),
            F.when(new_key, "incluida").otherwise("alterada").alias("mudanca"),
            F.when(~new_key, F.concat_ws(",", "_colunas")).alias("colunas"),
        )
    )
