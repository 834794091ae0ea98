"""Report-level breakdowns: lethality by a report attribute, time series and hot spots.

All of them start from one row per report with its casualty totals
(:func:`report_outcomes`: reports left-joined to the per-report rollup, so a
report without people counts as an accident with 0 people). That join hashes
both sides on the report id; the breakdown's own group-by is then a small
aggregate combined per map task, whose keys (a district, an hour, a day) are
few. Descriptions are attached after aggregating, joining a handful of rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadledger.functions.numeric import rate
from roadledger.functions.timestamps import iso_day_of_week, whole_days_between
from roadledger.model import FATAL_SEVERITY, YES
from roadledger.plans.warehouse import report_casualties

OUTCOMES = ("qtd_pessoas_total", "qtd_vitimas_fatais")


def report_outcomes(reports: DataFrame, casualties: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """One row per report with ``pessoas`` and ``obitos`` (0 when it has no people)."""
    cols = list(columns) if columns is not None else reports.columns
    if "numero_boletim" not in cols:
        cols = ["numero_boletim", *cols]
    return reports.select(*cols).join(casualties.select("numero_boletim", *OUTCOMES), "numero_boletim", "left").select(
        *cols,
        F.coalesce(F.col("qtd_pessoas_total"), F.lit(0)).cast("bigint").alias("pessoas"),
        F.coalesce(F.col("qtd_vitimas_fatais"), F.lit(0)).cast("bigint").alias("obitos"),
    )


def _accident_totals(fatal_count: bool = False) -> list[Column]:
    aggs = [F.count(F.lit(1)).cast("bigint").alias("total_acidentes")]
    if fatal_count:
        aggs.append(F.sum(F.when(F.col("obitos") >= 1, 1).otherwise(0)).cast("bigint").alias("acidentes_fatais"))
    aggs += [
        F.sum("pessoas").cast("bigint").alias("total_pessoas"),
        F.sum("obitos").cast("bigint").alias("obitos"),
    ]
    return aggs


def lethality_by(
    reports: DataFrame,
    casualties: DataFrame,
    key: str,
    dimension: DataFrame | None = None,
    description: str | None = None,
    per: int = 1000,
) -> DataFrame:
    """Accidents, people, deaths and deaths per ``per`` people for each value of a report column.

    A null value forms its own row. With a ``dimension`` the code's stored
    ``description`` is attached (null for a null or unknown code).
    """
    totals = report_outcomes(reports, casualties, [key]).groupBy(key).agg(*_accident_totals())
    cols = [key]
    if dimension is not None and description is not None:
        totals = totals.join(dimension.select(key, description), key, "left")
        cols.append(description)
    return totals.select(
        *cols, "total_acidentes", "total_pessoas", "obitos", rate("obitos", "total_pessoas", per).alias("letalidade_por_mil")
    )


def lethality_by_weekday_hour(reports: DataFrame, casualties: DataFrame, per: int = 1000) -> DataFrame:
    """Accidents, people and deaths by ISO day of week (1 = Monday) and hour, for a weekly heat map."""
    timed = reports.filter(F.col("data_hora_boletim").isNotNull()).select(
        "numero_boletim",
        iso_day_of_week("data_hora_boletim").alias("dia_semana"),
        F.hour("data_hora_boletim").cast("int").alias("hora_dia"),
    )
    return (
        report_outcomes(timed, casualties)
        .groupBy("dia_semana", "hora_dia")
        .agg(*_accident_totals())
        .withColumn("letalidade_por_mil", rate("obitos", "total_pessoas", per))
    )


def monthly_accident_trend(reports: DataFrame, casualties: DataFrame) -> DataFrame:
    """Accidents, fatal accidents, people and deaths per calendar month (``mes`` = its first day)."""
    timed = reports.filter(F.col("data_hora_boletim").isNotNull()).select(
        "numero_boletim", F.to_date(F.date_trunc("month", "data_hora_boletim")).alias("mes")
    )
    return (
        report_outcomes(timed, casualties)
        .groupBy("mes")
        .agg(*_accident_totals(fatal_count=True))
        .select("mes", "total_acidentes", "acidentes_fatais", "total_pessoas", "obitos")
    )


def district_yearly_trend(reports: DataFrame, casualties: DataFrame) -> DataFrame:
    """Accidents, fatal accidents and deaths per (year of the accident, district)."""
    timed = reports.filter(F.col("data_hora_boletim").isNotNull()).select(
        "numero_boletim", F.year("data_hora_boletim").cast("int").alias("ano"), "cod_regional"
    )
    return (
        report_outcomes(timed, casualties)
        .groupBy("ano", "cod_regional")
        .agg(*_accident_totals(fatal_count=True))
        .select("ano", "cod_regional", "total_acidentes", "acidentes_fatais", "obitos")
    )


def report_geo_grid(reports: DataFrame, casualties: DataFrame, cell_metres: int = 1000) -> DataFrame:
    """Accidents, fatal accidents and deaths per square grid cell of the planar coordinates.

    Reports with a missing or zero coordinate are left out. Cells are
    computed on the exact decimal values.
    """
    located = reports.filter(
        F.col("coordenada_x").isNotNull()
        & F.col("coordenada_y").isNotNull()
        & (F.col("coordenada_x") != 0)
        & (F.col("coordenada_y") != 0)
    ).select(
        "numero_boletim",
        F.floor(F.col("coordenada_x") / F.lit(cell_metres)).cast("bigint").alias("celula_x"),
        F.floor(F.col("coordenada_y") / F.lit(cell_metres)).cast("bigint").alias("celula_y"),
    )
    return (
        report_outcomes(located, casualties)
        .groupBy("celula_x", "celula_y")
        .agg(*_accident_totals(fatal_count=True))
        .select("celula_x", "celula_y", "total_acidentes", "acidentes_fatais", "obitos")
    )


def fatality_flag_consistency(reports: DataFrame, casualties: DataFrame) -> DataFrame:
    """Reports by their fatality flag and whether their people include a death."""
    return (
        report_outcomes(reports, casualties, ["indicador_fatalidade"])
        .groupBy("indicador_fatalidade", (F.col("obitos") >= 1).alias("tem_obito"))
        .agg(F.count(F.lit(1)).cast("bigint").alias("boletins"))
    )


def late_report_audit(staged_reports: DataFrame, late_days: int = 30) -> DataFrame:
    """How late report rows reach the register, per source file.

    ``atraso`` is whole days (rounded down) from the accident to inclusion.
    """
    delays = staged_reports.filter(F.col("data_hora_boletim").isNotNull()).select(
        "arquivo", whole_days_between(F.col("data_hora_boletim"), F.col("data_inclusao")).alias("atraso")
    )
    return delays.groupBy("arquivo").agg(
        F.count(F.lit(1)).cast("bigint").alias("linhas"),
        F.sum(F.when(F.col("atraso") > late_days, 1).otherwise(0)).cast("bigint").alias("atrasadas"),
        F.max("atraso").cast("bigint").alias("max_atraso_dias"),
    )


# --- people and vehicles ------------------------------------------------------


def _deaths(count_name: str) -> list[Column]:
    return [
        F.count(F.lit(1)).cast("bigint").alias(count_name),
        F.sum(F.when(F.col("cod_severidade") == FATAL_SEVERITY, 1).otherwise(0)).cast("bigint").alias("obitos"),
    ]


def road_user_lethality(people: DataFrame, per: int = 1000) -> DataFrame:
    """Deaths per ``per`` people for drivers, pedestrians, passengers and others."""
    role = (
        F.when(F.col("condutor") == YES, "condutor")
        .when(F.col("pedestre") == YES, "pedestre")
        .when(F.col("passageiro") == YES, "passageiro")
        .otherwise("outro")
    )
    return (
        people.groupBy(role.alias("papel"))
        .agg(*_deaths("pessoas"))
        .withColumn("letalidade_por_mil", rate("obitos", "pessoas", per))
    )


AGE_BANDS = ((16, 24, "16-24"), (25, 34, "25-34"), (35, 44, "35-44"), (45, 54, "45-54"), (55, 64, "55-64"), (65, None, "65+"))


def age_band(age: Column) -> Column:
    """Driver age band label; bounds inclusive."""
    expr = None
    for lo, hi, label in AGE_BANDS:
        cond = (age >= lo) if hi is None else age.between(lo, hi)
        expr = F.when(cond, label) if expr is None else expr.when(cond, label)
    return expr


def driver_age_bands(drivers: DataFrame, per: int = 1000) -> DataFrame:
    """Drivers and driver deaths by age band and sex (input: qualified drivers)."""
    return (
        drivers.groupBy(age_band(F.col("idade")).alias("faixa"), "sexo")
        .agg(*_deaths("pessoas"))
        .withColumn("letalidade_por_mil", rate("obitos", "pessoas", per))
    )


def belt_alcohol_lethality(people: DataFrame, per: int = 1000) -> DataFrame:
    """Deaths per ``per`` vehicle occupants (non-pedestrians) by seat-belt and drunkenness flags as stored."""
    occupants = people.filter(~F.coalesce(F.col("pedestre") == YES, F.lit(False)))
    return (
        occupants.groupBy("cinto_seguranca", "embriaguez")
        .agg(*_deaths("pessoas"))
        .withColumn("letalidade_por_mil", rate("obitos", "pessoas", per))
    )


def licence_class_drivers(people: DataFrame, licences: DataFrame, per: int = 1000) -> DataFrame:
    """Drivers and driver deaths per ``per`` by licence class, with the class description."""
    totals = people.filter(F.col("condutor") == YES).groupBy("categoria_habilitacao").agg(*_deaths("condutores"))
    return totals.join(
        licences.select("categoria_habilitacao", "descricao_habilitacao"), "categoria_habilitacao", "left"
    ).select(
        "categoria_habilitacao",
        "descricao_habilitacao",
        "condutores",
        "obitos",
        rate("obitos", "condutores", per).alias("letalidade_por_mil"),
    )


def approx_driver_age_quantiles(drivers: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate quartiles of driver age by sex (rank error at most 1/``accuracy``)."""
    q = F.percentile_approx("idade", [0.25, 0.5, 0.75], accuracy)
    return drivers.groupBy("sexo").agg(q.alias("_q")).select(
        "sexo", *[F.col("_q")[i].cast("int").alias(n) for i, n in enumerate(("p25", "p50", "p75"))]
    )


def vehicle_involvement(
    vehicles: DataFrame, casualties: DataFrame, code: str, dimension: DataFrame, description: str
) -> DataFrame:
    """Vehicles, accidents and fatal accidents per value of a vehicle code, with its description."""
    fatal = casualties.select("numero_boletim", (F.col("qtd_vitimas_fatais") >= 1).alias("_fatal"))
    per_report = (
        vehicles.select("numero_boletim", code)
        .groupBy(code, "numero_boletim")
        .agg(F.count(F.lit(1)).alias("_veiculos"))
        .join(fatal, "numero_boletim", "left")
    )
    totals = per_report.groupBy(code).agg(
        F.sum("_veiculos").cast("bigint").alias("veiculos"),
        F.count(F.lit(1)).cast("bigint").alias("acidentes"),
        F.sum(F.when(F.col("_fatal"), 1).otherwise(0)).cast("bigint").alias("acidentes_fatais"),
    )
    return totals.join(dimension.select(code, description), code, "left").select(
        code, description, "veiculos", "acidentes", "acidentes_fatais"
    )


def vehicle_mix_lethality(
    reports: DataFrame, vehicles: DataFrame, people: DataFrame, kinds: DataFrame, per: int = 1000
) -> DataFrame:
    """Accidents, people and deaths per ``per`` people by the set of vehicle kinds, with or without a pedestrian.

    How many vehicles of a kind took part does not matter. Every report
    counts in one row; one without vehicles has the empty set.
    """
    mixes = vehicles.groupBy("numero_boletim").agg(F.sort_array(F.collect_set("cod_especie")).alias("codigos"))
    casualties = report_casualties(people, F.max(F.col("pedestre") == YES).alias("com_pedestre"))
    totals = (
        reports.select("numero_boletim")
        .join(mixes, "numero_boletim", "left")
        .join(casualties, "numero_boletim", "left")
        .groupBy(
            F.coalesce("codigos", F.array().cast("array<int>")).alias("codigos"),
            F.coalesce("com_pedestre", F.lit(False)).alias("com_pedestre"),
        )
        .agg(
            F.count(F.lit(1)).alias("total_acidentes"),
            F.coalesce(F.sum("qtd_pessoas_total"), F.lit(0)).cast("bigint").alias("total_pessoas"),
            F.coalesce(F.sum("qtd_vitimas_fatais"), F.lit(0)).cast("bigint").alias("obitos"),
        )
    )
    named = totals.select("*", F.posexplode_outer("codigos").alias("lugar", "cod_especie")).join(
        kinds.select("cod_especie", "desc_especie"), "cod_especie", "left"
    )
    described = named.groupBy(*totals.columns).agg(
        F.sort_array(F.collect_list(F.when(F.col("lugar").isNotNull(), F.struct("lugar", "desc_especie")))).alias("nomes")
    )
    return described.select(
        F.array_join("codigos", "+").alias("especies"),
        F.col("nomes.desc_especie").alias("descricoes"),
        "com_pedestre",
        "total_acidentes",
        "total_pessoas",
        "obitos",
        rate("obitos", "total_pessoas", per).alias("letalidade_por_mil"),
    )
