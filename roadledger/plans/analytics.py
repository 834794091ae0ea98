"""Street, neighbourhood, driver and hourly analyses over the warehouse facts.

Shape of the plans: people are first reduced to one row per report
(:func:`~roadledger.plans.warehouse.report_casualties`, combined on the map
side), then joined to street mentions or reports on the report id. Both sides
hash on that id, so each join costs one shuffle of report-sized rows, never
of people rows. Street names come from the street dimension, a table the
planner broadcasts once it has measured it small. Grouping by street name
meets one hot key (the busiest avenue); counts and sums there are combined
per map task before the shuffle, and the distinct count of reports is
planned in two stages keyed first by (name, report).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roadledger.functions.numeric import concat_key, rate, round_half_away
from roadledger.model import FATAL_SEVERITY, YES
from roadledger.operators.ranking import share_of_total, top_k


def street_mentions(bridge: DataFrame, streets: DataFrame) -> DataFrame:
    """(numero_boletim, nome_logradouro) for every mention whose street has a name.

    Mentions with a null or unknown street code, or a street with a null
    name, drop out. A report mentioning one name twice gives two rows.
    """
    names = streets.select("num_logradouro", "nome_logradouro").filter(F.col("nome_logradouro").isNotNull())
    return bridge.select("numero_boletim", "num_logradouro").join(names, "num_logradouro").select(
        "numero_boletim", "nome_logradouro"
    )


def street_accident_totals(
    bridge: DataFrame, streets: DataFrame, casualties: DataFrame, count_once: bool = False
) -> DataFrame:
    """Accidents, people, deaths and deaths per 100 people for every street name.

    ``total_acidentes`` counts distinct reports. By default a report that
    mentions one name twice adds its people twice, as a plain join would;
    ``count_once=True`` first reduces mentions to one per (report, name).
    """
    mentions = street_mentions(bridge, streets)
    if count_once:
        mentions = mentions.distinct()
        accidents = F.count(F.lit(1))
    else:
        accidents = F.count_distinct("numero_boletim")
    joined = mentions.join(casualties, "numero_boletim", "left")
    totals = joined.groupBy("nome_logradouro").agg(
        accidents.cast("bigint").alias("total_acidentes"),
        F.sum("qtd_pessoas_total").cast("bigint").alias("total_pessoas_envolvidas"),
        F.sum("qtd_vitimas_fatais").cast("bigint").alias("total_vitimas_fatais"),
    )
    return totals.withColumn("taxa_letalidade_pct", rate("total_vitimas_fatais", "total_pessoas_envolvidas", 100))


def top_streets(
    bridge: DataFrame,
    streets: DataFrame,
    casualties: DataFrame,
    min_accidents: int = 50,
    k: int = 10,
    count_once: bool = False,
) -> DataFrame:
    """The ``k`` street names with most accidents among those with at least ``min_accidents``.

    Ties go to the name that sorts first (UTF-8 bytes).
    """
    totals = street_accident_totals(bridge, streets, casualties, count_once)
    qualified = totals.filter(F.col("total_acidentes") >= min_accidents)
    return top_k(qualified, [F.col("total_acidentes").desc(), F.col("nome_logradouro").asc()], k)


def street_death_risk(totals: DataFrame) -> DataFrame:
    """Deaths per 1,000 people of every street name, as counted and drawn towards the rate of the whole city.

    ``totals`` are stored street totals that count each report once. Part of the
    difference between streets is chance, the more so the fewer people were
    involved. What chance alone would cause is taken off the spread observed
    over all streets, and the rest says how far a street's own rate can be
    trusted. Streets without people have no rate and no row.
    """
    n, d = F.col("total_pessoas_envolvidas"), F.col("total_vitimas_fatais")
    streets = totals.filter(n.isNotNull())
    names, people, deaths = streets.agg(F.count(F.lit(1)), F.sum(n), F.sum(d)).first()
    city = deaths / people if people else 0.0
    spread = (streets.agg(F.sum(n * (d / n - city) * (d / n - city))).first()[0] or 0.0) / (people or 1)
    real = max(spread - city * names / (people or 1), 0.0)
    trust = F.lit(real) / (F.lit(real) + F.lit(city) / n) if real else F.lit(0.0)
    return streets.select(
        "nome_logradouro",
        "total_acidentes",
        n.alias("total_pessoas"),
        d.alias("obitos"),
        (1000 * d / n).alias("taxa_bruta_por_mil"),
        (1000 * (F.lit(city) + trust * (d / n - city))).alias("taxa_ajustada_por_mil"),
    )


def approx_street_accidents(bridge: DataFrame, streets: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct reports per street name (HyperLogLog++), for ranking at very large scale.

    With ``rsd=0.01`` the estimate is within 5% of the exact count for all but
    vanishingly few names; small counts are exact in practice.
    """
    return (
        street_mentions(bridge, streets)
        .groupBy("nome_logradouro")
        .agg(F.approx_count_distinct("numero_boletim", rsd).cast("bigint").alias("total_acidentes_aprox"))
    )


def qualified_drivers(
    people: DataFrame, ages: tuple[int, int] = (16, 95), sexes: Sequence[str] = ("M", "F")
) -> DataFrame:
    """Drivers with a known age within ``ages`` (inclusive) and a sex in ``sexes`` (exact)."""
    return people.filter(
        (F.col("condutor") == YES)
        & F.col("idade").isNotNull()
        & F.col("idade").between(ages[0], ages[1])
        & F.col("sexo").isin(*sexes)
    )


def driver_profile(
    people: DataFrame,
    ages: tuple[int, int] = (16, 95),
    sexes: Sequence[str] = ("M", "F"),
    more_than: int = 1000,
    exact_key: bool = False,
) -> DataFrame:
    """Driver involvements and mean age by sex, for groups above ``more_than``.

    By default an involvement is the report id immediately followed by the
    person number, so report ``B1`` person 11 and report ``B11`` person 1
    count once; ``exact_key=True`` counts (report, person) pairs, which are
    unique in the people table, so it is a plain row count.
    """
    drivers = qualified_drivers(people, ages, sexes)
    if exact_key:
        involvements = F.count(F.lit(1))
    else:
        involvements = F.count_distinct(concat_key("numero_boletim", "num_envolvido"))
    profile = drivers.groupBy("sexo").agg(
        involvements.cast("bigint").alias("total_condutores_envolvidos"),
        round_half_away(F.avg("idade"), 1).alias("idade_media"),
    )
    return profile.filter(F.col("total_condutores_envolvidos") > more_than).orderBy(
        F.col("total_condutores_envolvidos").desc(), F.col("sexo").asc()
    )


def driver_sex_share(profile: DataFrame, digits: int = 1) -> DataFrame:
    """Each returned sex's percentage of the drivers in ``profile``."""
    return share_of_total(profile, "total_condutores_envolvidos", "share_pct", digits)


def hourly_lethality(reports: DataFrame, casualties: DataFrame, per: int = 1000) -> DataFrame:
    """People, deaths and deaths per ``per`` people by wall-clock hour of the accident.

    Reports without a readable time or without people drop out; empty hours give no row.
    """
    timed = reports.filter(F.col("data_hora_boletim").isNotNull()).select(
        "numero_boletim", F.hour("data_hora_boletim").cast("int").alias("hora_dia")
    )
    return (
        timed.join(casualties, "numero_boletim")
        .groupBy("hora_dia")
        .agg(
            F.sum("qtd_pessoas_total").cast("bigint").alias("total_pessoas"),
            F.sum("qtd_vitimas_fatais").cast("bigint").alias("obitos"),
        )
        .withColumn("letalidade_por_mil", rate("obitos", "total_pessoas", per))
        .orderBy("hora_dia")
    )


def neighbourhood_ranking(
    bridge: DataFrame, streets: DataFrame, neighbourhoods: DataFrame, casualties: DataFrame, k: int = 10
) -> DataFrame:
    """The ``k`` neighbourhoods with most accidents, placing each mention in its street's neighbourhood.

    A report counts once per neighbourhood however many of its streets lie there.
    """
    placed = (
        bridge.select("numero_boletim", "num_logradouro")
        .join(streets.select("num_logradouro", "numero_bairro"), "num_logradouro")
        .filter(F.col("numero_bairro").isNotNull())
        .select("numero_boletim", "numero_bairro")
        .distinct()
    )
    totals = (
        placed.join(casualties, "numero_boletim", "left")
        .groupBy("numero_bairro")
        .agg(
            F.count(F.lit(1)).cast("bigint").alias("total_acidentes"),
            F.coalesce(F.sum("qtd_pessoas_total"), F.lit(0)).cast("bigint").alias("total_pessoas"),
            F.coalesce(F.sum("qtd_vitimas_fatais"), F.lit(0)).cast("bigint").alias("total_vitimas_fatais"),
        )
    )
    best = top_k(totals, [F.col("total_acidentes").desc(), F.col("numero_bairro").asc()], k)
    return (
        best.join(neighbourhoods.select("numero_bairro", "nome_bairro"), "numero_bairro", "left")
        .select(
            "numero_bairro",
            "nome_bairro",
            "total_acidentes",
            "total_pessoas",
            "total_vitimas_fatais",
            rate("total_vitimas_fatais", "total_pessoas", 100).alias("taxa_letalidade_pct"),
        )
        .orderBy(F.col("total_acidentes").desc(), F.col("numero_bairro").asc())
    )


def street_pairs(bridge: DataFrame) -> DataFrame:
    """(numero_boletim, rua_a, rua_b): each unordered pair of distinct streets one report mentions.

    A self join on the report id: both sides hash on it once. The pairs of a
    report are the answer itself, so their number grows with the square of
    the streets per report (mention positions run 1 to 6 in the register);
    adaptive execution splits a partition that a very long report makes hot.
    """
    streets = bridge.select("numero_boletim", "num_logradouro").filter(F.col("num_logradouro").isNotNull()).distinct()
    a = streets.select("numero_boletim", F.col("num_logradouro").alias("rua_a"))
    b = streets.select("numero_boletim", F.col("num_logradouro").alias("rua_b"))
    return a.join(b, "numero_boletim").filter(F.col("rua_a") < F.col("rua_b"))


def top_intersections(bridge: DataFrame, streets: DataFrame, casualties: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` street pairs most often mentioned together, with the deaths of those reports."""
    pairs = street_pairs(bridge)
    totals = pairs.groupBy("rua_a", "rua_b").agg(F.count(F.lit(1)).cast("bigint").alias("total_acidentes"))
    best = top_k(totals, [F.col("total_acidentes").desc(), F.col("rua_a").asc(), F.col("rua_b").asc()], k)
    # Only the reports of the best pairs meet the casualties.
    best = (
        pairs.join(best, ["rua_a", "rua_b"])
        .join(casualties.select("numero_boletim", "qtd_vitimas_fatais"), "numero_boletim", "left")
        .groupBy("rua_a", "rua_b", "total_acidentes")
        .agg(F.coalesce(F.sum("qtd_vitimas_fatais"), F.lit(0)).cast("bigint").alias("total_vitimas_fatais"))
    )
    names = streets.select("num_logradouro", "nome_logradouro")
    return (
        best.join(names.withColumnRenamed("num_logradouro", "rua_a").withColumnRenamed("nome_logradouro", "nome_a"), "rua_a", "left")
        .join(names.withColumnRenamed("num_logradouro", "rua_b").withColumnRenamed("nome_logradouro", "nome_b"), "rua_b", "left")
        .select("rua_a", "rua_b", "nome_a", "nome_b", "total_acidentes", "total_vitimas_fatais")
        .orderBy(F.col("total_acidentes").desc(), "rua_a", "rua_b")
    )


def pedestrian_fatal_streets(bridge: DataFrame, streets: DataFrame, people: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` street names where most pedestrians died; a person counts once per name."""
    dead = people.filter((F.col("pedestre") == YES) & (F.col("cod_severidade") == FATAL_SEVERITY)).select(
        "numero_boletim", "num_envolvido"
    )
    names = street_mentions(bridge, streets).distinct()
    totals = (
        dead.join(names, "numero_boletim")
        .groupBy("nome_logradouro")
        .agg(
            F.count(F.lit(1)).cast("bigint").alias("pedestres_mortos"),
            F.count_distinct("numero_boletim").cast("bigint").alias("acidentes"),
        )
    )
    return top_k(totals, [F.col("pedestres_mortos").desc(), F.col("nome_logradouro").asc()], k)


def fatal_accident_list(
    reports: DataFrame, bridge: DataFrame, streets: DataFrame, casualties: DataFrame
) -> DataFrame:
    """Every report with at least one death: time, deaths, people and its street names in mention order."""
    fatal = reports.select("numero_boletim", "data_hora_boletim").join(
        casualties.filter(F.col("qtd_vitimas_fatais") >= 1), "numero_boletim"
    )
    named = (
        bridge.select("numero_boletim", "seq_logradouros", "num_logradouro")
        .join(fatal.select("numero_boletim"), "numero_boletim", "left_semi")
        .join(streets.select("num_logradouro", "nome_logradouro").filter(F.col("nome_logradouro").isNotNull()), "num_logradouro")
        .groupBy("numero_boletim")
        .agg(F.sort_array(F.collect_list(F.struct("seq_logradouros", "nome_logradouro"))).alias("_ruas"))
        .select("numero_boletim", F.col("_ruas.nome_logradouro").alias("ruas"))
    )
    return fatal.join(named, "numero_boletim", "left").select(
        "numero_boletim",
        "data_hora_boletim",
        F.col("qtd_vitimas_fatais").alias("obitos"),
        F.col("qtd_pessoas_total").alias("pessoas"),
        F.coalesce(F.col("ruas"), F.array().cast("array<string>")).alias("ruas"),
    )


def street_type_lethality(bridge: DataFrame, streets: DataFrame, casualties: DataFrame, per: int = 1000) -> DataFrame:
    """Accidents, people and deaths per ``per`` people by street type as stored (``RUA``, ``AVE``, ...).

    A report counts once per street type however many of its streets share
    it; mentions of unknown streets or streets without a type drop out.
    """
    typed = (
        bridge.select("numero_boletim", "num_logradouro")
        .join(streets.select("num_logradouro", "tipo_logradouro").filter(F.col("tipo_logradouro").isNotNull()), "num_logradouro")
        .select("numero_boletim", "tipo_logradouro")
        .distinct()
    )
    totals = typed.join(casualties, "numero_boletim", "left").groupBy("tipo_logradouro").agg(
        F.count(F.lit(1)).cast("bigint").alias("total_acidentes"),
        F.coalesce(F.sum("qtd_pessoas_total"), F.lit(0)).cast("bigint").alias("total_pessoas"),
        F.coalesce(F.sum("qtd_vitimas_fatais"), F.lit(0)).cast("bigint").alias("obitos"),
    )
    return totals.withColumn("letalidade_por_mil", rate("obitos", "total_pessoas", per))


#: Columns that results of different analyses share in one table.
RANKED_COLUMNS = {
    "grupo": "string",
    "acidentes": "bigint",
    "pessoas": "bigint",
    "obitos": "bigint",
    "taxa": "double",
    "idade_media": "double",
}


def ranked(result: DataFrame, analysis: str, order: Sequence[Column], columns: dict[str, str]) -> DataFrame:
    """An analysis's few rows in the common layout, numbered in their order; ``columns`` maps it to their own names."""
    return result.select(
        F.lit(analysis).alias("analise"),
        F.row_number().over(Window.orderBy(*order)).alias("posicao"),
        *[(F.col(columns[c]) if c in columns else F.lit(None)).cast(t).alias(c) for c, t in RANKED_COLUMNS.items()],
    )
