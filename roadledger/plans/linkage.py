"""Links the register does not record: people to their vehicles, and addresses to positions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roadledger.functions.text import comparable
from roadledger.model import PEOPLE_FACT
from roadledger.operators.dedup import first_per_key
from roadledger.operators.joins import drop_orphans


def link_people_to_vehicles(staged_people: DataFrame, reports: DataFrame, vehicles: DataFrame, kinds: DataFrame) -> DataFrame:
    """Each person's vehicle, where only one vehicle of the accident is of the kind noted for the person.

    ``candidatos`` counts the vehicles of that kind. The vehicle's number stays
    null unless there is exactly one, its kind's code unless all have the same.
    Vehicles are counted per accident and kind before people meet them, so an
    accident with very many of both costs no pairs.
    """
    keyed = staged_people.filter(F.col("numero_boletim").isNotNull() & F.col("num_envolvido").isNotNull())
    people = first_per_key(keyed, PEOPLE_FACT.key, (*PEOPLE_FACT.order, "especie_veiculo"), (*PEOPLE_FACT.key, "especie_veiculo"))
    people = drop_orphans(people, reports).withColumn("tipo", comparable(F.col("especie_veiculo")))
    named = kinds.select("cod_especie", comparable(F.col("desc_especie")).alias("tipo")).filter(F.col("tipo").isNotNull())
    found = (
        vehicles.join(named, "cod_especie")
        .groupBy("numero_boletim", "tipo")
        .agg(
            F.count(F.lit(1)).alias("candidatos"),
            F.min("seq_veic").alias("seq_veic"),
            F.min("cod_especie").alias("cod_especie"),
            F.max("cod_especie").alias("_maior"),
        )
    )
    return people.join(found, ["numero_boletim", "tipo"], "left").select(
        "numero_boletim",
        "num_envolvido",
        F.coalesce("candidatos", F.lit(0)).cast("bigint").alias("candidatos"),
        F.when(F.col("candidatos") == 1, F.col("seq_veic")).alias("seq_veic"),
        F.when(F.col("cod_especie") == F.col("_maior"), F.col("cod_especie")).alias("cod_especie"),
    )


def _positioned() -> Column:
    return F.coalesce((F.col("coordenada_x") != 0) & (F.col("coordenada_y") != 0), F.lit(False))


def locate_reports_by_address(reports: DataFrame, mentions: DataFrame) -> DataFrame:
    """For every report without coordinates the position of the nearest house number on one of its streets.

    Ties go to the smallest report id, then to the smallest street code. The
    search runs over the distinct house numbers of a street, so a street with a
    tenth of all accidents is no larger than its numbering.
    """
    text = F.trim("numero_imovel")
    addresses = (
        mentions.filter(F.col("num_logradouro").isNotNull() & text.rlike(r"\A[0-9]{1,9}\z"))
        .select("numero_boletim", "num_logradouro", text.cast("bigint").alias("numero"))
        .distinct()
    )
    located = reports.select("numero_boletim", _positioned().alias("tem_posicao"))
    addresses = addresses.join(located, "numero_boletim")
    # Per house number: the first located report there, and whether an unlocated one asks for it.
    numbers = addresses.groupBy("num_logradouro", "numero").agg(
        F.min(F.when(F.col("tem_posicao"), F.col("numero_boletim"))).alias("boletim_origem"),
        F.bool_or(~F.col("tem_posicao")).alias("procurado"),
    )
    street = Window.partitionBy("num_logradouro").orderBy("numero")
    source = F.when(F.col("boletim_origem").isNotNull(), F.struct("numero", "boletim_origem"))
    below = F.last(source, ignorenulls=True).over(street.rowsBetween(Window.unboundedPreceding, 0))
    above = F.last(source, ignorenulls=True).over(street.orderBy(F.desc("numero")).rowsBetween(Window.unboundedPreceding, 0))

    def distance(side: str) -> Column:
        gap = F.abs(F.col("numero") - F.col(f"{side}.numero")).alias("diferenca")
        return F.when(F.col(side).isNotNull(), F.struct(gap, F.col(f"{side}.boletim_origem").alias("boletim_origem"), "num_logradouro"))

    nearest = (
        numbers.withColumns({"abaixo": below, "acima": above})
        .filter("procurado")
        .select("num_logradouro", "numero", F.least(distance("abaixo"), distance("acima")).alias("fonte"))
    )
    chosen = (
        addresses.filter(~F.col("tem_posicao"))
        .join(nearest, ["num_logradouro", "numero"])
        .groupBy("numero_boletim")
        .agg(F.min("fonte").alias("fonte"))
        .select("numero_boletim", "fonte.*")
    )
    positions = reports.select(F.col("numero_boletim").alias("boletim_origem"), "coordenada_x", "coordenada_y")
    return (
        reports.filter(~_positioned())
        .select("numero_boletim")
        .join(chosen.join(positions, "boletim_origem"), "numero_boletim", "left")
        .select("numero_boletim", "coordenada_x", "coordenada_y", "boletim_origem", "num_logradouro", "diferenca")
    )
