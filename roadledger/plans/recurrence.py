"""Accidents that recur: at one place over the years, or on one street within hours.

Both searches look for neighbours within a fixed reach (metres or seconds).
They join on cells as wide as that reach, so a row only meets rows of its own
and the adjacent cells, and the exact distance decides.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadledger.functions.numeric import conform_number


def wall_clock_seconds(time: str) -> Column:
    """Seconds since 1970 as a wall clock counts them, without any time zone."""
    t = F.col(time)
    days = F.datediff(t.cast("date"), F.lit("1970-01-01").cast("date")).cast("bigint")
    return days * 86400 + F.hour(t) * 3600 + F.minute(t) * 60 + F.second(t)


def secondary_accidents(reports: DataFrame, bridge: DataFrame, within: int = 7200) -> DataFrame:
    """Reports that follow another on a shared street by at most ``within`` seconds.

    One row per such report, with the number of earlier reports that qualify
    and the latest of them (ties: smallest id). Equal times do not count.
    """
    timed = reports.filter(F.col("data_hora_boletim").isNotNull()).select(
        "numero_boletim", "data_hora_boletim", wall_clock_seconds("data_hora_boletim").alias("quando")
    )
    streets = bridge.filter(F.col("num_logradouro").isNotNull()).select("numero_boletim", "num_logradouro").distinct()
    mentions = streets.join(timed, "numero_boletim").withColumn("faixa", F.floor(F.col("quando") / within))
    earlier = mentions.select(
        "num_logradouro", "faixa", F.col("numero_boletim").alias("boletim_anterior"), F.col("quando").alias("antes")
    )
    later = mentions.withColumn("faixa", F.explode(F.array(F.col("faixa"), F.col("faixa") - 1)))
    gap = F.col("quando") - F.col("antes")
    return (
        later.join(earlier, ["num_logradouro", "faixa"])
        .filter((gap > 0) & (gap <= within))
        .groupBy("numero_boletim", "data_hora_boletim", "boletim_anterior")
        .agg(F.min(gap).alias("segundos"), F.min("num_logradouro").alias("num_logradouro"))
        .groupBy("numero_boletim", "data_hora_boletim")
        .agg(
            F.min(F.struct("segundos", "boletim_anterior", "num_logradouro")).alias("ultimo"),
            F.count(F.lit(1)).alias("anteriores"),
        )
        .select(
            "numero_boletim",
            "data_hora_boletim",
            "ultimo.boletim_anterior",
            "ultimo.num_logradouro",
            "ultimo.segundos",
            "anteriores",
        )
    )


def _within(dx: Column, dy: Column, reach: int) -> Column:
    return dx * dx + dy * dy <= reach * reach


def repeat_location_reports(
    reports: DataFrame, measured: DataFrame, casualties: DataFrame, metres: int = 5, min_years: int = 2
) -> DataFrame:
    """Positions with accidents within ``metres`` of them in at least ``min_years`` calendar years.

    A report lies at its own coordinates and at every position measured for
    it; positions with a missing, unreadable or zero coordinate are ignored.
    Distances are compared in whole centimetres, so the limit itself counts.
    """
    timed = reports.filter(F.col("data_hora_boletim").isNotNull())
    facts = timed.join(casualties, "numero_boletim", "left").select(
        "numero_boletim",
        F.year("data_hora_boletim").alias("ano"),
        F.coalesce("qtd_vitimas_fatais", F.lit(0)).alias("obitos"),
    )
    x, y = (conform_number(c, "decimal(12,2)").alias(c) for c in ("coordenada_x", "coordenada_y"))
    places = (
        timed.select("numero_boletim", "coordenada_x", "coordenada_y")
        .union(measured.select("numero_boletim", x, y))
        .filter((F.col("coordenada_x") != 0) & (F.col("coordenada_y") != 0))
        .select(
            "numero_boletim",
            (F.col("coordenada_x") * 100).cast("bigint").alias("x"),
            (F.col("coordenada_y") * 100).cast("bigint").alias("y"),
        )
        .distinct()
        .join(facts, "numero_boletim")
    )
    reach = metres * 100
    # Reports of one place and year are added up before places are compared. A report with places close to each
    # other counts at the first one near a position, so its rows carry the earlier places that could be near too.
    place = F.struct("x", "y")
    own = places.groupBy("numero_boletim").agg(F.collect_list(place).alias("lugares"))
    before = F.filter("lugares", lambda q: (q < place) & _within(q.x - F.col("x"), q.y - F.col("y"), 2 * reach))
    several = own.filter(F.size("lugares") > 1)
    earlier = places.join(several, "numero_boletim", "left").withColumn(
        "antes", F.coalesce(F.array_sort(before), F.array().cast("array<struct<x:bigint,y:bigint>>"))
    )
    groups = earlier.groupBy(F.col("x").alias("outro_x"), F.col("y").alias("outro_y"), "antes", "ano").agg(
        F.count(F.lit(1)).alias("acidentes"), F.sum("obitos").alias("obitos")
    )
    spots = places.select("x", "y").distinct()
    cells = spots.withColumns({"celula_x": F.floor(F.col("x") / reach), "celula_y": F.floor(F.col("y") / reach)})
    around = cells
    for cell in ("celula_x", "celula_y"):
        around = around.withColumn(cell, F.explode(F.array(*[F.col(cell) + step for step in (-1, 0, 1)])))
    others = cells.withColumnsRenamed({"x": "outro_x", "y": "outro_y"})
    dx, dy = F.col("x") - F.col("outro_x"), F.col("y") - F.col("outro_y")
    near = around.join(others, ["celula_x", "celula_y"]).filter(_within(dx, dy, reach))
    counted_before = F.exists("antes", lambda q: _within(q.x - F.col("x"), q.y - F.col("y"), reach))
    return (
        near.select("x", "y", "outro_x", "outro_y")
        .join(groups, ["outro_x", "outro_y"])
        .filter(~counted_before)
        .groupBy("x", "y", "ano")
        .agg(F.sum("acidentes").alias("acidentes"), F.sum("obitos").alias("obitos"))
        .groupBy("x", "y")
        .agg(
            F.sum("acidentes").alias("total_acidentes"),
            F.count("ano").alias("anos"),
            F.sum("obitos").cast("bigint").alias("obitos"),
        )
        .filter(F.col("anos") >= min_years)
        .select(
            *[(F.col(c).cast("decimal(14,0)") / 100).cast("decimal(12,2)").alias(f"coordenada_{c}") for c in ("x", "y")],
            "total_acidentes",
            "anos",
            "obitos",
        )
    )
