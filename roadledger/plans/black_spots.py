"""Black-spot areas: places where accidents lie close together, grown from one dense position to the next.

Positions are sorted into square cells so small that all positions of a cell are
near each other. A cell with enough reports is dense without any comparison, and
all dense positions of a cell belong to one area. Only positions of different
cells are compared, and there only the outermost of the denser side: of two cells
side by side, the closest pair always has a position that is the last of its row
or column. A junction with a third of all accidents therefore costs no more
comparisons than it has distinct rows and columns of a centimetre.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roadledger.functions.numeric import conform_number
from roadledger.plans.graph import connected_components
from roadledger.session import scratch_path
from roadledger.sources.tables import read_table, write_table


def report_positions(reports: DataFrame, measured: DataFrame) -> DataFrame:
    """Every report's own coordinates and those measured at its site, in whole centimetres (``x``, ``y``).

    Missing, unreadable and zero coordinates are no positions; measurements of unknown reports don't count.
    """
    x, y = (conform_number(c, "decimal(12,2)").alias(c) for c in ("coordenada_x", "coordenada_y"))
    known = reports.select("numero_boletim")
    return (
        reports.select("numero_boletim", "coordenada_x", "coordenada_y")
        .union(measured.select("numero_boletim", x, y).join(known, "numero_boletim"))
        .filter((F.col("coordenada_x") != 0) & (F.col("coordenada_y") != 0))
        .select("numero_boletim", *[(F.col(f"coordenada_{c}") * 100).cast("bigint").alias(c) for c in ("x", "y")])
        .distinct()
    )


def _cell(x: Column, y: Column) -> Column:
    """One number per cell."""
    return x * 2**32 + y + 2**31


def _around(spots: DataFrame, side: int, reach: int) -> DataFrame:
    """``spots`` once for every other cell that can hold positions within reach (``cell``)."""
    steps = range(-math.ceil(reach / side), math.ceil(reach / side) + 1)
    gap = lambda n: max(abs(n) - 1, 0) * side + (n != 0)  # the least distance between positions n cells apart
    near = [(i, j) for i in steps for j in steps if (i or j) and gap(i) ** 2 + gap(j) ** 2 <= reach**2]
    cells = F.array(*[_cell(F.floor(F.col("x") / side) + i, F.floor(F.col("y") / side) + j) for i, j in near])
    return spots.withColumn("cell", F.explode(cells))


def _near(reach: int) -> Column:
    dx, dy = F.col("x") - F.col("other_x"), F.col("y") - F.col("other_y")
    return dx * dx + dy * dy <= reach * reach


def _outermost(spots: DataFrame) -> DataFrame:
    """The positions of a cell that are the first or last of their row or column."""
    rows, columns = Window.partitionBy("cell", "y"), Window.partitionBy("cell", "x")
    edge = [F.col("x").isin(F.min("x").over(rows), F.max("x").over(rows)), F.col("y").isin(F.min("y").over(columns), F.max("y").over(columns))]
    return spots.withColumns({"_row": edge[0], "_column": edge[1]}).filter("_row or _column").drop("_row", "_column")


def black_spot_areas(
    spark: SparkSession, reports: DataFrame, measured: DataFrame, casualties: DataFrame, metres: int = 15, min_reports: int = 5
) -> DataFrame:
    """Areas of dense positions with their bounds, distinct reports near them and deaths.

    A position is dense when at least ``min_reports`` reports lie within
    ``metres`` of it, its own included; dense positions within ``metres`` of
    each other belong to one area. A report near two areas counts in both.
    """
    folder = scratch_path(spark, "black-spots")

    def stored(df: DataFrame, name: str) -> DataFrame:
        return read_table(spark, write_table(df, f"{folder}/{name}"))

    reach = metres * 100
    side = math.isqrt(reach**2 // 2) + 1  # positions of a cell differ by less than this in x and y
    cell = _cell(F.floor(F.col("x") / side), F.floor(F.col("y") / side))
    places = stored(report_positions(reports, measured).withColumn("cell", cell), "places")
    spots = places.select("cell", "x", "y").distinct()
    others = places.withColumnsRenamed({"x": "other_x", "y": "other_y"})

    held = stored(places.groupBy("cell").agg(F.count_distinct("numero_boletim").alias("n")), "cells")
    full = spots.join(held.filter(F.col("n") >= min_reports), "cell").select("cell", "x", "y")
    # The other cells have few reports. Their positions count the reports around them, those of their own cell included.
    sparse = spots.join(held.filter(F.col("n") < min_reports), "cell").select(F.col("cell").alias("home"), "x", "y", "n")
    around = _around(sparse, side, reach).join(others, "cell").filter(_near(reach)).select("home", "x", "y", "numero_boletim")
    own = sparse.join(others.select(F.col("cell").alias("home"), "numero_boletim"), "home").select("home", "x", "y", "numero_boletim")
    busy = around.union(own).groupBy("home", "x", "y").agg(F.count_distinct("numero_boletim").alias("n")).filter(F.col("n") >= min_reports)
    dense = stored(full.union(busy.select("home", "x", "y")), "dense")

    edges = stored(_outermost(dense), "edges").withColumnsRenamed({"x": "other_x", "y": "other_y"})
    outer = edges.select(F.col("cell").alias("home"), F.col("other_x").alias("x"), F.col("other_y").alias("y"))
    links = _around(outer, side, reach).filter(F.col("home") > F.col("cell")).join(edges, "cell").filter(_near(reach))
    cells = dense.select(F.col("cell").alias("no")).distinct()
    joined = connected_components(spark, cells, links.select(F.col("home").alias("u"), F.col("cell").alias("v")).distinct())
    areas = stored(joined.select(F.col("no").alias("cell"), F.col("componente").alias("area")), "areas")

    # Reports of a cell with dense positions belong to its area; all may lie near other areas too.
    inside = places.join(areas, "cell").select("area", "numero_boletim")
    home = places.join(areas.withColumnRenamed("area", "own"), "cell", "left")
    # Only the outermost dense positions are sent to the cells around them, not every report.
    rims = edges.join(areas, "cell").select("area", F.col("other_x").alias("x"), F.col("other_y").alias("y"))
    beside = (
        _around(rims, side, reach)
        .join(home.withColumnsRenamed({"x": "other_x", "y": "other_y"}), "cell")
        .filter(F.col("own").isNull() | (F.col("own") != F.col("area")))
        .filter(_near(reach))
        .select("area", "numero_boletim")
    )
    involved = (
        inside.union(beside)
        .distinct()
        .join(casualties.select("numero_boletim", "qtd_vitimas_fatais"), "numero_boletim", "left")
        .groupBy("area")
        .agg(
            F.count(F.lit(1)).cast("bigint").alias("total_acidentes"),
            F.coalesce(F.sum("qtd_vitimas_fatais"), F.lit(0)).cast("bigint").alias("obitos"),
        )
    )
    bounds = dense.join(areas, "cell").groupBy("area").agg(
        F.min(F.struct("x", "y")).alias("first"),
        F.max("x").alias("x_max"),
        F.min("y").alias("y_min"),
        F.max("y").alias("y_max"),
        F.count(F.lit(1)).cast("bigint").alias("posicoes"),
    )
    measures = {"coordenada_x": "first.x", "coordenada_y": "first.y", "x_max": "x_max", "y_min": "y_min", "y_max": "y_max"}
    return bounds.join(involved, "area").select(
        *[(F.col(c).cast("decimal(14,0)") / 100).cast("decimal(12,2)").alias(n) for n, c in measures.items()],
        "posicoes",
        "total_acidentes",
        "obitos",
    )
