"""Data-quality audits of the raw families and of the built warehouse.

They answer the questions a load raises: how many raw rows repeat, which
report ids arrive in conflicting versions, how many child rows are orphans,
which codes carry several descriptions, which street names several codes
share, which dimension codes no fact uses, and whether every key and
reference holds. Each is a grouped aggregate; per-family results are unioned
so one job answers for all families.
"""

from __future__ import annotations

import sys
import unicodedata
from functools import cache, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadledger.model import (
    CHILD_FACTS,
    DIMENSIONS,
    FOREIGN_KEYS,
    RAW_FAMILIES,
    REPORTS_FACT,
)
from roadledger.operators.joins import without_match
from roadledger.plans.warehouse import Warehouse


def duplicate_summary(name: str, raw: DataFrame) -> DataFrame:
    """(tabela, linhas, linhas_distintas, repetidas) for one raw table; nulls equal nulls."""
    per_row = raw.groupBy(*raw.columns).agg(F.count(F.lit(1)).alias("_n"))
    return per_row.agg(
        F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("linhas"),
        F.count(F.lit(1)).cast("bigint").alias("linhas_distintas"),
    ).select(
        F.lit(name).alias("tabela"),
        "linhas",
        "linhas_distintas",
        (F.col("linhas") - F.col("linhas_distintas")).alias("repetidas"),
    )


def raw_duplicate_summary(raw_tables: dict[str, DataFrame]) -> DataFrame:
    """Exact repeated rows in each raw family before loading."""
    return reduce(DataFrame.unionByName, [duplicate_summary(n, df) for n, df in raw_tables.items()])


def report_key_conflicts(staged_reports: DataFrame) -> DataFrame:
    """Report ids with at least two distinct versions of the stored columns, and how many."""
    versions = (
        staged_reports.filter(F.col("numero_boletim").isNotNull()).select(*REPORTS_FACT.columns).distinct()
    )
    return (
        versions.groupBy("numero_boletim")
        .agg(F.count(F.lit(1)).cast("bigint").alias("versoes"))
        .filter(F.col("versoes") >= 2)
    )


def orphan_rows(wh: Warehouse) -> DataFrame:
    """Child rows (with a full key) whose report was never loaded, per child family."""
    counts = []
    for spec in CHILD_FACTS:
        staged = wh.staged(spec.family)
        keyed = staged.filter(reduce(lambda a, b: a & b, [F.col(k).isNotNull() for k in spec.key]))
        rows = keyed.groupBy("numero_boletim").agg(F.count(F.lit(1)).alias("linhas"))
        counts.append(
            without_match(rows, wh.boletins, ["numero_boletim"]).agg(
                F.coalesce(F.sum("linhas"), F.lit(0)).cast("bigint").alias("linhas"),
                F.count(F.lit(1)).cast("bigint").alias("boletins"),
            ).select(F.lit(spec.family).alias("tabela"), "linhas", "boletins")
        )
    return reduce(DataFrame.unionByName, counts)


def description_conflicts(wh: Warehouse) -> DataFrame:
    """Codes of all 13 dimensions whose rows carry several descriptions, with the kept one.

    Each family is read once: its rows become (dimension, code, description)
    triples for all dimensions it feeds, so the 13 checks share one two-step
    aggregate (two shuffles) instead of two shuffles each.
    """
    triples = []
    for family in RAW_FAMILIES:
        specs = [d for d in DIMENSIONS if d.family == family]
        stacked = F.explode(
            F.array(
                *[
                    F.struct(
                        F.lit(d.table).alias("dimensao"),
                        F.col(d.code).cast("string").alias("codigo"),
                        F.col(d.attributes[0][1]).alias("descricao"),
                    )
                    for d in specs
                ]
            )
        )
        triples.append(wh.staged(family).select(stacked.alias("_t")).select("_t.*"))
    rows = reduce(DataFrame.union, triples).filter(F.col("codigo").isNotNull() & F.col("descricao").isNotNull())
    return (
        rows.groupBy("dimensao", "codigo")
        .agg(F.count_distinct("descricao").cast("bigint").alias("descricoes"), F.max("descricao").alias("escolhida"))
        .filter(F.col("descricoes") >= 2)
    )


def street_name_variants(streets: DataFrame) -> DataFrame:
    """Street names the street dimension gives to more than one code."""
    return (
        streets.filter(F.col("nome_logradouro").isNotNull())
        .groupBy("nome_logradouro")
        .agg(
            F.count(F.lit(1)).cast("bigint").alias("codigos"),
            F.min("num_logradouro").cast("bigint").alias("menor_codigo"),
        )
        .filter(F.col("codigos") >= 2)
    )


def unused_dimension_codes(tables: dict[str, DataFrame]) -> DataFrame:
    """Dimension codes that no non-null referencing column of the warehouse uses.

    All dimensions' codes and all referencing values are stacked as
    (dimension, code text); the values are reduced to distinct codes before they meet the dimensions.
    """
    codes = reduce(
        DataFrame.union,
        [
            tables[d.table].select(
                F.lit(d.table).alias("dimensao"),
                F.col(d.code).cast("string").alias("codigo"),
                F.col(d.description).cast("string").alias("descricao"),
            )
            for d in DIMENSIONS
        ],
    )
    used = reduce(
        DataFrame.union,
        [
            tables[fk.child].select(F.lit(fk.parent).alias("dimensao"), F.col(fk.column).cast("string").alias("codigo"))
            for fk in FOREIGN_KEYS
            if fk.parent in {d.table for d in DIMENSIONS}
        ],
    ).filter(F.col("codigo").isNotNull())
    return without_match(codes, used, ["dimensao", "codigo"])


def quarantine_summary(quarantine: DataFrame) -> DataFrame:
    """Quarantined report rows per source file and failing field, with the distinct report ids affected."""
    return quarantine.groupBy("arquivo", "campo").agg(
        F.count(F.lit(1)).cast("bigint").alias("linhas"),
        F.count_distinct("numero_boletim").cast("bigint").alias("boletins"),
    )


@cache
def _accented_letters() -> tuple[str, str]:
    """Every character that decomposes into an ASCII letter and accents, and those letters."""
    pairs = [(chr(i), unicodedata.normalize("NFD", chr(i))[0]) for i in range(128, sys.maxunicode + 1)]
    pairs = [(accented, letter) for accented, letter in pairs if letter.isascii() and letter.isalpha()]
    return "".join(a for a, _ in pairs), "".join(b for _, b in pairs)


def short_form(text: Column) -> Column:
    """The text's letters A-Z and digits in upper case, without accents, spaces and punctuation."""
    return F.upper(F.regexp_replace(F.translate(text, *_accented_letters()), "[^A-Za-z0-9]", ""))


def street_type_variants(staged_streets: DataFrame) -> DataFrame:
    """Pairs of street types as written whose short forms are equal or one begins the other (``AV.``, ``AVE``).

    Each pair comes with the rows that hold either text and the streets written both ways.
    """
    typed = staged_streets.filter(F.col("tipo_logradouro").isNotNull())
    # Each type with every beginning of its short form, so that variants meet in an equality join.
    types = (
        typed.groupBy("tipo_logradouro")
        .agg(F.count(F.lit(1)).alias("linhas"))
        .select(F.struct("tipo_logradouro", "linhas").alias("tipo"), short_form(F.col("tipo_logradouro")).alias("curto"))
        .filter(F.col("curto") != "")
    )
    lengths = F.sequence(F.lit(1), F.length("curto"))
    beginnings = types.select(
        F.col("tipo").alias("outro"),
        F.explode(F.transform(lengths, lambda n: F.substring("curto", F.lit(1), n))).alias("curto"),
    )
    pairs = (
        types.join(beginnings, "curto")
        .filter(F.col("tipo.tipo_logradouro") != F.col("outro.tipo_logradouro"))
        .select(F.least("tipo", "outro").alias("a"), F.greatest("tipo", "outro").alias("b"))
        .distinct()
        .select(
            F.col("a.tipo_logradouro").alias("tipo_a"),
            F.col("b.tipo_logradouro").alias("tipo_b"),
            F.col("a.linhas").alias("linhas_a"),
            F.col("b.linhas").alias("linhas_b"),
        )
    )
    streets = typed.filter(F.col("num_logradouro").isNotNull()).select("tipo_logradouro", "num_logradouro").distinct()
    shared = (
        pairs.select("tipo_a", "tipo_b")
        .join(streets.withColumnRenamed("tipo_logradouro", "tipo_a"), "tipo_a")
        .join(streets.withColumnRenamed("tipo_logradouro", "tipo_b"), ["tipo_b", "num_logradouro"])
        .groupBy("tipo_a", "tipo_b")
        .agg(F.count(F.lit(1)).alias("ruas_em_comum"))
    )
    return pairs.join(shared, ["tipo_a", "tipo_b"], "left").fillna(0, ["ruas_em_comum"])
