"""Staging: bring raw rows to their declared layout and types, setting aside what does not convert.

Raw fields keep their text exactly (no trimming, no case folding); only
columns declared numeric or temporal are converted:

* numbers that arrive as text are trimmed and converted; blank gives null, and
  a row whose non-blank text is not a number of the column's type is
  **rejected** into quarantine with the first failing field and its raw text;
* the accident time is read day first, with or without seconds, and becomes
  null when unreadable (the row is kept).

Staging is a projection plus expressions, so it fuses with the Parquet scan in
one codegen stage and needs no shuffle. ``stage`` returns the kept rows and the
quarantined rows as two DataFrames over the same lineage; together they hold
every raw row exactly once.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadledger.functions.numeric import conform_number, fails_conformance
from roadledger.functions.timestamps import parse_day_first_timestamp
from roadledger.model import (
    STAGED_PEOPLE,
    STAGED_REPORTS,
    STAGED_STREETS,
    STAGED_VEHICLES,
    StagedLayout,
)

REJECTED_FIELD = "_campo_rejeitado"
REJECTED_TEXT = "_valor_rejeitado"
RAW_TIME_TEXT = "_data_hora_texto"

QUARANTINE_COLUMNS = ("numero_boletim", "campo", "valor", "data_inclusao", "arquivo")


def conform(raw: DataFrame, layout: StagedLayout) -> DataFrame:
    """Staged columns plus lineage, the raw accident-time text and the rejection verdict.

    A column already stored with a numeric type passes unchanged; only text
    destined for a number is converted and checked, in layout order.
    """
    types = dict(raw.dtypes)
    selected: list[Column] = []
    checks: list[tuple[str, Column]] = []
    for name, target in layout.columns:
        source = types[name]
        col = F.col(name)
        if source == "string" and target == "timestamp_ntz":
            selected.append(parse_day_first_timestamp(col).alias(name))
        elif source == "string" and target != "string":
            selected.append(conform_number(col, target).alias(name))
            checks.append((name, fails_conformance(col, target)))
        elif source != target:
            selected.append(col.cast(target).alias(name))
        else:
            selected.append(col)
    lineage = [F.col(c) for c in layout.lineage if c in types]
    if checks:
        field = F.coalesce(*[F.when(bad, F.lit(name)) for name, bad in checks])
        text = F.coalesce(*[F.when(bad, F.col(name)) for name, bad in checks])
    else:
        field = F.lit(None).cast("string")
        text = F.lit(None).cast("string")
    extra = []
    if types.get("data_hora_boletim") == "string":
        extra.append(F.col("data_hora_boletim").alias(RAW_TIME_TEXT))
    return raw.select(*selected, *lineage, *extra, field.alias(REJECTED_FIELD), text.alias(REJECTED_TEXT))


@dataclass(frozen=True)
class Staged:
    """Rows that conform (``rows``) and rows set aside (``quarantine``)."""

    rows: DataFrame
    quarantine: DataFrame


def needs_conversion(raw: DataFrame, layout: StagedLayout) -> bool:
    """Whether staging changes the type of any column, or only selects columns."""
    types = dict(raw.dtypes)
    return any(types[name] != target for name, target in layout.columns)


def stage(raw: DataFrame, layout: StagedLayout, lineage: bool = False) -> Staged:
    """Kept rows with the layout's columns (plus lineage columns when asked) and quarantined rows."""
    return separate(conform(raw, layout), layout, lineage)


def separate(conformed: DataFrame, layout: StagedLayout, lineage: bool = False) -> Staged:
    """As :func:`stage`, from rows that :func:`conform` has already converted."""
    present = set(conformed.columns)
    keep_lineage = [c for c in layout.lineage if c in present] if lineage else []
    rows = conformed.filter(F.col(REJECTED_FIELD).isNull()).select(*layout.names, *keep_lineage)
    quarantine = conformed.filter(F.col(REJECTED_FIELD).isNotNull()).select(
        F.col("numero_boletim"),
        F.col(REJECTED_FIELD).alias("campo"),
        F.col(REJECTED_TEXT).alias("valor"),
        *[
            (F.col(c) if c in present else F.lit(None).cast(t)).alias(c)
            for c, t in (("data_inclusao", "timestamp_ntz"), ("arquivo", "string"))
        ],
    )
    return Staged(rows, quarantine)


def stage_reports(raw: DataFrame) -> DataFrame:
    """Conforming report rows with their 17 typed fields, ``data_inclusao`` and ``arquivo``."""
    return stage(raw, STAGED_REPORTS, lineage=True).rows


def quarantine_reports(raw: DataFrame) -> DataFrame:
    """Report rows whose speed limit or coordinates are present but not numbers."""
    return stage(raw, STAGED_REPORTS).quarantine


def stage_streets(raw: DataFrame, lineage: bool = False) -> DataFrame:
    """Street-mention rows with the eight fields the warehouse uses."""
    return stage(raw, STAGED_STREETS, lineage).rows


def stage_vehicles(raw: DataFrame, lineage: bool = False) -> DataFrame:
    """Vehicle rows with the ten fields the warehouse uses."""
    return stage(raw, STAGED_VEHICLES, lineage).rows


def stage_people(raw: DataFrame, lineage: bool = False) -> DataFrame:
    """People rows with the fourteen fields the warehouse uses."""
    return stage(raw, STAGED_PEOPLE, lineage).rows


def unreadable_times(raw: DataFrame) -> DataFrame:
    """Kept report rows whose accident-time text is present but does not parse.

    Columns: arquivo, data_hora_boletim (raw text), linhas.
    """
    conformed = conform(raw, STAGED_REPORTS)
    return (
        conformed.filter(
            F.col(REJECTED_FIELD).isNull()
            & F.col(RAW_TIME_TEXT).isNotNull()
            & F.col("data_hora_boletim").isNull()
        )
        .groupBy("arquivo", F.col(RAW_TIME_TEXT).alias("data_hora_boletim"))
        .agg(F.count(F.lit(1)).alias("linhas"))
    )
