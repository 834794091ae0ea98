"""The accident warehouse: 13 dimensions and 4 facts built from the raw families.

Build order and rules:

* **Dimensions** read *every* staged row of their family, before duplicates
  or orphans are removed, so a dimension may hold codes no fact uses.
* **boletins** keeps one row per report id; among conflicting versions the
  first by its non-key columns (ascending, nulls last) wins.
* **Child facts** (street mentions, vehicles, people) keep one row per
  composite key the same way, and only rows whose report id matches, exactly,
  a stored report.

All facts hash on the report id, which spreads well; repeated keys collapse on
the map side before any shuffle (see :func:`~roadledger.operators.dedup.first_per_key`),
and orphans are dropped after that by a join with the distinct report ids.
:class:`Warehouse` builds everything lazily, so a query touching three tables
plans only those three, and Spark reuses the shuffles that several of them
share.

:func:`rebuild_warehouse` is the full refresh: it writes all 17 tables and the
quarantine into a new version folder, audits the keys of what it wrote, and
only then publishes that version. A failed audit leaves the published tables
as they were.
"""

from __future__ import annotations

from functools import cached_property, reduce

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roadledger.model import (
    DIMENSION_BY_TABLE,
    DIMENSIONS,
    FACT_BY_TABLE,
    FATAL_SEVERITY,
    FOREIGN_KEYS,
    PEOPLE_FACT,
    PEOPLE_RAW,
    REPORT_STREETS_FACT,
    REPORTS_FACT,
    REPORTS_RAW,
    STAGED_LAYOUTS,
    STAGED_PEOPLE,
    STAGED_REPORTS,
    STAGED_STREETS,
    STAGED_VEHICLES,
    STREETS_RAW,
    VEHICLES_FACT,
    VEHICLES_RAW,
    WAREHOUSE_TABLES,
    FactSpec,
    primary_key,
)
from roadledger.operators.dedup import first_per_key
from roadledger.operators.dimensions import build_dimension
from roadledger.operators.integrity import IntegrityError, audit_keys, audit_references
from roadledger.operators.joins import drop_orphans
from roadledger.sources.raw import RawFamilies
from roadledger.sources.staging import RAW_TIME_TEXT, Staged, conform, needs_conversion, separate, stage
from roadledger.sources.tables import current_version, new_version, publish, read_table, write_table, write_tables

#: The attribute of :class:`Warehouse` with the staged rows of each family.
STAGED_AS = {
    REPORTS_RAW: "staged_reports",
    STREETS_RAW: "staged_streets",
    VEHICLES_RAW: "staged_vehicles",
    PEOPLE_RAW: "staged_people",
}


def build_fact(staged: DataFrame, spec: FactSpec, reports: DataFrame | None = None) -> DataFrame:
    """One row per key of ``spec`` from staged rows; child facts drop rows whose report is absent."""
    rows = staged.filter(reduce(lambda a, b: a & b, [F.col(k).isNotNull() for k in spec.key]))
    facts = first_per_key(rows, spec.key, spec.order, spec.columns)
    if spec.child_of_reports:
        if reports is None:
            raise ValueError(f"{spec.table} needs the loaded reports to drop orphans")
        facts = drop_orphans(facts, reports, "numero_boletim")
    return facts


def report_casualties(people: DataFrame, *more: Column) -> DataFrame:
    """Per report with at least one person: people involved and deaths (severity 2).

    Deaths come from each person's severity, never from the report's own
    fatality flag; a null severity is not a death. ``more`` adds aggregates.
    """
    return people.groupBy("numero_boletim").agg(
        F.count("num_envolvido").alias("qtd_pessoas_total"),
        F.sum(F.when(F.col("cod_severidade") == FATAL_SEVERITY, 1).otherwise(0)).cast("bigint").alias("qtd_vitimas_fatais"),
        *more,
    )


class Warehouse:
    """The 17 warehouse tables, computed lazily from raw families.

    Every attribute is a lazy DataFrame. Call :meth:`keep` before running
    several loads over the same staged rows to compute staging once.
    """

    def __init__(self, raw: RawFamilies):
        self.raw = raw
        self._kept: list[DataFrame] = []

    @classmethod
    def from_raw(cls, spark: SparkSession, raw_dir: str) -> Warehouse:
        return cls(RawFamilies.read(spark, raw_dir))

    # staging -----------------------------------------------------------------
    @cached_property
    def _reports(self) -> Staged:
        return stage(self.raw.reports, STAGED_REPORTS, lineage=True)

    @cached_property
    def staged_reports(self) -> DataFrame:
        return self._reports.rows

    @cached_property
    def quarantine(self) -> DataFrame:
        return self._reports.quarantine

    @cached_property
    def staged_streets(self) -> DataFrame:
        return stage(self.raw.streets, STAGED_STREETS).rows

    @cached_property
    def staged_vehicles(self) -> DataFrame:
        return stage(self.raw.vehicles, STAGED_VEHICLES).rows

    @cached_property
    def staged_people(self) -> DataFrame:
        return stage(self.raw.people, STAGED_PEOPLE).rows

    def staged(self, family: str) -> DataFrame:
        return getattr(self, STAGED_AS[family])

    def keep(self, level: StorageLevel = StorageLevel.DISK_ONLY) -> Warehouse:
        """Persist converted rows so that the loads reading them convert the raw files once.

        Rows are kept with their verdict, so the quarantine comes from the
        same rows. A family whose columns already have their types is not
        kept: its loads read the few columns they need from the raw table,
        which costs less than storing all of them again.

        Disk by default: staged rows are as large as the raw input, and every
        load reads them once more, so executor memory is better left to sorts
        and aggregates. A lost executor's blocks are re-staged from the raw files.
        """
        for family, layout in STAGED_LAYOUTS.items():
            raw = self.raw.by_family()[family]
            if needs_conversion(raw, layout):
                conformed = conform(raw, layout).drop(RAW_TIME_TEXT).persist(level)
                self._kept.append(conformed)
                staged = separate(conformed, layout, lineage=family == REPORTS_RAW)
                setattr(self, STAGED_AS[family], staged.rows)
                if family == REPORTS_RAW:
                    self.quarantine = staged.quarantine
        return self

    def release(self) -> None:
        for df in self._kept:
            df.unpersist()
        self._kept.clear()

    # dimensions and facts ----------------------------------------------------
    def dimension(self, table: str) -> DataFrame:
        spec = DIMENSION_BY_TABLE[table]
        return build_dimension(self.staged(spec.family), spec)

    @cached_property
    def boletins(self) -> DataFrame:
        return build_fact(self.staged_reports, REPORTS_FACT)

    @cached_property
    def boletim_logradouros(self) -> DataFrame:
        return build_fact(self.staged_streets, REPORT_STREETS_FACT, self.boletins)

    @cached_property
    def veiculos(self) -> DataFrame:
        return build_fact(self.staged_vehicles, VEHICLES_FACT, self.boletins)

    @cached_property
    def envolvidos(self) -> DataFrame:
        return build_fact(self.staged_people, PEOPLE_FACT, self.boletins)

    @cached_property
    def casualties(self) -> DataFrame:
        return report_casualties(self.envolvidos)

    def table(self, name: str) -> DataFrame:
        if name in FACT_BY_TABLE:
            return getattr(self, name)
        return self.dimension(name)

    def tables(self) -> dict[str, DataFrame]:
        return {name: self.table(name) for name in WAREHOUSE_TABLES}


class StoredWarehouse:
    """The 17 tables of one published warehouse version, read from Parquet."""

    def __init__(self, spark: SparkSession, root: str, version: str | None = None):
        self.spark = spark
        self.root = root
        self.version = version or current_version(spark, root)
        if self.version is None:
            raise FileNotFoundError(f"no published warehouse under {root}")

    def path(self, name: str) -> str:
        return f"{self.root}/{self.version}/{name}"

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.path(name))

    def dimension(self, table: str) -> DataFrame:
        """A stored dimension; same accessor as :meth:`Warehouse.dimension`, so analyses run on either."""
        return self.table(table)

    @property
    def quarantine(self) -> DataFrame:
        return read_table(self.spark, self.path("_quarentena"))

    def tables(self) -> dict[str, DataFrame]:
        return {name: self.table(name) for name in WAREHOUSE_TABLES}

    def __getattr__(self, name: str) -> DataFrame:
        if name in WAREHOUSE_TABLES:
            return self.table(name)
        raise AttributeError(name)

    @property
    def casualties(self) -> DataFrame:
        return report_casualties(self.table("envolvidos"))


def integrity_checks(tables: dict[str, DataFrame]) -> DataFrame:
    """17 primary-key and 16 foreign-key checks as (table_name, check_name, violations, row_count).

    All key checks share one shuffle and all reference checks another; every
    check appears even when it finds nothing (violations 0).
    """
    spark = next(iter(tables.values())).sparkSession
    keys = audit_keys(tables, {name: primary_key(name) for name in WAREHOUSE_TABLES})
    refs = audit_references(
        tables, [(f"{fk.child}|{fk.check_name}", fk.child, fk.column, fk.parent, fk.parent_key) for fk in FOREIGN_KEYS]
    )
    expected = spark.createDataFrame(
        [(name, "pk", name) for name in WAREHOUSE_TABLES]
        + [(fk.child, fk.check_name, f"{fk.child}|{fk.check_name}") for fk in FOREIGN_KEYS],
        "table_name string, check_name string, check string",
    )
    return (
        expected.join(keys.withColumnRenamed("violations", "_pk"), "table_name", "left")
        .join(refs.withColumnRenamed("violations", "_fk"), "check", "left")
        .select(
            "table_name",
            "check_name",
            F.coalesce(F.when(F.col("check_name") == "pk", F.col("_pk")).otherwise(F.col("_fk")), F.lit(0))
            .cast("bigint")
            .alias("violations"),
            F.when(F.col("check_name") == "pk", F.coalesce(F.col("row_count"), F.lit(0))).cast("bigint").alias("row_count"),
        )
    )


def audit_rows(tables: dict[str, DataFrame]) -> list:
    """The 33 check rows with table sizes; raises :class:`IntegrityError` on any violation."""
    rows = integrity_checks(tables).collect()
    bad = [r for r in rows if r["violations"] > 0]
    if bad:
        raise IntegrityError("; ".join(f"{r['table_name']} {r['check_name']}: {r['violations']}" for r in bad))
    return rows


def audit(spark: SparkSession, tables: dict[str, DataFrame]) -> DataFrame:
    """Run all 33 checks; raise :class:`IntegrityError` when any finds a violation.

    Returns the 33 check rows (a bounded summary) as (table_name, check_name, violations).
    """
    rows = audit_rows(tables)
    return spark.createDataFrame(
        [(r["table_name"], r["check_name"], r["violations"]) for r in rows],
        "table_name string, check_name string, violations bigint",
    )


def write_warehouse(spark: SparkSession, raw: RawFamilies, root: str, version: str) -> StoredWarehouse:
    """Write the 17 tables and the quarantine as an unpublished version under ``root``."""
    target = f"{root}/{version}"
    wh = Warehouse(raw).keep()
    try:
        # The child facts check their report ids against the stored reports instead of resolving them again.
        wh.boletins = read_table(spark, write_table(wh.boletins, f"{target}/boletins"))
        outputs = {"_quarentena": wh.quarantine, **wh.tables()}
        del outputs["boletins"]
        write_tables(outputs, {name: f"{target}/{name}" for name in outputs})
    finally:
        wh.release()
    return StoredWarehouse(spark, root, version)


def rebuild_warehouse(spark: SparkSession, raw: RawFamilies, root: str) -> DataFrame:
    """Full refresh into a new version under ``root``; publish it only if the audit passes.

    Returns (table_name, row_count) for the 17 written tables.
    """
    version = new_version()
    checks = audit_rows(write_warehouse(spark, raw, root, version).tables())
    publish(spark, root, version)
    counts = [(r["table_name"], r["row_count"]) for r in checks if r["check_name"] == "pk"]
    return spark.createDataFrame(counts, "table_name string, row_count bigint")
