"""Reading the four raw record families.

Each family is one Parquet table named after it inside a raw folder
(``<raw_dir>/boletim_raw.parquet`` and so on). Reads are lazy: callers select
columns and filter, and Spark pushes both into the Parquet scan.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from roadledger.model import PEOPLE_RAW, RAW_SCHEMAS, REPORTS_RAW, STREETS_RAW, VEHICLES_RAW


def raw_path(raw_dir: str, family: str) -> str:
    return f"{raw_dir.rstrip('/')}/{family}.parquet"


def read_raw(spark: SparkSession, raw_dir: str, family: str) -> DataFrame:
    """One raw table with its declared layout, every row.

    Giving the layout up front saves a footer-reading job per family and
    fails loudly if a delivery's columns change type.
    """
    if family not in RAW_SCHEMAS:
        raise ValueError(f"unknown raw family {family!r}")
    return spark.read.schema(RAW_SCHEMAS[family]).parquet(raw_path(raw_dir, family))


@dataclass(frozen=True)
class RawFamilies:
    """The four raw families, as DataFrames of any origin (Parquet, CSV, a stream batch)."""

    reports: DataFrame
    streets: DataFrame
    vehicles: DataFrame
    people: DataFrame

    @classmethod
    def read(cls, spark: SparkSession, raw_dir: str) -> RawFamilies:
        return cls(
            reports=read_raw(spark, raw_dir, REPORTS_RAW),
            streets=read_raw(spark, raw_dir, STREETS_RAW),
            vehicles=read_raw(spark, raw_dir, VEHICLES_RAW),
            people=read_raw(spark, raw_dir, PEOPLE_RAW),
        )

    def by_family(self) -> dict[str, DataFrame]:
        return {
            REPORTS_RAW: self.reports,
            STREETS_RAW: self.streets,
            VEHICLES_RAW: self.vehicles,
            PEOPLE_RAW: self.people,
        }
