"""The full refresh from the register's published files: four families of Latin-1 CSV exports."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadledger.model import CSV_LAYOUTS, PEOPLE_RAW, REPORTS_RAW, STREETS_RAW, VEHICLES_RAW
from roadledger.plans.warehouse import StoredWarehouse, rebuild_warehouse
from roadledger.sources.csv import read_csv_family
from roadledger.sources.raw import RawFamilies
from roadledger.sources.tables import write_table

#: How the exports of each family are named.
EXPORTS = {REPORTS_RAW: "si-bol-*", STREETS_RAW: "si-log-*", VEHICLES_RAW: "si-veic-*", PEOPLE_RAW: "si-env-*"}


def rebuild_from_csv(spark: SparkSession, folder: str, root: str) -> StoredWarehouse:
    """Builds and publishes the 17 tables under ``root`` from the exports in ``folder``.

    Lines with too few or too many fields are kept beside the tables as ``_malformadas``.
    """
    families = {
        name: read_csv_family(spark, f"{folder.rstrip('/')}/{pattern}", CSV_LAYOUTS[name])
        for name, pattern in EXPORTS.items()
    }
    rebuild_warehouse(spark, RawFamilies(*[families[name].rows for name in EXPORTS]), root)
    warehouse = StoredWarehouse(spark, root)
    malformed = [family.malformed.withColumn("familia", F.lit(name)) for name, family in families.items()]
    write_table(reduce(DataFrame.union, malformed), warehouse.path("_malformadas"))
    return warehouse


def table_sizes(tables: dict[str, DataFrame]) -> DataFrame:
    """(table_name, row_count, text_chars): rows and characters of text in each table."""
    sizes = []
    for name, df in tables.items():
        texts = [F.coalesce(F.length(column), F.lit(0)) for column, kind in df.dtypes if kind == "string"]
        chars = F.sum(reduce(lambda a, b: a + b, texts, F.lit(0)).cast("bigint"))
        sizes.append(
            df.agg(F.count(F.lit(1)).alias("row_count"), F.coalesce(chars, F.lit(0)).alias("text_chars")).select(
                F.lit(name).alias("table_name"), "row_count", "text_chars"
            )
        )
    return reduce(DataFrame.union, sizes)
