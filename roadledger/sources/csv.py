"""Reading the register's legacy CSV exports (Latin-1, positional, header per file).

A family is every file matching one glob, read as one bag of rows. The
header text is ignored and fields are named by position from a
:class:`~roadledger.model.CsvLayout`. Rows with too few or too many fields are
set aside, never silently padded or cut.

Why whole lines first: Spark's CSV reader judges a row malformed only on the
columns a query happens to select, so the same file can yield different rows
for ``count()`` and for ``select(*)``. Reading each line as one string and
parsing it with ``from_csv`` makes the verdict part of the data, identical
under any projection. (Quoted fields spanning lines are not supported.)
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadledger.model import CsvLayout

_LINE = "_linha"
_CORRUPT = "_registro_corrompido"
_NO_SEP = "\u0001"


@dataclass(frozen=True)
class CsvFamily:
    """Parsed rows (all fields as text, plus ``arquivo`` and ``data_inclusao``) and malformed lines."""

    rows: DataFrame
    malformed: DataFrame


def read_csv_family(
    spark: SparkSession,
    glob: str,
    layout: CsvLayout,
    sep: str = ";",
    encoding: str = "ISO-8859-1",
) -> CsvFamily:
    """Read every file matching ``glob`` with a positional layout.

    ``arquivo`` is the file name and ``data_inclusao`` the file's modification
    time, the moment the export entered the register. Fields stay text;
    staging converts them.
    """
    lines = (
        spark.read.schema(f"{_LINE} string")
        .option("header", True)
        .option("sep", _NO_SEP)
        .option("quote", "\u0000")
        .option("encoding", encoding)
        .csv(glob)
        .select(
            F.col(_LINE),
            F.col("_metadata.file_name").alias("arquivo"),
            F.col("_metadata.file_modification_time").cast("timestamp_ntz").alias("data_inclusao"),
        )
    )
    positional = [f"_c{i}" if name is None else name for i, name in enumerate(layout.fields)]
    ddl = ", ".join(f"`{n}` string" for n in positional) + f", `{_CORRUPT}` string"
    fields = F.from_csv(
        F.col(_LINE),
        ddl,
        {"sep": sep, "escape": '"', "mode": "PERMISSIVE", "columnNameOfCorruptRecord": _CORRUPT},
    )
    # inline() yields one row per line. As a plain column, the parsed line would be copied into every
    # later filter and conversion that names one of its fields, and parsed anew for each.
    parsed = lines.select("*", F.inline(F.array(fields)))
    named = [n for n in layout.fields if n is not None]
    rows = parsed.filter(F.col(_CORRUPT).isNull()).select(*named, "data_inclusao", "arquivo")
    malformed = parsed.filter(F.col(_CORRUPT).isNotNull()).select(
        F.col(_LINE).alias("linha"), "arquivo", "data_inclusao"
    )
    return CsvFamily(rows, malformed)


def require_rows(family: CsvFamily) -> CsvFamily:
    """Fail when the files hold lines but none parses (a wrong delimiter or layout)."""
    if family.rows.limit(1).count() == 0 and family.malformed.limit(1).count() > 0:
        raise ValueError("no line matches the declared layout; check the delimiter and the layout width")
    return family
