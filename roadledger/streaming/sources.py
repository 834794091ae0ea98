"""Raw families as streams: files dropped into a landing folder, picked up in arrival order.

A family's files are those in the folder whose names start with the family
name (``boletim_raw.parquet``, ``boletim_raw-0001.parquet``, ...), and the part
files in sub-folders named so, which is how Spark stores a table. The file
source processes them in modification-time order, a bounded number per
micro-batch, and records in the query checkpoint which files it has taken, so
a restarted query neither skips nor repeats a file. The declared layout is
the stream's schema, so the query can start before the first file lands.
With ``max_files_per_trigger`` a backlog is worked off in bounded batches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from roadledger.model import RAW_SCHEMAS


def read_family_stream(
    spark: SparkSession,
    landing_dir: str,
    family: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """A streaming DataFrame over the family's Parquet files in ``landing_dir``."""
    reader = spark.readStream.schema(RAW_SCHEMAS[family]).option("pathGlobFilter", "*.parquet")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(f"{landing_dir.rstrip('/')}/{family}*")
