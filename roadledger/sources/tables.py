"""Stored tables: Parquet folders written once and published by marker files.

A job never deletes or overwrites what an earlier run stored. Each write goes
to a fresh folder; a table becomes visible only when a small marker file
naming that folder is created after it, so a half-written table is never read
and a failed run leaves the previous tables untouched. Readers take the
newest published folder. Markers are empty files created and listed through
the Hadoop file-system API (no Spark job); the scheme works the same on HDFS,
object stores and local disks, because it relies on nothing but creating new
files.
"""

from __future__ import annotations

import uuid
from concurrent.futures import ThreadPoolExecutor
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

MARKERS = "_publicado"


def _hadoop_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def add_marker(spark: SparkSession, folder: str, name: str) -> None:
    """Create the empty file ``folder/name``; fails if it exists. One small metadata write, no Spark job."""
    p, fs = _hadoop_path(spark, f"{folder.rstrip('/')}/{name}")
    fs.create(p, False).close()


def list_folders(spark: SparkSession, folder: str) -> list[str]:
    """Names of the sub-folders of ``folder`` (empty when it does not exist), sorted."""
    p, fs = _hadoop_path(spark, folder)
    if not fs.exists(p):
        return []
    return sorted(st.getPath().getName() for st in fs.listStatus(p) if st.isDirectory())


def list_markers(spark: SparkSession, folder: str) -> list[str]:
    """Names of the marker files in ``folder`` (empty when it does not exist), sorted."""
    p, fs = _hadoop_path(spark, folder)
    if not fs.exists(p):
        return []
    return sorted(st.getPath().getName() for st in fs.listStatus(p) if st.isFile())


def new_version() -> str:
    """A version name that sorts after every earlier one (UTC time, then a random suffix)."""
    return datetime.now(timezone.utc).strftime("%Y%m%dT%H%M%S%fZ") + "-" + uuid.uuid4().hex[:8]


def write_table(df: DataFrame, path: str) -> str:
    """Write ``df`` as Parquet into a folder that must not exist yet."""
    df.write.mode("errorifexists").parquet(path)
    return path


def write_tables(outputs: dict[str, DataFrame], paths: dict[str, str], threads: int = 8) -> None:
    """Write several tables as concurrent Spark jobs (each into a folder that must not exist yet).

    Small tables (dimensions) then share the cluster instead of queueing one after another.
    """
    with ThreadPoolExecutor(max_workers=threads) as pool:
        futures = [pool.submit(write_table, outputs[name], paths[name]) for name in outputs]
        for future in futures:
            future.result()


def read_table(spark: SparkSession, path: str) -> DataFrame:
    """Scan a stored Parquet table."""
    return spark.read.parquet(path)


def export_result(df: DataFrame, path: str, fmt: str = "parquet") -> str:
    """Hand a query result to its consumer as files (Parquet or CSV with a header)."""
    writer = df.write.mode("errorifexists")
    if fmt == "csv":
        writer.option("header", True).csv(path)
    else:
        writer.format(fmt).save(path)
    return path


def publish(spark: SparkSession, root: str, version: str) -> None:
    """Make ``version`` under ``root`` the current one by adding its marker."""
    add_marker(spark, f"{root}/{MARKERS}", version)


def published_versions(spark: SparkSession, root: str) -> list[str]:
    """Published versions under ``root``, oldest first (one small marker each)."""
    return list_markers(spark, f"{root}/{MARKERS}")


def current_version(spark: SparkSession, root: str) -> str | None:
    versions = published_versions(spark, root)
    return versions[-1] if versions else None


class BatchLog:
    """Outputs of numbered batches (micro-batches, yearly loads) under one root.

    Batch ``n`` writes each output into ``<root>/<output>/lote=<n>/tentativa=<id>``
    and then commits by adding ``<root>/_commits/<n>-<id>``. Readers see only
    committed attempts, one per batch (the first committed), so a batch that
    is retried after a failure never counts twice and a half-written attempt
    is never read.
    """

    COMMITS = "_commits"

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def committed(self) -> dict[int, str]:
        """Committed batches: batch number -> the first committed attempt."""
        chosen: dict[int, str] = {}
        for name in list_markers(self.spark, f"{self.root}/{self.COMMITS}"):
            batch, _, attempt = name.partition("-")
            n = int(batch)
            chosen[n] = min(attempt, chosen.get(n, attempt))
        return chosen

    def path(self, output: str, batch: int, attempt: str) -> str:
        return f"{self.root}/{output}/lote={batch}/tentativa={attempt}"

    def commit(self, batch: int, attempt: str) -> None:
        add_marker(self.spark, f"{self.root}/{self.COMMITS}", f"{batch}-{attempt}")

    def read(self, output: str, schema: str, batches: list[int] | None = None) -> DataFrame:
        """All committed rows of ``output`` (or of the given batches), empty with ``schema`` when none."""
        done = self.committed()
        chosen = sorted(done) if batches is None else [b for b in batches if b in done]
        paths = [self.path(output, b, done[b]) for b in chosen]
        if not paths:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(*paths)
