"""Streaming jobs over a raw folder used as the landing folder, run until everything landed is processed.

Each job starts its stream with an available-now trigger into a fresh folder
under the checkpoint folder, waits for it to finish, and returns the table
the stream maintains.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from roadledger.session import scratch_path
from roadledger.streaming.casualties import CasualtySeries, maintain_casualty_series
from roadledger.streaming.ingest import ReportIngest, await_all, ingest_reports


def stream_report_ingest(spark: SparkSession, raw_dir: str, root: str | None = None) -> DataFrame:
    """The reports table kept by the ingest stream (first arrival wins), after all landed files."""
    root = root or scratch_path(spark, "stream-reports")
    await_all(ingest_reports(spark, raw_dir, root))
    return ReportIngest(spark, root).table()


def _series(spark: SparkSession, raw_dir: str, root: str | None) -> CasualtySeries:
    root = root or scratch_path(spark, "stream-casualties")
    maintain_casualty_series(spark, raw_dir, root).awaitTermination()
    return CasualtySeries(spark, root)


def stream_daily_casualties(spark: SparkSession, raw_dir: str, root: str | None = None) -> DataFrame:
    """The daily accidents, people and deaths series kept by the casualty stream."""
    return _series(spark, raw_dir, root).daily()


def stream_hourly_lethality(spark: SparkSession, raw_dir: str, root: str | None = None) -> DataFrame:
    """People, deaths and deaths per 1,000 by hour, kept by the casualty stream."""
    from roadledger.functions.numeric import rate

    return _series(spark, raw_dir, root).hourly().withColumn(
        "letalidade_por_mil", rate("obitos", "total_pessoas", 1000)
    ).orderBy("hora_dia")
