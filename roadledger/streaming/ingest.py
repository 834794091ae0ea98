"""Streaming ingest of report rows into the reports table: first arrival wins.

Rows are staged exactly like the batch load. Two queries read the landing
folder:

* the **reports** query drops rows without an id and keeps, per report id in
  Spark's checkpointed state store, the first-arrived conforming row
  (earliest ``data_inclusao``, ties by the stored columns, nulls last) as a
  streaming aggregate in update mode. Each micro-batch therefore costs in
  proportion to the batch, not to the table, and emits only the ids whose
  row changed (new ids, or a same-instant tie won by another version);
* the **quarantine** query appends the rows whose numbers do not convert.

"Keep the minimum under one total order" does not depend on how rows are
grouped, so the final table is the same for any micro-batch sizes. Each
micro-batch's output goes to a fresh attempt folder and becomes visible with
a commit marker (:class:`~roadledger.sources.tables.BatchLog`); a batch
re-run after a crash writes a new attempt, and readers use only the first
committed one. The reports table is the latest row per id over the
committed outputs.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roadledger.model import REPORTS_FACT, STAGED_REPORTS
from roadledger.operators.dedup import first_per_key
from roadledger.sources.staging import stage
from roadledger.sources.tables import BatchLog
from roadledger.streaming.sources import read_family_stream

STORED_COLUMNS = (*REPORTS_FACT.columns, "data_inclusao")
FIRST_ARRIVAL = ("data_inclusao", *REPORTS_FACT.order)
REPORTS = "boletins"
QUARANTINE = "_quarentena"


def _schema(df: DataFrame) -> str:
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in df.schema.fields)


def first_arrival(rows: DataFrame) -> Column:
    """The first row under FIRST_ARRIVAL as a struct minimum (nulls last via leading null flags)."""
    fields = []
    for i, name in enumerate(FIRST_ARRIVAL):
        fields += [F.col(name).isNull().alias(f"_n{i}"), F.col(name).alias(f"_o{i}")]
    payload = [F.col(c).alias(c) for c in STORED_COLUMNS if c not in REPORTS_FACT.key]
    return F.min(F.struct(*fields, *payload))


class ReportIngest:
    """The reports table kept by a stream, stored as committed batch outputs under ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self.log = BatchLog(spark, f"{root}/boletins")
        self.quarantine_log = BatchLog(spark, f"{root}/quarentena")
        empty = stage(spark.createDataFrame([], self._raw_schema()), STAGED_REPORTS, lineage=True)
        self.reports_schema = _schema(empty.rows.select(*STORED_COLUMNS))
        self.quarantine_schema = _schema(empty.quarantine)

    @staticmethod
    def _raw_schema() -> str:
        text = ("velocidade_permitida", "coordenada_x", "coordenada_y", "data_hora_boletim")
        cols = [f"`{name}` {'string' if name in text else sql_type}" for name, sql_type in STAGED_REPORTS.columns]
        return ", ".join(cols + ["data_inclusao timestamp_ntz", "arquivo string"])

    def stored_versions(self) -> DataFrame:
        return self.log.read(REPORTS, self.reports_schema)

    def table(self) -> DataFrame:
        """The reports table: per id, the first-arrived conforming row (12 stored columns)."""
        return first_per_key(self.stored_versions(), REPORTS_FACT.key, FIRST_ARRIVAL, REPORTS_FACT.columns)

    def quarantine(self) -> DataFrame:
        return self.quarantine_log.read(QUARANTINE, self.quarantine_schema)

    def write_changed(self, changed: DataFrame, batch_id: int) -> None:
        """foreachBatch body of the reports query: append the ids whose first row changed."""
        if batch_id in self.log.committed():
            return
        attempt = uuid.uuid4().hex
        changed.write.parquet(self.log.path(REPORTS, batch_id, attempt))
        self.log.commit(batch_id, attempt)

    def write_quarantine(self, rejected: DataFrame, batch_id: int) -> None:
        """foreachBatch body of the quarantine query: append this batch's rejected rows."""
        if batch_id in self.quarantine_log.committed():
            return
        attempt = uuid.uuid4().hex
        rejected.write.parquet(self.quarantine_log.path(QUARANTINE, batch_id, attempt))
        self.quarantine_log.commit(batch_id, attempt)


def changed_first_rows(stream: DataFrame) -> DataFrame:
    """Streaming aggregate: per report id, its first-arrived conforming row (update mode emits changes)."""
    rows = stage(stream, STAGED_REPORTS, lineage=True).rows.filter(F.col("numero_boletim").isNotNull())
    best = rows.groupBy(*REPORTS_FACT.key).agg(first_arrival(rows).alias("_best"))
    return best.select(
        *REPORTS_FACT.key, *[F.col(f"_best.{c}").alias(c) for c in STORED_COLUMNS if c not in REPORTS_FACT.key]
    )


def ingest_reports(
    spark: SparkSession,
    landing_dir: str,
    root: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
):
    """Start (or resume) the report and quarantine streams; returns the two StreamingQuery objects."""
    ingest = ReportIngest(spark, root)

    def start(df: DataFrame, sink, name: str, mode: str):
        writer = df.writeStream.foreachBatch(sink).outputMode(mode).option("checkpointLocation", f"{root}/_checkpoint/{name}")
        writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
        return writer.start()

    reports = read_family_stream(spark, landing_dir, STAGED_REPORTS.family, max_files_per_trigger)
    rejected = stage(
        read_family_stream(spark, landing_dir, STAGED_REPORTS.family, max_files_per_trigger), STAGED_REPORTS
    ).quarantine
    return (
        start(changed_first_rows(reports), ingest.write_changed, "boletins", "update"),
        start(rejected, ingest.write_quarantine, "quarentena", "append"),
    )


def await_all(queries) -> None:
    for q in queries:
        q.awaitTermination()
