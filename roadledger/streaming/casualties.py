"""Daily and hourly casualty series maintained from report and people streams.

Reports and people arrive on separate streams, in any relative order and
with any lateness: a person may land years before or after their report.
Nothing is dropped for being late, so there is no watermark.

The two streams are unioned into one query, so that its checkpoint records
for every micro-batch which files of both it has taken. Each batch stores its
rows, cut down to what the figures need, beside those of earlier batches. For
the reports that a batch touches, the figures are worked out twice: from the
rows stored before, and with the new ones. The difference is added to the
series. Rows count under the same order as in the batch load, so the series
are exact whatever the micro-batch boundaries, and a report only counts once
it has arrived.

Rows and series of a batch become visible together, with one commit marker. A
batch that is run again after a failure is skipped if it was committed;
otherwise it starts from what the batches before it left.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadledger.model import FATAL_SEVERITY, PEOPLE_FACT, STAGED_PEOPLE, STAGED_REPORTS
from roadledger.operators.dedup import first_per_key
from roadledger.sources.staging import stage
from roadledger.sources.tables import BatchLog, read_table, write_table
from roadledger.streaming.sources import read_family_stream

#: A report row has no ``num_envolvido``; a person's row has no ``data_hora_boletim``.
ARRIVAL_KEY = ("numero_boletim", "num_envolvido")
#: Of the loads' orders just the columns up to the one that is needed: they already decide its value.
PERSON_ORDER = PEOPLE_FACT.order[: PEOPLE_FACT.order.index("cod_severidade") + 1]
ARRIVAL_ORDER = ("data_hora_boletim", *PERSON_ORDER)

ARRIVALS = "chegadas"
CHANGES = "variacoes"
SERIES_DAILY = "serie_diaria"
SERIES_HOURLY = "serie_horaria"
DAILY_SCHEMA = "dia date, total_acidentes bigint, total_pessoas bigint, obitos bigint"
HOURLY_SCHEMA = "hora_dia int, total_pessoas bigint, obitos bigint"


def arrivals(reports: DataFrame, people: DataFrame) -> DataFrame:
    """Conforming rows of both raw families that have a key, with the columns that decide the figures."""
    staged_reports = stage(reports, STAGED_REPORTS).rows.select("numero_boletim", "data_hora_boletim")
    staged_people = stage(people, STAGED_PEOPLE).rows.select(*ARRIVAL_KEY, *PERSON_ORDER)
    known = staged_people.filter(F.col("num_envolvido").isNotNull())
    rows = staged_reports.unionByName(known, allowMissingColumns=True)
    return rows.filter(F.col("numero_boletim").isNotNull()).select(*ARRIVAL_KEY, *ARRIVAL_ORDER)


def contributions(rows: DataFrame) -> DataFrame:
    """What each report adds to the series: (dia, hora, acidentes, pessoas, obitos), for reports with a time."""
    fatal = F.col("cod_severidade") == FATAL_SEVERITY
    return (
        first_per_key(rows, ARRIVAL_KEY, ARRIVAL_ORDER)
        .groupBy("numero_boletim")
        .agg(
            F.max("data_hora_boletim").alias("quando"),
            F.count("num_envolvido").alias("pessoas"),
            F.count_if(fatal).alias("obitos"),
        )
        .filter(F.col("quando").isNotNull())
        .select(
            F.col("quando").cast("date").alias("dia"),
            F.hour("quando").alias("hora"),
            F.lit(1).cast("bigint").alias("acidentes"),
            "pessoas",
            "obitos",
        )
    )


class CasualtySeries:
    """Daily and hourly series stored as one committed version per micro-batch under ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.log = BatchLog(spark, root)

    def _latest(self, output: str, schema: str) -> DataFrame:
        done = self.log.committed()
        if not done:
            return self.spark.createDataFrame([], schema)
        return self.log.read(output, schema, [max(done)])

    def daily(self) -> DataFrame:
        return self._latest(SERIES_DAILY, DAILY_SCHEMA)

    def hourly(self) -> DataFrame:
        return self._latest(SERIES_HOURLY, HOURLY_SCHEMA)

    def _changes(self, fresh: DataFrame, schema: str) -> DataFrame:
        """By day and hour, what the rows of a batch change in the figures of the committed batches."""
        figures = contributions(fresh)
        if self.log.committed():
            touched = fresh.select("numero_boletim").distinct()
            before = self.log.read(ARRIVALS, schema).join(touched, "numero_boletim", "left_semi")
            amounts = [(-F.col(c)).alias(c) for c in ("acidentes", "pessoas", "obitos")]
            figures = contributions(before.unionByName(fresh)).unionByName(contributions(before).select("dia", "hora", *amounts))
        return figures.groupBy("dia", "hora").agg(*[F.sum(c).alias(c) for c in ("acidentes", "pessoas", "obitos")])

    def fold_batch(self, arrived: DataFrame, batch_id: int) -> None:
        """foreachBatch body: store this batch's rows, add what they change to the series and commit both."""
        if batch_id in self.log.committed():
            return
        attempt = uuid.uuid4().hex
        path = self.log.path(ARRIVALS, batch_id, attempt)
        arrived.write.parquet(path)
        schema = ", ".join(f"{name} {kind}" for name, kind in arrived.dtypes)
        changes = self._changes(self.spark.read.schema(schema).parquet(path), schema)
        # Both series need the changes: at most one row per hour of the calendar.
        deltas = read_table(self.spark, write_table(changes, self.log.path(CHANGES, batch_id, attempt)))
        daily = (
            self.daily()
            .select("dia", F.col("total_acidentes").alias("a"), F.col("total_pessoas").alias("p"), F.col("obitos").alias("o"))
            .unionByName(deltas.select("dia", F.col("acidentes").alias("a"), F.col("pessoas").alias("p"), F.col("obitos").alias("o")))
            .groupBy("dia")
            .agg(F.sum("a").alias("total_acidentes"), F.sum("p").alias("total_pessoas"), F.sum("o").alias("obitos"))
            .filter(F.col("total_acidentes") > 0)
            .select("dia", *[F.col(c).cast("bigint") for c in ("total_acidentes", "total_pessoas", "obitos")])
        )
        hourly = (
            self.hourly()
            .select("hora_dia", F.col("total_pessoas").alias("p"), F.col("obitos").alias("o"))
            .unionByName(deltas.select(F.col("hora").alias("hora_dia"), F.col("pessoas").alias("p"), F.col("obitos").alias("o")))
            .groupBy("hora_dia")
            .agg(F.sum("p").alias("total_pessoas"), F.sum("o").alias("obitos"))
            .filter(F.col("total_pessoas") > 0)
            .select("hora_dia", *[F.col(c).cast("bigint") for c in ("total_pessoas", "obitos")])
        )
        daily.coalesce(1).write.parquet(self.log.path(SERIES_DAILY, batch_id, attempt))
        hourly.coalesce(1).write.parquet(self.log.path(SERIES_HOURLY, batch_id, attempt))
        self.log.commit(batch_id, attempt)


def maintain_casualty_series(
    spark: SparkSession,
    landing_dir: str,
    root: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
):
    """Start (or resume) the stream that keeps the daily and hourly series; returns the StreamingQuery."""
    reports = read_family_stream(spark, landing_dir, STAGED_REPORTS.family, max_files_per_trigger)
    people = read_family_stream(spark, landing_dir, STAGED_PEOPLE.family, max_files_per_trigger)
    series = CasualtySeries(spark, root)
    writer = (
        arrivals(reports, people)
        .writeStream.foreachBatch(series.fold_batch)
        .option("checkpointLocation", f"{root}/_checkpoint")
        .outputMode("append")
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()
