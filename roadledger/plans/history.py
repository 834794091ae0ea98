"""Loads that keep history: year-by-year incremental loads and latest-version upserts.

**Incremental load** (:func:`incremental_load`). Raw rows are grouped into
batches by the year in their source file name and processed in ascending
year into an existing warehouse where stored rows always win: a batch only
appends fact keys not yet stored and dimension codes not yet stored, and
judges orphans against the reports stored so far (including the batch's own).

What is still to be loaded is first landed once under the root, partitioned by
batch year, so each batch reads only its own rows. A finished year that has more
raw rows than it had when it was loaded is loaded again as a supplement: stored
rows win as always, so only keys not yet stored are added.

Each batch then writes its new rows into a fresh attempt folder per table,
``<root>/<table>/lote=<batch>/tentativa=<id>``, and then adds a commit marker
naming that attempt (:class:`~roadledger.sources.tables.BatchLog`). Only committed
attempts are ever read, so a run stopped halfway leaves nothing visible;
rerunning skips finished years and resumes at the first incomplete one. Nothing
is deleted or overwritten.

**Latest-version upsert** (:class:`ReportCorrections`). A stored report is replaced
only by a version with a later ``data_inclusao`` (ties go to the first by the
stored columns). That rule is a minimum under one total order, so merging any
split of the input, in any order, into an empty or partly filled table gives
the same final table, and re-merging the same rows changes nothing.
"""

from __future__ import annotations

from collections.abc import Mapping
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadledger.model import (
    CHILD_FACTS,
    DIMENSIONS,
    RAW_FAMILIES,
    RAW_SCHEMAS,
    REPORTS_FACT,
    STAGED_LAYOUTS,
)
from roadledger.operators.dedup import first_per_key
from roadledger.operators.dimensions import build_dimension
from roadledger.operators.joins import insert_if_absent
from roadledger.plans.warehouse import build_fact
from roadledger.session import scratch_path
from roadledger.sources.raw import RawFamilies
from roadledger.sources.staging import Staged, stage
from roadledger.sources.tables import (
    BatchLog,
    list_folders,
    new_version,
    write_table,
    write_tables,
)

QUARANTINE = "_quarentena"
LANDING = "_entrada"
BATCH = "lote"


def file_year(arquivo: str = "arquivo"):
    """The four-digit year in a source file name such as ``bol-2019.csv``."""
    return F.regexp_extract(F.col(arquivo), r"(\d{4})", 1).try_cast("int")


#: Batch of the rows whose file name has no year; it is loaded after all others.
NO_YEAR_BATCH = 10**6
#: The n-th supplement of a year is the batch of that year plus n times this number.
SUPPLEMENT = 10**7
#: Raw rows of each family that a batch was given.
COUNTS, COUNTS_SCHEMA = "_linhas", "ano int, familia string, linhas bigint"


class IncrementalWarehouse:
    """A warehouse folder loaded batch by batch (batch = source-file year), one commit per batch."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.log = BatchLog(spark, root)

    def committed(self) -> dict[int, str]:
        return self.log.committed()

    def table(self, name: str, schema: str) -> DataFrame:
        """All committed rows of a table (empty with ``schema`` before the first batch)."""
        return self.log.read(name, schema)

    def loaded_rows(self) -> dict[tuple[int, str], int]:
        """Raw rows per year and family when the year was last loaded."""
        counts = self.log.read(COUNTS, COUNTS_SCHEMA).groupBy("ano", "familia").agg(F.max("linhas"))
        return {(year, family): rows for year, family, rows in counts.collect()}

    def load_batch(self, year: int, raw: RawFamilies, schemas: dict[str, str]) -> None:
        """Append the new keys and codes of one year's rows as the year's next batch, then commit it."""
        done = self.committed()
        number = year + SUPPLEMENT * sum(b % SUPPLEMENT == year for b in done)

        def stored(name: str) -> DataFrame:
            paths = [self.log.path(name, b, a) for b, a in sorted(done.items())]
            if not paths:
                return self.spark.createDataFrame([], schemas[name])
            return self.spark.read.schema(schemas[name]).parquet(*paths)

        batch = {fam: df.filter(F.col(BATCH) == year).drop(BATCH) for fam, df in raw.by_family().items()}
        staged = {fam: stage(batch[fam], STAGED_LAYOUTS[fam]) for fam in RAW_FAMILIES}
        # Eighteen outputs read the batch's staged rows; stage each family once.
        kept = [s.rows.persist() for s in staged.values()]
        staged = {fam: Staged(kept[i], s.quarantine) for i, (fam, s) in enumerate(staged.items())}
        rejected = staged[REPORTS_FACT.family].quarantine
        out: dict[str, DataFrame] = {QUARANTINE: rejected if number == year else rejected.exceptAll(stored(QUARANTINE))}
        for spec in DIMENSIONS:
            out[spec.table] = insert_if_absent(
                stored(spec.table), build_dimension(staged[spec.family].rows, spec), [spec.code]
            )
        stored_reports = stored(REPORTS_FACT.table)
        new_reports = insert_if_absent(
            stored_reports, build_fact(staged[REPORTS_FACT.family].rows, REPORTS_FACT), REPORTS_FACT.key
        )
        attempt = new_version()
        paths = {n: self.log.path(n, number, attempt) for n in (*schemas, COUNTS)}
        # Written first: the child tables then look their reports up instead of resolving them again.
        write_table(new_reports, paths[REPORTS_FACT.table])
        written = self.spark.read.schema(schemas[REPORTS_FACT.table]).parquet(paths[REPORTS_FACT.table])
        reports_so_far = stored_reports.select("numero_boletim").unionByName(written.select("numero_boletim"))
        for spec in CHILD_FACTS:
            rows = build_fact(staged[spec.family].rows, spec, reports_so_far)
            out[spec.table] = insert_if_absent(stored(spec.table), rows, spec.key)
        out[COUNTS] = _rows_by_year({fam: df.withColumn(BATCH, F.lit(year)) for fam, df in batch.items()})
        try:
            write_tables(out, {n: paths[n] for n in out})
        finally:
            for df in kept:
                df.unpersist()
        self.log.commit(number, attempt)


def _rows_by_year(families: dict[str, DataFrame]) -> DataFrame:
    """Raw rows per batch year and family."""
    named = [df.select(F.col(BATCH).cast("int").alias("ano"), F.lit(fam).alias("familia")) for fam, df in families.items()]
    return reduce(DataFrame.union, named).groupBy("ano", "familia").agg(F.count(F.lit(1)).alias("linhas"))


def _schemas(raw: RawFamilies) -> dict[str, str]:
    """Stored schemas, taken from the plans themselves so they always agree."""
    staged = {fam: stage(df.limit(0), STAGED_LAYOUTS[fam]) for fam, df in raw.by_family().items()}
    schemas = {QUARANTINE: staged[REPORTS_FACT.family].quarantine.schema.simpleString()}
    for spec in DIMENSIONS:
        schemas[spec.table] = build_dimension(staged[spec.family].rows, spec).schema.simpleString()
    reports = build_fact(staged[REPORTS_FACT.family].rows, REPORTS_FACT)
    schemas[REPORTS_FACT.table] = reports.schema.simpleString()
    for spec in CHILD_FACTS:
        schemas[spec.table] = build_fact(staged[spec.family].rows, spec, reports).schema.simpleString()
    return {k: v[len("struct<"):-1].replace(":", " ") for k, v in schemas.items()}


def land_batches(
    spark: SparkSession, raw: RawFamilies, root: str, loaded: Mapping[tuple[int, str], int] | None = None
) -> tuple[RawFamilies, list[int]]:
    """Write the rows of all years that are due once, partitioned by year; return readers and years.

    A batch's rows are found by the year inside ``arquivo``, which no file
    statistics can prune on, so filtering the raw tables once per batch would
    scan all of them for every year. Landing them first makes each batch read
    only its own partition. A year is due when it is new or has more rows of
    some family than were ``loaded`` before.
    """
    base = f"{root}/{LANDING}/{new_version()}"
    batch = F.coalesce(file_year(), F.lit(NO_YEAR_BATCH))
    frames = {fam: df.withColumn(BATCH, batch) for fam, df in raw.by_family().items()}
    if loaded:
        counts = _rows_by_year(frames).collect()  # one row per year and family
        due = {year for year, family, rows in counts if rows > loaded.get((year, family), 0)}
        frames = {fam: df.filter(F.col(BATCH).isin(list(due))) for fam, df in frames.items()}
    with ThreadPoolExecutor(max_workers=4) as pool:
        writes = [pool.submit(df.write.partitionBy(BATCH).parquet, f"{base}/{fam}") for fam, df in frames.items()]
        for write in writes:
            write.result()
    landed = {fam: spark.read.schema(df.schema).parquet(f"{base}/{fam}") for fam, df in frames.items()}
    folders = {folder for fam in frames for folder in list_folders(spark, f"{base}/{fam}") if folder.startswith(f"{BATCH}=")}
    return RawFamilies(*(landed[fam] for fam in RAW_FAMILIES)), sorted(int(f.split("=", 1)[1]) for f in folders)


def incremental_load(spark: SparkSession, raw: RawFamilies, root: str) -> DataFrame:
    """Load every year that is new or has new rows, in ascending order; return the stored reports."""
    wh = IncrementalWarehouse(spark, root)
    schemas = _schemas(raw)
    landed, years = land_batches(spark, raw, root, wh.loaded_rows())
    for year in years:
        wh.load_batch(year, landed, schemas)
    return wh.table(REPORTS_FACT.table, schemas[REPORTS_FACT.table])


def incremental_load_job(spark: SparkSession, raw_dir: str, root: str | None = None) -> DataFrame:
    """Year-by-year load of the raw folder into ``root`` (a fresh folder by default)."""
    return incremental_load(spark, RawFamilies.read(spark, raw_dir), root or scratch_path(spark, "incremental"))


# --- latest-version upsert -------------------------------------------------------------

VERSIONED_REPORT_COLUMNS = (*REPORTS_FACT.columns, "data_inclusao")
LATEST_FIRST = (("data_inclusao", False), *REPORTS_FACT.order)


def merge_latest(stored: DataFrame, updates: DataFrame) -> DataFrame:
    """Stored reports with every update applied: per id, the version with the latest inclusion."""
    cols = list(VERSIONED_REPORT_COLUMNS)
    rows = stored.select(*cols).unionByName(updates.filter(F.col("numero_boletim").isNotNull()).select(*cols))
    return first_per_key(rows, REPORTS_FACT.key, LATEST_FIRST, cols)


class ReportCorrections:
    """Reports held at their most recently included version, stored as committed batch outputs.

    A batch writes only the versions that beat what is stored for its own
    ids, so its cost follows the batch, not the table; readers take the
    latest version per id. Retried batches write a new attempt that readers
    ignore once the first is committed.
    """

    OUTPUT = "boletins"

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.log = BatchLog(spark, root)

    def versions(self, schema: str) -> DataFrame:
        return self.log.read(self.OUTPUT, schema)

    def table(self, schema: str) -> DataFrame:
        cols = list(VERSIONED_REPORT_COLUMNS)
        return first_per_key(self.versions(schema), REPORTS_FACT.key, LATEST_FIRST, cols)

    def apply(self, batch: int, updates: DataFrame) -> None:
        if batch in self.log.committed():
            return
        cols = list(VERSIONED_REPORT_COLUMNS)
        rows = updates.filter(F.col("numero_boletim").isNotNull()).select(*cols)
        schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema.fields)
        candidates = first_per_key(rows, REPORTS_FACT.key, LATEST_FIRST, cols)
        stored = self.table(schema).join(candidates.select(*REPORTS_FACT.key), list(REPORTS_FACT.key), "left_semi")
        both = candidates.withColumn("_novo", F.lit(1)).unionByName(stored.withColumn("_novo", F.lit(0)))
        winners = first_per_key(both, REPORTS_FACT.key, (*LATEST_FIRST, "_novo"), (*cols, "_novo"))
        attempt = new_version()
        winners.filter(F.col("_novo") == 1).drop("_novo").write.mode("errorifexists").parquet(
            self.log.path(self.OUTPUT, batch, attempt)
        )
        self.log.commit(batch, attempt)


def upsert_reports(spark: SparkSession, root: str, updates: DataFrame) -> DataFrame:
    """Merge ``updates`` into the reports stored under ``root`` as the next batch; return the table."""
    corrections = ReportCorrections(spark, root)
    done = corrections.log.committed()
    corrections.apply(max(done) + 1 if done else 0, updates)
    cols = updates.select(*VERSIONED_REPORT_COLUMNS).schema.fields
    return corrections.table(", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in cols))


def upsert_report_corrections(spark: SparkSession, raw: RawFamilies, root: str) -> DataFrame:
    """Apply the staged report rows as corrections to the reports stored under ``root``.

    Every run merges all rows it is given as a new batch. Rows that beat nothing
    add nothing, so running again is safe and later corrections always count.
    """
    staged = stage(raw.reports, STAGED_LAYOUTS[REPORTS_FACT.family], lineage=True).rows
    return upsert_reports(spark, root, staged)


def upsert_report_corrections_job(spark: SparkSession, raw_dir: str, root: str | None = None) -> DataFrame:
    """Each report at its most recently included version, merged into ``root``."""
    return upsert_report_corrections(spark, RawFamilies.read(spark, raw_dir), root or scratch_path(spark, "corrections"))
