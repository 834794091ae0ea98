"""Full refresh, incremental and upsert loads: repeatable, restartable, validated before publishing."""

from __future__ import annotations

import os

import pytest
from compare import normalise
from pyspark.sql import functions as F
from roadledger.operators.integrity import IntegrityError
from roadledger.plans import history, warehouse
from roadledger.plans.warehouse import audit, rebuild_warehouse
from roadledger.sources.raw import RawFamilies
from roadledger.sources.tables import current_version, published_versions


@pytest.fixture(scope="module")
def raw_dir(data_root):
    return str(data_root / "sf0.001")


def test_failed_validation_keeps_published_tables(spark, raw_dir, tmp_dir, monkeypatch):
    root = os.path.join(tmp_dir, "wh")
    raw = RawFamilies.read(spark, raw_dir)
    rebuild_warehouse(spark, raw, root)
    before = current_version(spark, root)

    def failing_audit(spark, tables):
        raise IntegrityError("planted failure")

    monkeypatch.setattr(warehouse, "audit_rows", lambda tables: failing_audit(spark, tables))
    with pytest.raises(IntegrityError):
        rebuild_warehouse(spark, raw, root)
    assert current_version(spark, root) == before
    assert len(published_versions(spark, root)) == 1


def test_audit_finds_planted_violations(spark, raw_dir):
    wh = warehouse.Warehouse.from_raw(spark, raw_dir)
    tables = wh.tables()
    one = tables["boletins"].limit(1)
    tables["boletins"] = tables["boletins"].unionByName(one)  # a repeated key
    tables["veiculos"] = tables["veiculos"].unionByName(
        tables["veiculos"].limit(1).withColumn("cod_categ", F.lit(999))  # a dangling code on a repeated key
    )
    rows = {(r["table_name"], r["check_name"]): r["violations"] for r in warehouse.integrity_checks(tables).collect()}
    assert rows[("boletins", "pk")] == 2
    assert rows[("veiculos", "fk:cod_categ")] == 1
    assert rows[("veiculos", "pk")] == 2  # the planted vehicle also repeats its key
    assert sum(rows.values()) == 5
    with pytest.raises(IntegrityError):
        audit(spark, tables)


def test_late_rows_of_a_finished_year_are_loaded(spark, raw_dir, tmp_dir):
    raw = RawFamilies.read(spark, raw_dir)
    late = F.col("arquivo").contains("2016") & (F.xxhash64("numero_boletim") % 3 == 0)
    early = RawFamilies(*[df.filter(~late & F.col("arquivo").rlike("201[56]")) for df in raw.by_family().values()])
    both = RawFamilies(*[df.filter(F.col("arquivo").rlike("201[56]")) for df in raw.by_family().values()])
    first = history.incremental_load(spark, early, tmp_dir).collect()
    second = history.incremental_load(spark, both, tmp_dir)
    at_once = history.incremental_load(spark, both, f"{tmp_dir}/other")
    assert len(first) < second.count() == at_once.count() and set(first) <= set(second.collect())
    logs = [history.IncrementalWarehouse(spark, root) for root in (tmp_dir, f"{tmp_dir}/other")]
    assert sorted(logs[0].committed()) == [2015, 2016, 2016 + history.SUPPLEMENT]
    schemas = history._schemas(raw)
    for table in ("envolvidos", "veiculos", history.QUARANTINE):
        assert logs[0].table(table, schemas[table]).count() == logs[1].table(table, schemas[table]).count()


def _until(raw, year):
    """The raw rows of source files up to a year."""
    return RawFamilies(*(df.filter(history.file_year() <= year) for df in raw.by_family().values()))


def test_incremental_load_takes_later_years_on_the_same_root(spark, raw_dir, tmp_dir):
    raw = RawFamilies.read(spark, raw_dir)
    root = os.path.join(tmp_dir, "grown")
    first = history.incremental_load(spark, _until(raw, 2015), root).count()
    grown = history.incremental_load(spark, _until(raw, 2016), root)
    fresh = history.incremental_load(spark, _until(raw, 2016), os.path.join(tmp_dir, "fresh"))
    assert 0 < first < grown.count()
    assert normalise(grown.collect()) == normalise(fresh.collect())


def test_files_without_a_year_are_loaded_last(spark, raw_dir, tmp_dir):
    raw = _until(RawFamilies.read(spark, raw_dir), 2015)
    unnamed = RawFamilies(*(df.withColumn("arquivo", F.lit("export.csv")) for df in raw.by_family().values()))
    got = history.incremental_load(spark, unnamed, os.path.join(tmp_dir, "unnamed"))
    expected = history.incremental_load(spark, raw, os.path.join(tmp_dir, "named"))
    assert normalise(got.collect()) == normalise(expected.collect())


def test_corrections_for_a_merged_year_count(spark, raw_dir, tmp_dir):
    raw = RawFamilies.read(spark, raw_dir)
    root = os.path.join(tmp_dir, "corrected")
    before = history.upsert_report_corrections(spark, raw, root).collect()
    later = raw.reports.filter("numero_boletim is not null").limit(1).withColumns(
        {"data_inclusao": F.lit("2030-01-01").cast("timestamp_ntz"), "local_sinalizado": F.lit("changed")}
    )
    later = later.select(*(F.col(f.name).cast(f.dataType) for f in raw.reports.schema))
    fixed = history.upsert_report_corrections(spark, RawFamilies(later, raw.streets, raw.vehicles, raw.people), root)
    assert fixed.count() == len(before)
    assert fixed.filter("local_sinalizado = 'changed'").count() == 1
