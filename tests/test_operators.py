from __future__ import annotations

from pyspark.sql import functions as F

from golden import golden_raw
from roadledger.operators.integrity import audit_keys, audit_references
from roadledger.operators.joins import drop_orphans, insert_if_absent, without_match
from roadledger.operators.ranking import share_of_total, top_k
from roadledger.plans.warehouse import Warehouse


def test_insert_if_absent_keeps_stored_rows(spark):
    stored = spark.createDataFrame([("B1", 60)], "numero_boletim string, velocidade_permitida int")
    batch = spark.createDataFrame([("B1", 40), ("B2", 30)], "numero_boletim string, velocidade_permitida int")
    added = insert_if_absent(stored, batch, ["numero_boletim"])
    assert [tuple(r) for r in added.collect()] == [("B2", 30)]
    table = stored.unionByName(added)
    assert sorted(tuple(r) for r in table.collect()) == [("B1", 60), ("B2", 30)]
    again = insert_if_absent(table, batch, ["numero_boletim"])
    assert again.count() == 0


def test_orphans_compare_ids_exactly(spark):
    parents = spark.createDataFrame([("B1",), ("B1",), ("B2",)], "numero_boletim string")
    child = spark.createDataFrame([("B1", 1), ("B1 ", 1), ("b2", 1), ("B2", 2), (None, 3)], "numero_boletim string, n int")
    kept = sorted(tuple(r) for r in drop_orphans(child, parents).collect())
    assert kept == [("B1", 1), ("B2", 2)]
    lost = sorted((r[0] or "", r[1]) for r in without_match(child, parents, ["numero_boletim"]).collect())
    assert lost == [("", 3), ("B1 ", 1), ("b2", 1)]


def test_share_and_top_k(spark):
    df = spark.createDataFrame([("F", 2), ("M", 1)], "sexo string, n long")
    assert sorted(tuple(r) for r in share_of_total(df, "n", "pct").collect()) == [("F", 2, 66.7), ("M", 1, 33.3)]
    ties = spark.createDataFrame([("B", 5), ("A", 5), ("C", 7)], "nome string, n long")
    best = top_k(ties, [F.col("n").desc(), F.col("nome").asc()], 2)
    assert [r["nome"] for r in best.collect()] == ["C", "A"]


def test_references_to_one_parent_are_audited_apart(spark):
    tables = {
        "boletins": spark.createDataFrame([("B1", 1), ("B2", 7), ("B3", None)], "numero_boletim string, cod_tempo int"),
        "veiculos": spark.createDataFrame([("B1",), ("B9",), ("B9",), (None,)], "numero_boletim string"),
        "envolvidos": spark.createDataFrame([("B2",), ("B8",)], "numero_boletim string"),
        "tempo": spark.createDataFrame([(1,), (2,)], "cod_tempo int"),
    }
    references = [
        ("v", "veiculos", "numero_boletim", "boletins", "numero_boletim"),
        ("t", "boletins", "cod_tempo", "tempo", "cod_tempo"),
        ("e", "envolvidos", "numero_boletim", "boletins", "numero_boletim"),
    ]
    found = audit_references(tables, references)
    assert sorted(tuple(r) for r in found.collect()) == [("e", 1), ("t", 1), ("v", 2)]
    # Values and known keys are counted together, so no side is sorted for a join.
    assert "Join" not in found._jdf.queryExecution().optimizedPlan().toString()


def test_keys_are_audited_part_by_part(spark):
    tables = {
        "a": spark.createDataFrame([("B1", 11), ("B11", 1), ("B1", 11), (None, 1)], "id string, n int"),
        "b": spark.createDataFrame([(1,), (2,)], "codigo int"),
    }
    found = audit_keys(tables, {"a": ("id", "n"), "b": ("codigo",)})
    assert sorted(tuple(r) for r in found.collect()) == [("a", 3, 4), ("b", 0, 2)]


def test_only_converted_rows_are_kept(spark):
    def plan(df):
        return df._jdf.queryExecution().optimizedPlan().toString()

    wh = Warehouse(golden_raw(spark)).keep()
    try:
        assert "InMemoryRelation" in plan(wh.staged_reports) and "InMemoryRelation" in plan(wh.quarantine)
        assert "InMemoryRelation" not in plan(wh.staged_streets)
    finally:
        wh.release()
