"""The made-up register of ``golden.py``, worked out by hand."""

from __future__ import annotations

import datetime as dt

import pytest
from golden import golden_raw

from roadledger.plans import analytics, breakdowns
from roadledger.plans.warehouse import Warehouse


@pytest.fixture(scope="module")
def wh(spark):
    return Warehouse(golden_raw(spark))


def rows(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_fact_and_dimension_sizes(wh):
    counts = {name: df.count() for name, df in wh.tables().items()}
    assert counts["boletins"] == 5
    assert counts["boletim_logradouros"] == 7
    assert counts["veiculos"] == 2
    assert counts["envolvidos"] == 7
    assert counts["logradouro"] == 5
    assert counts["bairro"] == 3
    assert counts["categoria_veiculo"] == 2
    assert counts["severidade_envolvido"] == 2
    assert counts["tempo"] == 0


def test_conflicts_and_independent_maxima(wh):
    b11 = wh.boletins.filter("numero_boletim = 'B11'").first()
    assert b11["velocidade_permitida"] == 40
    street = wh.dimension("logradouro").filter("num_logradouro = 10").first()
    assert (street["nome_logradouro"], street["tipo_logradouro"], street["numero_bairro"]) == ("ALFA", "RUA", 2)
    assert wh.dimension("bairro").filter("numero_bairro = 2").first()["nome_bairro"] == "SÃO JOÃO"
    b3 = wh.boletins.filter("numero_boletim = 'B3'").first()
    assert b3["data_hora_boletim"] is None
    assert [r["campo"] for r in wh.quarantine.collect()] == ["velocidade_permitida"]


def test_street_ranking(wh):
    streets = wh.dimension("logradouro")
    got = analytics.top_streets(wh.boletim_logradouros, streets, wh.casualties, min_accidents=1)
    assert [tuple(r) for r in got.collect()] == [
        ("ALFA", 2, 5, 2, 40.0),
        ("BETA", 2, 4, 1, 25.0),
        ("GAMA", 1, None, None, None),
    ]
    once = analytics.top_streets(wh.boletim_logradouros, streets, wh.casualties, min_accidents=1, count_once=True)
    assert tuple(once.first()) == ("ALFA", 2, 3, 1, 33.33)
    assert analytics.top_streets(wh.boletim_logradouros, streets, wh.casualties).count() == 0


def test_driver_profile_and_share(wh):
    prof = analytics.driver_profile(wh.envolvidos, more_than=0)
    assert [tuple(r) for r in prof.collect()] == [("F", 2, 55.5), ("M", 1, 35.5)]
    exact = analytics.driver_profile(wh.envolvidos, more_than=0, exact_key=True)
    assert rows(exact, "sexo", "total_condutores_envolvidos") == [("F", 2), ("M", 2)]
    share = analytics.driver_sex_share(prof)
    assert rows(share, "sexo", "share_pct") == [("F", 66.7), ("M", 33.3)]
    assert analytics.driver_profile(wh.envolvidos).count() == 0


def test_hourly_lethality(wh):
    got = analytics.hourly_lethality(wh.boletins, wh.casualties)
    assert [tuple(r) for r in got.collect()] == [(2, 2, 1, 500.0), (8, 3, 1, 333.33)]


def test_threshold_boundaries(spark):
    df = spark.createDataFrame([("A", 49), ("B", 50)], "nome_logradouro string, total_acidentes long")
    assert [r[0] for r in df.filter("total_acidentes >= 50").collect()] == ["B"]


def test_fatal_list_keeps_mention_order(wh):
    got = analytics.fatal_accident_list(wh.boletins, wh.boletim_logradouros, wh.dimension("logradouro"), wh.casualties)
    assert rows(got, "numero_boletim", "obitos", "pessoas") == [("B1", 1, 2), ("B2", 1, 2)]
    ruas = {r["numero_boletim"]: r["ruas"] for r in got.collect()}
    assert ruas == {"B1": ["ALFA", "ALFA"], "B2": ["BETA"]}


def test_monthly_trend(wh):
    got = breakdowns.monthly_accident_trend(wh.boletins, wh.casualties)
    assert [tuple(r) for r in got.collect()] == [(dt.date(2021, 3, 1), 4, 2, 5, 2)]
