"""Jobs without a SQL statement of their result: checked by brute force, bounds or held-out accuracy."""

from __future__ import annotations

import random

import pandas as pd
import pytest
from pyspark.sql import functions as F

from roadledger.operators.dedup import first_per_key
from roadledger.plans import jobs
from roadledger.plans.graph import connected_components, street_cooccurrence_components
from roadledger.plans.risk import risk_features, score_reports, train_risk_model
from roadledger.plans.warehouse import Warehouse


def _union_find(edges, nodes):
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    comp = {n: find(n) for n in nodes}
    smallest = {}
    for n, r in comp.items():
        smallest[r] = min(smallest.get(r, n), n)
    return {n: smallest[comp[n]] for n in nodes}


@pytest.mark.parametrize("seed", [1, 2])
def test_components_match_union_find(spark, seed):
    rng = random.Random(seed)
    nodes = list(range(1, 301))
    edges = [(rng.choice(nodes), rng.choice(nodes)) for _ in range(180)]
    edges += [(i, i + 1) for i in range(100, 160)]  # a long chain
    edges = [(a, b) for a, b in edges if a != b]
    n_df = spark.createDataFrame([(n,) for n in nodes], "no long")
    e_df = spark.createDataFrame(edges, "u long, v long")
    got = {r["no"]: r["componente"] for r in connected_components(spark, n_df, e_df).collect()}
    assert got == _union_find(edges, nodes)


def test_street_components_on_register(spark, data_root):
    raw_dir = str(data_root / "sf0.001")
    bridge = Warehouse.from_raw(spark, raw_dir).boletim_logradouros
    got = street_cooccurrence_components(spark, bridge).toPandas()
    pdf = bridge.select("numero_boletim", "num_logradouro").filter("num_logradouro is not null").toPandas()
    edges = []
    for _, grp in pdf.groupby("numero_boletim"):
        s = sorted(set(grp["num_logradouro"]))
        edges += [(a, b) for i, a in enumerate(s) for b in s[i + 1:]]
    nodes = sorted(set(pdf["num_logradouro"]))
    expected = _union_find(edges, nodes)
    assert dict(zip(got["num_logradouro"], got["componente"])) == expected
    sizes = pd.Series(expected).value_counts()
    assert all(got["tamanho"] == got["componente"].map(sizes))


def test_first_per_key_matches_pandas(spark):
    rng = random.Random(5)
    rows = []
    for _ in range(3000):
        key = "hot" if rng.random() < 0.33 else f"k{rng.randint(0, 200)}"
        rows.append((key, rng.choice([None, 1, 2, 3]), rng.choice([None, "a", "B", "á", "b "]), rng.randint(0, 5)))
    df = spark.createDataFrame(rows, "k string, a int, b string, c int").repartition(6)
    got = {r["k"]: (r["a"], r["b"], r["c"]) for r in first_per_key(df, ["k"], ["a", "b", ("c", False)]).collect()}

    def sort_key(r):
        a, b, c = r[1], r[2], r[3]
        return (a is None, a or 0, b is None, (b or "").encode(), -c)

    expected = {}
    for r in sorted(rows, key=sort_key):
        expected.setdefault(r[0], (r[1], r[2], r[3]))
    assert got == expected


def test_approx_street_accidents_within_bounds(spark, data_root):
    raw_dir = str(data_root / "sf0.01")
    approx = {r[0]: r[1] for r in jobs.approx_street_accidents(spark, raw_dir).collect()}
    exact = {r[0]: r[1] for r in jobs.street_accident_totals(spark, raw_dir).collect()}
    assert set(approx) == set(exact)
    for name, n in exact.items():
        assert abs(approx[name] - n) <= max(2, 0.05 * n), name


def test_risk_model_learns_held_out(spark):
    # Made-up reports: deaths are far more likely at 80 km/h than at 30 km/h.
    rng = random.Random(3)
    reports, people = [], []
    for i in range(4000):
        speed = rng.choice([30, 40, 60, 80])
        rid = f"R{i}"
        reports.append((rid, None, speed, 1, 1, 1, "A01"))
        dead = rng.random() < (0.02 if speed < 60 else 0.4 if speed == 80 else 0.1)
        people.append((rid, 2 if dead else 1))
    boletins = spark.createDataFrame(
        reports,
        "numero_boletim string, data_hora_boletim timestamp_ntz, velocidade_permitida int, cod_regional int, "
        "cod_tempo int, cod_pavimento int, tipo_acidente string",
    )
    casualties = spark.createDataFrame(people, "numero_boletim string, sev int").groupBy("numero_boletim").agg(
        F.count(F.lit(1)).alias("qtd_pessoas_total"),
        F.sum(F.when(F.col("sev") == 2, 1).otherwise(0)).alias("qtd_vitimas_fatais"),
    )
    features = risk_features(boletins, casualties)
    train = features.filter(F.abs(F.hash("numero_boletim")) % 5 != 0)
    test = features.filter(F.abs(F.hash("numero_boletim")) % 5 == 0)
    scored = score_reports(train_risk_model(train), test).toPandas()
    ranks = scored["risco"].rank()
    n_pos = int((scored.obito == 1).sum())
    n_neg = len(scored) - n_pos
    auc = (ranks[scored.obito == 1].sum() - n_pos * (n_pos + 1) / 2) / (n_pos * n_neg)
    assert auc > 0.7
