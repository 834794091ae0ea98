"""Driver profiles, age bands and the street ranking counted by hand over the stored facts."""

from __future__ import annotations

from collections import Counter, defaultdict
from decimal import ROUND_HALF_UP, Decimal

import pytest

from roadledger.plans import jobs
from roadledger.plans.warehouse import Warehouse


@pytest.fixture(scope="module")
def case(spark, data_root):
    raw_dir = str(data_root / "sf0.01")
    return raw_dir, Warehouse.from_raw(spark, raw_dir)


def rounded(value: Decimal, digits: int) -> float:
    return float(value.quantize(Decimal(1).scaleb(-digits), ROUND_HALF_UP))


@pytest.fixture(scope="module")
def drivers(case):
    return [p for p in case[1].envolvidos.collect() if p.condutor == "S" and p.sexo in ("M", "F") and 16 <= (p.idade or 0) <= 95]


def test_driver_profiles(spark, case, drivers):
    ages = defaultdict(list)
    for p in drivers:
        ages[p.sexo].append(p.idade)
    mean = {sex: rounded(Decimal(sum(a)) / len(a), 1) for sex, a in ages.items()}
    exact = {(sex, len(a), mean[sex]) for sex, a in ages.items() if len(a) > 1000}
    assert {tuple(r) for r in jobs.driver_profile_exact(spark, case[0]).collect()} == exact and exact
    joined = Counter(sex for _, sex in {(f"{p.numero_boletim}{p.num_envolvido}", p.sexo) for p in drivers})
    large = {sex: n for sex, n in joined.items() if n > 1000}
    shares = {(sex, n, mean[sex], rounded(Decimal(100 * n) / sum(large.values()), 1)) for sex, n in large.items()}
    assert {tuple(r) for r in jobs.driver_sex_share(spark, case[0]).collect()} == shares


def test_driver_age_bands(spark, case, drivers):
    first = {16: "16-24", 25: "25-34", 35: "35-44", 45: "45-54", 55: "55-64", 65: "65+"}
    counts = defaultdict(lambda: [0, 0])
    for p in drivers:
        band = counts[first[max(a for a in first if a <= p.idade)], p.sexo]
        band[0] += 1
        band[1] += p.cod_severidade == 2
    expected = {(*k, n, d, rounded(Decimal(1000 * d) / n, 2)) for k, (n, d) in counts.items()}
    assert {tuple(r) for r in jobs.driver_age_bands(spark, case[0]).collect()} == expected


def test_streets_that_count_people_once(spark, case):
    raw_dir, wh = case
    names = {s.num_logradouro: s.nome_logradouro for s in wh.dimension("logradouro").collect()}
    people = {c.numero_boletim: (c.qtd_pessoas_total, c.qtd_vitimas_fatais) for c in wh.casualties.collect()}
    reports = defaultdict(set)
    for m in wh.boletim_logradouros.collect():
        if names.get(m.num_logradouro) is not None:
            reports[names[m.num_logradouro]].add(m.numero_boletim)
    best = sorted((n for n in reports if len(reports[n]) >= 50), key=lambda n: (-len(reports[n]), n.encode()))[:10]
    expected = []
    for name in best:
        n, d = (sum(people.get(r, (0, 0))[i] for r in reports[name]) for i in (0, 1))
        expected.append((name, len(reports[name]), n, d, rounded(Decimal(100 * d) / n, 2)))
    assert [tuple(r) for r in jobs.top_streets_count_once(spark, raw_dir).collect()] == expected and expected
