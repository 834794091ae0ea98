"""Recurring accidents, vehicle mixes, type spellings and documents against plain Python over the stored facts."""

from __future__ import annotations

import datetime as dt
import random
import re
import unicodedata
from collections import defaultdict
from decimal import Decimal, InvalidOperation

import pytest

from roadledger.plans import jobs, recurrence
from roadledger.plans.warehouse import Warehouse


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def case(request, spark, data_root):
    raw_dir = str(data_root / request.param)
    wh = Warehouse.from_raw(spark, raw_dir)
    names = ("boletins", "boletim_logradouros", "veiculos", "envolvidos")
    return raw_dir, {n: [r.asDict() for r in wh.table(n).collect()] for n in names}


def _deaths(facts) -> dict[str, int]:
    deaths = defaultdict(int)
    for p in facts["envolvidos"]:
        deaths[p["numero_boletim"]] += p["cod_severidade"] == 2
    return deaths


def _follow_ups(reports: dict, streets: dict) -> set[tuple]:
    by_street = defaultdict(list)
    for report, codes in streets.items():
        for code in codes:
            by_street[code].append(report)
    out = set()
    for report, time in reports.items():
        earlier = {r for c in streets.get(report, ()) for r in by_street[c]}
        gaps = {r: int((time - reports[r]).total_seconds()) for r in earlier}
        near = sorted((gap, r) for r, gap in gaps.items() if 0 < gap <= 7200)
        if near:
            gap, last = near[0]
            out.add((report, time, last, min(streets[report] & streets[last]), gap, len(near)))
    return out


def test_secondary_accidents(spark, case):
    raw_dir, facts = case
    reports = {r["numero_boletim"]: r["data_hora_boletim"] for r in facts["boletins"] if r["data_hora_boletim"]}
    streets = defaultdict(set)
    for m in facts["boletim_logradouros"]:
        if m["num_logradouro"] is not None and m["numero_boletim"] in reports:
            streets[m["numero_boletim"]].add(m["num_logradouro"])
    assert {tuple(r) for r in jobs.secondary_accidents(spark, raw_dir).collect()} == _follow_ups(reports, streets)


def test_secondary_accidents_at_the_limits(spark):
    """Made-up reports exactly two hours, one second more and no time apart."""
    noon = dt.datetime(2020, 1, 1, 12)
    times = {"a": noon, "b": noon + dt.timedelta(hours=2), "c": noon + dt.timedelta(hours=2), "d": noon + dt.timedelta(seconds=14401)}
    reports = spark.createDataFrame(list(times.items()), "numero_boletim string, data_hora_boletim timestamp_ntz")
    streets = {"a": {1, 2}, "b": {2, 1}, "c": {2}, "d": {3}}
    bridge = spark.createDataFrame([(r, s) for r, c in streets.items() for s in c], "numero_boletim string, num_logradouro long")
    found = {tuple(r) for r in recurrence.secondary_accidents(reports, bridge).collect()}
    assert found == _follow_ups(times, streets) == {("b", times["b"], "a", 1, 7200, 1), ("c", times["c"], "a", 2, 7200, 1)}


def _centimetres(text) -> int | None:
    try:
        value = Decimal(str(text).strip()).quantize(Decimal("0.01"), "ROUND_HALF_UP")
    except InvalidOperation:
        return None
    return int(value * 100) or None


def test_repeat_locations(spark, case):
    raw_dir, facts = case
    years = {r["numero_boletim"]: r["data_hora_boletim"].year for r in facts["boletins"] if r["data_hora_boletim"]}
    deaths = _deaths(facts)
    measured = [r.asDict() for r in spark.read.parquet(f"{raw_dir}/posicao_raw.parquet").collect()]
    at = defaultdict(set)
    for r in facts["boletins"] + measured:
        x, y = _centimetres(r["coordenada_x"]), _centimetres(r["coordenada_y"])
        if x and y and r["numero_boletim"] in years:
            at[x, y].add(r["numero_boletim"])
    expected = set()
    for x, y in at:
        near = set().union(*[ids for (u, v), ids in at.items() if (x - u) ** 2 + (y - v) ** 2 <= 500**2])
        if len({years[i] for i in near}) >= 2:
            expected.add((x, y, len(near), len({years[i] for i in near}), sum(deaths[i] for i in near)))
    found = jobs.repeat_location_reports(spark, raw_dir)
    assert dict(found.dtypes)["coordenada_x"] == "decimal(12,2)"
    assert {(int(r[0] * 100), int(r[1] * 100), *r[2:]) for r in found.collect()} == expected
    assert expected


def test_vehicle_mix(spark, case):
    raw_dir, facts = case
    kinds, walkers, people, deaths = defaultdict(set), set(), defaultdict(int), _deaths(facts)
    for v in facts["veiculos"]:
        if v["cod_especie"] is not None:
            kinds[v["numero_boletim"]].add(v["cod_especie"])
    for p in facts["envolvidos"]:
        people[p["numero_boletim"]] += 1
        if p["pedestre"] == "S":
            walkers.add(p["numero_boletim"])
    expected = defaultdict(lambda: [0, 0, 0])
    for r in facts["boletins"]:
        i = r["numero_boletim"]
        row = expected["+".join(map(str, sorted(kinds[i]))), i in walkers]
        for place, amount in enumerate((1, people[i], deaths[i])):
            row[place] += amount
    rows = jobs.vehicle_mix_lethality(spark, raw_dir).collect()
    assert {(r.especies, r.com_pedestre): [r.total_acidentes, r.total_pessoas, r.obitos] for r in rows} == expected
    names = {r.cod_especie: r.desc_especie for r in Warehouse.from_raw(spark, raw_dir).dimension("especie_veiculo").collect()}
    assert all(r.descricoes == [names[int(c)] for c in r.especies.split("+") if c] for r in rows)


def test_street_type_variants(spark, case):
    raw_dir, _ = case
    lines, streets = defaultdict(int), defaultdict(set)
    for r in Warehouse.from_raw(spark, raw_dir).staged_streets.collect():
        if r.tipo_logradouro is not None:
            lines[r.tipo_logradouro] += 1
            streets[r.tipo_logradouro] |= {r.num_logradouro} - {None}
    short = {t: re.sub("[^A-Z0-9]", "", re.sub("[^A-Za-z0-9]", "", unicodedata.normalize("NFD", t)).upper()) for t in lines}
    expected = {
        (a, b, lines[a], lines[b], len(streets[a] & streets[b]))
        for a in lines
        for b in lines
        if a.encode() < b.encode()
        and short[a]
        and short[b]
        and (short[a].startswith(short[b]) or short[b].startswith(short[a]))
    }
    assert {tuple(r) for r in jobs.street_type_variants(spark, raw_dir).collect()} == expected


def test_documents_hold_every_stored_row(spark, case):
    raw_dir, facts = case
    docs = {d.numero_boletim: d for d in jobs.accident_documents(spark, raw_dir).collect()}
    assert set(docs) == {r["numero_boletim"] for r in facts["boletins"]}
    for table, name, key in (
        ("boletim_logradouros", "ruas", "seq_logradouros"),
        ("veiculos", "veiculos", "seq_veic"),
        ("envolvidos", "envolvidos", "num_envolvido"),
    ):
        expected = defaultdict(list)
        for r in facts[table]:
            expected[r["numero_boletim"]].append(r[key])
        assert {i: [e[key] for e in d[name]] for i, d in docs.items()} == {i: sorted(expected[i]) for i in docs}


def test_stored_analyses_equal_the_single_jobs(spark, data_root):
    raw_dir = str(data_root / "sf0.01")
    rows = jobs.stored_warehouse_analyses(spark, raw_dir).collect()
    found = {n: [r for r in rows if r.analise == n] for n in ("top_streets", "driver_profile", "hourly_lethality")}
    assert [(r.grupo, r.acidentes, r.pessoas, r.obitos, r.taxa) for r in found["top_streets"]] == [
        (r.nome_logradouro, r.total_acidentes, r.total_pessoas_envolvidas, r.total_vitimas_fatais, r.taxa_letalidade_pct)
        for r in jobs.top_streets(spark, raw_dir).collect()
    ]
    assert [(r.grupo, r.pessoas, r.idade_media) for r in found["driver_profile"]] == [
        (r.sexo, r.total_condutores_envolvidos, r.idade_media) for r in jobs.driver_profile(spark, raw_dir).collect()
    ]
    assert [(int(r.grupo), r.pessoas, r.obitos, r.taxa) for r in found["hourly_lethality"]] == [
        tuple(r) for r in jobs.hourly_lethality(spark, raw_dir).collect()
    ]


def test_reports_with_several_close_places_count_once(spark):
    """Made-up reports on a few square metres, each with up to four places, against a comparison of all pairs."""
    rng = random.Random(5)
    point = lambda: (rng.randint(1, 9) * 200, rng.randint(1, 9) * 150)  # in centimetres
    reports, measured = [], []
    for i in range(80):
        x, y = point()
        reports.append((str(i), dt.datetime(rng.choice((2019, 2020, 2021)), 5, 1), Decimal(x) / 100, Decimal(y) / 100))
        measured += [(str(i), *(str(Decimal(c) / 100) for c in point())) for _ in range(rng.randint(0, 3))]
    deaths = {str(i): i % 3 for i in range(0, 80, 2)}
    places = {(i, int(Decimal(x) * 100), int(Decimal(y) * 100)) for i, x, y in [(r[0], *r[2:]) for r in reports] + measured}
    years, expected = {r[0]: r[1].year for r in reports}, set()
    for x, y in {p[1:] for p in places}:
        near = {i for i, a, b in places if (a - x) ** 2 + (b - y) ** 2 <= 500**2}
        if len({years[i] for i in near}) > 1:
            expected.add((x, y, len(near), len({years[i] for i in near}), sum(deaths.get(i, 0) for i in near)))
    found = recurrence.repeat_location_reports(
        spark.createDataFrame(
            reports,
            "numero_boletim string, data_hora_boletim timestamp_ntz, coordenada_x decimal(12,2), coordenada_y decimal(12,2)",
        ),
        spark.createDataFrame(measured, "numero_boletim string, coordenada_x string, coordenada_y string"),
        spark.createDataFrame(list(deaths.items()), "numero_boletim string, qtd_vitimas_fatais bigint"),
    )
    got = [(int(r[0] * 100), int(r[1] * 100), *r[2:]) for r in found.collect()]
    assert len(got) == len(expected) and set(got) == expected
    # Places are compared after their reports were added up.
    above_joins = found._jdf.queryExecution().optimizedPlan().toString().split("Join ")[0]
    assert "numero_boletim" not in above_joins
