"""Black spots, links, located addresses and risks against plain Python over the stored facts."""

from __future__ import annotations

import datetime as dt
import random
import unicodedata
from collections import defaultdict
from decimal import Decimal, InvalidOperation
from fractions import Fraction
from itertools import combinations

import pytest

from roadledger.plans import analytics, black_spots, factors, jobs, linkage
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


def _areas(places: set[tuple[str, int, int]], deaths: dict[str, int], reach: int, least: int) -> set[tuple]:
    """Areas by comparing all positions; everything in centimetres."""
    at = defaultdict(set)
    for report, x, y in places:
        at[x, y].add(report)
    near = lambda a, b: (a[0] - b[0]) ** 2 + (a[1] - b[1]) ** 2 <= reach**2
    dense = {p for p in at if len(set().union(*[at[q] for q in at if near(p, q)])) >= least}
    out = set()
    while dense:
        area, fresh = set(), {min(dense)}
        while fresh:
            area |= fresh
            dense -= fresh
            fresh = {q for q in dense if any(near(p, q) for p in fresh)}
        reports = set().union(*[at[q] for q in at if any(near(p, q) for p in area)])
        xs, ys = zip(*area, strict=True)
        out.add((*min(area), max(xs), min(ys), max(ys), len(area), len(reports), sum(deaths[r] for r in reports)))
    return out


def _found_areas(df) -> list[tuple]:
    return [(*[int(v * 100) for v in r[:5]], *r[5:]) for r in df.collect()]


def test_black_spots_of_the_register(spark, case):
    raw_dir, facts = case

    def centimetres(text):
        try:
            return int(Decimal(str(text).strip()).quantize(Decimal("0.01"), "ROUND_HALF_UP") * 100) or None
        except InvalidOperation:
            return None

    known = {r["numero_boletim"] for r in facts["boletins"]}
    measured = [r.asDict() for r in spark.read.parquet(f"{raw_dir}/posicao_raw.parquet").collect()]
    places = {(r["numero_boletim"], centimetres(r["coordenada_x"]), centimetres(r["coordenada_y"])) for r in facts["boletins"] + measured}
    places = {p for p in places if p[0] in known and p[1] and p[2]}
    rows = _found_areas(jobs.black_spot_areas(spark, raw_dir))
    assert sorted(rows) == sorted(_areas(places, _deaths(facts), 1500, 5))


@pytest.mark.parametrize("seed", range(2))
def test_black_spots_of_crowded_places(spark, seed):
    """Made-up positions in dense clumps, rows exactly at the limit and chains across cells."""
    rng = random.Random(seed)
    places = {(f"r{rng.randint(0, 400)}", rng.choice([0, 1500, 3000]) + rng.randint(1, 700), rng.randint(1, 9000)) for _ in range(450)}
    places |= {(f"s{i}-{j}", 20_000 + 1500 * i, 500) for i in range(6) for j in range(3)}
    places |= {(f"t{i}", -40_000, -500) for i in range(5)} | {("u", -40_000 - 900, -500 - 1200), ("v", -40_000 - 900, -500 - 1201)}
    own = {}
    for report, x, y in sorted(places):
        own.setdefault(report, (x, y))
    to_text = lambda n: str(Decimal(n) / 100)
    reports = [(r, Decimal(x) / 100, Decimal(y) / 100) for r, (x, y) in own.items()]
    measured = [(r, f" {to_text(x)} ", to_text(y)) for r, x, y in places] + [("unknown", "1", "1"), ("u", "NI", "5"), ("u", "0", "5")]
    deaths = defaultdict(int, {r: len(r) % 3 for r in own})
    result = black_spots.black_spot_areas(
        spark,
        spark.createDataFrame(reports, "numero_boletim string, coordenada_x decimal(12,2), coordenada_y decimal(12,2)"),
        spark.createDataFrame(measured, "numero_boletim string, coordenada_x string, coordenada_y string"),
        spark.createDataFrame(list(deaths.items()), "numero_boletim string, qtd_vitimas_fatais long"),
    )
    expected = _areas(places, deaths, 1500, 5)
    assert sorted(_found_areas(result)) == sorted(expected) and len(expected) > 2
    # Positions are sent to the cells around them without their reports.
    plan = result._jdf.queryExecution().optimizedPlan().toString().splitlines()
    sent = [row for before, row in zip(plan, plan[1:]) if "Generate explode" in before]
    assert sent and not any("numero_boletim" in row for row in sent)


def test_people_and_their_vehicles(spark, case):
    raw_dir, facts = case
    plain = lambda t: "".join(c for c in unicodedata.normalize("NFD", t or "") if not unicodedata.combining(c)).upper().strip(" ")
    wh = Warehouse.from_raw(spark, raw_dir)
    kinds = {r.cod_especie: plain(r.desc_especie) for r in wh.dimension("especie_veiculo").collect()}
    texts = defaultdict(set)
    shared = [c for c in facts["envolvidos"][0]]
    for r in wh.staged_people.collect():
        texts[tuple(r[c] for c in shared)].add(r.especie_veiculo)
    vehicles = defaultdict(list)
    for v in facts["veiculos"]:
        vehicles[v["numero_boletim"]].append((v["seq_veic"], v["cod_especie"]))
    expected = set()
    for p in facts["envolvidos"]:
        kind = plain(min((t for t in texts[tuple(p.values())] if t is not None), key=str.encode, default=None))
        found = [(n, c) for n, c in vehicles[p["numero_boletim"]] if kind and kinds.get(c) == kind]
        codes = {c for _, c in found}
        expected.add((p["numero_boletim"], p["num_envolvido"], len(found), found[0][0] if len(found) == 1 else None, codes.pop() if len(codes) == 1 else None))
    assert {tuple(r) for r in jobs.link_people_to_vehicles(spark, raw_dir).collect()} == expected
    assert any(e[3] for e in expected) and any(e[2] > 1 for e in expected)


def _located(reports, mentions):
    has = {r["numero_boletim"]: bool(r["coordenada_x"] and r["coordenada_y"]) for r in reports}
    at = {r["numero_boletim"]: (r["coordenada_x"], r["coordenada_y"]) for r in reports}
    numbers = defaultdict(set)
    for m in mentions:
        text = (m["numero_imovel"] or "").strip(" ")
        if m["num_logradouro"] is not None and text.isascii() and text.isdigit() and len(text) < 10:
            numbers[m["numero_boletim"]].add((m["num_logradouro"], int(text)))
    by_street = defaultdict(list)
    for report, places in numbers.items():
        for street, number in places:
            if has[report]:
                by_street[street].append((number, report))
    out = set()
    for report, known in has.items():
        if not known:
            options = [(abs(n - m), other.encode(), s, other) for s, n in numbers[report] for m, other in by_street[s]]
            gap, _, street, source = min(options, default=(None,) * 4)
            out.add((report, *at.get(source, (None, None)), source, street, gap))
    return out


def test_located_addresses(spark, case):
    raw_dir, facts = case
    rows = [tuple(r) for r in jobs.locate_reports_by_address(spark, raw_dir).collect()]
    assert sorted(rows, key=repr) == sorted(_located(facts["boletins"], facts["boletim_logradouros"]), key=repr)


def test_located_addresses_with_many_ties(spark):
    """Made-up streets of few numbers."""
    rng = random.Random(1)
    reports = [(f"{rng.choice('aAé')}{i}", *rng.choice([(Decimal(i + 1), Decimal(5)), (None, Decimal(5)), (Decimal(0), Decimal(5))])) for i in range(60)]
    mentions = [(r, rng.choice([1, 2, 3, None]), rng.choice(["7", " 3", "12", "012", "S/N", "", None, "1234567890", "20\n"])) for r, *_ in reports for _ in range(3)]
    tables = [
        spark.createDataFrame(reports, "numero_boletim string, coordenada_x decimal(12,2), coordenada_y decimal(12,2)"),
        spark.createDataFrame(mentions, "numero_boletim string, num_logradouro long, numero_imovel string"),
    ]
    expected = _located(*[[r.asDict() for r in t.collect()] for t in tables])
    rows = [tuple(r) for r in linkage.locate_reports_by_address(*tables).collect()]
    assert sorted(rows, key=repr) == sorted(expected, key=repr)


def test_street_risk(spark, case):
    raw_dir, _ = case
    rows = jobs.street_death_risk(spark, raw_dir).collect()
    people, deaths = sum(r.total_pessoas for r in rows), sum(r.obitos for r in rows)
    city = deaths / people
    spread = sum(r.total_pessoas * (r.obitos / r.total_pessoas - city) ** 2 for r in rows) / people
    real = max(spread - city * len(rows) / people, 0)
    for r in rows:
        own = r.obitos / r.total_pessoas
        trust = real / (real + city / r.total_pessoas) if real else 0
        assert r.taxa_bruta_por_mil == pytest.approx(1000 * own)
        assert r.taxa_ajustada_por_mil == pytest.approx(1000 * (city + trust * (own - city)))


def test_street_risk_worked_example(spark):
    """Made-up streets: 10 deaths of 100 people, none of 100, and one without people."""
    columns = "nome_logradouro string, total_acidentes long, total_pessoas_envolvidas long, total_vitimas_fatais long"
    totals = spark.createDataFrame([("A", 50, 100, 10), ("B", 60, 100, 0), ("C", 1, None, None)], columns)
    rows = {r.nome_logradouro: r for r in analytics.street_death_risk(totals).collect()}
    # City 0.05, spread 0.0025, chance 0.05 * 2 / 200 = 0.0005, so trust is 0.002 / (0.002 + 0.0005) = 0.8.
    assert {n: round(r.taxa_ajustada_por_mil, 9) for n, r in rows.items()} == {"A": 90.0, "B": 10.0}
    assert analytics.street_death_risk(totals.limit(0)).collect() == []
    even = analytics.street_death_risk(totals.filter("nome_logradouro = 'A'")).first()
    assert (even.taxa_bruta_por_mil, even.taxa_ajustada_por_mil) == (100.0, 100.0)


def _combinations(accidents, percent):
    counts = defaultdict(lambda: [0, 0])
    for held, fatal in accidents:
        for size in range(1, len(held) + 1):
            for members in combinations(sorted(held, key=str.encode), size):
                counts[members][0] += 1
                counts[members][1] += fatal
    share = lambda m: Fraction(counts[m][1], counts[m][0])
    all_fatal = Fraction(sum(f for _, f in accidents), len(accidents))
    return {
        " + ".join(m): (n, f, float(share(m) / all_fatal))
        for m, (n, f) in counts.items()
        if len(m) > 1 and n * 100 >= percent * len(accidents) and all(share(m) > share(p) for p in combinations(m, len(m) - 1))
    }


def test_fatal_combinations(spark, data_root):
    wh = Warehouse.from_raw(spark, str(data_root / "odd"))
    accidents = factors.accident_factors(wh.boletins, wh.veiculos, wh.envolvidos, wh.casualties)
    held = [(set(r.fatores), r.fatal) for r in accidents.collect()]
    assert len(held) == wh.boletins.count() and any("pedestre=S" in h for h, _ in held)
    rows = factors.fatal_factor_combinations(spark, accidents).collect()
    expected = _combinations(held, 1)
    assert {r.fatores: (r.total_acidentes, r.acidentes_fatais) for r in rows} == {k: v[:2] for k, v in expected.items()} and expected
    assert all(r.risco_relativo == pytest.approx(expected[r.fatores][2]) for r in rows)


def test_factors_of_one_accident(spark):
    """A made-up accident with two kinds of vehicles and a drunk pedestrian."""
    noon = dt.datetime(2020, 1, 1, 12)
    reports = spark.createDataFrame(
        [("a", noon, "A01", 1, None, 3, "N", 60), ("b", None, None, None, None, None, None, None)],
        "numero_boletim string, data_hora_boletim timestamp_ntz, tipo_acidente string, cod_tempo int, cod_pavimento int, cod_regional int, local_sinalizado string, velocidade_permitida int",
    )
    vehicles = spark.createDataFrame([("a", 1), ("a", 1), ("a", 2), ("a", None)], "numero_boletim string, cod_especie int")
    people = spark.createDataFrame([("a", "S", None), ("a", "N", "S")], "numero_boletim string, pedestre string, embriaguez string")
    casualties = spark.createDataFrame([("a", 1)], "numero_boletim string, qtd_vitimas_fatais long")
    rows = {tuple(sorted(r.fatores)): r.fatal for r in factors.accident_factors(reports, vehicles, people, casualties).collect()}
    assert rows == {
        (): False,
        ("cod_especie=1", "cod_especie=2", "cod_regional=3", "cod_tempo=1", "embriaguez=S", "hora=12", "local_sinalizado=N", "pedestre=S", "tipo_acidente=A01", "velocidade_permitida=60"): True,
    }
    empty = spark.createDataFrame([], "fatores array<string>, fatal boolean")
    assert factors.fatal_factor_combinations(spark, empty).collect() == []
