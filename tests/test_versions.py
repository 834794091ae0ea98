"""Earlier states of the register against plain Python over the staged rows."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict

import pytest

from roadledger.model import PEOPLE_FACT, REPORTS_FACT, STAGED_PEOPLE, primary_key
from roadledger.plans import jobs, versions
from roadledger.plans.history import upsert_report_corrections_job
from roadledger.plans.warehouse import Warehouse
from roadledger.sources.staging import stage

REPORT = "numero_boletim string, data_hora_boletim timestamp_ntz, local_sinalizado string, velocidade_permitida int, coordenada_x decimal(12,2), coordenada_y decimal(12,2), indicador_fatalidade string, tipo_acidente string, cod_tempo int, cod_pavimento int, cod_regional int, valor_ups int, data_inclusao timestamp_ntz"
PERSON = ", ".join(f"{c} {'int' if c in ('num_envolvido', 'idade', 'cod_severidade') else 'string'}" for c in PEOPLE_FACT.columns) + ", data_inclusao timestamp_ntz"


def _first(rows, order):
    """The first row with nulls last and text by its bytes."""
    place = lambda value: (1,) if value is None else (0, value.encode() if isinstance(value, str) else value)
    return min(rows, key=lambda r: [place(r[c]) for c in order])


def _history(rows):
    by_time = defaultdict(lambda: defaultdict(list))
    for r in rows:
        if r["numero_boletim"] is not None:
            by_time[r["numero_boletim"]][r["data_inclusao"]].append(r)
    out = set()
    for times in by_time.values():
        found = []
        for time in sorted(times):
            values = tuple(_first(times[time], REPORTS_FACT.order)[c] for c in REPORTS_FACT.columns)
            if not found or found[-1][0] != values:
                found.append((values, time))
        ends = [time for _, time in found[1:]] + [None]
        out |= {(*values, i + 1, time, end) for i, ((values, time), end) in enumerate(zip(found, ends, strict=True))}
    return out


def _figures(reports, people):
    """Every month's figures at every month's end, computed anew each time; only changes are kept."""
    month = lambda t: dt.date(t.year, t.month, 1)
    ends = sorted({month(r["data_inclusao"]) for r in [*reports, *people]})
    out, before = set(), {}
    for end in ends:

        def standing(rows, spec):
            groups = defaultdict(list)
            for r in rows:
                if month(r["data_inclusao"]) <= end and all(r[k] is not None for k in spec.key):
                    groups[tuple(r[k] for k in spec.key)].append(r)
            latest = {k: max(r["data_inclusao"] for r in g) for k, g in groups.items()}
            return {k: _first([r for r in g if r["data_inclusao"] == latest[k]], spec.order) for k, g in groups.items()}

        months = {k[0]: month(r["data_hora_boletim"]) for k, r in standing(reports, REPORTS_FACT).items() if r["data_hora_boletim"]}
        now = defaultdict(lambda: [0, 0, 0])
        for m in months.values():
            now[m][0] += 1
        for (report, _), person in standing(people, PEOPLE_FACT).items():
            if report in months:
                now[months[report]][1] += 1
                now[months[report]][2] += person["cod_severidade"] == 2
        for m in set(now) | set(before):
            figures = tuple(now.get(m, (0, 0, 0)))
            if figures != before.get(m, (0, 0, 0)):
                out.add((m, end, *figures))
            before[m] = figures
    return out


def _made_up(spark):
    """Made-up reports: corrected, changed back, moved to another month, without time, and sent twice at one moment."""
    day = lambda month, d=1: dt.datetime(2020, month, d, 12)
    report = lambda i, when, speed, sent: (i, when, None, speed, *[None] * 8, sent)
    reports = [
        report("a", day(1), 60, day(1, 2)), report("a", day(1), 40, day(2)), report("a", day(1), 40, day(3)), report("a", day(1), 60, day(4)),
        report("b", day(1), 60, day(1, 5)), report("b", day(2), 60, day(3, 5)), report("b", None, 60, day(5)), report("b", None, 60, day(5)),
        report("c", None, None, day(2)), report("c", day(1), None, day(2)), report("c", day(1), 30, day(2)), report(None, day(1), 1, day(1)),
    ]
    person = lambda i, n, severity, sent: (i, n, *[{"cod_severidade": severity}.get(c) for c in PEOPLE_FACT.columns[2:]], sent)
    people = [
        person("a", 1, 1, day(1, 3)), person("a", 1, 2, day(3)), person("b", 1, 2, day(1, 6)), person("b", 2, 2, day(4)), person("c", 1, 2, day(1)),
        person("x", 1, 2, day(1)), person("a", None, 2, day(1)), person("c", 1, None, day(6)), person("c", 1, None, day(6)),
    ]
    return spark.createDataFrame(reports, REPORT), spark.createDataFrame(people, PERSON)


@pytest.fixture(scope="module", params=["made up", "sf0.001", "odd"])
def staged(request, spark, data_root):
    if request.param == "made up":
        return _made_up(spark)
    wh = Warehouse.from_raw(spark, str(data_root / request.param))
    return wh.staged_reports, stage(wh.raw.people, STAGED_PEOPLE, lineage=True).rows


def test_version_history(staged):
    expected = _history([r.asDict() for r in staged[0].collect()])
    rows = [tuple(r) for r in versions.report_version_history(staged[0].union(staged[0])).collect()]
    assert len(rows) == len(expected) and set(rows) == expected


def test_current_versions_are_the_merged_corrections(spark, data_root):
    raw_dir = str(data_root / "sf0.001")
    current = jobs.report_version_history(spark, raw_dir).filter("valido_ate is null").select(*REPORTS_FACT.columns)
    merged = upsert_report_corrections_job(spark, raw_dir).select(*REPORTS_FACT.columns)
    assert current.exceptAll(merged).count() == merged.exceptAll(current).count() == 0


def test_published_figures(staged):
    reports, people = ([r.asDict() for r in s.collect()] for s in staged)
    rows = [tuple(r) for r in versions.published_figures_history(*staged).collect()]
    expected = _figures(reports, people)
    assert len(rows) == len(expected) and set(rows) == expected


def test_release_diff(spark, data_root, tmp_dir):
    raw_dir = str(data_root / "odd")
    rows = jobs.warehouse_release_diff(spark, raw_dir, tmp_dir).collect()
    wh = Warehouse.from_raw(spark, raw_dir)
    raw = wh.raw.by_family()
    newest = max(df.selectExpr("max(year(data_inclusao))").first()[0] for df in raw.values())
    older = Warehouse(type(wh.raw)(*[df.filter(f"year(data_inclusao) < {newest}") for df in raw.values()]))
    expected = set()
    for table in wh.tables():
        key = primary_key(table)
        before, after = ({tuple(r[k] for k in key): r.asDict() for r in w.table(table).collect()} for w in (older, wh))
        assert before.keys() <= after.keys()
        for k, row in after.items():
            name = "/".join(map(str, k))
            if k not in before:
                expected.add((table, name, "incluida", None))
            elif differing := [c for c in row if row[c] != before[k][c]]:
                expected.add((table, name, "alterada", ",".join(differing)))
    assert {tuple(r) for r in rows} == expected and len(rows) == len(expected)
    assert {r.mudanca for r in rows} == {"incluida", "alterada"}

