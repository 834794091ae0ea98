"""Streams over arrival files: results must not depend on micro-batch sizes or on a restart."""

from __future__ import annotations

import datetime as dt
import os
import time

import pyarrow.parquet as pq
import pytest
from roadledger.streaming.casualties import PERSON_ORDER, CasualtySeries, arrivals, contributions

FAMILIES = ("boletim_raw", "envolvido_raw")


def _land(source_dir: str, landing: str, parts: int, only: range | None = None) -> None:
    """Split each family into ``parts`` arrival files by inclusion time; write those in ``only``."""
    os.makedirs(landing, exist_ok=True)
    for fam in FAMILIES:
        table = pq.read_table(os.path.join(source_dir, f"{fam}.parquet")).sort_by("data_inclusao")
        size = -(-table.num_rows // parts)
        for i in only if only is not None else range(parts):
            path = os.path.join(landing, f"{fam}-{i:03d}.parquet")
            pq.write_table(table.slice(i * size, size), path)
            stamp = time.time() - 1000 + i
            os.utime(path, (stamp, stamp))


@pytest.fixture(scope="module")
def source_dir(data_root):
    return str(data_root / "sf0.001")


def test_casualty_series_from_rows_in_any_order(spark, tmp_dir):
    """Made-up rows: a person before their report, a corrected time, an earlier version of a person, a repeat."""
    order = ["data_hora_boletim", *PERSON_ORDER]
    schema = "numero_boletim string, num_envolvido int, data_hora_boletim timestamp_ntz, " + ", ".join(
        f"{c} {'int' if c in ('idade', 'cod_severidade') else 'string'}" for c in PERSON_ORDER
    )

    def row(report, person=None, **values):
        return (report, person, *[values.get(c) for c in order])

    late, early = dt.datetime(2020, 5, 2, 23, 59), dt.datetime(2020, 5, 1, 7, 0)
    batches = [
        ([row("a", 1, condutor="S", cod_severidade=2), row("b", data_hora_boletim=None)], {}, {}),
        ([row("a", data_hora_boletim=late)], {late.date(): (1, 1, 1)}, {23: (1, 1)}),
        ([row("a", 1, condutor="N", cod_severidade=1), row("a", 2)], {late.date(): (1, 2, 0)}, {23: (2, 0)}),
        ([row("a", data_hora_boletim=early), row("a", data_hora_boletim=late)], {early.date(): (1, 2, 0)}, {7: (2, 0)}),
        ([row("b", data_hora_boletim=early)], {early.date(): (2, 2, 0)}, {7: (2, 0)}),
    ]
    series = CasualtySeries(spark, os.path.join(tmp_dir, "series"))
    for number, (rows, daily, hourly) in enumerate(batches):
        for _ in range(2):  # a batch that is run again counts once
            series.fold_batch(spark.createDataFrame(rows, schema), number)
        assert {r[0]: tuple(r[1:]) for r in series.daily().collect()} == daily
        assert {r[0]: tuple(r[1:]) for r in series.hourly().collect()} == hourly


def test_casualty_figures_need_no_python_per_report(spark, source_dir):
    raw = [spark.read.parquet(f"{source_dir}/{family}.parquet") for family in FAMILIES]
    plan = contributions(arrivals(*raw))._jdf.queryExecution().toString()
    assert "Python" not in plan and "Pandas" not in plan
