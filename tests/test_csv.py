"""Legacy CSV exports: Latin-1, header per file, positional fields, malformed rows set aside.

The files are made up for the tests.
"""

from __future__ import annotations

import os

import pytest

from roadledger.model import CSV_LAYOUTS, STAGED_VEHICLES
from roadledger.sources.csv import read_csv_family, require_rows
from roadledger.sources.staging import stage

VEHICLES = CSV_LAYOUTS["veiculo_raw"]


def _write(path: str, lines: list[str], newline: str = "\n") -> None:
    with open(path, "wb") as f:
        f.write(newline.join(lines).encode("latin-1") + newline.encode())


def _vehicle_line(*fields: str) -> str:
    return ";".join(fields)


def test_positional_latin1_with_quotes_and_bad_rows(spark, tmp_dir):
    header = "NUMERO;IGNORADO;SEQ;CATEG;DESC_CATEG;ESPECIE;DESC_ESPECIE;SITUACAO;DESC_SITUACAO;SOCORRO;DESC_SOCORRO"
    good = [
        _vehicle_line("B1", "x", "1", "1", '"a;b"', "2", "SÃO", "1", '"a""b"', "0", "NÃO INFORMADO"),
        _vehicle_line("B2", "x", " 5 ", "1", "PARTICULAR", "2", "AUTO", "1", "PARADO", "", "X"),
        _vehicle_line("B3", "x", "zz", "1", "PARTICULAR", "2", "AUTO", "1", "PARADO", "1", "X"),
    ]
    short = _vehicle_line("B4", "x", "1", "1")
    long = _vehicle_line("B5", *["1"] * 11)
    _write(os.path.join(tmp_dir, "si-veic-2020.csv"), [header, *good, short], newline="\r\n")
    _write(os.path.join(tmp_dir, "si-veic-2021.csv"), [header, long])

    fam = require_rows(read_csv_family(spark, os.path.join(tmp_dir, "si-veic-*.csv"), VEHICLES))
    assert fam.rows.count() == 3
    assert fam.rows.select("numero_boletim").count() == 3
    assert fam.malformed.count() == 2
    first = fam.rows.filter("numero_boletim = 'B1'").first()
    assert (first["desc_categ"], first["desc_especie"], first["desc_situacao"]) == ("a;b", "SÃO", 'a"b')
    assert first["arquivo"] == "si-veic-2020.csv"
    assert first["data_inclusao"] is not None

    staged = stage(fam.rows, STAGED_VEHICLES)
    kept = {r["numero_boletim"]: r for r in staged.rows.collect()}
    assert kept["B2"]["seq_veic"] == 5
    assert kept["B2"]["tipo_socorro"] is None
    assert [(r["numero_boletim"], r["campo"], r["valor"]) for r in staged.quarantine.collect()] == [
        ("B3", "seq_veic", "zz")
    ]


def test_wrong_delimiter_fails(spark, tmp_dir):
    _write(os.path.join(tmp_dir, "si-veic-2020.csv"), ["H", ",".join(["B1"] + ["1"] * 10)])
    with pytest.raises(ValueError):
        require_rows(read_csv_family(spark, os.path.join(tmp_dir, "si-veic-*.csv"), VEHICLES))


def test_glob_matching_nothing_fails(spark, tmp_dir):
    with pytest.raises(Exception):
        read_csv_family(spark, os.path.join(tmp_dir, "nothing-*.csv"), VEHICLES).rows.count()


def test_report_export_loads_like_parquet(spark, tmp_dir):
    """The made-up golden reports, exported as a 24-field Latin-1 file, stage and load the same."""
    from golden import golden_raw

    from roadledger.model import CSV_LAYOUTS, REPORTS_FACT, STAGED_REPORTS
    from roadledger.plans.warehouse import build_fact

    layout = CSV_LAYOUTS["boletim_raw"]
    raw = golden_raw(spark).reports
    lines = ["CABECALHO;" + ";".join(f"C{i}" for i in range(1, layout.width))]
    for r in raw.collect():
        fields = ["" if name is None or r[name] is None else str(r[name]) for name in layout.fields]
        lines.append(";".join(fields))
    _write(os.path.join(tmp_dir, "si-bol-2021.csv"), lines)
    fam = require_rows(read_csv_family(spark, os.path.join(tmp_dir, "si-bol-*.csv"), layout))
    from_csv = build_fact(stage(fam.rows, STAGED_REPORTS).rows, REPORTS_FACT)
    from_parquet = build_fact(stage(raw, STAGED_REPORTS).rows, REPORTS_FACT)
    assert sorted(map(tuple, from_csv.collect())) == sorted(map(tuple, from_parquet.collect()))
    b11 = from_csv.filter("numero_boletim = 'B11'").first()
    assert b11["velocidade_permitida"] == 40


def test_each_line_is_parsed_once(spark, tmp_dir):
    """Filters and conversions of many fields must not repeat the parsing of the line."""
    _write(os.path.join(tmp_dir, "si-veic-2020.csv"), ["H", _vehicle_line("B1", *["1"] * 10)])
    staged = stage(read_csv_family(spark, os.path.join(tmp_dir, "si-veic-*.csv"), VEHICLES).rows, STAGED_VEHICLES).rows
    assert staged.count() == 1
    assert staged._jdf.queryExecution().optimizedPlan().toString().count("from_csv(") == 1
