"""A small register made up for the tests, with every edge case the load must handle.

Rows, ids and names are invented. Each row's comment says what it exercises.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import SparkSession

from roadledger.sources.raw import RawFamilies

REPORT_RAW = (
    "numero_boletim string, data_hora_boletim string, tipo_acidente string, desc_tipo_acidente string, "
    "cod_tempo int, desc_tempo string, cod_pavimento int, desc_pavimento string, cod_regional int, "
    "desc_regional string, local_sinalizado string, velocidade_permitida string, coordenada_x string, "
    "coordenada_y string, indicador_fatalidade string, valor_ups int, desc_ups string, "
    "data_inclusao timestamp_ntz, arquivo string"
)
STREET_RAW = (
    "numero_boletim string, seq_logradouros int, num_logradouro bigint, tipo_logradouro string, "
    "nome_logradouro string, numero_bairro int, nome_bairro string, numero_imovel string, "
    "data_inclusao timestamp_ntz, arquivo string"
)
VEHICLE_RAW = (
    "numero_boletim string, seq_veic int, cod_categ int, desc_categ string, cod_especie int, desc_especie string, "
    "cod_situacao int, desc_situacao string, tipo_socorro int, desc_socorro string, "
    "data_inclusao timestamp_ntz, arquivo string"
)
PEOPLE_RAW = (
    "numero_boletim string, num_envolvido int, condutor string, cod_severidade int, desc_severidade string, "
    "sexo string, cinto_seguranca string, embriaguez string, idade int, categoria_habilitacao string, "
    "desc_habilitacao string, especie_veiculo string, pedestre string, passageiro string, "
    "data_inclusao timestamp_ntz, arquivo string"
)

T0 = dt.datetime(2021, 3, 10, 12, 0)


def _report(num, when, speed, inc_days=0):
    return (num, when, None, None, None, None, None, None, None, None, None, speed, None, None, None, None, None,
            T0 + dt.timedelta(days=inc_days), "bol-2021.csv")


def golden_raw(spark: SparkSession) -> RawFamilies:
    reports = [
        _report("B1", "05/03/2021 08:15:30", "60"),      # with seconds
        _report("B1", "05/03/2021 08:15:30", "60"),      # exact duplicate
        _report("B11", "05/03/2021 08:40", "60"),        # key conflict, loses
        _report("B11", "05/03/2021 08:40", "40"),        # key conflict, wins
        _report("B2", "06/03/2021 02:05", "60"),         # without seconds
        _report("B3", "31/02/2021 10:00", "60"),         # bad date, row kept
        _report("B4", "07/03/2021 23:00", "60"),         # no people
        _report(None, "07/03/2021 12:00", "60"),         # null key
        _report("B5", "07/03/2021 12:00", "NI"),         # speed not a number: quarantined
    ]
    streets = [
        ("B1", 1, 10, "RUA", "ALFA", 1, "CENTRO", None),
        ("B1", 2, 20, "RUA", "ALFA", 2, "SÃO JOÃO", None),       # same name twice in one report
        ("B11", 1, 10, "AVE", "ALFA", 2, "SAO JOAO", None),      # conflicting attributes
        ("B2", 1, 30, "RUA", "BETA", 1, "CENTRO", None),
        ("B2", 2, None, None, None, None, None, None),           # no street, row kept
        ("B3", 1, 30, "RUA", "BETA", 1, "CENTRO", None),         # ties BETA with ALFA
        ("B4", 1, 40, "RUA", "GAMA", 1, "CENTRO", None),         # street with no people
        ("B9", 1, 50, "RUA", "DELTA", 3, "NORTE", None),         # orphan that still feeds dimensions
    ]
    vehicles = [
        ("B1", 1, 1, "PARTICULAR", None, None, None, None, None, None),
        ("B1", 1, 1, "PARTICULAR", None, None, None, None, None, None),   # exact duplicate
        ("B2", 1, None, None, None, None, None, None, None, None),        # null code, row kept
        ("B9", 1, 2, "OFICIAL", None, None, None, None, None, None),      # orphan
    ]
    people = [
        ("B1", 11, "S", 1, None, "M", None, None, 30),    # collides with B11 person 1 when concatenated
        ("B1", 2, "N", 2, None, "F", None, None, 20),     # death, not a driver
        ("B11", 1, "S", 1, None, "M", None, None, 41),    # collides with B1 person 11
        ("B2", 1, "S", 2, None, "F", None, None, 16),     # death, lowest age allowed
        ("B2", 2, "S", None, None, "M", None, None, 96),  # null severity, too old
        ("B3", 1, "S", 1, None, "F", None, None, 95),     # highest age allowed
        ("B3", 2, "S", 1, None, "X", None, None, 50),     # sex outside the list
        ("B9", 1, "S", 2, None, "M", None, None, 33),     # orphan
        ("B2", None, "S", 1, None, "M", None, None, 25),  # null key
    ]
    return RawFamilies(
        reports=spark.createDataFrame(reports, REPORT_RAW),
        streets=spark.createDataFrame([(*s, T0, "log-2021.csv") for s in streets], STREET_RAW),
        vehicles=spark.createDataFrame([(*v, T0, "veic-2021.csv") for v in vehicles], VEHICLE_RAW),
        people=spark.createDataFrame(
            [(*p, None, None, None, "N", "N", T0, "env-2021.csv") for p in people], PEOPLE_RAW
        ),
    )
