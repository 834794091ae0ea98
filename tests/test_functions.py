from __future__ import annotations

import datetime as dt
import random
from decimal import ROUND_HALF_UP, Decimal

from pyspark.sql import functions as F

from roadledger.functions import (
    conform_number,
    fails_conformance,
    parse_day_first_timestamp,
    rate,
    round_half_away,
    whole_days_between,
)


def test_day_first_times(spark):
    cases = [
        ("05/03/2021 08:15:30", dt.datetime(2021, 3, 5, 8, 15, 30)),
        ("05/03/2021 08:40", dt.datetime(2021, 3, 5, 8, 40)),
        ("5/3/2021 4:07", dt.datetime(2021, 3, 5, 4, 7)),
        (" 09/08/2020 09:44:05 ", dt.datetime(2020, 8, 9, 9, 44, 5)),
        ("04/11/2018 00:30", dt.datetime(2018, 11, 4, 0, 30)),
        ("31/02/2021 10:00", None),
        ("00/00/0000 00:00", None),
        ("05/03/2021", None),
        ("2021-03-05 14:07:00", None),
        ("NI", None),
        ("", None),
        ("05/03/2021 24:00", None),
        ("05/03/2021 08:15:60", None),
        ("05/03/21 08:15", None),
        (None, None),
    ]
    df = spark.createDataFrame([(t,) for t, _ in cases], "t string")
    got = [r[0] for r in df.select(parse_day_first_timestamp("t")).collect()]
    assert got == [e for _, e in cases]


def test_times_ignore_session_zone(spark):
    # 04/11/2018 00:30 does not exist in Sao Paulo local time (DST gap); zone-free parsing keeps it.
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Sao_Paulo")
        df = spark.createDataFrame([("04/11/2018 00:30",)], "t string")
        row = df.select(F.hour(parse_day_first_timestamp("t")).alias("h")).first()
        assert row["h"] == 0
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)


def test_numeric_conformance(spark):
    df = spark.createDataFrame([(" 5 ",), ("zz",), ("",), ("   ",), (None,), ("609365.217",), ("0",)], "t string")
    rows = df.select(
        conform_number("t", "int").alias("i"),
        fails_conformance("t", "int").alias("bad_i"),
        conform_number("t", "decimal(12,2)").alias("d"),
    ).collect()
    assert [r["i"] for r in rows] == [5, None, None, None, None, None, 0]
    assert [r["bad_i"] for r in rows] == [False, True, False, False, False, True, False]
    assert rows[5]["d"] == Decimal("609365.22")


def _exact_round(x: float, digits: int) -> float:
    q = Decimal(x).quantize(Decimal(1).scaleb(-digits), rounding=ROUND_HALF_UP)
    return float(q)


def test_round_by_exact_binary_value(spark):
    # 0.145 is stored just below 0.145, so it rounds down; 0.125 is exact and rounds away from zero.
    values = [0.145, 29 / 20000 * 100, 0.125, 2.5, -2.5, 1.005, 0.0, 12.345, -0.125, 1e-9, 123456.785]
    rng = random.Random(7)
    values += [rng.randint(0, 10**6) / rng.randint(1, 10**4) for _ in range(2000)]
    values += [k / 1000 for k in range(0, 5000)]
    df = spark.createDataFrame([(v,) for v in values], "x double")
    got = [r[0] for r in df.select(round_half_away("x", 2)).collect()]
    assert got == [_exact_round(v, 2) for v in values]
    got1 = [r[0] for r in df.select(round_half_away("x", 1)).collect()]
    assert got1 == [_exact_round(v, 1) for v in values]


def test_rate_zero_and_null_divisor(spark):
    df = spark.createDataFrame([(29, 20000), (1, 0), (1, None), (None, 5)], "n long, d long")
    got = [r[0] for r in df.select(rate("n", "d", 100)).collect()]
    assert got == [0.14, None, None, None]


def test_whole_days_round_down(spark):
    df = spark.createDataFrame(
        [
            (dt.datetime(2021, 1, 1, 10, 0), dt.datetime(2021, 1, 2, 9, 59)),
            (dt.datetime(2021, 1, 1, 10, 0), dt.datetime(2021, 1, 2, 10, 0)),
            (dt.datetime(2021, 1, 2, 10, 0), dt.datetime(2021, 1, 1, 11, 0)),
        ],
        "a timestamp_ntz, b timestamp_ntz",
    )
    assert [r[0] for r in df.select(whole_days_between(F.col("a"), F.col("b"))).collect()] == [0, 1, -1]
