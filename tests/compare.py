"""Helpers to compare a Spark result with DuckDB SQL over the same raw tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math

import duckdb

from roadledger.model import RAW_FAMILIES


def duckdb_rows(raw_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    try:
        for name in RAW_FAMILIES:
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{raw_dir}/{name}.parquet')")
        rel = con.execute(sql)
        cols = [d[0] for d in rel.description]
        return cols, rel.fetchall()
    finally:
        con.close()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 9)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 9)
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return v
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _key(row):
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in row)


def normalise(rows) -> list[tuple]:
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=_key)


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    return df.columns, [tuple(r) for r in df.collect()]


def assert_same(spark_df, raw_dir: str, sql: str, ordered: bool = False) -> int:
    """Assert the Spark result equals the SQL result (column names and rows); returns the row count."""
    s_cols, s_rows = spark_rows(spark_df)
    d_cols, d_rows = duckdb_rows(raw_dir, sql)
    assert s_cols == d_cols, f"columns differ: {s_cols} vs {d_cols}"
    if ordered:
        a = [tuple(_norm(v) for v in r) for r in s_rows]
        b = [tuple(_norm(v) for v in r) for r in d_rows]
    else:
        a, b = normalise(s_rows), normalise(d_rows)
    if a != b:
        sa, sb = set(a), set(b)
        only_s = [r for r in a if r not in sb][:5]
        only_d = [r for r in b if r not in sa][:5]
        raise AssertionError(
            f"{len(a)} spark rows vs {len(b)} sql rows; only in spark: {only_s}; only in sql: {only_d}"
        )
    return len(a)
