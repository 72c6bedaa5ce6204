"""Multiset comparison of a Spark result with a DuckDB result."""

from __future__ import annotations

import datetime as dt
import decimal
import math

import duckdb
import pandas as pd

TABLES = ("meter_reads", "service_points", "weather_stations", "weather_hourly")


def duck_rows(folder: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("set TimeZone = 'UTC'")
    for name in TABLES:
        con.execute(f"create view {name} as select * from read_parquet('{folder}/{name}.parquet')")
    return con.execute(sql).df()


def _norm(value):
    if value is None:
        return None
    if isinstance(value, float) and math.isnan(value):
        return None
    if isinstance(value, decimal.Decimal):
        return float(value)
    if isinstance(value, pd.Timestamp):
        if value.tzinfo is not None:
            value = value.tz_convert("UTC").tz_localize(None)
        return value.to_pydatetime()
    if isinstance(value, dt.datetime) and value.tzinfo is not None:
        return value.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if hasattr(value, "tolist") and not isinstance(value, (str, bytes)):
        value = value.tolist()
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v) for v in value)
    if hasattr(value, "item"):
        return value.item()
    return value


def _rows(df: pd.DataFrame, columns: list[str]) -> list[tuple]:
    out = []
    for rec in df[columns].itertuples(index=False, name=None):
        out.append(tuple(_norm(v) for v in rec))
    return out


def _key(row: tuple, digits: int) -> tuple:
    def one(v):
        if v is None:
            return (0, "")
        if isinstance(v, float):
            return (1, round(v, digits))
        if isinstance(v, tuple):
            return (2, tuple(one(x) for x in v))
        if isinstance(v, dt.date):
            return (1, _as_datetime(v))
        return (1, v)

    return tuple(one(v) for v in row)


def _as_datetime(v: dt.date) -> dt.datetime:
    return v if isinstance(v, dt.datetime) else dt.datetime(v.year, v.month, v.day)


def _close(a, b, rel: float, abs_tol: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, tuple) or isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, rel, abs_tol) for x, y in zip(a, b))
    if isinstance(a, float) or isinstance(b, float):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_tol)
    if isinstance(a, dt.date) and isinstance(b, dt.date):
        return _as_datetime(a) == _as_datetime(b)
    return a == b


def assert_same_rows(spark_df, expected: pd.DataFrame, rel: float = 1e-9, abs_tol: float = 1e-9, digits: int = 4):
    """The Spark DataFrame holds the same multiset of rows as ``expected``."""
    got = spark_df.toPandas()
    cols = list(spark_df.columns)
    assert [c.lower() for c in cols] == [c.lower() for c in expected.columns], (cols, list(expected.columns))
    expected = expected.set_axis(cols, axis=1)
    a = sorted(_rows(got, cols), key=lambda r: _key(r, digits))
    b = sorted(_rows(expected, cols), key=lambda r: _key(r, digits))
    assert len(a) == len(b), f"{len(a)} rows from Spark, {len(b)} expected"
    for i, (x, y) in enumerate(zip(a, b)):
        if not all(_close(p, q, rel, abs_tol) for p, q in zip(x, y)):
            raise AssertionError(f"row {i} differs:\n  spark    {x}\n  expected {y}")
