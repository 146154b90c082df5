"""Multiset comparison of a Spark result with reference SQL run in DuckDB."""

from __future__ import annotations

import datetime
import math

import duckdb
import pandas as pd

TABLES = ("position_messages", "message_uploads", "weather_files")


def duck_rows(sql: str, data_dir: str) -> pd.DataFrame:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con.sql(sql).df()


def _norm(v):
    if v is None or v is pd.NaT:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, datetime.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, datetime.date):
        return datetime.datetime(v.year, v.month, v.day)
    if isinstance(v, int):
        return float(v)
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return v
    if isinstance(v, pd.Timestamp):
        return None if pd.isna(v) else v.to_pydatetime().replace(tzinfo=None)
    if v is pd.NaT:
        return None
    try:
        if pd.isna(v):
            return None
    except (TypeError, ValueError):
        pass
    if hasattr(v, "item"):
        return _norm(v.item())
    return v


def _rows(df: pd.DataFrame, columns: list[str]) -> list[tuple]:
    out = []
    for rec in df[columns].itertuples(index=False, name=None):
        out.append(tuple(_norm(v) for v in rec))
    return sorted(out, key=lambda r: tuple(_sort_key(x) for x in r))


def _sort_key(x):
    if x is None:
        return (0, "")
    if isinstance(x, float):
        return (1, f"{x:.8e}")
    return (1, str(x))


def assert_same_rows(spark_df, sql: str, data_dir: str) -> None:
    """The Spark rows equal the DuckDB rows as a multiset, column by column."""
    got = spark_df.toPandas()
    want = duck_rows(sql, data_dir)
    columns = list(got.columns)
    assert list(want.columns) == columns, (list(want.columns), columns)
    g, w = _rows(got, columns), _rows(want, columns)
    assert len(g) == len(w), f"row counts differ: spark {len(g)} vs reference {len(w)}"
    for a, b in zip(g, w):
        assert _same(a, b), f"first differing row:\n spark     {a}\n reference {b}"


def _same(a: tuple, b: tuple) -> bool:
    for x, y in zip(a, b):
        if isinstance(x, float) and isinstance(y, float):
            if not math.isclose(x, y, rel_tol=1e-9, abs_tol=1e-6):
                return False
        elif x != y:
            return False
    return True


def assert_same_frames(got, want) -> None:
    """Two Spark DataFrames hold the same rows as a multiset (floats to 1e-9)."""
    columns = list(got.columns)
    g, w = _rows(got.toPandas(), columns), _rows(want.select(*columns).toPandas(), columns)
    assert len(g) == len(w), f"row counts differ: {len(g)} vs {len(w)}"
    for a, b in zip(g, w):
        assert _same(a, b), f"first differing row:\n got  {a}\n want {b}"
