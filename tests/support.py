"""Helpers for tests: data folders, DuckDB views and tolerant frame comparison."""

from __future__ import annotations

import datetime
import math
import os
from decimal import Decimal

import duckdb
import numpy as np
import pandas as pd

TABLES = ("hospital", "financials", "staffing", "patients", "visits", "flow_events")


def data_dir(sf: str) -> str:
    """Folder of one scale (sf0.001, sf0.01, sf0.1) or of the odd-rows copy ('odd')."""
    root = os.environ["TEST_DATA_DIR"].rstrip("/")
    return f"{root}/{sf}"


def duck(base_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{base_dir}/{t}.parquet')")
    return con


def duck_frame(base_dir: str, sql: str) -> pd.DataFrame:
    con = duck(base_dir)
    try:
        return con.execute(sql).df()
    finally:
        con.close()


def _norm_value(v):
    if v is None:
        return None
    if isinstance(v, datetime.datetime):
        v = pd.Timestamp(v)
    elif isinstance(v, datetime.date):
        return pd.Timestamp(v).to_datetime64().astype("datetime64[us]")
    if isinstance(v, np.datetime64):
        return v.astype("datetime64[us]")
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, pd.Timestamp):
        if v.tzinfo is not None:
            v = v.tz_convert("UTC").tz_localize(None)
        return v.to_datetime64().astype("datetime64[us]")
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        try:
            return v.item()
        except (ValueError, AttributeError):
            return v
    if v is pd.NA or v is pd.NaT:
        return None
    return v


def _rows(df: pd.DataFrame, cols: list[str]) -> list[tuple]:
    out = []
    for rec in df[cols].itertuples(index=False, name=None):
        out.append(tuple(_norm_value(v) for v in rec))
    return out


def _sort_value(v):
    if isinstance(v, Decimal):
        v = float(v)
    if isinstance(v, bool):
        return (0, float(v))
    if isinstance(v, (int, float)):
        return (0, round(float(v), 6))
    return (1, str(v))


def _key(row):
    return tuple((v is None, (0, 0) if v is None else _sort_value(v)) for v in row)


def _close(a, b, rel: float, abs_: float) -> bool:
    if isinstance(a, Decimal):
        a = float(a)
    if isinstance(b, Decimal):
        b = float(b)
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, bool) or isinstance(b, bool):
        return bool(a) == bool(b)
    if isinstance(a, (int, float)) and isinstance(b, (int, float)):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_)
    if hasattr(a, "to_datetime64"):
        a = a.to_datetime64()
    if hasattr(b, "to_datetime64"):
        b = b.to_datetime64()
    return a == b


def spark_frame(df) -> pd.DataFrame:
    rows = df.collect()
    return pd.DataFrame([r.asDict() for r in rows], columns=df.columns)


def assert_same_rows(actual: pd.DataFrame, expected: pd.DataFrame, rel: float = 1e-9, abs_: float = 1e-9, label: str = ""):
    """Same column names and the same multiset of rows, floats within tolerance."""
    assert list(actual.columns) == list(expected.columns), f"{label}: columns {list(actual.columns)} != {list(expected.columns)}"
    cols = list(actual.columns)
    a = sorted(_rows(actual, cols), key=_key)
    e = sorted(_rows(expected, cols), key=_key)
    assert len(a) == len(e), f"{label}: {len(a)} rows != {len(e)} expected"
    bad = [(x, y) for x, y in zip(a, e) if not all(_close(p, q, rel, abs_) for p, q in zip(x, y))]
    assert not bad, f"{label}: {len(bad)} of {len(a)} rows differ, first: {bad[:3]}"
