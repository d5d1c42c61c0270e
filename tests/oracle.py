"""Compare a Spark result with DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb
import pandas as pd

TABLE_NAMES = ("ais_messages", "mid_flags", "watch_lists", "search_areas", "ports")


def data_dir(scale: str) -> str:
    """Folder of one scale of the test tables, under TEST_DATA_DIR."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def duck(sql: str, tables_dir: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLE_NAMES:
        path = os.path.join(tables_dir, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def _norm(value):
    if value is None or value is pd.NaT:
        return None
    if isinstance(value, float):
        return None if math.isnan(value) else value
    if isinstance(value, pd.Timestamp):
        if value is pd.NaT:
            return None
        if value.tzinfo is not None:
            value = value.tz_convert("UTC").tz_localize(None)
        return value.value // 1000
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return int((value - dt.datetime(1970, 1, 1)).total_seconds() * 1_000_000)
    if isinstance(value, dt.date):
        return int((value - dt.date(1970, 1, 1)).total_seconds()) * 1_000_000
    if hasattr(value, "tolist"):
        value = value.tolist()
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v) for v in value)
    try:
        if pd.isna(value):
            return None
    except (TypeError, ValueError):
        pass
    if hasattr(value, "item"):
        return value.item()
    return value


def rows_of(frame: pd.DataFrame) -> list[tuple]:
    out = []
    for rec in frame.itertuples(index=False, name=None):
        out.append(tuple(_norm(v) for v in rec))
    return out


def _key(row):
    return tuple((0, "") if v is None else (1, str(type(v)), v) for v in row)


def _close(a, b, tol: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        return abs(float(a) - float(b)) <= tol * max(1.0, abs(float(a)), abs(float(b)))
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, tol) for x, y in zip(a, b))
    return a == b


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    pdf = df.toPandas()
    return list(pdf.columns), rows_of(pdf)


def assert_matches(df, sql: str, tables_dir: str, tol: float = 1e-9, ordered: bool = False) -> int:
    """Assert ``df`` equals the SQL result as a multiset of rows; return the row count."""
    cols, got = spark_rows(df)
    expected_frame = duck(sql, tables_dir)
    assert cols == list(expected_frame.columns), (cols, list(expected_frame.columns))
    want = rows_of(expected_frame)
    assert len(got) == len(want), f"{len(got)} rows, expected {len(want)}"
    if not ordered:
        got, want = sorted(got, key=_key), sorted(want, key=_key)
    for g, w in zip(got, want):
        assert _close(g, w, tol), f"row {g} != expected {w}"
    return len(got)
