"""Compare a Spark result with DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import glob
import math
import os
from decimal import Decimal

import duckdb


def duckdb_rows(sql: str, data_dir: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in sorted(glob.glob(os.path.join(data_dir, "*.parquet"))):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def normalize(value, places: int | None = 6):
    """Plain Python values; numbers rounded unless ``places`` is None."""
    if value is None:
        return None
    if isinstance(value, bool):
        return value
    if isinstance(value, (float, Decimal)):
        x = float(value)
        if math.isnan(x):
            return "NaN"
        if places is None:
            return x
        return round(x, places) if abs(x) < 1e9 else float(f"{x:.10g}")
    if isinstance(value, int):
        return value
    if isinstance(value, dict):
        return tuple(normalize(v, places) for v in value.values())
    if hasattr(value, "asDict"):
        return tuple(normalize(v, places) for v in value)
    if isinstance(value, (list, tuple)):
        return tuple(normalize(v, places) for v in value)
    if isinstance(value, dt.datetime):
        return value.replace(tzinfo=None)
    return value


def _sort_key(row):
    return tuple((v is None, str(v)) for v in row)


def normalized_rows(rows) -> list[tuple]:
    return sorted((tuple(normalize(v) for v in r) for r in rows), key=_sort_key)


def _ordered(rows) -> list[tuple]:
    """Unrounded rows in the order of their rounded values, so that rounding never decides whether two are equal."""
    return [tuple(normalize(v, None) for v in r) for r in sorted(rows, key=lambda r: _sort_key(normalize(v, 4) for v in r))]


def _close(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-6)
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool) and not isinstance(b, bool):
        return math.isclose(float(a), float(b), rel_tol=1e-9, abs_tol=1e-6)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    return a == b


def assert_matches_sql(df, sql: str, data_dir: str) -> int:
    """Assert equal column names and equal rows (as multisets); return the row count."""
    cols, expected = duckdb_rows(sql, data_dir)
    assert df.columns == cols, (df.columns, cols)
    got, want = _ordered(df.collect()), _ordered(expected)
    assert len(got) == len(want), f"row counts differ: spark {len(got)} vs sql {len(want)}"
    for g, w in zip(got, want):
        assert _close(g, w), f"first differing row:\n spark {g}\n sql   {w}"
    return len(got)
