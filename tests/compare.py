"""Compare a Spark result with the same query run by DuckDB over the raw tables."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

TABLES = ["ae_sites", "ae_demographics", "ae_weekly", "ae_referrals", "ae_discharges",
          "ae_frequency", "ae_timing", "zone_population", "zone_lookup", "zone_indicators",
          "area_density"]


def duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(root, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, dt.datetime):
        return v.date() if v.time() == dt.time(0) else v
    if hasattr(v, "is_integer") and not isinstance(v, float):
        return float(v)
    if isinstance(v, int) and not isinstance(v, bool):
        return v
    return v


def _key(row):
    out = []
    for v in row:
        if v is None:
            out.append((1, ""))
        elif isinstance(v, float):
            out.append((0, f"{round(v, 6):.6f}"))
        else:
            out.append((0, str(v)))
    return out


def _close(a, b, rel=1e-7, abs_=1e-9) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        a, b = float(a), float(b)
        if math.isnan(a) or math.isnan(b):
            return math.isnan(a) and math.isnan(b)
        return math.isclose(a, b, rel_tol=rel, abs_tol=abs_)
    return a == b


def assert_same(spark_df, con, sql: str, key: list[str] | None = None):
    """Assert equal column names and equal rows (as multisets, floats approximately)."""
    rel = con.sql(sql)
    d_cols = list(rel.columns)
    d_rows = [tuple(_norm(v) for v in r) for r in rel.fetchall()]
    s_cols = spark_df.columns
    assert s_cols == d_cols, f"columns differ: {s_cols} vs {d_cols}"
    s_rows = [tuple(_norm(v) for v in r) for r in spark_df.collect()]
    assert len(s_rows) == len(d_rows), f"row counts differ: {len(s_rows)} vs {len(d_rows)}"
    if key:
        idx = [s_cols.index(k) for k in key]
        order = lambda r: _key([r[i] for i in idx]) + _key(r)
    else:
        order = _key
    s_rows.sort(key=order)
    d_rows.sort(key=order)
    for s, d in zip(s_rows, d_rows):
        for c, a, b in zip(s_cols, s, d):
            assert _close(a, b), f"column {c}: spark {a!r} vs sql {b!r}\nspark row {s}\nsql row {d}"
    return len(s_rows)
