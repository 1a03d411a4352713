"""Comparison of Spark results with DuckDB reference SQL as row multisets."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

TABLES = ["ais_reports", "file_deliveries", "report_lines", "vessel_types", "forest_nodes",
          "forest_features", "forest_labels", "skewed_reports"]


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        p = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(p):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{p}')")
    return con


def _norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, float) and math.isnan(v):
        return None
    if hasattr(v, "as_integer_ratio") and not isinstance(v, (int, float)):
        return float(v)
    return v


def _key(row):
    out = []
    for v in row:
        if v is None:
            out.append((0, 0))
        elif isinstance(v, float):
            out.append((1, float(f"{v:.6g}") if math.isfinite(v) else v))
        elif isinstance(v, bool):
            out.append((1, int(v)))
        elif isinstance(v, (int,)):
            out.append((1, v))
        else:
            out.append((2, str(v)))
    return out


def _close(a, b, tol):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        a, b = float(a), float(b)
        if math.isinf(a) or math.isinf(b):
            return a == b
        return math.isclose(a, b, rel_tol=tol, abs_tol=tol)
    return a == b


def assert_same_rows(spark_df, con, sql: str, tol: float = 1e-9, columns: list[str] | None = None):
    """Spark result and DuckDB result hold the same rows, in any order."""
    cols = columns or spark_df.columns
    got = [tuple(_norm(r[c]) for c in cols) for r in spark_df.select(*cols).collect()]
    rel = con.sql(sql)
    names = rel.columns
    idx = [names.index(c) for c in cols]
    want = [tuple(_norm(r[i]) for i in idx) for r in rel.fetchall()]
    assert len(got) == len(want), f"row counts differ: spark {len(got)} vs reference {len(want)}"
    got.sort(key=_key)
    want.sort(key=_key)
    bad = []
    for g, w in zip(got, want):
        if not all(_close(a, b, tol) for a, b in zip(g, w)):
            bad.append((g, w))
    assert not bad, f"{len(bad)} rows differ, first: spark={bad[0][0]} reference={bad[0][1]}"
