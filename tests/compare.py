"""Compare a Spark result with a reference result as multisets of rows."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

TABLES = ["profile_samples", "profile_files", "orbits", "archive_revisions", "csv_lines"]


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v)
    return v


def _sort_key(row):
    out = []
    for v in row:
        if v is None:
            out.append((0, ""))
        elif isinstance(v, float):
            out.append((1, f"{v:.6g}"))
        else:
            out.append((2, str(v)))
    return out


def close(a, b, rel=1e-7, abs_tol=1e-12) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_tol)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(close(x, y, rel, abs_tol) for x, y in zip(a, b))
    return a == b


def same_rows(spark_rows, ref_rows, rel=1e-7) -> tuple[bool, str]:
    a = sorted((tuple(_norm(v) for v in r) for r in spark_rows), key=_sort_key)
    b = sorted((tuple(_norm(v) for v in r) for r in ref_rows), key=_sort_key)
    if len(a) != len(b):
        return False, f"row count {len(a)} != {len(b)}"
    for x, y in zip(a, b):
        if len(x) != len(y) or not all(close(p, q, rel) for p, q in zip(x, y)):
            return False, f"first difference:\n spark {x}\n   ref {y}"
    return True, ""
