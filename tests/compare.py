"""Compare a Spark DataFrame with rows from DuckDB as multisets, with a tolerance for floats."""

from __future__ import annotations

import datetime as dt
import decimal
import math

import duckdb


def duck_connection(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for name in ("search_impressions", "web_events", "sourced_events", "country_codes"):
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{data_dir}/{name}.parquet')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, (float, decimal.Decimal)):
        f = float(v)
        return f if math.isfinite(f) else str(f)
    if isinstance(v, int):
        return v
    if isinstance(v, dt.datetime):
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, dict):
        return tuple((k, _norm(x)) for k, x in v.items())
    if hasattr(v, "asDict"):
        return tuple((k, _norm(x)) for k, x in v.asDict().items())
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _key(row):
    """Sort key that treats floats coarsely, so near-equal rows line up."""
    out = []
    for v in row:
        if isinstance(v, float):
            out.append((1, round(v, 3)))
        elif v is None:
            out.append((0, ""))
        else:
            out.append((2, repr(v)))
    return out


def _close(a, b, rel=1e-9, abs_tol=1e-6) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=rel, abs_tol=abs_tol)
    if isinstance(a, float) and isinstance(b, int) or isinstance(a, int) and isinstance(b, float):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_tol)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, rel, abs_tol) for x, y in zip(a, b))
    return a == b


def diff_rows(spark_rows, duck_rows, columns, max_report: int = 5) -> list[str]:
    """Human-readable differences between two row multisets (empty when equal)."""
    left = sorted((tuple(_norm(v) for v in r) for r in spark_rows), key=_key)
    right = sorted((tuple(_norm(v) for v in r) for r in duck_rows), key=_key)
    problems = []
    if len(left) != len(right):
        problems.append(f"row count {len(left)} != {len(right)}")
        ls, rs = set(map(repr, left)), set(map(repr, right))
        problems += [f"only spark: {x}" for x in sorted(ls - rs)[:max_report]]
        problems += [f"only duckdb: {x}" for x in sorted(rs - ls)[:max_report]]
        return problems
    for a, b in zip(left, right):
        if not _close(a, b):
            problems.append(f"spark {dict(zip(columns, a))}\nduck  {dict(zip(columns, b))}")
            if len(problems) >= max_report:
                break
    return problems
