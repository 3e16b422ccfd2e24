"""Comparing a Spark result with a DuckDB statement over the same tables."""

from __future__ import annotations

import datetime as dt
import math
from pathlib import Path

import duckdb

TABLES = ["agent_productivity", "report_recipients", "report_triggers"]


def duckdb_rows(tables_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = Path(tables_dir) / f"{t}.parquet"
        if path.exists():
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    return names, cur.fetchall()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return v
    if isinstance(v, dict):
        return tuple(_norm(x) for x in v.values())
    if isinstance(v, tuple):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if hasattr(v, "item"):
        return v.item()
    return v


def _sort_key(row):
    def k(v):
        if v is None:
            return (0, "")
        if isinstance(v, float):
            return (1, "nan" if math.isnan(v) else f"{round(v, 6):+.6f}")
        if isinstance(v, tuple):
            return (2, str([k(x) for x in v]))
        return (1, str(v))
    return tuple(k(v) for v in row)


def _two_decimals(x: float) -> bool:
    return abs(x * 100 - round(x * 100)) <= 1e-6 * max(1.0, abs(x))


def _close(a, b, tol: float, cents: list) -> bool:
    """Whether two values agree; pairs that are one cent apart are noted in cents."""
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        a, b = float(a), float(b)
        if math.isnan(a) or math.isnan(b):
            return math.isnan(a) and math.isnan(b)
        if math.isinf(a) or math.isinf(b):
            return a == b
        if abs(a - b) <= tol * max(1.0, abs(a), abs(b)):
            return True
        # Two engines may sum in a different order, so a value within a hair
        # of a rounding midpoint can land on either neighbouring cent.
        if _two_decimals(a) and _two_decimals(b) and abs(abs(a - b) - 0.01) <= 1e-9:
            cents.append((a, b))
            return True
        return False
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, tol, cents) for x, y in zip(a, b))
    return a == b


def assert_same_rows(spark_df, tables_dir: str, sql: str, tol: float = 1e-9) -> int:
    """Spark's rows equal DuckDB's as multisets, columns in the same order."""
    names, expected = duckdb_rows(tables_dir, sql)
    assert spark_df.columns == names, (spark_df.columns, names)
    got = sorted((tuple(_norm(v) for v in r) for r in spark_df.collect()), key=_sort_key)
    exp = sorted((tuple(_norm(v) for v in r) for r in expected), key=_sort_key)
    assert len(got) == len(exp), (len(got), len(exp))
    cents: list = []
    for g, e in zip(got, exp):
        assert _close(g, e, tol, cents), f"\nspark:  {g}\nduckdb: {e}"
    # Midpoints are rare; more such values mean another rounding rule.
    assert len(cents) <= 1 + len(got) * len(names) // 2000, cents[:10]
    return len(got)
