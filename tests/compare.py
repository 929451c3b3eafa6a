"""Multiset comparison of query results with a tolerance for floats."""

from __future__ import annotations

import datetime as dt
import math

import duckdb


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return round(v, 6)
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "item"):
        return _norm(v.item())
    return v


def _key(row):
    return tuple((x is None, repr(x)) for x in row)


def duck_rows(sql: str, data_dir: str, tables: list[str]) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in tables:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    rel = con.execute(sql)
    cols = [d[0] for d in rel.description]
    return cols, rel.fetchall()


def _close(a, b, rounded: bool) -> bool:
    if a == b:
        return True
    if isinstance(a, float) and isinstance(b, float):
        # Rounded means may differ by one hundredth on near-ties.
        return abs(a - b) <= (0.0100001 if rounded else 1e-6 * max(1.0, abs(a)))
    return False


def diff(spark_rows, duck_rows_, rounded_cols=()) -> list[str]:
    """Differences between two row multisets (empty when equal)."""
    left = sorted((tuple(_norm(v) for v in r) for r in spark_rows), key=_key)
    right = sorted((tuple(_norm(v) for v in r) for r in duck_rows_), key=_key)
    problems = []
    if len(left) != len(right):
        problems.append(f"row count {len(left)} != {len(right)}")
    for a, b in zip(left, right):
        if len(a) != len(b) or not all(
            _close(x, y, i in rounded_cols) for i, (x, y) in enumerate(zip(a, b))
        ):
            problems.append(f"{a} != {b}")
            if len(problems) > 5:
                break
    return problems
