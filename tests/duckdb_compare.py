"""Comparing a Spark result with reference SQL run in DuckDB.

Used by the test suite: the extracts of a folder are registered in DuckDB as
views under their table names, the reference SQL runs there, and both results
are compared as multisets of rows, doubles within a relative tolerance.
"""

from __future__ import annotations

import datetime as dt
import math

from pyspark.sql import DataFrame

TABLES = ["organizations", "users", "members", "accounts", "posts", "transfers", "movements",
          "kpi_history"]


def duckdb_rows(base_dir: str, sql: str, views: dict[str, DataFrame] | None = None) -> tuple[list[str], list[tuple]]:
    import duckdb

    con = duckdb.connect()
    try:
        for name in TABLES:
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{base_dir}/{name}.parquet')")
        for name, df in (views or {}).items():
            con.register(name, df.toArrow())
        cur = con.execute(sql)
        cols = [d[0] for d in cur.description]
        return cols, cur.fetchall()
    finally:
        con.close()


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if hasattr(v, "as_integer_ratio") and not isinstance(v, (int, float)):
        return float(v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def _key(row):
    return tuple((0, "") if v is None else (1, round(v, 6) if isinstance(v, float) else v)
                 for v in row)


def _close(a, b, rel: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=rel)
    return a == b


def compare(df: DataFrame, expected_cols: list[str], expected: list[tuple], rel: float = 1e-9) -> list[str]:
    """Differences between a DataFrame and expected rows (empty when they agree)."""
    problems = []
    if list(df.columns) != list(expected_cols):
        problems.append(f"columns differ: {df.columns} vs {expected_cols}")
        return problems
    got = sorted((tuple(_norm(v) for v in r) for r in df.collect()), key=_key)
    want = sorted((tuple(_norm(v) for v in r) for r in expected), key=_key)
    if len(got) != len(want):
        problems.append(f"row counts differ: {len(got)} vs {len(want)}")
    for g, w in zip(got, want):
        if not all(_close(a, b, rel) for a, b in zip(g, w)):
            problems.append(f"row differs: {g} vs {w}")
            if len(problems) > 5:
                break
    return problems
