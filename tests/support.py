"""Helpers for comparing Spark results with DuckDB reference SQL and with plain Python."""

from __future__ import annotations

import math

import duckdb

TABLES = ["registry_members", "registry_snapshots", "fin_statements", "support_measures"]


def duck_rows(sql: str, data_dir: str, extra_views: dict | None = None) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    for name, frame in (extra_views or {}).items():
        con.register(name, frame)
    res = con.execute(sql)
    return [d[0] for d in res.description], [tuple(r) for r in res.fetchall()]


def _norm(v):
    if isinstance(v, float):
        return ("nan",) if math.isnan(v) else round(v, 6)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _sort_key(row):
    return tuple((x is None, repr(x)) for x in row)


def _close(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        if math.isnan(a) or math.isnan(b):
            return math.isnan(a) and math.isnan(b)
        return abs(a - b) <= 1e-6 * max(1.0, abs(a), abs(b))
    if isinstance(a, (list, tuple)) and isinstance(b, (list, tuple)):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    return a == b


def assert_same_rows(actual: list[tuple], expected: list[tuple]) -> None:
    """Equal as multisets, floats to a relative 1e-6, NaN equal to NaN."""
    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"
    a = sorted((tuple(_norm(x) for x in r) for r in actual), key=_sort_key)
    e = sorted((tuple(_norm(x) for x in r) for r in expected), key=_sort_key)
    for x, y in zip(a, e):
        assert all(_close(p, q) for p, q in zip(x, y)), f"row {x} != expected {y}"


def assert_matches_sql(df, sql: str, data_dir: str) -> None:
    cols, expected = duck_rows(sql, data_dir)
    assert df.columns == cols
    assert_same_rows([tuple(r) for r in df.collect()], expected)
