"""Comparison of a Spark result with rows stated by SQL: equal as multisets, floats within a relative 1e-9."""

from __future__ import annotations

import datetime
import math
from decimal import Decimal

import duckdb

TABLES = ["ledger_entries", "operator_registry", "filing_archives", "listing_pages", "result_export", "api_requests"]


def duckdb_rows(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{data_dir}/{name}.parquet')")
    cur = con.execute(sql)
    columns = [d[0] for d in cur.description]
    return columns, cur.fetchall()


def _norm(value):
    if value is None:
        return (0, "")
    if isinstance(value, bool):
        return (1, str(value))
    if isinstance(value, (int, float, Decimal)):
        return (2, f"{float(value):.8g}")
    if isinstance(value, (datetime.date, datetime.datetime)):
        return (3, value.isoformat())
    if isinstance(value, (list, tuple)):
        return (4, tuple(_norm(v) for v in value))
    if isinstance(value, dict):
        return (5, tuple(sorted((k, _norm(v)) for k, v in value.items())))
    return (6, str(value))


def _close(a, b) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, (float, Decimal, int)) and isinstance(b, (float, Decimal, int)) and not isinstance(a, bool):
        if isinstance(a, float) or isinstance(b, float):
            return math.isclose(float(a), float(b), rel_tol=1e-9, abs_tol=1e-9)
        return Decimal(a) == Decimal(b)
    if hasattr(a, "asDict"):
        a = tuple(a)
    if isinstance(a, (list, tuple)) and isinstance(b, (list, tuple)):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    return a == b


def assert_same_rows(spark_rows: list, expected: list[tuple], columns: list[str] | None = None) -> None:
    got = sorted((tuple(r) for r in spark_rows), key=lambda r: tuple(_norm(v) for v in r))
    want = sorted((tuple(r) for r in expected), key=lambda r: tuple(_norm(v) for v in r))
    assert len(got) == len(want), f"{len(got)} rows, expected {len(want)}"
    for g, w in zip(got, want):
        assert _close(g, w), f"row {g} differs from expected {w} (columns {columns})"
