"""Comparison helpers: run reference SQL in DuckDB and compare row sets with a tolerance."""

from __future__ import annotations

import datetime
import math

import duckdb

TABLES = ["properties_2017", "predictions_2017", "airconditioningtype", "architecturalstyletype",
          "buildingclasstype", "heatingorsystemtype", "propertylandusetype", "storytype", "typeconstructiontype"]


def duck(base: str, sql: str) -> list[tuple]:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{base}/{t}.parquet')")
    return [tuple(r) for r in con.execute(sql).fetchall()]


def _norm(v):
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, datetime.datetime) and v.time() == datetime.time(0):
        return v.date()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _key(row):
    return tuple((x is None, str(type(x)), x if not isinstance(x, tuple) else str(x)) for x in row)


def same_value(a, b, rel: float = 1e-9, abs_tol: float = 1e-9) -> bool:
    a, b = _norm(a), _norm(b)
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(same_value(x, y, rel, abs_tol) for x, y in zip(a, b))
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_tol)
    return a == b


def rows_match(got: list[tuple], want: list[tuple], rel: float = 1e-9) -> tuple[bool, str]:
    if len(got) != len(want):
        return False, f"row count {len(got)} != {len(want)}"
    g = sorted((tuple(_norm(x) for x in r) for r in got), key=_key)
    w = sorted((tuple(_norm(x) for x in r) for r in want), key=_key)
    for i, (a, b) in enumerate(zip(g, w)):
        if len(a) != len(b) or not all(same_value(x, y, rel) for x, y in zip(a, b)):
            return False, f"row {i}: {a} != {b}"
    return True, ""
