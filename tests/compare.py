"""Helpers to compare a Spark result with a DuckDB reference result."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

TABLES = ("corpus_files", "corpus_lines", "file_updates", "weight_builds", "weight_lines",
          "search_requests", "documents", "pages", "conversations", "labels")


def duckdb_for(tables_dir: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with each table of the folder registered as a view."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(tables_dir, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(value):
    if isinstance(value, float):
        return value
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v) for v in value)
    return value


def _key(row):
    return tuple((0, "") if v is None else (1, round(v, 6)) if isinstance(v, float) else (1, v)
                 for v in row)


def sorted_rows(rows) -> list[tuple]:
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=_key)


def same_value(a, b, rel: float = 1e-9, abs_tol: float = 1e-9) -> bool:
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is b
        if math.isnan(a) and math.isnan(b):
            return True
        return math.isclose(a, b, rel_tol=rel, abs_tol=abs_tol)
    return a == b


def diff(spark_rows, ref_rows, limit: int = 5) -> list[str]:
    """Differences between two row sets (order ignored); empty when equal."""
    left, right = sorted_rows(spark_rows), sorted_rows(ref_rows)
    problems = []
    if len(left) != len(right):
        problems.append(f"row counts differ: spark {len(left)} vs reference {len(right)}")
        only_left = set(map(_key, left)) - set(map(_key, right))
        only_right = set(map(_key, right)) - set(map(_key, left))
        problems += [f"only spark: {r}" for r in list(only_left)[:limit]]
        problems += [f"only reference: {r}" for r in list(only_right)[:limit]]
        return problems
    for a, b in zip(left, right):
        if len(a) != len(b) or not all(same_value(x, y) for x, y in zip(a, b)):
            problems.append(f"spark {a} != reference {b}")
            if len(problems) >= limit:
                break
    return problems
