"""Order-insensitive comparison of a Spark result with a DuckDB reference result."""

from __future__ import annotations

import datetime as dt
import math

import duckdb

TABLES = ("ratings", "movies", "rating_lines", "movie_lines")


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with the input tables of ``folder`` as views."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def _norm(v, digits: int):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, digits) + 0.0
    if isinstance(v, (dt.date, dt.datetime)):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if hasattr(v, "item"):
        return _norm(v.item(), digits)
    return v


def _sort_key(row):
    return tuple((x is None, "" if x is None else str(type(x)), x if x is not None else 0) for x in row)


def normalized(rows, digits: int = 6) -> list[tuple]:
    out = [tuple(_norm(v, digits) for v in r) for r in rows]
    return sorted(out, key=_sort_key)


def diff(spark_rows, duck_rows, digits: int = 6, limit: int = 5) -> str | None:
    """None when equal as multisets; else a short description of the first differences."""
    a, b = normalized(spark_rows, digits), normalized(duck_rows, digits)
    if a == b:
        return None
    if len(a) != len(b):
        return f"row counts differ: spark {len(a)}, duckdb {len(b)}"
    bad = [(x, y) for x, y in zip(a, b) if x != y][:limit]
    return f"{len(bad)}+ rows differ, e.g. {bad}"
