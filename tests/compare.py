"""Row-set comparison between a Spark result and a DuckDB result."""

from __future__ import annotations

import datetime as dt
import math
import os
from collections import Counter

import duckdb

TABLES = ("book_lines", "capture_files", "book_feed")


def normalize(value, digits: int = 9):
    """A hashable, engine-neutral form of one value."""
    if value is None:
        return None
    if isinstance(value, bool):
        return value
    if isinstance(value, float):
        if math.isnan(value):
            return "nan"
        if value == 0:
            return 0.0
        return float(f"{value:.{digits}g}")
    if isinstance(value, int):
        return value
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value
    if isinstance(value, (list, tuple)):
        return tuple(normalize(v, digits) for v in value)
    if isinstance(value, dict):
        return tuple(sorted((k, normalize(v, digits)) for k, v in value.items()))
    if hasattr(value, "asDict"):
        return normalize(tuple(value), digits)
    if hasattr(value, "__float__") and not isinstance(value, str):
        return normalize(float(value), digits)
    return value


def spark_rows(df) -> Counter:
    return Counter(tuple(normalize(v) for v in row) for row in df.collect())


def duckdb_rows(sql: str, source_dir: str) -> tuple[list[str], Counter]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(source_dir, f"{t}.parquet")
        if os.path.exists(path):
            pattern = os.path.join(path, "*.parquet") if os.path.isdir(path) else path
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{pattern}')")
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    rows = Counter(tuple(normalize(v) for v in row) for row in cur.fetchall())
    con.close()
    return names, rows


def diff(left: Counter, right: Counter, limit: int = 5) -> str:
    only_l = list((left - right).elements())[:limit]
    only_r = list((right - left).elements())[:limit]
    return f"only in spark ({sum((left - right).values())}): {only_l}\nonly in sql ({sum((right - left).values())}): {only_r}"
