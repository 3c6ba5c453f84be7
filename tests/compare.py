"""Helpers for comparing Spark results with DuckDB reference SQL."""

from __future__ import annotations

import math
from collections import Counter

import duckdb

SOURCE_TABLES = ("stat_records", "extract_requests", "extract_responses", "stats_tables", "label_reviews")


def duck(source_dir: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with a view per Parquet table of the folder."""
    import os

    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    names = sorted(f[: -len(".parquet")] for f in os.listdir(source_dir) if f.endswith(".parquet"))
    for t in names or SOURCE_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{source_dir}/{t}.parquet')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 9)
    if hasattr(v, "tolist"):
        v = v.tolist()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "tzinfo") and getattr(v, "tzinfo", None) is not None:
        return v.replace(tzinfo=None)
    return v


def rows_of_spark(df) -> list[tuple]:
    return [tuple(_norm(x) for x in r) for r in df.collect()]


def rows_of_duck(con, sql: str) -> list[tuple]:
    return [tuple(_norm(x) for x in r) for r in con.execute(sql).fetchall()]


def multiset_diff(a: list[tuple], b: list[tuple], limit: int = 5) -> str:
    ca, cb = Counter(a), Counter(b)
    only_a = list((ca - cb).elements())[:limit]
    only_b = list((cb - ca).elements())[:limit]
    if not only_a and not only_b:
        return ""
    return f"only in spark ({sum((ca - cb).values())}): {only_a}\nonly in reference ({sum((cb - ca).values())}): {only_b}"
