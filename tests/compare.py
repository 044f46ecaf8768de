"""Multiset comparison of Spark results with DuckDB results."""

from __future__ import annotations

import datetime as dt
import math
import os
from collections import Counter

import duckdb

TABLES = ("booking_feed", "cancellation_feed", "feed_files", "airports")


def duck(tables_dir: str):
    con = duckdb.connect()
    con.sql("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(tables_dir, f"{name}.parquet")
        if os.path.exists(path):
            con.sql(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def normal(value):
    if isinstance(value, dt.datetime):
        return value.replace(tzinfo=None).isoformat(timespec="microseconds")
    if isinstance(value, float):
        return None if math.isnan(value) else round(value, 9)
    if isinstance(value, dt.date):
        return value.isoformat()
    return value


def rows_of(records) -> Counter:
    return Counter(tuple(normal(v) for v in r) for r in records)


def spark_rows(df) -> Counter:
    return rows_of(tuple(r) for r in df.collect())


def sql_rows(con, sql: str, columns: list[str]) -> Counter:
    rel = con.sql(f"SELECT {', '.join(f'q.{c}' for c in columns)} FROM ({sql}) q")
    return rows_of(rel.fetchall())


def difference(a: Counter, b: Counter, show: int = 5) -> str:
    only_a, only_b = a - b, b - a
    return f"only spark {sum(only_a.values())}: {list(only_a)[:show]}\nonly sql {sum(only_b.values())}: {list(only_b)[:show]}"
