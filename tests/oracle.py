"""Comparing a Spark result with DuckDB running a query's reference SQL."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter
from pathlib import Path

import duckdb

SQL_DIR = Path(__file__).resolve().parent.parent / "viewstore" / "plans" / "sql"
TABLES = ("page_counts", "count_lines", "hour_files")


def reference_sql(name: str) -> str:
    return (SQL_DIR / f"{name}.sql").read_text()


def duckdb_rows(folder: str, sql: str) -> list[tuple]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for table in TABLES:
        con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{folder}/{table}.parquet')")
    return con.execute(sql).fetchall()


def _norm(value):
    if isinstance(value, float):
        return None if math.isnan(value) else round(value, 6)
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value
    return value


def normalize(rows) -> Counter:
    return Counter(tuple(_norm(v) for v in row) for row in rows)


def compare(spark_rows, duck_rows) -> tuple[bool, str]:
    a, b = normalize(spark_rows), normalize(duck_rows)
    if a == b:
        return True, f"{sum(a.values())} rows match"
    only_spark = list((a - b).elements())[:5]
    only_duck = list((b - a).elements())[:5]
    return False, (
        f"spark {sum(a.values())} rows, duckdb {sum(b.values())} rows; "
        f"only in spark: {only_spark}; only in duckdb: {only_duck}"
    )
