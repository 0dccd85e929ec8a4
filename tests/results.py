"""Comparing query results as multisets of rows, from Spark and from DuckDB."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter

import duckdb
from pyspark.sql import DataFrame, functions as F, types as T

TABLES = ("sensor_messages", "alert_messages", "curated_kpis", "load_runs")


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        if math.isinf(v):
            return v
        return float(v)
    if isinstance(v, dt.datetime):
        return round(v.timestamp() * 1_000_000)
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return v
    return v


def spark_rows(df: DataFrame) -> Counter:
    cols = []
    for f in df.schema.fields:
        if isinstance(f.dataType, T.TimestampType):
            cols.append(F.unix_micros(F.col(f.name)).alias(f.name))
        elif isinstance(f.dataType, T.DateType):
            cols.append(F.col(f.name).cast("string").alias(f.name))
        else:
            cols.append(F.col(f.name))
    return Counter(tuple(_norm(v) for v in row) for row in df.select(*cols).collect())


def duck_connection(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def duck_rows(con: duckdb.DuckDBPyConnection, sql: str) -> Counter:
    rows = con.execute(sql).fetchall()
    out = Counter()
    for row in rows:
        vals = []
        for v in row:
            if isinstance(v, dt.datetime) and v.tzinfo is None:
                v = v.replace(tzinfo=dt.timezone.utc)
            vals.append(_norm(v))
        out[tuple(vals)] += 1
    return out


def diff(a: Counter, b: Counter, limit: int = 5) -> str:
    only_a = list((a - b).items())[:limit]
    only_b = list((b - a).items())[:limit]
    return f"only in first ({sum((a - b).values())}): {only_a}\nonly in second ({sum((b - a).values())}): {only_b}"


def _split(row):
    exact = tuple("<f>" if isinstance(v, float) else v for v in row)
    return repr(exact), [v for v in row if isinstance(v, float)]


def same(a: Counter, b: Counter, rel: float = 1e-9) -> bool:
    """Equal multisets of rows, with finite floats equal up to a relative tolerance (sums taken
    in a different order differ in the last bits)."""
    if a == b:
        return True
    rows_a = sorted((_split(r) for r in a.elements()), key=lambda x: (x[0], x[1]))
    rows_b = sorted((_split(r) for r in b.elements()), key=lambda x: (x[0], x[1]))
    if len(rows_a) != len(rows_b):
        return False
    for (ka, fa), (kb, fb) in zip(rows_a, rows_b):
        if ka != kb or any(not math.isclose(x, y, rel_tol=rel, abs_tol=1e-12) for x, y in zip(fa, fb)):
            return False
    return True
