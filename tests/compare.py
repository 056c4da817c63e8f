"""Compare a Spark DataFrame with DuckDB SQL over the same tables."""

from __future__ import annotations

import datetime as dt
import math

import duckdb


def duck(source_dir: str, sql: str, tables=("play_lines", "download_lines", "log_manifest", "log_archives")):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in tables:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{source_dir}/{t}.parquet'")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None) if v.tzinfo is None else v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    if isinstance(v, list):
        return tuple(_norm(x) for x in v)
    return v


def _key(row):
    return tuple((0, "") if v is None else (1, round(v, 4) if isinstance(v, float) else str(v)) for v in row)


def same_value(a, b, tol):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        if isinstance(a, float) and math.isnan(a):
            return isinstance(b, float) and math.isnan(b)
        return abs(float(a) - float(b)) <= tol * max(1.0, abs(float(a)), abs(float(b)))
    return a == b


def assert_matches(df, source_dir: str, sql: str, tol: float = 1e-9):
    cols = df.columns
    spark_rows = sorted([tuple(_norm(v) for v in r) for r in df.collect()], key=_key)
    dcols, drows = duck(source_dir, sql)
    assert len(dcols) == len(cols), (dcols, cols)
    duck_rows = sorted([tuple(_norm(v) for v in r) for r in drows], key=_key)
    assert len(spark_rows) == len(duck_rows), (len(spark_rows), len(duck_rows))
    for s, d in zip(spark_rows, duck_rows):
        for c, a, b in zip(cols, s, d):
            assert same_value(a, b, tol), (c, s, d)
