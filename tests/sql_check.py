"""Running SQL in DuckDB over a data folder and comparing results with Spark as multisets."""

from __future__ import annotations

import datetime as dt
import decimal
import glob
import math
import os
from collections import Counter

import duckdb


def duckdb_rows(sql: str, data_dir: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(data_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW \"{name}\" AS SELECT * FROM read_parquet('{path}')")
    rel = con.sql(sql)
    return list(rel.columns), rel.fetchall()


def normalise(value):
    if isinstance(value, float):
        return None if math.isnan(value) else round(value, 9)
    if isinstance(value, decimal.Decimal):
        return round(float(value), 9)
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value
    if isinstance(value, (bytes, bytearray, memoryview)):
        return bytes(value)
    if isinstance(value, (list, tuple)):
        return tuple(normalise(v) for v in value)
    if isinstance(value, dict):
        return tuple(sorted((k, normalise(v)) for k, v in value.items()))
    if hasattr(value, "asDict"):
        return tuple(normalise(v) for v in value)
    return value


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    return list(df.columns), [tuple(r) for r in df.collect()]


def compare(spark_result, duck_result) -> list[str]:
    """Differences between two (columns, rows) results; empty when equal as multisets."""
    s_cols, s_rows = spark_result
    d_cols, d_rows = duck_result
    problems = []
    if s_cols != d_cols:
        problems.append(f"columns differ: {s_cols} vs {d_cols}")
    s = Counter(tuple(normalise(v) for v in r) for r in s_rows)
    d = Counter(tuple(normalise(v) for v in r) for r in d_rows)
    if s != d:
        only_s, only_d = s - d, d - s
        problems.append(f"{sum(only_s.values())} rows only in Spark, {sum(only_d.values())} only in SQL; "
                        f"e.g. {list(only_s)[:2]} vs {list(only_d)[:2]}")
    return problems
