"""Order-insensitive comparison of a Spark result with a DuckDB query."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os
from collections import Counter

import duckdb
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

TABLES = (
    "air_responses", "air_readings", "search_log", "trend_requests", "trend_responses",
    "images", "class_labels", "form_inputs",
)


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(data_dir, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v, digits: int):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, digits) + 0.0
    if isinstance(v, decimal.Decimal):
        return round(float(v), digits) + 0.0
    if isinstance(v, dt.datetime):
        if v.tzinfo is None:
            v = v.replace(tzinfo=dt.timezone.utc)
        return int((v - dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)) / dt.timedelta(microseconds=1))
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v).hex().upper()
    if isinstance(v, dict):
        if set(v) == {"key", "value"} and isinstance(v["key"], list):
            v = dict(zip(v["key"], v["value"]))
        return tuple(sorted((k, _norm(x, digits)) for k, x in v.items()))
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if hasattr(v, "asDict"):
        return tuple(_norm(x, digits) for x in v)
    return v


def spark_rows(df: DataFrame, digits: int = 6):
    cols = []
    for f in df.schema.fields:
        c = F.col(f"`{f.name}`")
        if isinstance(f.dataType, T.TimestampType):
            c = F.unix_micros(c)
        elif isinstance(f.dataType, T.DateType):
            c = c.cast("string")
        elif isinstance(f.dataType, T.BinaryType):
            c = F.hex(c)
        cols.append(c.alias(f.name))
    return df.columns, [tuple(_norm(v, digits) for v in r) for r in df.select(cols).collect()]


def duck_rows(con, sql: str, digits: int = 6):
    rel = con.sql(sql)
    return rel.columns, [tuple(_norm(v, digits) for v in r) for r in rel.fetchall()]


def assert_same(df: DataFrame, con, sql: str, digits: int = 6) -> int:
    s_cols, s_rows = spark_rows(df, digits)
    d_cols, d_rows = duck_rows(con, sql, digits)
    assert s_cols == d_cols, (s_cols, d_cols)
    s, d = Counter(s_rows), Counter(d_rows)
    only_s = list((s - d).items())[:5]
    only_d = list((d - s).items())[:5]
    assert s == d, f"spark-only {only_s} duckdb-only {only_d} (sizes {len(s_rows)} vs {len(d_rows)})"
    return len(s_rows)
