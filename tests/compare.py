"""Compare a Spark result with a DuckDB statement over the same tables."""

from __future__ import annotations

import datetime as dt
import math
import os
from collections import Counter

import duckdb

TABLES = ["order_log", "product_log", "endpoint_log", "enriched_log", "wire_log",
          "schema_registry", "order_files", "committed_offsets", "routed_log"]


def _norm(v):
    if isinstance(v, float):
        return "NaN" if math.isnan(v) else v
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, dict):
        return tuple(_norm(x) for x in v.values())
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v)
    return v


def duck_rows(base: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        p = os.path.join(base, f"{t}.parquet")
        if os.path.exists(p):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{p}')")
    rel = con.sql(sql)
    cols = rel.columns
    return cols, [tuple(_norm(x) for x in r) for r in rel.fetchall()]


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    return df.columns, [tuple(_norm(x) for x in r) for r in df.collect()]


def assert_same_rows(df, base: str, sql: str, float_tol: float = 0.0):
    s_cols, s = spark_rows(df)
    d_cols, d = duck_rows(base, sql)
    assert s_cols == d_cols, (s_cols, d_cols)
    cs, cd = Counter(s), Counter(d)
    if cs != cd:
        only_s = list((cs - cd).elements())[:5]
        only_d = list((cd - cs).elements())[:5]
        raise AssertionError(f"{len(s)} spark rows vs {len(d)} duckdb rows\n"
                             f"only in spark: {only_s}\nonly in duckdb: {only_d}")
