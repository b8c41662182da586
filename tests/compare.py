"""Order-insensitive comparison of a Spark result with a DuckDB reference result."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os
from collections import Counter

import duckdb

VIEW_TABLES = ("margin_lines", "exclusion_list", "send_attempts", "sheet_headers")


def duckdb_rows(base: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in VIEW_TABLES:
        path = os.path.join(base, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 9) + 0.0
    if isinstance(v, decimal.Decimal):
        return round(float(v), 9)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return int(v)
    return v


def multiset(cols: list[str], rows, order: list[str]) -> Counter:
    idx = [cols.index(c) for c in order]
    return Counter(tuple(_norm(r[i]) for i in idx) for r in rows)


def diff(spark_df, base: str, sql: str, limit: int = 5) -> str:
    """'' when the Spark result and the SQL result hold the same rows, else a short report."""
    s_cols = spark_df.columns
    s_rows = [tuple(r) for r in spark_df.collect()]
    d_cols, d_rows = duckdb_rows(base, sql)
    if sorted(s_cols) != sorted(d_cols):
        return f"columns differ: spark={s_cols} sql={d_cols}"
    a = multiset(s_cols, s_rows, s_cols)
    b = multiset(d_cols, d_rows, s_cols)
    if a == b:
        return ""
    only_s = list((a - b).elements())[:limit]
    only_d = list((b - a).elements())[:limit]
    return f"rows differ: spark={len(s_rows)} sql={len(d_rows)}\nonly spark: {only_s}\nonly sql: {only_d}"
