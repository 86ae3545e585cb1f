"""Helpers for comparing Spark results with DuckDB reference SQL over the same Parquet tables."""

from __future__ import annotations

import collections
import datetime as dt
import decimal
import math
import os

import duckdb

TABLES = ["bronze_events", "silver_events", "landing_lines", "ingest_marks", "column_tags", "content_grants"]


def data_root() -> str:
    """The folder holding sf0.001, sf0.01, sf0.1 and odd; required, no default."""
    return os.environ["TEST_DATA_DIR"]


def tables_dir(scale: str) -> str:
    return os.path.join(data_root(), scale)


def duck(tables: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(tables, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def norm(v, digits: int = 9):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, digits) if abs(v) < 1e6 else float(f"{v:.{digits}g}")
    if isinstance(v, decimal.Decimal):
        return norm(float(v), digits)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(norm(x, digits) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, norm(x, digits)) for k, x in v.items()))
    if hasattr(v, "asDict"):
        return norm(tuple(v), digits)
    return v


def spark_rows(df, columns=None):
    cols = columns or df.columns
    return [tuple(norm(r[c]) for c in cols) for r in df.select(*cols).collect()]


def duck_rows(con, sql: str, columns):
    rel = con.sql(sql)
    names = rel.columns
    idx = [names.index(c) for c in columns]
    return [tuple(norm(row[i]) for i in idx) for row in rel.fetchall()]


def diff(a, b, limit: int = 5) -> str:
    ca, cb = collections.Counter(a), collections.Counter(b)
    only_a = list((ca - cb).elements())[:limit]
    only_b = list((cb - ca).elements())[:limit]
    return f"spark rows {len(a)}, sql rows {len(b)}\nonly in spark: {only_a}\nonly in sql: {only_b}"


def assert_same(df, con, sql: str, columns=None, ordered: bool = False):
    cols = columns or df.columns
    a, b = spark_rows(df, cols), duck_rows(con, sql, cols)
    if ordered:
        assert a == b, diff(a, b)
    else:
        assert collections.Counter(a) == collections.Counter(b), diff(a, b)
