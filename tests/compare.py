"""Comparing a Spark DataFrame with the rows of a SQL statement run in DuckDB."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter
from decimal import Decimal

import duckdb
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

TABLES = ("transaction_messages", "customer_lines", "accounts", "ledger", "customer_master")


def duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{root}/{name}.parquet')")
    return con


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if isinstance(v, Decimal):
        return Decimal(v).normalize()
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, list):
        return tuple(_norm(x) for x in v)
    return v


def spark_rows(df: DataFrame):
    # Timestamps are compared as UTC wall-clock text, independent of Python's local zone.
    cols = []
    for f in df.schema.fields:
        if isinstance(f.dataType, T.TimestampType):
            cols.append(F.date_format(F.col(f.name), "yyyy-MM-dd HH:mm:ss.SSSSSS").alias(f.name))
        else:
            cols.append(F.col(f.name))
    return [tuple(_norm(x) for x in r) for r in df.select(*cols).collect()]


def duck_rows(con, sql: str):
    rel = con.sql(sql)
    types = [str(t) for t in rel.types]
    names = rel.columns
    exprs = []
    for n, t in zip(names, types):
        if t.startswith("TIMESTAMP"):
            exprs.append(f"strftime(timezone('UTC', \"{n}\"::TIMESTAMPTZ), '%Y-%m-%d %H:%M:%S.%f') AS \"{n}\"")
        else:
            exprs.append(f'"{n}"')
    out = con.sql(f"SELECT {', '.join(exprs)} FROM ({sql})").fetchall()
    return names, [tuple(_norm(x) for x in r) for r in out]


def assert_same_rows(df: DataFrame, con, sql: str, check_columns: bool = True):
    names, expected = duck_rows(con, sql)
    if check_columns:
        assert list(df.columns) == list(names), (df.columns, names)
    got = spark_rows(df)
    cg, ce = Counter(got), Counter(expected)
    missing = list((ce - cg).elements())[:5]
    extra = list((cg - ce).elements())[:5]
    assert cg == ce, f"{len(got)} rows vs {len(expected)} expected; missing {missing}; extra {extra}"
