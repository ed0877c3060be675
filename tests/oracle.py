"""Compare a Spark job with its expected-result SQL run by DuckDB over the same files."""

from __future__ import annotations

import datetime as dt
import decimal
import glob
import os
from collections import Counter

import duckdb


def duckdb_connection(source_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in sorted(glob.glob(os.path.join(source_dir, "*.parquet"))):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, float):
        return round(v, 9)
    if isinstance(v, decimal.Decimal):
        return v.normalize() if v == v.to_integral_value() else v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def spark_rows(df) -> list[tuple]:
    return [tuple(_norm(v) for v in r) for r in df.collect()]


def sql_rows(con, sql: str) -> list[tuple]:
    return [tuple(_norm(v) for v in r) for r in con.execute(sql).fetchall()]


def diff(df, con, sql: str, ordered: bool = False) -> str | None:
    """None when equal as bags (or lists when ordered), else a short report."""
    got, want = spark_rows(df), sql_rows(con, sql)
    if ordered:
        if got == want:
            return None
    elif Counter(got) == Counter(want):
        return None
    g, w = Counter(got), Counter(want)
    extra, missing = list((g - w).elements())[:5], list((w - g).elements())[:5]
    return (f"rows spark={len(got)} sql={len(want)}; only in spark: {extra}; only in sql: {missing}"
            + ("; order differs" if ordered and g == w else ""))
