"""Comparison of Spark results with DuckDB reference results as unordered rows."""

from __future__ import annotations

import datetime as dt
import math

import duckdb

TABLES = ("queue_feed", "traffic_feed", "route_requests", "capture_files")


def duck(tables_dir: str, sql: str) -> list[tuple]:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    rel = con.execute(sql)
    cols = [d[0] for d in rel.description]
    return cols, [tuple(norm(v) for v in r) for r in rel.fetchall()]


def norm(v):
    """Plain comparable Python value: Rows/dicts to sorted tuples, floats rounded, tz dropped."""
    if hasattr(v, "asDict"):
        v = v.asDict(recursive=True)
    if isinstance(v, dict):
        return tuple(sorted((k, norm(x)) for k, x in v.items()))
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return float(f"{v:.12g}")
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    return v


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    return df.columns, [tuple(norm(v) for v in r) for r in df.collect()]


def key(r):
    return tuple((x is None, str(type(x)), str(x)) for x in r)


def assert_same(spark_df, tables_dir: str, sql: str) -> None:
    scols, srows = spark_rows(spark_df)
    dcols, drows = duck(tables_dir, sql)
    assert scols == dcols, (scols, dcols)
    srows.sort(key=key)
    drows.sort(key=key)
    assert len(srows) == len(drows), (len(srows), len(drows))
    for a, b in zip(srows, drows):
        assert a == b, (a, b)
