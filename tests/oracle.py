"""Compare a Spark result with a DuckDB statement over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import glob
import math
import os
from collections import Counter

import duckdb


def duck_rows(folder: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(folder, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return ("ts", int((v - dt.datetime(1970, 1, 1)).total_seconds() * 1_000_000 // 1))
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return ("f", round(v, 6))
    if isinstance(v, bool):
        return ("b", v)
    if isinstance(v, int):
        return ("i", v)
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v)
    return v


def _norm_ts(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        delta = v - dt.datetime(1970, 1, 1)
        return ("ts", delta.days * 86_400_000_000 + delta.seconds * 1_000_000 + delta.microseconds)
    return _norm(v)


def normalize(rows) -> Counter:
    return Counter(tuple(_norm_ts(v) for v in row) for row in rows)


def assert_same(spark_df, folder: str, sql: str, ordered: bool = False) -> int:
    """Assert equal column names and equal rows (as multisets, or in order)."""
    cols, expected = duck_rows(folder, sql)
    got = spark_df.collect()
    assert list(spark_df.columns) == cols, (spark_df.columns, cols)
    if ordered:
        a = [tuple(_norm_ts(v) for v in r) for r in got]
        b = [tuple(_norm_ts(v) for v in r) for r in expected]
        assert a == b, (a[:5], b[:5])
    else:
        a, b = normalize(got), normalize(expected)
        if a != b:
            missing = list((b - a).items())[:5]
            extra = list((a - b).items())[:5]
            raise AssertionError(f"{len(got)} vs {len(expected)} rows; missing {missing}; extra {extra}")
    return len(expected)
