"""Helpers shared by the tests: table folders, DuckDB runs and result comparison."""

from __future__ import annotations

import collections
import datetime as dt
import math
import os
import time

import duckdb

from quire.sources.tables import TABLES

os.environ["TZ"] = "UTC"
time.tzset()

DATA_DIR = os.environ["TEST_DATA_DIR"]


def data_path(name: str) -> str:
    return os.path.join(DATA_DIR, name)


def duck(root: str, sql: str):
    """Run ``sql`` in DuckDB with every table of ``root`` registered as a view."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{root}/{name}.parquet')")
    rel = con.sql(sql)
    return rel.columns, rel.fetchall()


def norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if hasattr(v, "asDict"):
        return tuple(norm(x) for x in v)
    return v


def bag(columns, rows, order):
    idx = [columns.index(c) for c in order]
    return collections.Counter(tuple(norm(r[i]) for i in idx) for r in rows)


def assert_same(df, sql_result, columns=None):
    """The Spark result equals the SQL result as a multiset of rows."""
    sql_cols, sql_rows = sql_result
    cols = columns or df.columns
    got = bag(df.columns, [tuple(r) for r in df.collect()], cols)
    want = bag(list(sql_cols), sql_rows, cols)
    missing, extra = want - got, got - want
    assert not missing and not extra, (
        f"missing {sum(missing.values())}: {list(missing)[:3]}; extra {sum(extra.values())}: {list(extra)[:3]}")
