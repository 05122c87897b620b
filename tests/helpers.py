"""Comparison helpers for tests."""

from __future__ import annotations

import datetime
import math

import duckdb

TABLES = ["index_sources", "fetched_pages", "fund_snapshots", "balance_history", "screen_history"]


def norm(v):
    if isinstance(v, float):
        return "nan" if math.isnan(v) else round(v, 9)
    if isinstance(v, datetime.datetime):
        return v.replace(tzinfo=None)
    return v


def rows_of(df) -> list[tuple]:
    return sorted((tuple(norm(x) for x in r) for r in df.collect()), key=repr)


def duck(base: str):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{base}/{t}.parquet')")
    return con


def duck_rows(con, sql: str) -> list[tuple]:
    return sorted((tuple(norm(x) for x in r) for r in con.execute(sql).fetchall()), key=repr)


def plan_nodes(df):
    """Name and output columns of every step of a query's optimized plan."""
    todo = [df._jdf.queryExecution().optimizedPlan()]
    while todo:
        node = todo.pop()
        yield node.nodeName(), node.output().toString()
        todo += [node.children().apply(i) for i in range(node.children().size())]
