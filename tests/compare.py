"""Multiset comparison of a Spark result with an SQL result over the same tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
from collections import Counter

import duckdb
import pandas as pd

TABLES = ("indexed_events", "export_payloads", "window_log", "feed_progress", "feeds")


def sql_rows(base: str, sql: str, extra: dict[str, pd.DataFrame] | None = None) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{base}/{name}.parquet')")
    for name, frame in (extra or {}).items():
        con.register(name, frame)
    rel = con.sql(sql)
    cols = list(rel.columns)
    rows = rel.fetchall()
    con.close()
    return cols, rows


def canon(value):
    """A comparable form: timestamps as naive UTC, numbers rounded, maps sorted."""
    if value is None:
        return None
    if isinstance(value, float):
        if math.isnan(value):
            return None
        return round(value, 6)
    if isinstance(value, decimal.Decimal):
        return round(float(value), 6)
    if isinstance(value, pd.Timestamp):
        if value is pd.NaT:
            return None
        value = value.to_pydatetime()
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value.isoformat()
    if isinstance(value, dt.date):
        return value.isoformat()
    if isinstance(value, dict):
        return tuple(sorted((k, canon(v)) for k, v in value.items()))
    if isinstance(value, (list, tuple)):
        if value and all(isinstance(x, tuple) and len(x) == 2 for x in value):
            return tuple(sorted((k, canon(v)) for k, v in value))
        return tuple(canon(v) for v in value)
    if hasattr(value, "item"):
        return canon(value.item())
    return value


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    rows = df.collect()
    return list(df.columns), [tuple(r) for r in rows]


def assert_same(df, base: str, sql: str, check_columns: bool = True,
                extra: dict[str, pd.DataFrame] | None = None) -> int:
    """Assert the Spark DataFrame equals the SQL result as a multiset of rows."""
    s_cols, s_rows = spark_rows(df)
    o_cols, o_rows = sql_rows(base, sql, extra)
    return assert_rows_equal(s_cols, s_rows, o_cols, o_rows, check_columns)


def assert_rows_equal(s_cols, s_rows, o_cols, o_rows, check_columns: bool = True) -> int:
    if check_columns:
        assert s_cols == o_cols, f"columns differ: {s_cols} vs {o_cols}"
    left = Counter(tuple(canon(v) for v in r) for r in s_rows)
    right = Counter(tuple(canon(v) for v in r) for r in o_rows)
    if left != right:
        only_l = list((left - right).items())[:5]
        only_r = list((right - left).items())[:5]
        raise AssertionError(
            f"{len(s_rows)} vs {len(o_rows)} rows; only in Spark: {only_l}; only in SQL: {only_r}")
    return len(s_rows)


def shuffled_columns(df) -> list[list[str]]:
    """The columns that each shuffle of ``df``'s plan carries."""
    found, nodes = [], [df._jdf.queryExecution().executedPlan().initialPlan()]
    while nodes:
        node = nodes.pop()
        if node.nodeName() == "Exchange":
            found.append([node.output().apply(i).name() for i in range(node.output().size())])
        nodes += [node.children().apply(i) for i in range(node.children().size())]
    return found
