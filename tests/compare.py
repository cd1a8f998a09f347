"""Comparing Spark results with DuckDB reference SQL."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb
import pandas as pd

TABLES = (
    "shop_customers",
    "catalog_products",
    "shop_orders",
    "order_lines",
    "order_status_changes",
    "catalog_pages",
    "price_changes",
)


def duckdb_over(location: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with every stored table of ``location`` as a view."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(location, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 9)
    if isinstance(v, pd.Timestamp):
        v = v.to_pydatetime()
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if hasattr(v, "tolist") and not isinstance(v, (str, bytes)):
        v = v.tolist()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "item"):
        return _norm(v.item())
    return v


def rows_of_spark(df) -> list[tuple]:
    return [tuple(_norm(x) for x in r) for r in df.collect()]


def rows_of_duckdb(con, sql: str) -> tuple[list[str], list[tuple]]:
    rel = con.execute(sql)
    cols = [d[0] for d in rel.description]
    return cols, [tuple(_norm(x) for x in r) for r in rel.fetchall()]


def _key(row):
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in row)


def assert_same(spark_df, con, sql: str, ordered: bool | None = None) -> None:
    """Spark rows equal the SQL rows: same columns, same multiset, and same order when
    the SQL ends with ORDER BY."""
    cols, expected = rows_of_duckdb(con, sql)
    actual = rows_of_spark(spark_df)
    assert spark_df.columns == cols, (spark_df.columns, cols)
    if ordered is None:
        tail = sql.strip().upper().rsplit(")", 1)[-1]
        ordered = "ORDER BY" in tail
    if not ordered:
        actual = sorted(actual, key=_key)
        expected = sorted(expected, key=_key)
    assert len(actual) == len(expected), (len(actual), len(expected))
    for a, e in zip(actual, expected):
        assert _approx_equal(a, e), (a, e)


def _approx_equal(a, e) -> bool:
    if isinstance(a, tuple) and isinstance(e, tuple):
        return len(a) == len(e) and all(_approx_equal(x, y) for x, y in zip(a, e))
    if isinstance(a, float) or isinstance(e, float):
        if a is None or e is None:
            return a is None and e is None
        return math.isclose(float(a), float(e), rel_tol=1e-9, abs_tol=1e-9)
    return a == e
