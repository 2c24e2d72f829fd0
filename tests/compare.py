"""Helpers to compare a Spark result with DuckDB over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

VIEWS = (
    "shop_orders", "order_items", "order_payments", "order_reviews", "customers",
    "sellers", "products", "product_category_translation", "geolocation", "earlier_reviews",
)


def duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for v in VIEWS:
        path = os.path.join(root, f"{v}.parquet")
        con.execute(f"CREATE VIEW {v} AS SELECT * FROM read_parquet('{path}')")
    return con


def norm(v):
    if v is None:
        return None
    if isinstance(v, decimal.Decimal):
        return format(v.normalize(), "f") if v == v.to_integral() else format(v, "f").rstrip("0").rstrip(".")
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, int) and not isinstance(v, bool):
        return str(v)
    return v


def rows_of(values) -> list[tuple]:
    return [tuple(norm(x) for x in r) for r in values]


def key(t):
    return tuple((x is not None, str(x)) for x in t)


def assert_same(spark_df, con, sql: str, ordered: bool = False):
    got = rows_of(spark_df.collect())
    res = con.sql(sql)
    want = rows_of(res.fetchall())
    assert list(spark_df.columns) == list(res.columns), (spark_df.columns, res.columns)
    if not ordered:
        got, want = sorted(got, key=key), sorted(want, key=key)
    assert len(got) == len(want), f"{len(got)} rows vs {len(want)} expected"
    for g, w in zip(got, want):
        assert g == w, f"{g} != {w}"
