"""Comparison of Spark results with DuckDB reference SQL, as bags of rows."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter

import duckdb
import pandas as pd
from pyspark.sql import DataFrame

SOURCE_TABLES = (
    "customers_dataset",
    "geolocation_dataset",
    "orders_dataset",
    "order_items_dataset",
    "order_payments_dataset",
    "order_reviews_dataset",
    "products_dataset",
    "sellers_dataset",
    "product_category_name_translation_dataset",
    "customers_next_dataset",
)


def duckdb_over(source_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in SOURCE_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{source_dir}/{t}.parquet')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 9)
    if isinstance(v, pd.Timestamp):
        if v is pd.NaT:
            return None
        if v.tzinfo is not None:
            v = v.tz_convert("UTC").tz_localize(None)
        return v.to_pydatetime()
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if hasattr(v, "item"):
        return _norm(v.item())
    return v


def rows_of_spark(df: DataFrame) -> Counter:
    return Counter(tuple(_norm(x) for x in r) for r in df.collect())


def rows_of_duckdb(con: duckdb.DuckDBPyConnection, sql: str) -> Counter:
    out = Counter()
    for r in con.execute(sql).fetchall():
        out[tuple(_norm(x) for x in r)] += 1
    return out


def assert_same_bag(actual: Counter, expected: Counter) -> None:
    missing = expected - actual
    extra = actual - expected
    assert not missing and not extra, (
        f"{sum(missing.values())} rows missing, e.g. {list(missing)[:3]}; "
        f"{sum(extra.values())} rows extra, e.g. {list(extra)[:3]}"
    )
