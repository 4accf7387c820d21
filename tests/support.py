"""Helpers to compare Spark results with DuckDB statements over the same tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
from collections import Counter

import duckdb
import pandas as pd

TABLE_NAMES = ("income_days", "seller_stores", "admin_metrics", "upload_files", "sheet_rows",
               "store_requests", "file_loads", "reload_rows")


def duck(sql: str, tables_dir: str) -> pd.DataFrame:
    con = duckdb.connect()
    for name in TABLE_NAMES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{tables_dir}/{name}.parquet')")
    return con.execute(sql).df()


def canon(value):
    """A hashable, type-insensitive form of one cell."""
    if value is None or value is pd.NaT or value is pd.NA:
        return None
    if isinstance(value, float):
        if math.isnan(value):
            return None
        return round(value, 6)
    if isinstance(value, decimal.Decimal):
        return round(float(value), 6)
    if isinstance(value, pd.Timestamp):
        return value.to_pydatetime().isoformat()
    if isinstance(value, dt.datetime):
        return value.isoformat()
    if isinstance(value, dt.date):
        return dt.datetime(value.year, value.month, value.day).isoformat()
    if isinstance(value, bool):
        return value
    if hasattr(value, "tolist") and not isinstance(value, (str, bytes)):
        value = value.tolist()
    if isinstance(value, (list, tuple)):
        return tuple(canon(v) for v in value)
    if isinstance(value, int):
        return round(float(value), 6)
    return value


def rows_of(pdf: pd.DataFrame, columns) -> Counter:
    out = Counter()
    for rec in pdf[list(columns)].itertuples(index=False, name=None):
        out[tuple(canon(v) for v in rec)] += 1
    return out


def assert_same_rows(spark_df, expected: pd.DataFrame, columns=None) -> None:
    """Spark rows equal the expected rows as a multiset, compared by column name."""
    got = spark_df.toPandas()
    columns = list(columns or got.columns)
    assert list(got.columns) == list(expected.columns), (list(got.columns), list(expected.columns))
    g, e = rows_of(got, columns), rows_of(expected, columns)
    missing, extra = e - g, g - e
    assert not missing and not extra, (
        f"{sum(missing.values())} expected rows missing, {sum(extra.values())} unexpected; "
        f"missing e.g. {list(missing)[:3]}, unexpected e.g. {list(extra)[:3]}")
