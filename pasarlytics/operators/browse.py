"""Browsing stored rows: filtered projections in a fixed order.

Optional filters are simply left out of the plan when not given, so the
Parquet scan receives exactly the predicates that apply. A range needs both
bounds; one bound alone is ignored, as users of the browse screens expect.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pasarlytics.functions import periods

ALL = "All"


def _range(df: DataFrame, start, end) -> DataFrame:
    if start is None or end is None:
        return df
    return df.where(F.col("date").between(F.lit(periods.as_date(start)),
                                          F.lit(periods.as_date(end))))


def browse_income(income: DataFrame, account: str | None = None,
                  start=None, end=None) -> DataFrame:
    """Date, account and amount, newest first within each tenant."""
    rows = _range(income, start, end)
    if account is not None:
        rows = rows.where(F.col("store_account_id") == account)
    return (rows.select("username", "date", "store_account_id", "net_income")
            .orderBy(F.col("username"), F.col("date").desc_nulls_first()))


def browse_metrics(metrics: DataFrame, account: str | None = None,
                   metric_type: str | None = None, start=None, end=None) -> DataFrame:
    """Entered metric rows, newest first; ``All`` as type means no type filter."""
    rows = _range(metrics, start, end)
    if account is not None:
        rows = rows.where(F.col("store_account_id") == account)
    if metric_type is not None and metric_type != ALL:
        rows = rows.where(F.col("type") == metric_type)
    return (rows.select("username", "date", "store_account_id", "type", "value")
            .orderBy(F.col("username"), F.col("date").desc_nulls_first()))


def list_stores(stores: DataFrame) -> DataFrame:
    """Registered stores ordered by marketplace, then account, in binary order."""
    return (stores.select("username", "store_account_id", "store_name", "account_name")
            .orderBy("username", "store_name", "account_name"))


def stores_by_created(stores: DataFrame) -> DataFrame:
    """Registered stores with their creation date, oldest first."""
    return (stores.select("username", "store_account_id", "store_name", "account_name",
                          "store_create_date")
            .orderBy("username", "store_create_date"))
