"""Time series and lookups over stored income and entered metrics.

Every series keeps ``username`` in its grouping key, so one job answers for
all tenants. Date parameters become literal ranges that reach the Parquet
scan as pushed filters; partial aggregation runs before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pasarlytics.functions import periods
from pasarlytics.schemas import MONEY_SUM


def _between(start, end):
    return F.col("date").between(F.lit(periods.as_date(start)), F.lit(periods.as_date(end)))


def _accounts(df: DataFrame, accounts: Sequence[str] | None) -> DataFrame:
    """An empty or missing account list means all accounts."""
    return df.where(F.col("store_account_id").isin(list(accounts))) if accounts else df


def income_date_range(income: DataFrame) -> DataFrame:
    """First and last income date per tenant."""
    return income.groupBy("username").agg(
        F.min("date").alias("first_date"), F.max("date").alias("last_date"))


def income_accounts(income: DataFrame) -> DataFrame:
    """Accounts that have stored income, compared exactly."""
    return income.select("username", "store_account_id").distinct()


def metric_types(metrics: DataFrame) -> DataFrame:
    """Distinct metric types per tenant, compared exactly."""
    return metrics.where(F.col("type").isNotNull()).select("username", "type").distinct()


def income_years(income: DataFrame) -> DataFrame:
    return (income.where(F.col("date").isNotNull())
            .select("username", F.year("date").cast("int").alias("year")).distinct())


def daily_income(income: DataFrame, start, end) -> DataFrame:
    """Net income per tenant and day over all accounts; empty days are absent."""
    return (income.where(_between(start, end))
            .groupBy("username", "date")
            .agg(F.sum("net_income").cast(MONEY_SUM).alias("net_income")))


def daily_income_by_account(income: DataFrame, start, end,
                            accounts: Sequence[str] | None = None) -> DataFrame:
    rows = _accounts(income.where(_between(start, end)), accounts)
    return (rows.groupBy("username", "store_account_id", "date")
            .agg(F.sum("net_income").cast(MONEY_SUM).alias("net_income")))


def metric_series(metrics: DataFrame, metric_type: str, start, end,
                  accounts: Sequence[str] | None = None) -> DataFrame:
    """Distinct (account, date, value) of one type: equal entries collapse.

    This is a distinct, not a sum: two entries of the same value on a day
    show once, different values of a day stay separate rows.
    """
    rows = _accounts(metrics.where((F.col("type") == metric_type) & _between(start, end)),
                     accounts)
    return rows.select("username", "store_account_id", "date", "value").distinct()


def metric_series_overview(metrics: DataFrame, types: Sequence[str], start, end,
                           accounts: Sequence[str] | None = None) -> DataFrame:
    """The series of several types as one table."""
    rows = _accounts(metrics.where(F.col("type").isin(list(types)) & _between(start, end)), accounts)
    return rows.select("username", "type", "store_account_id", "date", "value").distinct()


def daily_metric_total(metrics: DataFrame, metric_type: str, start, end) -> DataFrame:
    """Sum of one type per tenant and day; a day of only null values is null."""
    return (metrics.where((F.col("type") == metric_type) & _between(start, end))
            .groupBy("username", "date")
            .agg(F.sum("value").cast(MONEY_SUM).alias("value")))


def monthly_income(income: DataFrame, year: int) -> DataFrame:
    """Net income per tenant and calendar month of ``year``."""
    start, end = periods.year_range(year)
    return (income.where(_between(start, end))
            .groupBy("username", F.trunc("date", "month").alias("month"))
            .agg(F.sum("net_income").cast(MONEY_SUM).alias("net_income")))


def monthly_income_by_account(income: DataFrame, year: int) -> DataFrame:
    start, end = periods.year_range(year)
    return (income.where(_between(start, end))
            .groupBy("username", "store_account_id", F.trunc("date", "month").alias("month"))
            .agg(F.sum("net_income").cast(MONEY_SUM).alias("net_income")))


def quarterly_income(income: DataFrame, year: int, as_of) -> DataFrame:
    """Net income per tenant and quarter of ``year``, cut off for the running year."""
    limit = periods.quarter_limit(year, as_of)
    start = periods.year_range(year)[0]
    end = periods.quarter_range(year, limit)[1]
    return (income.where(_between(start, end))
            .groupBy("username", F.quarter("date").cast("int").alias("quarter"))
            .agg(F.sum("net_income").cast(MONEY_SUM).alias("net_income")))


def completed_quarters(income: DataFrame, as_of) -> DataFrame:
    """Quarters offered for the quarterly report, per tenant and income year."""
    d = periods.as_date(as_of)
    years = income_years(income)
    count = (F.when(F.col("year") < d.year, F.lit(4))
             .when(F.col("year") == d.year, F.lit(periods.quarter_of(d) - 1))
             .otherwise(F.lit(0)))
    return (years.withColumn("_n", count).where(F.col("_n") >= 1)
            .select("username", "year", F.explode(F.sequence(F.lit(1), F.col("_n"))).alias("_q"))
            .select("username", "year", F.col("_q").cast("int").alias("quarter")))


def completed_years(income: DataFrame, as_of) -> DataFrame:
    d = periods.as_date(as_of)
    return income_years(income).withColumn("is_complete", F.col("year") < F.lit(d.year))


def income_by_marketplace(income: DataFrame, year: int) -> DataFrame:
    """Net income per tenant, marketplace and month of ``year``.

    Marketplace names are typed by hand (``shopee``, ``SHOPEE``, `` Shopee``),
    so they are trimmed and lower-cased before grouping. ``accounts`` counts
    the distinct account ids that earned in the month.
    """
    start, end = periods.year_range(year)
    market = F.lower(F.trim(F.col("store_name")))
    return (income.where(_between(start, end))
            .groupBy("username", market.alias("marketplace"),
                     F.trunc("date", "month").alias("month"))
            .agg(F.sum("net_income").cast(MONEY_SUM).alias("net_income"),
                 F.countDistinct("store_account_id").alias("accounts")))
