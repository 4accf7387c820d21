"""Series, lookup and browse jobs over the stored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pasarlytics.operators import browse, series
from pasarlytics.plans import defaults as D
from pasarlytics.sources.tables import tables_of


def run_income_date_range(spark: SparkSession, tables_dir: str) -> DataFrame:
    return series.income_date_range(tables_of(spark, tables_dir).income())


def run_income_accounts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return series.income_accounts(tables_of(spark, tables_dir).income())


def run_metric_types(spark: SparkSession, tables_dir: str) -> DataFrame:
    return series.metric_types(tables_of(spark, tables_dir).metrics())


def run_income_years(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Calendar years in which each tenant has stored income."""
    return series.income_years(tables_of(spark, tables_dir).income())


def run_daily_income(spark: SparkSession, tables_dir: str, start=D.HISTORY_START,
                     end=D.HISTORY_END) -> DataFrame:
    return series.daily_income(tables_of(spark, tables_dir).income(), start, end)


def run_daily_income_by_account(spark: SparkSession, tables_dir: str, start=D.HISTORY_START,
                                end=D.HISTORY_END, accounts=None) -> DataFrame:
    """Net income per tenant, account and day within a date range."""
    return series.daily_income_by_account(tables_of(spark, tables_dir).income(), start, end, accounts)


def run_metric_series(spark: SparkSession, tables_dir: str, metric_type=D.VISITORS,
                      start=D.HISTORY_START, end=D.HISTORY_END, accounts=None) -> DataFrame:
    return series.metric_series(tables_of(spark, tables_dir).metrics(), metric_type, start, end,
                                accounts)


def run_metric_series_overview(spark: SparkSession, tables_dir: str, start=D.HISTORY_START,
                               end=D.HISTORY_END, accounts=None) -> DataFrame:
    return series.metric_series_overview(tables_of(spark, tables_dir).metrics(), D.REPORT_METRICS,
                                         start, end, accounts)


def run_daily_metric_total(spark: SparkSession, tables_dir: str, metric_type=D.SALES,
                           start=D.HISTORY_START, end=D.HISTORY_END) -> DataFrame:
    return series.daily_metric_total(tables_of(spark, tables_dir).metrics(), metric_type, start, end)


def run_monthly_income(spark: SparkSession, tables_dir: str, year=D.REPORT_YEAR) -> DataFrame:
    return series.monthly_income(tables_of(spark, tables_dir).income(), year)


def run_quarterly_income(spark: SparkSession, tables_dir: str, year=D.REPORT_YEAR,
                         as_of=D.REPORT_DATE) -> DataFrame:
    return series.quarterly_income(tables_of(spark, tables_dir).income(), year, as_of)


def run_completed_quarters(spark: SparkSession, tables_dir: str,
                           as_of=D.REPORT_DATE) -> DataFrame:
    return series.completed_quarters(tables_of(spark, tables_dir).income(), as_of)


def run_completed_years(spark: SparkSession, tables_dir: str, as_of=D.REPORT_DATE) -> DataFrame:
    """Each tenant's income years flagged complete or still running."""
    return series.completed_years(tables_of(spark, tables_dir).income(), as_of)


def run_income_by_marketplace(spark: SparkSession, tables_dir: str,
                              year=D.REPORT_YEAR) -> DataFrame:
    return series.income_by_marketplace(tables_of(spark, tables_dir).income(), year)


def run_browse_income(spark: SparkSession, tables_dir: str, account=None,
                      start=D.BROWSE_START, end=D.BROWSE_END) -> DataFrame:
    return browse.browse_income(tables_of(spark, tables_dir).income(), account, start, end)


def run_browse_metrics(spark: SparkSession, tables_dir: str, account=None,
                       metric_type=D.ORDERS, start=D.BROWSE_START,
                       end=D.BROWSE_END) -> DataFrame:
    return browse.browse_metrics(tables_of(spark, tables_dir).metrics(), account, metric_type,
                                 start, end)


def run_list_stores(spark: SparkSession, tables_dir: str) -> DataFrame:
    return browse.list_stores(tables_of(spark, tables_dir).stores())


def run_stores_by_created(spark: SparkSession, tables_dir: str) -> DataFrame:
    return browse.stores_by_created(tables_of(spark, tables_dir).stores())


# ------------------------------------------------------------------ DuckDB statements
# DuckDB statements over the stored tables stating what each job returns.

def _d(value) -> str:
    return f"DATE '{value}'"


_HISTORY = f"{_d(D.HISTORY_START)} AND {_d(D.HISTORY_END)}"
_BROWSE = f"{_d(D.BROWSE_START)} AND {_d(D.BROWSE_END)}"
_AS_OF = _d(D.REPORT_DATE)

INCOME_DATE_RANGE_SQL = """
SELECT username, MIN(date) AS first_date, MAX(date) AS last_date FROM income_days GROUP BY username
"""
INCOME_ACCOUNTS_SQL = "SELECT DISTINCT username, store_account_id FROM income_days"
METRIC_TYPES_SQL = "SELECT DISTINCT username, type FROM admin_metrics WHERE type IS NOT NULL"
INCOME_YEARS_SQL = """
SELECT DISTINCT username, CAST(year(date) AS INTEGER) AS year FROM income_days WHERE date IS NOT NULL
"""
DAILY_INCOME_SQL = f"""
SELECT username, date, CAST(SUM(net_income) AS DECIMAL(38,2)) AS net_income
FROM income_days WHERE date BETWEEN {_HISTORY} GROUP BY ALL
"""
DAILY_INCOME_BY_ACCOUNT_SQL = f"""
SELECT username, store_account_id, date, CAST(SUM(net_income) AS DECIMAL(38,2)) AS net_income
FROM income_days WHERE date BETWEEN {_HISTORY} GROUP BY ALL
"""
METRIC_SERIES_SQL = f"""
SELECT DISTINCT username, store_account_id, date, value FROM admin_metrics
WHERE type = '{D.VISITORS}' AND date BETWEEN {_HISTORY}
"""
METRIC_SERIES_OVERVIEW_SQL = f"""
SELECT DISTINCT username, type, store_account_id, date, value FROM admin_metrics
WHERE type IN {D.REPORT_METRICS} AND date BETWEEN {_HISTORY}
"""
DAILY_METRIC_TOTAL_SQL = f"""
SELECT username, date, CAST(SUM(value) AS DECIMAL(38,2)) AS value FROM admin_metrics
WHERE type = '{D.SALES}' AND date BETWEEN {_HISTORY} GROUP BY ALL
"""
MONTHLY_INCOME_SQL = f"""
SELECT username, CAST(date_trunc('month', date) AS DATE) AS month,
       CAST(SUM(net_income) AS DECIMAL(38,2)) AS net_income
FROM income_days WHERE year(date) = {D.REPORT_YEAR} GROUP BY ALL
"""
# Quarter limit: 4, or for the year of as_of the quarter of as_of minus one month.
QUARTERLY_INCOME_SQL = f"""
WITH lim AS (
  SELECT CASE WHEN {D.REPORT_YEAR} = year({_AS_OF})
              THEN quarter(CAST({_AS_OF} - INTERVAL 1 MONTH AS DATE)) ELSE 4 END AS q)
SELECT username, CAST(quarter(date) AS INTEGER) AS quarter,
       CAST(SUM(net_income) AS DECIMAL(38,2)) AS net_income
FROM income_days, lim
WHERE year(date) = {D.REPORT_YEAR} AND quarter(date) <= lim.q GROUP BY ALL
"""
COMPLETED_QUARTERS_SQL = f"""
WITH y AS ({INCOME_YEARS_SQL}), q AS (SELECT CAST(range AS INTEGER) AS quarter FROM range(1, 5))
SELECT username, year, quarter FROM y, q
WHERE year < year({_AS_OF})
   OR (year = year({_AS_OF}) AND quarter < quarter({_AS_OF}))
"""
COMPLETED_YEARS_SQL = f"""
SELECT username, year, year < year({_AS_OF}) AS is_complete FROM ({INCOME_YEARS_SQL})
"""
BROWSE_INCOME_SQL = f"""
SELECT username, date, store_account_id, net_income FROM income_days WHERE date BETWEEN {_BROWSE}
"""
BROWSE_METRICS_SQL = f"""
SELECT username, date, store_account_id, type, value FROM admin_metrics
WHERE type = '{D.ORDERS}' AND date BETWEEN {_BROWSE}
"""
LIST_STORES_SQL = "SELECT username, store_account_id, store_name, account_name FROM seller_stores"
STORES_BY_CREATED_SQL = """
SELECT username, store_account_id, store_name, account_name, store_create_date FROM seller_stores
"""
INCOME_BY_MARKETPLACE_SQL = f"""
SELECT username, lower(trim(store_name)) AS marketplace,
       CAST(date_trunc('month', date) AS DATE) AS month,
       CAST(SUM(net_income) AS DECIMAL(38,2)) AS net_income,
       COUNT(DISTINCT store_account_id) AS accounts
FROM income_days WHERE year(date) = {D.REPORT_YEAR} GROUP BY ALL
"""
