"""Comparison jobs over the stored tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from pasarlytics.operators import compare, ranking, totals
from pasarlytics.operators.series import monthly_income_by_account
from pasarlytics.plans import defaults as D
from pasarlytics.sources.tables import tables_of


def run_compare_periods(spark: SparkSession, tables_dir: str, current=D.CURRENT_RANGE,
                        previous=D.PREVIOUS_RANGE) -> DataFrame:
    return compare.compare_periods(tables_of(spark, tables_dir).income(), current, previous)


def run_income_month_to_date(spark: SparkSession, tables_dir: str,
                             as_of=D.REPORT_DATE) -> DataFrame:
    return compare.income_month_to_date(tables_of(spark, tables_dir).income(), as_of)


def run_metric_month_to_date(spark: SparkSession, tables_dir: str, as_of=D.REPORT_DATE,
                             types: Sequence[str] = D.REPORT_METRICS) -> DataFrame:
    return compare.metric_month_to_date(tables_of(spark, tables_dir).metrics(), as_of, types)


def run_income_day_over_day(spark: SparkSession, tables_dir: str,
                            as_of=D.REPORT_DATE) -> DataFrame:
    """Each store's income on a day against the day before."""
    return compare.income_day_over_day(tables_of(spark, tables_dir).income(), as_of)


def run_metric_day_over_day(spark: SparkSession, tables_dir: str, as_of=D.REPORT_DATE,
                            types: Sequence[str] = D.REPORT_METRICS) -> DataFrame:
    """Each store's visitors, orders and sales on a day against the day before."""
    return compare.metric_day_over_day(tables_of(spark, tables_dir).metrics(), as_of, types)


def run_income_vs_30_days_ago(spark: SparkSession, tables_dir: str,
                              as_of=D.REPORT_DATE) -> DataFrame:
    return compare.income_vs_30_days_ago(tables_of(spark, tables_dir).income(), as_of)


def run_income_vs_same_day_last_month(spark: SparkSession, tables_dir: str,
                                      as_of=D.REPORT_DATE) -> DataFrame:
    return compare.income_vs_same_day_last_month(tables_of(spark, tables_dir).income(), as_of)


def run_income_month_over_month(spark: SparkSession, tables_dir: str, year=D.REPORT_YEAR,
                                month=D.REPORT_MONTH) -> DataFrame:
    return compare.income_month_over_month(tables_of(spark, tables_dir).income(), year, month)


def run_income_quarter_over_quarter(spark: SparkSession, tables_dir: str, year=D.REPORT_YEAR,
                                    quarter=D.REPORT_QUARTER) -> DataFrame:
    return compare.income_quarter_over_quarter(tables_of(spark, tables_dir).income(), year, quarter)


def run_metric_month_over_month(spark: SparkSession, tables_dir: str, year=D.REPORT_YEAR,
                                month=D.REPORT_MONTH,
                                types: Sequence[str] = D.REPORT_METRICS) -> DataFrame:
    """Whole-month visitors, orders and sales per store against the month before."""
    return compare.metric_month_over_month(tables_of(spark, tables_dir).metrics(), year, month, types)


def run_compare_frames(spark: SparkSession, tables_dir: str, current=D.FRAME_CURRENT,
                       previous=D.FRAME_PREVIOUS) -> DataFrame:
    return compare.compare_frames(tables_of(spark, tables_dir).income(), current, previous)


def run_compare_latest_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    return compare.compare_latest_day(tables_of(spark, tables_dir).income())


def run_with_total(spark: SparkSession, tables_dir: str, as_of=D.REPORT_DATE) -> DataFrame:
    """Month-to-date income comparison with a total row per tenant."""
    accounts = compare.income_month_to_date(tables_of(spark, tables_dir).income(), as_of)
    return totals.with_total(accounts, zero_base="fill")


def run_with_money_total(spark: SparkSession, tables_dir: str, year=D.REPORT_YEAR) -> DataFrame:
    """Monthly income per store with one money total row per tenant."""
    monthly = monthly_income_by_account(tables_of(spark, tables_dir).income(), year)
    out = totals.with_money_total(monthly, ["net_income"])
    return out.select("username", "store_account_id", "month", "is_total", "net_income")


def run_months_by_income(spark: SparkSession, tables_dir: str, year=D.REPORT_YEAR) -> DataFrame:
    return ranking.months_by_income(tables_of(spark, tables_dir).income(), year)


def run_accounts_by_combined_income(spark: SparkSession, tables_dir: str,
                                    as_of=D.REPORT_DATE) -> DataFrame:
    return ranking.accounts_by_combined_income(tables_of(spark, tables_dir).income(), as_of)


# ------------------------------------------------------------------ DuckDB statements
# DuckDB statements over the stored tables (as views under their names) that
# state what each comparison returns. They join two separately aggregated
# periods with a full outer join, an independent formulation of the
# conditional aggregate above; the test suite compares the two.

def _d(value) -> str:
    return f"DATE '{value}'"


def _comparison_sql(table: str, value: str, cur: tuple[str, str], prev: tuple[str, str], *,
                    types=None, drop_zero=True, keep_current=False, zero_base="zero",
                    round_sql=None, tenant_guard=False) -> str:
    keys = ["username", "store_account_id"] + (["type"] if types else [])
    where = "store_account_id IS NOT NULL"
    if types:
        where += " AND type IN (" + ", ".join(f"'{t}'" for t in types) + ")"
    on = " AND ".join(f"c.{k} = p.{k}" for k in keys)
    pick = ", ".join(f"COALESCE(c.{k}, p.{k}) AS {k}" for k in keys)
    pct = {"zero": "0.0", "fill": "CASE WHEN diff = 0 THEN 0.0 END", "null": "NULL"}[zero_base]
    raw = "CAST(diff AS DOUBLE) / CAST(previous_value AS DOUBLE) * 100"
    if round_sql:
        raw = f"{round_sql}({raw}, 2)"
    filters = []
    if drop_zero:
        filters.append("NOT (current_value = 0 AND previous_value = 0)")
    if keep_current:
        filters.append("n_cur > 0")
    if tenant_guard:
        filters.append(f"username IN (SELECT username FROM {table} WHERE date BETWEEN "
                       f"{cur[0]} AND {cur[1]})")
    cond = " AND ".join(filters) or "TRUE"
    k = ", ".join(keys)
    return f"""
WITH c AS (
  SELECT {k}, SUM({value}) AS v, COUNT(*) AS n FROM {table}
  WHERE {where} AND date BETWEEN {cur[0]} AND {cur[1]} GROUP BY ALL),
p AS (
  SELECT {k}, SUM({value}) AS v FROM {table}
  WHERE {where} AND date BETWEEN {prev[0]} AND {prev[1]} GROUP BY ALL),
j AS (
  SELECT {pick},
         CAST(COALESCE(c.v, 0) AS DECIMAL(38,2)) AS current_value,
         CAST(COALESCE(p.v, 0) AS DECIMAL(38,2)) AS previous_value,
         COALESCE(c.n, 0) AS n_cur
  FROM c FULL OUTER JOIN p ON {on}),
d AS (SELECT *, CAST(current_value - previous_value AS DECIMAL(38,2)) AS diff FROM j)
SELECT {k}, current_value, previous_value, diff,
       CASE WHEN previous_value = 0 THEN {pct} ELSE {raw} END AS diff_pct
FROM d WHERE {cond}
"""


def _mtd_bounds(as_of) -> tuple:
    a = _d(as_of)
    return ((f"CAST(date_trunc('month', {a}) AS DATE)", a),
            (f"CAST(date_trunc('month', {a} - INTERVAL 1 MONTH) AS DATE)",
             f"CAST({a} - INTERVAL 1 MONTH AS DATE)"))


def _day_bounds(as_of, back: str) -> tuple:
    a = _d(as_of)
    return (a, a), (f"CAST({a} - INTERVAL {back} AS DATE)",) * 2


def income_month_to_date_sql(as_of) -> str:
    return _comparison_sql("income_days", "net_income", *_mtd_bounds(as_of))


def income_vs_30_days_ago_sql(as_of) -> str:
    bounds = _day_bounds(as_of, "30 DAY")
    accounts = _comparison_sql("income_days", "net_income", *bounds, drop_zero=False,
                               round_sql="round")
    cur, prev = bounds[0][0], bounds[1][0]
    return f"""
WITH a AS ({accounts}),
names AS (
  SELECT username, store_account_id,
         COALESCE(MAX(store_name) FILTER (WHERE date = {cur}),
                  MAX(store_name) FILTER (WHERE date = {prev})) AS store_name,
         COALESCE(MAX(account_name) FILTER (WHERE date = {cur}),
                  MAX(account_name) FILTER (WHERE date = {prev})) AS account_name
  FROM income_days WHERE date IN ({cur}, {prev}) GROUP BY ALL)
SELECT a.username, a.store_account_id, n.store_name, n.account_name, current_value,
       previous_value, diff, diff_pct
FROM a JOIN names n USING (username, store_account_id)
"""


_MTD = _mtd_bounds(D.REPORT_DATE)
_DOD = _day_bounds(D.REPORT_DATE, "1 DAY")
_DAY_MONTH = _day_bounds(D.REPORT_DATE, "1 MONTH")
_MONTH0 = f"MAKE_DATE({D.REPORT_YEAR}, {D.REPORT_MONTH}, 1)"
_MOM = ((_MONTH0, f"CAST({_MONTH0} + INTERVAL 1 MONTH - INTERVAL 1 DAY AS DATE)"),
        (f"CAST({_MONTH0} - INTERVAL 1 MONTH AS DATE)", f"CAST({_MONTH0} - INTERVAL 1 DAY AS DATE)"))
_QUARTER0 = f"MAKE_DATE({D.REPORT_YEAR}, {3 * (D.REPORT_QUARTER - 1) + 1}, 1)"
_QOQ = ((_QUARTER0, f"CAST({_QUARTER0} + INTERVAL 3 MONTH - INTERVAL 1 DAY AS DATE)"),
        (f"CAST({_QUARTER0} - INTERVAL 3 MONTH AS DATE)",
         f"CAST({_QUARTER0} - INTERVAL 1 DAY AS DATE)"))

COMPARE_PERIODS_SQL = _comparison_sql(
    "income_days", "net_income",
    (_d(D.CURRENT_RANGE[0]), _d(D.CURRENT_RANGE[1])),
    (_d(D.PREVIOUS_RANGE[0]), _d(D.PREVIOUS_RANGE[1])), drop_zero=False)
INCOME_MONTH_TO_DATE_SQL = income_month_to_date_sql(D.REPORT_DATE)
METRIC_MONTH_TO_DATE_SQL = _comparison_sql("admin_metrics", "value", *_MTD,
                                           types=D.REPORT_METRICS)
INCOME_DAY_OVER_DAY_SQL = _comparison_sql("income_days", "net_income", *_DOD)
METRIC_DAY_OVER_DAY_SQL = _comparison_sql("admin_metrics", "value", *_DOD,
                                          types=D.REPORT_METRICS)
INCOME_VS_SAME_DAY_LAST_MONTH_SQL = _comparison_sql(
    "income_days", "net_income", *_DAY_MONTH, drop_zero=False, keep_current=True,
    zero_base="fill")
INCOME_MONTH_OVER_MONTH_SQL = _comparison_sql("income_days", "net_income", *_MOM,
                                              tenant_guard=True)
METRIC_MONTH_OVER_MONTH_SQL = _comparison_sql("admin_metrics", "value", *_MOM,
                                              types=D.REPORT_METRICS)

INCOME_VS_30_DAYS_AGO_SQL = income_vs_30_days_ago_sql(D.REPORT_DATE)


def _with_total_sql(accounts_sql: str, zero_base: str, carry: str = "") -> str:
    pct = {"fill": "CASE WHEN diff = 0 THEN 0.0 END", "null": "NULL"}[zero_base]
    carry_sel = f", {carry}" if carry else ""
    carry_any = ", ".join(f"ANY_VALUE({c}) AS {c}" for c in carry.split(", ")) if carry else ""
    carry_any = f", {carry_any}" if carry else ""
    return f"""
WITH a AS ({accounts_sql}),
t AS (
  SELECT username, CAST(SUM(current_value) AS DECIMAL(38,2)) AS current_value,
         CAST(SUM(previous_value) AS DECIMAL(38,2)) AS previous_value,
         CAST(SUM(diff) AS DECIMAL(38,2)) AS diff{carry_any}
  FROM a GROUP BY username)
SELECT username, store_account_id, FALSE AS is_total{carry_sel}, current_value,
       previous_value, diff, diff_pct FROM a
UNION ALL
SELECT username, 'Total', TRUE{carry_sel}, current_value, previous_value, diff,
       CASE WHEN previous_value = 0 THEN {pct}
            ELSE CAST(diff AS DOUBLE) / CAST(previous_value AS DOUBLE) * 100 END
FROM t
"""


WITH_TOTAL_SQL = _with_total_sql(INCOME_MONTH_TO_DATE_SQL, "fill")
INCOME_QUARTER_OVER_QUARTER_SQL = _with_total_sql(
    _comparison_sql("income_days", "net_income", *_QOQ, drop_zero=False, zero_base="null",
                    round_sql="round_even"), "null")

_FC, _FP = D.FRAME_CURRENT, D.FRAME_PREVIOUS
COMPARE_FRAMES_SQL = f"""
WITH acc AS ({_comparison_sql("income_days", "net_income", (_d(_FC[0]), _d(_FC[1])),
                            (_d(_FP[0]), _d(_FP[1])), drop_zero=False, keep_current=True,
                            zero_base="null", round_sql="round_even")}),
labels AS (
  SELECT username,
         strftime(MIN(date) FILTER (WHERE date BETWEEN {_d(_FC[0])} AND {_d(_FC[1])}), '%B %Y')
           AS current_label,
         strftime(MIN(date) FILTER (WHERE date BETWEEN {_d(_FP[0])} AND {_d(_FP[1])}), '%B %Y')
           AS previous_label
  FROM income_days GROUP BY username),
l AS (SELECT acc.*, current_label, previous_label FROM acc JOIN labels USING (username))
{_with_total_sql("SELECT * FROM l", "null", "current_label, previous_label")
    .replace("WITH a AS (SELECT * FROM l),", ", a AS (SELECT * FROM l),")}
"""

COMPARE_LATEST_DAY_SQL = f"""
WITH latest AS (SELECT username, MAX(date) AS day FROM income_days GROUP BY username),
c AS (SELECT i.username, i.store_account_id, l.day, SUM(net_income) AS v
      FROM income_days i JOIN latest l ON i.username = l.username AND i.date = l.day
      GROUP BY ALL),
p AS (SELECT i.username, i.store_account_id, SUM(net_income) AS v
      FROM income_days i JOIN latest l ON i.username = l.username
       AND i.date = CAST(l.day - INTERVAL 1 MONTH AS DATE) GROUP BY ALL),
acc AS (SELECT c.username, c.store_account_id, c.day,
             CAST(c.v AS DECIMAL(38,2)) AS current_value,
             CAST(COALESCE(p.v, 0) AS DECIMAL(38,2)) AS previous_value,
             CAST(c.v - COALESCE(p.v, 0) AS DECIMAL(38,2)) AS diff
      FROM c LEFT JOIN p USING (username, store_account_id)),
a2 AS (SELECT *, CASE WHEN previous_value = 0 THEN NULL ELSE
         round_even(CAST(diff AS DOUBLE) / CAST(previous_value AS DOUBLE) * 100, 2) END
         AS diff_pct FROM acc)
{_with_total_sql("SELECT * FROM a2", "null", "day")
    .replace("WITH a AS (SELECT * FROM a2),", ", a AS (SELECT * FROM a2),")}
"""

WITH_MONEY_TOTAL_SQL = f"""
WITH m AS (
  SELECT username, store_account_id, CAST(date_trunc('month', date) AS DATE) AS month,
         CAST(SUM(net_income) AS DECIMAL(38,2)) AS net_income
  FROM income_days WHERE date BETWEEN MAKE_DATE({D.REPORT_YEAR}, 1, 1)
   AND MAKE_DATE({D.REPORT_YEAR}, 12, 31) GROUP BY ALL)
SELECT username, store_account_id, month, FALSE AS is_total, net_income FROM m
UNION ALL
SELECT username, NULL, NULL, TRUE, CAST(SUM(net_income) AS DECIMAL(38,2)) FROM m GROUP BY username
"""

MONTHS_BY_INCOME_SQL = f"""
WITH m AS (
  SELECT username, CAST(date_trunc('month', date) AS DATE) AS month,
         CAST(SUM(net_income) AS DECIMAL(38,2)) AS net_income
  FROM income_days WHERE year(date) = {D.REPORT_YEAR} GROUP BY ALL)
SELECT username, month, strftime(month, '%B') AS month_label, net_income,
       CAST(ROW_NUMBER() OVER (PARTITION BY username ORDER BY net_income, month) AS INTEGER)
         AS rank
FROM m
"""

ACCOUNTS_BY_COMBINED_INCOME_SQL = f"""
WITH a AS ({INCOME_MONTH_TO_DATE_SQL})
SELECT username, store_account_id,
       CAST(current_value + previous_value AS DECIMAL(38,2)) AS combined,
       CAST(ROW_NUMBER() OVER (PARTITION BY username
            ORDER BY current_value + previous_value, store_account_id) AS INTEGER) AS rank
FROM a
"""
