"""All comparison tables of the reports as readers see them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pasarlytics.functions import display
from pasarlytics.plans import defaults as D
from pasarlytics.plans import reports
from pasarlytics.sources.tables import Tables, tables_of


def report_display(current_month: DataFrame, monthly: DataFrame, quarterly: DataFrame) -> DataFrame:
    """The comparison rows of the three reports with amounts and percents as text.

    Income is rounded half to even to whole rupiah. Visitors, orders and sales lose
    their decimals; only the first two go without ``Rp``. Percents have thousands
    separators in the quarterly report, in the monthly one's income table and for
    the accounts of the month-to-date income table.
    """
    columns = ["section", "username", "store_account_id", "is_total", "current_value", "previous_value", "diff", "diff_pct"]
    parts = [current_month.select(F.lit("current_month").alias("report"), *columns),
             monthly.where("section != 'monthly'").withColumn("is_total", F.lit(False))
             .select(F.lit("monthly").alias("report"), *columns),
             quarterly.where("section != 'quarterly'").select(F.lit("quarterly").alias("report"), *columns)]
    rows = parts[0].unionByName(parts[1]).unionByName(parts[2])
    section = F.col("section")
    metric = F.substring_index(section, "_", 1)

    def amount(name: str):
        value = F.col(name)
        text = F.format_number(F.when(metric.isin(*D.REPORT_METRICS), value - value % 1).otherwise(value), 0)
        return F.concat(F.when(metric.isin(D.VISITORS, D.ORDERS), "").otherwise("Rp"), text)

    separators = ((F.col("report") == "quarterly") | (section == "income_mom")
                  | ((section == "income_mtd") & ~F.col("is_total")))
    return rows.select(
        "report", "section", "username", "store_account_id", "is_total", amount("current_value").alias("current_text"),
        amount("previous_value").alias("previous_text"), amount("diff").alias("diff_text"),
        display.exact_percent_text(F.col("diff"), F.col("previous_value"), F.col("diff_pct"), separators).alias("pct_text"))


def run_report_display(spark: SparkSession, tables_dir: str | Tables, as_of=D.REPORT_DATE, year=D.REPORT_YEAR,
                       month=D.REPORT_MONTH, quarter=D.REPORT_QUARTER) -> DataFrame:
    """The comparison tables of the current-month, monthly and quarterly reports as text."""
    t = tables_of(spark, tables_dir)
    return report_display(reports.current_month_report(t.income(), t.metrics(), as_of),
                          reports.monthly_report(t.income(), t.metrics(), year, month),
                          reports.quarterly_report(t.income(), year, quarter, as_of))


def _amount_sql(name: str) -> str:
    return f"""
  CASE WHEN metric IN ('Pengunjung', 'Pesanan') THEN '' ELSE 'Rp' END
  || CASE WHEN {name} < 0 AND {name} >= -0.5 AND metric = 'income' THEN '-0'
          ELSE format('{{:,}}', CAST(CASE WHEN metric = 'income' THEN round_even({name}, 0) ELSE trunc({name}) END AS HUGEINT)) END"""


REPORT_DISPLAY_SQL = f"""
WITH all_rows AS (
  SELECT 'current_month' AS report, section, username, store_account_id, is_total,
         current_value, previous_value, diff, diff_pct FROM ({reports.CURRENT_MONTH_REPORT_SQL})
  UNION ALL SELECT 'monthly', section, username, store_account_id, false,
         current_value, previous_value, diff, diff_pct FROM ({reports.MONTHLY_REPORT_SQL}) WHERE section <> 'monthly'
  UNION ALL SELECT 'quarterly', section, username, store_account_id, is_total,
         current_value, previous_value, diff, diff_pct FROM ({reports.QUARTERLY_REPORT_SQL}) WHERE section <> 'quarterly'),
whole AS (
  SELECT *, CASE WHEN regexp_matches(section, '^(income|qoq)') THEN 'income' ELSE split_part(section, '_', 1) END AS metric,
         abs(CAST(diff * 100 AS HUGEINT)) * 10000 AS n, abs(CAST(previous_value * 100 AS HUGEINT)) AS p
  FROM all_rows),
rounded AS (
  SELECT *, CASE WHEN p = 0 THEN 0 ELSE n // p + CASE WHEN 2 * (n % p) > p OR (2 * (n % p) = p AND (n // p) % 2 = 1)
                                                      THEN 1 ELSE 0 END END AS h
  FROM whole)
SELECT report, section, username, store_account_id, is_total, {_amount_sql('current_value')} AS current_text,
  {_amount_sql('previous_value')} AS previous_text, {_amount_sql('diff')} AS diff_text,
  CASE WHEN diff_pct IS NOT NULL THEN
    CASE WHEN diff < 0 AND previous_value > 0 OR diff > 0 AND previous_value < 0 THEN '-' ELSE '' END
    || CASE WHEN report = 'quarterly' OR section = 'income_mom' OR section = 'income_mtd' AND NOT is_total
            THEN format('{{:,}}', h // 100) ELSE CAST(h // 100 AS VARCHAR) END
    || '.' || lpad(CAST(h % 100 AS VARCHAR), 2, '0') || '%' END AS pct_text
FROM rounded"""
