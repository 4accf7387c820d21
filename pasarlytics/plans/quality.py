"""Data-check and summary jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pasarlytics.operators import quality as Q
from pasarlytics.plans import defaults as D
from pasarlytics.session import run_dir
from pasarlytics.sources.tables import Tables, tables_of


def load_check_tables(spark: SparkSession, tables: Tables, out: str) -> DataFrame:
    """Count key-rule breaks, and write null-key rows to ``<out>/quarantine/<table>``."""
    income, metrics, stores = tables.income(), tables.metrics(), tables.stores()
    for name, df in (("income_days", income), ("admin_metrics", metrics),
                     ("seller_stores", stores)):
        _, bad = Q.split_null_keys(df, name)
        bad.write.mode("overwrite").parquet(f"{out}/quarantine/{name}")
    counts = Q.key_check_counts(income, metrics, stores)
    counts.write.mode("overwrite").parquet(f"{out}/key_checks")
    return spark.read.parquet(f"{out}/key_checks")


def run_load_check_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load_check_tables(spark, tables_of(spark, tables_dir), run_dir(spark, "load_check"))


def run_orphan_income(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = tables_of(spark, tables_dir)
    return Q.orphan_income(t.income(), t.stores())


def run_duplicate_store_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Q.duplicate_store_ids(tables_of(spark, tables_dir).stores())


def run_income_gaps(spark: SparkSession, tables_dir: str, as_of=D.HISTORY_END,
                    min_days: int = D.GAP_MIN_DAYS) -> DataFrame:
    """Stretches for which sellers still need to upload statements."""
    t = tables_of(spark, tables_dir)
    return Q.income_gaps(t.stores(), t.income(), as_of, min_days)


def run_store_activity_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = tables_of(spark, tables_dir)
    return Q.store_activity_summary(t.stores(), t.income())


def run_account_daily_scorecard(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = tables_of(spark, tables_dir)
    return Q.account_daily_scorecard(t.income(), t.metrics())


def run_approx_daily_income_percentiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Q.approx_daily_income_percentiles(tables_of(spark, tables_dir).income())


# ------------------------------------------------------------------ DuckDB statements

LOAD_CHECK_TABLES_SQL = """
SELECT table_name, reason, CAST(rows AS BIGINT) AS rows FROM (
  SELECT 'income_days' AS table_name, 'null_key' AS reason,
         COUNT(*) FILTER (WHERE username IS NULL OR date IS NULL OR store_account_id IS NULL)
           AS rows FROM income_days
  UNION ALL
  SELECT 'admin_metrics', 'null_key',
         COUNT(*) FILTER (WHERE username IS NULL OR date IS NULL OR store_account_id IS NULL)
  FROM admin_metrics
  UNION ALL
  SELECT 'seller_stores', 'null_key',
         COUNT(*) FILTER (WHERE username IS NULL OR store_account_id IS NULL) FROM seller_stores
  UNION ALL
  SELECT 'income_days', 'repeated_key', COALESCE(SUM(c), 0) FROM (
    SELECT COUNT(*) AS c FROM income_days
    WHERE username IS NOT NULL AND date IS NOT NULL AND store_account_id IS NOT NULL
    GROUP BY username, date, store_account_id HAVING COUNT(*) > 1))
WHERE rows > 0
"""

ORPHAN_INCOME_SQL = """
SELECT username, store_account_id, CAST(COUNT(*) AS BIGINT) AS rows, MIN(date) AS first_date,
       MAX(date) AS last_date, CAST(SUM(net_income) AS DECIMAL(38,2)) AS net_income
FROM income_days i WHERE NOT EXISTS (
  SELECT 1 FROM seller_stores s WHERE s.username = i.username
   AND s.store_account_id = i.store_account_id)
GROUP BY ALL
"""

DUPLICATE_STORE_IDS_SQL = """
SELECT username, lower(store_account_id) AS id_lower,
       list_sort(list_distinct(list(store_account_id))) AS ids, CAST(COUNT(*) AS BIGINT) AS stores
FROM seller_stores GROUP BY ALL HAVING COUNT(*) > 1
"""

STORE_ACTIVITY_SUMMARY_SQL = """
WITH d AS (SELECT username, store_account_id, date, SUM(net_income) AS v
           FROM income_days GROUP BY ALL),
p AS (SELECT username, store_account_id, MIN(date) AS first_date, MAX(date) AS last_date,
             COUNT(date) AS n, SUM(v) AS total FROM d GROUP BY ALL)
SELECT s.uniqueid, s.username, s.store_account_id, p.first_date, p.last_date,
       CAST(COALESCE(p.n, 0) AS BIGINT) AS income_days,
       CAST(p.total AS DECIMAL(38,2)) AS total_income
FROM seller_stores s LEFT JOIN p
  ON p.username = s.username AND p.store_account_id = s.store_account_id
"""

ACCOUNT_DAILY_SCORECARD_SQL = """
WITH i AS (SELECT username, store_account_id, date, SUM(net_income) AS v FROM income_days
           WHERE date IS NOT NULL AND store_account_id IS NOT NULL GROUP BY ALL),
m AS (SELECT username, store_account_id, date,
             SUM(value) FILTER (WHERE type = 'Pengunjung') AS visitors,
             SUM(value) FILTER (WHERE type = 'Pesanan') AS orders,
             SUM(value) FILTER (WHERE type = 'Penjualan') AS sales
      FROM admin_metrics
      WHERE type IN ('Pengunjung', 'Pesanan', 'Penjualan') AND date IS NOT NULL
        AND store_account_id IS NOT NULL GROUP BY ALL)
SELECT COALESCE(i.username, m.username) AS username,
       COALESCE(i.store_account_id, m.store_account_id) AS store_account_id,
       COALESCE(i.date, m.date) AS date,
       CAST(i.v AS DECIMAL(38,2)) AS net_income, CAST(m.visitors AS DECIMAL(38,2)) AS visitors,
       CAST(m.orders AS DECIMAL(38,2)) AS orders, CAST(m.sales AS DECIMAL(38,2)) AS sales
FROM i FULL OUTER JOIN m
  ON i.username = m.username AND i.store_account_id = m.store_account_id AND i.date = m.date
"""

INCOME_GAPS_SQL = f"""
WITH followed AS (SELECT username, store_account_id, MIN(store_create_date) AS start FROM seller_stores GROUP BY ALL),
days AS (SELECT username, store_account_id, CAST(unnest(generate_series(start, DATE '{D.HISTORY_END}', INTERVAL 1 DAY))
                                                 AS DATE) AS date FROM followed),
missing AS (SELECT *, date - CAST(ROW_NUMBER() OVER (PARTITION BY username, store_account_id ORDER BY date)
                                  AS INTEGER) AS run
            FROM days ANTI JOIN income_days USING (username, store_account_id, date))
SELECT username, store_account_id, MIN(date) AS first_day, MAX(date) AS last_day, CAST(COUNT(*) AS INTEGER) AS days
FROM missing GROUP BY username, store_account_id, run HAVING COUNT(*) >= {D.GAP_MIN_DAYS}"""
