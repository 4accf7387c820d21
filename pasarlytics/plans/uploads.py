"""Jobs that follow uploaded figures: their history, stored sums of them, and what sellers can mend."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pasarlytics import schemas
from pasarlytics.operators import file_checks, income_merge
from pasarlytics.operators.settlements import SettlementBatch
from pasarlytics.plans.ingest import (
    MONTHLY_INCOME, SETTLEMENT_DECODE_CTES, UPSERT_INCOME_SQL, batch_of, load_settlement_batch, write_income_table)
from pasarlytics.session import run_dir
from pasarlytics.sources.tables import Tables, tables_of

SUMS = T.StructType([
    T.StructField("grain", T.StringType()), schemas.INCOME["username"], schemas.INCOME["store_account_id"],
    T.StructField("start", T.DateType()), T.StructField("net_income", schemas.MONEY_SUM), T.StructField("month", T.DateType())])


def run_income_history(spark: SparkSession, tables_dir: str | Tables) -> DataFrame:
    """Every amount that uploaded workbooks gave for a store's day, with its file."""
    batch = batch_of(spark, tables_dir)
    return income_merge.income_history(batch.settlements().join(batch.routes.select("path", "uploaded_at"), "path"))


def run_ignored_settlement_cells(spark: SparkSession, tables_dir: str | Tables) -> DataFrame:
    """Cells that the settlement load leaves out, with the reason."""
    return file_checks.ignored_cells(batch_of(spark, tables_dir))


def run_suggest_file_stores(spark: SparkSession, tables_dir: str | Tables) -> DataFrame:
    """Stores that failed settlement files could belong to, and the income waiting in them."""
    return file_checks.suggest_file_stores(batch_of(spark, tables_dir), tables_of(spark, tables_dir).stores())


def write_income_sums(spark: SparkSession, income_path: str, sums_path: str, months: DataFrame | None = None) -> None:
    """Add up the stored income table by day and month, or renew the sums of the given months only.

    Sums lie in a folder for each month, like the income that they add up, so a
    renewal reads and writes these months and no others. Repeating it changes nothing.
    """
    income = spark.read.schema(MONTHLY_INCOME).parquet(income_path)
    if months is not None:
        income = income.join(F.broadcast(months), "month", "left_semi")  # bounded by the calendar
    sums = income_merge.income_sums(income).withColumn("month", F.trunc("start", "month"))
    (sums.repartition("month", F.pmod(F.xxhash64("username"), F.lit(16))).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("month").parquet(sums_path))


def read_income_sums(spark: SparkSession, sums_path: str) -> DataFrame:
    return spark.read.schema(SUMS).parquet(sums_path).drop("month")


def load_and_refresh_sums(spark: SparkSession, batch: SettlementBatch, income_path: str, sums_path: str,
                          work_path: str) -> DataFrame:
    """Merge a batch into the stored income table and renew the sums of its months; returns all sums.

    A stopped run is started again with the same paths: the merge then gives the
    same table, and the same months are added up again.
    """
    load_settlement_batch(spark, batch, income_path, work_path)
    months = batch.settlements().select(F.trunc("date", "month").alias("month")).distinct()
    write_income_sums(spark, income_path, sums_path, months)
    return read_income_sums(spark, sums_path)


def run_refresh_income_sums(spark: SparkSession, tables_dir: str | Tables) -> DataFrame:
    """Stored daily and monthly sums after the landed batch."""
    out = run_dir(spark, "refresh_income_sums")
    write_income_table(tables_of(spark, tables_dir).income(), f"{out}/income")
    write_income_sums(spark, f"{out}/income", f"{out}/sums")
    return load_and_refresh_sums(spark, batch_of(spark, tables_dir), f"{out}/income", f"{out}/sums", f"{out}/work")


# ------------------------------------------------------------------ DuckDB statements

REFRESH_INCOME_SUMS_SQL = f"""
WITH income AS ({UPSERT_INCOME_SQL})
SELECT 'day' AS grain, username, NULL AS store_account_id, date AS start, CAST(SUM(net_income) AS DECIMAL(38,2)) AS net_income
FROM income GROUP BY username, date
UNION ALL SELECT 'day', username, store_account_id, date, SUM(net_income) FROM income GROUP BY ALL
UNION ALL SELECT 'month', username, NULL, CAST(date_trunc('month', date) AS DATE), SUM(net_income) FROM income GROUP BY ALL"""

INCOME_HISTORY_SQL = f"""
WITH {SETTLEMENT_DECODE_CTES},
staged AS (SELECT s.*, u.uploaded_at FROM settled s JOIN upload_files u ON u.path = s.path),
marked AS (SELECT *, LAG(net_income) OVER (PARTITION BY username, store_account_id, date ORDER BY file_seq, path) AS before FROM staged),
firsts AS (SELECT * FROM marked WHERE before IS NULL OR before <> net_income)
SELECT username, store_account_id, date, CAST(ROW_NUMBER() OVER w AS INTEGER) AS version, net_income, path, file_seq,
       uploaded_at AS recorded_at, LEAD(file_seq) OVER w AS replaced_by
FROM firsts WINDOW w AS (PARTITION BY username, store_account_id, date ORDER BY file_seq, path)"""

# The present status with each store in turn in the place of the manifest's: one decode for each file and marketplace.
SUGGEST_FILE_STORES_SQL = f"""
WITH now AS (SELECT * FROM (WITH {SETTLEMENT_DECODE_CTES} SELECT path, store_account_id, outcome FROM status)),
kinds AS (SELECT unnest(['shopee', 'tokopedia', 'tiktok']) AS mp),
fits AS (SELECT * FROM (
  WITH sheet_rows AS (SELECT k.mp || ':' || r.path AS path, r.username, r.sheet, r.row_no, r.cells, r.error
                      FROM main.sheet_rows r JOIN now ON now.path = r.path AND now.outcome <> 'ok' CROSS JOIN kinds k),
  upload_files AS (SELECT DISTINCT path, 1 AS file_seq, 'x' AS username, split_part(path, ':', 1) AS store_account_id,
                          NULL AS uploaded_at FROM sheet_rows),
  seller_stores AS (SELECT 'x' AS username, mp AS store_account_id, mp AS store_name, mp AS account_name FROM kinds),
  {SETTLEMENT_DECODE_CTES}
  SELECT substr(path, length(store_account_id) + 2) AS path, store_account_id AS mp, COUNT(*) AS days, SUM(net_income) AS net_income
  FROM settled GROUP BY ALL)),
known AS (SELECT username, store_account_id, lower(MAX(store_name)) AS mp FROM main.seller_stores GROUP BY ALL HAVING COUNT(*) = 1)
SELECT f.path, k.username, k.store_account_id, now.outcome, now.store_account_id AS given_id, CAST(f.days AS INTEGER) AS days,
       f.net_income, COUNT(*) OVER (PARTITION BY f.path) = 1 AS only_one
FROM fits f JOIN known k ON k.mp = f.mp JOIN now ON now.path = f.path
WHERE EXISTS (SELECT 1 FROM main.sheet_rows r WHERE r.path = f.path AND r.username = k.username)"""

IGNORED_SETTLEMENT_CELLS_SQL = f"""
WITH {SETTLEMENT_DECODE_CTES},
cells AS (
  SELECT d.*, r.owner AS username, r.store_account_id,
    CASE WHEN d.mp = 'tokopedia' AND COALESCE(kind, '') NOT IN ('Biaya Layanan Power Merchant', 'Biaya Layanan Bebas Ongkir Power Merchant')
           THEN [{{'c': 'Commission Name', 't': kind, 'r': 'other_commission'}}]
         WHEN COALESCE(dtext, '') = '' THEN [{{'c': CASE d.mp WHEN 'shopee' THEN 'Tanggal Dana Dilepaskan' WHEN 'tokopedia' THEN 'Finish Date'
                                             ELSE 'Order settled time(UTC)' END, 't': dtext, 'r': 'no_date'}}]
         ELSE list_filter([
           {{'c': CASE d.mp WHEN 'shopee' THEN 'Total Penghasilan' WHEN 'tokopedia' THEN 'Total Product Amount'
                 ELSE 'Total settlement amount' END, 't': atext,
            'r': CASE WHEN d.mp = 'tokopedia' AND kind <> 'Biaya Layanan Power Merchant' THEN NULL WHEN COALESCE(atext, '') = '' THEN 'no_amount'
                      WHEN NOT regexp_full_match(atext, '-?[0-9]+(\\.[0-9]+)?') THEN 'bad_amount' END}},
           {{'c': 'Service Fee Gross', 't': ftext,
            'r': CASE WHEN d.mp <> 'tokopedia' THEN NULL WHEN COALESCE(ftext, '') = '' THEN 'no_amount'
                      WHEN NOT regexp_full_match(ftext, '-?[0-9]+(\\.[0-9]+)?') THEN 'bad_amount' END}}],
           lambda x: x.r IS NOT NULL) END AS found
  FROM data d JOIN status s ON s.path = d.path AND s.outcome = 'ok' JOIN routes r ON r.path = d.path)
SELECT path, username, store_account_id, row_no, f.c AS column_name, f.t AS cell_text, f.r AS reason
FROM (SELECT path, username, store_account_id, row_no, unnest(found) AS f FROM cells)"""
