"""Outcomes of workbooks that land more than once at their path."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pasarlytics.operators.loads import ingest_status_history, load_batch
from pasarlytics.plans.ingest import SETTLEMENT_DECODE_CTES, UPSERT_INCOME_SQL
from pasarlytics.session import run_dir
from pasarlytics.sources.tables import tables_of


def append_history(outcomes: DataFrame, path: str) -> DataFrame:
    """Add the loads that the history at ``path`` lacks; returns the whole history.

    The append becomes visible at its end, so a stopped run is simply repeated.
    """
    spark = outcomes.sparkSession
    spark.createDataFrame([], outcomes.schema).write.mode("ignore").parquet(path)
    known = spark.read.schema(outcomes.schema).parquet(path).select("load_seq")
    outcomes.join(known, "load_seq", "left_anti").write.mode("append").parquet(path)
    return spark.read.schema(outcomes.schema).parquet(path)


def run_ingest_status_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """When each landed workbook broke and when it was mended."""
    t = tables_of(spark, tables_dir)
    loads = t.read("file_loads")
    batch = load_batch(loads, t.sheet_rows(), t.read("reload_rows"), t.manifest(), t.stores())
    return append_history(ingest_status_history(loads, batch), f"{run_dir(spark, 'status_history')}/outcomes")


# Every load as a file of its own, named by its number; "arrived" counts its different rows.
LOADS_AS_FILES_CTES = """
own AS (
  SELECT l.load_seq, r.username, r.sheet, r.row_no, r.cells, r.error
  FROM main.sheet_rows r JOIN file_loads l ON l.path = r.path AND NOT l.again
  UNION ALL
  SELECT l.load_seq, r.username, r.sheet, r.row_no, r.cells, r.error
  FROM reload_rows r JOIN file_loads l ON l.load_seq = r.load_seq AND l.again),
arrived AS (SELECT load_seq, COUNT(*) AS n
            FROM (SELECT DISTINCT load_seq, sheet, row_no FROM own) GROUP BY load_seq),
sheet_rows AS (
  SELECT CAST(load_seq AS VARCHAR) AS path, username, sheet, row_no, cells, error FROM own
  UNION ALL SELECT CAST(load_seq AS VARCHAR), NULL, NULL, NULL, NULL, NULL FROM file_loads),
upload_files AS (
  SELECT CAST(l.load_seq AS VARCHAR) AS path, l.load_seq AS file_seq, u.username, u.store_account_id,
         u.uploaded_at FROM main.upload_files u JOIN file_loads l ON l.path = u.path),
"""

INGEST_STATUS_HISTORY_SQL = f"""
WITH {LOADS_AS_FILES_CTES}{SETTLEMENT_DECODE_CTES}
SELECT l.load_seq, l.path,
       CAST(ROW_NUMBER() OVER (PARTITION BY l.path ORDER BY l.load_seq) AS INTEGER) AS load_no,
       CASE WHEN COALESCE(a.n, 0) < l.row_count THEN 'incomplete' ELSE s.outcome END AS outcome,
       CAST(CASE WHEN COALESCE(a.n, 0) < l.row_count OR s.outcome <> 'ok' THEN 0 ELSE s.k END AS INTEGER)
         AS days
FROM file_loads l JOIN status s ON s.path = CAST(l.load_seq AS VARCHAR)
LEFT JOIN arrived a ON a.load_seq = l.load_seq"""

# As the merge of a batch, over the loads that are whole.
STREAM_RELOADED_SETTLEMENTS_SQL = UPSERT_INCOME_SQL.replace("WITH ", f"WITH {LOADS_AS_FILES_CTES}", 1).replace(
    "s.outcome = 'ok')", """s.outcome = 'ok'
  JOIN file_loads l ON CAST(l.load_seq AS VARCHAR) = d.path
  JOIN arrived a ON a.load_seq = l.load_seq AND a.n >= l.row_count)""", 1)
