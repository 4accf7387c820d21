"""Settlement ingestion jobs.

The batch load is the production job: it decodes a landed batch, writes a
status row per file, and merges the daily income into the stored income
table, which is partitioned by month. Only months the batch touches are read
and rewritten: the touched months form a calendar-bounded set, and joining
on the partition column lets Spark prune every other month at run time
(dynamic partition pruning).

Writes are not atomic across tables, but every step is safe to rerun: the
merge is idempotent, new rows get ids derived from their key, and each output
is replaced as a whole (month partitions for the income table).
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pasarlytics import schemas
from pasarlytics.operators import income_merge
from pasarlytics.operators.settlements import (
    PARSE_ERROR, SHOPEE, TIKTOK, TOKOPEDIA, SettlementBatch, promote_header)
from pasarlytics.plans import defaults as D
from pasarlytics.session import run_dir
from pasarlytics.sources.tables import is_marked, mark, tables_of

INCOME_COLUMNS = income_merge.INCOME_COLUMNS


def batch_of(spark: SparkSession, tables_dir: str) -> SettlementBatch:
    """The landed batch of a tables folder: its sheet rows, manifest and register."""
    t = tables_of(spark, tables_dir)
    return SettlementBatch(t.sheet_rows(), t.manifest(), t.stores())


def run_promote_header(spark: SparkSession, tables_dir: str, sheet: str = "Income",
                       marker: str | None = "No. Pesanan") -> DataFrame:
    return promote_header(tables_of(spark, tables_dir).sheet_rows(), sheet, marker)


def run_shopee_daily_income(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Net income per fund release date of each Shopee settlement workbook."""
    return batch_of(spark, tables_dir).daily_income(SHOPEE)


def run_tokopedia_daily_income(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Net income per finish date of each Tokopedia commission report."""
    return batch_of(spark, tables_dir).daily_income(TOKOPEDIA)


def run_tiktok_daily_income(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Net income per settled date of each TikTok order settlement sheet."""
    return batch_of(spark, tables_dir).daily_income(TIKTOK)


def write_file_status(spark: SparkSession, batch: SettlementBatch, path: str) -> DataFrame:
    """Write one outcome per landed file, and the cell rows of files that failed, under ``path``.

    Returns the stored ``file_status``; ``failed_rows`` holds all rows of files that
    could not be read, so that they can be mended and loaded again.
    """
    batch.status().write.parquet(f"{path}/file_status")
    status = spark.read.schema(batch.status().schema).parquet(f"{path}/file_status")
    failed = status.where(F.col("outcome") == PARSE_ERROR).select("path")
    batch.sheet_rows.join(failed, "path", "left_semi").write.parquet(f"{path}/failed_rows")
    return status


def run_ingest_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One outcome per landed file: ok, empty, unmapped, unsupported or parse_error."""
    return write_file_status(spark, batch_of(spark, tables_dir), run_dir(spark, "ingest_status"))


def run_ingest_settlements(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily income of every cleanly decoded file, tagged with its store and account."""
    return batch_of(spark, tables_dir).settlements()


def ingest_summary(settlements: DataFrame, path: str | None = None) -> DataFrame:
    """Staged review: every ok file's days with store and account, nothing merged."""
    rows = settlements if path is None else settlements.where(F.col("path") == path)
    return rows.select("path", "store_name", "account_name", "date", "net_income")


def run_ingest_summary(spark: SparkSession, tables_dir: str, path: str | None = None) -> DataFrame:
    return ingest_summary(batch_of(spark, tables_dir).settlements(), path)


def run_upsert_income(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge every ok file's days into a new copy of the income table and return it."""
    staged = batch_of(spark, tables_dir).settlements()
    path = f"{run_dir(spark, 'upsert_income')}/income"
    write_income_table(income_merge.upsert_income(tables_of(spark, tables_dir).income(), staged), path)
    return read_income_table(spark, path)


def run_income_overrides(spark: SparkSession, tables_dir: str) -> DataFrame:
    staged = batch_of(spark, tables_dir).settlements()
    return income_merge.income_overrides(tables_of(spark, tables_dir).income(), staged)


def run_restated_months(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Months whose reports the landed batch makes out of date."""
    staged = batch_of(spark, tables_dir).settlements()
    return income_merge.restated_months(tables_of(spark, tables_dir).income(), staged)


def late_settlement_days(batch: SettlementBatch, min_days: int) -> DataFrame:
    """Ok files whose last settled day lies ``min_days`` or more before the upload.

    A file has cleanly decoded day rows exactly when its outcome is ok, so the
    day rows alone identify the files; no status table is computed.
    """
    last = batch.daily_income().groupBy("path").agg(F.max("date").alias("last_day"))
    files = batch.routes.select("path", "file_seq", F.col("owner").alias("username"),
                                "store_account_id", "uploaded_at")
    late = F.datediff(F.to_date("uploaded_at"), F.col("last_day"))
    return (last.join(files, "path")
            .select("path", "file_seq", "username", "store_account_id", "last_day",
                    "uploaded_at", late.cast("int").alias("days_late"))
            .where(F.col("days_late") >= min_days))


def run_late_settlement_days(spark: SparkSession, tables_dir: str,
                             min_days: int = D.LATE_MIN_DAYS) -> DataFrame:
    return late_settlement_days(batch_of(spark, tables_dir), min_days)


# ------------------------------------------------------------ writing jobs

def _with_month(df: DataFrame) -> DataFrame:
    return df.withColumn("month", F.trunc("date", "month"))


def _overwrite_months(df: DataFrame, path: str) -> None:
    """Replace exactly the month partitions present in ``df``."""
    (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("month").parquet(path))


def write_income_table(income: DataFrame, path: str) -> None:
    """Store an income table partitioned by month.

    Rows are sorted within each task by tenant, account and date, so each
    Parquet row group covers a narrow key range and tenant or account filters
    skip most of a month's files.
    """
    rows = _with_month(income.select(*INCOME_COLUMNS))
    _overwrite_months(rows.sortWithinPartitions("month", "username", "store_account_id", "date"),
                      path)


MONTHLY_INCOME = T.StructType(schemas.INCOME.fields + [T.StructField("month", T.DateType())])
STAGED_MONTHS = T.StructType([
    schemas.SHEET_ROWS["path"], schemas.MANIFEST["file_seq"],
    *[schemas.INCOME[name] for name in ("username", "store_account_id", "store_name", "account_name", "date")],
    T.StructField("net_income", schemas.MONEY_SUM), T.StructField("month", T.DateType())])


def read_income_table(spark: SparkSession, path: str) -> DataFrame:
    """A month-partitioned income table with its declared schema (empty if it has no rows)."""
    return spark.read.schema(MONTHLY_INCOME).parquet(path).select(*INCOME_COLUMNS)


def stage_months(spark: SparkSession, income_path: str, work_path: str, months: DataFrame,
                 change: Callable[[DataFrame], DataFrame]) -> None:
    """Write the ``change`` of the given months of an income table to ``<work_path>/merged``."""
    stored = spark.read.schema(MONTHLY_INCOME).parquet(income_path)
    # The months are bounded by the calendar (a few per year of history), so
    # broadcasting them is safe at any data size.
    current = stored.join(F.broadcast(months), "month", "left_semi").select(*INCOME_COLUMNS)
    changed = _with_month(change(current)).sortWithinPartitions("month", "username", "store_account_id", "date")
    changed.write.mode("overwrite").partitionBy("month").parquet(f"{work_path}/merged")


def put_staged_months(spark: SparkSession, income_path: str, work_path: str) -> None:
    """Replace the staged months in the income table and touch no other; safe to repeat.

    Spark removes a month before it puts the new one in place, so a stop between
    the two leaves that month only in ``<work_path>/merged``.
    """
    # The declared schema lets a stage without any month be read; it replaces none.
    _overwrite_months(spark.read.schema(MONTHLY_INCOME).parquet(f"{work_path}/merged"), income_path)


def load_settlement_batch(spark: SparkSession, batch: SettlementBatch, income_path: str,
                          work_path: str) -> DataFrame:
    """Decode a batch and merge it into the month-partitioned table at ``income_path``.

    Writes ``<work_path>/decoded`` (per-file routes and per file-and-day sums,
    the only decode output), ``<work_path>/file_status`` and
    ``<work_path>/merged``, then replaces the touched months of the income
    table. Returns the income table after the batch. A stopped run is started
    again with the same ``work_path``: the replacement that was under way is
    finished first.
    """
    replacing = f"{work_path}/replacing"
    if is_marked(spark, replacing):
        put_staged_months(spark, income_path, work_path)
        mark(spark, replacing, False)
    batch.materialize(spark, f"{work_path}/decoded")
    batch.status().write.mode("overwrite").parquet(f"{work_path}/file_status")
    staged = batch.settlements()
    touched = staged.select(F.trunc("date", "month").alias("month")).distinct()
    stage_months(spark, income_path, work_path, touched, lambda current: income_merge.upsert_income(current, staged))
    mark(spark, replacing)
    put_staged_months(spark, income_path, work_path)
    mark(spark, replacing, False)
    return read_income_table(spark, income_path)


def run_load_settlement_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The batch load against a month-partitioned copy of the stored income table."""
    out = run_dir(spark, "load_settlement_batch")
    income_path = f"{out}/income"
    write_income_table(tables_of(spark, tables_dir).income(), income_path)
    return load_settlement_batch(spark, batch_of(spark, tables_dir), income_path, f"{out}/work")


def _holds_rows(spark: SparkSession, path: str) -> bool:
    try:
        return not spark.read.schema(MONTHLY_INCOME).parquet(path).isEmpty()
    except AnalysisException:
        return False  # there is no such folder


def backfill_income(spark: SparkSession, batch: SettlementBatch, income_path: str, work_path: str) -> DataFrame:
    """Build a new income table at ``income_path`` from every landed file, month by month.

    Stored income has no part in it, so the path must not hold another table: months
    that no file settles would stay in it. A stopped run is started again with the
    same paths; it neither decodes the files again nor repeats finished months.
    """
    decoded, finished = f"{work_path}/decoded", f"{work_path}/finished"
    if not is_marked(spark, f"{work_path}/is_decoded"):
        if _holds_rows(spark, income_path):
            raise ValueError(f"an income table exists at {income_path}")
        (batch.settlements().withColumn("month", F.trunc("date", "month"))
         .write.mode("overwrite").partitionBy("month").parquet(decoded))
        spark.createDataFrame([], "month date").write.mode("overwrite").parquet(finished)
        mark(spark, f"{work_path}/is_decoded")
    staged = spark.read.schema(STAGED_MONTHS).parquet(decoded)
    left = staged.select("month").distinct().join(spark.read.schema("month date").parquet(finished), "month", "left_anti")
    for row in left.orderBy("month").collect():  # bounded by the calendar
        rebuilt = income_merge.rebuild_income(staged.where(F.col("month") == F.lit(row["month"])))
        rebuilt.write.mode("overwrite").parquet(f"{income_path}/month={row['month']}")
        spark.createDataFrame([row], "month date").coalesce(1).write.mode("append").parquet(finished)
    if staged.isEmpty():
        write_income_table(income_merge.rebuild_income(staged), income_path)
    return spark.read.schema(MONTHLY_INCOME).parquet(income_path).select(
        "uniqueid", "username", "store_account_id", "date", "store_name", "account_name",
        "net_income")


def run_backfill_income(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = run_dir(spark, "backfill_income")
    return backfill_income(spark, batch_of(spark, tables_dir), f"{out}/income", f"{out}/work")


# ------------------------------------------------------------------ DuckDB statements
# DuckDB statements stating what the ingestion jobs return. The shared
# common table expressions decode every landed file the way the decoders
# above do, but written directly as SQL over the raw tables.

SETTLEMENT_DECODE_CTES = r"""
rows AS (SELECT DISTINCT path, sheet, row_no, cells FROM sheet_rows WHERE sheet IS NOT NULL),
files AS (SELECT path, MIN(username) AS username, BOOL_OR(error IS NOT NULL) AS has_error
          FROM sheet_rows GROUP BY path),
matches AS (SELECT u.path, COUNT(*) AS n, MAX(s.store_name) AS store_name,
                   MAX(s.account_name) AS account_name
            FROM upload_files u JOIN seller_stores s
              ON s.username = u.username AND s.store_account_id = u.store_account_id
            GROUP BY u.path),
routes AS (SELECT f.path, f.username, f.has_error, u.file_seq, u.username AS owner,
                  u.store_account_id, u.uploaded_at, u.file_seq IS NOT NULL AS in_manifest,
                  COALESCE(m.n, 0) AS n, m.store_name, m.account_name,
                  lower(m.store_name) AS mp
           FROM files f LEFT JOIN upload_files u ON u.path = f.path
           LEFT JOIN matches m ON m.path = f.path),
routed AS (SELECT path, mp,
                  CASE mp WHEN 'shopee' THEN 'Income' WHEN 'tokopedia' THEN 'Commission Report'
                          ELSE 'Order details' END AS sheet
           FROM routes WHERE in_manifest AND n = 1 AND mp IN ('shopee', 'tokopedia', 'tiktok')),
hdr AS (SELECT r.path, r.sheet, r.mp, MIN(x.row_no) AS hdr_no
        FROM routed r JOIN rows x ON x.path = r.path AND x.sheet = r.sheet
        WHERE r.mp <> 'shopee'
           OR len(list_filter(x.cells, lambda c: regexp_matches(c, 'No. Pesanan'))) > 0
        GROUP BY ALL),
hdr_cells AS (SELECT h.*, x.cells AS header FROM hdr h
              JOIN rows x ON x.path = h.path AND x.sheet = h.sheet AND x.row_no = h.hdr_no),
layout AS (SELECT path, sheet, mp, hdr_no,
  COALESCE(list_position(header, CASE mp WHEN 'shopee' THEN 'Tanggal Dana Dilepaskan'
            WHEN 'tokopedia' THEN 'Finish Date' ELSE 'Order settled time(UTC)' END), 0) AS dpos,
  COALESCE(list_position(header, CASE mp WHEN 'shopee' THEN 'Total Penghasilan'
            WHEN 'tokopedia' THEN 'Total Product Amount' ELSE 'Total settlement amount' END), 0)
    AS apos,
  CASE WHEN mp = 'tokopedia' THEN COALESCE(list_position(header, 'Commission Name'), 0) ELSE 0 END
    AS kpos,
  CASE WHEN mp = 'tokopedia' THEN COALESCE(list_position(header, 'Service Fee Gross'), 0) ELSE 0 END
    AS fpos
  FROM hdr_cells),
layout_ok AS (SELECT * FROM layout
              WHERE dpos > 0 AND apos > 0 AND (mp <> 'tokopedia' OR (kpos > 0 AND fpos > 0))),
data AS (SELECT l.path, l.mp, x.row_no, x.cells[l.dpos] AS dtext, x.cells[l.apos] AS atext,
                CASE WHEN l.kpos > 0 THEN x.cells[l.kpos] END AS kind,
                CASE WHEN l.fpos > 0 THEN x.cells[l.fpos] END AS ftext
         FROM layout_ok l JOIN rows x
           ON x.path = l.path AND x.sheet = l.sheet AND x.row_no > l.hdr_no),
counted AS (
  SELECT path, mp, row_no, kind,
    CASE WHEN regexp_full_match(dtext,
      '[0-9]{4}(-[0-9]{2}-[0-9]{2}|/[0-9]{2}/[0-9]{2})( ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9])?')
      THEN CAST(try_strptime(replace(substr(dtext, 1, 10), '/', '-'), '%Y-%m-%d') AS DATE) END AS d,
    CASE WHEN regexp_full_match(atext, '-?[0-9]+(\.[0-9]+)?')
      THEN TRY_CAST(atext AS DECIMAL(30,10)) END AS amt,
    CASE WHEN regexp_full_match(ftext, '-?[0-9]+(\.[0-9]+)?')
      THEN TRY_CAST(ftext AS DECIMAL(30,10)) END AS fee
  FROM data
  WHERE (mp <> 'tokopedia'
         OR kind IN ('Biaya Layanan Power Merchant', 'Biaya Layanan Bebas Ongkir Power Merchant'))
    AND dtext IS NOT NULL AND dtext <> ''),
bad_files AS (SELECT DISTINCT path FROM counted WHERE d IS NULL),
days AS (
  SELECT path, mp, d AS date,
    CAST(COALESCE(SUM(CASE WHEN mp <> 'tokopedia' THEN amt
                           WHEN kind = 'Biaya Layanan Power Merchant'
                             THEN COALESCE(amt, 0) - COALESCE(fee, 0)
                           ELSE -COALESCE(fee, 0) END), 0) AS DECIMAL(38,2)) AS net_income
  FROM counted WHERE path NOT IN (SELECT path FROM bad_files) GROUP BY ALL),
day_counts AS (SELECT path, COUNT(*) AS k FROM days GROUP BY path),
status AS (
  SELECT r.path, r.username, r.store_account_id,
    CASE WHEN NOT r.in_manifest OR r.n <> 1 THEN 'unmapped'
         WHEN r.mp NOT IN ('shopee', 'tokopedia', 'tiktok') THEN 'unsupported'
         WHEN r.has_error OR l.path IS NULL OR b.path IS NOT NULL THEN 'parse_error'
         WHEN COALESCE(dc.k, 0) = 0 THEN 'empty' ELSE 'ok' END AS outcome,
    COALESCE(dc.k, 0) AS k
  FROM routes r LEFT JOIN layout_ok l ON l.path = r.path
  LEFT JOIN bad_files b ON b.path = r.path LEFT JOIN day_counts dc ON dc.path = r.path),
settled AS (
  SELECT d.path, r.file_seq, r.owner AS username, r.store_account_id, r.store_name,
         r.account_name, d.date, d.net_income
  FROM days d JOIN routes r ON r.path = d.path
  JOIN status s ON s.path = d.path AND s.outcome = 'ok'),
winners AS (
  SELECT username, store_account_id, date, arg_max(net_income, file_seq) AS net_income,
         arg_max(store_name, file_seq) AS store_name,
         arg_max(account_name, file_seq) AS account_name, MAX(file_seq) AS file_seq
  FROM settled GROUP BY ALL)
"""

# The id a key-derived row gets: SHA-256 of the key parts joined by U+001F,
# in UUID text form (8-4-4-4-12 hex digits).
STABLE_ID_SQL = """
(SELECT substr(h, 1, 8) || '-' || substr(h, 9, 4) || '-' || substr(h, 13, 4) || '-'
        || substr(h, 17, 4) || '-' || substr(h, 21, 12)
 FROM (SELECT sha256(username || chr(31) || store_account_id || chr(31)
                     || CAST(date AS VARCHAR)) AS h))
"""


def _decode(select: str) -> str:
    return f"WITH {SETTLEMENT_DECODE_CTES}\n{select}"


def _layout_days(mp: str) -> str:
    return _decode(f"""
SELECT d.path, d.date, d.net_income FROM days d JOIN status s ON s.path = d.path
WHERE s.outcome = 'ok' AND d.mp = '{mp}'""")


SHOPEE_DAILY_INCOME_SQL = _layout_days("shopee")
TOKOPEDIA_DAILY_INCOME_SQL = _layout_days("tokopedia")
TIKTOK_DAILY_INCOME_SQL = _layout_days("tiktok")
INGEST_STATUS_SQL = _decode("""
SELECT path, username, store_account_id, outcome,
       CAST(CASE WHEN outcome = 'ok' THEN k ELSE 0 END AS INTEGER) AS days FROM status""")
INGEST_SETTLEMENTS_SQL = _decode("SELECT * FROM settled")
INGEST_SUMMARY_SQL = _decode(
    "SELECT path, store_name, account_name, date, net_income FROM settled")
INCOME_OVERRIDES_SQL = _decode("""
SELECT i.uniqueid, i.username, i.store_account_id, i.date, i.net_income AS old_net_income,
       CAST(w.net_income AS DECIMAL(38,2)) AS new_net_income, w.file_seq
FROM income_days i JOIN winners w
  ON w.username = i.username AND w.store_account_id = i.store_account_id AND w.date = i.date""")
UPSERT_INCOME_SQL = _decode(f"""
SELECT i.uniqueid, i.username, i.date, i.store_account_id, i.store_name, i.account_name,
       CAST(COALESCE(w.net_income, i.net_income) AS DECIMAL(18,2)) AS net_income
FROM income_days i LEFT JOIN winners w
  ON w.username = i.username AND w.store_account_id = i.store_account_id AND w.date = i.date
UNION ALL
SELECT {STABLE_ID_SQL} AS uniqueid, username, date, store_account_id, store_name, account_name,
       CAST(net_income AS DECIMAL(18,2))
FROM winners w WHERE NOT EXISTS (
  SELECT 1 FROM income_days i WHERE w.username = i.username
   AND w.store_account_id = i.store_account_id AND w.date = i.date)""")
LOAD_SETTLEMENT_BATCH_SQL = UPSERT_INCOME_SQL

RESTATED_MONTHS_SQL = f"""
WITH before AS (SELECT username, store_account_id, date, SUM(net_income) AS s FROM income_days GROUP BY ALL),
after AS (SELECT username, store_account_id, date, SUM(net_income) AS s
          FROM ({UPSERT_INCOME_SQL}) GROUP BY ALL)
SELECT a.username, a.store_account_id, CAST(date_trunc('month', a.date) AS DATE) AS month,
       SUM(b.s) AS old_income, SUM(a.s) AS new_income, SUM(a.s) - COALESCE(SUM(b.s), 0) AS diff,
       COUNT(*) FILTER (b.s IS NULL OR b.s <> a.s) AS changed_days
FROM after a LEFT JOIN before b
  ON b.username = a.username AND b.store_account_id = a.store_account_id AND b.date = a.date
GROUP BY 1, 2, 3 HAVING COUNT(*) FILTER (b.s IS NULL OR b.s <> a.s) > 0"""
BACKFILL_INCOME_SQL = _decode(f"""
SELECT {STABLE_ID_SQL} AS uniqueid, username, store_account_id, date, store_name, account_name,
       CAST(net_income AS DECIMAL(18,2)) AS net_income FROM winners""")
LATE_SETTLEMENT_DAYS_SQL = _decode(f"""
SELECT d.path, r.file_seq, r.owner AS username, r.store_account_id, MAX(d.date) AS last_day,
       r.uploaded_at,
       CAST(CAST(r.uploaded_at AS DATE) - MAX(d.date) AS INTEGER) AS days_late
FROM days d JOIN status s ON s.path = d.path JOIN routes r ON r.path = d.path
WHERE s.outcome = 'ok'
GROUP BY d.path, r.file_seq, r.owner, r.store_account_id, r.uploaded_at
HAVING CAST(CAST(r.uploaded_at AS DATE) - MAX(d.date) AS INTEGER) >= {D.LATE_MIN_DAYS}""")
PROMOTE_HEADER_SQL = """
WITH rows AS (SELECT DISTINCT path, row_no, cells FROM sheet_rows WHERE sheet = 'Income'),
hdr AS (SELECT path, MIN(row_no) AS header_row_no FROM rows
        WHERE len(list_filter(cells, lambda c: regexp_matches(c, 'No. Pesanan'))) > 0 GROUP BY path)
SELECT p.path, h.header_row_no, hc.cells AS header,
       CAST(COUNT(*) FILTER (WHERE r.row_no > h.header_row_no) AS BIGINT) AS data_rows
FROM (SELECT DISTINCT path FROM rows) p
LEFT JOIN hdr h ON h.path = p.path
LEFT JOIN rows hc ON hc.path = h.path AND hc.row_no = h.header_row_no
LEFT JOIN rows r ON r.path = p.path
GROUP BY p.path, h.header_row_no, hc.cells
"""


def load_workbook_folder(spark: SparkSession, folder: str, manifest: DataFrame,
                         stores: DataFrame, income_path: str, work_path: str) -> DataFrame:
    """The whole production load: decode a folder of landed xlsx files and merge them.

    Paths are taken relative to ``folder`` so they match the manifest's landing
    paths. Decoded rows are written once to ``<work_path>/sheet_rows`` (the
    decode is the only Python step, and every later step reads its output),
    then loaded as a batch into the month-partitioned table at ``income_path``.
    """
    from pasarlytics.sources.workbooks import scan_workbooks, with_uploader

    rows_path = f"{work_path}/sheet_rows"
    decoded = with_uploader(scan_workbooks(spark, folder, relative_to=folder), manifest)
    decoded.write.mode("overwrite").parquet(rows_path)
    sheet_rows = spark.read.schema(schemas.SHEET_ROWS).parquet(rows_path)
    return load_settlement_batch(spark, SettlementBatch(sheet_rows, manifest, stores),
                                 income_path, work_path)
