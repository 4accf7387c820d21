"""Register maintenance jobs.

Each job writes its tables into one output folder: the new register, the
audit logs and the rejected requests with their reason. Metrics are never rewritten: they are an external
input keyed by the id the seller typed.

Of the stored income table only months that hold a renamed id are replaced.

The writes are not one transaction, so every step is safe to rerun: logs of a
batch go to their own partition ``batch=<highest request_seq>``, replaced
whole when the batch runs again, and the register is written last, so a stop
before that point leaves the previous register in place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pasarlytics.operators import register as R
from pasarlytics.plans.ingest import put_staged_months, read_income_table, stage_months, write_income_table
from pasarlytics.session import run_dir, work_dir
from pasarlytics.sources.tables import Tables, is_marked, mark, tables_of


def _write(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    df.write.mode(mode).parquet(path)


def _batch_key(requests: DataFrame) -> int:
    """The highest request_seq of a batch: names the batch's log partitions."""
    top = requests.agg(F.max("request_seq")).first()[0]
    return -1 if top is None else int(top)


def _write_log(df: DataFrame, path: str, batch: int) -> None:
    """Add a batch's audit rows to a log, replacing that batch's rows on a rerun."""
    _write(df, f"{path}/batch={batch}")


def read_log(spark: SparkSession, path: str) -> DataFrame:
    """All batches of an audit log, without the batch column."""
    return spark.read.parquet(path).drop("batch")


def add_stores_job(spark: SparkSession, requests: DataFrame, stores: DataFrame,
                   out: str) -> DataFrame:
    """Decide add requests, append accepted stores to the register, keep rejections."""
    decided = R.decide_adds(requests, stores)
    _write(decided, f"{out}/add_outcomes")
    decided = spark.read.parquet(f"{out}/add_outcomes")
    register = stores.select(*R.STORE_COLUMNS).unionByName(R.added_store_rows(decided))
    _write(decided.where(F.col("outcome") != R.ADDED), f"{out}/rejected_requests")
    _write(register, f"{out}/register")
    return decided.select("request_seq", "username", "store_account_id", "outcome")


def run_add_stores(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = tables_of(spark, tables_dir)
    return add_stores_job(spark, t.requests(), t.stores(), run_dir(spark, "add_stores"))


def _rename_income(spark: SparkSession, income_path: str, work_path: str, renames: DataFrame) -> None:
    """Carry a batch's renames into the months of the stored income table that hold a renamed id.

    Three columns of the table tell which months these are. Two stores may swap their
    ids, so the changed months are made once and a run after a stop only puts them in place.
    """
    staged, placed = f"{work_path}/staged", f"{work_path}/placed"
    if not is_marked(spark, staged):
        renamed = renames.select("username", F.col("old_store_account_id").alias("store_account_id"))
        months = (read_income_table(spark, income_path)
                  .select("username", "store_account_id", F.trunc("date", "month").alias("month")).distinct()
                  .join(renamed, ["username", "store_account_id"], "left_semi").select("month").distinct())
        stage_months(spark, income_path, work_path, months, lambda current: R.apply_renames(current, renames))
        mark(spark, staged)
    if not is_marked(spark, placed):
        put_staged_months(spark, income_path, work_path)
        mark(spark, placed)


def rename_stores_job(spark: SparkSession, requests: DataFrame, stores: DataFrame,
                      income_path: str, out: str) -> DataFrame:
    """Decide renames; rewrite the income rows at ``income_path``, the edit log and then the register."""
    _write(R.decide_renames(requests, stores), f"{out}/rename_outcomes")
    decided = spark.read.parquet(f"{out}/rename_outcomes")
    applied = decided.where(F.col("outcome") == R.APPLIED)
    _rename_income(spark, income_path, f"{out}/work", applied)
    _write_log(R.store_edit_log(decided), f"{out}/store_edit_log", _batch_key(requests))
    _write(decided.where(~F.col("outcome").isin(R.APPLIED, R.NOOP)), f"{out}/rejected_requests")
    _write(R.apply_renames(stores.select(*R.STORE_COLUMNS), applied), f"{out}/register")
    return decided.select("request_seq", "username", "old_store_account_id",
                         "new_store_account_id", "outcome")


def run_rename_stores(spark: SparkSession, tables_dir: str) -> DataFrame:
    t, out = tables_of(spark, tables_dir), run_dir(spark, "rename_stores")
    write_income_table(t.income(), f"{out}/income")
    return rename_stores_job(spark, t.requests(), t.stores(), f"{out}/income", out)


def delete_stores_job(spark: SparkSession, requests: DataFrame, stores: DataFrame,
                      out: str) -> DataFrame:
    """Append the delete log, then remove requested stores from the register."""
    _write_log(R.store_delete_log(requests, stores), f"{out}/store_delete_log",
               _batch_key(requests))
    _write(R.delete_stores(requests, stores).select(*R.STORE_COLUMNS), f"{out}/register")
    return spark.read.parquet(f"{out}/register")


def run_delete_stores(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = tables_of(spark, tables_dir)
    return delete_stores_job(spark, t.requests(), t.stores(), run_dir(spark, "delete_stores"))


def run_store_edit_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = tables_of(spark, tables_dir)
    out = run_dir(spark, "store_edit_log")
    _write_log(R.store_edit_log(R.decide_renames(t.requests(), t.stores())),
               f"{out}/store_edit_log", _batch_key(t.requests()))
    return read_log(spark, f"{out}/store_edit_log")


def run_store_delete_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Audit rows for stores removed by delete requests, one per store."""
    t = tables_of(spark, tables_dir)
    out = run_dir(spark, "store_delete_log")
    _write_log(R.store_delete_log(t.requests(), t.stores()), f"{out}/store_delete_log",
               _batch_key(t.requests()))
    return read_log(spark, f"{out}/store_delete_log")


def replayed_requests(spark: SparkSession, tables: Tables) -> DataFrame:
    """The ordered replay of all requests, checkpointed once for its several readers."""
    work_dir(spark)
    return R.replay_requests(tables.requests(), tables.stores()).checkpoint()


def apply_store_requests_job(spark: SparkSession, tables: Tables, income_path: str, out: str) -> DataFrame:
    """Apply add, rename and delete requests in submission order and write every output.

    Renames go into the stored income table at ``income_path``.
    """
    requests, stores = tables.requests(), tables.stores()
    replayed = R.replay_requests(requests, stores)
    _write(replayed, f"{out}/replay")
    replayed = spark.read.parquet(f"{out}/replay")
    outcomes = R.request_outcomes(replayed)
    batch = _batch_key(requests)
    _rename_income(spark, income_path, f"{out}/work", R.moved_ids(replayed))
    _write_log(R.applied_edits(replayed), f"{out}/store_edit_log", batch)
    _write_log(R.applied_deletes(replayed), f"{out}/store_delete_log", batch)
    rejected = (requests.join(outcomes.where(F.col("outcome").startswith("rejected"))
                              .select("request_seq", F.col("outcome").alias("reason")),
                              "request_seq"))
    _write(rejected, f"{out}/rejected_requests")
    _write(R.register_after(replayed, requests, stores), f"{out}/register")
    return outcomes


def run_apply_store_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply add, rename and delete requests in submission order; outcome per request."""
    t, out = tables_of(spark, tables_dir), run_dir(spark, "apply_store_requests")
    write_income_table(t.income(), f"{out}/income")
    apply_store_requests_job(spark, t, f"{out}/income", out)
    return R.request_outcomes(spark.read.parquet(f"{out}/replay"))


def run_current_store_id_map(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Map every renamed account id to the id it carries now, following rename chains."""
    replayed = replayed_requests(spark, tables_of(spark, tables_dir))
    return R.follow_renames(R.applied_renames(replayed))


def run_metrics_under_current_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Metric sums per store, day and type with former ids moved to current ones."""
    t = tables_of(spark, tables_dir)
    id_map = R.follow_renames(R.applied_renames(replayed_requests(spark, t)))
    return R.metrics_under_ids(t.metrics(), id_map)


def read_register_outputs(spark: SparkSession, out: str) -> dict[str, DataFrame]:
    """The tables a register job wrote, by name, for inspection."""
    found = {n: spark.read.parquet(f"{out}/{n}") for n in ("register", "rejected_requests")}
    for log in ("store_edit_log", "store_delete_log"):
        found[log] = read_log(spark, f"{out}/{log}")
    found["income"] = read_income_table(spark, f"{out}/income")
    return found


# ------------------------------------------------------------------ DuckDB statements
# DuckDB statements stating what the batch register jobs return (the ordered
# replay has no SQL form; it is tested against a plain Python replay).

def _stable_id_sql(*parts: str) -> str:
    """SHA-256 of the parts joined by U+001F, in UUID text form."""
    joined = " || chr(31) || ".join(f"COALESCE(CAST({p} AS VARCHAR), chr(0))" for p in parts)
    return (f"(SELECT substr(h, 1, 8) || '-' || substr(h, 9, 4) || '-' || substr(h, 13, 4)"
            f" || '-' || substr(h, 17, 4) || '-' || substr(h, 21, 12)"
            f" FROM (SELECT sha256({joined}) AS h))")


ADD_STORES_SQL = """
WITH a AS (
  SELECT request_seq, username, store_name, account_name, store_create_date,
         CASE WHEN store_name IS NULL OR store_name = '' THEN 'rejected_empty_store'
              WHEN account_name IS NULL OR account_name = '' THEN 'rejected_empty_account'
              WHEN store_create_date IS NULL THEN 'rejected_no_date' END AS pre
  FROM store_requests WHERE action = 'add'),
k AS (SELECT *, CASE WHEN pre IS NULL THEN store_name || '_' || account_name END AS sid FROM a),
h AS (SELECT k.*, EXISTS (SELECT 1 FROM seller_stores s WHERE s.username = k.username
                          AND lower(s.store_account_id) = lower(k.sid)) AS held FROM k),
r AS (SELECT h.*, (SELECT COUNT(*) FROM h h2 WHERE h2.username = h.username AND h2.pre IS NULL
                   AND NOT h2.held AND lower(h2.sid) = lower(h.sid)
                   AND h2.request_seq < h.request_seq) AS earlier FROM h)
SELECT request_seq, username, sid AS store_account_id,
       COALESCE(pre, CASE WHEN held OR earlier > 0 THEN 'rejected_duplicate' ELSE 'added' END)
         AS outcome
FROM r
"""

RENAME_STORES_SQL = """
WITH r AS (
  SELECT request_seq, username, store_account_id AS old_id, new_store_name AS ns,
         new_account_name AS na, new_store_name || '_' || new_account_name AS new_id
  FROM store_requests WHERE action = 'rename'),
o AS (
  SELECT r.*,
    EXISTS (SELECT 1 FROM seller_stores s WHERE s.username = r.username
            AND s.store_account_id = r.old_id) AS known,
    (ns IS NULL OR ns = '' OR na IS NULL OR na = '') AS blank,
    (SELECT COUNT(*) FROM r r2 WHERE r2.username = r.username
       AND r2.request_seq <> r.request_seq
       AND (r2.old_id = r.old_id OR r2.new_id = r.new_id OR r2.old_id = r.new_id)) AS conflicts,
    EXISTS (SELECT 1 FROM seller_stores s WHERE s.username = r.username
            AND lower(s.store_account_id) = lower(r.new_id)
            AND s.store_account_id <> r.old_id) AS collides
  FROM r)
SELECT request_seq, username, old_id AS old_store_account_id, new_id AS new_store_account_id,
       CASE WHEN NOT known THEN 'rejected_unknown' WHEN blank THEN 'rejected_blank'
            WHEN new_id = old_id THEN 'noop' WHEN conflicts > 0 THEN 'rejected_conflict'
            WHEN collides THEN 'rejected_collision' ELSE 'applied' END AS outcome
FROM o
"""

DELETE_STORES_SQL = """
SELECT * FROM seller_stores s WHERE NOT EXISTS (
  SELECT 1 FROM store_requests d WHERE d.action = 'delete' AND d.username = s.username
   AND d.store_account_id = s.store_account_id)
"""

STORE_EDIT_LOG_SQL = f"""
SELECT {_stable_id_sql("'rename'", "username", "request_seq")} AS uniqueid, username,
       old_store_account_id AS prev_store_account_id, new_store_account_id
FROM ({RENAME_STORES_SQL}) WHERE outcome = 'applied'
"""

STORE_DELETE_LOG_SQL = f"""
SELECT {_stable_id_sql("'delete'", "username", "store_account_id")} AS uniqueid, username,
       store_account_id AS deleted_store_account_id
FROM (SELECT DISTINCT username, store_account_id FROM store_requests d
      WHERE action = 'delete' AND EXISTS (
        SELECT 1 FROM seller_stores s WHERE s.username = d.username
         AND s.store_account_id = d.store_account_id))
"""
