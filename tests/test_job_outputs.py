"""What the writing jobs leave behind: exports, quarantine, register tables and logs."""

import datetime as dt
import os
import shutil
import tempfile
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from pasarlytics import schemas
from pasarlytics.operators import register as R
from pasarlytics.plans import ingest, quality, register, reports
from pasarlytics.plans.ingest import read_income_table, write_income_table
from pasarlytics.sources.tables import Tables
from tests.support import assert_same_rows, duck


def test_export_writes_only_non_empty_datasets_named_by_range(spark, tables_01):
    out = tempfile.mkdtemp(prefix="export-")
    income = Tables(spark, tables_01).income()
    # No income in 2020, but the comparisons at the later date have rows.
    stacked = reports.export_report(spark, income, out, "2020-01-01", "2020-01-31",
                                    dt.date(2024, 10, 31))
    assert sorted(os.listdir(out)) == ["monthly_comparison_2020-01-01_2020-01-31",
                                       "todays_income_2020-01-01_2020-01-31"]
    assert {r.dataset for r in stacked.select("dataset").distinct().collect()} == {
        "monthly_comparison", "todays_income"}


def test_load_check_quarantines_null_keys(spark, tables_odd):
    out = tempfile.mkdtemp(prefix="checks-")
    counts = {(r.table_name, r.reason): r.rows
              for r in quality.load_check_tables(spark, Tables(spark, tables_odd), out).collect()}
    for name in ("income_days", "admin_metrics", "seller_stores"):
        kept = spark.read.parquet(f"{out}/quarantine/{name}").count()
        assert kept == counts.get((name, "null_key"), 0)


def test_ordered_requests_write_register_income_and_logs(spark, tables_01):
    out = tempfile.mkdtemp(prefix="requests-")
    t = Tables(spark, tables_01)
    write_income_table(t.income(), f"{out}/income")
    outcomes = register.apply_store_requests_job(spark, t, f"{out}/income", out).toPandas()
    written = register.read_register_outputs(spark, out)
    applied = outcomes[outcomes.outcome == "applied"]
    assert written["store_edit_log"].count() == (applied.action == "rename").sum()
    assert written["store_delete_log"].count() == (applied.action == "delete").sum()
    assert written["rejected_requests"].count() == outcomes.outcome.str.startswith(
        "rejected").sum()
    before = t.income().groupBy("username").agg(F.sum("net_income").alias("s")).collect()
    after = written["income"].groupBy("username").agg(F.sum("net_income").alias("s")).collect()
    assert sorted(map(tuple, before)) == sorted(map(tuple, after))
    adds = (applied.action == "add").sum()
    deletes = (applied.action == "delete").sum()
    assert written["register"].count() == t.stores().count() + adds - deletes


def test_batch_renames_keep_income_totals(spark, tables_odd):
    out = tempfile.mkdtemp(prefix="renames-")
    t = Tables(spark, tables_odd)
    write_income_table(t.income(), f"{out}/income")
    decided = register.rename_stores_job(spark, t.requests(), t.stores(), f"{out}/income", out)
    applied = decided.where(F.col("outcome") == R.APPLIED).count()
    assert register.read_log(spark, f"{out}/store_edit_log").count() == applied
    income = spark.read.parquet(f"{out}/income")
    assert income.count() == t.income().count()
    assert income.agg(F.sum("net_income")).first()[0] == \
        t.income().agg(F.sum("net_income")).first()[0]


def test_rerunning_the_request_job_duplicates_no_log_rows(spark, tables_01):
    out = tempfile.mkdtemp(prefix="rerun-")
    t = Tables(spark, tables_01)
    write_income_table(t.income(), f"{out}/income")
    register.apply_store_requests_job(spark, t, f"{out}/income", out)
    first = {k: v.count() for k, v in register.read_register_outputs(spark, out).items()}
    register.apply_store_requests_job(spark, t, f"{out}/income", out)
    again = {k: v.count() for k, v in register.read_register_outputs(spark, out).items()}
    assert first == again


def test_batch_load_rerun_leaves_the_same_table(spark, tables_odd):
    from pasarlytics.plans import ingest
    from tests.support import assert_same_rows, duck

    work = tempfile.mkdtemp(prefix="load-")
    income_path = os.path.join(work, "income")
    ingest.write_income_table(Tables(spark, tables_odd).income(), income_path)
    first = ingest.load_settlement_batch(spark, ingest.batch_of(spark, tables_odd), income_path,
                                         os.path.join(work, "run1")).toPandas()
    # Running the same batch again, as after a stop, changes nothing.
    again = ingest.load_settlement_batch(spark, ingest.batch_of(spark, tables_odd), income_path,
                                         os.path.join(work, "run2"))
    assert_same_rows(again, first)
    assert_same_rows(again, duck(ingest.LOAD_SETTLEMENT_BATCH_SQL, tables_odd))


def test_batch_without_ok_files_changes_nothing(spark, tables_01):
    from pasarlytics.plans import ingest
    from pasarlytics.operators.settlements import SettlementBatch
    from tests.support import assert_same_rows

    work = tempfile.mkdtemp(prefix="empty-")
    t = Tables(spark, tables_01)
    income_path = os.path.join(work, "income")
    ingest.write_income_table(t.income(), income_path)
    # Only files whose store is on an unsupported marketplace: nothing decodes.
    unsupported = (t.manifest().join(t.stores(), ["username", "store_account_id"])
                   .where(~F.lower("store_name").isin("shopee", "tokopedia", "tiktok"))
                   .select("path"))
    batch = SettlementBatch(t.sheet_rows().join(unsupported, "path", "left_semi"),
                            t.manifest(), t.stores())
    out = ingest.load_settlement_batch(spark, batch, income_path, os.path.join(work, "run"))
    assert_same_rows(out, t.income().toPandas())


def test_load_stopped_while_it_replaces_months_loses_nothing(spark, tables_01, monkeypatch):
    out = tempfile.mkdtemp(prefix="stopped-load-")
    ingest.write_income_table(Tables(spark, tables_01).income(), f"{out}/income")

    def load():
        return ingest.load_settlement_batch(spark, ingest.batch_of(spark, tables_01), f"{out}/income", f"{out}/work")

    def stop(df, path):
        shutil.rmtree(f"{path}/month=2024-03-01")
        raise RuntimeError("stopped")

    with monkeypatch.context() as patched:
        patched.setattr(ingest, "_overwrite_months", stop)
        with pytest.raises(RuntimeError):
            load()
    assert_same_rows(load(), duck(ingest.LOAD_SETTLEMENT_BATCH_SQL, tables_01))


def test_renames_replace_only_months_that_hold_the_store(spark, tmp_path):
    """Two stores swap their ids; a run after a stop does not swap them back."""
    day, when = dt.date(2024, 1, 1), dt.datetime(2024, 5, 1)
    stores = spark.createDataFrame([("1", "u", "s", "a", day, "s_a"), ("2", "u", "s", "b", day, "s_b")], schemas.STORES)
    rows = [("x", "u", dt.date(2024, 1, 5), "s_a", "s", "a", Decimal(1)), ("y", "u", dt.date(2024, 2, 5), "s_b", "s", "b", Decimal(2)),
            ("z", "u", dt.date(2024, 3, 5), "s_c", "s", "c", Decimal(3)), ("w", "v", dt.date(2024, 4, 5), "s_a", "s", "a", Decimal(4))]
    income = str(tmp_path / "income")
    write_income_table(spark.createDataFrame(rows, schemas.INCOME), income)
    before = {path: path.stat().st_mtime_ns for path in (tmp_path / "income").rglob("*.parquet")}
    requests = spark.createDataFrame(
        [(i, when, "u", "rename", None, None, None, old, "s", new) for i, (old, new) in
         enumerate([("s_a", "t"), ("s_b", "a"), ("s_t", "b")])], schemas.REQUESTS)
    tables = Tables(spark, str(tmp_path))
    tables.requests, tables.stores = lambda: requests, lambda: stores
    for _ in range(2):
        register.apply_store_requests_job(spark, tables, income, str(tmp_path / "out"))
        found = {(row["uniqueid"], row["store_account_id"], row["account_name"]) for row in read_income_table(spark, income).collect()}
        assert found == {("x", "s_b", "b"), ("y", "s_a", "a"), ("z", "s_c", "c"), ("w", "s_a", "a")}
    kept = [path for path in before if path.exists() and path.stat().st_mtime_ns == before[path]]
    assert sorted(path.parent.name for path in kept) == ["month=2024-03-01", "month=2024-04-01"]
