"""Amounts, dates, damaged files and written tables, with values worked out by hand (all rows made up)."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from pasarlytics import schemas
from pasarlytics.functions import coerce
from pasarlytics.operators import income_merge
from pasarlytics.operators.income_merge import winning_days
from pasarlytics.operators.settlements import SettlementBatch
from pasarlytics.plans.ingest import BACKFILL_INCOME_SQL, backfill_income, batch_of, write_file_status
from pasarlytics.plans.reports import overview_report
from pasarlytics.session import build_session
from tests.support import assert_same_rows, duck

HEADER = ["No. Pesanan", "Tanggal Dana Dilepaskan", "Total Penghasilan"]


@pytest.fixture(scope="module")
def batch(spark):
    def rows(path, *data):
        return [(path, "u", "Income", i, list(cells), None) for i, cells in enumerate([HEADER, *data], 1)]

    sheet_rows = [
        *rows("small.xlsx", ("a", "2024-03-01", "0.005"), ("b", "2024-03-01", "0.005"),
              ("c", "2024-03-02", "123456789012345.25"), ("d", "2024-03-02", "7\n")),
        *rows("broken.xlsx", ("a", "2024-03-05", "100")), ("broken.xlsx", "u", None, None, None, "cut off"),
        *rows("date.xlsx", ("a", "2024-03-05\n", "100")),
    ]
    manifest = [(path, i, "u", "Shopee_a", dt.datetime(2024, 4, 1))
                for i, path in enumerate(("small.xlsx", "broken.xlsx", "date.xlsx"))]
    return SettlementBatch(spark.createDataFrame(sheet_rows, schemas.SHEET_ROWS),
                           spark.createDataFrame(manifest, schemas.MANIFEST),
                           spark.createDataFrame([("s", "u", "Shopee", "a", dt.date(2024, 1, 1), "Shopee_a")],
                                                 schemas.STORES))


def test_amounts_are_summed_before_they_are_rounded(batch):
    found = {(row["path"], row["date"].day): row["net_income"] for row in batch.settlements().collect()}
    assert found == {("small.xlsx", 1): Decimal("0.01"), ("small.xlsx", 2): Decimal("123456789012345.25")}


def test_damaged_files_bring_no_income_and_are_kept_aside(spark, batch, tmp_path):
    status = write_file_status(spark, batch, str(tmp_path / "out"))
    assert {row["path"]: row["outcome"] for row in status.collect()} == {
        "small.xlsx": "ok", "broken.xlsx": "parse_error", "date.xlsx": "parse_error"}
    failed = spark.read.parquet(str(tmp_path / "out" / "failed_rows"))
    assert failed.groupBy("path").count().orderBy("path").collect() == [("broken.xlsx", 3), ("date.xlsx", 2)]


def test_a_rebuilt_table_holds_only_settled_months(spark, batch, tmp_path):
    path = str(tmp_path / "income")
    assert backfill_income(spark, batch, path, str(tmp_path / "work")).count() == 2
    with pytest.raises(ValueError, match="exists"):
        backfill_income(spark, batch, path, str(tmp_path / "other"))


def test_a_stopped_rebuild_keeps_its_finished_months(spark, tables_odd, tmp_path, monkeypatch):
    """The second run neither decodes again nor writes the months that the first one finished."""
    batch, income, work = batch_of(spark, tables_odd), str(tmp_path / "income"), str(tmp_path / "work")
    rebuild, calls = income_merge.rebuild_income, []

    def stop_at_fourth(staged):
        calls.append(staged)
        if len(calls) == 4:
            raise RuntimeError("stopped")
        return rebuild(staged)

    monkeypatch.setattr(income_merge, "rebuild_income", stop_at_fourth)
    with pytest.raises(RuntimeError):
        backfill_income(spark, batch, income, work)
    finished = {path: path.stat().st_mtime_ns for path in (tmp_path / "income").rglob("*.parquet")}
    assert len({path.parent for path in finished}) == 3
    monkeypatch.setattr(batch, "settlements", None)
    assert_same_rows(backfill_income(spark, batch, income, work), duck(BACKFILL_INCOME_SQL, tables_odd))
    assert all(path.stat().st_mtime_ns == written for path, written in finished.items())


def test_a_line_break_is_part_of_the_text(spark):
    texts = spark.createDataFrame([("1\n", "2024-03-01\n"), ("1", "2024-03-01")], "amount string, day string")
    rows = texts.select(coerce.coerce_amount(F.col("amount")), coerce.settlement_date(F.col("day"))).collect()
    assert [tuple(row) for row in rows] == [(None, None), (Decimal("1.00"), dt.date(2024, 3, 1))]


def test_equally_late_files_are_decided_by_path(spark):
    day = ("u", "a", dt.date(2024, 1, 1))
    staged = spark.createDataFrame([(*day, Decimal(i), "s", "a", 5, path) for i, path in enumerate("xzy")],
                                   "username string, store_account_id string, date date, net_income decimal(38,2), "
                                   "store_name string, account_name string, file_seq long, path string")
    assert [row["net_income"] for row in winning_days(staged).collect()] == [1]


def test_a_session_keeps_the_master_it_is_given(spark):
    assert build_session().sparkContext.master == spark.sparkContext.master


def test_overview_selects_range_and_accounts(spark):
    income = spark.createDataFrame(
        [("i", "u", dt.date(2024, 1, d), account, "s", "a", Decimal(d)) for d in (1, 2, 3) for account in ("A", "B")],
        schemas.INCOME)
    metrics = spark.createDataFrame(
        [("u", dt.date(2024, 1, d), account, "Pesanan", Decimal(10 * d)) for d in (1, 2, 4) for account in ("A", "B")],
        schemas.METRICS)
    rows = overview_report(income, metrics, start=dt.date(2024, 1, 2), end=dt.date(2024, 1, 9), accounts=["A"]).collect()
    assert sorted((r["section"], r["store_account_id"] or "", r["date"].day, int(r["value"])) for r in rows) == [
        ("Pesanan", "A", 2, 20), ("store_income", "A", 2, 2), ("store_income", "A", 3, 3),
        ("total_income", "", 2, 4), ("total_income", "", 3, 6)]
