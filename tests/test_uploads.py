"""History, sums and checks of uploaded figures: against DuckDB statements, and by hand on made-up workbooks."""

import datetime as dt
from decimal import Decimal

import pytest

from pasarlytics import schemas
from pasarlytics.operators import file_checks, income_merge
from pasarlytics.operators.settlements import SettlementBatch
from pasarlytics.plans import uploads as U
from pasarlytics.plans.ingest import write_income_table
from tests.support import assert_same_rows, duck

CASES = [(U.run_refresh_income_sums, U.REFRESH_INCOME_SUMS_SQL), (U.run_income_history, U.INCOME_HISTORY_SQL),
         (U.run_suggest_file_stores, U.SUGGEST_FILE_STORES_SQL), (U.run_ignored_settlement_cells, U.IGNORED_SETTLEMENT_CELLS_SQL)]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["tables_01", "tables_odd"])
def test_matches_sql(spark, request, which, job, sql):
    tables = request.getfixturevalue(which)
    assert_same_rows(job(spark, tables), duck(sql, tables))


TIKTOK = ["Order settled time(UTC)", "Total settlement amount"]
TOKOPEDIA = ["Finish Date", "Commission Name", "Service Fee Gross", "Total Product Amount"]
POWER, SHIPPING = "Biaya Layanan Power Merchant", "Biaya Layanan Bebas Ongkir Power Merchant"


def batch(spark, files, given):
    rows = [(path, "u", sheet, number, cells, None) for path, (sheet, table) in files.items() for number, cells in enumerate(table, 1)]
    manifest = [(path, seq, "u", store, dt.datetime(2024, 4, seq)) for seq, (path, store) in enumerate(given.items(), 1)]
    stores = [(name, user, name.split("_")[0], name.split("_")[1], dt.date(2024, 1, 1), name)
              for user, name in (("u", "TikTok_a"), ("u", "tiktok_b"), ("u", "Tokopedia_a"), ("v", "TikTok_c"))]
    stores = spark.createDataFrame(stores, schemas.STORES)
    return SettlementBatch(spark.createDataFrame(rows + rows[:2], schemas.SHEET_ROWS), spark.createDataFrame(manifest, schemas.MANIFEST), stores), stores


def test_left_out_cells_have_a_reason(spark):
    files = {"t": ("Order details", [TIKTOK, ["2024-03-01", "1,250"], ["", "5"], ["2024-03-01"], ["2024-03-01", "5"]]),
             "k": ("Commission Report", [TOKOPEDIA, ["2024-03-01", POWER, "-", "7"], ["2024-03-01", SHIPPING, "", "x"],
                                         ["", "Other", "1", "1"], ["2024-03-01", None, "1", "1"]])}
    landed, _ = batch(spark, files, {"t": "TikTok_a", "k": "Tokopedia_a"})
    found = {(r.path, r.row_no, r.column_name, r.cell_text, r.reason) for r in file_checks.ignored_cells(landed).collect()}
    assert found == {
        ("t", 2, TIKTOK[1], "1,250", "bad_amount"), ("t", 3, TIKTOK[0], "", "no_date"), ("t", 4, TIKTOK[1], None, "no_amount"),
        ("k", 2, "Service Fee Gross", "-", "bad_amount"), ("k", 3, "Service Fee Gross", "", "no_amount"),
        ("k", 4, "Commission Name", "Other", "other_commission"), ("k", 5, "Commission Name", None, "other_commission")}


def test_failed_files_name_the_stores_they_fit(spark):
    files = {"t": ("Order details", [TIKTOK, ["2024-03-01", "5"], ["2024-03-02", "6"]]), "lost": ("Commission Report", [
        TOKOPEDIA, ["2024-03-01", POWER, "2", "7"]]), "bad": ("Other", [["x"]]), "fine": ("Order details", [TIKTOK, ["2024-03-01", "5"]])}
    landed, stores = batch(spark, files, {"t": "Tokopedia_a", "bad": "TikTok_a", "fine": "TikTok_a"})
    found = {tuple(row) for row in file_checks.suggest_file_stores(landed, stores).collect()}
    assert found == {("t", "u", "TikTok_a", "parse_error", "Tokopedia_a", 2, Decimal(11), False),
                     ("t", "u", "tiktok_b", "parse_error", "Tokopedia_a", 2, Decimal(11), False),
                     ("lost", "u", "Tokopedia_a", "unmapped", None, 1, Decimal(5), True)}


def test_failed_files_are_decoded_once(spark, capsys):
    files = {"t": ("Order details", [TIKTOK, ["2024-03-01", "5"]])}
    landed, stores = batch(spark, files, {"t": "Tokopedia_a"})
    file_checks.suggest_file_stores(landed, stores).explain()
    assert "cells" not in capsys.readouterr().out  # all that reads cells is done and stored


def test_versions_follow_changes_of_the_amount(spark):
    day, when = dt.date(2024, 3, 1), dt.datetime(2024, 4, 1)
    amounts = [(1, "b", 5), (2, "a", 5), (3, "d", 7), (3, "c", 5), (4, "e", 7), (6, "f", 5)]
    staged = spark.createDataFrame([("u", "s", day, Decimal(x), path, seq, when) for seq, path, x in amounts],
                                   "username string, store_account_id string, date date, net_income decimal(38,2), path string, "
                                   "file_seq long, uploaded_at timestamp_ntz")
    found = [(r.version, int(r.net_income), r.path, r.file_seq, r.replaced_by) for r in income_merge.income_history(staged).orderBy("version").collect()]
    assert found == [(1, 5, "b", 1, 3), (2, 7, "d", 3, 6), (3, 5, "f", 6, None)]


def test_sums_follow_several_batches_and_renew_only_their_months(spark, tmp_path):
    base = [(str(i), "u", dt.date(2024, month, 1), "TikTok_a", "TikTok", "a", Decimal(month)) for i, month in enumerate((1, 1, 3, 4))]
    income, sums = str(tmp_path / "income"), str(tmp_path / "sums")
    write_income_table(spark.createDataFrame(base, schemas.INCOME), income)
    U.write_income_sums(spark, income, sums)
    before = {path: path.stat().st_mtime_ns for path in (tmp_path / "sums").rglob("*.parquet")}
    for turn, rows in enumerate(([["2024-03-01", "10"], ["2024-03-09", "0"]], [["2024-03-01", "20"], ["2024-02-01", "1"]])):
        for _ in range(2):
            landed, _ = batch(spark, {"t": ("Order details", [TIKTOK, *rows])}, {"t": "TikTok_a"})
            found = U.load_and_refresh_sums(spark, landed, income, sums, str(tmp_path / f"work{turn}"))
    days = {(1, 1): 2, (2, 1): 1, (3, 1): 20, (3, 9): 0, (4, 1): 4}
    expected = {("day", account, dt.date(2024, *day), x) for day, x in days.items() for account in (None, "TikTok_a")}
    expected |= {("month", None, dt.date(2024, month, 1), x) for month, x in ((1, 2), (2, 1), (3, 20), (4, 4))}
    assert {(r.grain, r.store_account_id, r.start, int(r.net_income)) for r in found.collect()} == expected
    kept = {path.parent.name for path, written in before.items() if path.exists() and path.stat().st_mtime_ns == written}
    assert kept == {"month=2024-01-01", "month=2024-04-01"}
