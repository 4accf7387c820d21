"""Decoders and file outcomes on small sheet rows built in the test (all rows made up)."""

import datetime as dt

import pytest

from pasarlytics import schemas
from pasarlytics.operators.settlements import SettlementBatch, promote_header

SHOPEE_HEADER = ["No. Pesanan", "Tanggal Dana Dilepaskan", "Total Penghasilan"]
TOKO_HEADER = ["Commission Name", "Finish Date", "Total Product Amount", "Service Fee Gross"]
TIKTOK_HEADER = ["Order settled time(UTC)", "Total settlement amount"]
A, B = "Biaya Layanan Power Merchant", "Biaya Layanan Bebas Ongkir Power Merchant"


def sheet(path, name, rows, start=1):
    return [(path, "u1", name, start + i, cells, None) for i, cells in enumerate(rows)]


@pytest.fixture(scope="module")
def batch(spark):
    rows = []
    rows += sheet("shopee.xlsx", "Income", [["Laporan"], [None], SHOPEE_HEADER,
                                            ["P1", "2024-03-01", "100000"],
                                            ["P2", "2024-03-01", "-5000"],
                                            ["P3", "2024-03-02", "1,000"],
                                            ["P4", None, "700"]])
    rows += sheet("shopee.xlsx", "Summary", [["anything"]])
    rows += sheet("toko.xlsx", "Commission Report", [
        TOKO_HEADER, [A, "2024-03-01 09:00:00", "200000", "9000"],
        [B, "2024-03-01 09:00:00", "200000", "8000"], [B, "2024-03-02 10:00:00", "50000", "2000"],
        ["Other", "not a date", "70000", "100"], [A.lower(), "bad", "1", "1"]])
    rows += sheet("tiktok.xlsx", "Order details", [
        list(reversed(TIKTOK_HEADER)), ["30000", "2024/03/01"], ["1500.50", "2024/03/01"],
        ["-400", "2024/03/02 23:59:59"], ["-400", "2024/03/02 23:59:59"]], start=3)
    # The same TikTok row delivered twice counts once.
    rows += [("tiktok.xlsx", "u1", "Order details", 6, ["-400", "2024/03/02 23:59:59"], None)]
    rows += sheet("empty.xlsx", "Income", [SHOPEE_HEADER])
    rows += sheet("lost.xlsx", "Income", [SHOPEE_HEADER, ["P1", "2024-03-01", "5"]])
    rows += sheet("offline.xlsx", "Transaction Overview", [["x"]])
    rows += sheet("bad_date.xlsx", "Income", [SHOPEE_HEADER, ["P1", "2024-02-30", "5"],
                                              ["P2", "2024-03-01", "5"]])
    rows += sheet("no_column.xlsx", "Income", [["No. Pesanan", "Tanggal", "Total"], ["P", "x", "1"]])
    rows += sheet("no_sheet.xlsx", "Summary", [["x"]])
    rows += [("broken.xlsx", "u1", None, None, None, "not a valid xlsx archive")]
    manifest = [(p, i, "u1", acct, dt.datetime(2024, 4, 1)) for i, (p, acct) in enumerate([
        ("shopee.xlsx", "Shopee_a"), ("toko.xlsx", "tokopedia_b"), ("tiktok.xlsx", "TikTok_c"),
        ("empty.xlsx", "Shopee_a"), ("offline.xlsx", "offline_d"), ("bad_date.xlsx", "Shopee_a"),
        ("no_column.xlsx", "Shopee_a"), ("no_sheet.xlsx", "Shopee_a"),
        ("broken.xlsx", "Shopee_a")], start=1)]
    stores = [(f"s{i}", "u1", n, a, dt.date(2024, 1, 1), f"{n}_{a}") for i, (n, a) in enumerate(
        [("Shopee", "a"), ("tokopedia", "b"), ("TikTok", "c"), ("offline", "d")])]
    return SettlementBatch(spark.createDataFrame(rows, schemas.SHEET_ROWS),
                           spark.createDataFrame(manifest, schemas.MANIFEST),
                           spark.createDataFrame(stores, schemas.STORES))


def days(batch, marketplace):
    return sorted((r.path, r.date.isoformat(), float(r.net_income))
                  for r in batch.daily_income(marketplace).collect())


def test_shopee(batch):
    assert days(batch, "shopee") == [("shopee.xlsx", "2024-03-01", 95000.0),
                                     ("shopee.xlsx", "2024-03-02", 0.0)]


def test_tokopedia(batch):
    assert days(batch, "tokopedia") == [("toko.xlsx", "2024-03-01", 183000.0),
                                        ("toko.xlsx", "2024-03-02", -2000.0)]


def test_tiktok(batch):
    assert days(batch, "tiktok") == [("tiktok.xlsx", "2024-03-01", 31500.5),
                                     ("tiktok.xlsx", "2024-03-02", -800.0)]


def test_outcomes(batch):
    got = {r.path: (r.outcome, r.days, r.store_account_id) for r in batch.status().collect()}
    assert got == {
        "shopee.xlsx": ("ok", 2, "Shopee_a"), "toko.xlsx": ("ok", 2, "tokopedia_b"),
        "tiktok.xlsx": ("ok", 2, "TikTok_c"), "empty.xlsx": ("empty", 0, "Shopee_a"),
        "lost.xlsx": ("unmapped", 0, None), "offline.xlsx": ("unsupported", 0, "offline_d"),
        "bad_date.xlsx": ("parse_error", 0, "Shopee_a"),
        "no_column.xlsx": ("parse_error", 0, "Shopee_a"),
        "no_sheet.xlsx": ("parse_error", 0, "Shopee_a"),
        "broken.xlsx": ("parse_error", 0, "Shopee_a"),
    }


def test_settlements_are_tagged_with_the_register_row(batch):
    rows = {(r.path, r.store_name, r.account_name, r.file_seq) for r in
            batch.settlements().collect()}
    assert rows == {("shopee.xlsx", "Shopee", "a", 1), ("toko.xlsx", "tokopedia", "b", 2),
                    ("tiktok.xlsx", "TikTok", "c", 3)}


def test_promote_header_finds_marker_row(spark, batch):
    got = {r.path: (r.header_row_no, r.data_rows)
           for r in promote_header(batch.sheet_rows, "Income", "No. Pesanan").collect()}
    assert got["shopee.xlsx"] == (3, 4)
    assert got["no_column.xlsx"] == (1, 1)
    # Without a marker the first row is the header.
    first = {r.path: r.header_row_no
             for r in promote_header(batch.sheet_rows, "Order details").collect()}
    assert first == {"tiktok.xlsx": 3}


def test_other_date_layouts_can_be_accepted(spark):
    rows = sheet("dmy.xlsx", "Order details", [TIKTOK_HEADER, ["01/03/2024 10:00", "5"],
                                               ["02/03/2024 11:30", "7"]])
    manifest = [("dmy.xlsx", 1, "u1", "TikTok_c", dt.datetime(2024, 4, 1))]
    stores = [("s1", "u1", "TikTok", "c", dt.date(2024, 1, 1), "TikTok_c")]
    args = (spark.createDataFrame(rows, schemas.SHEET_ROWS),
            spark.createDataFrame(manifest, schemas.MANIFEST),
            spark.createDataFrame(stores, schemas.STORES))
    assert SettlementBatch(*args).daily_income().count() == 0
    custom = SettlementBatch(*args, date_formats=["dd/MM/yyyy HH:mm"])
    got = sorted((r.date.isoformat(), float(r.net_income)) for r in custom.daily_income().collect())
    assert got == [("2024-03-01", 5.0), ("2024-03-02", 7.0)]
