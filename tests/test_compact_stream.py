"""Merging the settlement stream's stored pieces changes neither its results nor how it goes on."""

import datetime as dt
import tempfile
from decimal import Decimal

import pytest
from pyspark.errors import StreamingQueryException

from pasarlytics import schemas
from pasarlytics.plans.stream import (
    run_compact_settlement_stream, run_stream_settlement_ingest, stream_reloaded_settlements)
from pasarlytics.sources.tables import Tables
from pasarlytics.streaming.reloaded_settlements import KEYS
from pasarlytics.streaming.settlement_stream import SettlementStream, read_landing

HEADER = (1, ["Order settled time(UTC)", "Total settlement amount"])


def test_stream_goes_on_from_merged_pieces(spark, monkeypatch):
    """Rows made up for the test: the pieces are merged while a micro-batch is half done."""
    landing, state, merged = (tempfile.mkdtemp(prefix=f"{name}-") for name in ("landing", "state", "merged"))
    stores = spark.createDataFrame([("r", "u", "TikTok", "a", dt.date(2024, 1, 1), "TikTok_a")], schemas.STORES)
    base = spark.createDataFrame([("old", "u", dt.date(2024, 3, 1), "TikTok_a", "TikTok", "a", Decimal(7)),
                                  ("far", "u", dt.date(2023, 3, 1), "TikTok_a", "TikTok", "a", Decimal(5))], schemas.INCOME)

    def land(name, schema, rows):
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(f"{landing}/{name}")

    def run(stream):
        stream.start(read_landing(spark, f"{landing}/rows*", "part", schemas.SHEET_ROWS),
                     read_landing(spark, f"{landing}/files*", "part", schemas.MANIFEST)).awaitTermination()

    def result(stream):
        return ({(row.date.isoformat(), float(row.net_income)) for row in stream.income().collect()},
                {row.path: row.outcome for row in stream.status().collect()})

    def sheet(path, *rows):
        return [(path, "u", "Order details", n, cells, None) for n, cells in rows]

    land("files1", schemas.MANIFEST, [(p, n, "u", "TikTok_a", dt.datetime(2024, 4, 1)) for n, p in enumerate("pq")])
    land("rows1", schemas.SHEET_ROWS, sheet("p", HEADER, (2, ["2024-03-01", "100"])) + sheet("q", HEADER, (2, ["2024-02-01", "50"])))
    old = SettlementStream(spark, stores, base, state)
    run(old)
    land("rows2", schemas.SHEET_ROWS, sheet("p", (3, ["2024-03-02", "1"])))
    run(old)
    before = {("2023-03-01", 5.0), ("2024-03-01", 100.0), ("2024-03-02", 1.0), ("2024-02-01", 50.0)}, {"p": "ok", "q": "ok"}
    assert result(old) == before

    land("rows3", schemas.SHEET_ROWS, sheet("p", (4, ["2024-03-01", "900"])) + [("q", "u", None, None, None, "broken")])
    write = SettlementStream._write

    def stopped(self, df, name, batch_id, by_month=False):
        if name == "versions":
            raise RuntimeError("stopped")
        write(self, df, name, batch_id, by_month)

    monkeypatch.setattr(SettlementStream, "_write", stopped)
    with pytest.raises(StreamingQueryException):
        run(old)
    monkeypatch.setattr(SettlementStream, "_write", write)

    new = old.compacted(merged)
    assert result(new) == result(old) == before
    assert {row.table for row in new.stored_files().collect() if row.table in ("files", "landed/row") and row.files == 1} \
        == {"files", "landed/row"}
    run(new)
    assert result(new) == ({("2023-03-01", 5.0), ("2024-03-01", 1000.0), ("2024-03-02", 1.0)}, {"p": "ok", "q": "parse_error"})
    assert result(old) == before


def test_merging_keeps_all_rows(spark, tables_01):
    rows = {row.table: row for row in run_compact_settlement_stream(spark, tables_01).collect()}
    assert len(rows) == 7
    for name in ("files", "income", "versions", "base_income", "landed/row", "landed/file"):
        assert rows[name].rows == rows[name].rows_before > 0
    # Spark spreads even small tables over its cores.
    assert all(row.files <= max(row.files_before, spark.sparkContext.defaultParallelism) for row in rows.values())


@pytest.mark.parametrize("landed", [True, False])
def test_tables_in_folders_of_parts(spark, landed):
    """Rows made up for the test: each table is a folder of Parquet files; in the second case nothing has landed."""
    folder = tempfile.mkdtemp(prefix="tables-")
    tables = {
        "seller_stores": [("r", "u", "TikTok", "a", dt.date(2024, 1, 1), "TikTok_a")],
        "income_days": [("old", "u", dt.date(2023, 3, 1), "TikTok_a", "TikTok", "a", Decimal(5))],
    }
    if landed:
        tables["upload_files"] = [("p", 1, "u", "TikTok_a", dt.datetime(2024, 4, 1))]
        tables["sheet_rows"] = [("p", "u", "Order details", n, cells, None) for n, cells in (HEADER, (2, ["2024-03-01", "100"]))]
    for name, rows in tables.items():
        spark.createDataFrame(rows, schemas.TABLES[name]).repartition(2).write.parquet(f"{folder}/{name}.parquet")
    income = {(row.date.isoformat(), float(row.net_income)) for row in run_stream_settlement_ingest(spark, folder).collect()}
    assert income == {("2023-03-01", 5.0)} | ({("2024-03-01", 100.0)} if landed else set())
    stored = {row.table: (row.rows_before, row.rows) for row in run_compact_settlement_stream(spark, folder).collect()}
    assert stored["landed/row"] == ((2, 2) if landed else (0, 0)) and stored["base_income"] == (1, 1)


def test_stream_of_loads_keeps_its_history(spark, tables_01):
    t = Tables(spark, tables_01)
    old = stream_reloaded_settlements(t, t.stores(), t.income(), tempfile.mkdtemp(prefix="state-"))
    new = old.compacted(tempfile.mkdtemp(prefix="merged-"))
    keys = [stream._read("keys", KEYS).drop("batch_id") for stream in (old, new)]
    for before, after in ((old.income(), new.income()), (old.history(), new.history()), keys):
        rows = sorted(map(str, before.collect()))
        assert rows and sorted(map(str, after.collect())) == rows
