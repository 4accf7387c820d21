"""Workbooks that land again: expected rows by hand, and all stored loads against a DuckDB statement."""

import datetime as dt
import tempfile
from decimal import Decimal

import pytest
from pyspark.errors import StreamingQueryException

from pasarlytics import schemas
from pasarlytics.plans import loads, stream
from pasarlytics.streaming.reloaded_settlements import ReloadedSettlementStream
from pasarlytics.streaming.settlement_stream import read_landing
from tests.support import assert_same_rows, duck

HEADER = ["Order settled time(UTC)", "Total settlement amount"]
NAMES = ("file_loads", "sheet_rows", "reload_rows", "upload_files")


@pytest.mark.parametrize("which", ["tables_01", "tables_odd"])
def test_all_stored_loads_match_sql(spark, request, which):
    tables = request.getfixturevalue(which)
    assert_same_rows(stream.run_stream_reloaded_settlements(spark, tables), duck(loads.STREAM_RELOADED_SETTLEMENTS_SQL, tables))


def test_loads_in_parts_out_of_order_and_with_a_stop(spark, monkeypatch):
    """Workbooks made up for the test. A path lands four times; the third load breaks off, the fourth is damaged."""
    landing, state = tempfile.mkdtemp(prefix="landing-"), tempfile.mkdtemp(prefix="stream-state-")
    stores = spark.createDataFrame([("r", "u", "TikTok", "a", dt.date(2024, 1, 1), "TikTok_a")], schemas.STORES)
    base = spark.createDataFrame([("old", "u", dt.date(2024, 3, 1), "TikTok_a", "TikTok", "a", Decimal(7))], schemas.INCOME)
    arrivals = iter(range(100))

    def land(name, *rows):
        schema = schemas.TABLES[name]
        spark.createDataFrame([tuple(row.get(c) for c in schema.fieldNames()) for row in rows], schema).coalesce(1) \
            .write.parquet(f"{landing}/{name}-{next(arrivals)}")

    def row(number, *cells, **where):
        return {"username": "u", "sheet": "Order details", "row_no": number, "cells": list(cells)} | where

    def announce(number, rows, again=True):
        land("file_loads", {"load_seq": number, "path": "p", "loaded_at": dt.datetime(2024, 4, number), "row_count": rows,
                            "again": again})

    def run():
        job = ReloadedSettlementStream(spark, stores, base, state)
        job.start(*[read_landing(spark, f"{landing}/{name}-*", "part", schemas.TABLES[name]) for name in NAMES]).awaitTermination()
        return ({(r.uniqueid if r.uniqueid == "old" else "new", r.date.isoformat(), float(r.net_income)) for r in job.income().collect()},
                {r.load_seq: (r.load_no, r.outcome, r.days) for r in job.history().collect()})

    # The second load is there before the first; of the first, a row is missing.
    land("upload_files", {"path": "p", "file_seq": 9, "username": "u", "store_account_id": "TikTok_a",
                          "uploaded_at": dt.datetime(2024, 4, 1)})
    land("reload_rows", row(1, *HEADER, load_seq=2), row(2, "2024-03-01", "20", load_seq=2), row(2, "2024-03-01", "20", load_seq=2))
    announce(2, 2)
    land("sheet_rows", row(1, *HEADER, path="p"), row(2, "2024-03-01", "10", path="p"))
    announce(1, 3, again=False)
    land("reload_rows", row(1, *HEADER, load_seq=3))
    assert run() == ({("old", "2024-03-01", 20.0)}, {1: (1, "incomplete", 0), 2: (2, "ok", 1)})

    # The first load becomes whole: it adds a day that the second lacks, and the second keeps its own.
    land("sheet_rows", row(3, "2024-02-01", "11", path="p"))
    land("reload_rows", row(2, "2024-03-01", "30", load_seq=3))
    announce(3, 5)
    land("reload_rows", {"username": "u", "load_seq": 4, "error": "damaged"})
    announce(4, 1)
    write = ReloadedSettlementStream._write

    def stopped(self, df, name, batch_id, by_month=False):
        if name == "income":
            raise RuntimeError("stopped")
        write(self, df, name, batch_id, by_month)

    monkeypatch.setattr(ReloadedSettlementStream, "_write", stopped)
    with pytest.raises(StreamingQueryException):
        run()
    monkeypatch.setattr(ReloadedSettlementStream, "_write", write)
    outcomes = {1: (1, "ok", 2), 2: (2, "ok", 1), 3: (3, "incomplete", 0), 4: (4, "parse_error", 0)}
    assert run() == ({("old", "2024-03-01", 20.0), ("new", "2024-02-01", 11.0)}, outcomes)
    assert run()[1] == outcomes
