"""The continuous settlement load equals the batch load, whatever the arrival order."""

import datetime as dt
import os
import random
import tempfile
from decimal import Decimal

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from pasarlytics import schemas
from pasarlytics.plans import ingest as I
from pasarlytics.sources.tables import Tables
from pasarlytics.streaming.settlement_stream import SettlementStream, read_landing
from tests.support import assert_same_rows, duck


def _land(table, folder, name, parts):
    """Split a landed table into several files, one file per group of paths."""
    paths = sorted(set(table.column("path").to_pylist()))
    for i, chunk in enumerate(parts(paths)):
        keep = set(chunk)
        mask = [p in keep for p in table.column("path").to_pylist()]
        pq.write_table(table.filter(mask), os.path.join(folder, f"{name}-{i:03d}.parquet"))


def test_stream_matches_batch_across_restart(spark, tables_01):
    landing = tempfile.mkdtemp(prefix="landing-")
    state = tempfile.mkdtemp(prefix="stream-state-")
    rows = pq.read_table(os.path.join(tables_01, "sheet_rows.parquet"))
    files = pq.read_table(os.path.join(tables_01, "upload_files.parquet"))
    rng = random.Random(7)

    def shuffled_groups(paths, n=6):
        paths = list(paths)
        rng.shuffle(paths)
        return [paths[i::n] for i in range(n)]

    rows_dir, files_dir = os.path.join(landing, "rows"), os.path.join(landing, "files")
    os.makedirs(rows_dir)
    os.makedirs(files_dir)
    groups_rows = shuffled_groups(sorted(set(rows.column("path").to_pylist())))
    groups_files = shuffled_groups(sorted(set(files.column("path").to_pylist())))
    t = Tables(spark, tables_01)

    def run_once():
        stream = SettlementStream(spark, t.stores(), t.income(), state)
        r = read_landing(spark, rows_dir, "sheet_rows", schemas.SHEET_ROWS, max_files=2)
        f = read_landing(spark, files_dir, "upload_files", schemas.MANIFEST, max_files=1)
        stream.start(r, f, available_now=True).awaitTermination()
        return stream

    # First half lands; manifests for later uploads arrive before some rows.
    _land(rows, rows_dir, "sheet_rows", lambda _: groups_rows[:3])
    _land(files, files_dir, "upload_files", lambda _: groups_files[3:])
    run_once()
    # The job stops; the rest lands; a new run resumes from the checkpoint.
    for i, chunk in enumerate(groups_rows[3:]):
        keep = set(chunk)
        mask = [p in keep for p in rows.column("path").to_pylist()]
        pq.write_table(rows.filter(mask), os.path.join(rows_dir, f"sheet_rows-late-{i}.parquet"))
    for i, chunk in enumerate(groups_files[:3]):
        keep = set(chunk)
        mask = [p in keep for p in files.column("path").to_pylist()]
        pq.write_table(files.filter(mask), os.path.join(files_dir, f"upload_files-late-{i}.parquet"))
    stream = run_once()

    assert_same_rows(stream.income(), duck(I.LOAD_SETTLEMENT_BATCH_SQL, tables_01))
    assert_same_rows(stream.status(), duck(I.INGEST_STATUS_SQL, tables_01))


def _rows(path, rows, error=None):
    table = [{"path": path, "username": "u", "sheet": "Order details", "row_no": n, "cells": cells, "error": None}
             for n, cells in rows]
    if error:
        table.append({"path": path, "username": "u", "sheet": None, "row_no": None, "cells": None, "error": error})
    return table


def test_parts_of_a_file_and_a_stop_between_writes(spark, monkeypatch):
    """Rows made up for the test: a file in three parts, an error row that withdraws another file."""
    landing, state = tempfile.mkdtemp(prefix="landing-"), tempfile.mkdtemp(prefix="stream-state-")
    header = (1, ["Order settled time(UTC)", "Total settlement amount"])
    stores = spark.createDataFrame(
        [("r", "u", "TikTok", "a", dt.date(2024, 1, 1), "TikTok_a")], schemas.STORES)
    base = spark.createDataFrame([("old", "u", dt.date(2024, 3, 1), "TikTok_a", "TikTok", "a", Decimal(7)),
                                  ("far", "u", dt.date(2023, 3, 1), "TikTok_a", "TikTok", "a", Decimal(5))],
                                 schemas.INCOME)

    def land(name, schema, rows):
        spark.createDataFrame([tuple(row[c] for c in schema.fieldNames()) for row in rows], schema) \
            .coalesce(1).write.parquet(f"{landing}/{name}")

    def run_once():
        stream = SettlementStream(spark, stores, base, state)
        stream.start(read_landing(spark, f"{landing}/rows*", "part", schemas.SHEET_ROWS),
                     read_landing(spark, f"{landing}/files*", "part", schemas.MANIFEST)).awaitTermination()
        return {(r.uniqueid if len(r.uniqueid) == 3 else "new", r.date.isoformat(), float(r.net_income))
                for r in stream.income().collect()}, {r.path: r.outcome for r in stream.status().collect()}

    manifest = {"username": "u", "store_account_id": "TikTok_a", "uploaded_at": dt.datetime(2024, 4, 1)}
    land("files1", schemas.MANIFEST, [manifest | {"path": p, "file_seq": s} for p, s in (("p", 1), ("q", 2))])
    land("rows1", schemas.SHEET_ROWS, _rows("p", [header, (2, ["2024-03-01", "100"])])
         + _rows("q", [header, (2, ["2024-02-01", "50"])]))
    first = {("far", "2023-03-01", 5.0), ("old", "2024-03-01", 100.0)}
    assert run_once() == (first | {("new", "2024-02-01", 50.0)}, {"p": "ok", "q": "ok"})

    land("rows2", schemas.SHEET_ROWS, _rows("p", [(3, ["2024-03-01", "900"]), (4, ["2024-03-02", "1"])])
         + _rows("q", [], error="broken"))
    write = SettlementStream._write

    def stopped(self, df, name, batch_id, by_month=False):
        if name == "versions":
            raise RuntimeError("stopped")
        write(self, df, name, batch_id, by_month)

    monkeypatch.setattr(SettlementStream, "_write", stopped)
    with pytest.raises(StreamingQueryException):
        run_once()
    monkeypatch.setattr(SettlementStream, "_write", write)
    assert run_once() == ({("far", "2023-03-01", 5.0), ("old", "2024-03-01", 1000.0), ("new", "2024-03-02", 1.0)},
                          {"p": "ok", "q": "parse_error"})
