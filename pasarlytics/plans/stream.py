"""The continuous settlement loads and register maintenance as jobs over a folder of landed tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pasarlytics import schemas
from pasarlytics.session import run_dir
from pasarlytics.sources.tables import Tables, tables_of
from pasarlytics.streaming.reloaded_settlements import ReloadedSettlementStream
from pasarlytics.streaming.settlement_stream import SettlementStream, read_landing
from pasarlytics.streaming.store_requests import StoreRequestStream


def _run_until_caught_up(stream: SettlementStream, landed: Tables, names: tuple[str, ...]) -> None:
    streams = [landed.scoped(read_landing(landed.spark, landed.tables_dir, name, schemas.TABLES[name])) for name in names]
    stream.start(*streams).awaitTermination()


def stream_settlement_ingest(landed: Tables, stores: DataFrame, base_income: DataFrame, state_dir: str) -> SettlementStream:
    """Run the stream until every landed file is consumed; return its state."""
    stream = SettlementStream(landed.spark, stores, base_income, state_dir)
    _run_until_caught_up(stream, landed, ("sheet_rows", "upload_files"))
    return stream


def run_stream_settlement_ingest(spark: SparkSession, tables_dir: str | Tables) -> DataFrame:
    t = tables_of(spark, tables_dir)
    return stream_settlement_ingest(t, t.stores(), t.income(), run_dir(spark, "stream_settlement_ingest")).income()


def run_compact_settlement_stream(spark: SparkSession, tables_dir: str | Tables) -> DataFrame:
    """Merge the small files of the settlement stream's state; files and rows of each table before and after."""
    t = tables_of(spark, tables_dir)
    stream = stream_settlement_ingest(t, t.stores(), t.income(), run_dir(spark, "stream_settlement_ingest"))
    before = stream.stored_files().withColumnsRenamed({"files": "files_before", "rows": "rows_before"})
    return before.join(stream.compacted(run_dir(spark, "compact_settlement_stream")).stored_files(), "table")


def stream_reloaded_settlements(landed: Tables, stores: DataFrame, base_income: DataFrame,
                                state_dir: str) -> ReloadedSettlementStream:
    """Run the stream of loads until every landed file is consumed; return its state."""
    stream = ReloadedSettlementStream(landed.spark, stores, base_income, state_dir)
    _run_until_caught_up(stream, landed, ("file_loads", "sheet_rows", "reload_rows", "upload_files"))
    return stream


def run_stream_reloaded_settlements(spark: SparkSession, tables_dir: str | Tables) -> DataFrame:
    """Stored income after all loads, workbooks that landed again included."""
    t = tables_of(spark, tables_dir)
    return stream_reloaded_settlements(t, t.stores(), t.income(), run_dir(spark, "stream_reloaded_settlements")).income()


def run_stream_store_requests(spark: SparkSession, tables_dir: str | Tables) -> DataFrame:
    """The store register after all requests that have arrived, in whatever order."""
    t = tables_of(spark, tables_dir)
    stream = StoreRequestStream(spark, t.stores(), run_dir(spark, "stream_store_requests"))
    stream.start(t.scoped(read_landing(spark, t.tables_dir, "store_requests", schemas.REQUESTS))).awaitTermination()
    return stream.register()
