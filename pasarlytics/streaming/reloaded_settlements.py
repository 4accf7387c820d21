"""Continuous settlement load of workbooks that may land again at their old path.

Four tables land over time, in any order and split in any way: the announcements
of loads, the rows of first and of later loads, and the manifest. Each load is
decoded from its own rows alone, and counts only once as many rows have arrived
as it announced. Its days then compete with those of all other loads, the latest
load winning. A load that broke off or has a bad workbook leaves stored income as
it was, and so does a later load on days that it lacks.

State and restarts are those of :mod:`~pasarlytics.streaming.settlement_stream`,
with the load's number in the place of the path. Rows may arrive before the
announcement of their load; a list of what each micro-batch holds finds them then.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pasarlytics import schemas
from pasarlytics.operators.loads import ingest_status_history, load_batch
from pasarlytics.operators.settlements import OK
from pasarlytics.streaming.settlement_stream import BATCH, FILES, SettlementStream

KEYS = T.StructType([schemas.FILE_LOADS["path"], schemas.FILE_LOADS["load_seq"], BATCH])


class ReloadedSettlementStream(SettlementStream):
    """The settlement stream with loads instead of files."""

    KINDS = {"load": schemas.FILE_LOADS, "row": schemas.SHEET_ROWS, "later_row": schemas.RELOAD_ROWS,
             "file": schemas.MANIFEST}
    LISTS = {"keys": T.StructType([KEYS["path"], KEYS["load_seq"]])}

    def history(self) -> DataFrame:
        """``load_seq, path, load_no, outcome, days`` of every announced load, by all that has arrived."""
        last = F.max_by(F.struct("outcome", "days"), "batch_id").alias("last")
        outcomes = (self._read("files", T.StructType([*FILES.fields, BATCH])).groupBy("path").agg(last)
                    .select(F.col("path").cast("long").alias("load_seq"), "last.*"))
        number = F.row_number().over(Window.partitionBy("path").orderBy("load_seq")).alias("load_no")
        loads = self._read("landed/load", schemas.FILE_LOADS).select("load_seq", "path").distinct()
        return loads.select("*", number).join(outcomes, "load_seq").select("load_seq", "path", "load_no", "outcome", "days")

    def process(self, events: DataFrame, batch_id: int) -> None:
        self._keep(events, batch_id)
        self._write(events.select("path", "load_seq").distinct(), "keys", batch_id)
        keys = self._read("keys", KEYS).where(F.col("batch_id") <= batch_id)
        self._write(self._loads_with_news(keys, batch_id), "arrived", batch_id)
        loads = self._read(f"arrived/batch_id={batch_id}", schemas.FILE_LOADS)
        holding = keys.join(loads.select("path"), "path", "left_semi").unionByName(
            keys.join(loads.select("load_seq"), "load_seq", "left_semi").select(*keys.columns))
        batches = F.broadcast(holding.select("batch_id").distinct())  # one number for each micro-batch

        batch = load_batch(loads, self._landed("row", batches), self._landed("later_row", batches),
                           self._landed("file", batches).distinct(), self.stores)
        batch.materialize(self.spark, f"{self.state}/decoded/batch_id={batch_id}")
        outcomes = ingest_status_history(loads, batch).select(
            F.col("load_seq").cast("string").alias("path"), "outcome", "days")
        whole = outcomes.where(F.col("outcome") == OK).select("path")
        earlier = self._read("files", T.StructType([*FILES.fields, BATCH])).where(F.col("batch_id") < batch_id)
        self._store(batch.settlements().join(whole, "path", "left_semi"),
                    outcomes.join(batch.routes.select("path", "username", "store_account_id"), "path"),
                    earlier.join(outcomes.select("path"), "path", "left_semi"), batch_id)

    def _loads_with_news(self, keys: DataFrame, batch_id: int) -> DataFrame:
        """Announced loads of which this micro-batch holds the announcement, rows or manifest row."""
        now = keys.where(F.col("batch_id") == batch_id)
        loads = self._read("landed/load", T.StructType([*schemas.FILE_LOADS.fields, BATCH])) \
            .where(F.col("batch_id") <= batch_id).drop("batch_id").distinct()
        return loads.join(now.select("path"), "path", "left_semi").unionByName(
            loads.join(now.select("load_seq"), "load_seq", "left_semi")).distinct()
