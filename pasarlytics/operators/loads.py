"""Landings of workbooks: each is judged and decoded by its own rows alone."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pasarlytics.operators.settlements import SettlementBatch

INCOMPLETE = "incomplete"
ROW = ("username", "sheet", "row_no", "cells", "error")


def load_batch(loads: DataFrame, sheet_rows: DataFrame, reload_rows: DataFrame, manifest: DataFrame,
               stores: DataFrame) -> SettlementBatch:
    """Every load as a file of its own: ``path`` is the load's number as text.

    A load's rows are the path's sheet rows if it was the first, else its own reload
    rows. One empty row is added to each load, so that a load without rows has an outcome too.
    """
    key = F.col("load_seq").cast("string").alias("path")
    first = sheet_rows.join(loads.where(~F.col("again")).select("path", "load_seq"), "path")
    later = reload_rows.join(loads.where("again").select("load_seq"), "load_seq")
    rows = (first.select(key, *ROW).unionByName(later.select(key, *ROW))
            .unionByName(loads.select(key), allowMissingColumns=True))
    files = manifest.join(loads.select("path", "load_seq"), "path").select(
        key, F.col("load_seq").alias("file_seq"), "username", "store_account_id", "uploaded_at")
    return SettlementBatch(rows, files, stores)


def ingest_status_history(loads: DataFrame, batch: SettlementBatch) -> DataFrame:
    """The outcome of every load, ``incomplete`` if fewer rows arrived than it announced."""
    own = batch.sheet_rows.where(F.col("username").isNotNull())  # stored rows always name their uploader
    arrived = (own.select("path", "sheet", "row_no").distinct().groupBy("path")
               .agg(F.count(F.lit(1)).alias("arrived")))
    number = F.row_number().over(Window.partitionBy("path").orderBy("load_seq")).alias("load_no")
    outcomes = batch.status().join(arrived, "path", "left").select(
        F.col("path").cast("long").alias("load_seq"), "outcome", "days", "arrived")
    short = F.coalesce("arrived", F.lit(0)) < F.col("row_count")
    return loads.select("load_seq", "path", number, "row_count").join(outcomes, "load_seq").select(
        "load_seq", "path", "load_no", F.when(short, INCOMPLETE).otherwise(F.col("outcome")).alias("outcome"),
        F.when(short, 0).otherwise(F.col("days")).alias("days"))
