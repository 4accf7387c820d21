"""What the text operators share: reading tables, work tables and Arrow batches of bounded size."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from pasarlytics.session import run_dir
from pasarlytics.sources.tables import table_path

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")

SLICE_BYTES = 1 << 20


def read(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def saved(df: DataFrame, job: str) -> DataFrame:
    """``df`` written once to the shared work folder and read from there.

    Later stages read the files, so a lost executor repeats no earlier work, and
    numbers given while writing stay as they are.
    """
    path = run_dir(df.sparkSession, job)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def merged(rows: DataFrame, values: DataFrame, key: str) -> DataFrame:
    """``rows`` joined with ``values``, which has one row for each ``key``, by sort and merge.

    For values that grow with the input: a broadcast would pass them through the
    driver. They are written first, for Spark splits a key with very many rows
    only if both sides come straight from a shuffle.
    """
    return rows.join(saved(values, f"values-by-{key}").hint("merge"), key)


def slices(batches: Iterator[pa.RecordBatch], limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of about ``limit`` bytes; a longer row comes alone."""
    for batch in batches:
        rows, size = batch.num_rows, max(1, batch.get_total_buffer_size())
        if size <= limit or rows <= 1:
            if rows:
                yield batch
            continue
        start, held = 0, 0
        weights = _row_bytes(batch)
        for row, weight in enumerate(weights):
            if held and held + weight > limit:
                yield batch.slice(start, row - start)
                start, held = row, 0
            held += weight
        yield batch.slice(start)


def _row_bytes(batch: pa.RecordBatch) -> list[int]:
    import pyarrow.compute as pc

    total = [8] * batch.num_rows
    for column in batch.columns:
        if pa.types.is_string(column.type) or pa.types.is_binary(column.type) \
                or pa.types.is_large_string(column.type) or pa.types.is_large_binary(column.type):
            lengths = pc.fill_null(pc.binary_length(column), 0).to_pylist()
            total = [a + b for a, b in zip(total, lengths)]
    return total


def as_matrix(column: pa.ListArray, width: int) -> np.ndarray:
    """One vector of whole numbers a row; places that a shorter vector lacks count as zero."""
    lengths = column.value_lengths().to_numpy()
    out = np.zeros((len(column), width), np.int64)
    out[np.arange(width) < lengths[:, None]] = column.flatten().to_numpy()
    return out
