"""Exact nearest vectors by inner product, pruned with one threshold for all score lists.

A vector's score is the sum of its parts over a few slices of the dimensions.

1. Each task gathers, for each query, the vectors that lead one of its slices,
   with their whole scores. The k-th best of all tasks' is a score that the
   answer reaches at least.
2. This cutoff goes back to every task. A vector can reach it only if some slice
   reaches its equal share, so all others are left out without a look at the rest.
3. The whole scores of those left are computed and the k best of each task meet
   for the final order.

Queries are taken in blocks of a fixed size, so what a task holds does not grow
with the table.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pasarlytics.llm.common import as_matrix, read, saved
from pasarlytics.session import run_dir

SCALE = 1024
TOP = 10
SLICES = 4
QUERY_EVERY = 100
BLOCK_QUERIES = 4096
CHUNK_ROWS, CHUNK_QUERIES = 2048, 256


def quantised(vectors: DataFrame) -> DataFrame:
    """``row``, ``vec_id`` and whole-number ``parts`` of vectors with an id and only finite numbers."""
    finite = F.forall("embedding", lambda x: F.coalesce(F.abs(x.cast("double")) < float("inf"), F.lit(False)))
    return vectors.where(F.col("embedding").isNotNull() & F.col("vec_id").isNotNull() & finite).select(
        F.monotonically_increasing_id().alias("row"), F.col("vec_id").cast("long").alias("vec_id"),
        F.transform("embedding", lambda x: F.floor(x.cast("double") * SCALE)).alias("parts"))


def _slice_scores(vectors: np.ndarray, queries: np.ndarray) -> list[np.ndarray]:
    """Score parts of each vector (down) and query (across), one matrix a slice.

    Doubles hold sums of whole numbers exactly below 2^53; larger ones stay integers.
    """
    bound = float(abs(vectors).max(initial=0)) * float(abs(queries).max(initial=0)) * queries.shape[1]
    kind = np.float64 if bound < 2 ** 53 else np.int64
    vectors, queries = vectors.astype(kind), queries.astype(kind)
    edges = np.linspace(0, queries.shape[1], SLICES + 1).astype(int)
    return [vectors[:, a:b] @ queries[:, a:b].T for a, b in zip(edges, edges[1:])]


def _chunks(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    for batch in batches:
        for start in range(0, batch.num_rows, CHUNK_ROWS):
            rows, ids, parts = batch.slice(start, CHUNK_ROWS).columns
            yield rows.to_numpy(), ids.to_numpy(), as_matrix(parts, width)


def _first(k: int, query: np.ndarray, score: np.ndarray, ids: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Which entries are among the k best of their query; ties to the smaller id, then row."""
    order = np.lexsort((rows, ids, -score, query))
    starts = np.searchsorted(query[order], query[order], "left")
    return order[np.arange(len(order)) - starts < k]


def local_leaders(vectors: DataFrame, queries: np.ndarray, own: np.ndarray, k: int) -> DataFrame:
    """Each task's ``scores`` (k at most) for each query, from the leaders of its slices."""

    def lead(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = np.full((k, len(own)), -np.inf)
        for rows, _, matrix in _chunks(batches, queries.shape[1]):
            for a in range(0, len(own), CHUNK_QUERIES):
                some = slice(a, a + CHUNK_QUERIES)
                parts = _slice_scores(matrix, queries[some])
                others, leads = rows[:, None] != own[some], np.zeros(parts[0].shape, bool)
                for part in parts:
                    cut = max(0, len(part) - k - 1)  # one more, for the query's own row
                    leads |= part >= np.partition(part, cut, axis=0)[cut]
                whole = np.where(leads & others, sum(parts), -np.inf)
                best[:, some] = np.partition(np.concatenate([best[:, some], whole]), len(whole), axis=0)[len(whole):]
        found = [column[column > -np.inf] for column in best.T]
        yield pa.RecordBatch.from_pydict({"query": np.arange(len(own)), "scores": pa.array(found, pa.list_(pa.float64()))})

    return vectors.mapInArrow(lead, "query long, scores array<double>")


def entries_above(vectors: DataFrame, queries: np.ndarray, own: np.ndarray, cutoffs: np.ndarray, k: int) -> DataFrame:
    """Each task's k best entries of those that reach their query's cutoff."""

    def resolve(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = [np.empty(0, np.int64) for _ in range(4)]  # query, score, id, row
        for rows, ids, matrix in _chunks(batches, queries.shape[1]):
            for a in range(0, len(own), CHUNK_QUERIES):
                some = slice(a, a + CHUNK_QUERIES)
                parts = _slice_scores(matrix, queries[some])
                reached = np.maximum.reduce(parts) * SLICES >= cutoffs[some]
                row, query = np.nonzero(reached & (rows[:, None] != own[some]))
                score = sum(part[row, query] for part in parts)
                kept = score >= cutoffs[some][query]
                row, query = row[kept], query[kept] + a
                new = [query, score[kept].astype(np.int64), ids[row], rows[row]]
                held = [np.concatenate(pair) for pair in zip(held, new)]
                held = [column[chosen] for chosen in [_first(k, *held)] for column in held]
        yield pa.RecordBatch.from_arrays([pa.array(column) for column in held], names=["query", "score", "vec_id", "row"])

    return vectors.mapInArrow(resolve, "query long, score long, vec_id long, row long")


def nearest_vectors(vectors: DataFrame, is_query: Column, k: int = TOP, block: int = BLOCK_QUERIES) -> DataFrame:
    """``query_id``, ``rank`` (from 1), ``vec_id`` and ``score`` of each query's k best vectors.

    ``is_query`` tells from ``vec_id`` which rows of ``vectors`` are queries; every
    other row is a candidate for them. Components become ``floor(1024 * x)``. Ties
    go to the smaller id. Vectors that are null or hold null or non-finite numbers
    take no part; places that a shorter vector lacks count as zero. Repeated rows
    are candidates, and queries, of their own. Without queries there are no rows.
    """
    spark = vectors.sparkSession
    vectors = saved(quantised(vectors), "vectors")
    width = vectors.agg(F.max(F.size("parts"))).first()[0] or 0
    folder, last = run_dir(spark, "nearest-vectors"), -1
    while True:
        some = vectors.where(is_query & (F.col("row") > last)).orderBy("row").limit(block).toArrow().combine_chunks()
        if last >= 0 and not some.num_rows:
            break
        own, parts = some["row"].to_numpy(), some["parts"].combine_chunks()
        queries = as_matrix(parts, width)
        ids = spark.createDataFrame(
            pa.table({"query": pa.array(np.arange(len(own))), "query_id": some["vec_id"]}))
        lists = local_leaders(vectors, queries, own, k).groupBy("query").agg(
            F.sort_array(F.flatten(F.collect_list("scores")), asc=False).alias("scores"))
        safe = lists.where(F.size("scores") >= k).select("query", F.col("scores")[k - 1].alias("score")).toArrow()
        cutoffs = np.full(len(own), -np.inf)
        cutoffs[safe["query"].to_numpy()] = np.nextafter(safe["score"].to_numpy(), -np.inf)
        order = Window.partitionBy("query").orderBy(F.desc("score"), "vec_id", "row")
        best = entries_above(vectors, queries, own, cutoffs, k) \
            .withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
        best.join(F.broadcast(ids), "query").select("query_id", "rank", "vec_id", "score") \
            .write.mode("append").parquet(folder)
        if len(own) < block:
            break
        last = int(own[-1])
    return spark.read.schema("query_id long, rank int, vec_id long, score long").parquet(folder)


def run_nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten nearest vectors of every hundredth one."""
    return nearest_vectors(read(spark, tables_dir, "embeddings"), F.col("vec_id") % QUERY_EVERY == 0)
