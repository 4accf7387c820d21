"""Find near-duplicate documents by 64-bit SimHash fingerprints a few bits apart.

Two fingerprints at most two bits apart, cut into two halves, have a half in
which they differ by one bit at most. So each fingerprint is indexed under both
halves as they are and under each half with one bit deleted; equality joins on
these signatures find every pair, and the whole fingerprints decide. Copies are
joined once as one fingerprint, whatever their number. A deleted bit joins only
fingerprints that differ in it, so that no pair is found again and again.

If many different fingerprints share a half, pairs under it would grow with the
square of their number. Beyond as many as a fingerprint has neighbours, the
members look up each neighbour instead, which finds the same links.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pasarlytics.llm.common import DOCUMENT_COLUMNS, merged, read, saved, slices
from pasarlytics.llm.components import connected_components

SHINGLE_WORDS = 3
MAX_BITS = 2
HASH_SEED = 42
HALF = 32
BITS_OF_BYTE = (np.arange(256)[:, None] >> np.arange(8)) & 1
#: Masks that turn a fingerprint into each other one at most two bits away.
NEIGHBOURS = [1 << i for i in range(64)] + [1 << i | 1 << j for i, j in combinations(range(64), 2)]


def fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """SimHash of a text's word shingles, repeats included; zero if it has no words.

    A-Z are lower-cased and white space of ASCII parts words. A text of fewer
    words than a shingle is one shingle.
    """
    from xxhash import xxh64_digest

    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1)
    starts = [0, *ends[:-shingle_words].tolist()]
    hashes = b"".join([xxh64_digest(joined[a:b], HASH_SEED)
                       for a, b in zip(starts, (ends[shingle_words - 1:] - 1).tolist() or [len(joined)])])
    planes = np.frombuffer(hashes, np.uint8).reshape(-1, 8) + np.arange(0, 2048, 256, dtype=np.uint16)
    counts = np.bincount(planes.ravel(), minlength=2048).reshape(8, 256) @ BITS_OF_BYTE
    return int.from_bytes(np.packbits(2 * counts > len(planes), axis=1, bitorder="little").tobytes(), "big")


def with_fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``doc_id``, ``text_hash`` and ``fingerprint`` (the 64 bits as a signed long) of each row."""

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            found = np.array([fingerprint(text, shingle_words) for text in batch.column(2).to_pylist()], np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(found.view(np.int64))],
                                             names=["doc_id", "text_hash", "fingerprint"])

    columns = docs.select(F.col("doc_id").cast("long").alias("doc_id"),
                          F.xxhash64("text").alias("text_hash"), F.col("text").alias("text"))
    return columns.mapInArrow(compute, "doc_id long, text_hash long, fingerprint long")


def link_fingerprints(fingerprints: DataFrame, crowd: int = len(NEIGHBOURS)) -> DataFrame:
    """Pairs ``a < b`` of different fingerprints at most two bits apart; each pair once or twice.

    ``fingerprints`` has one bigint column, ``fingerprint``, without repeats.
    Halves that more than ``crowd`` of them share go through the neighbour search.
    """
    high, low = F.shiftrightunsigned("fingerprint", HALF), F.col("fingerprint").bitwiseAND((1 << HALF) - 1)
    halves = fingerprints.select("fingerprint", F.posexplode(F.array(high, low)).alias("side", "half"))
    crowded = saved(halves.groupBy("side", "half").count().where(F.col("count") > crowd)
                    .select("side", "half"), "crowded-halves")
    bit = F.explode(F.sequence(F.lit(0), F.lit(HALF))).alias("bit")  # the last stands for no deleted bit
    deleted = F.when(F.col("bit") < HALF, F.expr("shiftleft(1L, bit)")).otherwise(F.lit(0))
    signed = halves.select("*", bit).withColumn("deleted", deleted).select(
        "fingerprint", "half", "side", "bit", "deleted",
        F.col("half").bitwiseAND(F.bitwise_not("deleted")).alias("rest"),
        (F.col("half").bitwiseAND(F.col("deleted")) != 0).alias("set"))
    dense = None
    if not crowded.isEmpty():
        # Signatures that a crowded half has are left to the neighbour search.
        keys = crowded.select("side", "half", bit).withColumn("deleted", deleted).select(
            "side", "bit", F.col("half").bitwiseAND(F.bitwise_not("deleted")).alias("rest")).distinct()
        dense = saved(signed.join(keys, ["side", "bit", "rest"], "left_semi").select("fingerprint").distinct(),
                      "crowded-fingerprints")
        signed = signed.join(keys, ["side", "bit", "rest"], "left_anti")
    key = (F.col("rest") * 128 + F.col("bit") * 2 + F.col("side")).alias("key")
    one = signed.where("not set").select(key, F.col("fingerprint").alias("a"), "bit")
    other = signed.where(f"set or bit = {HALF}").select(key, F.col("fingerprint").alias("b"))
    near = F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= MAX_BITS
    # Each fingerprint has dozens of signatures, which Spark's size estimate leaves out: without the hint it would
    # send all of them to the driver and every executor.
    pairs = one.join(other.hint("merge"),
                     (one["key"] == other["key"]) & near & ((F.col("bit") < HALF) | (F.col("a") < F.col("b"))))
    pairs = pairs.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
    if dense is None:
        return pairs
    masks = F.explode(F.array(*[F.lit(m - (1 << 64) if m >> 63 else m) for m in NEIGHBOURS])).alias("mask")
    probes = dense.select(F.col("fingerprint").alias("a"), masks) \
        .select("a", F.col("a").bitwiseXOR(F.col("mask")).alias("b")).where("a < b")
    return pairs.unionByName(probes.join(dense.withColumnRenamed("fingerprint", "b"), "b").select("a", "b"))


def group_near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``doc_id``, ``text_hash``, ``fingerprint`` and ``component_id`` of each row of ``docs``.

    Rows are in one component if a chain of fingerprints, each at most two bits
    from the next, leads from one to the other; ``component_id`` is the smallest
    ``doc_id`` in it (null if none has an id). Texts without words have the
    fingerprint zero and are linked like any other. An empty table gives no rows.
    """
    rows = saved(with_fingerprints(docs, shingle_words), "fingerprints")
    nodes = saved(rows.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")), "distinct-fingerprints")
    found = connected_components(link_fingerprints(nodes.select("fingerprint"))) \
        .select(F.col("node").alias("fingerprint"), "component")
    grouped = nodes.join(found.hint("merge"), "fingerprint", "left").withColumn(
        "component", F.coalesce("component", "fingerprint"))
    firsts = grouped.groupBy("component").agg(F.min("first_id").alias("component_id"))
    members = merged(grouped, firsts, "component").select("fingerprint", "component_id", "component")
    return merged(rows, members, "fingerprint")


def drop_near_duplicates(docs: DataFrame) -> DataFrame:
    """One document of each component: that with the smallest id, columns as they came.

    Among rows with that id, the one with the smallest text hash stays, once.
    """
    docs = docs.select(*DOCUMENT_COLUMNS)
    groups = group_near_duplicates(docs)
    kept = saved(groups.groupBy("component").agg(
        F.min(F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "text_hash")).alias("row"))
        .select("row.doc_id", "row.text_hash"), "kept-documents")
    here = docs.alias("docs").join(
        kept.alias("kept"), F.col("docs.doc_id").eqNullSafe(F.col("kept.doc_id"))
        & (F.xxhash64("docs.text") == F.col("kept.text_hash")), "left_semi")
    repeated = groups.join(kept, (groups["doc_id"].eqNullSafe(kept["doc_id"]))
                           & (groups["text_hash"] == kept["text_hash"]), "left_semi").count() > kept.count()
    return here.dropDuplicates(["doc_id", "text"]) if repeated else here


def run_group_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate component of every document."""
    groups = group_near_duplicates(read(spark, tables_dir, "documents"))
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
                         "component_id")
