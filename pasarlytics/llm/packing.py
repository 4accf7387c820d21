"""Pack tokenised documents into sequences of one length by concatenating and cutting.

All documents form one long row of ids, cut every ``length`` ids, so only the
last sequence has padding. Two passes find where each document lies: the first
encodes every text once and notes its start within its task, together with the
total of the task; sums over those totals (one small row a task) then place each
task in the whole. The second pass cuts documents at the global window edges and
returns one boundary record for each piece.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pasarlytics.llm.common import read, saved, slices
from pasarlytics.llm.tokens import ID_BYTES, KNOWN_WORDS, broadcast_definition, encoder, tokenizer_file

SEQUENCE_LENGTH = 1024
ENCODED = "doc_id long, part int, start_in_part long, ids binary"
PIECES = ("doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, "
          "ids binary")


def encode_documents(docs: DataFrame, tokenizer: str, end_id: int, known_words: int = KNOWN_WORDS) -> DataFrame:
    """Ids of every text with ``end_id`` behind it, and its place among its task's ids.

    Written once to the work folder, for places depend on which task read a row.
    """
    definition = broadcast_definition(docs.sparkSession, tokenizer)
    end = end_id.to_bytes(ID_BYTES, "little")

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode_texts, part, at = encoder(definition.value, known_words).encode, TaskContext.get().partitionId(), 0
        for batch in slices(batches):
            ids = [x + end for x in encode_texts(batch.column(1).to_pylist())]
            starts = []
            for x in ids:
                starts.append(at)
                at += len(x) // ID_BYTES
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([part] * len(ids), pa.int32()), pa.array(starts, pa.int64()),
                 pa.array(ids, pa.binary())], names=["doc_id", "part", "start_in_part", "ids"])

    columns = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").alias("text"))
    return saved(columns.mapInArrow(encode, ENCODED), "encoded-documents")


def pack_documents(docs: DataFrame, tokenizer: str, end_id: int = 0,
                   length: int = SEQUENCE_LENGTH, known_words: int = KNOWN_WORDS) -> DataFrame:
    """One row for each piece of a document that lies in one sequence.

    Uses ``doc_id`` and ``text`` of ``docs``. ``start`` counts the document's ids
    before the piece and ``offset`` the sequence's; ``ids`` holds the piece's ids
    as little-endian unsigned 32-bit integers. A null or empty text has only its
    ``end_id``. Repeated rows and null ids are packed like any other; an empty
    table gives no rows. Workers keep the ids of ``known_words`` words: more save
    time and take memory.
    """
    encoded = encode_documents(docs, tokenizer, end_id, known_words)
    totals = encoded.groupBy("part").agg(
        F.sum(F.octet_length("ids") / ID_BYTES).cast("long").alias("total"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    bases = totals.select("part", F.coalesce(F.sum("total").over(before), F.lit(0)).alias("base"))
    # One row a task, so the totals are small for any table and the ids stay where they are.
    placed = encoded.join(F.broadcast(bases), "part").select(
        "doc_id", (F.col("base") + F.col("start_in_part")).alias("at"), "ids")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            rows = []
            for doc_id, at, ids in zip(*(column.to_pylist() for column in batch.columns)):
                total, start = len(ids) // ID_BYTES, 0
                while start < total:
                    sequence_id, offset = divmod(at + start, length)
                    size = min(length - offset, total - start)
                    rows.append((doc_id, start, size, total, sequence_id, offset,
                                 ids[start * ID_BYTES:(start + size) * ID_BYTES]))
                    start += size
            types = [pa.int64()] * 6 + [pa.binary()]
            names = [field.split()[0] for field in PIECES.split(", ")]
            yield pa.RecordBatch.from_arrays(
                [pa.array(column, kind) for column, kind in zip(zip(*rows), types)], names=names)

    return placed.mapInArrow(cut, PIECES)


def padded_sequences(pieces: DataFrame, length: int = SEQUENCE_LENGTH, pad_id: int = 0) -> DataFrame:
    """Whole sequences from their pieces: ``sequence_id``, ``n_ids`` and ``length`` ids as bytes.

    A sequence has at most ``length`` pieces, so no group outgrows a task.
    """
    parts = F.array_sort(F.collect_list(F.struct("offset", F.hex("ids").alias("ids"))))
    joined = pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("n_ids"), F.array_join(F.transform(parts, lambda p: p["ids"]), "").alias("ids"))
    pad = f"{pad_id.to_bytes(ID_BYTES, 'little').hex()}"
    return joined.select("sequence_id", "n_ids", F.unhex(F.rpad("ids", 2 * ID_BYTES * length, pad)).alias("ids"))


def run_pack_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pieces of all documents in sequences of 1,024 ids, with a checksum of each piece's ids."""
    pieces = pack_documents(read(spark, tables_dir, "documents"), tokenizer_file("byte_bpe_50k.json"))
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens",
                         "sequence_id", "offset")
