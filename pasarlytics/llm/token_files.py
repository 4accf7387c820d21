"""Token ids in Arrow's file format: equal-length sequences and masks with random access.

Documents are sorted by id over the cluster. Each task encodes its range and
writes two files: ``*.arrow`` holds its ids, end to end, as rows of a
fixed-size list with a mask of the places in use, and ``*.index.arrow`` tells
where each document begins. A reader maps a file into memory and takes any
sequence or document from it without decoding or copying the rest.

A task that runs twice writes files under new names; the returned list of files
names those of the run that counted. A file belongs to a range of documents, so
the sums over earlier files (one small row each) place its documents in the whole.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pasarlytics.llm.common import read, saved, slices
from pasarlytics.llm.tokens import ID_BYTES, broadcast_definition, encoder, tokenizer_file
from pasarlytics.session import run_dir

SEQUENCE_LENGTH = 1024
BATCH_SEQUENCES = 512
INDEX = pa.schema([("doc_id", pa.int64()), ("start", pa.int64()), ("n_tokens", pa.int64())])
FILES = "part int, path string, n_tokens long, n_documents long"
DOCUMENTS = "doc_id long, start long, n_tokens long, ids binary"
#: Fewer than where texts aren't sorted, for sorting takes memory too.
KNOWN_WORDS = 750_000


class TokenFileWriter:
    """Writes ids as full sequences; the last one of a file is padded and masked."""

    def __init__(self, path: str, id_type: pa.DataType, length: int):
        self.files, local = fs.FileSystem.from_uri(path)
        self.files.create_dir(local.rpartition("/")[0], recursive=True)
        self.length, self.id_type, self.held, self.n_tokens = length, id_type, np.empty(0, "<u4"), 0
        self.schema = pa.schema([("ids", pa.list_(id_type, length)), ("mask", pa.list_(pa.bool_(), length))])
        self.outputs = [self.files.open_output_stream(f"{local}{end}") for end in (".arrow", ".index.arrow")]
        self.sequences, self.index = (pa.ipc.new_file(out, schema)
                                      for out, schema in zip(self.outputs, (self.schema, INDEX)))

    def add(self, doc_ids: pa.Array, texts: list[bytes]) -> None:
        sizes = np.array([len(ids) // ID_BYTES for ids in texts], dtype=np.int64)
        starts = self.n_tokens + np.cumsum(sizes) - sizes
        self.index.write_batch(pa.RecordBatch.from_arrays([doc_ids, pa.array(starts), pa.array(sizes)], schema=INDEX))
        self.n_tokens += int(sizes.sum())
        self.held = np.concatenate([self.held, np.frombuffer(b"".join(texts), "<u4")])
        step = BATCH_SEQUENCES * self.length
        while len(self.held) >= step:
            self._write(self.held[:step], step)
            self.held = self.held[step:]

    def _write(self, ids: np.ndarray, used: int) -> None:
        mask = np.arange(len(ids)) < used
        self.sequences.write_batch(pa.RecordBatch.from_arrays(
            [pa.FixedSizeListArray.from_arrays(pa.array(ids.astype(self.id_type.to_pandas_dtype())), self.length),
             pa.FixedSizeListArray.from_arrays(pa.array(mask), self.length)], schema=self.schema))

    def close(self) -> None:
        if used := len(self.held):
            self._write(np.pad(self.held, (0, -used % self.length)), used)
        for part in (self.sequences, self.index, *self.outputs):
            part.close()


class TokenFile:
    """Random access to one pair of files."""

    def __init__(self, path: str):
        files, local = fs.FileSystem.from_uri(path)
        source = pa.memory_map if isinstance(files, fs.LocalFileSystem) else files.open_input_file
        self.sequences, self.index = (pa.ipc.open_file(source(f"{local}{end}")) for end in (".arrow", ".index.arrow"))
        self.length = self.sequences.schema.field("ids").type.list_size

    def batch_ids(self, batch: int) -> np.ndarray:
        """Ids of one batch, straight from the mapped file."""
        return self.sequences.get_batch(batch).column(0).flatten().to_numpy(zero_copy_only=True)

    def sequence(self, number: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and mask of one sequence."""
        batch, row = divmod(number, BATCH_SEQUENCES)
        ids, mask = (column[row].values for column in self.sequences.get_batch(batch).columns)
        return ids.to_numpy(zero_copy_only=True), mask.to_numpy(zero_copy_only=False)

    def ids(self, start: int, count: int) -> np.ndarray:
        """``count`` ids from place ``start`` of the file."""
        step, parts = BATCH_SEQUENCES * self.length, []
        while count > 0:
            batch, offset = divmod(start, step)
            parts.append(self.batch_ids(batch)[offset:offset + count])
            start, count = start + len(parts[-1]), count - len(parts[-1])
        return parts[0] if len(parts) == 1 else np.concatenate(parts or [np.empty(0, "<u4")])


def write_token_files(docs: DataFrame, folder: str, tokenizer: str, end_id: int,
                      length: int = SEQUENCE_LENGTH) -> DataFrame:
    """Write the ids of all texts in ascending ``doc_id`` order; returns the list of files.

    ``folder`` is a new folder that all executors reach, as a path or URI that
    ``pyarrow.fs`` opens. Null ids come first, equal ids in the order of their
    texts; a null text counts as empty and has only its ``end_id``. An empty
    table gives no files.
    """
    definition = broadcast_definition(docs.sparkSession, tokenizer)
    end = end_id.to_bytes(ID_BYTES, "little")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        texts, part, documents, writer = encoder(definition.value, KNOWN_WORDS), TaskContext.get().partitionId(), 0, None
        path = f"{folder}/{part:06d}-{uuid.uuid4().hex[:8]}"
        id_type = pa.uint16() if max(texts.vocabulary_size, end_id + 1) <= 1 << 16 else pa.uint32()
        for batch in slices(batches):
            writer = writer or TokenFileWriter(path, id_type, length)
            writer.add(batch.column(0), [ids + end for ids in texts.encode(batch.column(1).to_pylist())])
            documents += batch.num_rows
        if writer:
            writer.close()
            yield pa.RecordBatch.from_pydict(
                {"part": pa.array([part], pa.int32()), "path": [path], "n_tokens": [writer.n_tokens],
                 "n_documents": [documents]})

    ordered = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").alias("text")) \
        .repartitionByRange("doc_id", F.xxhash64("text")).sortWithinPartitions("doc_id", F.xxhash64("text"))
    return saved(ordered.mapInArrow(write, FILES), "token-file-list")


def read_token_files(files: DataFrame) -> DataFrame:
    """Every document of the listed files, with ``start``: the ids of all documents before it."""
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    placed = files.select("path", F.coalesce(F.sum("n_tokens").over(before), F.lit(0)).alias("base"))

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (row for batch in batches for row in batch.to_pylist()):
            file = TokenFile(row["path"])
            for number in range(file.index.num_record_batches):
                index = file.index.get_batch(number)
                starts, sizes = (index.column(k).to_numpy() for k in (1, 2))
                ids = [file.ids(a, n).astype("<u4").tobytes() for a, n in zip(starts.tolist(), sizes.tolist())]
                yield pa.RecordBatch.from_arrays(
                    [index.column(0), pa.array(starts + row["base"]), index.column(2), pa.array(ids, pa.binary())],
                    names=["doc_id", "start", "n_tokens", "ids"])

    return placed.repartition(max(1, files.count())).mapInArrow(documents, DOCUMENTS)


def run_token_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the ids of all documents to files, then read each document's place and checksum back."""
    files = write_token_files(read(spark, tables_dir, "documents"), run_dir(spark, "token-files"),
                              tokenizer_file("word_bpe_49k.json"), end_id=2)
    return read_token_files(files).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
