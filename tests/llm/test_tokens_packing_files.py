"""Encoding, packing and token files against whole-text encoding and exact round trips."""

import os
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from pasarlytics.llm import packing, token_files
from pasarlytics.llm.tokens import TextEncoder, tokenizer_file

BYTE, WORD = "byte_bpe_50k.json", "word_bpe_49k.json"
ODD_TEXTS = [
    None, "", " ", "a", " a", "a ", "a  b", "a\n b", "a \n b", "a\n\nb \nc", "it's  John's", "x\x01y \x01", "\x01",
    "é ǘ ß Σας ΟΔΟΣ", "日本語 テスト", "<|endoftext|> end", "1234 56.7,8", " x  y", "tab\t\tb", "🙂 ok",
    "a <|endoftext|> b", "a<|endoftext|>", "<|startoftext|> a <|endoftext", "a \u00a0 \u00a0 b", " \u00a0 \u00a0", "a \u00a0 b", "x \u00a0 \u00a0 \u00a0 \u00a0\u00a0 \n \u00a0 y"]


def whole_ids(name, texts):
    tokenizer = Tokenizer.from_file(tokenizer_file(name))
    return [tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts]


@pytest.mark.parametrize("name, kind", [(BYTE, "spaced"), (WORD, "dropped")])
def test_joined_words_give_the_ids_of_the_whole_text(name, kind, spark, tables_01):
    with open(tokenizer_file(name), encoding="utf-8") as file:
        encoder = TextEncoder(file.read())
    assert encoder.kind == kind
    rows = spark.read.parquet(os.path.join(tables_01, "documents.parquet")).limit(150).collect()
    texts = ODD_TEXTS + [row["text"] for row in rows]
    expected = [np.array(ids, "<u4").tobytes() for ids in whole_ids(name, texts)]
    assert encoder.encode(texts) == expected
    assert encoder.encode(texts[::-1]) == expected[::-1]


def odd_documents(spark):
    texts = ODD_TEXTS + ["word " * 3000, "same text", "same text"]
    ids = [*range(len(texts) - 3), 500, 7, 7]
    rows = [(None if i == 3 else doc_id, text, "x", 1) for i, (doc_id, text) in enumerate(zip(ids, texts))]
    return spark.createDataFrame(rows, "doc_id long, text string, ids string, part int").repartition(5)


def test_packed_pieces_hold_every_id_once_and_leave_no_gap(spark):
    docs = odd_documents(spark)
    pieces = packing.pack_documents(docs, tokenizer_file(BYTE), end_id=0, length=64).collect()
    by_place = sorted(pieces, key=lambda p: (p["sequence_id"], p["offset"]))
    at = 0
    for piece in by_place:
        assert (piece["sequence_id"], piece["offset"]) == divmod(at, 64)
        assert len(piece["ids"]) == 4 * piece["length"] > 0
        at += piece["length"]
    found = []
    for piece in by_place:
        if piece["start"] == 0:
            found.append((piece["doc_id"], piece["doc_tokens"], b""))
        doc_id, total, ids = found[-1]
        assert piece["doc_id"] == doc_id and piece["start"] * 4 == len(ids)
        found[-1] = (doc_id, total, ids + piece["ids"])
    rows = docs.collect()
    expected = [(row["doc_id"], len(ids) + 1, np.array([*ids, 0], "<u4").tobytes())
                for row, ids in zip(rows, whole_ids(BYTE, [row["text"] for row in rows]))]
    assert sorted(found, key=str) == sorted(expected, key=str)


def test_padded_sequences_have_one_length(spark):
    pieces = packing.pack_documents(odd_documents(spark), tokenizer_file(BYTE), length=64)
    rows = packing.padded_sequences(pieces, 64, pad_id=9).orderBy("sequence_id").collect()
    assert all(len(row["ids"]) == 256 for row in rows)
    assert [row["n_ids"] for row in rows[:-1]] == [64] * (len(rows) - 1)
    tail = np.frombuffer(rows[-1]["ids"], "<u4")[rows[-1]["n_ids"]:]
    assert (tail == 9).all()


def test_token_files_round_trip(spark, tmp_path):
    docs = odd_documents(spark)
    files = token_files.write_token_files(docs, str(tmp_path / "ids"), tokenizer_file(WORD), end_id=2, length=32)
    back = token_files.read_token_files(files).orderBy("start").collect()
    rows = sorted(docs.collect(), key=lambda row: (row["doc_id"] is not None, row["doc_id"] or 0))
    ids = [np.array([*ids, 2], "<u4").tobytes() for ids in whole_ids(WORD, [row["text"] for row in rows])]
    assert [row["doc_id"] for row in back] == [row["doc_id"] for row in rows]
    seven = [i for i, row in enumerate(rows) if row["doc_id"] == 7]
    plain = [i for i in range(len(rows)) if i not in seven]
    assert [bytes(back[i]["ids"]) for i in plain] == [ids[i] for i in plain]
    assert sorted(bytes(back[i]["ids"]) for i in seven) == sorted(ids[i] for i in seven)
    at = 0
    for row in back:
        assert (row["start"], row["n_tokens"] * 4) == (at, len(row["ids"]))
        at += row["n_tokens"]
    path = files.orderBy("part").first()["path"]
    file = token_files.TokenFile(path)
    numbers, mask = file.sequence(0)
    assert len(numbers) == len(mask) == 32
    assert (numbers[mask] == file.ids(0, int(mask.sum()))).all()


def test_empty_tables_give_no_rows(spark, tmp_path):
    docs = odd_documents(spark).limit(0)
    assert packing.pack_documents(docs, tokenizer_file(BYTE)).count() == 0
    files = token_files.write_token_files(docs, str(tmp_path / "ids"), tokenizer_file(WORD), end_id=2)
    assert token_files.read_token_files(files).count() == 0


def test_checksums_of_all_documents(spark, tables_odd):
    docs = spark.read.parquet(os.path.join(tables_odd, "documents.parquet")).orderBy("doc_id").collect()
    expected, at = [], 0
    for row, ids in zip(docs, whole_ids(WORD, [row["text"] for row in docs])):
        expected.append((row["doc_id"], at, len(ids) + 1, zlib.crc32(np.array([*ids, 2], "<u4").tobytes())))
        at += len(ids) + 1
    found = token_files.run_token_files(spark, tables_odd).orderBy(F.col("start")).collect()
    assert [tuple(row) for row in found] == expected
