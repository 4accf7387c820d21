"""Fingerprints against a plain count of votes, and their search against a loop over all pairs."""

import random
import re

import pytest
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from pasarlytics.llm import fingerprints

TEXTS = [None, "", " ", "one", "One\tone  ONE", "a b c d e", "a b c d e ", "x" * 5000, "漢字の文章 を読む", "é " * 300,
         "the market opens at nine and closes at five", "the market opens at ten and closes at five", "a b"]


def counted(text):
    """The fingerprint by its definition: each pair of words votes on 128 bits."""
    words = re.split("[ \t\n\r\x0b\x0c]+|(?<=[฀-໿぀-ヿ㐀-鿿])", (text or "").lower().strip(" "))
    chained = lambda value, seed: xxh64_intdigest(value.to_bytes(8, "little"), seed)
    hashes = [xxh64_intdigest(word, 42) for word in words]
    terms = [chained(b, chained(a, 42)) for a, b in zip(hashes, hashes[1:])] + [chained(hashes[-1], 42)]
    out = ""
    for votes in (terms, [chained(term, 42) for term in terms]):
        out += f"{sum(1 << bit for bit in range(64) if 2 * sum(v >> bit & 1 for v in votes) > len(votes)):016x}"
    return out


def test_fingerprints_count_votes(spark):
    docs = spark.createDataFrame([(i, text, TEXTS[i - 1], "x") for i, text in enumerate(TEXTS)] * 2,
                                 "doc_id long, text string, edited_text string, fingerprint string")
    rows = fingerprints.with_fingerprints(docs).select(
        "doc_id", "n_chars", fingerprints.as_text(F.col("fingerprint")).alias("a"),
        fingerprints.as_text(F.col("edited_fingerprint")).alias("b")).collect()
    assert len(rows) == 2 * len(TEXTS)
    for row in rows:
        text = TEXTS[row["doc_id"]]
        assert (row["n_chars"], row["a"]) == (len(text or ""), counted(text)), text
        assert row["b"] == counted(TEXTS[row["doc_id"] - 1])
    assert fingerprints.with_fingerprints(docs.limit(0)).count() == 0


def test_long_texts_do_not_overflow_their_counts(spark):
    text = " ".join(random.Random(1).choices(["a", "b", "c", "dd", "ee"], k=70_000))
    found = spark.createDataFrame([(text,)], "text string").select(fingerprints.as_text(fingerprints.fingerprint(F.col("text"))))
    assert found.first()[0] == counted(text)


@pytest.mark.parametrize("radius, blocks", [(0, 1), (1, 3), (3, 5), (6, 8)])
def test_all_fingerprints_within_the_radius_are_found(spark, radius, blocks):
    rng = random.Random(radius)
    base = [rng.getrandbits(128) for _ in range(20)] + [0, (1 << 128) - 1]
    near = [value ^ sum(1 << bit for bit in rng.sample(range(128), rng.randrange(9))) for value in base for _ in range(10)]

    def frame(values):
        signed = lambda x: x - (1 << 64) if x >> 63 else x
        rows = [([signed(v & (1 << 64) - 1), signed(v >> 64)],) for v in values]
        return spark.createDataFrame([*rows, *rows[:3], (None,)], "fingerprint array<long>")

    found = fingerprints.find_within(frame(near[:100]), frame(near), radius, blocks).collect()
    whole = lambda pair: sum((word & (1 << 64) - 1) << 64 * at for at, word in enumerate(pair))
    expected = {(a, b, (a ^ b).bit_count()) for a in near[:100] for b in near if (a ^ b).bit_count() <= radius}
    assert len(found) == len(expected)
    assert {(whole(row["probe"]), whole(row["found"]), row["distance"]) for row in found} == expected
