"""Shards, nearest vectors and benchmark overlap against plain loops."""

import hashlib
import math
import os
import random
import re
import time
import zlib
from collections import Counter

from pyspark.sql import functions as F

from pasarlytics.llm import decontamination, sharding, top_k


def test_shards_hold_every_row_and_grow_without_other_moves(spark, tables_odd):
    docs = spark.read.parquet(os.path.join(tables_odd, "documents.parquet")).select("doc_id", "text")
    docs = docs.unionByName(docs.limit(20)).withColumns({"shard": F.lit("x"), "row": F.lit(1)})
    texts = Counter((row["doc_id"], row["text"]) for row in docs.collect())
    rows = sharding.assign_shards(docs, sharding.ShardTree.even(4, 5, 2)).collect()
    expected = Counter()
    for (doc_id, text), n in texts.items():
        raw = (text or "").encode()
        expected[doc_id, len(raw) + 16, zlib.crc32(raw)] += n
    assert Counter((row["doc_id"], row["size"], row["text_crc32"]) for row in rows) == expected
    assert all(row["grown_shard"] in (row["shard"], 40) for row in rows) and any(row["grown_shard"] == 40 for row in rows)
    for shard in range(40):
        slots = sorted(row["slot"] for row in rows if row["shard"] == shard)
        assert slots == list(range(len(slots))) and len(slots) > 5
    assert len({(row["doc_id"], row["shard"]) for row in rows}) == len({row["doc_id"] for row in rows})


def test_weights_decide_shares_and_confine_moves(spark):
    keys = spark.range(40_000).select(F.col("id").alias("key"))
    before = sharding.ShardTree((((1.0, 3.0), (2.0,)), ((2.0,),)))
    after = sharding.ShardTree((((1.0, 3.0), (4.0,)), ((2.0,),)))
    rows = keys.select(before.shard_of(F.col("key")).alias("a"), after.shard_of(F.col("key")).alias("b")).collect()
    shares = Counter(row["a"] for row in rows)
    for shard, weight in enumerate((1, 3, 2, 2)):
        assert math.isclose(shares[shard] / len(rows), weight / 8, abs_tol=0.01)
    assert {(row["a"], row["b"]) for row in rows if row["a"] != row["b"]} == {(0, 2), (1, 2), (3, 0), (3, 1), (3, 2)}


def test_nearest_vectors_are_exact(spark):
    random.seed(2)
    vectors = [(i, [random.gauss(0, 1) for _ in range(6)]) for i in range(300)]
    vectors += [(1000 + i, [1.0] * 6) for i in range(200)]  # many ties
    vectors += [(2000, None), (2010, [1.0, None, 0.0, 0.0, 0.0, 0.0]), (2020, [float("nan")] * 6), (None, [9.0] * 6),
                (2030, [float("inf")] * 6), (2040, []), (2050, [2.0, 1.0]), (20, [0.5] * 6), (2060, [1e6] * 6)]
    frame = spark.createDataFrame([(i, v, 1) for i, v in vectors], "vec_id long, embedding array<double>, rank int").repartition(4)
    whole = [(i, [math.floor(1024 * x) for x in v]) for i, v in vectors
             if i is not None and v is not None and all(x is not None and math.isfinite(x) for x in v)]
    expected = []
    for at, (query, q) in enumerate(whole):
        if query % 10 == 0:
            scores = sorted((-sum(a * b for a, b in zip(q, v)), i) for other, (i, v) in enumerate(whole) if other != at)
            expected += [(query, rank, i, -score) for rank, (score, i) in enumerate(scores[:10], 1)]
    for block in (4096, 7):
        found = top_k.nearest_vectors(frame, F.col("vec_id") % 10 == 0, block=block).collect()
        assert sorted(map(tuple, found)) == sorted(expected)
    few = top_k.nearest_vectors(frame.where("vec_id in (0, 1, 2)"), F.col("vec_id") == 0)
    assert few.count() == 2
    assert top_k.nearest_vectors(frame.limit(0), F.col("vec_id") == 0).count() == 0


def plain_words(text):
    lowered = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)


def plain_overlap(text, windows):
    words, hit, items = plain_words(text), set(), set()
    for size, by_words in windows.items():
        for at in range(len(words) - size + 1):
            if found := by_words.get(tuple(words[at:at + size])):
                hit.update(range(at, at + size))
                items |= found
    return len(words), hit, items


def windows_of(items, window=13):
    windows = {}
    for item, text in items:
        words = plain_words(text)
        size = min(window, len(words))
        for at in range(len(words) - size + 1 if words else 0):
            windows.setdefault(size, {}).setdefault(tuple(words[at:at + size]), set()).add(item)
    return windows


def test_overlap_of_all_documents(spark, tables_odd):
    docs = spark.read.parquet(os.path.join(tables_odd, "documents.parquet")).select("doc_id", "text").collect()
    items = spark.read.parquet(os.path.join(tables_odd, "benchmark.parquet")).select("item_id", "text").collect()
    windows, expected = windows_of(items), []
    for doc_id, text in docs:
        n, hit, found = plain_overlap(text, windows)
        digest = hashlib.sha256(",".join(sorted(map(str, found))).encode()).hexdigest()
        expected.append((doc_id, n, len(hit), len(found), digest, len(hit) > 0 and 20 * len(hit) >= n))
    result = sorted(map(tuple, decontamination.run_judge_overlap(spark, tables_odd).collect()))
    assert result == sorted(expected) and any(row[-1] for row in result)


def made_up_overlaps(spark):
    random.seed(4)
    words = ["a", "b", "C", "é", "7"]
    def text(n):
        return random.choice(["", "- "]) + "".join(random.choice(words) + random.choice([" ", ", ", "\n"]) for _ in range(n))
    items = [(i, text(random.randint(0, 9))) for i in range(12)] + [(3, "a b"), (40, None), (41, "!?")]
    docs = [(i, text(random.randint(0, 30)), "q", None, 1, 5) for i in range(80)] + [(5, None, None, None, None, 5)]
    docs.append((90, "x " * 500 + "a b C é 7 a" + " y" * 500, None, None, None, 5))
    return (spark.createDataFrame(docs, "doc_id long, text string, lang string, source string, n_chars long, n_words int"),
            spark.createDataFrame(items, "item_id long, text string"))


def test_several_automata_find_what_one_does(spark):
    docs, items = made_up_overlaps(spark)
    windows = windows_of([tuple(row) for row in items.collect()], 4)
    for limit in (1000, 15, 5):
        found = decontamination.find_matches(docs.select("doc_id", "text"), items, 4, automaton_words=limit).collect()
        assert len(found) == docs.count()
        for row in found:
            n, hit, names = plain_overlap(row["text"], windows)
            assert row["word_count"] == n
            assert {at for m in row["matches"] for at in range(m["start"], m["end"])} == hit
            assert {item for m in row["matches"] for item in m["items"]} == names


def test_passages_are_removed(spark):
    passage = " ".join(f"w{i}" for i in range(20))
    clean = " ".join(f"c{i}" for i in range(600))
    rows = [(1, f"short text. {passage}!"), (2, f"{clean} ({passage}) end"), (3, clean), (4, None), (5, "")]
    docs = spark.createDataFrame([(i, t, "en", None, 0, "x") for i, t in rows],
                                 "doc_id long, text string, lang string, source string, n_chars long, matches string")
    items = spark.createDataFrame([(1, passage.upper())], "item_id long, text string")
    kept = {row["doc_id"]: row["text"] for row in decontamination.remove_contamination(docs, items).collect()}
    assert kept == {2: f"{clean} () end", 3: clean, 4: None, 5: ""}
    assert decontamination.remove_contamination(docs, items.limit(0)).count() == 5


def test_a_task_needs_one_python_worker(spark, capsys):
    docs, items = made_up_overlaps(spark)
    for found in (decontamination.remove_contamination(docs, items),
                  decontamination.find_matches(docs, items, 4, automaton_words=5)):
        found.explain()
        assert capsys.readouterr().out.count("MapInArrow") == 1


def test_repeated_words_take_as_long_for_long_items_as_for_short_ones():
    seconds = []
    for size in (100, 4000):
        automaton = decontamination.ItemAutomaton([(1, [b"a"] * size), (2, [b"a", b"a"])])
        started = time.perf_counter()
        assert len(automaton.find([b"a"] * 20_000)) == 20_000 - 12 + 20_000 - 1
        seconds.append(time.perf_counter() - started)
    assert seconds[1] < 10 * seconds[0]
