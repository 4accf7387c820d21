"""Fingerprints, links and components against plain loops over all pairs."""

import os
import random
from itertools import combinations

from xxhash import xxh64_intdigest

from pasarlytics.llm import components, simhash
from pasarlytics.llm.common import saved
from pasarlytics.llm.components import connected_components


def plain_fingerprint(text):
    words = (text or "").encode().lower().split()
    shingles = [b" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxh64_intdigest(shingle, 42) for shingle in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def plain_components(nodes, links):
    parent = {node: node for node in nodes}

    def root(node):
        while parent[node] != node:
            node = parent[node]
        return node

    for a, b in links:
        a, b = sorted((root(a), root(b)))
        parent[b] = a
    return {node: root(node) for node in nodes}


def test_fingerprint_of_odd_texts():
    for text in (None, "", " \n", "A", "a B", "a b c", "a b c d", "É é\tx\x0by\x0cz", "x " * 99, "  a b c"):
        assert simhash.fingerprint(text) == plain_fingerprint(text), text


def near_values(count):
    """Made-up fingerprints, many of them few bits apart."""
    random.seed(5)
    values = {random.getrandbits(64) for _ in range(count)} | {0, (1 << 64) - 1}
    for value in list(values):
        for _ in range(random.randint(0, 4)):
            for _ in range(random.randint(1, 3)):
                value ^= 1 << random.randrange(64)
            values.add(value)
    return sorted(values)


def test_links_are_all_pairs_at_most_two_bits_apart(spark):
    values = near_values(150)
    expected = {frozenset((a, b)) for a, b in combinations(values, 2) if (a ^ b).bit_count() <= 2}
    signed = [(value - (1 << 64) if value >> 63 else value,) for value in values]
    frame = spark.createDataFrame(signed, "fingerprint long")
    for crowd in (2080, 1, 3):
        links = simhash.link_fingerprints(frame, crowd).collect()
        assert {frozenset((a % (1 << 64), b % (1 << 64))) for a, b in links} == expected, crowd


def test_signatures_are_not_broadcast(spark, capsys):
    """They outgrow a small table of fingerprints many times, and the driver would have to hold them."""
    simhash.link_fingerprints(spark.range(100).withColumnRenamed("id", "fingerprint")).explain()
    plan = capsys.readouterr().out
    assert "SortMergeJoin" in plan and "Broadcast" not in plan


def test_groups_are_not_broadcast(spark, capsys, monkeypatch):
    """Links and groups grow with the documents, and the driver would have to hold them."""
    def explained(df, job):
        df.explain()
        return saved(df, job)

    monkeypatch.setattr(components, "saved", explained)
    docs = spark.createDataFrame([(1, "a b c d"), (2, "a b c d"), (3, "e f g")], "doc_id long, text string")
    simhash.group_near_duplicates(docs).explain()
    plans = capsys.readouterr().out
    assert plans.count("SortMergeJoin") > 2 and "Broadcast" not in plans


def test_components_of_chains_stars_and_random_links(spark):
    random.seed(3)
    links = [(i, i + 1) for i in range(0, 60)] + [(1000, 1000 + i) for i in range(1, 50)]
    links += [(random.randrange(2000, 2100), random.randrange(2000, 2100)) for _ in range(70)] + [(5, 5)]
    frame = spark.createDataFrame([*links, (None, 3)], "a long, b long")
    nodes = {node for a, b in links if a != b for node in (a, b)}
    found = connected_components(frame).collect()
    assert len(found) == len(nodes)
    assert {row["node"]: row["component"] for row in found} == plain_components(nodes, links)


def test_documents_fall_into_components(spark, tables_odd):
    rows = spark.read.parquet(os.path.join(tables_odd, "documents.parquet")).select("doc_id", "text").collect()
    prints = [plain_fingerprint(row["text"]) for row in rows]
    by_print = {}
    for row, value in zip(rows, prints):
        by_print.setdefault(value, []).append(row["doc_id"])
    links = [(a, b) for a, b in combinations(by_print, 2) if (a ^ b).bit_count() <= 2]
    roots = plain_components(by_print, links)
    least = {}
    for value, ids in by_print.items():
        least[roots[value]] = min(least.get(roots[value], min(ids)), *ids)
    expected = sorted((row["doc_id"], f"{value:016x}", least[roots[value]]) for row, value in zip(rows, prints))
    found = simhash.run_group_near_duplicates(spark, tables_odd).collect()
    assert sorted(map(tuple, found)) == expected


def test_one_document_of_each_group_stays(spark):
    text = "one two three four five six seven"
    rows = [(4, text), (2, text), (2, text), (None, text), (7, "quite another text with words"), (8, None), (9, ""),
            (None, "a text without an id here")]
    frame = spark.createDataFrame([(i, t, None, None, None, "x") for i, t in rows],
                                  "doc_id long, text string, lang string, source string, n_chars long, component string")
    kept = simhash.drop_near_duplicates(frame)
    assert kept.columns == ["doc_id", "text", "lang", "source", "n_chars"]
    assert sorted((row["doc_id"] or 0, row["text"]) for row in kept.collect() if row["text"]) == [
        (0, "a text without an id here"), (2, text), (7, "quite another text with words")]
    assert [row["doc_id"] for row in kept.where("text is null or text = ''").collect()] == [8]
    assert simhash.drop_near_duplicates(frame.limit(0)).count() == 0
