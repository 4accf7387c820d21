"""Runs against a search over all lags, on random words of few kinds and on built repeats."""

import random
import time

import numpy as np

from pasarlytics.llm import repeated_runs


def runs_over_all_lags(words, repeats=4, least=6):
    found = {}
    for lag in range(1, len(words) // repeats + 1):
        at = lag
        while at < len(words):
            end = at
            while end < len(words) and words[end] == words[end - lag]:
                end += 1
            if end - at + lag >= max(least, repeats * lag):
                found.setdefault((at - lag, end - at + lag), lag)  # smaller lags come first
            at = end + 1
    return sorted((start, length, lag) for (start, length), lag in found.items())


def test_runs_equal_those_over_all_lags():
    rng = random.Random(5)
    for trial in range(3000):
        words = []
        while len(words) < rng.randrange(1, 90):
            unit = [rng.randrange(rng.choice((1, 2, 3, 9))) for _ in range(rng.randrange(1, 12))]
            words += (unit * rng.randrange(1, 8))[:rng.randrange(1, 60)]
        assert repeated_runs.find_runs(np.array(words)) == runs_over_all_lags(words), words
    assert repeated_runs.find_runs(np.array([], np.int64)) == []


def test_very_long_repeats_take_little_time():
    started = time.perf_counter()
    assert repeated_runs.find_runs(np.zeros(300_000, np.int64)) == [(0, 300_000, 1)]
    assert repeated_runs.find_runs(np.arange(300_000) % 70_000) == [(0, 300_000, 70_000)]
    assert time.perf_counter() - started < 30


def test_collapsed_texts_keep_one_period(spark):
    texts = {1: "so it goes on  on on\ton on on on and\non", 2: None, 3: "", 4: "a b a b a b a", 5: "x a b a b a b a b y",
             6: "é é " * 6, 7: " ".join("a a a a a a b".split() * 4)}
    docs = spark.createDataFrame([(i, text, [1]) for i, text in texts.items()] * 2, "doc_id int, text string, runs array<int>")
    rows = repeated_runs.collapse_runs(docs).collect()
    assert len(rows) == 2 * len(texts)
    found = {row["doc_id"]: ([tuple(run) for run in row["runs"]], row["collapsed"]) for row in rows}
    assert found == {1: ([(3, 7, 1)], "so it goes on and on"), 2: ([], ""), 3: ([], ""), 4: ([], "a b a b a b a"),
                     5: ([(1, 8, 2)], "x a b y"), 6: ([(0, 6, 1)], "é é"),
                     7: ([(0, 6, 1), (0, 28, 7), (7, 6, 1), (14, 6, 1), (21, 6, 1)], "a b")}
    assert repeated_runs.collapse_runs(docs.limit(0)).count() == 0
