"""Find stretches of text that repeat with a period, and keep one period of each.

A run is a stretch of words in which each word equals the one a period earlier.
Going through the words, each one looks up its earlier occurrence; the distance
to it, the lag, names a diagonal of the table of all word pairs. While the lag
stays, the match on that diagonal grows; when it changes, the diagonal has ended
and is reported if it was long enough.

Frequent words have so many earlier occurrences that following all of them would
take quadratic time. So words are looked up together with those after them, in
contexts of 1, 2, 4, ... words. A context no shorter than the period and less than
twice as long occurs within a run only at whole periods, so its latest occurrence
is all that counts, and each context length finds the runs of its own periods.
Most texts need the first only, for a run of longer periods leaves many words in
a row whose earlier occurrence is near.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pasarlytics.llm.common import slices

REPEATS = 4
LEAST_WORDS = 6


def find_runs(words: np.ndarray, repeats: int = REPEATS, least: int = LEAST_WORDS) -> list[tuple[int, int, int]]:
    """Start, length and smallest period of every run in a sequence of word numbers, by start and period.

    A run has ``least`` words and ``repeats`` (3 or more) periods at least, and no
    neighbouring word continues it.
    """
    runs: list[tuple[int, int, int]] = []
    lags = _lags(words)
    contexts, size = words, 1
    while repeats * (size // 2 + 1) <= len(words):
        near = np.flatnonzero(np.diff((lags > 0) & (lags <= size), prepend=False, append=False))
        if (near[1::2] - near[::2]).max(initial=0) >= (repeats - 1) * (size // 2 + 1):
            while len(words) - len(contexts) < size - 1:  # contexts of twice the length, from pairs
                half = len(words) - len(contexts) + 1
                pairs = contexts[:-half].astype(np.int64) * len(words) + contexts[half:]
                contexts = np.unique(pairs, return_inverse=True)[1]
            runs += [run for run in _diagonals(contexts.tolist(), size)
                     if run[2] > size // 2 and run[1] >= max(least, repeats * run[2])]
        size *= 2
    return sorted(runs, key=lambda run: (run[0], run[2]))


def _lags(words: np.ndarray) -> np.ndarray:
    """Distance of each word to its latest earlier occurrence; 0 if it has none."""
    order = np.argsort(words, kind="stable")
    lags = np.zeros(len(words), np.int64)
    again = np.flatnonzero(words[order][1:] == words[order][:-1])
    lags[order[again + 1]] = order[again + 1] - order[again]
    return lags


def _diagonals(contexts: list[int], size: int) -> Iterator[tuple[int, int, int]]:
    """Start, length and lag of each stretch of contexts with one lag of at most ``size``, as it ends."""
    latest: dict[int, int] = {}
    lag = matched = 0
    for at, context in enumerate(contexts):
        found = at - latest.get(context, at)
        latest[context] = at
        if found == lag:
            matched += 1
            continue
        if 0 < lag <= size:
            yield at - matched - lag, matched + lag + size - 1, lag
        lag, matched = found, 1
    if 0 < lag <= size:
        yield len(contexts) - matched - lag, matched + lag + size - 1, lag


def collapse(text: str | None) -> tuple[list[tuple[int, int, int]], str]:
    """The runs of a text, and its words without those after the first period of a run."""
    words = (text or "").encode("utf-8", "surrogatepass").split()
    numbers: dict[bytes, int] = {}
    runs = find_runs(np.fromiter((numbers.setdefault(word, len(numbers)) for word in words), np.int64, len(words)))
    if runs:
        steps = np.zeros(len(words) + 1, np.int64)
        for start, length, period in runs:
            steps[start + period] += 1
            steps[start + length] -= 1
        words = [words[at] for at in np.flatnonzero(steps[:-1].cumsum() == 0).tolist()]
    return runs, b" ".join(words).decode("utf-8", "surrogatepass")


RUNS = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))


def collapse_runs(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``runs`` and ``collapsed`` text of each row of ``docs``.

    Words are parted by ASCII white space and joined by one space. ``runs`` holds
    start (a word's number, from 0), length and period of each run, by start and
    period. A null text has no words; repeated rows stay; an empty table gives no
    rows.
    """

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            found = [collapse(text) for text in batch.column(1).to_pylist()]
            runs = [[dict(zip(("start", "length", "period"), run)) for run in runs] for runs, _ in found]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(runs, RUNS), pa.array([text for _, text in found])],
                                             names=["doc_id", "runs", "collapsed"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        compute, "doc_id long, runs array<struct<start: long, length: long, period: long>>, collapsed string")
