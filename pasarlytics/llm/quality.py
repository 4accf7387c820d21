"""Score text quality by positive-unlabelled learning.

Only texts marked good teach directly; the rest of the corpus is unlabelled and
holds good and bad ones. Training minimises the non-negative unbiased risk: the
loss of calling unlabelled texts bad, less the part that good ones among them
cause, never below zero. The share of good texts comes from the data too: where
the scores are highest, unlabelled texts are as frequent as good ones times that
share.

The model is additive over statistics of the whole text, each cut into ranges.
Two of them tell what the text says: how much more often its words, and its
sequences of four bytes, occur in good texts than in others. Both are hashed into
tables of a fixed size. The model is fitted on bounded samples and then scores
every text in its own task.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from operator import eq
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pasarlytics.llm.common import DOCUMENT_COLUMNS, read, saved, slices

SAMPLE_TEXTS = 6000
FOLDS = 5
THRESHOLD = 0.3
RANGES = 12
STEPS = 400
PULL = 0.3
HASH_BITS = 16
N_STATISTICS = 13
#: So many texts' worth of doubt hold the weight of a word or sequence close to zero.
DOUBT = 10
LETTER, UPPER, DIGIT, SPACE, LINE, POINT, SIGN = range(7)
KINDS = np.full(256, LETTER, np.uint8)
for _first, _last, _kind in ((0, 32, SPACE), (33, 47, SIGN), (48, 57, DIGIT), (58, 64, SIGN), (65, 90, UPPER),
                             (91, 96, SIGN), (123, 127, SIGN)):
    KINDS[_first:_last + 1] = _kind
KINDS[10] = LINE
KINDS[list(b".,;:?'\"-")] = POINT


def hashed_words(words: Iterable[str]) -> np.ndarray:
    """Places of the different words in a table of ``2 ** HASH_BITS``."""
    found = (crc32(word.encode("utf-8", "surrogatepass")) for word in set(words))
    return np.fromiter(found, np.uint32) >> np.uint32(32 - HASH_BITS)


def hashed_sequences(raw: bytes) -> Iterator[np.ndarray]:
    """Places of all sequences of four bytes, repeats included, in four parts."""
    for start in range(min(4, max(0, len(raw) - 3))):
        keys = np.frombuffer(raw, "<u4", (len(raw) - start) // 4, start)
        yield (keys * np.uint32(2654435761)) >> np.uint32(32 - HASH_BITS)


def statistics(text: str | None, tables: np.ndarray) -> list[float]:
    """Statistics of a whole text; all zero for null, empty or blank ones.

    ``tables`` holds the weights of hashed words and of hashed sequences.
    """
    words = (text or "").split()
    if not words:
        return [0.0] * N_STATISTICS
    raw = text.encode("utf-8", "surrogatepass")
    kinds = np.bincount(KINDS[np.frombuffer(raw, np.uint8)], minlength=7) / len(raw)
    n, different = len(words), len(set(words))
    return [np.log1p(n), *kinds[1:], sum(map(eq, words, words[1:])) / n, different / n,
            np.log1p(different) / np.log1p(n), len(raw) / n, tables[0][hashed_words(words)].mean(),
            sum(tables[1][places].sum() for places in hashed_sequences(raw)) / len(raw)]


def count_contents(rows: Iterable[tuple[str | None, int, bool, bool]]) -> np.ndarray:
    """In how many texts each hashed word and sequence occurs.

    Each row has a text, its half of the sample (0 or 1), and whether it counts as
    good and as unlabelled. Axes of the result: half, good or unlabelled, words or
    sequences, place.
    """
    counts = np.zeros((2, 2, 2, 1 << HASH_BITS), np.int64)
    for text, half, *marks in rows:
        present = np.zeros((2, 1 << HASH_BITS), bool)
        present[0, hashed_words((text or "").split())] = True
        for places in hashed_sequences((text or "").encode("utf-8", "surrogatepass")):
            present[1, places] = True
        for mark in np.flatnonzero(marks):
            counts[half, mark] += present
    return counts


def content_weights(counts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """For each half, how much likelier each word and sequence is in a good text than in any (logarithm).

    ``sizes`` holds the number of good and of unlabelled texts of each half.
    """
    sizes = sizes[:, :, None, None]
    usual = (counts.sum(1, keepdims=True) + 0.5) / (sizes.sum(1, keepdims=True) + 1)
    rates = np.log((counts + DOUBT * usual) / (sizes + DOUBT))
    return (rates[:, 0] - rates[:, 1]).astype(np.float32)


@dataclass(frozen=True)
class QualityModel:
    """Weights for each range of each statistic, and for hashed words and sequences."""

    edges: np.ndarray
    weights: np.ndarray
    prior: float
    tables: np.ndarray

    def scores(self, rows: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-(_ranges(rows, self.edges) @ self.weights)))


def _ranges(rows: np.ndarray, edges: np.ndarray) -> np.ndarray:
    """One column for each range of each statistic, and a last one that is always 1."""
    places = np.stack([np.searchsorted(edge, row, "right") for edge, row in zip(edges, rows.T)], axis=1)
    out = np.zeros((len(rows), edges.shape[0] * (edges.shape[1] + 1) + 1))
    out[np.arange(len(rows))[:, None], places + np.arange(edges.shape[0]) * (edges.shape[1] + 1)] = 1
    out[:, -1] = 1
    return out


def _minimise(good: np.ndarray, unlabelled: np.ndarray, prior: float) -> np.ndarray:
    """Weights with the least non-negative risk under logistic loss (Adam steps).

    Fewer texts hold the weights of single ranges closer to zero.
    """
    held = np.append(np.full(good.shape[1] - 1, PULL / len(good)), 0)
    weights, mean, square = (np.zeros(good.shape[1]) for _ in range(3))
    for step in range(1, STEPS + 1):
        at_good, at_rest = good @ weights, unlabelled @ weights
        p_good, p_rest = 1 / (1 + np.exp(-at_good)), 1 / (1 + np.exp(-at_rest))
        rest_slope = unlabelled.T @ p_rest / len(unlabelled) - prior * (good.T @ p_good) / len(good)
        rest_risk = np.logaddexp(0, at_rest).mean() - prior * np.logaddexp(0, at_good).mean()
        slope = -prior * (good.T @ (1 - p_good)) / len(good) + rest_slope if rest_risk >= 0 else -rest_slope
        slope = slope + held * weights
        mean, square = 0.9 * mean + 0.1 * slope, 0.99 * square + 0.01 * slope ** 2
        weights = weights - 0.05 * (mean / (1 - 0.9 ** step)) / (np.sqrt(square / (1 - 0.99 ** step)) + 1e-8)
    return weights


def estimate_prior(good: np.ndarray, unlabelled: np.ndarray) -> float:
    """Share of good texts among the unlabelled, from the scores of both."""
    cuts = np.quantile(good, np.linspace(0.05, 0.7, 14))
    return float(np.clip(min((unlabelled >= cut).mean() / (good >= cut).mean() for cut in cuts), 0.01, 0.99))


def fit(good: np.ndarray, unlabelled: np.ndarray, tables: np.ndarray) -> QualityModel:
    """Fit on statistics of trusted and of unlabelled texts; ``tables`` are those for texts to come."""
    everything = np.concatenate([good, unlabelled])
    edges = np.quantile(everything, np.linspace(0, 1, RANGES + 1)[1:-1], axis=0).T
    tails = np.quantile(everything, [0.005, 0.02, 0.05, 0.95, 0.98, 0.995], axis=0).T
    edges = np.sort(np.concatenate([edges, tails], axis=1), axis=1)
    good, unlabelled = _ranges(good, edges), _ranges(unlabelled, edges)
    # Each half is scored by weights from the other, for known texts score too well.
    halves = [(_minimise(good[i::2], unlabelled[i::2], 0.5), 1 - i) for i in range(2)]
    prior = float(np.mean([estimate_prior(good[i::2] @ weights, unlabelled[i::2] @ weights) for weights, i in halves]))
    weights = _minimise(good, unlabelled, prior)
    weights[-1] += np.log(THRESHOLD / (1 - THRESHOLD)) - _best_cut(good @ weights, unlabelled @ weights, prior)
    return QualityModel(edges, weights, prior, tables)


def _best_cut(good: np.ndarray, unlabelled: np.ndarray, prior: float) -> float:
    """Where ``THRESHOLD`` belongs: the cut with the least expected cost on unlabelled texts.

    Accepting where the chance of a good text is at least the threshold t means
    that a lost good text costs 1 - t and an accepted bad one t.
    """
    cuts = np.unique(np.concatenate([good, unlabelled]))
    cuts = np.append((cuts[1:] + cuts[:-1]) / 2, cuts[0] - 1)
    lost = np.searchsorted(np.sort(good), cuts) / len(good)
    accepted = 1 - np.searchsorted(np.sort(unlabelled), cuts) / len(unlabelled)
    cost = (1 - THRESHOLD) * prior * lost + THRESHOLD * (accepted - prior * (1 - lost))
    return float(np.median(cuts[cost <= cost.min() + 1e-9]))


def is_held_out() -> Column:
    """Rows that never teach, so that they can test the scores."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % FOLDS == 0, F.lit(False))


def fit_on_documents(docs: DataFrame, labels: DataFrame) -> QualityModel:
    """Fit on about ``SAMPLE_TEXTS`` documents marked good and as many of any kind, drawn at random.

    Held-out rows take no part. Without good or without unlabelled texts every
    text scores the same.
    """
    marked = labels.where((F.col("quality") == 1) & ~is_held_out()).select("doc_id").distinct()
    marked = marked.sample(min(1.0, SAMPLE_TEXTS / max(1, marked.count())), seed=1).withColumn("good", F.lit(True))
    share = min(1.0, SAMPLE_TEXTS / max(1, docs.count()))
    half = F.crc32(F.coalesce("text", F.lit("")).cast("binary")) % 2
    drawn = docs.select("doc_id", "text").where(~is_held_out()).withColumn("any", F.rand(1) < share) \
        .join(F.broadcast(marked), "doc_id", "left").where("good or any") \
        .select("text", half.cast("int").alias("half"), F.coalesce("good", F.lit(False)).alias("good"), "any")
    drawn = saved(drawn, "quality-sample")
    sizes, counts = np.zeros((2, 2)), np.zeros((2, 2, 2, 1 << HASH_BITS))
    for half, *found in drawn.groupBy("half").agg(F.count_if("good"), F.count_if("any")).collect():
        sizes[half] = found
    if not sizes.sum(0).all():
        return QualityModel(np.zeros((N_STATISTICS, 1)), np.zeros(2 * N_STATISTICS + 1), 0.5, counts[0, 0])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = count_contents(row for batch in slices(batches) for row in zip(*map(pa.Array.to_pylist, batch.columns))).ravel()
        places = np.flatnonzero(found)
        yield pa.RecordBatch.from_arrays([pa.array(places), pa.array(found[places])], names=["place", "n"])

    found = drawn.mapInArrow(count, "place long, n long").groupBy("place").agg(F.sum("n").alias("n")).toArrow()
    counts.ravel()[found["place"].to_numpy()] = found["n"].to_numpy()
    tables = content_weights(counts, sizes)

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            # The other half's weights, for known texts look too good by their own.
            rows = [statistics(text, tables[1 - half]) for text, half in
                    zip(batch.column("text").to_pylist(), batch.column("half").to_pylist())]
            yield pa.RecordBatch.from_arrays([batch.column("good"), batch.column("any"),
                                              pa.array(rows, pa.list_(pa.float64()))], names=["good", "any", "row"])

    found = drawn.mapInArrow(measure, "good boolean, any boolean, row array<double>").toArrow()
    rows = np.array(found["row"].to_pylist())
    return fit(*(rows[found[name].to_numpy()] for name in ("good", "any")), tables.mean(0))


def _scores(model: QualityModel, texts: pa.Array) -> np.ndarray:
    return model.scores(np.array([statistics(text, model.tables) for text in texts.to_pylist()]))


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1, the higher the better) of each row, by its whole text.

    Null, empty and blank texts get the score of a text without words; repeated
    rows the same score. An empty table gives no rows.
    """
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(_scores(model, batch.column(1)))],
                                             names=["doc_id", "score"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text") \
        .mapInArrow(score, "doc_id long, score double")


def keep_good_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Documents that score at least ``THRESHOLD``, in the columns of documents."""
    docs = docs.select(*DOCUMENT_COLUMNS)
    model, text_at = fit_on_documents(docs, labels), DOCUMENT_COLUMNS.index("text")

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            yield batch.filter(pa.array(_scores(model, batch.column(text_at)) >= THRESHOLD))

    return docs.mapInArrow(keep, docs.schema)


def run_score_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality score of every document, learned from the labels outside the held-out fold."""
    docs = read(spark, tables_dir, "documents")
    scores = score_quality(docs, fit_on_documents(docs, read(spark, tables_dir, "labels")))
    return scores.select("doc_id", is_held_out().alias("held_out"), "score",
                         (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))
