"""Whitened vectors against the eigenvectors of a covariance formed from exact whole numbers."""

import random

import numpy as np
import pytest

from pasarlytics.llm import whitening


def expected_variances(vectors):
    """Variances and components of the distinct vectors; centred as whole numbers, so without loss."""
    rows = np.array(sorted(set(map(tuple, vectors))), dtype=object)
    centred = (rows * len(rows) - rows.sum(axis=0)).astype(float) / len(rows)
    values, components = np.linalg.eigh(centred.T @ centred / len(rows))
    return rows, centred, values[::-1], components[:, ::-1]


@pytest.mark.parametrize("kind", ["even", "steep", "dependent"])
def test_whitened_vectors_have_unit_covariance(spark, kind):
    rng = np.random.default_rng(3)
    spread = {"even": np.full(8, 30.0), "steep": 10.0 ** np.arange(8, 0, -1), "dependent": np.full(8, 500.0)}[kind]
    vectors = (rng.normal(size=(700, 8)) * spread).astype(int) + 10 ** 6
    if kind == "dependent":
        vectors[:, 5], vectors[:, 6] = 7, vectors[:, 0] + vectors[:, 1]
    vectors = vectors.tolist() + vectors[:1].tolist() * 300
    rows, centred, values, components = expected_variances(vectors)
    frame = spark.createDataFrame([(i, v, "x") for i, v in enumerate(vectors)] + [(None, None, "x")],
                                  "vec_id long, vector array<long>, whitened string").repartition(5)
    fitted = whitening.fit_whitening(frame, 7)
    rank = 6 if kind == "dependent" else 7
    assert fitted.n == len(rows) and fitted.sums.tolist() == rows.sum(axis=0).tolist()
    assert fitted.components.shape == (8, rank) and fitted.identity_error < 1e-9
    assert np.allclose(fitted.variances, values[:rank], rtol=1e-9)
    assert np.isclose(fitted.total_variance, values.sum(), rtol=1e-12)
    assert np.allclose(abs(np.sum(fitted.components * components[:, :rank], axis=0)), 1, atol=1e-9)
    found = {row["vec_id"]: row["whitened"] for row in whitening.whiten(frame, fitted).collect()}
    assert len(found) == len(vectors) + 1 and found[None] is None
    white = np.array([found[i] for i in range(700)])
    assert np.allclose(white.T @ white / 700, np.eye(rank), atol=1e-9)
    mean = np.array(vectors[:700]).mean(axis=0)
    assert np.allclose(white[5] * np.sqrt(fitted.variances), (np.array(vectors[5]) - mean) @ fitted.components, atol=1e-6)


def test_tables_without_variance_have_no_components(spark):
    frame = lambda rows: spark.createDataFrame(rows, "vec_id long, vector array<long>")
    for rows in ([], [(1, None)], [(1, [])], [(1, [5, 6])], [(1, [5, 6]), (2, [5, 6])]):
        fitted = whitening.fit_whitening(frame(rows))
        assert fitted.components.shape[1] == 0 and fitted.identity_error == 0
        assert [len(row["whitened"] or []) for row in whitening.whiten(frame(rows), fitted).collect()] == [0] * len(rows)
    random.seed(1)
    short = [(i, [random.randrange(99), random.randrange(99)][:1 + i % 2]) for i in range(40)]
    assert whitening.fit_whitening(frame(short)).components.shape == (2, 2)
