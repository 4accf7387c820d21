"""Whiten embedding vectors: centred, turned to their principal components and scaled to unit variance.

The covariance is never formed, as its rounding errors would swamp components of
little variance. Shifted CholeskyQR takes its place. A distributed pass sums the
products of the centred columns. Their Cholesky factor, made safe by a small
shift, turns the rows almost orthonormal by triangular solves. Passes repeat on
the rows so turned until they are orthonormal; the product of all factors is the
R of a QR decomposition of the centred rows. R has as many rows as a vector has
numbers, so the driver finds its singular values, and with them the components.

Vectors hold whole numbers, as quantised ones do. So sums are exact, whatever the
order in which tasks end, and the mean is taken off without loss.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, StructField, StructType

from pasarlytics.llm.common import as_matrix, saved

COMPONENTS = 16
CHUNK_ROWS = 2048
MOST_PASSES = 8
ROUNDING = float(np.finfo(float).eps)


@dataclass(frozen=True)
class Whitening:
    """What turns vectors white.

    ``sums`` are those of the ``n`` fitted vectors. ``components`` has a unit vector
    in each column, those of most variance first. ``identity_error`` is the largest
    difference between the covariance of the fitted vectors, once white, and the
    identity matrix.
    """

    n: int
    sums: np.ndarray
    components: np.ndarray
    variances: np.ndarray
    total_variance: float
    identity_error: float = 0.0

    def centred(self, vectors: np.ndarray) -> np.ndarray:
        """Vectors less their mean; its whole part is taken off exactly."""
        whole, rest = np.divmod(self.sums, max(self.n, 1))
        return (vectors - whole) - rest / max(self.n, 1)

    def white(self, vectors: np.ndarray) -> np.ndarray:
        return self.centred(vectors) @ self.components / np.sqrt(self.variances)


def _matrices(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[np.ndarray]:
    for batch in batches:
        for start in range(0, batch.num_rows, CHUNK_ROWS):
            yield as_matrix(batch.column(0).slice(start, CHUNK_ROWS), width)


def _column_products(vectors: DataFrame, width: int, change: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """Products of all pairs of columns of the changed vectors, summed over the table."""

    def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: np.ndarray | float = 0.0
        for matrix in _matrices(batches, width):
            changed = change(matrix)
            total = total + changed.T @ changed
        yield pa.RecordBatch.from_pydict({"products": pa.array([np.ravel(total)], pa.list_(pa.float64()))})

    sums = vectors.mapInArrow(multiply, "products array<double>").select(F.posexplode("products").alias("at", "product")) \
        .groupBy("at").agg(F.sum("product").alias("product")).orderBy("at").toArrow()["product"].to_numpy()
    size = round(len(sums) ** 0.5) if len(sums) > 1 else change(np.zeros((1, width), np.int64)).shape[1]
    return np.resize(sums, (size, size))


def _factor(products: np.ndarray, shift: float) -> np.ndarray:
    """Upper Cholesky factor; the shift grows until rounding errors no longer prevent one."""
    while True:
        try:
            return np.linalg.cholesky(products + shift * np.eye(len(products))).T
        except np.linalg.LinAlgError:
            shift = max(10 * shift, ROUNDING * np.trace(products))


def fit_whitening(vectors: DataFrame, components: int = COMPONENTS) -> Whitening:
    """Fit on each distinct ``vector`` (an array of whole numbers) once.

    Components without variance are left out, so there may be fewer than asked
    for, and none for an empty table. Nulls are left out; places that a shorter
    vector lacks count as zero.
    """
    fit = saved(vectors.select("vector").where("vector is not null").distinct(), "distinct-vectors")
    n, width = fit.agg(F.count("*"), F.coalesce(F.max(F.size("vector")), F.lit(0))).first()
    sums = np.zeros(width, np.int64)
    for row in fit.select(F.posexplode("vector").alias("at", "x")).groupBy("at").agg(F.sum("x").alias("sum")).collect():
        sums[row["at"]] = row["sum"]
    centre = Whitening(n, sums, np.zeros((width, 0)), np.zeros(0), 0.0)
    if not n or not width:
        return centre
    factor, total = np.eye(width), 0.0
    for turn in range(MOST_PASSES):
        solved = factor
        products = _column_products(fit, width, lambda rows: np.linalg.solve(solved.T, centre.centred(rows).T).T)
        total = total or float(np.trace(products))
        if not total or abs(products - np.eye(width)).max() < 100 * width * ROUNDING:
            break
        factor = _factor(products, 0.0 if turn else 10 * width * ROUNDING * total) @ factor
    _, scales, directions = np.linalg.svd(factor)
    found = (scales > 10 * width * ROUNDING * scales[0]) & (np.arange(width) < components) & (total > 0)
    fitted = Whitening(n, sums, directions[found].T, scales[found] ** 2 / n, total / n)
    covariance = _column_products(fit, width, fitted.white) / n
    return replace(fitted, identity_error=float(abs(covariance - np.eye(len(covariance))).max(initial=0)))


def whiten(vectors: DataFrame, fitted: Whitening) -> DataFrame:
    """``vectors`` with ``whitened``, an array of one double for each component.

    Null vectors give null; repeated rows stay.
    """
    width = len(fitted.sums)
    others = [name for name in vectors.columns if name not in ("vector", "whitened")]
    rows = vectors.select("vector", *[f"`{name}`" for name in others])
    names = ["vector", *others, "whitened"]

    def turn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, CHUNK_ROWS):
                part = batch.slice(start, CHUNK_ROWS)
                known = part.column(0).is_valid().to_numpy(zero_copy_only=False)
                white = iter(fitted.white(as_matrix(part.column(0).drop_null(), width)))
                yield pa.RecordBatch.from_arrays(
                    [*part.columns, pa.array([next(white) if one else None for one in known], pa.list_(pa.float64()))],
                    names=names)

    return rows.mapInArrow(turn, StructType([*rows.schema, StructField("whitened", ArrayType(DoubleType()))]))
