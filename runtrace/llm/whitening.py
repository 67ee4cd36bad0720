"""Whiten embeddings: decorrelate their leading components and scale them to variance 1.

Sums over all vectors give the mean, and a second pass the covariance around it.  Both
are added up on Spark; only the square covariance matrix, whose size depends on the
vectors' length alone, reaches the driver.  There Householder reflections make it
tridiagonal, bisection on Sturm counts finds its largest eigenvalues, and inverse
iteration their vectors; those of nearly equal eigenvalues are kept at right angles.
The components go to all tasks, which project their own vectors.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from runtrace.session import ship_package


class Whitening(NamedTuple):
    """A fitted transform: row k of `components` belongs to the k-th largest eigenvalue."""
    count: int
    mean: np.ndarray
    components: np.ndarray
    eigenvalues: np.ndarray
    trace: float


def finite_vectors(rows: DataFrame, vector: str) -> DataFrame:
    """The rows whose vector has entries, none of them NULL or non-finite."""
    unfit = F.exists(F.col(f"`{vector}`"), lambda x: x.isNull() | F.isnan(x)
                     | x.cast("double").isin(float("inf"), float("-inf")))
    return rows.filter((F.size(F.col(f"`{vector}`")) > 0) & ~unfit)


def fit(rows: DataFrame, vector: str = "vector", components: int = 32) -> Whitening:
    """Learn from all rows; their vectors must be finite and of one length.

    Directions without variance are no components, so a table of equal vectors, or an
    empty one, has none.  Repeated rows count each time.  Other columns are not read.
    """
    count, mean, covariance = moments(rows, vector)
    values, vectors = leading_eigenpairs(covariance, components)
    real = values > len(mean) * np.finfo(float).eps * np.trace(covariance)
    return Whitening(count, mean, vectors[real], values[real], float(np.trace(covariance)))


def whiten(rows: DataFrame, fitted: Whitening, vector: str = "vector", out: str = "whitened") -> DataFrame:
    """The rows with a column `out` more: the vector's whitened components."""
    mean, projection = fitted.mean, fitted.components / np.sqrt(fitted.eigenvalues)[:, None]

    @F.arrow_udf("array<double>")
    def project(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield _lists((_matrix(batch, len(mean)) - mean) @ projection.T)

    return rows.select(*[F.col(f"`{c}`") for c in rows.columns if c != out],
                       project(F.col(f"`{vector}`").cast("array<double>")).alias(out))


def moments(rows: DataFrame, vector: str) -> tuple[int, np.ndarray, np.ndarray]:
    """The number of vectors, their mean and their covariance (divisor: the number)."""
    ship_package(rows.sparkSession)
    values = rows.select(F.col(f"`{vector}`").cast("array<double>").alias("v"))
    sizes = values.groupBy(F.size("v").alias("size")).count().limit(2).collect()
    if len(sizes) > 1:
        raise ValueError(f"vectors differ in length, for example {sizes[0]['size']} and {sizes[1]['size']}")
    if not sizes:
        return 0, np.zeros(0), np.zeros((0, 0))
    size, count = sizes[0]["size"], sizes[0]["count"]
    mean = _summed(values, size, lambda x: x.sum(axis=0, keepdims=True))[0] / count

    def products(x: np.ndarray) -> np.ndarray:
        return (x - mean).T @ (x - mean)

    covariance = _summed(values, size, products) / count
    return count, mean, (covariance + covariance.T) / 2


def _summed(values: DataFrame, size: int, part) -> np.ndarray:
    """The sum over all rows of a matrix that `part` gives for some of them."""
    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum(part(_matrix(batch["v"], size)) for batch in batches if batch.num_rows)
        if isinstance(total, np.ndarray):
            yield pa.record_batch({"row": pa.array(range(len(total)), pa.int32()), "v": _lists(total)})

    cells = (values.mapInArrow(partial, "row int, v array<double>")
             .select("row", F.posexplode("v").alias("column", "v"))
             .groupBy("row", "column").agg(F.sum("v").alias("v")).toPandas())
    out = np.zeros((cells["row"].max() + 1 if len(cells) else 0, size))
    out[cells["row"], cells["column"]] = cells["v"]
    return out


def _matrix(vectors: pa.Array, size: int) -> np.ndarray:
    return vectors.flatten().to_numpy(zero_copy_only=False).reshape(len(vectors), size)


def _lists(matrix: np.ndarray) -> pa.Array:
    n, width = matrix.shape
    return pa.ListArray.from_arrays(np.arange(n + 1, dtype=np.int32) * width, pa.array(matrix.reshape(-1)))


def leading_eigenpairs(symmetric: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The `count` largest eigenvalues, falling, and their unit eigenvectors as rows."""
    diagonal, beside, turned = tridiagonal(symmetric)
    values = largest_eigenvalues(diagonal, beside, min(count, len(diagonal)))
    return values, inverse_iteration(diagonal, beside, values) @ turned.T


def tridiagonal(symmetric: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Diagonal, off-diagonal and the orthogonal Q with `symmetric` = Q T Q'."""
    a, n = np.array(symmetric, dtype=float), len(symmetric)
    turned = np.eye(n)
    for k in range(n - 2):
        mirror = a[k + 1:, k].copy()
        mirror[0] += np.copysign(np.linalg.norm(mirror), mirror[0])
        length = np.linalg.norm(mirror)
        if length == 0:
            continue
        mirror /= length
        a[k + 1:, :] -= 2 * np.outer(mirror, mirror @ a[k + 1:, :])
        a[:, k + 1:] -= 2 * np.outer(a[:, k + 1:] @ mirror, mirror)
        turned[:, k + 1:] -= 2 * np.outer(turned[:, k + 1:] @ mirror, mirror)
    return np.diag(a).copy(), np.diag(a, 1).copy(), turned


def largest_eigenvalues(diagonal: np.ndarray, beside: np.ndarray, count: int) -> np.ndarray:
    """Bisection: a Sturm sequence tells how many eigenvalues lie below a point."""
    n = len(diagonal)
    if n == 0 or count == 0:
        return np.zeros(0)
    reach = np.abs(np.append(beside, 0)) + np.abs(np.insert(beside, 0, 0))
    low, high = (diagonal - reach).min(), (diagonal + reach).max()
    tiny = max(np.finfo(float).tiny, np.finfo(float).eps ** 2 * max(abs(low), abs(high)))
    lows, highs = np.full(count, low - tiny), np.full(count, high + tiny)
    wanted = n - np.arange(count)  # so many eigenvalues lie at or below the k-th largest
    while True:
        middle = (lows + highs) / 2
        if ((middle <= lows) | (middle >= highs)).all():
            return middle
        below, pivot = np.zeros(count, int), np.ones(count)
        for d, b in zip(diagonal, np.insert(beside, 0, 0), strict=True):
            pivot = d - middle - b * b / pivot
            pivot = np.where(np.abs(pivot) < tiny, -tiny, pivot)
            below += pivot < 0
        highs = np.where(below >= wanted, middle, highs)
        lows = np.where(below >= wanted, lows, middle)


def inverse_iteration(diagonal: np.ndarray, beside: np.ndarray, values: np.ndarray,
                      turns: int = 4) -> np.ndarray:
    """Unit eigenvectors of the tridiagonal matrix, as rows.

    Eigenvalues within a thousandth of the matrix's norm of the one before form a
    cluster; each vector of a cluster is kept at right angles to those before it.
    """
    n = len(diagonal)
    whole = np.diag(diagonal) + np.diag(beside, 1) + np.diag(beside, -1)
    norm = np.abs(whole).sum(axis=1).max(initial=0)
    found, first, random = np.zeros((len(values), n)), 0, np.random.default_rng(0)
    for k, value in enumerate(values):
        if k and values[k - 1] - value > 1e-3 * norm:
            first = k
        # A shift of some roundings keeps the equations of a simple eigenvalue solvable.
        shifted = whole - (value + (k - first + 1) * 4 * np.finfo(float).eps * (norm or 1.0)) * np.eye(n)
        vector = random.normal(size=n)
        for _ in range(turns):
            vector = np.linalg.solve(shifted, vector / np.linalg.norm(vector))
            for _ in range(2):
                vector -= found[first:k].T @ (found[first:k] @ vector)
        found[k] = vector / np.linalg.norm(vector)
    return found
