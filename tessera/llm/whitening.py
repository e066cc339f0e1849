"""Embedding whitening: vectors projected on the principal axes of the table, with variance one.

Entries are first put on a grid of 1/64, so sums over any number of rows are exact.
The scatter matrix is the only thing that comes to the driver: d * d numbers, whatever
the number of rows.  There its pivoted Cholesky factor L is taken, with V = L L', and
the columns of L are rotated in pairs until all are orthogonal (one-sided Jacobi).  A
column's squared norm is then an eigenvalue of V, and the column divided by its norm
is the component.  Working on the factor rather than on V keeps small eigenvalues accurate.

Vectors that are NULL, or hold a NULL, a non-finite entry or one beyond 2 ** 30, are left out,
and so are those whose length is not the most common one (of several, the greatest).
Directions without variance, or with less than rounding errors make, are no components, so equal vectors or a single one give
no rows.  Repeated rows count each time, and a NULL id is kept.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

GRID = 64
SHIFT = 1_000_000
COMPONENTS = 32
_ROWS = 4096
_LARGEST = 2.0**30


def _points(column: pa.Array, size: int | None = None) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Places and grid points of the usable vectors with ``size`` entries; without it, those of each size in turn."""
    for start in range(0, len(column), _ROWS):
        part = column.slice(start, _ROWS)
        lengths = part.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
        values = part.flatten().cast(pa.float64()).to_numpy(zero_copy_only=False)
        firsts = np.cumsum(lengths) - lengths
        for n in np.unique(lengths[lengths > 0]) if size is None else [size]:
            rows = np.flatnonzero(lengths == n)
            block = values[firsts[rows][:, None] + np.arange(n)]
            good = (np.abs(block) < _LARGEST).all(axis=1)  # false for NaN, which also stands for NULL
            if good.any():
                yield start + rows[good], np.floor(GRID * block[good]).astype(np.int64) + SHIFT


def _summed(rows: DataFrame, column: str, terms: Callable[[pa.Array], Iterator[tuple[int, np.ndarray]]], kind: str) -> dict:
    """For each number that ``terms`` yields, the sum of its arrays over all rows; tasks add up their own first."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for key, values in terms(batch[column]):
                sums[key] = sums.get(key, 0) + values
        for key, values in sums.items():
            yield pa.RecordBatch.from_pydict({
                "key": pa.array([key] * len(values), pa.int32()), "place": pa.array(range(len(values)), pa.int32()), "value": values,
            })

    parts = rows.select(column).mapInArrow(run, f"key int, place int, value {kind}")
    total = parts.groupBy("key", "place").agg(F.sum("value").alias("value")).toPandas().sort_values(["key", "place"])
    return {int(key): part["value"].to_numpy() for key, part in total.groupby("key")}


def pivoted_cholesky(v: np.ndarray) -> np.ndarray:
    """L with ``v`` = L L', one column for each pivot that rounding errors don't explain."""
    rest, columns = v.astype(float), []
    least = len(v) * np.finfo(float).eps * max(np.diag(v).max(initial=0), 0)
    while len(columns) < len(v):
        pivot = int(np.argmax(np.diag(rest)))
        if rest[pivot, pivot] <= least:
            break
        columns.append(rest[:, pivot] / np.sqrt(rest[pivot, pivot]))
        rest = rest - np.outer(columns[-1], columns[-1])
        rest[pivot], rest[:, pivot] = 0, 0
    return np.array(columns).reshape(len(columns), len(v)).T


def orthogonal_columns(factor: np.ndarray) -> np.ndarray:
    """The columns of ``factor`` rotated in pairs until all are orthogonal.

    In each step every column is in one pair, and all pairs are rotated together.
    """
    n = factor.shape[1]
    columns = np.column_stack([factor, np.zeros((len(factor), n % 2))])
    order, half = np.arange(n + n % 2), (n + 1) // 2
    for _ in range(60):
        turned = False
        for _ in range(len(order) - 1):
            p, q = order[:half], order[: half - 1 : -1]
            x, y = columns[:, p], columns[:, q]
            xx, yy, xy = (x * x).sum(0), (y * y).sum(0), (x * y).sum(0)
            open_ = np.abs(xy) > len(factor) * np.finfo(float).eps * np.sqrt(xx * yy)
            if open_.any():
                turned = True
                slope = (yy - xx) / np.where(open_, 2 * xy, 1)
                tangent = np.where(open_, np.where(slope < 0, -1, 1) / (np.abs(slope) + np.hypot(1, slope)), 0)
                cosine = 1 / np.hypot(1, tangent)
                columns[:, p], columns[:, q] = cosine * (x - tangent * y), cosine * (y + tangent * x)
            order[1:] = np.roll(order[1:], 1)
        if not turned:
            break
    return columns[:, :n]


@dataclass(frozen=True)
class Whitening:
    """Number and entry sums of the vectors it was fitted on, components by falling eigenvalue, and the trace."""

    n: int
    sums: np.ndarray
    components: np.ndarray
    eigenvalues: np.ndarray
    trace: float

    def apply(self, points: np.ndarray) -> np.ndarray:
        return _centred(points, self.n, self.sums) @ (self.components / np.sqrt(self.eigenvalues))

    def deviations(self, points: np.ndarray) -> pa.Array:
        """The exact sum of (n * x - sum) ** 2 for each point; NULL where it takes more than 63 bits."""
        mean = self.sums // self.n
        if self.n * (float(np.abs(points - mean).max(initial=0)) + 1) < np.sqrt(2.0**62 / points.shape[1]):
            away = self.n * (points - mean) - (self.sums - self.n * mean)
            return pa.array((away * away).sum(axis=1), pa.int64())
        sums = [sum((self.n * x - s) ** 2 for x, s in zip(row, self.sums.tolist(), strict=True)) for row in points.tolist()]
        return pa.array([s if s < 1 << 63 else None for s in sums], pa.int64())


def _centred(points: np.ndarray, n: int, sums: np.ndarray) -> np.ndarray:
    """The points less their mean; whole numbers are taken off first, as they leave no rounding error."""
    mean = sums // n
    return (points - mean) - (sums - n * mean) / n


def fit(embeddings: DataFrame, column: str = "embedding", components: int = COMPONENTS) -> Whitening:
    """The whitening of all usable vectors."""
    def entry_sums(vectors: pa.Array) -> Iterator[tuple[int, np.ndarray]]:
        for _, points in _points(vectors):
            yield points.shape[1], np.append(len(points), points.sum(axis=0))

    found = _summed(embeddings, column, entry_sums, "bigint")
    if not found:
        return Whitening(0, np.zeros(0, np.int64), np.zeros((0, 0)), np.zeros(0), 0.0)
    size = max(found, key=lambda length: (found[length][0], length))
    n, sums = int(found[size][0]), found[size][1:]

    def scatter(vectors: pa.Array) -> Iterator[tuple[int, np.ndarray]]:
        for _, points in _points(vectors, size):
            away = _centred(points, n, sums)
            yield 0, (away.T @ away).ravel()

    v = _summed(embeddings, column, scatter, "double")[0].reshape(size, size) / n
    rotated = orthogonal_columns(pivoted_cholesky(v))
    eigenvalues = (rotated * rotated).sum(axis=0)
    order = np.argsort(-eigenvalues, kind="stable")[:components]
    return Whitening(n, sums, rotated[:, order] / np.sqrt(eigenvalues[order]), eigenvalues[order], float(np.trace(v)))


def identity_error(embeddings: DataFrame, whitening: Whitening, column: str = "embedding") -> float:
    """How far the covariance of the whitened vectors is from the identity, at its worst entry."""
    size, k = whitening.components.shape

    def scatter(vectors: pa.Array) -> Iterator[tuple[int, np.ndarray]]:
        for _, points in _points(vectors, size):
            white = whitening.apply(points)
            yield 0, np.append(white.sum(axis=0), white.T @ white)

    if not k:
        return 0.0
    total = _summed(embeddings, column, scatter, "double")[0] / whitening.n
    return float(np.abs(total[k:].reshape(k, k) - np.outer(total[:k], total[:k]) - np.eye(k)).max())


def whiten(embeddings: DataFrame, column: str = "embedding", components: int = COMPONENTS) -> DataFrame:
    """For every usable vector and component: vec_id, component, n, deviation, whitened, explained and identity_error.

    ``deviation`` is the squared distance from the mean on the grid, times n squared.
    """
    whitening = fit(embeddings, column, components)
    error = identity_error(embeddings, whitening, column)
    size, k = whitening.components.shape
    explained = whitening.eigenvalues / whitening.trace if k else whitening.eigenvalues

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for places, points in _points(batch[column], size) if k else ():
                rows = np.repeat(np.arange(len(points)), k)
                yield pa.RecordBatch.from_pydict({
                    "vec_id": batch["vec_id"].take(pa.array(places[rows])),
                    "component": pa.array(np.tile(np.arange(1, k + 1), len(points)), pa.int32()),
                    "n": pa.array(np.full(len(rows), whitening.n), pa.int64()),
                    "deviation": whitening.deviations(points).take(pa.array(rows)),
                    "whitened": whitening.apply(points).ravel(),
                    "explained": np.tile(explained, len(points)),
                    "identity_error": np.full(len(rows), error),
                })

    kind = embeddings.schema["vec_id"].dataType.simpleString()
    return embeddings.select("vec_id", column).mapInArrow(
        run, f"vec_id {kind}, component int, n bigint, deviation bigint, whitened double, explained double, identity_error double"
    )
