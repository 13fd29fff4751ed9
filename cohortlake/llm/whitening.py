"""Whitening of embeddings by their leading principal components.

The components are eigenvectors of the covariance matrix, which is never
formed: the distributed vectors are only multiplied with a few directions at a
time. Jacobi-Davidson keeps a small search space, takes the best eigenvector
estimates from it (Rayleigh-Ritz), and widens it with the solution of each
estimate's correction equation, which MINRES solves roughly with more of the
same products. Components count as found, and are left alone, once their
residual is down to rounding.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlake.llm.shared import stored
from cohortlake.llm.vectors import integers, matrix, summed, usable_vectors

#: Vectors in a stored block; the first block found also gives the first search space.
BLOCK_ROWS = 4096
#: Columns that the search space starts with, and those above which it is cut back to its best half.
START_COLUMNS, MOST_COLUMNS = 16, 48
#: Estimates that are projected out of the correction equations: the wanted ones and their neighbours.
PROJECTED = 8
#: A correction equation counts as solved when its residual has halved: a better solution costs more products than it saves.
INNER_DROP, INNER_STEPS = 0.5, 50
OUTER_STEPS = 500

Product = Callable[[np.ndarray], np.ndarray]


def minres(product: Product, projected: np.ndarray, shifts: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Rough solutions of ``P (A - shift) P x = right``, one for each column, all advanced by the same products.

    ``P`` removes the span of ``projected``. A column rests once its residual has dropped far enough.
    """

    def free(v: np.ndarray) -> np.ndarray:
        return v - projected @ (projected.T @ v)

    def divided(v: np.ndarray, by: np.ndarray) -> np.ndarray:
        return v / np.where(by > 0, by, 1)

    start = free(right)
    rest = first = np.linalg.norm(start, axis=0)
    x, before, older, old = (np.zeros_like(start) for _ in range(4))
    v, beta = divided(start, first), np.zeros_like(first)
    (cos_old, sin_old), (cos, sin) = (np.ones_like(first), np.zeros_like(first)), (np.ones_like(first), np.zeros_like(first))
    for _ in range(INNER_STEPS):
        active = np.abs(rest) > INNER_DROP * first
        if not active.any():
            break
        w = free(free(product(v)) - shifts * v)
        alpha = (v * w).sum(0)
        w = w - alpha * v - beta * before
        following = np.linalg.norm(w, axis=0)
        # One more column of the tridiagonal matrix, turned by the last two rotations and then by a new one.
        diagonal, above, far = cos * alpha - cos_old * sin * beta, sin * alpha + cos_old * cos * beta, sin_old * beta
        length = np.hypot(diagonal, following)
        direction = divided(v - far * older - above * old, length)
        (cos_old, sin_old), (cos, sin) = (cos, sin), (divided(diagonal, length), divided(following, length))
        x = x + np.where(active, cos * rest, 0) * direction
        rest = np.where(active, -sin * rest, rest)
        older, old, before, v, beta = old, direction, v, divided(w, following), following
    return x


def _independent(new: np.ndarray, space: np.ndarray) -> np.ndarray:
    """An orthonormal basis of what ``new`` adds to ``space``."""
    new = new / np.maximum(np.linalg.norm(new, axis=0), np.finfo(float).tiny)
    for _ in range(3):
        new = new - space @ (space.T @ new)
        left, weights, _ = np.linalg.svd(new, full_matrices=False)
        new = left[:, weights > 1e-10]
    return new


def leading_eigenvectors(product: Product, start: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``count`` largest eigenvalues, falling, and unit eigenvectors of the symmetric matrix behind ``product``.

    ``start`` spans the first search space. Raises ``ArithmeticError`` where the
    residuals do not come down to rounding.
    """
    space = np.linalg.qr(start)[0]
    image = product(space)
    exact = max(len(start), 64) * np.finfo(float).eps
    for _ in range(OUTER_STEPS):
        values, turn = np.linalg.eigh((space.T @ image + image.T @ space) / 2)
        keep = min(len(values), MOST_COLUMNS if len(values) <= MOST_COLUMNS else MOST_COLUMNS // 2)
        values, turn = values[::-1][:keep], turn[:, ::-1][:, :keep]
        space, image = space @ turn, image @ turn
        residuals = image[:, :count] - space[:, :count] * values[:count]
        unfinished = np.linalg.norm(residuals, axis=0) > exact * max(values[0], 0)
        if not unfinished.any():
            return values[:count], space[:, :count]
        corrections = minres(product, space[:, :PROJECTED], values[:count][unfinished], -residuals[:, unfinished])
        new = _independent(corrections, space)
        if not new.shape[1]:
            new = _independent(residuals[:, unfinished], space)
        space, image = np.hstack([space, new]), np.hstack([image, product(new)])
    raise ArithmeticError("the principal components did not converge")


def _pack(length: int, scale: float) -> Callable:
    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = integers(batch, scale, length)
            yield pa.RecordBatch.from_pydict({"x": pa.array([row.tobytes() for row in rows], pa.binary())})
    return task


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Join vectors to blocks, so that a product is one matrix multiplication for each block."""
    held, rows = [], 0
    for batch in batches:
        for first in range(0, batch.num_rows, BLOCK_ROWS):
            part = batch.slice(first, BLOCK_ROWS).column(0).to_pylist()
            held, rows = held + part, rows + len(part)
            if rows >= BLOCK_ROWS:
                yield pa.RecordBatch.from_pydict({"block": pa.array([b"".join(held)], pa.binary())})
                held, rows = [], 0
    if held:
        yield pa.RecordBatch.from_pydict({"block": pa.array([b"".join(held)], pa.binary())})


def _matrices(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[np.ndarray]:
    for batch in batches:
        for value in batch.column(0):
            yield matrix(value, length)


class FitList:
    """Distinct integer vectors on the cluster: their exact sums, and products with their covariance matrix."""

    def __init__(self, blocks: DataFrame, length: int):
        self._blocks, self._length = blocks, length

        def sums(batches: Iterator[pa.RecordBatch]) -> np.ndarray | None:
            parts = [np.array([len(x), *x.sum(0)]) for x in _matrices(batches, length)]
            return np.sum(parts, axis=0) if parts else None

        size, *totals = summed(blocks, sums, "long")
        self.size, self.sums = int(size), [int(total) for total in totals]
        self.mean = np.array([total / self.size for total in self.sums])

    def total(self, function: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
        """``function`` of each block's centred vectors, summed over all blocks."""
        mean, length = self.mean, self._length

        def partial(batches: Iterator[pa.RecordBatch]) -> np.ndarray | None:
            parts = [function(x - mean) for x in _matrices(batches, length)]
            return np.sum(parts, axis=0) if parts else None

        return summed(self._blocks, partial)

    def covariance_times(self, directions: np.ndarray) -> np.ndarray:
        """The covariance matrix times some columns, from one pass over the vectors."""
        return self.total(lambda x: x.T @ (x @ directions)).reshape(directions.shape) / self.size

    def start(self) -> np.ndarray:
        """Directions in which one block of at most ``BLOCK_ROWS`` vectors or so varies most."""
        block = matrix(pa.scalar(bytes(self._blocks.first()[0])), self._length) - self.mean
        return np.linalg.eigh(block.T @ block)[1][:, ::-1][:, :START_COLUMNS]


def _exact_squares(x: np.ndarray, size: int, sums: list[int]) -> pa.Array:
    """Sum over the dimensions of ``(size * x - sums)^2`` for each row, without overflow."""
    most = size * int(np.abs(x).max(initial=0)) + max(map(abs, sums))
    if most**2 * x.shape[1] < 1 << 63:
        return pa.array(((size * x - np.array(sums)) ** 2).sum(1)).cast(pa.decimal128(38, 0))
    off = size * x.astype(object) - np.array(sums, object)
    return pa.array([Decimal(int(total)) for total in (off**2).sum(1)], pa.decimal128(38, 0))


def whiten(table: DataFrame, id_column: str = "vec_id", vector_column: str = "embedding", components: int = 4, scale: float = 256) -> DataFrame:
    """Whitened principal components of all vectors, one row for each vector and component.

    Columns: the id, ``component`` (from 1, by falling eigenvalue), ``n`` (distinct
    integer vectors that the fit uses), ``deviation`` (decimal: squared distance
    of the vector from the mean, times n squared), ``whitened`` (projection over
    the component's standard deviation), ``explained`` (share of the variance)
    and ``identity_error`` (largest deviation of the whitened components'
    covariance from the identity matrix).

    Vectors that are NULL, hold NULL or non-finite entries or differ in length
    from most others have no rows. Copies of a vector count once in the fit but
    all get rows. Directions without variance are no components, so a table of
    equal vectors, or an empty one, gives no rows. Other columns are ignored.
    """
    usable, length = usable_vectors(table, vector_column, id_column)
    kind = table.schema[id_column].dataType.simpleString()
    empty = table.sparkSession.createDataFrame([], f"`{id_column}` {kind}, component int, n long, deviation decimal(38,0), whitened double, explained double, identity_error double")
    if not length:
        return empty
    distinct = usable.select("_vector").mapInArrow(_pack(length, scale), "x binary").distinct()
    fit = FitList(stored(distinct.mapInArrow(_blocks, "block binary"), "whitening-fit"), length)
    variance = float(fit.total(lambda x: (x * x).sum(keepdims=True))[0]) / fit.size
    if variance <= 0:
        return empty
    values, vectors = leading_eigenvectors(fit.covariance_times, fit.start(), min(components, length))
    real = values > length * np.finfo(float).eps * variance
    values, scaled = values[real], vectors[:, real] / np.sqrt(values[real])
    spread = fit.total(lambda x: (x @ scaled).T @ (x @ scaled)).reshape(len(values), -1) / fit.size
    error = float(np.abs(spread - np.eye(len(values))).max())
    size, sums, mean = fit.size, fit.sums, fit.mean

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = integers(batch, scale, length)
            whitened = (x - mean) @ scaled
            offsets = pa.array(np.arange(len(x) + 1, dtype=np.int32) * whitened.shape[1])
            yield pa.RecordBatch.from_arrays([batch.column(1), _exact_squares(x, size, sums), pa.ListArray.from_arrays(offsets, whitened.ravel())], ["_id", "_deviation", "_whitened"])

    projected = usable.mapInArrow(project, f"_id {kind}, _deviation decimal(38,0), _whitened array<double>")
    shares = F.array(*[F.lit(float(v / variance)) for v in values])
    return projected.select("*", F.posexplode("_whitened").alias("_place", "_value")).select(
        F.col("_id").alias(id_column), (F.col("_place") + 1).alias("component"), F.lit(size).cast("long").alias("n"), F.col("_deviation").alias("deviation"),
        F.col("_value").alias("whitened"), F.get(shares, F.col("_place")).alias("explained"), F.lit(error).alias("identity_error"))
