"""Embedding whitening: turn vectors so that their main components are independent and vary equally.

Sums and products are added up over whole numbers, so the covariance is exact and
doesn't depend on how rows are spread over tasks.  Its eigenvectors come from
:mod:`tickdepth.llm.eigenvalues`; only that one small matrix is held by the driver.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickdepth.llm.eigenvalues import largest
from tickdepth.llm.vectors import floored, totals, usable, usual_length

#: Entries are multiplied by this, rounded down and moved up by ``OFFSET``.
SCALE = 64
OFFSET = 1_000_000
#: Scaled entries are kept within this, so that products of ``ROWS_AT_ONCE`` of them add up exactly in double precision.
LIMIT = 1 << 20
ROWS_AT_ONCE = 1 << 11


def _added(vectors: DataFrame, shape: tuple[int, int], part: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """The sum of ``part`` over the scaled vectors, at most ``ROWS_AT_ONCE`` at a time."""
    whole = part(np.zeros((0, shape[1]), np.int64)).dtype == np.int64
    kind, name = (pa.int64(), "bigint") if whole else (pa.float64(), "double")
    step = ROWS_AT_ONCE

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(shape, np.int64 if whole else np.float64)
        for batch in batches:
            for start in range(0, len(batch), step):
                sums += part(floored(batch["vector"].slice(start, step), SCALE, LIMIT) + OFFSET)
        yield pa.RecordBatch.from_pydict({"place": pa.array(np.arange(len(sums))), "sums": pa.array(list(sums), pa.list_(kind))})

    found = totals(vectors.mapInArrow(add_up, f"place bigint, sums array<{name}>"), shape[1])
    return np.array([found[place] for place in range(shape[0])])


@dataclass(frozen=True)
class Whitening:
    """Components of a set of ``n`` vectors with entries summing to ``sums``.

    ``components`` are unit eigenvectors of the covariance as columns, ``variances``
    their eigenvalues, falling; ``total_variance`` is the sum of all eigenvalues.
    """

    n: int
    sums: np.ndarray
    components: np.ndarray
    variances: np.ndarray
    total_variance: float

    def _whitened(self) -> Callable[[np.ndarray], np.ndarray]:
        """A function that whitens scaled vectors, given as a matrix."""
        near = self.sums // max(self.n, 1)  # whole numbers close to the mean, so that no digits are lost
        rest = (self.sums - near * self.n) / max(self.n, 1)
        weights = self.components / np.sqrt(self.variances)
        return lambda matrix: ((matrix - near) - rest) @ weights

    def transform(self, vector_col: str) -> Column:
        """``whitened``, a number for each component, and ``deviation``.

        The deviation is the exact sum over entries of ``(n * x - sum) ** 2``, null
        where it exceeds 64 bits.  Only for vectors that :func:`fit_whitening` learns from.
        """
        n, sums, whiten = self.n, self.sums, self._whitened()

        @F.arrow_udf("struct<whitened:array<double>,deviation:bigint>")
        def apply(vectors: pa.Array) -> pa.Array:
            matrix = floored(vectors, SCALE, LIMIT) + OFFSET
            if not len(matrix):
                return pa.array([], pa.struct([("whitened", pa.list_(pa.float64())), ("deviation", pa.int64())]))
            farthest = int(np.abs(matrix - sums // n).max() + 1) * n
            if farthest**2 * len(sums) < 1 << 63:
                deviation = ((n * matrix - sums) ** 2).sum(axis=1).tolist()
            else:
                exact = ((n * matrix.astype(object) - sums.astype(object)) ** 2).sum(axis=1)
                deviation = [value if value < 1 << 63 else None for value in exact]
            values = pa.array(list(whiten(matrix)), pa.list_(pa.float64()))
            return pa.StructArray.from_arrays([values, pa.array(deviation, pa.int64())], ["whitened", "deviation"])

        return apply.asNondeterministic()(F.col(vector_col))

    def identity_error(self, vectors: DataFrame, vector_col: str = "embedding") -> float:
        """How far the covariance of the whitened vectors is from the identity: its largest absolute difference."""
        size, whiten = len(self.variances), self._whitened()
        if not size:
            return 0.0
        known = usable(vectors, vector_col, len(self.sums)).select(F.col(vector_col).alias("vector"))

        def products(matrix: np.ndarray) -> np.ndarray:
            values = whiten(matrix) if len(matrix) else np.empty((0, size))
            return np.vstack([values.T @ values, values.sum(axis=0)])

        found = _added(known, (size + 1, size), products)
        mean = found[-1] / self.n  # zero but for rounding, so taking it off afterwards loses no digits
        return float(np.abs(found[:-1] / self.n - np.outer(mean, mean) - np.eye(size)).max())


def fit_whitening(vectors: DataFrame, vector_col: str = "embedding", components: int = 32) -> Whitening:
    """Learn up to ``components`` main components from all vectors.

    Every entry ``c`` counts as ``x = floor(64 * c) + 1000000``; entries beyond plus
    or minus ``LIMIT / SCALE`` count as that.  Null and empty vectors, vectors with a
    null or non-finite entry, and vectors that differ in length from most others are
    ignored.  Repeated vectors count as often as they occur.  Directions in which
    the vectors don't vary are no components, so equal vectors have none.
    """
    length = usual_length(vectors, vector_col)
    known = usable(vectors, vector_col, length).select(F.col(vector_col).alias("vector"))
    n = known.count()
    if not n:
        return Whitening(0, np.zeros(length, np.int64), np.empty((length, 0)), np.empty(0), 0.0)
    sums = _added(known, (1, length), lambda matrix: matrix.sum(axis=0, keepdims=True))[0]
    near = sums // n

    def products(matrix: np.ndarray) -> np.ndarray:
        apart = (matrix - near).astype(np.float64)
        return (apart.T @ apart).astype(np.int64)

    rest = (sums - near * n).astype(object)
    exact = n * _added(known, (length, length), products).astype(object) - np.outer(rest, rest)
    covariance = (exact / (n * n)).astype(np.float64)
    variances, found = largest(covariance, components)
    return Whitening(n, sums, found, variances, float(np.trace(covariance)))


def whitened(vectors: DataFrame, whitening: Whitening, vector_col: str = "embedding", result_col: str = "whitening") -> DataFrame:
    """Add (or replace) ``result_col``, a struct of ``whitened`` and ``deviation``; unusable vectors are left out."""
    packed = usable(vectors, vector_col, len(whitening.sums)).select(F.struct("*").alias("row"), F.col(vector_col).alias("vector"))
    return packed.select(F.col("row").withField(result_col, whitening.transform("vector")).alias("row")).select("row.*")
