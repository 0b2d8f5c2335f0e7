"""What the operators on whole vector tables share: which vectors count, and vectors as a matrix."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def is_finite(vector_col: str) -> Column:
    """True for a vector with entries, all of them finite numbers."""
    value = F.col(vector_col)
    finite = F.forall(value, lambda x: F.coalesce(F.abs(x.cast("double")) < float("inf"), F.lit(False)))
    return F.coalesce(finite & (F.size(value) > 0), F.lit(False))


def usual_length(vectors: DataFrame, vector_col: str) -> int:
    """The length that most finite vectors have, the greater on a tie; 0 without any."""
    lengths = vectors.where(is_finite(vector_col)).groupBy(F.size(vector_col).alias("length")).count()
    found = lengths.orderBy(F.desc("count"), F.desc("length")).first()
    return found["length"] if found else 0


def usable(vectors: DataFrame, vector_col: str, length: int) -> DataFrame:
    """The rows whose vector is finite and has ``length`` entries."""
    return vectors.where(is_finite(vector_col) & (F.size(vector_col) == length))


def floored(vectors: pa.Array, factor: int, limit: int) -> np.ndarray:
    """Vectors of one length as a matrix of ``floor(factor * entry)``, kept within plus and minus ``limit``."""
    matrix = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    matrix = matrix.reshape(len(vectors), len(matrix) // max(len(vectors), 1))
    return np.clip(np.floor(matrix * factor), -limit, limit).astype(np.int64)


def totals(partial_sums: DataFrame, width: int) -> dict[int, list]:
    """Tasks' rows of ``place`` and ``sums``, an array of ``width`` numbers, added up by place.

    Collected to the caller, so places must be few and fixed in number.
    """
    sums = [F.sum(F.col("sums")[i]).alias(f"s{i}") for i in range(width)]
    return {row["place"]: [row[f"s{i}"] for i in range(width)] for row in partial_sums.groupBy("place").agg(*sums).collect()}
