"""Near-duplicate embeddings by exact cosine, screened with 8-bit products.

Vectors with one label are dealt into blocks, and every pair of blocks is one
task's work, done tile by tile.  In a tile, unit vectors are rounded to 8-bit
integers and multiplied.  The length of each vector's rounding error bounds how far such a
product can be from the true cosine, so only pairs that may reach the threshold
are computed again in double precision, and none is missed.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickdepth.llm.components import components
from tickdepth.llm.tables import written

#: Numbers in the vectors of a block; a task holds two blocks.  Larger blocks mean fewer copies of each vector.
BLOCK_VALUES = 1 << 20
#: Vectors on each side of a tile.
TILE = 2048
#: Pairs that are computed in double precision at a time.
PAIRS_AT_ONCE = 1 << 15


def _quantised(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """8-bit integers, their scale, and the length of the rounding error, for each vector made a unit vector."""
    units = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    scale = np.abs(units).max(axis=1) / 127
    codes = np.rint(units / scale[:, None]).astype(np.int8)
    return codes, scale, np.linalg.norm(units - codes * scale[:, None], axis=1)


def similar_pairs(left: np.ndarray, right: np.ndarray, threshold: float) -> tuple[np.ndarray, np.ndarray]:
    """Rows of ``left`` and ``right`` whose cosine is at least ``threshold``.

    Both hold finite, non-zero vectors in double precision.
    """
    (a, scale_a, error_a), (b, scale_b, error_b) = _quantised(left), _quantised(right)
    # Sums of 8-bit products are exact in single precision up to 1,040 dimensions.
    exact = np.float32 if left.shape[1] <= 1040 else np.float64
    estimate = (a.astype(exact) @ b.astype(exact).T) * scale_a[:, None] * scale_b[None, :]
    # |u v - u' v'| <= |u'| e_v + e_u |v'| + e_u e_v, where |u'| <= 1 + e_u
    bound = error_a[:, None] + error_b[None, :] + 3 * error_a[:, None] * error_b[None, :]
    rows, columns = np.nonzero(estimate + bound >= threshold - 1e-9)
    lengths_a, lengths_b = np.linalg.norm(left, axis=1), np.linalg.norm(right, axis=1)
    keep = np.zeros(len(rows), bool)
    for start in range(0, len(rows), PAIRS_AT_ONCE):
        i, j = rows[start : start + PAIRS_AT_ONCE], columns[start : start + PAIRS_AT_ONCE]
        keep[start : start + PAIRS_AT_ONCE] = (
            np.einsum("ij,ij->i", left[i], right[j]) / (lengths_a[i] * lengths_b[j]) >= threshold
        )
    return rows[keep], columns[keep]


def _lowest_reachable(a: np.ndarray, b: np.ndarray, n: int) -> np.ndarray:
    """For nodes 0 to n - 1 linked by pairs, the smallest node each can reach."""
    low = np.arange(n)
    while True:
        before = low.copy()
        smaller = np.minimum(low[a], low[b])
        np.minimum.at(low, low[a], smaller)
        np.minimum.at(low, low[b], smaller)
        np.minimum.at(low, a, smaller)
        np.minimum.at(low, b, smaller)
        low = low[low]
        if np.array_equal(low, before):
            return low


def linked_within(
    vectors: np.ndarray, first: np.ndarray, second: np.ndarray, threshold: float
) -> tuple[np.ndarray, np.ndarray]:
    """Links between the rows ``first`` and ``second`` of ``vectors``, both ascending and either equal or disjoint.

    Returns, for every vector, how many links it has and the smallest row it can
    reach.  Only one tile's pairs are held at a time.
    """
    size, within = len(vectors), np.array_equal(first, second)
    links, low, everyone = np.zeros(size, np.int64), np.arange(size), np.arange(size)
    for start in range(0, len(first), TILE):
        left = first[start : start + TILE]
        for other in range(start if within else 0, len(second), TILE):
            right = second[other : other + TILE]
            i, j = similar_pairs(vectors[left], vectors[right], threshold)
            i, j = left[i], right[j]
            if within:
                i, j = i[i < j], j[i < j]
            if len(i):
                links += np.bincount(i, minlength=size) + np.bincount(j, minlength=size)
                low = _lowest_reachable(np.concatenate([i, everyone]), np.concatenate([j, low]), size)
    return links, low


def near_duplicate_vectors(
    vectors: DataFrame,
    threshold: float = 0.93,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    label_col: str = "label",
) -> DataFrame:
    """Link vectors of one label whose cosine is at least ``threshold``.

    Returns one row per input row: ``id_col``, ``n_links`` (other vectors linked
    directly), ``component_id`` (the smallest id reachable over links, itself
    included) and ``kept`` (whether that is its own).  Null and zero vectors,
    vectors with a null or non-finite component, and rows without id or label
    have no links; vectors of different length aren't compared.  Rows that share
    an id are one node with the links of all of them.
    """
    value = F.col(vector_col)
    usable = (
        F.col(id_col).isNotNull()
        & F.col(label_col).isNotNull()
        & F.forall(value, lambda x: F.coalesce(F.abs(x.cast("double")) < float("inf"), F.lit(False)))
        & F.exists(value, lambda x: x != 0)
    )
    known = vectors.where(usable).select(
        F.col(id_col).alias("id"),
        F.struct(F.col(label_col).alias("label"), F.size(value).alias("length")).alias("set"),
        value.cast("array<double>").alias("vector"),
    )
    sizes = known.groupBy("set").agg(F.ceil(F.count("*") * F.col("set.length") / BLOCK_VALUES).alias("blocks"))
    block = F.pmod(F.xxhash64("id"), F.col("blocks"))
    tiles = (
        known.join(sizes, "set")
        .withColumn("block", block)
        .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
        .select("set", F.least("block", "other").alias("a"), F.greatest("block", "other").alias("b"), "block", "id", "vector")
    )
    id_type = pa.from_numpy_dtype(np.int64)

    def compare(tile: pa.Table) -> pa.Table:
        """Links between two blocks: how many each vector has, and the smallest id it reaches."""
        ids = tile["id"].to_numpy()
        values = tile["vector"].combine_chunks()
        matrix = values.flatten().to_numpy(zero_copy_only=False).reshape(len(ids), -1)
        order = np.argsort(ids, kind="stable")
        ids, matrix, side = ids[order], matrix[order], tile["block"].to_numpy()[order]
        first = np.flatnonzero(side == tile["a"][0].as_py())
        second = np.flatnonzero(side == tile["b"][0].as_py())
        links, low = linked_within(matrix, first, second, threshold)
        linked = np.flatnonzero(links)
        return pa.table({
            "id": pa.array(ids[linked], id_type), "n": pa.array(links[linked]), "low": pa.array(ids[low[linked]], id_type)
        })

    found = written(tiles.groupBy("set", "a", "b").applyInArrow(compare, "id long, n long, low long"), "vector-links")
    roots = components(found.select(F.col("id").alias("a"), F.col("low").alias("b")))
    counted = found.groupBy("id").agg(F.sum("n").alias("n")).withColumnRenamed("id", "linked")
    return (
        vectors.select(id_col)
        .join(counted, F.col(id_col) == F.col("linked"), "left")
        .join(roots, F.col(id_col) == F.col("node"), "left")
        .select(id_col, F.coalesce("n", F.lit(0)).alias("n_links"), F.coalesce("root", id_col).alias("component_id"))
        .withColumn("kept", F.col("component_id") == F.col(id_col))
    )
