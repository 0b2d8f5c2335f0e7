"""Vector compression: each part of a vector becomes the number of its nearest codebook entry.

The nearest entry is found by equal-average search.  Entries are sorted by the
sum of their components.  For a part with ``d`` components, an entry whose sum is
``g`` away can't be nearer than ``g * g / d`` (squared), so the search goes
outward from the part's own sum and stops on each side once that bound exceeds
the best distance found.  All arithmetic is on integers, so results are exact and
don't depend on how rows are spread over tasks.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickdepth.llm.tables import written
from tickdepth.llm.vectors import floored, totals, usable, usual_length

#: Vector entries are multiplied by this and rounded down.
SCALE = 1024
#: Scaled entries are kept within this, so that squared distances of parts of up to 128 entries fit 64 bits.
LIMIT = 1 << 27
#: Parts that are searched at a time.
PARTS_AT_ONCE = 1 << 14


def nearest(parts: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest entry of each part and its squared distance; the lower entry on a tie."""
    width, count = parts.shape[1], len(entries)
    sums = entries.sum(axis=1)
    order = np.argsort(sums, kind="stable")
    ordered, ordered_sums = entries[order], sums[order]
    own = parts.sum(axis=1)
    best = np.full(len(parts), np.iinfo(np.int64).max)
    index = np.full(len(parts), count)

    def visit(rows: np.ndarray, places: np.ndarray) -> np.ndarray:
        """Compare parts with one entry each; returns the rows on whose side nearer entries may follow."""
        inside = (places >= 0) & (places < count)
        rows, places = rows[inside], places[inside]
        gap = (own[rows] - ordered_sums[places]).astype(np.float64)
        # An entry just at the bound can tie with the best and have a lower number.
        possible = gap * gap <= best[rows] * (width * (1 + 1e-12))
        rows, places = rows[possible], places[possible]
        apart = parts[rows] - ordered[places]
        distance = np.einsum("ij,ij->i", apart, apart)
        better = (distance < best[rows]) | ((distance == best[rows]) & (order[places] < index[rows]))
        best[rows[better]] = distance[better]
        index[rows[better]] = order[places[better]]
        return rows

    middle = np.searchsorted(ordered_sums, own)
    up = down = np.arange(len(parts))
    for step in range(count):
        up = visit(up, middle[up] + step)
        down = visit(down, middle[down] - 1 - step)
        if not len(up) and not len(down):
            break
    return index, best


def _nearest_in_all(matrix: np.ndarray, books: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each vector and part, the nearest entry of that part's codebook and its squared distance."""
    parts, _, width = books.shape
    index, distance = np.empty((len(matrix), parts), np.int64), np.empty((len(matrix), parts), np.int64)
    for part in range(parts):
        for start in range(0, len(matrix), PARTS_AT_ONCE):
            rows = slice(start, start + PARTS_AT_ONCE)
            index[rows, part], distance[rows, part] = nearest(
                matrix[rows, part * width : (part + 1) * width], books[part]
            )
    return index, distance


@dataclass(frozen=True)
class Codebooks:
    """Entries by part, number and position within the part; vectors have ``length`` entries."""

    entries: np.ndarray
    length: int

    def sha256(self) -> str:
        """Digest of all components in order, as decimal numbers joined by commas."""
        return hashlib.sha256(",".join(map(str, self.entries.ravel().tolist())).encode()).hexdigest()

    def encode(self, vector_col: str) -> Column:
        """``code``, two hexadecimal digits for each part, and ``error``, the squared distances summed.

        Only for vectors that :func:`fit_codebooks` would learn from.
        """
        books = self.entries

        @F.arrow_udf("struct<code:string,error:bigint>")
        def codes(vectors: pa.Array) -> pa.Array:
            if not len(vectors):
                return pa.array([], pa.struct([("code", pa.string()), ("error", pa.int64())]))
            index, distance = _nearest_in_all(floored(vectors, SCALE, LIMIT), books)
            digits = [row.tobytes().hex() for row in index.astype(np.uint8)]
            return pa.StructArray.from_arrays([pa.array(digits, pa.string()), pa.array(distance.sum(axis=1))], ["code", "error"])

        return codes.asNondeterministic()(F.col(vector_col))


def _next_entries(vectors: DataFrame, books: np.ndarray) -> np.ndarray:
    """Each entry replaced by the mean, rounded down, of the parts nearest to it."""
    parts, count, width = books.shape

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums, used = np.zeros((parts * count, width), np.int64), np.zeros(parts * count, np.int64)
        for batch in batches:
            if len(batch):
                matrix = floored(batch["vector"], SCALE, LIMIT)
                index, _ = _nearest_in_all(matrix, books)
                place = (index + np.arange(parts) * count).ravel()
                np.add.at(sums, place, matrix.reshape(-1, width))
                used += np.bincount(place, minlength=parts * count)
        places = np.flatnonzero(used)
        rows = np.column_stack([sums[places], used[places]])
        yield pa.RecordBatch.from_pydict({"place": pa.array(places), "sums": pa.array(list(rows), pa.list_(pa.int64()))})

    following = books.copy().reshape(parts * count, width)
    for place, (*sums, used) in totals(vectors.mapInArrow(add_up, "place bigint, sums array<bigint>"), width + 1).items():
        following[place] = [total // used for total in sums]
    return following.reshape(books.shape)


def fit_codebooks(
    vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", parts: int = 4, entries: int = 256, rounds: int = 4
) -> Codebooks:
    """Learn a codebook for each of ``parts`` equal consecutive parts of the vectors.

    A codebook starts as that part of the ``entries`` (at most 256) vectors with
    the smallest ids, ascending; of equal ids the smaller vector comes first, null
    ids come last.  In each round, every part goes to its nearest entry, and each
    entry becomes the mean of its parts, rounded down; entries without parts stay.

    Null and empty vectors, vectors with a null or non-finite entry, and vectors
    that differ in length from most others are ignored.  The length must be a
    multiple of ``parts``.  Entries beyond plus or minus ``LIMIT / SCALE`` count as
    that.  Without any vector the codebooks are empty.
    """
    length = usual_length(vectors, vector_col)
    if length % parts:
        raise ValueError(f"vectors of {length} entries can't be cut into {parts} equal parts")
    kept = written(
        usable(vectors, vector_col, length).select(F.col(id_col).alias("id"), F.col(vector_col).alias("vector")), "vectors"
    )
    first = kept.orderBy(F.asc_nulls_last("id"), "vector").limit(entries).toArrow()["vector"].combine_chunks()
    books = floored(first, SCALE, LIMIT).reshape(len(first), parts, -1).transpose(1, 0, 2) if len(first) else np.empty((parts, 0, 0), np.int64)
    for _ in range(rounds if len(first) else 0):
        books = _next_entries(kept.select("vector"), books)
    return Codebooks(np.ascontiguousarray(books), length)


def compressed(vectors: DataFrame, books: Codebooks, vector_col: str = "embedding", result_col: str = "compressed") -> DataFrame:
    """Add (or replace) ``result_col``, a struct of ``code`` and ``error``; rows that no codebook fits are left out."""
    packed = usable(vectors, vector_col, books.length).select(F.struct("*").alias("row"), F.col(vector_col).alias("vector"))
    return packed.select(F.col("row").withField(result_col, books.encode("vector")).alias("row")).select("row.*")
