"""Eigenvalues against a dense solver, and whitened vectors against exact fractions."""

import random
from fractions import Fraction
from math import floor, inf, nan

import numpy as np
import pytest

from tickdepth.llm.eigenvalues import count_above, largest
from tickdepth.llm.jobs import whitened_vectors
from tickdepth.llm.whitening import fit_whitening, whitened

SCHEMA = "vec_id long, embedding array<float>, whitened string, row int, vector int"


def _matrix(values, seed=1):
    turned, _ = np.linalg.qr(np.random.default_rng(seed).normal(size=(len(values), len(values))))
    matrix = turned * np.array(values) @ turned.T
    return (matrix + matrix.T) / 2


@pytest.mark.parametrize(
    "values",
    [
        np.linspace(1, 50, 60), np.geomspace(1e-6, 1e3, 64), [5.0] * 20 + [3.0] * 20 + [1.0], [2.0, 0.0, 0.0],
        [7.0], [1.0, 1.0 + 1e-13, 4.0], [0.0] * 10 + [9.0] * 15, np.arange(128.0),
    ],
)
def test_largest_eigenvalues(values):
    matrix = _matrix(values)
    expected = np.sort([v for v in values if v > 1e-12 * sum(values)])[::-1][:32]
    found, vectors = largest(matrix, 32)
    assert np.allclose(found, expected, rtol=1e-9, atol=1e-13 * sum(values))
    assert np.abs(vectors.T @ vectors - np.eye(len(found))).max() < 1e-12
    assert np.abs(matrix @ vectors - vectors * found).max() < 1e-11 * max(values)


def test_inertia_counts_eigenvalues():
    matrix = _matrix([-3.0, -1.0, 0.5, 2.0, 2.0, 8.0])
    assert [count_above(matrix, shift) for shift in (-4, -2, 0, 1, 3, 9)] == [6, 5, 4, 3, 1, 0]
    assert count_above(np.array([[0.0, 1.0], [1.0, 0.0]]), 0) == 1
    assert largest(np.zeros((3, 3)), 2)[0].size == 0


def _rows():
    rng = random.Random(8)
    rows = [(i, [rng.gauss(0.3 * k, 0.2 + k) for k in range(6)]) for i in range(300)]
    rows += [(3, rows[3][1]), (None, rows[4][1])]
    return rows, [(900 + i, vector) for i, vector in enumerate([None, [], [None] * 6, [nan] * 6, [inf] * 6])]


def test_job_matches_exact_sums(spark, scratch_dir):
    rows, bad = _rows()
    spark.createDataFrame(rows + bad, "vec_id long, embedding array<float>").write.parquet(f"{scratch_dir}/embeddings.parquet")
    x = [[floor(64 * float(np.float32(c))) + 1000000 for c in vector] for _, vector in rows]
    n, sums = len(x), [sum(column) for column in zip(*x, strict=True)]
    apart = [[n * value - total for value, total in zip(vector, sums, strict=True)] for vector in x]
    covariance = np.array(
        [[float(Fraction(sum(a[i] * a[j] for a in apart), n**3)) for j in range(6)] for i in range(6)]
    )
    values, vectors = np.linalg.eigh(covariance)
    values, vectors = values[::-1], vectors[:, ::-1]
    projected = np.array(apart) / n @ vectors / np.sqrt(values)
    got = whitened_vectors(spark, scratch_dir)
    assert got.columns == ["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"]
    assert dict(got.dtypes)["component"] == "int"
    found = got.collect()
    assert len(found) == 6 * n
    own = {row: place for place, (row, _) in enumerate(rows)}
    signs = {}
    for row in found:
        place, k = own[row.vec_id], row.component - 1
        sign = signs.setdefault(k, np.sign(row.whitened * projected[place, k]))
        assert abs(row.whitened - sign * projected[place, k]) < 1e-9
        assert (row.n, row.deviation) == (n, sum(value * value for value in apart[place]))
        assert abs(row.explained / (values[k] / values.sum()) - 1) < 1e-9 and row.identity_error < 1e-9


def test_odd_vectors(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert whitened(empty, fit_whitening(empty)).collect() == []
    same = spark.createDataFrame([(i, [1.0, 2.0], "x", 1, 2) for i in range(4)], SCHEMA)
    fitted = fit_whitening(same)
    rows = whitened(same, fitted, result_col="row").collect()
    assert [(r.row.whitened, r.row.deviation) for r in rows] == [([], 0)] * 4 and fitted.identity_error(same) == 0
    huge = spark.createDataFrame([(1, [1e30, 0.0], "x", 1, 2), (2, [-1e30, 1.0], "x", 1, 2)], SCHEMA)
    assert len(fit_whitening(huge).variances) == 1
