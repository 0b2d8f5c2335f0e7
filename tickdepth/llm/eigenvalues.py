"""Eigenvalues of a symmetric matrix by contour integration (the FEAST method).

An integral of complex shifted solves around an interval turns any start vectors
into vectors that hold only the eigenvectors with eigenvalues inside.  A
Rayleigh-Ritz step on their span extracts these.  The signs of the pivots of the
shifted matrix (its inertia) tell how many eigenvalues lie above a point, which
places the intervals and proves that no eigenvalue was missed.
"""

from __future__ import annotations

import numpy as np

#: Solves on the half circle around an interval.
NODES = 8
#: Eigenvalues sought in one interval; more only where they can't be told apart.
MOST_IN_INTERVAL = 12
_PIVOT_LIMIT = (1 + 17**0.5) / 8


def count_above(matrix: np.ndarray, shift: float) -> int:
    """How many eigenvalues exceed ``shift``: the positive pivots of the shifted matrix, one or two rows at a time."""
    rest = matrix - shift * np.eye(len(matrix))
    above = 0
    while len(rest):
        diagonal = np.abs(np.diag(rest))
        others = np.abs(rest - np.diag(np.diag(rest)))
        i, j = np.unravel_index(others.argmax(), others.shape)
        if diagonal.max() == 0 and others[i, j] == 0:
            break
        if diagonal.max() >= _PIVOT_LIMIT * others[i, j]:
            chosen = [int(diagonal.argmax())]
            above += int(rest[chosen[0], chosen[0]] > 0)
        else:  # such a pair of rows has one eigenvalue of each sign
            chosen = [int(i), int(j)]
            above += 1
        left = np.setdiff1d(np.arange(len(rest)), chosen)
        across = rest[np.ix_(left, chosen)]
        rest = rest[np.ix_(left, left)] - across @ np.linalg.solve(rest[np.ix_(chosen, chosen)], across.T)
        rest = (rest + rest.T) / 2
    return above


def inside(matrix: np.ndarray, low: float, high: float, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``count`` eigenvalues between ``low`` and ``high``, and their unit eigenvectors as columns."""
    size = len(matrix)
    points, weights = np.polynomial.legendre.leggauss(NODES)
    turns = np.exp(-0.5j * np.pi * (points - 1))
    centre, radius = (low + high) / 2, (high - low) / 2
    scale = np.abs(matrix).sum(axis=1).max()
    width = min(size, 2 * count + 4)
    vectors = np.random.default_rng(1).normal(size=(size, width))
    for _ in range(40):
        filtered = np.zeros_like(vectors)
        for turn, weight in zip(turns, weights, strict=True):
            shifted = (centre + radius * turn) * np.eye(size) - matrix
            filtered += weight / 2 * (radius * turn * np.linalg.solve(shifted, vectors)).real
        basis, _ = np.linalg.qr(filtered)
        values, turned = np.linalg.eigh(basis.T @ matrix @ basis)
        vectors = basis @ turned
        error = np.linalg.norm(matrix @ vectors - vectors * values, axis=0)
        found = (values > low) & (values < high) & (error <= 1e-13 * scale * size**0.5)
        if found.sum() == count:
            return values[found], vectors[:, found]
    raise ArithmeticError(f"found {found.sum()} of {count} eigenvalues between {low} and {high}")


def largest(matrix: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """Up to ``most`` largest eigenvalues, falling, with their unit eigenvectors as columns.

    ``matrix`` is symmetric and has no negative eigenvalues.  Those below 1e-12 of
    their sum count as zero and are left out.
    """
    total = float(np.trace(matrix))
    if not total > 0:
        return np.empty(0), np.empty((len(matrix), 0))
    least = total * 1e-12
    wanted = min(most, count_above(matrix, least))

    def split(low: float, high: float) -> float | None:
        """A point between the two with no eigenvalue close by."""
        for part in (0.5, 0.38, 0.62, 0.27, 0.73, 0.17, 0.83):
            point = low + part * (high - low)
            margin = 1e-4 * (high - low)
            if count_above(matrix, point - margin) == count_above(matrix, point + margin):
                return point
        return None

    parts, found = [], 0
    waiting = [(least, total * (1 + 1e-9), count_above(matrix, least), 0)]
    while waiting and found < wanted:
        low, high, above_low, above_high = waiting.pop()  # the highest interval left
        count = above_low - above_high
        if not count:
            continue
        point = split(low, high) if count > MOST_IN_INTERVAL and high - low > 1e-10 * total else None
        if point is None:
            parts.append(inside(matrix, low, high, count)[1])
            found += count
        else:
            between = count_above(matrix, point)
            waiting += [(low, point, above_low, between), (point, high, between, above_high)]
    basis, _ = np.linalg.qr(np.hstack(parts))
    values, turned = np.linalg.eigh(basis.T @ matrix @ basis)
    order = np.argsort(-values, kind="stable")[:wanted]
    return values[order], basis @ turned[:, order]
