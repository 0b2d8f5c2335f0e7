"""Vector links against the cosine of every pair."""

import math
import random

import numpy as np

from tickdepth.llm import embeddings
from tickdepth.llm.embeddings import near_duplicate_vectors, similar_pairs

SCHEMA = "vec_id long, embedding array<float>, label int, n long"


def test_screening_misses_no_pair():
    rng = np.random.default_rng(2)
    centres = rng.normal(size=(20, 48))
    vectors = np.repeat(centres, 15, axis=0) + rng.normal(scale=0.27, size=(300, 48))
    vectors[:5] *= 1e-20
    units = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    expected = {(i, j) for i, j in zip(*np.nonzero(units @ units.T >= 0.93), strict=True) if i != j}
    found = {(i, j) for i, j in zip(*similar_pairs(vectors, vectors, 0.93), strict=True) if i != j}
    assert expected and found == expected


def test_links_and_groups(spark, monkeypatch):
    monkeypatch.setattr(embeddings, "BLOCK_VALUES", 3 * 16)  # so that labels span several blocks and tiles
    monkeypatch.setattr(embeddings, "TILE", 7)
    rng = random.Random(4)
    rows = []
    for group in range(25):
        angle = rng.uniform(0, 6)
        for _ in range(rng.choice((1, 3, 9))):
            angle += rng.uniform(0, 0.5)
            rows.append((len(rows), [math.cos(angle), math.sin(angle), 3.0 * group], group % 2, 0))
    odd = [None, [], [0.0, 0.0, 0.0], [1.0, None, 0.0], [float("nan"), 1.0, 1.0], [float("inf"), 1.0, 1.0], [1.0, 0.0]]
    rows += [(1000 + i, vector, 0, 0) for i, vector in enumerate(odd)] + [(2000, rows[0][1], None, 0)]
    got = {row.vec_id: row for row in near_duplicate_vectors(spark.createDataFrame(rows, SCHEMA)).collect()}
    usable = [row for row in rows if row[0] < 1000]
    near = {key: set() for key, *_ in rows}
    for a, u, label, _ in usable:
        for b, v, other, _ in usable:
            u64, v64 = np.float32(u).astype(float), np.float32(v).astype(float)
            if a != b and label == other and u64 @ v64 / np.linalg.norm(u64) / np.linalg.norm(v64) >= 0.93:
                near[a].add(b)
    for key, links in near.items():
        reached, waiting = {key}, [key]
        while waiting:
            new = near[waiting.pop()] - reached
            reached |= new
            waiting += new
        assert (got[key].n_links, got[key].component_id) == (len(links), min(reached))
        assert got[key].kept == (key == min(reached))
    assert len(got) == len(rows)


def test_no_vectors(spark):
    assert near_duplicate_vectors(spark.createDataFrame([], SCHEMA)).count() == 0
