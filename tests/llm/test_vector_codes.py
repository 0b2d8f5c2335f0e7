"""Vector codes against a search of every codebook entry, in plain Python."""

import hashlib
import random
from math import floor, inf, nan

import numpy as np

from tickdepth.llm.jobs import vector_codes
from tickdepth.llm.vector_codes import compressed, fit_codebooks, nearest

SCHEMA = "vec_id long, embedding array<float>, label int, code string, compressed string, vector int, row int"


def _expected(rows, parts=4, entries=256, rounds=4):
    """Codes by vec_id, and the codebooks, by comparing every part with every entry."""
    usable = [(i, [floor(1024 * float(np.float32(x))) for x in v]) for i, v in rows]
    width = len(usable[0][1]) // parts
    cut = [(i, [v[p * width : (p + 1) * width] for p in range(parts)]) for i, v in usable]
    first = sorted(cut, key=lambda row: (row[0] is None, row[0] or 0, row[1]))[:entries]
    books = [[row[1][p] for row in first] for p in range(parts)]

    def search(part, book):
        return min((sum((a - b) ** 2 for a, b in zip(part, entry, strict=True)), k) for k, entry in enumerate(book))

    for _ in range(rounds):
        for p, book in enumerate(books):
            held = {}
            for _, vector in cut:
                held.setdefault(search(vector[p], book)[1], []).append(vector[p])
            books[p] = [
                [sum(column) // len(held[k]) for column in zip(*held[k], strict=True)] if k in held else entry
                for k, entry in enumerate(book)
            ]
    codes = []
    for key, vector in cut:
        found = [search(part, book) for part, book in zip(vector, books, strict=True)]
        codes.append((key, "".join(f"{k:02x}" for _, k in found), sum(distance for distance, _ in found)))
    return codes, books


def _table():
    rng = random.Random(3)
    rows = [(i * 3 % 400, [rng.choice((-0.5, 0.25, rng.uniform(-1, 1))) for _ in range(8)]) for i in range(400)]
    rows += [(7, rows[5][1]), (7, rows[6][1]), (None, rows[8][1])]
    bad = [None, [], [None] * 8, [nan] * 8, [inf] * 8, [0.5] * 4]
    return rows, [(1000 + i, vector) for i, vector in enumerate(bad)]


def test_nearest_takes_the_lower_entry_on_a_tie():
    rng = np.random.default_rng(5)
    parts, entries = rng.integers(-3, 4, (500, 4)), rng.integers(-3, 4, (60, 4))
    distances = ((parts[:, None] - entries[None]) ** 2).sum(axis=2)
    index, distance = nearest(parts, entries)
    assert (index == distances.argmin(axis=1)).all() and (distance == distances.min(axis=1)).all()


def test_codes_match_a_full_search(spark):
    rows, bad = _table()
    table = spark.createDataFrame([(i, v, 0, "x", "x", 1, 2) for i, v in rows + bad], SCHEMA)
    books = fit_codebooks(table, entries=40)
    codes, expected = _expected(rows, entries=40)
    assert books.entries.tolist() == expected
    coded = compressed(table, books)
    assert coded.columns == table.columns
    assert sorted(map(str, codes)) == sorted(str((r.vec_id, r.compressed.code, r.compressed.error)) for r in coded.collect())


def test_job_columns(spark, scratch_dir):
    rows, bad = _table()
    labels = {i: (None, 1, 2)[k % 3] for k, (i, _) in enumerate(rows)}
    data = [(i, v, labels.get(i)) for i, v in rows + bad]
    spark.createDataFrame(data, "vec_id long, embedding array<float>, label int").write.parquet(f"{scratch_dir}/embeddings.parquet")
    codes, books = _expected(rows)
    errors = {}
    for key, _, error in codes:
        errors[labels[key]] = errors.get(labels[key], 0) + error
    digest = hashlib.sha256(",".join(str(x) for book in books for entry in book for x in entry).encode()).hexdigest()
    got = vector_codes(spark, scratch_dir)
    assert got.columns == ["vec_id", "code", "error", "label_error", "codebooks_sha256"]
    assert sorted(map(str, map(tuple, got.collect()))) == sorted(
        str((key, code, error, errors[labels[key]], digest)) for key, code, error in codes
    )


def test_no_vectors(spark):
    table = spark.createDataFrame([], SCHEMA)
    assert compressed(table, fit_codebooks(table)).collect() == []
