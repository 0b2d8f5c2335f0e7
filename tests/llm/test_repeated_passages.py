"""Removed passages against a table of all strings, on made-up texts."""

import hashlib
import random

import pytest

from tickdepth.llm import repeated_passages
from tickdepth.llm.jobs import repeated_passages as passages_job
from tickdepth.llm.repeated_passages import without_repeated_passages

WIDTH = 50


def _expected(rows):
    """Kept bytes and removed runs of each (id, text), by comparing all strings of ``WIDTH`` bytes."""
    least = {}
    data = [(float("inf") if key is None else key, (text or "").encode()) for key, text in rows]
    for key, text in data:
        for i in range(len(text) - WIDTH + 1):
            string = text[i : i + WIDTH]
            least[string] = min(key, least.get(string, key))
    results = []
    for key, text in data:
        gone = bytearray(len(text))
        for i in range(len(text) - WIDTH + 1):
            if least[text[i : i + WIDTH]] < key:
                gone[i : i + WIDTH] = b"\1" * WIDTH
        runs, start = [], None
        for i, one in enumerate([*gone, 0]):
            if one and start is None:
                start = i
            elif not one and start is not None:
                runs.append((start, i))
                start = None
        results.append((bytes(b for b, one in zip(text, gone, strict=True) if not one), runs))
    return results


def _rows(seed):
    rng = random.Random(seed)
    words = ["lorem", "ipsum", "dolor", "ß", "sit", "amet", "été", "x" * 30, "0" * 55, "\n"]
    passages = [" ".join(rng.choices(words, k=rng.randrange(5, 60))) for _ in range(12)]
    rows = []
    for key in range(150):
        parts = [rng.choice([rng.choice(passages), "".join(rng.choices("abcdefgh ", k=rng.randrange(90)))]) for _ in range(rng.randrange(7))]
        rows.append((key * 7 % 150, "".join(parts)))
    rows += [(3, rows[5][1]), (3, rows[6][1]), (None, rows[7][1]), (None, rows[7][1]), (900, None), (901, ""), (902, " \t ")]
    rows += [(903, "a" * 300), (904, "a" * 70), (905, "ab" * 40), (906, rows[9][1]), (907, passages[0] * 400)]
    return rows


@pytest.mark.parametrize("pack_bytes", [2_000, 1 << 22])
def test_matches_a_table_of_all_strings(spark, make_docs, monkeypatch, pack_bytes):
    monkeypatch.setattr(repeated_passages, "PACK_BYTES", pack_bytes)
    monkeypatch.setattr(repeated_passages, "_SLICE", 700)
    rows = _rows(1)
    table = make_docs([(key, text, "s") for key, text in rows]).repartition(3)
    found = without_repeated_passages(table)
    assert found.columns == [*table.columns, "removed", "kept"]
    expected = _expected(rows)
    assert any(runs for _, runs in expected)
    got = sorted(
        (str(row.doc_id), str(row.text), bytes(row.kept), [tuple(run) for run in row.removed]) for row in found.collect()
    )
    assert got == sorted((str(key), str(text), kept, runs) for (key, text), (kept, runs) in zip(rows, expected, strict=True))


def test_job_columns(spark, scratch_dir):
    rows = _rows(2)
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(f"{scratch_dir}/documents.parquet")
    expected = [
        (key, len((text or "").encode()), sum(end - start for start, end in runs), len(runs), hashlib.sha256(kept).hexdigest())
        for (key, text), (kept, runs) in zip(rows, _expected(rows), strict=True)
    ]
    got = passages_job(spark, scratch_dir)
    assert got.columns == ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256"]
    assert sorted(map(str, map(tuple, got.collect()))) == sorted(map(str, expected))


def test_odd_and_empty_tables(spark, make_docs, odd_rows):
    assert without_repeated_passages(make_docs([])).collect() == []
    rows = without_repeated_passages(make_docs(odd_rows)).collect()
    assert [bytes(row.kept) for row in rows] == [(row.text or "").encode() for row in rows]
    with pytest.raises(ValueError):
        without_repeated_passages(make_docs([]), min_bytes=10)
