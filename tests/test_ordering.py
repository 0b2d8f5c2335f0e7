"""Bucketed global ranks and running sums equal their single-task definitions."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from tickdepth.operators.ingest import line_runs, number_by_runs
from tickdepth.operators.ordering import dense_index, running_sum


def test_dense_index_and_running_sum_match_brute_force(spark):
    rnd = random.Random(7)
    keys = rnd.sample(range(100_000), 2_000)
    rows = [(k, float(rnd.randint(-50, 50))) for k in keys]
    df = spark.createDataFrame(rows, "k long, v double").withColumn("b", F.floor(F.col("k") / 997))
    ranked = dense_index(df, ["k"], ["b"], "idx")
    summed = running_sum(ranked, "k", ["b"], "v", "cum")
    got = sorted((r.k, r.idx, r.cum) for r in summed.collect())
    expect, total = [], 0.0
    for i, (k, v) in enumerate(sorted(rows)):
        total += v
        expect.append((k, i, total))
    assert got == expect


def test_runs_number_lines_like_the_ranking(spark):
    """Lines with single and wide gaps, over several blocks and files, get the row numbers that ranking gives."""
    rnd = random.Random(3)
    numbers = [(f, n) for f in ("b.csv", "a.csv") for n in range(2, 300) if not 90 < n < 150 and rnd.random() < 0.9]
    lines = spark.createDataFrame(rnd.sample(numbers, len(numbers)), "file_name string, line_no bigint")
    numbered = number_by_runs(lines, line_runs(lines, block=32), block=32)
    got = sorted((r.row_id, r.file_name, r.line_no) for r in numbered.collect())
    assert got == [(i, f, n) for i, (f, n) in enumerate(sorted(numbers))]
