"""The merged book and the price forecast, checked on whole sample tables."""

from __future__ import annotations

import os
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from tickdepth.operators import forecast
from tickdepth.plans import jobs


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_each_snapshot_comes_whole_from_the_first_source(spark, data_dir, folder):
    source = os.path.join(data_dir, folder)
    rows = [("book_lines", r.row_id, r.ts, str(r)) for r in jobs.book_ingest(spark, source).select("row_id", "ts", "side", "mbo", "t").collect()]
    rows += [("capture_csv", r.row_id, r.ts, str(r)) for r in jobs.capture_csv_ingest(spark, source).select("row_id", "ts", "side", "mbo", "t").collect()]
    feed = jobs.feed_ingest_stream(spark, source).select(F.col("seq").alias("row_id"), "ts", "side", "mbo", F.lit(None).cast("double").alias("t"))
    rows += [("book_feed", r.row_id, r.ts, str(r)) for r in feed.collect()]
    order = ("book_lines", "capture_csv", "book_feed")
    sources = defaultdict(set)
    for name, _, ts, _ in rows:
        sources[ts].add(name)
    kept = [row for row in rows if row[0] == next(name for name in order if name in sources[row[2]])]
    kept.sort(key=lambda row: (order.index(row[0]), row[1]))
    merged = jobs.book_of_record(spark, source)
    found = merged.orderBy("row_id").collect()
    assert [row.row_id for row in found] == list(range(len(kept)))
    assert [(row.source, row.source_id, row.ts) for row in found] == [row[:3] for row in kept]
    plain = merged.orderBy("row_id").select(F.col("source_id").alias("row_id"), "ts", "side", "mbo", "t").collect()
    assert [str(row) for row in plain] == [row[3] for row in kept]


def _least_loss(x, y):
    """Mean log loss of the best logistic function, by Newton steps."""
    x = np.column_stack([np.ones(len(x)), (x - x.mean(axis=0)) / x.std(axis=0)])
    weights = np.zeros(x.shape[1])
    for _ in range(50):
        p = 1 / (1 + np.exp(-x @ weights))
        weights += np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + 1e-12 * np.eye(len(weights)), x.T @ (y - p))
    p = 1 / (1 + np.exp(-x @ weights))
    return -np.log(np.where(y, p, 1 - p)).mean()


def test_forecast_is_as_good_as_a_logistic_function_gets(spark, data_dir):
    source = os.path.join(data_dir, "sf0.1")
    found = jobs.move_forecast(spark, source)
    signals = jobs.flow_series(spark, source).select("snap_idx", "imbalance_ratio", "net_pull_stack")
    learned = found.where(~F.col("held_out")).join(signals, "snap_idx").collect()
    x, y = np.array([(r.imbalance_ratio, r.net_pull_stack) for r in learned]), np.array([r.rose for r in learned])
    report = {row.held_out: row for row in forecast.forecast_report(found).collect()}
    assert report[False].n_rows == len(learned) and report[True].n_rows
    assert report[False].log_loss <= _least_loss(x, y) + 0.001
    assert report[False].log_loss <= report[False].constant_log_loss + 1e-9


def test_one_date_gives_even_chances(spark):
    series = spark.sql(
        "select id as snap_idx, timestamp'2026-03-09 15:00:00' + make_dt_interval(0, 0, 0, 10 * id) as ts, "
        "100D + id as es_price, cast(null as double) as imbalance_ratio, 1D as net_pull_stack from range(20)"
    )
    assert {row.p_up for row in forecast.move_forecast(series, "UTC").collect()} == {0.5}
    assert forecast.move_forecast(series.limit(0), "UTC").count() == 0
