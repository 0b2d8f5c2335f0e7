"""Properties the results must keep whatever the data."""

from __future__ import annotations

import os
import shutil

import pytest
from pyspark.sql import functions as F

from tests.compare import spark_rows
from tickdepth.plans import jobs


@pytest.fixture(scope="module")
def sample(data_dir):
    return os.path.join(data_dir, "odd")


@pytest.fixture(scope="module")
def reshuffled(spark, sample, tmp_path_factory):
    """The same capture lines, stored in another order and split into other files."""
    folder = str(tmp_path_factory.mktemp("reshuffled"))
    lines = spark.read.parquet(os.path.join(sample, "book_lines.parquet"))
    lines.orderBy(F.rand(11)).repartition(5).write.parquet(os.path.join(folder, "book_lines.parquet"))
    manifest = os.path.join(sample, "capture_files.parquet")
    if os.path.isdir(manifest):
        shutil.copytree(manifest, os.path.join(folder, "capture_files.parquet"))
    else:
        shutil.copy(manifest, os.path.join(folder, "capture_files.parquet"))
    return folder


@pytest.mark.parametrize("name", ["book_ingest", "book_frames", "flow_series", "greeks_profile", "depth_heatmaps", "book_summary"])
def test_results_do_not_depend_on_storage_order(spark, sample, reshuffled, name):
    assert spark_rows(getattr(jobs, name)(spark, sample)) == spark_rows(getattr(jobs, name)(spark, reshuffled))


def test_last_cumulative_flow_is_the_total_flow(spark, sample):
    series = jobs.flow_series(spark, sample)
    last = series.orderBy(F.desc("snap_idx")).first().cum_flow
    total = jobs.book_ingest(spark, sample).agg(F.sum("pull_stack")).first()[0]
    assert last == pytest.approx(total)


def test_level_totals_add_up_to_side_depths(spark, sample):
    totals = jobs.level_totals(spark, sample).groupBy("snap_idx").pivot("side", ["Ask", "Bid"]).agg(F.sum("total_size"))
    series = jobs.flow_series(spark, sample).select("snap_idx", "total_ask_depth", "total_bid_depth")
    joined = series.join(totals, "snap_idx", "left").fillna(0.0, ["Ask", "Bid"])
    bad = joined.where((F.abs(F.col("Ask") - F.col("total_ask_depth")) > 1e-6) | (F.abs(F.col("Bid") - F.col("total_bid_depth")) > 1e-6))
    assert bad.count() == 0


def test_ratio_stays_within_bounds_for_non_negative_sizes(spark, sample):
    book = jobs.book_ingest(spark, sample)
    negative = book.where(F.exists("mbo", lambda x: x < 0)).select("ts").distinct()
    series = jobs.flow_series(spark, sample).join(negative, "ts", "left_anti")
    assert series.where(F.abs("imbalance_ratio") > 1).count() == 0


def test_book_frames_is_frames_times_levels(spark, sample):
    frames = jobs.frame_axis(spark, sample).count()
    levels = jobs.strike_axis(spark, sample).count()
    assert jobs.book_frames(spark, sample).count() == frames * levels
    assert jobs.book_frames_all(spark, sample).count() == jobs.snapshot_axis(spark, sample).count() * levels


def test_accepted_and_rejected_lines_partition_the_input(spark, sample):
    lines = spark.read.parquet(os.path.join(sample, "book_lines.parquet")).select("file_name", "line_no")
    kept = jobs.book_ingest(spark, sample).select("file_name", "line_no")
    rejected = jobs.book_quarantine(spark, sample).select("file_name", "line_no")
    both = kept.unionAll(rejected)
    assert both.count() == lines.count()
    assert both.exceptAll(lines).count() == 0 and lines.exceptAll(both).count() == 0
