"""Every job with expected-result SQL returns the same rows as DuckDB running that SQL."""

from __future__ import annotations

import os

import pytest

from tests.compare import diff, duckdb_rows, spark_rows
from tickdepth.operators import sql as book_sql
from tickdepth.plans import jobs
from tickdepth.streaming import sql as feed_sql

BOOK_JOBS = book_sql.available()
FEED_JOBS = feed_sql.available()


def _check(spark, source_dir: str, name: str, sql: str) -> None:
    df = getattr(jobs, name)(spark, source_dir)
    columns, want = duckdb_rows(sql, source_dir)
    assert df.columns == columns
    got = spark_rows(df)
    assert got == want, diff(got, want)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", BOOK_JOBS)
def test_book_job_matches_sql(spark, data_dir, folder, name):
    source = os.path.join(data_dir, folder)
    if not os.path.isdir(source):
        pytest.skip(f"no {folder} tables")
    _check(spark, source, name, book_sql.expected_sql(name))


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", FEED_JOBS)
def test_feed_job_matches_sql(spark, data_dir, folder, name):
    source = os.path.join(data_dir, folder)
    if not os.path.isdir(source):
        pytest.skip(f"no {folder} tables")
    _check(spark, source, name, feed_sql.expected_sql(name))


def test_every_book_job_has_sql():
    assert len(BOOK_JOBS) >= 40 and len(FEED_JOBS) >= 8


SAMPLED_JOBS = ["frame_axis", "book_frames", "book_at_frame", "greeks_profile", "greek_surface",
                "surface_matrix", "depth_heatmaps", "atm_strike", "pulled_orders", "frame_signals"]


@pytest.mark.parametrize("name", ["snapshot_axis", "frame_axis", "session_summary", "flow_series", "feed_lag_profile", "feed_gaps"])
def test_results_do_not_depend_on_the_session_time_zone(spark, data_dir, name):
    """Labels, session dates and hours are the venue's or UTC's, whatever the session uses."""
    sql = (feed_sql if name.startswith("feed_") else book_sql).expected_sql(name)
    previous = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
    try:
        _check(spark, os.path.join(data_dir, "odd"), name, sql)
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)
