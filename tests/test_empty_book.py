"""A capture where every line is unreadable gives empty results, not errors."""

from __future__ import annotations

import pytest

from tests.tiny import tiny_records, write_lines
from tickdepth.plans import jobs

BOOK_JOBS = [
    "book_ingest", "snapshot_axis", "strike_axis", "frame_axis", "book_frames", "book_frames_all",
    "greeks_profile", "flow_series", "greek_surface", "depth_heatmaps", "price_series", "book_cells",
    "depth_levels", "level_totals", "book_at_frame", "greeks_at_frame", "heatmaps_at_frame",
    "flow_at_frame", "imbalance_flips", "atm_strike", "gamma_peaks", "vanna_by_zone", "deep_orders",
    "pulled_orders", "frame_signals", "greeks_all_snapshots", "greek_surface_all", "depth_heatmaps_all",
    "snapshot_side_rows", "greek_series", "cell_classes", "frame_vectors", "greeks_vectors",
    "book_key_duplicates", "level_flow_profile", "session_summary",
]


@pytest.fixture(scope="module")
def unreadable(spark, tmp_path_factory):
    # Made-up lines whose timestamps cannot be read.
    records = [dict(r, timestamp="not a time") for r in tiny_records()]
    return write_lines(spark, str(tmp_path_factory.mktemp("unreadable")), records)


@pytest.mark.parametrize("name", BOOK_JOBS)
def test_job_is_empty(spark, unreadable, name):
    assert getattr(jobs, name)(spark, unreadable).count() == 0


def test_summary_and_matrix_keep_their_one_row(spark, unreadable):
    s = jobs.book_summary(spark, unreadable).collect()
    assert [(r.n_rows, r.n_snapshots, r.n_strikes, r.min_strike, r.es_price) for r in s] == [(0, 0, 0, None, None)]
    m = jobs.depth_matrix(spark, unreadable).collect()
    assert len(m) == 1 and m[0].strikes == [] and m[0].matrix == [[]] * 14
    assert jobs.book_quarantine(spark, unreadable).count() == 8
    assert jobs.surface_matrix(spark, unreadable).count() == 0
