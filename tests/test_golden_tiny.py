"""Hand-worked results on the eight-row golden case."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tests.tiny import tiny_records, write_lines
from tickdepth.plans import jobs


@pytest.fixture(scope="module")
def tiny(spark, tmp_path_factory):
    return write_lines(spark, str(tmp_path_factory.mktemp("tiny")), tiny_records())


def by(df, *keys):
    return {tuple(r[k] for k in keys): r for r in df.collect()}


def test_book_rows_depth_and_snapshots(spark, tiny):
    rows = jobs.book_ingest(spark, tiny).orderBy("row_id").collect()
    assert [r.total_depth for r in rows] == [3, 4, 15, 102, 3, 8, 4, 9]
    snaps = by(jobs.snapshot_axis(spark, tiny), "ts")
    assert [snaps[(r.ts,)].snap_idx for r in rows] == [1, 0, 0, 0, 0, 1, 1, 2]
    assert [r.label for r in jobs.snapshot_axis(spark, tiny).orderBy("snap_idx").collect()] == [
        "00.250000", "00.500000", " 09:30:01"]
    assert rows[1].mbo[1] == 0.0 and rows[4].mbo[1] == 0.0 and rows[1].mbo[7] == 0.0


def test_summary(spark, tiny):
    s = jobs.book_summary(spark, tiny).collect()[0]
    assert (s.n_rows, s.n_snapshots, s.n_strikes, s.min_strike, s.max_strike) == (8, 3, 3, 5300.0, 5300.5)
    assert (s.es_price, s.spx_price) == ("5300.50", "5281.50")


def test_book_frames(spark, tiny):
    got = by(jobs.book_frames(spark, tiny), "snap_idx", "future_strike")
    want = {
        (0, 5300.0): (102, 3, 99, 1), (0, 5300.25): (0, 4, -4, -2), (0, 5300.5): (0, 0, 0, 0),
        (1, 5300.0): (3, 8, -5, None), (1, 5300.25): (0, 0, 0, 0), (1, 5300.5): (0, 4, -4, -7),
        (2, 5300.0): (0, 0, 0, 0), (2, 5300.25): (9, 0, 9, None), (2, 5300.5): (0, 0, 0, 0),
    }
    assert {k: (r.bid_depth, r.ask_depth, r.imbalance, r.avg_pull_stack) for k, r in got.items()} == want
    assert all(r.frame == r.snap_idx for r in got.values())


def test_flow_series(spark, tiny):
    got = [tuple(r) for r in jobs.flow_series(spark, tiny).orderBy("snap_idx").select(
        "net_pull_stack", "mean_pull_stack", "total_ask_depth", "total_bid_depth", "es_price",
        F.round("imbalance_ratio", 6), "cum_flow").collect()]
    assert got == [
        (1, 0.25, 7, 117, 530025, 0.887097, 1),
        (-3, -1.5, 12, 3, 530050, -0.6, -2),
        (0, None, 0, 0, 530100, 0.0, -2),
    ]


def test_greeks_profile_and_surface(spark, tiny):
    prof = by(jobs.greeks_profile(spark, tiny), "snap_idx", "spx_strike")
    assert {k: (r.call_delta, r.call_gamma, r.spot) for k, r in prof.items()} == {
        (0, 5280.0): (0.5, 0.5, 5280.5), (0, 5285.0): (0.375, 0.125, 5280.5),
        (1, 5280.0): (0.625, 0.25, 5281.5), (1, 5290.0): (0.25, 0.375, 5281.5),
        (2, 5285.0): (None, 0.25, 5282.0),
    }
    mat = by(jobs.surface_matrix(spark, tiny), "greek")
    delta = mat[("call_delta",)]
    assert delta.axis == [5280.0, 5285.0]
    assert delta["values"] == [[0.5, 0.375], [0.625, 0.25], [None]]
    surf = jobs.greek_surface(spark, tiny).where(F.col("greek") == "call_delta")
    moved = surf.where(~F.col("axis_strike").eqNullSafe(F.col("spx_strike"))).select("frame", "pos").collect()
    assert sorted(tuple(r) for r in moved) == [(1, 1), (2, 0)]


def test_depth(spark, tiny):
    assert jobs.depth_levels(spark, tiny).count() == 98
    m = jobs.depth_matrix(spark, tiny, 0, "Bid").collect()[0]
    assert m.strikes == [5300.0, 5300.0]
    assert m.matrix[0] == [10.0, 1.0] and m.matrix[1] == [5.0, 1.0] and m.matrix[7] == [0.0, 100.0]
    assert all(m.matrix[i] == [0.0, 0.0] for i in range(14) if i not in (0, 1, 7))
    for side in ("Ask", "Bid"):
        empty = jobs.depth_matrix(spark, tiny, 2, side).collect()[0]
        assert empty.strikes == [] and empty.matrix == [[]] * 14
    heat = by(jobs.depth_heatmaps(spark, tiny), "frame", "side")
    assert len(heat) == 6 and heat[(2, "Ask")].strikes == []


def test_signals(spark, tiny):
    flips = {(r.snap_idx, r.future_strike) for r in jobs.imbalance_flips(spark, tiny).collect()}
    assert flips == {(1, 5300.0), (2, 5300.25)}
    assert {r.frame: r.atm_strike for r in jobs.atm_strike(spark, tiny).collect()} == {0: 5280.0, 1: 5280.0}
    assert {r.frame: r.spx_strike for r in jobs.gamma_peaks(spark, tiny).collect()} == {0: 5280.0, 1: 5290.0, 2: 5285.0}
    assert {r.frame: (r.vanna_below, r.vanna_above) for r in jobs.vanna_by_zone(spark, tiny).collect()} == {
        0: (0.0, 0.125), 1: (0.0, 0.375)}
    deep = [tuple(r) for r in jobs.deep_orders(spark, tiny).collect()]
    assert deep == [(0, 0, "Bid", 5300.0, 8, 100.0)]
    pulled = [tuple(r) for r in jobs.pulled_orders(spark, tiny).collect()]
    assert pulled == [(0, 0, "Bid", 5300.0, 8, 100.0, 1)]


def test_cell_classes_zero_and_null(spark, tiny):
    got = by(jobs.cell_classes(spark, tiny), "frame", "future_strike")
    assert (got[(0, 5300.5)].imbalance_class, got[(0, 5300.5)].flow_class) == ("bid_heavy", "stacking")
    assert got[(1, 5300.0)].flow_class == "pulling"
