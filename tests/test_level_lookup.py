"""Looking up what rested at a level, against the book's cells and a plain search."""

from __future__ import annotations

import os

import pytest

from tickdepth.operators.runs import depth_at
from tickdepth.plans import jobs


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_history_holds_exactly_the_cells(spark, data_dir, folder):
    source = os.path.join(data_dir, folder)
    cells = jobs.book_cells(spark, source).select("snap_idx", "ts", "future_strike", "bid_depth", "ask_depth")
    instants = jobs.snapshot_axis(spark, source).select("snap_idx", "ts")
    levels = cells.select("future_strike").distinct()
    everywhere = instants.join(levels)  # a small sample: every level is asked for at every instant
    found = depth_at(everywhere, jobs.level_history(spark, source), "UTC").where("state is not null")
    got = {(r.snap_idx, r.future_strike, r.state.bid_depth, r.state.ask_depth) for r in found.collect()}
    assert got == {(r.snap_idx, r.future_strike, r.bid_depth, r.ask_depth) for r in cells.collect()}
