"""Shifts, curves and quantiles against plain Python on whole sample tables and on made-up rows."""

from __future__ import annotations

import os
from collections import defaultdict
from zoneinfo import ZoneInfo

import numpy as np
import pytest

from tickdepth.operators import curves, shifts
from tickdepth.plans import jobs
from tickdepth.schema import PROFILE_GREEKS

VENUE = ZoneInfo("America/New_York")
UTC = ZoneInfo("UTC")


def _date(ts):
    return ts.replace(tzinfo=UTC).astimezone(VENUE).date()


def _expected_shifts(rows, drift, limit):
    """The same sums, snapshot by snapshot, for rows of (snap_idx, ts, flow)."""
    found = []
    by_date = defaultdict(list)
    for snap, ts, flow in sorted(rows):
        by_date[_date(ts)].append((snap, ts, flow))
    for day in by_date.values():
        flows = np.array([flow for _, _, flow in day])
        if flows.min() == flows.max():
            continue
        z = (flows - flows.mean()) / flows.std()
        for name, sign in (("up", 1), ("down", -1)):
            total, run = 0.0, []
            for (snap, ts, _), value in [*zip(day, z, strict=True), ((None, None, None), None)]:
                total = 0.0 if value is None else max(0.0, total + sign * value - drift)
                if total > 1e-12:
                    run.append((snap, ts, total))
                    continue
                over = [one for one in run if one[2] > limit]
                if over:
                    found.append((name, *run[0][:2], *over[0][:2], run[-1][0], round(max(one[2] for one in run), 6)))
                run = []
    return sorted(found)


@pytest.mark.parametrize("folder,limit", [("sf0.1", 4.0), ("sf0.001", 1.0), ("odd", 1.0)])
def test_flow_shifts(spark, data_dir, folder, limit):
    source = os.path.join(data_dir, folder)
    series = jobs.flow_series(spark, source).select("snap_idx", "ts", "net_pull_stack").collect()
    expected = _expected_shifts([tuple(row) for row in series], 0.5, limit)
    got = jobs.flow_shifts(spark, source, limit=limit).collect()
    assert sorted((*row[:6], round(row.peak, 6)) for row in got) == expected and expected


def test_equal_flows_are_no_shift(spark):
    rows = spark.sql("select id as snap_idx, timestamp'2026-03-09 15:00:00' + make_dt_interval(0, 0, 0, id) as ts, 0.1D as net_pull_stack from range(40)")
    assert shifts.flow_shifts(rows, "UTC", limit=0).count() == 0


@pytest.mark.parametrize("folder,degree", [("sf0.01", 3), ("odd", 3), ("sf0.01", 5)])
def test_greek_curve_fit(spark, data_dir, folder, degree):
    source = os.path.join(data_dir, folder)
    points = defaultdict(list)
    for row in jobs.greeks_all_snapshots(spark, source).collect():
        for greek in PROFILE_GREEKS:
            if row.spx_strike is not None and row[greek] is not None:
                points[row.snap_idx, greek].append((row.spx_strike, row[greek]))
    expected = {}
    for (snap, greek), curve in points.items():
        x, y = np.array(curve).T
        if len(x) < degree + 3:
            continue
        fitted = np.polynomial.Polynomial.fit(x, y, degree)(x)
        apart = np.abs(y - fitted)
        rms = np.sqrt((apart**2).mean())
        for i in np.flatnonzero((apart > 2 * rms) & (apart > 1e-6 * np.abs(y).max())):
            expected[snap, greek, x[i]] = (y[i], fitted[i], rms)
    got = {tuple(row)[:3]: tuple(row)[3:] for row in jobs.greek_curve_fit(spark, source, degree).collect()}
    assert got.keys() == expected.keys() and expected
    for key, values in expected.items():
        assert np.allclose(got[key], values, rtol=1e-7, atol=1e-12)


def test_points_on_a_curve_are_no_strays(spark):
    columns = ", ".join(f"5000000D + id * id * id AS {greek}" for greek in PROFILE_GREEKS)
    rows = spark.sql(f"select 0L as snap_idx, 5200D + 5 * id as spx_strike, {columns} from range(30)")
    assert curves.greek_curve_fit(rows, k=0).count() == 0


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_size_quantiles(spark, data_dir, folder):
    source = os.path.join(data_dir, folder)
    instants = {row.snap_idx: row.ts for row in jobs.snapshot_axis(spark, source).collect()}
    sizes = defaultdict(list)
    for row in jobs.depth_levels(spark, source).where("size > 0").collect():
        sizes[_date(instants[row.snap_idx]), row.side, row.level].append(row["size"])
    shares = (0.5, 0.9, 0.99)
    got = {tuple(row)[:4]: (row.n_sizes, row["size"]) for row in jobs.size_quantiles(spark, source).collect()}
    assert got.keys() == {(*group, share) for group in sizes for share in shares}
    for (*group, share), (n, size) in got.items():
        own = np.array(sizes[tuple(group)])
        assert n == len(own) and size in own
        assert (own < size).mean() <= share + 0.005 and (own <= size).mean() >= share - 0.005
    assert all(got[(*group, 0.5)][1] <= got[(*group, 0.9)][1] <= got[(*group, 0.99)][1] for group in sizes)


def test_equal_fractional_flows_are_no_burst(spark):
    """Made-up flows: the mean of twenty times 0.1 isn't exactly 0.1; the last flow differs."""
    from tickdepth.operators.flow import flow_bursts

    book = spark.sql(
        "select id as snap_idx, timestamp_seconds(id) as ts, if(id = 49, 0.2D, 0.1D) as pull_stack from range(50)"
    )
    for block in (16, 1 << 16):
        found = flow_bursts(book, window=20, block=block).where("burst").collect()
        assert [row.snap_idx for row in found] == [49]
