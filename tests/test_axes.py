"""Stride sampling of snapshots into frames, at its boundaries."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tickdepth.operators.axes import frame_axis, frame_snapshots, frame_step


@pytest.mark.parametrize("n,step,frames,last", [
    (1, 1, 1, 0), (79, 1, 79, 78), (159, 1, 159, 158), (160, 2, 80, 158), (456, 5, 92, 455), (720, 9, 80, 711),
])
def test_stride_boundaries(spark, n, step, frames, last):
    snapshots = spark.range(n).select(
        F.col("id").alias("snap_idx"), F.timestamp_seconds(F.col("id")).alias("ts"), F.lit("x").alias("label")
    )
    got = frame_axis(snapshots, 80).collect()
    assert frame_step(n, 80) == step and len(got) == frames
    assert max(r.snap_idx for r in got) == last and {r.step for r in got} == {step}
    assert sorted(r.snap_idx for r in got) == frame_snapshots(n, 80)
    assert min(40, frames) == len([r for r in got if r.frame < 40])


def test_every_snapshot_without_target(spark):
    snapshots = spark.range(7).select(F.col("id").alias("snap_idx"), F.timestamp_seconds("id").alias("ts"), F.lit("x").alias("label"))
    assert [r.frame for r in frame_axis(snapshots, None).orderBy("frame").collect()] == list(range(7))
    assert frame_snapshots(7, None) is None and frame_snapshots(7, None, [2, 9]) == [2]
    assert frame_snapshots(456, 80, [1, 91, 92, -1]) == [5, 455]
