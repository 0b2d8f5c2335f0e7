"""Plan properties: no Python in the hot path, and frame jobs prune the book scan."""

from __future__ import annotations

import os

import pytest

from tickdepth.operators.ingest import line_runs, number_by_runs
from tickdepth.plans import jobs

FRAME_JOBS = ["book_frames", "greeks_profile", "depth_heatmaps", "deep_orders", "book_at_frame", "depth_matrix"]
ALL_JOBS = FRAME_JOBS + ["flow_series", "book_cells", "level_totals", "greeks_all_snapshots", "repeated_lines"]


def computed(spark, name: str, source: str):
    """The result of a job as it is computed, not as it is read back where the job keeps it."""
    job = getattr(jobs, name)
    return getattr(job, "__wrapped__", job)(spark, source)


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", ALL_JOBS)
def test_no_python_udf(spark, data_dir, name):
    text = plan_text(computed(spark, name, os.path.join(data_dir, "sf0.001")))
    assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text and "FlatMapGroupsInPandas" not in text


@pytest.mark.parametrize("name", FRAME_JOBS)
def test_frame_jobs_push_snapshot_filter_to_scan(spark, data_dir, name):
    text = plan_text(computed(spark, name, os.path.join(data_dir, "sf0.001")))
    pushed = text.split("PushedFilters: [")
    assert any("EqualTo(snap_idx" in part.split("]", 1)[0] or "In(snap_idx" in part.split("]", 1)[0] for part in pushed[1:])
    pruned = text.split("PartitionFilters: [")
    assert any("snap_block" in part.split("]", 1)[0] for part in pruned[1:])


def test_numbering_by_runs_never_moves_the_lines(spark):
    """The runs go to the lines even where Spark, left to choose, would move and sort both."""
    lines = spark.createDataFrame([("a.csv", n, "text") for n in range(2, 50)], "file_name string, line_no bigint, side string")
    setting = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "-1")
    try:
        text = plan_text(number_by_runs(lines, line_runs(lines.select("file_name", "line_no"))))
    finally:
        spark.conf.set(setting, before)
    joins = [line for line in text.splitlines() if "Join " in line]
    assert "BroadcastHashJoin" in joins[0]


def test_snapshot_predicate_keeps_exactly_the_listed_snapshots(spark):
    from tickdepth.sources.book_store import snapshot_predicate
    df = spark.range(0, 500).withColumnRenamed("id", "snap_idx")
    for snaps in ([], [3], list(range(0, 500, 7)), [499, 0, 250, 250]):
        got = sorted(r.snap_idx for r in df.where(snapshot_predicate(snaps)).collect())
        assert got == sorted(set(snaps))


@pytest.mark.parametrize("name", ["flow_series", "book_cells", "greeks_all_snapshots", "level_totals",
                                  "book_key_duplicates", "level_flow_profile", "deep_orders", "price_series"])
def test_aggregations_combine_before_the_shuffle(spark, data_dir, name):
    """Partial aggregation below each exchange: a hot snapshot or level never lands in one task whole."""
    text = plan_text(computed(spark, name, os.path.join(data_dir, "sf0.001")))
    assert "partial_" in text


def _unpartitioned_windows(df) -> list[str]:
    """Window nodes whose spec starts with a sort key, that is, with no partition key."""
    import re

    found = []
    for line in plan_text(df).splitlines():
        for spec in re.findall(r"windowspecdefinition\(([^,)]*)", line):
            if " ASC " in spec + " " or " DESC " in spec + " ":
                found.append(line)
    return found


def test_unpartitioned_windows_only_rank_bucket_totals(spark, data_dir):
    from tickdepth.operators import axes, ingest
    from tickdepth.sources.capture import read_capture_lines

    source = os.path.join(data_dir, "sf0.001")
    lines = read_capture_lines(spark, os.path.join(source, "book_lines.parquet"))
    plans = [
        ingest.classify_lines(lines),
        axes.snapshot_axis(ingest.line_checks(lines).where("reason IS NULL").select("ts"), "UTC"),
        computed(spark, "flow_series", source),
        jobs.strike_axis(spark, source),
        jobs.frame_signals(spark, source),
    ]
    found = [w for df in plans for w in _unpartitioned_windows(df)]
    assert found, "expected the bucket-offset windows"
    assert all(any(b in w for b in ("__blk", "__slice", "__block")) for w in found), found
