"""Feed streams give the same final tables whatever the trigger sizes or restarts."""

from __future__ import annotations

import os

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.compare import diff, duckdb_rows, spark_rows
from tickdepth.plans import jobs
from tickdepth.streaming import feed
from tickdepth.streaming import sql as feed_sql

PARTS = 4


@pytest.fixture(scope="module")
def feed_parts(data_dir, tmp_path_factory):
    """The sf0.01 feed cut into files by receipt order, oldest file first."""
    source = os.path.join(data_dir, "sf0.01")
    table = pq.read_table(os.path.join(source, "book_feed.parquet"))
    table = table.take(pc.sort_indices(table, sort_keys=[("seq", "ascending")]))
    folder = tmp_path_factory.mktemp("feed_parts")
    step = (table.num_rows + PARTS - 1) // PARTS
    paths = []
    for i in range(PARTS):
        path = os.path.join(folder, f"part-{i}.parquet")
        pq.write_table(table.slice(i * step, step), path)
        paths.append(path)
    return source, str(folder), paths


def _stage(paths, count, target_dir):
    """Makes the first ``count`` part files visible in ``target_dir`` in receipt order."""
    os.makedirs(target_dir, exist_ok=True)
    for i, path in enumerate(paths[:count]):
        link = os.path.join(target_dir, os.path.basename(path))
        if not os.path.exists(link):
            os.symlink(path, link)
            os.utime(link, (1_000_000 + i, 1_000_000 + i), follow_symlinks=False)


def test_ingest_survives_restart(spark, feed_parts, scratch_dir):
    source, _, paths = feed_parts
    live = os.path.join(scratch_dir, "live")
    out = os.path.join(scratch_dir, "out")
    for visible in (2, PARTS):
        _stage(paths, visible, live)
        records = feed.feed_stream(spark, live, max_files_per_trigger=1)
        feed.run_ingest(records, f"{out}/messages", f"{out}/_checkpoint")
    table = feed.messages_table(spark, f"{out}/messages")
    columns, want = duckdb_rows(feed_sql.expected_sql("feed_ingest_stream"), source)
    got = spark_rows(table)
    assert table.columns == columns
    assert got == want, diff(got, want)


@pytest.mark.parametrize("order", [(0, 1, 2, 3), (3, 0, 2, 1)])
def test_files_in_any_order_give_the_tables_of_one_trigger(spark, feed_parts, scratch_dir, order):
    """With a restart in between; each snapshot and late message is there once."""
    source, _, paths = feed_parts
    live = os.path.join(scratch_dir, "live")
    out = os.path.join(scratch_dir, "out")
    for visible in (1, 3, PARTS):
        _stage([paths[i] for i in order], visible, live)
        records = feed.feed_stream(spark, live, max_files_per_trigger=1)
        feed.run_snapshots(records, out, f"{out}/_checkpoint")
    for name, table, read in (
        ("feed_flow_stream", "flow", feed.flow_table),
        ("feed_book_cells_stream", "cells", feed.cells_table),
        ("feed_late_rows", "late", feed.late_table),
    ):
        found = read(spark, f"{out}/{table}")
        columns, want = duckdb_rows(feed_sql.expected_sql(name), source)
        assert found.columns == columns
        got = spark_rows(found)
        assert got == want, diff(got, want)


@pytest.mark.parametrize("order", [(0, 1, 2, 3), (2, 3, 0, 1)])
def test_standing_walls_in_any_order_of_files(spark, feed_parts, scratch_dir, order):
    source, _, paths = feed_parts
    live, out = os.path.join(scratch_dir, "live"), os.path.join(scratch_dir, "out")
    for visible in (3, PARTS):
        _stage([paths[i] for i in order], visible, live)
        feed.run_standing_walls(feed.feed_stream(spark, live, max_files_per_trigger=1), out, f"{out}/_checkpoint")
    columns, want = duckdb_rows(feed_sql.expected_sql("standing_walls"), source)
    found = feed.standing_table(spark, f"{out}/standing")
    got = spark_rows(found)
    assert found.columns == columns
    assert got == want and want, diff(got, want)


def test_an_earlier_copy_on_time_takes_back_a_late_message(spark, feed_parts, scratch_dir):
    """Made-up receipts: the file with the first copy lands after the one with a late copy."""
    _, _, paths = feed_parts
    record = spark.read.schema(feed.FEED_RECORD_SCHEMA).parquet(paths[0]).limit(1)
    live, out = os.path.join(scratch_dir, "live"), os.path.join(scratch_dir, "out")
    for number, (seq, seconds) in enumerate([(8, 500), (2, 1)]):
        received = F.col("ts") + F.make_dt_interval(secs=F.lit(seconds))
        copy = record.withColumns({"seq": F.lit(seq).cast("long"), "msg_id": F.lit(1).cast("long"), "recv_ts": received})
        copy.coalesce(1).write.parquet(os.path.join(live, f"n={number}"))
        feed.run_snapshots(feed.feed_stream(spark, f"{live}/*"), out, f"{out}/_checkpoint")
        counts = feed.late_table(spark, f"{out}/late").count(), feed.flow_table(spark, f"{out}/flow").count()
        assert counts == ((1, 0), (0, 1))[number]


def test_snapshots_close_to_the_microsecond(spark, feed_parts, scratch_dir):
    """Made-up receipts: only the newest receipt time closes snapshots, in one trigger or several."""
    _, _, paths = feed_parts
    record = spark.read.schema(feed.FEED_RECORD_SCHEMA).parquet(paths[0]).limit(1)
    start = 1_770_000_000_000_000
    minute = 60_000_000
    # (instant, receipt) in microseconds after the start; the last record's instant lies ahead of its receipt.
    times = [(0, 5), (200, 300), (201, 300), (0, minute), (10 * minute, minute + 200)]
    live = os.path.join(scratch_dir, "live")
    for seq, (instant, receipt) in enumerate(times):
        made_up = record.withColumns({
            "seq": F.lit(seq).cast("long"), "msg_id": F.lit(seq).cast("long"),
            "ts": F.timestamp_micros(F.lit(start + instant)), "recv_ts": F.timestamp_micros(F.lit(start + receipt)),
        })
        made_up.coalesce(1).write.parquet(os.path.join(live, f"n={seq}"))
    for per_trigger in (None, 4):
        out = os.path.join(scratch_dir, f"out-{per_trigger}")
        records = feed.feed_stream(spark, f"{live}/*", max_files_per_trigger=per_trigger)
        feed.run_snapshots(records, out, f"{out}/_checkpoint")
        closed = feed.flow_table(spark, f"{out}/flow").select(F.unix_micros("ts") - start, "n_rows").collect()
        assert sorted(map(tuple, closed)) == [(0, 2), (200, 1)]


def test_tables_read_empty_before_any_row(spark, scratch_dir):
    for read in (feed.messages_table, feed.flow_table, feed.cells_table):
        assert read(spark, os.path.join(scratch_dir, "never-written")).count() == 0


def test_copies_far_apart_and_out_of_order_are_one_message(spark, feed_parts, scratch_dir):
    """The lowest seq wins however late a copy comes, in one trigger or one per file."""
    _, _, paths = feed_parts
    record = spark.read.schema(feed.FEED_RECORD_SCHEMA).parquet(paths[0]).limit(1)
    live = os.path.join(scratch_dir, "live")
    for number, (seq, msg_id, seconds) in enumerate([(5, 1, 0), (9, 1, 400), (1, 1, 4000), (7, 2, 90)]):
        received = F.col("ts") + F.make_dt_interval(secs=F.lit(seconds))
        copy = record.withColumns({"seq": F.lit(seq).cast("long"), "msg_id": F.lit(msg_id).cast("long"), "recv_ts": received})
        copy.coalesce(1).write.parquet(os.path.join(live, f"n={number}"))
    for per_trigger in (None, 1):
        out = os.path.join(scratch_dir, f"out-{per_trigger}")
        records = feed.feed_stream(spark, f"{live}/*", max_files_per_trigger=per_trigger)
        feed.run_ingest(records, f"{out}/messages", f"{out}/_checkpoint")
        messages = feed.messages_table(spark, f"{out}/messages")
        assert sorted((m.msg_id, m.seq) for m in messages.collect()) == [(1, 1), (2, 7)]
        for delay, late in ((100, {1}), (5000, set())):
            closed = f"{out}/closed-{delay}"
            records = feed.feed_stream(spark, f"{live}/*", max_files_per_trigger=per_trigger)
            feed.run_snapshots(records, closed, f"{closed}/_checkpoint", delay)
            assert {m.msg_id for m in feed.late_table(spark, f"{closed}/late").collect()} == late


class _CrashAfterWrite(feed.FeedIngest):
    """Writes a batch, then fails before the stream can commit it."""

    def __call__(self, batch, batch_id):
        super().__call__(batch, batch_id)
        if batch_id == 1:
            raise RuntimeError("stopped after writing batch 1")  # made up for the test


def test_batch_replayed_after_a_crash_is_written_once(spark, feed_parts, scratch_dir):
    source, _, paths = feed_parts
    live = os.path.join(scratch_dir, "live")
    out = os.path.join(scratch_dir, "out")
    _stage(paths, PARTS, live)
    crashing = (
        feed.feed_stream(spark, live, max_files_per_trigger=1).writeStream
        .foreachBatch(_CrashAfterWrite(f"{out}/messages"))
        .option("checkpointLocation", f"{out}/_checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    with pytest.raises(Exception):
        crashing.awaitTermination()
    feed.run_ingest(feed.feed_stream(spark, live, max_files_per_trigger=1),
                    f"{out}/messages", f"{out}/_checkpoint")
    columns, want = duckdb_rows(feed_sql.expected_sql("feed_ingest_stream"), source)
    got = spark_rows(feed.messages_table(spark, f"{out}/messages"))
    assert got == want, diff(got, want)


@pytest.mark.parametrize("min_gap", [0.5, 7.0])
def test_feed_gaps_match_brute_force(spark, min_gap):
    import datetime as dt
    import random

    rnd = random.Random(5)
    start = dt.datetime(2026, 3, 9, 14, 30, tzinfo=dt.timezone.utc)
    # Made-up receipt times: bursts and pauses over two sessions.
    times = sorted(start + dt.timedelta(days=rnd.choice([0, 1]), microseconds=rnd.randrange(0, 600_000_000))
                   for _ in range(150))
    msgs = spark.createDataFrame([(t,) for t in times], "recv_ts timestamp")
    got = {(r.gap_start, r.gap_end) for r in feed.feed_gaps(msgs, "UTC", min_gap).collect()}
    naive = [t.astimezone(dt.timezone.utc).replace(tzinfo=None) for t in times]
    want = {(a, b) for a, b in zip(naive, naive[1:])
            if a.date() == b.date() and (b - a).total_seconds() > min_gap}
    assert got == want and want


def test_stream_starts_on_an_empty_folder(spark, scratch_dir):
    live = os.path.join(scratch_dir, "empty")
    os.makedirs(live)
    out = os.path.join(scratch_dir, "out")
    feed.run_snapshots(feed.feed_stream(spark, live), out, f"{out}/_checkpoint")
    assert feed.flow_table(spark, f"{out}/flow").count() == 0


def test_feed_jobs_go_on_in_a_later_session(spark, feed_parts, scratch_dir, monkeypatch):
    """New files of a feed folder appear in the next call, and a new session resumes from the checkpoint."""
    source, _, paths = feed_parts
    live = os.path.join(scratch_dir, "book_feed.parquet")
    for visible in (2, PARTS):
        _stage(paths, visible, live)
        monkeypatch.setattr(jobs, "_feed_runs", set())  # as in a new session
        for name in ("feed_ingest_stream", "feed_flow_stream"):
            got = spark_rows(getattr(jobs, name)(spark, scratch_dir))
            assert got
    for name in ("feed_ingest_stream", "feed_flow_stream"):
        want = duckdb_rows(feed_sql.expected_sql(name), source)[1]
        got = spark_rows(getattr(jobs, name)(spark, scratch_dir))
        assert got == want, diff(got, want)
    # Two batches in one table: the second session did not start over.
    files = jobs.feed_flow_stream(spark, scratch_dir).inputFiles()
    assert {file.split("batch=")[1].split("/")[0] for file in files} == {"0", "1"}
