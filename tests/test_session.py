"""The workspace folder comes from the session's checkpoint setting."""

from __future__ import annotations

import pytest

from tickdepth.session import new_run_dir, workspace_dir, written_once


def test_workspace_is_the_checkpoint_folder(spark):
    found = workspace_dir(spark)
    assert found == spark.conf.get("spark.checkpoint.dir").rstrip("/")
    assert new_run_dir(spark, "x").startswith(found + "/x-")
    assert new_run_dir(spark, "x") != new_run_dir(spark, "x")


def test_a_table_is_written_once_for_all_sessions(spark):
    written = []

    def stopped(folder):
        raise RuntimeError("stopped while writing")  # made up for the test

    def write(folder):
        written.append(folder)
        spark.range(3).write.parquet(folder)

    key = ("input", 1)
    with pytest.raises(RuntimeError):
        written_once(spark, "once", key, stopped)
    assert written_once(spark, "once", key, write) == written_once(spark, "once", key, write) == written[0]
    assert written_once(spark, "once", ("input", 2), write) == written[1]


def test_sessions_that_write_at_once_all_find_a_whole_table(spark):
    """The inner call stands for another session that finishes while the outer one still writes."""
    key = ("input", 3)

    def write(folder):
        spark.range(3).write.parquet(folder)

    def write_late(folder):
        write(folder)
        inner.append(written_once(spark, "once", key, write))

    inner = []
    outer = written_once(spark, "once", key, write_late)
    for folder in (outer, inner[0], written_once(spark, "once", key, write)):
        assert spark.read.parquet(folder).count() == 3
