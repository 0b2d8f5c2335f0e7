"""What lasts at a price level: runs of one imbalance class, and the history of resting depth.

A run is the longest series of consecutive snapshots on one trading date in which
a level is present and keeps a state.  Within one state, the snapshot number less
the row's rank is the same for neighbours and differs between runs, so a window
over one level, date and state finds the runs; none of them holds more rows than
a day has snapshots.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickdepth.functions.columns import sign_class, venue_date


def _runs(cells: DataFrame, state: Sequence[str], session_tz: str) -> DataFrame:
    """One row per price level and run in which the ``state`` columns stay the same."""
    keys = ["future_strike", "session_date", *state]
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy("snap_idx"))
    return (
        cells.withColumn("session_date", venue_date(F.col("ts"), session_tz))
        .withColumn("__run", F.col("snap_idx") - rank)
        .groupBy(*keys, "__run")
        .agg(
            F.min("snap_idx").alias("start_snap_idx"),
            F.max("snap_idx").alias("end_snap_idx"),
            F.min("ts").alias("start_ts"),
            F.max("ts").alias("end_ts"),
            F.count(F.lit(1)).alias("n_snapshots"),
        )
        .drop("__run")
    )


def heavy_runs(cells: DataFrame, session_tz: str) -> DataFrame:
    """How long each price level stays bid-heavy or ask-heavy: one row per unbroken run."""
    classed = cells.select(
        "snap_idx", "ts", "future_strike", sign_class(F.col("imbalance"), "bid_heavy", "ask_heavy").alias("imbalance_class")
    )
    return _runs(classed, ["imbalance_class"], session_tz).select(
        "future_strike", "imbalance_class", "start_snap_idx", "end_snap_idx", "start_ts", "end_ts", "n_snapshots",
        ((F.unix_micros("end_ts") - F.unix_micros("start_ts")) / F.lit(1_000_000.0)).alias("seconds"),
    )


def level_history(cells: DataFrame, snapshots: DataFrame, session_tz: str) -> DataFrame:
    """What rested at each price level from when until when.

    A state holds from ``valid_from`` until just before ``valid_to``, the next
    snapshot on that trading date; without one, ``valid_to`` is NULL and the state
    holds until the date ends.
    """
    states = _runs(cells.select("snap_idx", "ts", "future_strike", "bid_depth", "ask_depth"), ["bid_depth", "ask_depth"], session_tz)
    following = snapshots.select(
        (F.col("snap_idx") - 1).alias("end_snap_idx"), F.col("ts").alias("valid_to"),
        venue_date(F.col("ts"), session_tz).alias("session_date"),
    )
    return states.join(following, ["end_snap_idx", "session_date"], "left").select(
        "future_strike", F.col("start_ts").alias("valid_from"), "valid_to", "bid_depth", "ask_depth", "n_snapshots"
    )


def depth_at(asked: DataFrame, history: DataFrame, session_tz: str) -> DataFrame:
    """Adds ``state`` to rows of ``future_strike`` and ``ts``: what rested there then, NULL if nothing is known.

    ``state`` is a struct of ``valid_from``, ``valid_to``, ``bid_depth`` and
    ``ask_depth`` of :func:`level_history`.  Questions and states of one level and
    trading date are put in time order, and each question takes the state before it.
    """
    fields = ("valid_from", "valid_to", "bid_depth", "ask_depth")
    states = history.select(
        "future_strike", F.col("valid_from").alias("ts"), F.struct(*fields).alias("state"), F.lit(0).alias("__asked")
    )
    rows = asked.select("future_strike", "ts", F.struct("*").alias("__row"), F.lit(1).alias("__asked"))
    before = Window.partitionBy("future_strike", "__date").orderBy("ts", "__asked")
    holds = F.col("state.valid_to").isNull() | (F.col("ts") < F.col("state.valid_to"))
    return (
        states.unionByName(rows, allowMissingColumns=True)
        .withColumn("__date", venue_date(F.col("ts"), session_tz))
        .withColumn("state", F.last("state", ignorenulls=True).over(before))
        .where("__asked = 1")
        .select("__row.*", F.when(holds, F.col("state")).alias("state"))
    )
