"""The axes every result is laid out on: snapshots, price levels and frames.

A snapshot is all book rows with one instant.  Snapshots are numbered from 0
in time order; gaps in time do not matter.  Frames are every ``step``-th
snapshot, ``step = max(1, n // target)``, so that a long session still gives
a bounded number of frames (fewer than ``2 * target``).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickdepth.operators.ordering import dense_index
from tickdepth.schema import VENUE_TZ

# Width of the time slices used to rank snapshots, in microseconds.
SNAPSHOT_BUCKET_MICROS = 1_000_000

DEFAULT_TARGET = 80


def snapshot_label(ts: Column, session_tz: str, tz: str = VENUE_TZ) -> Column:
    """Short time label: 'ss.SSSSSS', or ' HH:mm:ss' on a whole second, in ``tz``."""
    local = F.convert_timezone(F.lit(session_tz), F.lit(tz), ts.cast("timestamp_ntz"))
    whole = F.date_format(local, "SSSSSS") == F.lit("000000")
    return F.when(whole, F.concat(F.lit(" "), F.date_format(local, "HH:mm:ss"))).otherwise(
        F.date_format(local, "ss.SSSSSS")
    )


def instant_counts(book: DataFrame) -> DataFrame:
    """One row per distinct ``ts`` with the number of book rows that carry it."""
    return book.groupBy("ts").agg(F.count(F.lit(1)).cast("bigint").alias("n_rows"))


def rank_instants(instants: DataFrame, session_tz: str, bucket_micros: int = SNAPSHOT_BUCKET_MICROS) -> DataFrame:
    """The snapshot axis from per-instant counts: snap_idx, ts, label, n_rows.

    The counts are read twice (bucket totals and ranking), so pass a stored
    table when they are expensive to compute.
    """
    ranked = dense_index(
        instants.withColumn("__slice", F.floor(F.unix_micros("ts") / F.lit(bucket_micros))),
        ["ts"],
        ["__slice"],
        "snap_idx",
    )
    return ranked.select(
        F.col("snap_idx").cast("bigint").alias("snap_idx"),
        "ts",
        snapshot_label(F.col("ts"), session_tz).alias("label"),
        F.col("n_rows").cast("bigint").alias("n_rows"),
    )


def snapshot_axis(book: DataFrame, session_tz: str, bucket_micros: int = SNAPSHOT_BUCKET_MICROS) -> DataFrame:
    """One row per distinct ``ts``: snap_idx, ts, label, n_rows."""
    return rank_instants(instant_counts(book), session_tz, bucket_micros)


def strike_axis(book: DataFrame) -> DataFrame:
    """One row per distinct future_strike: strike_idx, future_strike, n_rows."""
    per_level = book.groupBy("future_strike").agg(F.count(F.lit(1)).alias("n_rows"))
    ranked = dense_index(
        per_level.withColumn("__slice", F.floor("future_strike")),
        ["future_strike"],
        ["__slice"],
        "strike_idx",
    )
    return ranked.select(
        F.col("strike_idx").cast("bigint").alias("strike_idx"),
        "future_strike",
        F.col("n_rows").cast("bigint").alias("n_rows"),
    )


def frame_step(n_snapshots: int, target: int | None) -> int:
    """The sampling stride for ``n_snapshots`` snapshots; 1 keeps every snapshot."""
    if target is None:
        return 1
    return max(1, n_snapshots // target)


def frame_axis(snapshots: DataFrame, target: int | None = DEFAULT_TARGET) -> DataFrame:
    """Sampled snapshots: frame, snap_idx, ts, label, step.

    The stride comes from the snapshot count as a scalar subquery, so the
    plan stays declarative and nothing passes through the driver.
    """
    if target is None:
        sized = snapshots.withColumn("step", F.lit(1).cast("bigint"))
    else:
        n = snapshots.select(F.count(F.lit(1))).scalar()
        sized = snapshots.withColumn(
            "step", F.greatest(F.lit(1), F.floor(n / F.lit(target))).cast("bigint")
        )
    return sized.where(F.col("snap_idx") % F.col("step") == 0).select(
        (F.col("snap_idx") / F.col("step")).cast("bigint").alias("frame"),
        "snap_idx",
        "ts",
        "label",
        "step",
    )


def frame_snapshots(n_snapshots: int, target: int | None, frames=None) -> list[int] | None:
    """The snap_idx values of the chosen frames, or None for every snapshot.

    ``frames`` narrows the choice to some frame numbers (a slider position, the
    first frames of a surface).  The list has fewer than ``2 * target``
    entries; it lets a scan of the stored book skip the other snapshots.
    """
    step = frame_step(n_snapshots, target)
    if target is None and frames is None:
        return None
    if frames is None:
        return list(range(0, n_snapshots, step))
    return [f * step for f in frames if 0 <= f * step < n_snapshots]
