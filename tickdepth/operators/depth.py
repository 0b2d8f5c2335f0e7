"""The 14-level depth ladder: long rows, level totals, heatmaps and large orders."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickdepth.functions.columns import level_label, venue_date
from tickdepth.schema import ASK, BID, LEVELS

SIDES = (ASK, BID)

HEATMAP_COLUMNS = ("side", "strikes", "matrix")


def _exact_sides(book: DataFrame) -> DataFrame:
    return book.where(F.col("side").isin(*SIDES))


def depth_levels(book: DataFrame) -> DataFrame:
    """Each 'Ask' or 'Bid' row unfolded into 14 (level, size) rows, zeros included."""
    return _exact_sides(book).select(
        "row_id", "snap_idx", "side", "future_strike", F.posexplode("mbo").alias("__pos", "size")
    ).select(
        "row_id", "snap_idx", "side", "future_strike",
        (F.col("__pos") + 1).cast("int").alias("level"),
        level_label(F.col("__pos") + 1).alias("level_label"),
        "size",
    )


def level_totals(book: DataFrame) -> DataFrame:
    """Total size per snapshot, exact side and level.

    The 14 sums are taken per (snapshot, side) before anything is unfolded,
    so the shuffle carries one partial row per group instead of 14 per book row.
    """
    sums = _exact_sides(book).groupBy("snap_idx", "side").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.array(*[F.sum(F.col("mbo")[i]) for i in range(LEVELS)]).alias("__totals"),
    )
    return sums.select(
        "snap_idx", "side", "n_rows", F.posexplode("__totals").alias("__pos", "total_size")
    ).select(
        "snap_idx", "side", (F.col("__pos") + 1).cast("int").alias("level"), "total_size",
        F.col("n_rows").cast("bigint").alias("n_rows"),
    )


def _ladder(rows: Column) -> tuple[Column, Column]:
    """(strikes, matrix) from rows sorted by (future_strike, row_id)."""
    strikes = F.transform(rows, lambda r: r["future_strike"])
    matrix = F.transform(
        F.sequence(F.lit(0), F.lit(LEVELS - 1)), lambda lv: F.transform(rows, lambda r: r["mbo"][lv])
    )
    return strikes, matrix


def _sorted_rows() -> Column:
    return F.array_sort(F.collect_list(F.struct("future_strike", "row_id", "mbo")))


def heatmaps_by_snapshot(book: DataFrame) -> DataFrame:
    """Per snapshot, one row for 'Ask' and one for 'Bid': strikes and the 14 x N size matrix.

    One aggregation per snapshot gathers each side's rows separately; a side
    without rows gathers an empty list, so it still gives its row, with
    empty arrays, and no join against the snapshot axis is needed (every
    snapshot has book rows).  A snapshot's rows are bounded by the width of
    the ladder.
    """
    def side_rows(side: str) -> Column:
        kept = F.when(F.col("side") == side, F.struct("future_strike", "row_id", "mbo"))
        return F.array_sort(F.collect_list(kept))

    grouped = book.groupBy("snap_idx").agg(*[side_rows(s).alias(f"__{s}") for s in SIDES])
    per_side = grouped.select(
        "snap_idx",
        F.explode(F.array(*[F.struct(F.lit(s).alias("side"), F.col(f"__{s}").alias("rows")) for s in SIDES])).alias("__h"),
    )
    strikes, matrix = _ladder(F.col("__h.rows"))
    return per_side.select(
        "snap_idx", F.col("__h.side").alias("side"), strikes.alias("strikes"), matrix.alias("matrix")
    )


def depth_heatmaps(book: DataFrame, frames: DataFrame) -> DataFrame:
    """Both sides of every frame, an absent side giving empty arrays."""
    return frames.select("frame", "snap_idx").join(heatmaps_by_snapshot(book), "snap_idx").select(
        "frame", "snap_idx", *HEATMAP_COLUMNS
    )


def depth_heatmaps_all(book: DataFrame) -> DataFrame:
    """Both sides of every snapshot."""
    return heatmaps_by_snapshot(book).select("snap_idx", *HEATMAP_COLUMNS)


def depth_matrix(book: DataFrame, snap_idx: int = 0, side: str = ASK) -> DataFrame:
    """Exactly one row: the ladder of one snapshot and side (empty when absent).

    A global aggregate always yields one row, so an unknown snapshot or side
    still gives the empty ladder.
    """
    rows = book.where((F.col("snap_idx") == snap_idx) & (F.col("side") == side))
    strikes, matrix = _ladder(F.col("__rows"))
    return rows.agg(_sorted_rows().alias("__rows")).select(
        F.lit(snap_idx).cast("bigint").alias("snap_idx"),
        F.lit(side).alias("side"),
        strikes.alias("strikes"),
        matrix.alias("matrix"),
    )


def snapshot_side_rows(book: DataFrame, snap_idx: int = 0, side: str = ASK) -> DataFrame:
    """Book rows of one snapshot whose side equals ``side`` exactly."""
    return book.where((F.col("snap_idx") == snap_idx) & (F.col("side") == side)).select(
        "row_id", "snap_idx", "ts", "side", "future_strike", "pull_stack", "total_depth", "mbo"
    )


def deep_orders(
    book: DataFrame, frames: DataFrame, min_size: float = 100.0, min_level: int = 8
) -> DataFrame:
    """Large orders at deep levels: per frame, exact side and level, the last row's sizes.

    The last row's size per level is a numeric ``max_by``, which Spark
    combines map-side; only levels ``min_level`` to 14 are carried.
    """
    if not 1 <= min_level <= LEVELS:
        raise ValueError(f"min_level must be within 1..{LEVELS}")
    levels = list(range(min_level, LEVELS + 1))
    last = _exact_sides(book).groupBy("snap_idx", "side", "future_strike").agg(
        F.array(*[F.max_by(F.col("mbo")[lv - 1], "row_id") for lv in levels]).alias("__sizes")
    )
    unfolded = last.select(
        "snap_idx", "side", "future_strike", F.posexplode("__sizes").alias("__pos", "size")
    ).where(F.col("size") >= min_size)
    return frames.select("frame", "snap_idx").join(unfolded, "snap_idx").select(
        "frame", "snap_idx", "side", "future_strike",
        (F.col("__pos") + min_level).cast("int").alias("level"),
        "size",
    )


def pulled_orders(deep: DataFrame, frames: DataFrame) -> DataFrame:
    """Deep orders with no deep order at the same side, level and price in the next frame."""
    last_frame = frames.select(F.max("frame")).scalar()
    later = deep.select(
        (F.col("frame") - 1).alias("frame"), "side", "future_strike", "level"
    )
    return (
        deep.where(F.col("frame") < last_frame)
        .join(later, ["frame", "side", "future_strike", "level"], "left_anti")
        .withColumn("next_frame", F.col("frame") + 1)
        .select("frame", "snap_idx", "side", "future_strike", "level", "size", "next_frame")
    )


def size_quantiles(book: DataFrame, session_tz: str, shares: Sequence[float] = (0.5, 0.9, 0.99)) -> DataFrame:
    """Usual and unusual order sizes per trading date, exact side and depth level.

    Tasks summarise their sizes in mergeable sketches of bounded size, so no task
    sorts the sizes of a group.  ``size`` is one of the sizes, with a rank at most
    0.5% of them away from the share asked for.
    """
    sizes = _exact_sides(book).select(
        venue_date(F.col("ts"), session_tz).alias("session_date"), "side", F.posexplode("mbo").alias("__pos", "size")
    )
    asked = F.array(*[F.lit(float(share)) for share in sorted(shares)])
    return (
        sizes.where("size > 0")
        .groupBy("session_date", "side", (F.col("__pos") + 1).cast("int").alias("level"))
        .agg(F.count(F.lit(1)).alias("n_sizes"), F.percentile_approx("size", asked, 10_000).alias("__sizes"))
        .select("session_date", "side", "level", "n_sizes", F.inline(F.arrays_zip(asked.alias("share"), F.col("__sizes").alias("size"))))
        .select("session_date", "side", "level", "share", "n_sizes", "size")
    )
