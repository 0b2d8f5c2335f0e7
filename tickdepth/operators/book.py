"""Book depth per price level: cells, dense frames and what is read from them.

A cell is one snapshot at one price level.  Depth takes the last row of each
side (by row_id), anything but exactly 'Ask' counting as bid, while flow is
averaged over every row of the cell; so with repeated keys the last row wins
for depth and every row counts for flow.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickdepth.functions import aggregates as agg
from tickdepth.functions.columns import imbalance, sign_class

BOOK_FRAME_COLUMNS = (
    "frame", "snap_idx", "strike_idx", "future_strike", "bid_depth", "ask_depth",
    "imbalance", "avg_pull_stack",
)


def cell_stats(book: DataFrame) -> DataFrame:
    """One row per (snap_idx, ts, future_strike) present: depths, mean flow and n_rows."""
    return book.groupBy("snap_idx", "ts", "future_strike").agg(
        agg.bid_depth(), agg.ask_depth(), agg.cell_mean_flow(), F.count(F.lit(1)).alias("n_rows")
    )


def book_cells(book: DataFrame) -> DataFrame:
    """Every present cell of every snapshot, without sampling or zero fill."""
    return cell_stats(book).select(
        "snap_idx", "ts", "future_strike", "bid_depth", "ask_depth",
        imbalance(F.col("bid_depth"), F.col("ask_depth")).alias("imbalance"),
        "avg_pull_stack", "n_rows",
    )


def _axis_array(strikes: DataFrame) -> Column:
    """The price-level axis as one ordered array, a scalar subquery of the axis table."""
    return strikes.select(
        F.array_sort(F.collect_list(F.struct("strike_idx", "future_strike")))
    ).scalar()


def _cells_by_snapshot(book: DataFrame) -> DataFrame:
    """Per snapshot, a map from price level to that cell's (bid, ask, mean flow)."""
    return cell_stats(book).groupBy("snap_idx").agg(
        F.map_from_entries(
            F.collect_list(
                F.struct(
                    "future_strike",
                    F.struct("bid_depth", "ask_depth", "avg_pull_stack"),
                )
            )
        ).alias("__cells")
    )


def _cell_value(cells: Column, level: Column, field: str, absent: float = 0.0) -> Column:
    found = F.try_element_at(cells, level)
    return F.when(found.isNull(), F.lit(absent)).otherwise(found[field])


def book_frames(book: DataFrame, frames: DataFrame, strikes: DataFrame) -> DataFrame:
    """Dense frames: one row per frame and axis level, absent cells filled with 0.

    Cells are aggregated once, gathered per snapshot into a map (bounded by
    the levels present in one snapshot), and every frame then walks the
    price-level axis.  The dense grid is produced by an explode in the last
    stage, so it is never shuffled.
    """
    per_snap = frames.select("frame", "snap_idx").join(_cells_by_snapshot(book), "snap_idx", "left")
    dense = per_snap.select(
        "frame", "snap_idx", "__cells", F.posexplode(_axis_array(strikes)).alias("__pos", "__lvl")
    )
    level = F.col("__lvl.future_strike")
    bid = _cell_value(F.col("__cells"), level, "bid_depth")
    ask = _cell_value(F.col("__cells"), level, "ask_depth")
    return dense.select(
        "frame",
        "snap_idx",
        F.col("__lvl.strike_idx").alias("strike_idx"),
        level.alias("future_strike"),
        bid.alias("bid_depth"),
        ask.alias("ask_depth"),
        imbalance(bid, ask).alias("imbalance"),
        _cell_value(F.col("__cells"), level, "avg_pull_stack").alias("avg_pull_stack"),
    )


def frame_vectors(book: DataFrame, frames: DataFrame, strikes: DataFrame) -> DataFrame:
    """Per frame: ask, bid, imbalance and flow as arrays along the price-level axis."""
    per_snap = (
        frames.select("frame", "snap_idx")
        .join(_cells_by_snapshot(book), "snap_idx", "left")
        .withColumn("__axis", _axis_array(strikes))
    )
    axis = F.col("__axis")
    cells = F.col("__cells")

    def along(fn) -> Column:
        return F.transform(axis, lambda e: fn(e["future_strike"]))

    return per_snap.select(
        "frame",
        "snap_idx",
        along(lambda s: _cell_value(cells, s, "ask_depth")).alias("ask"),
        along(lambda s: _cell_value(cells, s, "bid_depth")).alias("bid"),
        along(
            lambda s: _cell_value(cells, s, "bid_depth") - _cell_value(cells, s, "ask_depth")
        ).alias("imbalance"),
        along(lambda s: _cell_value(cells, s, "avg_pull_stack")).alias("pull_stack"),
    )


def cell_classes(frames_book: DataFrame) -> DataFrame:
    """Classes each book-frame cell as bid- or ask-heavy and its flow as stacking or pulling."""
    return frames_book.select(
        "frame", "strike_idx", "future_strike", "imbalance",
        sign_class(F.col("imbalance"), "bid_heavy", "ask_heavy").alias("imbalance_class"),
        "avg_pull_stack",
        sign_class(F.col("avg_pull_stack"), "stacking", "pulling").alias("flow_class"),
    )


def imbalance_flips(frames_book: DataFrame) -> DataFrame:
    """Cells whose imbalance sign is opposite to the level's previous non-zero cell.

    The window runs per price level over the frames, which are bounded in
    number, so no task holds more than one level's frames.
    """
    nonzero = frames_book.where(F.col("imbalance") != 0)
    by_level = Window.partitionBy("future_strike").orderBy("frame")
    prev = F.lag(F.struct("frame", "imbalance")).over(by_level)
    return (
        nonzero.select("frame", "snap_idx", "future_strike", "imbalance", prev.alias("__prev"))
        .where(F.signum("imbalance") == -F.signum(F.col("__prev.imbalance")))
        .select(
            "frame", "snap_idx", "future_strike", "imbalance",
            F.col("__prev.frame").alias("prev_frame"),
            F.col("__prev.imbalance").alias("prev_imbalance"),
        )
    )
