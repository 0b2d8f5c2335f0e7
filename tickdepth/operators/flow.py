"""Per-snapshot flow, depth totals, prices and the cumulative flow over time."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickdepth.functions import aggregates as agg
from tickdepth.functions.columns import imbalance_ratio
from tickdepth.operators.ordering import running_sum

# Snapshots per bucket of the running sum; only the bucket totals meet in one task.
SNAPSHOT_BLOCK = 1 << 16

FLOW_SERIES_COLUMNS = (
    "snap_idx", "ts", "net_pull_stack", "mean_pull_stack", "total_ask_depth",
    "total_bid_depth", "es_price", "imbalance_ratio", "cum_flow",
)


def flow_per_snapshot(book: DataFrame) -> DataFrame:
    """One row per snapshot: flow sums, depth totals by exact side and first futures price."""
    return book.groupBy("snap_idx", "ts").agg(
        agg.net_flow(),
        agg.mean_flow(),
        agg.total_ask_depth(),
        agg.total_bid_depth(),
        agg.first_price("current_es_price"),
    ).withColumn(
        "imbalance_ratio", imbalance_ratio(F.col("total_bid_depth"), F.col("total_ask_depth"))
    )


def _snapshot_block(block: int):
    return F.floor(F.col("snap_idx") / F.lit(block))


def with_cumulative_flow(series: DataFrame, block: int = SNAPSHOT_BLOCK, book: DataFrame | None = None) -> DataFrame:
    """Adds ``cum_flow``: net flow summed over every snapshot up to this one.

    With ``book`` given, the per-block totals are summed straight from the
    book's two columns (snap_idx, pull_stack) instead of evaluating the
    series a second time.
    """
    totals = None
    if book is not None:
        totals = book.groupBy(_snapshot_block(block).alias("__blk")).agg(
            F.coalesce(F.sum("pull_stack"), F.lit(0.0)).alias("net_pull_stack")
        )
    return running_sum(
        series.withColumn("__blk", _snapshot_block(block)),
        "snap_idx",
        ["__blk"],
        "net_pull_stack",
        "cum_flow",
        totals,
    ).drop("__blk")


def cumulative_flow(book: DataFrame) -> DataFrame:
    """Per snapshot: net flow and the cumulative flow, from two book columns only."""
    per_snapshot = book.groupBy("snap_idx").agg(agg.net_flow())
    return with_cumulative_flow(per_snapshot, book=book)


def flow_series(book: DataFrame) -> DataFrame:
    """Per snapshot: net and mean flow, depth totals, futures price, ratio and cumulative flow."""
    return with_cumulative_flow(flow_per_snapshot(book), book=book).select(*FLOW_SERIES_COLUMNS)


def price_series(book: DataFrame) -> DataFrame:
    """Per snapshot: the first non-NULL futures price and the index spot.

    The spot belongs to the lowest option strike (NULL strikes last) and is
    the price on that strike's first row.  Two aggregations find it, the first
    per option strike and the second per snapshot, both combined map-side.
    """
    per_strike = book.groupBy("snap_idx", "ts", "spx_strike").agg(
        F.min_by("spx_price", "row_id").alias("__spot"),
        F.min(F.when(F.col("current_es_price").isNotNull(), F.col("row_id"))).alias("__es_at"),
        agg.first_price("current_es_price", alias="__es"),
    )
    return per_strike.groupBy("snap_idx", "ts").agg(
        F.min_by("__es", "__es_at").alias("es_price"),
        F.when(F.count("spx_strike") > 0, F.min_by("__spot", "spx_strike"))
        .otherwise(F.max("__spot"))
        .alias("spot"),
    )


def flow_at_frame(series: DataFrame, frames: DataFrame) -> DataFrame:
    """The flow-series rows of the given frames, with their frame number."""
    return frames.select("frame", "snap_idx").join(series, "snap_idx").select(
        "frame", *FLOW_SERIES_COLUMNS
    )


def level_flow_profile(book: DataFrame) -> DataFrame:
    """Per price level over every snapshot: liquidity stacked and pulled there.

    ``stacking`` sums the positive flows and ``pulling`` the negative ones
    (NULL flows skipped); ``pulled_snapshots`` counts the snapshots in which
    the level's summed flow was negative, so levels where liquidity is
    withdrawn again and again stand out.  Two aggregations, per cell and then
    per level, both combined map-side.
    """
    cells = book.groupBy("snap_idx", "future_strike").agg(
        F.coalesce(F.sum("pull_stack"), F.lit(0.0)).alias("__net"),
        F.coalesce(F.sum(F.when(F.col("pull_stack") > 0, F.col("pull_stack"))), F.lit(0.0)).alias("__stack"),
        F.coalesce(F.sum(F.when(F.col("pull_stack") < 0, F.col("pull_stack"))), F.lit(0.0)).alias("__pull"),
    )
    return cells.groupBy("future_strike").agg(
        F.count(F.lit(1)).cast("bigint").alias("n_snapshots"),
        F.sum("__stack").alias("stacking"),
        F.sum("__pull").alias("pulling"),
        F.sum("__net").alias("net_flow"),
        F.count(F.when(F.col("__net") < 0, F.lit(1))).cast("bigint").alias("pulled_snapshots"),
    )


def flow_bursts(book: DataFrame, window: int = 20, k: float = 3, block: int = SNAPSHOT_BLOCK) -> DataFrame:
    """Snapshots whose net flow is more than ``k`` standard deviations from that of the ``window`` before.

    Snapshots are compared in blocks; the last ones of a block also go to the
    next, so every snapshot meets the ``window`` before it without a task that
    holds them all.  After a window of equal values, any other value is a burst.
    """
    block = max(block, window)
    own = _snapshot_block(block)
    next_needs_it = F.pmod("snap_idx", F.lit(block)) >= block - window
    before = Window.partitionBy("__blk").orderBy("snap_idx").rowsBetween(-window, -1)
    flow = F.col("net_pull_stack")
    least, most = F.min(flow).over(before), F.max(flow).over(before)
    return (
        book.groupBy("snap_idx", "ts")
        .agg(agg.net_flow())
        .withColumn("__blk", F.explode(F.when(next_needs_it, F.array(own, own + 1)).otherwise(F.array(own))))
        # The mean of equal values can differ from them by rounding.
        .withColumn("__equal", F.when(least == most, least))
        .withColumn("base_mean", F.coalesce("__equal", F.avg(flow).over(before)))
        .withColumn("base_std", F.when(F.col("__equal").isNull(), F.stddev_pop(flow).over(before)).otherwise(F.lit(0.0)))
        .where((F.col("__blk") == own) & (F.col("snap_idx") >= window))
        .withColumn("burst", F.abs(flow - F.col("base_mean")) > F.col("base_std") * k)
        .drop("__blk", "__equal")
    )
