"""Aggregate expressions written once and shared by batch and stream results.

All are built from declarative aggregates (sum, avg, count, min_by, max_by),
so Spark combines them map-side before any shuffle: a snapshot or price level
holding a large share of the rows still spreads its work over many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tickdepth.functions.columns import is_ask, is_bid


def ask_depth(order: str = "row_id") -> Column:
    """total_depth of the last row (highest ``order``) whose side is exactly 'Ask'; 0 if none."""
    return F.coalesce(
        F.max_by("total_depth", F.when(is_ask(F.col("side")), F.col(order))), F.lit(0.0)
    ).alias("ask_depth")


def bid_depth(order: str = "row_id") -> Column:
    """total_depth of the last row whose side is anything but 'Ask' (NULL included); 0 if none."""
    return F.coalesce(
        F.max_by("total_depth", F.when(~is_ask(F.col("side")), F.col(order))), F.lit(0.0)
    ).alias("bid_depth")


def cell_mean_flow() -> Column:
    """Mean pull_stack over all rows of a cell; NULL if any row's flow is NULL."""
    return F.when(
        F.count("pull_stack") == F.count(F.lit(1)), F.avg("pull_stack")
    ).alias("avg_pull_stack")


def net_flow() -> Column:
    """Sum of the non-NULL flows; 0 when there are none."""
    return F.coalesce(F.sum("pull_stack"), F.lit(0.0)).alias("net_pull_stack")


def mean_flow() -> Column:
    """Mean of the non-NULL flows; NULL when there are none."""
    return F.avg("pull_stack").alias("mean_pull_stack")


def total_ask_depth() -> Column:
    """Sum of total_depth over rows whose side is exactly 'Ask'."""
    return F.sum(F.when(is_ask(F.col("side")), F.col("total_depth")).otherwise(F.lit(0.0))).alias(
        "total_ask_depth"
    )


def total_bid_depth() -> Column:
    """Sum of total_depth over rows whose side is exactly 'Bid'."""
    return F.sum(F.when(is_bid(F.col("side")), F.col("total_depth")).otherwise(F.lit(0.0))).alias(
        "total_bid_depth"
    )


def first_price(price: str, order: str = "row_id", alias: str = "es_price") -> Column:
    """``price`` of the first row (lowest ``order``) where it is not NULL."""
    return F.min_by(price, F.when(F.col(price).isNotNull(), F.col(order))).alias(alias)
