"""The one-row headline of a book."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickdepth.functions.columns import format_price
from tickdepth.schema import VENUE_TZ


def book_summary(book: DataFrame, strikes: DataFrame) -> DataFrame:
    """Rows, snapshots, price levels and range, and the first line's prices as text.

    The first line is the lowest row_id, first in input order rather than in
    time.  Snapshots are numbered densely, so their count is the largest
    snap_idx plus one; the level count comes from the price-level axis.
    """
    head = book.agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.coalesce(F.max("snap_idx") + 1, F.lit(0)).alias("n_snapshots"),
        F.min("future_strike").alias("min_strike"),
        F.max("future_strike").alias("max_strike"),
        F.min_by("current_es_price", "row_id").alias("__es"),
        F.min_by("spx_price", "row_id").alias("__spx"),
    )
    return head.select(
        F.col("n_rows").cast("bigint").alias("n_rows"),
        F.col("n_snapshots").cast("bigint").alias("n_snapshots"),
        strikes.select(F.count(F.lit(1))).scalar().cast("bigint").alias("n_strikes"),
        "min_strike",
        "max_strike",
        format_price(F.col("__es"), cents=True).alias("es_price"),
        format_price(F.col("__spx")).alias("spx_price"),
    )


def session_summary(book: DataFrame, session_tz: str, tz: str = VENUE_TZ) -> DataFrame:
    """One row per trading session (venue-local date of the snapshot instant).

    Sessions are disjoint in time, so each covers a contiguous run of
    snapshot numbers; the counts come from one aggregation combined map-side.
    """
    local = F.convert_timezone(F.lit(session_tz), F.lit(tz), F.col("ts").cast("timestamp_ntz"))
    return book.groupBy(F.to_date(local).alias("session_date")).agg(
        F.min("snap_idx").alias("first_snap_idx"),
        F.max("snap_idx").alias("last_snap_idx"),
        (F.max("snap_idx") - F.min("snap_idx") + 1).alias("n_snapshots"),
        F.count(F.lit(1)).alias("n_rows"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
        F.min("future_strike").alias("min_strike"),
        F.max("future_strike").alias("max_strike"),
        F.coalesce(F.sum("pull_stack"), F.lit(0.0)).alias("net_pull_stack"),
    )
