"""Walls: large orders at deep levels, whether they are pulled before the price comes, and how long they stand."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickdepth.functions.columns import venue_date
from tickdepth.schema import ASK, BID, LEVELS


def _deepest(min_level: int) -> Column:
    """The largest size from ``min_level`` on."""
    if not 1 <= min_level <= LEVELS:
        raise ValueError(f"min_level must be within 1..{LEVELS}")
    return F.array_max(F.slice("mbo", min_level, LEVELS - min_level + 1))


def walls(book: DataFrame, min_size: float = 100.0, min_level: int = 8) -> DataFrame:
    """Snapshot, side and price level of each wall: the side's last row there has ``min_size`` at a deep level."""
    last = (
        book.where(F.col("side").isin(ASK, BID))
        .groupBy("snap_idx", "ts", "side", "future_strike")
        .agg(F.max_by(_deepest(min_level), "row_id").alias("__size"))
    )
    return last.where(F.col("__size") >= min_size).drop("__size")


def price_crossings(series: DataFrame, strikes: DataFrame, session_tz: str) -> DataFrame:
    """Price levels that the futures price reaches or passes from one priced snapshot to the next of a date.

    Asks are crossed upwards and bids downwards.  Moves and levels meet in bins of
    one point, cut to the range of the levels, so a mistaken price adds few rows.
    """
    price = F.col("es_price") / 100
    by_date = Window.partitionBy("__date").orderBy("snap_idx")
    moves = (
        series.where("es_price is not null")
        .select("snap_idx", "ts", price.alias("__new"), venue_date(F.col("ts"), session_tz).alias("__date"))
        .withColumn("__old", F.lag("__new").over(by_date))
        .where("__new != __old")
    )
    lowest = F.greatest(F.least("__old", "__new"), strikes.select(F.min("future_strike")).scalar())
    highest = F.least(F.greatest("__old", "__new"), strikes.select(F.max("future_strike")).scalar())
    binned = moves.where(lowest <= highest).withColumn("__bin", F.explode(F.sequence(F.floor(lowest), F.floor(highest))))
    level, old, new = F.col("future_strike"), F.col("__old"), F.col("__new")
    upwards, downwards = (level > old) & (level <= new), (level < old) & (level >= new)
    return (
        binned.join(strikes.select("future_strike", F.floor("future_strike").alias("__bin")), "__bin")
        .where(upwards | downwards)
        .select("snap_idx", "ts", F.when(upwards, F.lit(ASK)).otherwise(F.lit(BID)).alias("side"), "future_strike")
    )


def wall_pull_cross(crossings: DataFrame, found: DataFrame, window_seconds: float = 300.0) -> DataFrame:
    """For each crossing of a level that lately held a wall, whether the wall was pulled before the price came.

    ``found`` are the :func:`walls`.  Only those at most ``window_seconds`` before a
    crossing matter, so both are put in time slices of that length, and a wall also
    goes to the slice after its own: a crossing meets all its walls in one slice.
    """
    width = max(1, int(round(window_seconds * 1_000_000)))
    own = F.floor(F.unix_micros("ts") / F.lit(width))
    earlier = found.select(
        "side", "future_strike", "snap_idx", F.struct("snap_idx", "ts").alias("__wall"), F.lit(1).alias("__order"),
        F.explode(F.array(own, own + 1)).alias("__slice"),
    )
    crossed = crossings.select("side", "future_strike", "snap_idx", "ts", F.lit(0).alias("__order"), own.alias("__slice"))
    before = Window.partitionBy("side", "future_strike", "__slice").orderBy("snap_idx", "__order")
    return (
        crossed.unionByName(earlier, allowMissingColumns=True)
        .withColumn("__wall", F.last("__wall", ignorenulls=True).over(before))
        .where((F.col("__order") == 0) & (F.unix_micros("ts") - F.unix_micros("__wall.ts") <= width))
        .select(
            "snap_idx", "ts", "side", "future_strike", F.col("__wall.ts").alias("wall_ts"),
            (F.col("__wall.snap_idx") < F.col("snap_idx") - 1).alias("pulled"),
        )
    )


def standing_walls(
    shown: DataFrame, session_tz: str, min_size: float = 100.0, min_level: int = 8, stand_seconds: float = 60.0
) -> DataFrame:
    """Large deep orders that have stood for ``stand_seconds``, with the first snapshot that shows it.

    ``shown`` has the sizes ``mbo`` of an exact side and price level in each
    snapshot that shows them.  An order stands from the first size of ``min_size``
    until a smaller one is shown or the trading date ends; snapshots that don't show
    it change nothing.
    """
    if not 1 <= min_level <= LEVELS:
        raise ValueError(f"min_level must be within 1..{LEVELS}")
    order = ["session_date", "side", "future_strike", "level"]
    upto = Window.partitionBy(*order).orderBy("ts").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    long_enough = F.unix_micros("ts") - F.unix_micros("since_ts") >= int(round(stand_seconds * 1_000_000))
    return (
        shown.select(
            "ts", "side", "future_strike", venue_date(F.col("ts"), session_tz).alias("session_date"),
            F.posexplode(F.slice("mbo", min_level, LEVELS - min_level + 1)).alias("__pos", "size"),
        )
        .withColumn("level", (F.col("__pos") + min_level).cast("int"))
        .withColumn("__stand", F.count_if(F.col("size") < min_size).over(upto))
        .where(F.col("size") >= min_size)
        .withColumn("since_ts", F.min("ts").over(Window.partitionBy(*order, "__stand")))
        .where(long_enough)
        .groupBy(*order, "since_ts")
        .agg(F.min("ts").alias("stood_ts"), F.min_by("size", "ts").alias("size"))
    )
