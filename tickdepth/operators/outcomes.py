"""How the futures price moved after a signal."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickdepth.functions.columns import venue_date

SIGNALS = ("imbalance_ratio", "net_pull_stack")


def with_later_price(series: DataFrame, horizons: Sequence[int], session_tz: str, slice_seconds: int = 600) -> DataFrame:
    """Each snapshot once per horizon, with the first price at least that many seconds later.

    Only prices of the same trading date count; without one, ``later`` is NULL.
    ``series`` needs ``ts`` and ``es_price``, which is never NULL.  Each snapshot
    gives one row at its own time, with its price, and one at each time asked
    for.  Within a time slice a window carries prices back to the times before
    them; what a slice leaves open gets the first price of a later slice.
    """
    due = F.array(*[F.lit(int(seconds)).cast("long") for seconds in (0, *horizons)])
    times = (
        series.withColumn("session_date", venue_date(F.col("ts"), session_tz))
        .select("*", F.posexplode(due).alias("asked", "horizon_s"))
        .withColumn("at", F.unix_micros("ts") + F.col("horizon_s") * 1_000_000)
        .withColumn("slice", F.floor(F.col("at") / (slice_seconds * 1_000_000)))
        .withColumn("price", F.when(F.col("asked") == 0, F.col("es_price")))
    )
    # From late to early, prices before the times asked for at the same instant.
    backwards = Window.partitionBy("session_date", "slice").orderBy(F.desc("at"), "asked")
    later_slices = Window.partitionBy("session_date").orderBy(F.desc("slice")).rowsBetween(Window.unboundedPreceding, -1)
    firsts = (
        times.groupBy("session_date", "slice")
        .agg(F.min_by("price", F.when(F.col("asked") == 0, F.col("at"))).alias("first_price"))
        .select("session_date", "slice", F.last("first_price", ignorenulls=True).over(later_slices).alias("next_price"))
    )
    return (
        times.withColumn("later", F.last("price", ignorenulls=True).over(backwards))
        .where("asked > 0")
        .join(firsts, ["session_date", "slice"])
        .withColumn("later", F.coalesce("later", "next_price"))
        .drop("session_date", "slice", "asked", "at", "price", "next_price")
    )


def signal_outcomes(series: DataFrame, horizons: Sequence[int], session_tz: str) -> DataFrame:
    """Per signal, horizon and sign of the signal: how often and how far the price rose or fell.

    Moves are in cents.  A snapshot without a later price on its trading date is
    left out at that horizon; a missing signal counts as 0.
    """
    move = F.col("later") - F.col("es_price")
    moves = with_later_price(series.where("es_price IS NOT NULL").select("ts", "es_price", *SIGNALS), horizons, session_tz)
    return (
        moves.where("later IS NOT NULL")
        .select("horizon_s", move.alias("move"), *SIGNALS)
        .unpivot(["horizon_s", "move"], list(SIGNALS), "signal", "value")
        .groupBy("signal", "horizon_s", F.coalesce(F.signum("value"), F.lit(0)).cast("int").alias("signal_sign"))
        .agg(
            F.count(F.lit(1)).alias("n_snapshots"),
            F.count_if(F.col("move") > 0).alias("n_up"),
            F.count_if(F.col("move") < 0).alias("n_down"),
            F.avg("move").alias("mean_move"),
            F.avg(F.abs("move")).alias("mean_abs_move"),
        )
    )


def gamma_crossings(prices: DataFrame, greeks: DataFrame, session_tz: str, horizon: float = 60.0) -> DataFrame:
    """When the index crosses its highest-gamma strike, and whether its move then speeds up.

    ``prices`` needs the ``spot`` of each snapshot.  The peak crossed is that of the
    snapshot before; the moves reach ``horizon`` seconds back and ahead on the same
    trading date.  Windows hold one date's snapshots, a few columns each.
    """
    micros = int(round(horizon * 1_000_000))
    known = greeks.where("spx_strike is not null and call_gamma is not null")
    peaks = known.groupBy("snap_idx").agg(F.max_by("spx_strike", F.struct("call_gamma", -F.col("spx_strike"))).alias("__peak"))
    dated = (
        prices.where("spot is not null")
        .select("snap_idx", "ts", "spot", venue_date(F.col("ts"), session_tz).alias("__date"), F.unix_micros("ts").alias("__at"))
        .join(peaks, "snap_idx", "left")
    )
    date = Window.partitionBy("__date")
    in_order = date.orderBy("snap_idx")
    back = date.orderBy("__at").rangeBetween(Window.unboundedPreceding, -micros)
    ahead = date.orderBy(-F.col("__at")).rangeBetween(Window.unboundedPreceding, -micros)
    old, peak, spot = F.col("__old"), F.col("peak_strike"), F.col("spot")
    upwards, downwards = (old < peak) & (spot >= peak), (old > peak) & (spot <= peak)
    forward = F.when(F.col("direction") == "up", F.col("move_after")).otherwise(-F.col("move_after"))
    return (
        dated.withColumns({"__old": F.lag("spot").over(in_order), "peak_strike": F.lag("__peak").over(in_order)})
        .withColumn("move_before", spot - F.last("spot").over(back))
        .withColumn("move_after", F.last("spot").over(ahead) - spot)
        .where(upwards | downwards)
        .withColumn("direction", F.when(upwards, "up").otherwise("down"))
        .withColumn("faster", (forward > 0) & (F.abs("move_after") > F.abs("move_before")))
        .withColumn("faster", F.when(F.col("move_before").isNotNull() & F.col("move_after").isNotNull(), F.col("faster")))
        .select("snap_idx", "ts", "peak_strike", "direction", "move_before", "move_after", "faster")
    )
