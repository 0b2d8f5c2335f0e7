"""When the level of a series changes: cumulative sums that grow while it stays away from its mean."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickdepth.functions.columns import venue_date


def flow_shifts(series: DataFrame, session_tz: str, drift: float = 0.5, limit: float = 4.0) -> DataFrame:
    """Where net flow moves to a lastingly higher or lower level within a trading date.

    Flow is measured in standard deviations from the date's mean.  A sum for each
    direction grows by the distance beyond ``drift``, never falling below 0; a
    shift is a series of snapshots with the sum above 0 in which it exceeds
    ``limit``.  Such a sum is the running total less its lowest value so far, so
    windows give it without going through the snapshots one by one.
    """
    date = Window.partitionBy("session_date")
    upto = date.orderBy("snap_idx").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    flow = F.col("net_pull_stack")
    z = F.try_divide(flow - F.avg(flow).over(date), F.stddev_pop(flow).over(date))
    measured = (
        series.select("snap_idx", "ts", "net_pull_stack", venue_date(F.col("ts"), session_tz).alias("session_date"))
        .withColumn("__varies", F.min(flow).over(date) < F.max(flow).over(date))
        .withColumn("__z", F.when(F.col("__varies"), z))
        .where("__varies")
    )

    def direction(name: str, away: Column) -> DataFrame:
        total = measured.withColumn("__total", F.sum(away - drift).over(upto))
        summed = total.withColumn("__sum", F.col("__total") - F.least(F.lit(0.0), F.min("__total").over(upto)))
        runs = summed.withColumn("__run", F.count_if(F.col("__sum") <= 0).over(upto)).where("__sum > 0")
        found = F.col("__sum") > limit
        return (
            runs.groupBy("session_date", "__run")
            .agg(
                F.min("snap_idx").alias("start_snap_idx"),
                F.min("ts").alias("start_ts"),
                F.min(F.when(found, F.col("snap_idx"))).alias("found_snap_idx"),
                F.min(F.when(found, F.col("ts"))).alias("found_ts"),
                F.max("snap_idx").alias("end_snap_idx"),
                F.max("__sum").alias("peak"),
            )
            .where("found_snap_idx is not null")
            .select(F.lit(name).alias("direction"), "start_snap_idx", "start_ts", "found_snap_idx", "found_ts", "end_snap_idx", "peak")
        )

    return direction("up", F.col("__z")).unionByName(direction("down", -F.col("__z")))
