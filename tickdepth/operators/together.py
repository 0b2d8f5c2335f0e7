"""Price levels that lose liquidity in the same snapshots."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Snapshots whose marks fit the bits of one number.
_SNAPSHOTS = 64


def levels_pulled_together(cells: DataFrame) -> DataFrame:
    """For each pair of levels pulled in one snapshot or more, how much oftener than by chance that happens.

    ``cells`` needs ``avg_pull_stack``; below 0 a level is pulled, NULL cells are
    ignored.  Every level marks its snapshots in 64-bit numbers, one bit each, and
    pairs are counted on those: 64 snapshots take one row per pair instead of 64,
    and a group never has more rows than there are price levels.
    """
    known = cells.where("avg_pull_stack is not null")
    bit = F.call_function("shiftleft", F.lit(1).cast("long"), F.pmod("snap_idx", F.lit(_SNAPSHOTS)).cast("int"))
    marks = known.groupBy(F.floor(F.col("snap_idx") / _SNAPSHOTS).alias("__block"), "future_strike").agg(
        F.bit_or(bit).alias("seen"), F.coalesce(F.bit_or(F.when(F.col("avg_pull_stack") < 0, bit)), F.lit(0)).alias("pulled")
    )

    def shared(left: str, right: str) -> Column:
        return F.sum(F.bit_count(F.col(left).bitwiseAND(F.col(right)))).cast("long")

    a = marks.select("__block", *[F.col(c).alias(f"{c}_a") for c in ("future_strike", "seen", "pulled")])
    b = marks.select("__block", *[F.col(c).alias(f"{c}_b") for c in ("future_strike", "seen", "pulled")])
    return (
        a.join(b, "__block")
        .where("future_strike_a < future_strike_b")
        .groupBy(F.col("future_strike_a").alias("strike_a"), F.col("future_strike_b").alias("strike_b"))
        .agg(
            shared("seen_a", "seen_b").alias("n_both"),
            shared("pulled_a", "seen_b").alias("n_a"),
            shared("seen_a", "pulled_b").alias("n_b"),
            shared("pulled_a", "pulled_b").alias("n_together"),
        )
        .where("n_together > 0")
        .withColumn("lift", F.col("n_together") * F.col("n_both") / (F.col("n_a").cast("double") * F.col("n_b")))
    )
