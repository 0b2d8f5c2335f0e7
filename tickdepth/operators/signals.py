"""One row per frame combining the readings a trader looks at together."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def frame_signals(
    frames: DataFrame,
    atm: DataFrame,
    peaks: DataFrame,
    vanna: DataFrame,
    series: DataFrame,
) -> DataFrame:
    """ATM strike, top gamma strike, vanna zones and flow readings per frame.

    All inputs are per frame (or per snapshot for the flow series), so the
    joins are between small tables keyed by frame.
    """
    top = peaks.where(F.col("rank") == 1).select(
        "frame", F.col("spx_strike").alias("gamma_peak_strike")
    )
    return (
        frames.select("frame", "snap_idx", "ts", "label")
        .join(atm.select("frame", "atm_strike"), "frame", "left")
        .join(top, "frame", "left")
        .join(vanna.select("frame", "vanna_below", "vanna_above"), "frame", "left")
        .join(series.select("snap_idx", "net_pull_stack", "imbalance_ratio", "cum_flow"), "snap_idx", "left")
        .select(
            "frame", "snap_idx", "ts", "label", "atm_strike", "gamma_peak_strike",
            "vanna_below", "vanna_above", "net_pull_stack", "imbalance_ratio", "cum_flow",
        )
    )
