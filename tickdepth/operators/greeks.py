"""Option Greeks across strikes: profiles, surfaces, series and readings.

The Greeks arrive precomputed on every book row and are only copied.  Per
snapshot the rows are grouped by option strike (NULL being one group) and the
first row of each group (lowest row_id, either side) speaks for it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickdepth.schema import PROFILE_GREEKS, SURFACE_GREEKS

PROFILE_COLUMNS = ("pos", "spx_strike", "spot") + PROFILE_GREEKS

# Frames stacked into a surface.
SURFACE_FRAMES = 40


def greeks_by_snapshot(book: DataFrame) -> DataFrame:
    """One row per snapshot and option-strike group: snap_idx, pos, spx_strike, spot, Greeks.

    The first aggregation picks each group's first row map-side; the window
    then runs per snapshot over its option strikes only.
    """
    groups = book.groupBy("snap_idx", "spx_strike").agg(
        *[F.min_by(g, "row_id").alias(g) for g in PROFILE_GREEKS],
        F.min_by("spx_price", "row_id").alias("__spx_price"),
    )
    by_strike = Window.partitionBy("snap_idx").orderBy(F.asc_nulls_last("spx_strike"))
    whole = by_strike.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    return groups.select(
        "snap_idx",
        (F.row_number().over(by_strike) - 1).cast("bigint").alias("pos"),
        "spx_strike",
        F.first("__spx_price").over(whole).alias("spot"),
        *PROFILE_GREEKS,
    )


def greeks_profile(book: DataFrame, frames: DataFrame) -> DataFrame:
    """The Greeks profile of each frame."""
    return frames.select("frame", "snap_idx").join(greeks_by_snapshot(book), "snap_idx").select(
        "frame", "snap_idx", *PROFILE_COLUMNS
    )


def _aligned(profile: DataFrame, time_col: str, first) -> DataFrame:
    """Adds ``axis_strike``, the strike that the first time has at the same position.

    The first time's strikes are one small map, a scalar subquery, so no row is
    shuffled by position, which has few values.
    """
    axis = profile.where(F.col(time_col) == first).select(
        F.map_from_entries(F.collect_list(F.struct("pos", "spx_strike")))
    )
    return profile.withColumn("axis_strike", F.try_element_at(axis.scalar(), F.col("pos")))


def greek_surface(profile: DataFrame, n_frames: int = SURFACE_FRAMES) -> DataFrame:
    """Delta, gamma and vega of the first ``n_frames`` frames under frame 0's strikes.

    ``axis_strike`` is frame 0's strike at the same position; where the strike
    set changed, it differs from the true ``spx_strike``, and both are kept.
    """
    early = profile.where(F.col("frame") < n_frames)
    return (
        _aligned(early, "frame", 0)
        .unpivot(["frame", "snap_idx", "pos", "spx_strike", "axis_strike"], list(SURFACE_GREEKS), "greek", "value")
        .select("greek", "frame", "snap_idx", "pos", "spx_strike", "axis_strike", "value")
    )


def greek_surface_all(snapshot_profile: DataFrame) -> DataFrame:
    """Delta, gamma and vega of every snapshot under snapshot 0's strikes."""
    return (
        _aligned(snapshot_profile, "snap_idx", 0)
        .unpivot(["snap_idx", "pos", "spx_strike", "axis_strike"], list(SURFACE_GREEKS), "greek", "value")
        .select("greek", "snap_idx", "pos", "spx_strike", "axis_strike", "value")
    )


def greek_series(profile: DataFrame, greeks: Sequence[str] = ("call_delta", "put_delta")) -> DataFrame:
    """Long rows of the chosen Greeks per frame and strike, with the spot."""
    unknown = [g for g in greeks if g not in PROFILE_GREEKS]
    if unknown or not greeks:
        raise ValueError(f"greeks must be chosen from {PROFILE_GREEKS}, got {list(greeks)}")
    chosen = list(dict.fromkeys(greeks))
    return profile.unpivot(
        ["frame", "snap_idx", "pos", "spx_strike", "spot"], chosen, "greek", "value"
    ).select("frame", "snap_idx", "pos", "spx_strike", "spot", "greek", "value")


def _field(name: str):
    return lambda r: r[name]


def greeks_vectors(profile: DataFrame) -> DataFrame:
    """Per frame: strikes and the seven Greeks as parallel arrays in position order."""
    rows = F.array_sort(F.collect_list(F.struct("pos", "spx_strike", *PROFILE_GREEKS)))
    packed = profile.groupBy("frame", "snap_idx").agg(
        rows.alias("__rows"), F.max("spot").alias("spot")
    )
    return packed.select(
        "frame",
        "snap_idx",
        *[F.transform("__rows", _field(c)).alias(c) for c in ("spx_strike",) + PROFILE_GREEKS],
        "spot",
    )


def surface_matrix(surface: DataFrame) -> DataFrame:
    """Per Greek: frame 0's strike axis, the frames' snap_idx and the time-by-strike values."""
    per_frame = surface.groupBy("greek", "frame", "snap_idx").agg(
        F.array_sort(F.collect_list(F.struct("pos", "value", "axis_strike", "spx_strike"))).alias("__r")
    )
    stacked = per_frame.groupBy("greek").agg(
        F.array_sort(F.collect_list(F.struct("frame", "snap_idx", "__r"))).alias("__f")
    )
    first = F.filter("__f", lambda f: f["frame"] == 0)
    return stacked.select(
        "greek",
        F.coalesce(
            F.transform(F.element_at(first, 1)["__r"], lambda r: r["spx_strike"]),
            F.array().cast("array<double>"),
        ).alias("axis"),
        F.transform("__f", lambda f: f["snap_idx"]).alias("snaps"),
        F.transform("__f", lambda f: F.transform(f["__r"], lambda r: r["value"])).alias("values"),
    )


def atm_strike(profile: DataFrame) -> DataFrame:
    """Per frame: the strike whose call delta is nearest 0.5, the lower strike on a tie."""
    usable = profile.where(F.col("call_delta").isNotNull() & F.col("spx_strike").isNotNull())
    nearest = Window.partitionBy("frame").orderBy(F.abs(F.col("call_delta") - 0.5), "spx_strike")
    return (
        usable.withColumn("__rn", F.row_number().over(nearest))
        .where(F.col("__rn") == 1)
        .select("frame", "snap_idx", F.col("spx_strike").alias("atm_strike"), "call_delta")
    )


def gamma_peaks(profile: DataFrame, k: int = 1) -> DataFrame:
    """Per frame: the ``k`` strikes with the highest gamma, the lower strike first on a tie."""
    usable = profile.where(F.col("call_gamma").isNotNull() & F.col("spx_strike").isNotNull())
    highest = Window.partitionBy("frame").orderBy(F.desc("call_gamma"), "spx_strike")
    return (
        usable.withColumn("rank", F.row_number().over(highest).cast("bigint"))
        .where(F.col("rank") <= k)
        .select("frame", "snap_idx", "rank", "spx_strike", "call_gamma")
    )


def vanna_by_zone(profile: DataFrame, atm: DataFrame) -> DataFrame:
    """Per frame with an ATM strike: vanna summed strictly below and strictly above it."""
    joined = profile.select("frame", "spx_strike", "call_vanna").join(
        atm.select("frame", "snap_idx", "atm_strike"), "frame"
    )
    below = F.when(F.col("spx_strike") < F.col("atm_strike"), F.col("call_vanna"))
    above = F.when(F.col("spx_strike") > F.col("atm_strike"), F.col("call_vanna"))
    return joined.groupBy("frame", "snap_idx", "atm_strike").agg(
        F.coalesce(F.sum(below), F.lit(0.0)).alias("vanna_below"),
        F.coalesce(F.sum(above), F.lit(0.0)).alias("vanna_above"),
    )
