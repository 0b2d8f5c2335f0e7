"""Greeks against the smooth curve of their snapshot."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickdepth.schema import PROFILE_GREEKS


def greek_curve_fit(greeks: DataFrame, degree: int = 3, k: float = 2.0) -> DataFrame:
    """Greeks that differ from their snapshot's curve by more than ``k`` times the usual difference.

    The curve is the least-squares polynomial over the option strikes.  It is built
    from polynomials that are orthogonal on the snapshot's own strikes, each made
    from the two before it with sums over the snapshot; unlike sums of powers of the
    strike, these lose no digits.  All sums run over windows of one snapshot and
    Greek, so the points are shuffled once.  Differences within a millionth of the
    largest value are rounding, not strays.
    """
    points = (
        greeks.select("snap_idx", "spx_strike", *PROFILE_GREEKS)
        .unpivot(["snap_idx", "spx_strike"], list(PROFILE_GREEKS), "greek", "value")
        .where("spx_strike is not null and value is not null")
    )
    curve = Window.partitionBy("snap_idx", "greek")
    n = F.count(F.lit(1)).over(curve)
    fitted = (
        points.withColumn("__n", n)
        .where(F.col("__n") >= degree + 3)
        .withColumn("__x", F.col("spx_strike") - F.avg("spx_strike").over(curve))
        .withColumns({"__p0": F.lit(1.0), "__norm0": F.col("__n").cast("double"), "fitted": F.avg("value").over(curve)})
    )
    for i in range(1, degree + 1):
        last, norm = F.col(f"__p{i - 1}"), F.col(f"__norm{i - 1}")
        centre = F.sum(F.col("__x") * last * last).over(curve) / norm
        polynomial = (F.col("__x") - F.col("__centre")) * last
        if i > 1:
            polynomial -= norm / F.col(f"__norm{i - 2}") * F.col(f"__p{i - 2}")
        fitted = (
            fitted.withColumn("__centre", centre)
            .withColumn(f"__p{i}", polynomial)
            .withColumn(f"__norm{i}", F.sum(F.col(f"__p{i}") * F.col(f"__p{i}")).over(curve))
            # What is left to explain, rather than the value itself, keeps small terms exact.
            .withColumn("__share", F.sum((F.col("value") - F.col("fitted")) * F.col(f"__p{i}")).over(curve))
            .withColumn("fitted", F.col("fitted") + F.col("__share") / F.col(f"__norm{i}") * F.col(f"__p{i}"))
        )
    apart = F.abs(F.col("value") - F.col("fitted"))
    return (
        fitted.withColumn("rms", F.sqrt(F.avg(apart * apart).over(curve)))
        .withColumn("__largest", F.max(F.abs("value")).over(curve))
        .where((apart > F.col("rms") * k) & (apart > F.col("__largest") * 1e-6))
        .select("snap_idx", "greek", "spx_strike", "value", "fitted", "rms")
    )
