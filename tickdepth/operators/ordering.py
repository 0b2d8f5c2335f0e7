"""Global ranks and running sums without a single-partition window.

A window without ``partitionBy`` moves every row into one task.  Both helpers
here split the ordered rows into buckets given by a column that grows with
the order (a time slice, a block of line numbers), count or sum each bucket,
turn those bucket totals into offsets with one small window over the bucket
table, and finish inside each bucket with an ordinary partitioned window.
Only the bucket table, one row per bucket, ever sits in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_BASE = "__base"
_COUNT = "__count"


def _as_columns(cols: Sequence[str | Column]) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in cols]


def _bucket_offsets(
    df: DataFrame, bucket_cols: list[str], sums: Sequence[str]
) -> DataFrame:
    """Per bucket: the number of rows and the totals of ``sums`` in all earlier buckets."""
    totals = df.groupBy(*bucket_cols).agg(
        F.count(F.lit(1)).alias(_COUNT), *[F.sum(s).alias(f"__t_{s}") for s in sums]
    )
    # One row per bucket: this window is the only unpartitioned step.
    before = Window.orderBy(*bucket_cols).rowsBetween(Window.unboundedPreceding, -1)
    return totals.select(
        *bucket_cols,
        F.coalesce(F.sum(_COUNT).over(before), F.lit(0)).alias(_BASE),
        *[F.coalesce(F.sum(f"__t_{s}").over(before), F.lit(0)).alias(f"__b_{s}") for s in sums],
    )


def dense_index(
    df: DataFrame,
    order_cols: Sequence[str],
    bucket_cols: Sequence[str],
    index_col: str,
) -> DataFrame:
    """Adds ``index_col``: the 0-based rank of each row by ``order_cols``.

    The rows must be distinct in ``order_cols`` and every bucket must hold a
    contiguous run of that order (bucket columns ascending with the order).
    """
    bucket_cols = list(bucket_cols)
    offsets = _bucket_offsets(df, bucket_cols, ())
    within = Window.partitionBy(*bucket_cols).orderBy(*_as_columns(order_cols))
    return (
        df.join(offsets, bucket_cols)
        .withColumn(index_col, F.col(_BASE) + F.row_number().over(within) - 1)
        .drop(_BASE)
    )


def running_sum(
    df: DataFrame,
    order_col: str,
    bucket_cols: Sequence[str],
    value_col: str,
    out_col: str,
    bucket_totals: DataFrame | None = None,
) -> DataFrame:
    """Adds ``out_col``: the sum of ``value_col`` over rows up to this one by ``order_col``.

    ``bucket_totals`` (the bucket columns and ``value_col`` summed per bucket)
    may be given when a cheaper source than ``df`` yields them, so that the
    plan does not evaluate ``df`` twice.
    """
    bucket_cols = list(bucket_cols)
    if bucket_totals is None:
        offsets = _bucket_offsets(df, bucket_cols, (value_col,)).drop(_BASE)
    else:
        before = Window.orderBy(*bucket_cols).rowsBetween(Window.unboundedPreceding, -1)
        offsets = bucket_totals.select(
            *bucket_cols,
            F.coalesce(F.sum(value_col).over(before), F.lit(0)).alias(f"__b_{value_col}"),
        )
    upto = (
        Window.partitionBy(*bucket_cols)
        .orderBy(order_col)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        df.join(offsets, bucket_cols)
        .withColumn(out_col, F.col(f"__b_{value_col}") + F.sum(value_col).over(upto))
        .drop(f"__b_{value_col}")
    )
