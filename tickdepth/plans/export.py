"""The whole run: from capture lines to the axes, labels and six results on disk."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickdepth.plans import jobs
from tickdepth.session import new_run_dir
from tickdepth.sources.sinks import write_results

# The datasets of one run: three axes (with the frame labels) and six results.
EXPORTED = (
    "snapshot_axis", "strike_axis", "frame_axis",
    "book_frames", "greeks_profile", "flow_series", "greek_surface", "depth_heatmaps", "book_summary",
)


def export_results(spark: SparkSession, source_dir: str, out_dir: str, fmt: str = "parquet") -> DataFrame:
    """Writes every exported dataset under ``out_dir``; returns a manifest of them.

    The capture lines are ingested once; each dataset is then one job over
    the stored book.  The manifest (dataset, path, n_rows) is read back from
    the written files.
    """
    paths = {}
    for name in EXPORTED:
        path = f"{out_dir.rstrip('/')}/{name}"
        write_results(getattr(jobs, name)(spark, source_dir), path, fmt)
        paths[name] = path
    counted = [
        spark.read.format(fmt).load(path).agg(F.count(F.lit(1)).alias("n_rows")).select(
            F.lit(name).alias("dataset"), F.lit(path).alias("path"), "n_rows"
        )
        for name, path in paths.items()
    ]
    return reduce(DataFrame.unionAll, counted)


def results_export(spark: SparkSession, source_dir: str, fmt: str = "parquet") -> DataFrame:
    """The whole run into a fresh folder of the session's workspace."""
    return export_results(spark, source_dir, new_run_dir(spark, "export"), fmt)
