"""The whole run writes every dataset, and results round-trip through JSON."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from tickdepth.plans import export, jobs
from tickdepth.sources.sinks import JSON_TIMESTAMP, write_results


def test_export_writes_every_dataset(spark, data_dir, scratch_dir):
    source = os.path.join(data_dir, "sf0.001")
    manifest = {r.dataset: r.n_rows for r in export.export_results(spark, source, scratch_dir).collect()}
    assert set(manifest) == set(export.EXPORTED)
    for name in export.EXPORTED:
        result = getattr(jobs, name)(spark, source)
        back = spark.read.parquet(os.path.join(scratch_dir, name))
        assert back.columns == result.columns and back.count() == manifest[name]
        assert back.exceptAll(result).count() == 0 and result.exceptAll(back).count() == 0


def test_json_round_trip_keeps_nulls(spark, data_dir, scratch_dir):
    source = os.path.join(data_dir, "odd")
    series = jobs.flow_series(spark, source)
    path = os.path.join(scratch_dir, "series")
    write_results(series, path, "json")
    back = spark.read.schema(series.schema).option("timestampFormat", JSON_TIMESTAMP).json(path)
    assert back.exceptAll(series).count() == 0 and series.exceptAll(back).count() == 0
    text = spark.read.text(path).where(F.col("value").contains('"mean_pull_stack":null')).count()
    assert text == series.where(F.col("mean_pull_stack").isNull()).count()
