"""Intermediate tables in the shared folder, for steps that are read more than once."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickdepth.session import new_run_dir


def written(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` as Parquet in a new folder under ``spark.checkpoint.dir`` and read it back.

    The result no longer depends on how ``df`` was computed, so losing an
    executor never repeats that work.
    """
    return written_at(df, label)[0]


def written_at(df: DataFrame, label: str) -> tuple[DataFrame, str]:
    """Like :func:`written`, also returning the new folder, for :func:`remove`."""
    path = new_run_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path), path


def remove(spark: SparkSession, path: str) -> None:
    """Delete a folder that :func:`written_at` made in this run and nothing reads any more."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)
