"""Writing results as datasets."""

from __future__ import annotations

from pyspark.sql import DataFrame

FORMATS = ("parquet", "json")
JSON_TIMESTAMP = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"


def write_results(df: DataFrame, path: str, fmt: str = "parquet") -> None:
    """Writes one result as its own dataset, replacing an earlier write of it.

    JSON keeps NULL fields, so every record carries every column and a
    missing mean stays a JSON null rather than disappearing; timestamps keep
    all six fraction digits, since snapshots may be microseconds apart.
    """
    if fmt not in FORMATS:
        raise ValueError(f"format must be one of {FORMATS}")
    writer = df.write.mode("overwrite")
    if fmt == "json":
        writer.option("ignoreNullFields", False).option("timestampFormat", JSON_TIMESTAMP).json(path)
    else:
        writer.parquet(path)
