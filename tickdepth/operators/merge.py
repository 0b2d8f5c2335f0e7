"""One book from several recordings of the same market."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickdepth.operators.ordering import dense_index
from tickdepth.schema import BOOK_COLUMNS

# Rows of one source that are numbered together.
_BLOCK = 1 << 18

MERGED_COLUMNS = ("row_id", "source", "source_id") + tuple(c for c in BOOK_COLUMNS if c not in ("row_id", "file_name", "line_no"))


def book_of_record(sources: Mapping[str, DataFrame]) -> DataFrame:
    """Each snapshot whole from the first of ``sources`` that has it.

    The sources map a name to book rows with a ``source_id`` that is unique there;
    columns that one lacks are NULL.  Rows keep the order of sources and ids in
    ``row_id``.  Which source has an instant first is found on the instants alone.
    """
    ranked = {name: rows.withColumn("__rank", F.lit(rank)) for rank, (name, rows) in enumerate(sources.items())}
    first = (
        reduce(DataFrame.unionByName, [rows.select("ts", "__rank").distinct() for rows in ranked.values()])
        .groupBy("ts")
        .agg(F.min("__rank").alias("__rank"))
    )
    chosen = [
        rows.join(first, ["ts", "__rank"], "left_semi").withColumn("source", F.lit(name)) for name, rows in ranked.items()
    ]
    together = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), chosen)
    return dense_index(
        together.withColumn("__blk", F.floor(F.col("source_id") / _BLOCK)), ["source_id"], ["__rank", "__blk"], "row_id"
    ).select(*MERGED_COLUMNS)
