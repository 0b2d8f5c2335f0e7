"""Connected components of a link table, by alternating large and small stars."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickdepth.llm.tables import remove, written, written_at


def _stars(neighbours: DataFrame) -> DataFrame:
    """Every link with the smallest node around its first one.

    The minima are written first: a join of two stored tables is one that Spark
    can split when a hub holds many of the links.
    """
    smallest = written(
        neighbours.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low")), "smallest"
    )
    return neighbours.join(smallest, "a").select("a", "b", "low")


def components(links: DataFrame) -> DataFrame:
    """Label linked nodes with the smallest node they can reach.

    ``links`` has columns ``a`` and ``b`` of one orderable type; direction,
    repeats and self-links don't matter, rows with a null are ignored.  Returns
    ``node`` and ``root`` for every node with a link to another, roots included.

    Each round hangs the larger neighbours of every node, then its smaller ones,
    under the smallest; the tree depth falls geometrically, so long chains need
    few rounds.  All work is partial minima and joins, which Spark splits when
    one hub holds many links.
    """
    spark = links.sparkSession
    current, path = written_at(
        links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(),
        "links",
    )
    state = _fingerprint(current)
    while state[0]:
        both = current.unionByName(current.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = (
            _stars(both).where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        )
        large, large_path = written_at(large, "links")
        around = _stars(large)
        small = (
            around.select(F.col("b").alias("a"), F.col("low").alias("b"))
            .unionByName(around.select("a", F.col("low").alias("b")))
            .where("a != b")
            .distinct()
        )
        following, following_path = written_at(small, "links")
        remove(spark, path)
        remove(spark, large_path)
        before, state = state, _fingerprint(following)
        current, path = following, following_path
        if state == before:
            break
    return current.select(F.col("a").alias("node"), F.col("b").alias("root")).unionByName(
        current.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct()
    )


def _fingerprint(links: DataFrame) -> tuple[int, int]:
    """Row count and an order-free checksum, to see when a round changes nothing."""
    row = links.agg(
        F.count("*").alias("n"), F.coalesce(F.bit_xor(F.xxhash64("a", "b")), F.lit(0)).alias("x")
    ).first()
    return row["n"], row["x"]
