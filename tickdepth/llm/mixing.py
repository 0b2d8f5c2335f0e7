"""Mixing sources to target sizes by Pareto order sampling.

Every source gets a target in words.  A document's expected number of copies
follows from its source's target and its length class.  The whole part of that
number is certain; the fraction is the chance of one more copy.  Documents are
ranked by random odds divided by the odds of that chance, and taken in this
order until the source reaches its target.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickdepth.llm.tables import written
from tickdepth.llm.text import word_count

#: Slices of the rank order in which running totals are taken apart from each other.
RANK_SLICES = 4096


def _with_level(table: DataFrame, within: list[str], total: str) -> DataFrame:
    """Share ``total`` by ``weight``, no row above its ``cap``, the excess shared again.

    Adds ``level``: each row's share is the lesser of ``cap`` and ``level *
    weight``.  Rows meet their caps in the order of ``cap / weight``, and the
    level is the highest that capping the first rows of this order gives.
    """
    in_order = Window.partitionBy(*within).orderBy(F.col("cap") / F.col("weight"), "tie")
    capped_before = F.coalesce(F.sum("cap").over(in_order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    weight_left = F.sum("weight").over(in_order.rowsBetween(0, Window.unboundedFollowing))
    with_levels = table.withColumn("level", (F.col(total) - capped_before) / weight_left)
    return with_levels.withColumn("level", F.max("level").over(Window.partitionBy(*within)))


def source_targets(
    totals: DataFrame, weights: Sequence[float] = (3, 1, 2), share: float = 1.5, max_copies: int = 2
) -> DataFrame:
    """Target words of each source; ``totals`` has ``source`` and ``source_size``, a row per source.

    Sources in code point order, null last, weigh ``weights``, repeating.  They
    share ``share`` times all words; a target stops at ``max_copies`` times its
    source's words, and the excess is shared by weight among the others.
    """
    number = F.row_number().over(Window.partitionBy().orderBy(F.col("source").asc_nulls_last()))
    weight = F.array(*[F.lit(float(weight)) for weight in weights])[(number - 1) % len(weights)]
    return _with_level(
        totals.select(
            "source",
            "source_size",
            number.alias("tie"),
            weight.alias("weight"),
            (F.col("source_size") * float(max_copies)).alias("cap"),
            (F.sum("source_size").over(Window.partitionBy()) * share).alias("total"),
        ),
        [],
        "total",
    ).select("source", "source_size", F.least("cap", F.col("level") * F.col("weight")).alias("target"))


def _preference(size: Column) -> Column:
    """Longer documents get more copies: in proportion to the logarithm of their length, in whole steps."""
    return F.floor(F.log2(size + 1)) + 1.0


def _rank(key: Column, chance: Column, seed: int) -> Column:
    """Random odds over the odds of ``chance``, as a number from 0 to 1 in the same order; fixed for a key."""
    random = (F.shiftrightunsigned(F.xxhash64(F.lit(seed), key), 11) + 0.5) / float(1 << 53)
    return random * (1 - chance) / (random * (1 - chance) + (1 - random) * chance)


def mixing_plan(
    sized: DataFrame, weights: Sequence[float] = (3, 1, 2), share: float = 1.5, max_copies: int = 2, seed: int = 7
) -> DataFrame:
    """What to take from each source; ``sized`` has ``id``, ``source`` and ``size`` in words.

    Returns a row per source: ``source``, ``source_size``, ``target``, ``level``
    (expected copies per unit of preference), ``cut``, the last rank that gets one
    more copy, and ``filler``, the rank of the largest later document that still
    fits into the target.  Only totals by length class and by slice of the rank
    order are gathered, and one slice of each source is ranked document by
    document, so a source may hold any share of the rows.
    """
    classes = written(
        sized.groupBy("source", _preference(F.col("size")).alias("preference")).agg(F.sum("size").alias("words")),
        "length-classes",
    )
    totals = classes.groupBy("source").agg(F.sum("words").alias("source_size"))
    targets = written(source_targets(totals, weights, share, max_copies), "targets")
    levelled = _with_level(
        classes.where("words > 0")
        .join(_named(targets.select("source", "target")), F.col("source").eqNullSafe(F.col("owner")))
        .withColumn("tie", F.col("preference"))
        .withColumn("cap", F.col("words") * float(max_copies))
        .withColumn("weight", F.col("words") * F.col("preference")),
        ["source"],
        "target",
    )
    sure = F.floor(_copies(F.col("level"), F.col("preference"), max_copies)) * F.col("words")
    levels = written(
        levelled.groupBy("source").agg(F.max("level").alias("level"), (F.max("target") - F.sum(sure)).alias("rest")),
        "levels",
    )

    chance = _copies(F.col("level"), _preference(F.col("size")), max_copies) % 1
    ranked = (
        sized.where("size > 0")
        .join(_named(levels), F.col("source").eqNullSafe(F.col("owner")))
        .where((chance > 0) & (F.col("rest") > 0))
        .select("source", "size", "rest", _rank(F.col("id"), chance, seed).alias("rank"))
        .withColumn("slice", F.floor(F.col("rank") * RANK_SLICES))
    )
    slices = ranked.groupBy("source", "slice").agg(F.sum("size").alias("words"), F.max("rest").alias("rest"))
    so_far = F.sum("words").over(Window.partitionBy("source").orderBy("slice")) - F.col("words")
    last_slices = written(
        slices.withColumn("before", so_far)
        .where("before <= rest")
        .groupBy("source")
        .agg(F.max("slice").alias("last_slice"), F.max("before").alias("before")),
        "last-slices",
    )
    taken = F.sum("size").over(Window.partitionBy("owner").orderBy("rank")) + F.col("before")
    fits = F.col("taken") <= F.col("rest")
    cuts = written(
        ranked.join(
            _named(last_slices), F.col("source").eqNullSafe(F.col("owner")) & (F.col("slice") == F.col("last_slice"))
        )
        .withColumn("taken", taken)
        .groupBy("source")
        .agg(
            F.coalesce(F.max(F.when(fits, F.col("rank"))), F.max("slice") / RANK_SLICES).alias("cut"),
            (F.max("rest") - F.coalesce(F.max(F.when(fits, F.col("taken"))), F.max("before"))).alias("gap"),
        ),
        "cuts",
    )
    fillers = (
        ranked.join(_named(cuts), F.col("source").eqNullSafe(F.col("owner")))
        .where((F.col("rank") > F.col("cut")) & (F.col("size") <= F.col("gap")))
        .groupBy("source")
        .agg(F.max_by("rank", F.col("size") - F.col("rank")).alias("filler"))
    )
    planned = targets
    for part in (levels.select("source", "level"), cuts.select("source", "cut"), fillers):
        planned = planned.join(_named(part), F.col("source").eqNullSafe(F.col("owner")), "left").drop("owner")
    return written(planned, "mixing-plan")


def _named(sources: DataFrame) -> DataFrame:
    """A table by source whose key can be told from another's ``source``."""
    return sources.withColumnRenamed("source", "owner")


def _copies(level: Column, preference: Column, max_copies: int) -> Column:
    """Expected copies of a document."""
    return F.least(F.lit(float(max_copies)), level * preference)


def with_copies(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
    weights: Sequence[float] = (3, 1, 2),
    share: float = 1.5,
    max_copies: int = 2,
    seed: int = 7,
) -> DataFrame:
    """Add to every document how often the mix takes it.

    New values, in a struct ``mix`` (which replaces a column of that name): ``size`` (words), ``source_size``,
    ``target`` (words, of its source) and ``copies``, 0 to ``max_copies``.  Null
    sources form a source of their own; null and blank texts have no words and
    no copies.  Each source's copies add up to its target, but for less than one
    document.  The choice depends on ids and ``seed`` only, so reruns agree;
    rows that share an id are taken alike.
    """
    size = word_count(text_col)
    sized = written(docs.select(F.col(id_col).alias("id"), F.col(source_col).alias("source"), size.alias("size")), "sized")
    plan = mixing_plan(sized, weights, share, max_copies, seed).select(F.struct("*").alias("plan"))
    expected = _copies(F.col("plan.level"), _preference(F.col("size")), max_copies)
    rank = _rank(F.col("id"), expected % 1, seed)
    one_more = (rank <= F.col("plan.cut")) | (rank == F.col("plan.filler"))
    copies = F.floor(expected) + F.when((expected % 1 > 0) & one_more, 1).otherwise(0)
    mix = F.struct(
        "size", "plan.source_size", "plan.target", F.when(F.col("size") > 0, copies).otherwise(0).cast("int").alias("copies")
    )
    return (
        docs.select(F.struct("*").alias("document"), F.col(id_col).alias("id"), F.col(source_col).alias("source"), size.alias("size"))
        .join(plan, F.col("source").eqNullSafe(F.col("plan.source")))
        .select(F.col("document").withField("mix", mix).alias("document"))
        .select("document.*")
    )
