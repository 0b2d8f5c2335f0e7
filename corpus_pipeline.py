"""From raw documents to a training mix, in five stages.

Each stage takes the documents that the one before it kept.  Its function of
``(spark, docs, folder)`` returns a DataFrame; ``folder`` holds the tables
``labels`` and ``benchmark``.  All stages but the last return the columns they
got.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickdepth.llm.decontamination import decontaminate
from tickdepth.llm.labelled import remainder
from tickdepth.llm.line_dedup import without_repeated_runs
from tickdepth.llm.mixing import with_copies
from tickdepth.llm.quality import fit_quality, statistics_column
from tickdepth.llm.simhash import near_duplicates
from tickdepth.llm.tables import written


def _measured(docs: DataFrame) -> DataFrame:
    """Documents with ``n_chars``, where they have it, as long as their changed texts."""
    if "n_chars" not in docs.columns:
        return docs
    return docs.withColumn("n_chars", F.coalesce(F.length("text").cast(docs.schema["n_chars"].dataType), "n_chars"))


def keep_good_quality(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Drop documents that the quality classifier rejects."""
    labels = spark.read.parquet(f"{source_dir}/labels.parquet")
    rules = fit_quality(docs, labels, usable=remainder("doc_id", 5) != 0)
    measured = docs.select(F.struct("*").alias("document"), statistics_column("text").alias("statistics"))
    return measured.where(rules.score(F.col("statistics")) >= 0.3).select("document.*")


def delete_repeated_lines(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Delete passages that occurred before, and documents of which nothing is left."""
    others = [name for name in docs.columns if name not in ("doc_id", "text")]
    rest = without_repeated_runs(docs.select("doc_id", "text", F.struct(*others).alias("others")), min_words=50)
    emptied = F.col("removed_lines").isNotNull() & (F.trim("text") == "")
    return _measured(rest.where(~emptied).select("doc_id", "text", "others.*").select(*docs.columns))


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near duplicates.

    Of rows with one id the first counts as the smallest; null ids come last.
    """
    rows = written(docs.select(F.struct("*").alias("document"), F.monotonically_increasing_id().alias("row")), "numbered")
    doc_id = F.col("document.doc_id")
    place = F.struct(doc_id.isNull().alias("unnamed"), doc_id.alias("id"), F.col("row"))
    groups = near_duplicates(rows.select(place.alias("place"), "document.text"), "place", shingle_words=4, max_bits=4)
    others = written(groups.where("place.row != component_id.row").select("place.row"), "near-duplicates")
    return rows.join(others, "row", "left_anti").select("document.*")


def cut_benchmark_items(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Cut ten-word windows of benchmark items, and drop documents that mostly consist of them."""
    return _measured(decontaminate(docs, spark.read.parquet(f"{source_dir}/benchmark.parquet"), window=10))


def mix_sources(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Take documents, some of them twice, so that sources reach their targets; sets ``copy``, from 1."""
    packed = docs.select(F.struct("*").alias("document"), "doc_id", "text", "source")
    return (
        with_copies(packed)
        .where("mix.copies > 0")
        .select("document", F.explode(F.sequence(F.lit(1), F.col("mix.copies"))).alias("copy"))
        .select(F.col("document").withField("copy", F.col("copy")).alias("document"))
        .select("document.*")
    )


STAGES = [
    ("quality", keep_good_quality),
    ("line_dedup", delete_repeated_lines),
    ("near_duplicates", keep_one_of_near_duplicates),
    ("decontamination", cut_benchmark_items),
    ("mixing", mix_sources),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents``, writing the result of each."""
    docs = spark.read.parquet(f"{source_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, source_dir), name)
    return docs
