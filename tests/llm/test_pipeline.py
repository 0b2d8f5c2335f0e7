"""The stages of the corpus pipeline over the small sample tables."""

from pyspark.sql import functions as F

import corpus_pipeline
from tickdepth.llm.decontamination import find_leaks


def test_stages(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    before = spark.read.parquet(f"{folder}/documents.parquet")
    items = spark.read.parquet(f"{folder}/benchmark.parquet")
    result = corpus_pipeline.run(spark, folder)
    assert result.columns == [*before.columns, "copy"]
    kept = result.select("doc_id").distinct().count()
    assert 0.5 * before.count() < kept < before.count()
    assert result.where(F.size(find_leaks("text", items)["spans"]) > 0).count() == 0
    assert result.select(F.max("copy")).first()[0] == 2


def test_stages_keep_extra_columns(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    names = ["removed_lines", "mix", "others", "document", "statistics", "component_id", "size"]
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("*", *[F.lit(name).alias(name) for name in names])
    for _, stage in corpus_pipeline.STAGES:
        result = stage(spark, docs, folder)
        assert result.columns[: len(docs.columns)] == docs.columns
        assert result.select(names).distinct().collect() == [tuple(names)]


def test_stages_without_documents(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    empty = spark.read.parquet(f"{folder}/documents.parquet").limit(0)
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, empty, folder).count() == 0


def test_near_duplicates_with_null_and_repeated_ids(spark, make_docs):
    one, two, three = (" ".join(f"{name}{i}" for i in range(80)) for name in ("red", "green", "blue"))
    docs = make_docs([
        (None, one, "a"), (3, one, "b"), (3, one, "c"), (3, two, "d"), (2, two, "e"), (3, three, "f"),
        (None, "no id, and no copy of it", "g"), (None, "another text without an id", "h"), (None, "another text without an id", "i"),
    ])
    kept = corpus_pipeline.keep_one_of_near_duplicates(spark, docs.coalesce(1), "")
    assert kept.columns == docs.columns
    assert sorted(row.source for row in kept.collect()) == ["b", "e", "f", "g", "h"]
