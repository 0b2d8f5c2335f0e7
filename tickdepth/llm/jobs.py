"""Named jobs of this package over a folder of corpus tables.

Each job takes ``(spark, folder)`` and returns one row per document or vector.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickdepth.llm.decontamination import find_leaks
from tickdepth.llm.embeddings import near_duplicate_vectors
from tickdepth.llm.labelled import remainder
from tickdepth.llm.licenses import licence_scan
from tickdepth.llm.line_dedup import without_repeated_runs
from tickdepth.llm.mixing import with_copies
from tickdepth.llm.quality import fit_quality, statistics_column
from tickdepth.llm.repeated_passages import without_repeated_passages
from tickdepth.llm.secret_scan import ACCESS_KEY, ASSIGNED, HEX_STRING, KNOWN_FORMS, find_secrets
from tickdepth.llm.simhash import near_duplicates
from tickdepth.llm.tables import written
from tickdepth.llm.token_counts import read_vocabulary, token_count
from tickdepth.llm.toxicity import fit_toxicity
from tickdepth.llm.vector_codes import compressed, fit_codebooks
from tickdepth.llm.whitening import fit_whitening, whitened


def _table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{source_dir}/{name}.parquet")


def toxicity_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Probability that each document is toxic; a quarter of the documents is held out of training."""
    docs = _table(spark, source_dir, "documents").select("doc_id", "text")
    held_out = F.coalesce(remainder("doc_id", 4) == 2, F.lit(False))
    model = fit_toxicity(docs, _table(spark, source_dir, "labels"), usable=~held_out)
    return model.score(docs).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted")
    )


def quality_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Probability that each document is of good quality; a fifth of the documents is held out of training."""
    docs = _table(spark, source_dir, "documents").select("doc_id", "text")
    held_out = F.coalesce(remainder("doc_id", 5) == 0, F.lit(False))
    rules = fit_quality(docs, _table(spark, source_dir, "labels"), usable=~held_out)
    return (
        docs.select("doc_id", held_out.alias("held_out"), statistics_column("text").alias("values"))
        .select("doc_id", "held_out", rules.score(F.col("values")).alias("score"))
        .withColumn("predicted", (F.col("score") >= 0.3).cast("int"))
    )


def licence_labels(spark: SparkSession, source_dir: str) -> DataFrame:
    """Licences named in each document, with the places of the naming phrases."""
    found = F.col("found")

    def labels(column: Column) -> Column:
        return F.array_join(F.array_sort(F.array_distinct(column)), ",")

    return (
        _table(spark, source_dir, "documents")
        .select("doc_id", licence_scan("text").alias("found"))
        .select(
            "doc_id",
            found["n_words"].alias("n_words"),
            F.size(found["places"]).cast("long").alias("n_base"),
            F.array_min(found["places"]["first"]).alias("first_word"),
            F.array_max(found["places"]["first"]).alias("last_word"),
            labels(found["places"]["label"]).alias("base_labels"),
            labels(F.concat(found["places"]["label"], found["spans"]["label"])).alias("labels"),
            found["score"].alias("score"),
        )
    )


def benchmark_leaks(spark: SparkSession, source_dir: str) -> DataFrame:
    """Words of each document that lie in ten-word windows of benchmark items, and those items."""
    found, spans = F.col("found"), F.col("found.spans")
    n_hit = F.aggregate(spans, F.lit(0).cast("long"), lambda total, span: total + span["last"] - span["first"] + 1)
    return (
        _table(spark, source_dir, "documents")
        .select("doc_id", find_leaks("text", _table(spark, source_dir, "benchmark"), window=10).alias("found"))
        .select(
            "doc_id",
            found["n_words"].alias("n_words"),
            n_hit.alias("n_hit"),
            F.size(found["items"]).cast("long").alias("n_items"),
            F.sha2(F.array_join(found["items"], ","), 256).alias("items_sha256"),
            (F.size(spans) > 0).alias("contaminated"),
        )
    )


def simhash_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """SimHash fingerprint of each document and the group of near duplicates it belongs to."""
    return near_duplicates(_table(spark, source_dir, "documents"), shingle_words=4, max_bits=4)


def source_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    """Words that a mix of all sources takes from each document, with its source's target."""
    mix = F.col("mix")
    return with_copies(_table(spark, source_dir, "documents").select("doc_id", "source", "text")).select(
        "doc_id",
        mix["size"].alias("size"),
        mix["source_size"].alias("source_size"),
        mix["target"].alias("target"),
        (mix["copies"] * mix["size"]).alias("taken"),
    )


def repeated_line_runs(spark: SparkSession, source_dir: str) -> DataFrame:
    """Documents without the passages that an earlier document, or an earlier place, already has."""
    docs = _table(spark, source_dir, "documents").select("doc_id", "text")
    return without_repeated_runs(docs).select(
        "doc_id", F.coalesce("removed_lines", F.lit(0)).cast("long").alias("removed_lines"), "text"
    )


def repeated_passages(spark: SparkSession, source_dir: str) -> DataFrame:
    """What is left of each document without the passages of 50 bytes or more that an earlier one has."""
    docs = _table(spark, source_dir, "documents").select("doc_id", "text")
    removed = F.aggregate("removed", F.lit(0).cast("long"), lambda total, run: total + run["end"] - run["start"])
    return without_repeated_passages(docs, min_bytes=50).select(
        "doc_id",
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        removed.alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def vector_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """Links of each embedding to others of its label with a cosine of 0.93 or more, and its group."""
    return near_duplicate_vectors(_table(spark, source_dir, "embeddings"), threshold=0.93)


def vector_codes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each embedding as four codebook numbers, with its squared error and the error of all vectors of its label."""
    vectors = _table(spark, source_dir, "embeddings").select("vec_id", "embedding", "label")
    books = fit_codebooks(vectors, parts=4, entries=256, rounds=4)
    coded = written(compressed(vectors, books).select("vec_id", "label", "compressed.*"), "vector-codes")
    by_label = coded.groupBy(F.col("label").alias("of_label")).agg(F.sum("error").alias("label_error"))
    return coded.join(by_label, F.col("label").eqNullSafe(F.col("of_label"))).select(
        "vec_id", "code", "error", "label_error", F.lit(books.sha256()).alias("codebooks_sha256")
    )


def whitened_vectors(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each embedding on the up to 32 main components of all embeddings, scaled to unit variance."""
    vectors = _table(spark, source_dir, "embeddings").select("vec_id", "embedding")
    fitted = fit_whitening(vectors, components=32)
    explained = [float(variance) / fitted.total_variance for variance in fitted.variances]
    shares = F.array(*map(F.lit, explained)).cast("array<double>")
    return whitened(vectors, fitted).select(
        "vec_id",
        F.posexplode("whitening.whitened").alias("place", "whitened"),
        F.col("whitening.deviation").alias("deviation"),
    ).select(
        "vec_id",
        (F.col("place") + 1).alias("component"),
        F.lit(fitted.n).cast("long").alias("n"),
        "deviation",
        "whitened",
        shares[F.col("place")].alias("explained"),
        F.lit(fitted.identity_error(vectors)).alias("identity_error"),
    )


def secret_spans(spark: SparkSession, source_dir: str) -> DataFrame:
    """Places of passwords, access keys, hexadecimal secrets and other credentials in each document."""
    base = (ASSIGNED, ACCESS_KEY, HEX_STRING)
    docs = _table(spark, source_dir, "documents").select("doc_id", "text")

    def count(rank: int) -> Column:
        return F.size(F.filter("secrets", lambda span: span["rank"] == rank)).cast("long")

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda span: F.concat_ws(":", span["kind"], span["start"], span["end"])), ",")

    return find_secrets(docs, (*base, *KNOWN_FORMS)).select(
        "doc_id",
        count(0).alias("n_assign"),
        count(1).alias("n_access"),
        count(2).alias("n_hex"),
        F.sha2(listed(F.filter("secrets", lambda span: span["rank"] < len(base))), 256).alias("base_sha256"),
        listed(F.col("secrets")).alias("spans"),
    )


def token_counts(spark: SparkSession, source_dir: str, vocabulary: str | None = None) -> DataFrame:
    """Characters and tokens of each document.

    ``vocabulary`` is a rank file of byte tokens; by default the one for English
    in the folder that the environment variable TOKENIZER_DIR names.
    """
    path = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    return _table(spark, source_dir, "documents").select(
        "doc_id",
        F.coalesce(F.length("text"), F.lit(0)).cast("long").alias("n_chars"),
        token_count(spark, "text", read_vocabulary(path)).alias("n_tokens"),
    )
