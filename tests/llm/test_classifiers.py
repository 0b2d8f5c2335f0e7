"""Held-out accuracy of the classifiers on made-up texts, and their scores of odd rows."""

import random

import pytest
from pyspark.sql import functions as F

from tickdepth.llm.labelled import remainder
from tickdepth.llm.quality import fit_quality, statistics_column
from tickdepth.llm.toxicity import fit_toxicity

WORDS = "river stone quiet morning walked toward gentle market paper window yellow garden letter summer".split()


@pytest.fixture(scope="module")
def labelled(spark, make_docs):
    """Prose, some of it noisy (quality 0) and some with an invented insult in varying endings (toxic 1)."""
    rng = random.Random(8)
    rows, labels = [], []
    for key in range(600):
        words = rng.choices(WORDS, k=rng.randint(30, 90))
        noisy, toxic = rng.random() < 0.25, rng.random() < 0.25
        if toxic:
            for _ in range(3):
                words.insert(rng.randrange(len(words)), "zorgab" + rng.choice(("", "el", "ing", "ost")))
        if noisy:
            words = [word + rng.choice(("$$", "##", "&&")) for word in words]
        rows.append((key, " ".join(words) + ".", "a"))
        labels.append((key, int(not noisy), int(toxic)))
    labels += [(10_000, None, None), (10_001, 1, 0)]
    return make_docs(rows), spark.createDataFrame(labels, "doc_id long, quality int, toxic int")


def right_share(scored, labels, label):
    held_out = scored.where(remainder("doc_id", 4) == 2).join(labels.select("doc_id", F.col(label).alias("truth")), "doc_id")
    return held_out.select(F.avg(((F.col("score") >= 0.5).cast("int") == F.col("truth")).cast("double"))).first()[0]


def test_quality(labelled, make_docs, odd_rows):
    docs, labels = labelled
    rules = fit_quality(docs, labels, usable=remainder("doc_id", 4) != 2)
    assert 0 < len(rules.weights) < 60

    def score(table):
        return table.withColumn("v", statistics_column("text")).withColumn("score", rules.score(F.col("v")))

    assert right_share(score(docs), labels, "quality") > 0.97
    assert all(0 <= row.score <= 1 for row in score(make_docs(odd_rows)).collect())


def test_toxicity(labelled, make_docs, odd_rows):
    docs, labels = labelled
    model = fit_toxicity(docs, labels, usable=remainder("doc_id", 4) != 2)
    assert b"zorga*" in model.lexicon and b"river" not in model.lexicon
    scored = model.score(docs)
    assert scored.columns == [*docs.columns, "score"]
    assert right_share(scored, labels, "toxic") > 0.97
    assert all(0 <= row.score <= 1 for row in model.score(make_docs(odd_rows)).collect())


def test_without_usable_labels(labelled, make_docs):
    docs, labels = labelled
    nothing = F.lit(False)
    assert fit_toxicity(docs, labels, usable=nothing).score(docs.limit(3)).first().score == 0.5
    rules = fit_quality(docs, labels, usable=nothing)
    assert docs.limit(1).select(rules.score(statistics_column("text")).alias("s")).first().s == 0.5
    one_class = fit_quality(docs, labels, usable=F.col("quality") == 1)
    assert docs.limit(1).select(one_class.score(statistics_column("text")).alias("s")).first().s > 0.9
