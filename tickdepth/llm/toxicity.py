"""Toxicity by gradient-boosted trees over a few dense features, calibrated by isotonic regression.

The features are how densely abusive words occur, how near they stand to words
of address, and how much of the text is in capitals, punctuation or disguised
spelling.  The lexicon of abusive words is a short list of common ones and the
words and word beginnings that the labelled texts show to be typical.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from math import log1p

import pyarrow as pa
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickdepth.llm.labelled import training_rows
from tickdepth.llm.tables import written
from tickdepth.llm.text import plain_words, text_bytes

#: Common insults, lower-cased.
INSULTS = (
    "bastard", "clown", "disgusting", "dumb", "fool", "idiot", "imbecile", "jerk", "loser", "moron",
    "pathetic", "scum", "stupid", "trash", "worthless",
)

#: Words of address in English, German, French and Spanish.
SECOND_PERSON = (
    "you", "your", "yours", "yourself", "du", "dich", "dir", "dein", "deine", "ihr", "euch", "tu", "te", "toi",
    "ton", "ta", "vous", "votre", "tú", "ti", "tus", "usted", "ustedes", "vosotros",
)

#: Lengths of the word beginnings that the lexicon may hold, beside whole words.
STEMS = (4, 5, 6)
#: Words of address count as near within so many words.
NEAR = 5

_UPPER = bytes(range(65, 91))
_PUNCTUATION = b".,;:?!'\"()-"
_DISGUISE = bytes.maketrans(b"013457@$!", b"oieastasi")


def _stems(word: bytes) -> list[bytes]:
    """A word, and its beginnings marked with a star."""
    return [word, *(word[:size] + b"*" for size in STEMS if len(word) > size)]


def _abusive(word: bytes, lexicon: frozenset[bytes]) -> bool:
    return word in lexicon or any(word[:size] + b"*" in lexicon for size in STEMS if len(word) > size)


def features(text: bytes | None, lexicon: frozenset[bytes]) -> list[float]:
    """Dense features of a text; zeros for null and empty ones."""
    words = plain_words(text)
    if not words:
        return [0.0] * 9
    known = {word: _abusive(word, lexicon) for word in set(words)}
    hits = [place for place, word in enumerate(words) if known[word]]
    address = set(map(str.encode, SECOND_PERSON))
    near = sum(not address.isdisjoint(words[max(0, place - NEAR) : place + NEAR + 1]) for place in hits)
    disguised = [
        plain
        for piece in text.lower().split()
        if piece.isascii() and not piece.isalpha() and (plain := piece.strip(_PUNCTUATION)) and not plain.isalnum() | plain.isdigit()
    ]
    revealed = sum(_abusive(piece.translate(_DISGUISE), lexicon) for piece in disguised)
    size = len(text)
    return [
        len(hits) / len(words),
        float(len(hits)),
        float(len({words[place] for place in hits})),
        near / len(words),
        (size - len(text.translate(None, _UPPER))) / size,
        (size - len(text.translate(None, _PUNCTUATION))) / size,
        len(disguised) / len(words),
        float(revealed),
        log1p(len(words)),
    ]


def features_column(text: str | Column, lexicon: frozenset[bytes]) -> Column:
    """:func:`features` of a text column, as an array of doubles."""

    @F.arrow_udf("array<double>")
    def measured(texts: pa.Array) -> pa.Array:
        return pa.array([features(value.as_py(), lexicon) for value in texts], pa.list_(pa.float64()))

    return measured.asNondeterministic()(text_bytes(text))


def learn_lexicon(rows: DataFrame, min_share: float = 0.01, min_ratio: float = 12.0, max_size: int = 2_000) -> frozenset[bytes]:
    """Words and word beginnings typical of toxic texts, with the common insults.

    ``rows`` has ``text`` and ``label``.  An entry occurs in at least three toxic
    texts and ``min_share`` of them, and ``min_ratio`` times as often as in the
    others; the ``max_size`` most typical ones stay.
    """

    def counted(only: frozenset[bytes] | None):
        def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            found: Counter[bytes] = Counter()
            for batch in batches:
                for text in batch.column(0):
                    stems = {stem for word in set(plain_words(text.as_py())) for stem in _stems(word)}
                    found.update(stems if only is None else stems & only)
            yield pa.record_batch({"stem": pa.array(list(found), pa.binary()), "n": pa.array(list(found.values()), pa.int64())})

        return count

    def frequencies(label: int, only: frozenset[bytes] | None) -> DataFrame:
        texts = rows.where(F.col("label") == label).select(text_bytes("text"))
        return texts.mapInArrow(counted(only), "stem binary, n bigint").groupBy("stem").agg(F.sum("n").alias("n"))

    totals = dict(rows.groupBy("label").count().collect())
    toxic, clean = totals.get(1.0, 0), totals.get(0.0, 0)
    least = max(3, int(min_share * toxic))
    frequent = frequencies(1, None).where(F.col("n") >= least).orderBy(F.desc("n"), "stem").limit(10 * max_size).collect()
    candidates = {bytes(stem): n for stem, n in frequent}
    others = {bytes(stem): n for stem, n in frequencies(0, frozenset(candidates)).collect()}
    ratio = {stem: (n / (toxic + 1)) / ((others.get(stem, 0) + 0.5) / (clean + 1)) for stem, n in candidates.items()}
    typical = sorted((stem for stem in ratio if ratio[stem] >= min_ratio), key=lambda stem: (-ratio[stem], stem))
    return frozenset(typical[:max_size]) | frozenset(map(str.encode, INSULTS))


@dataclass(frozen=True)
class ToxicityModel:
    """A lexicon, boosted trees and their calibration; without trees every score is ``prior``."""

    lexicon: frozenset[bytes]
    prior: float
    trees: GBTClassificationModel | None = None
    calibration: IsotonicRegressionModel | None = None

    def score(self, docs: DataFrame, text_col: str = "text", score_col: str = "score") -> DataFrame:
        """Add (or replace) ``score_col``, the probability that a text is toxic; null and empty texts get one too."""
        if self.trees is None:
            return docs.withColumn(score_col, F.lit(self.prior))
        measured = docs.select(
            F.struct("*").alias("document"), array_to_vector(features_column(text_col, self.lexicon)).alias("features")
        )
        scored = self.calibration.transform(self.trees.transform(measured))
        score = F.greatest(F.lit(0.0), F.least(F.lit(1.0), "calibrated"))
        return scored.select(F.col("document").withField(score_col, score).alias("document")).select("document.*")


def fit_toxicity(
    docs: DataFrame, labels: DataFrame, usable: Column, label_col: str = "toxic", max_rows: int = 20_000, seed: int = 7
) -> ToxicityModel:
    """Learn toxicity from at most ``max_rows`` labelled documents for which ``usable`` holds.

    ``usable`` is a condition on the columns of ``labels``.  Three quarters of
    the rows grow the trees, the rest calibrate them.  If either part lacks a
    class, scores are the share of toxic rows.
    """
    rows = training_rows(docs, labels, label_col, usable, max_rows)
    growing = F.pmod(F.xxhash64(F.lit(seed), "id"), F.lit(4)) != 0
    lexicon = learn_lexicon(rows.where(growing))
    measured = written(
        rows.select("label", growing.alias("growing"), features_column("text", lexicon).alias("values")), "toxicity"
    ).select("label", "growing", array_to_vector("values").alias("features"))
    counts = {(grows, label): n for grows, label, n in measured.groupBy("growing", "label").count().collect()}
    if len(counts) < 4:
        toxic = sum(n for (_, label), n in counts.items() if label == 1.0)
        return ToxicityModel(lexicon, (toxic + 0.5) / (sum(counts.values()) + 1))
    boosting = GBTClassifier(
        featuresCol="features",
        labelCol="label",
        predictionCol="class",
        maxDepth=3,
        maxIter=15,
        stepSize=0.3,
        seed=seed,
    )
    trees = boosting.fit(measured.where("growing"))
    calibration = IsotonicRegression(
        featuresCol="probability", featureIndex=1, labelCol="label", predictionCol="calibrated"
    ).fit(trees.transform(measured.where("not growing")))
    return ToxicityModel(lexicon, 0.0, trees, calibration)
