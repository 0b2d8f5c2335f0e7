"""Text quality by a sparse ensemble of rules.

Shallow decision trees over text statistics propose conjunctive rules, one for
each path from a root.  A logistic model with a lasso penalty keeps the few that
matter and weighs them.  The result is a Spark column expression over the
statistics, so scoring needs no model object.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickdepth.llm.labelled import training_rows
from tickdepth.llm.tables import written
from tickdepth.llm.text import text_bytes

STATISTICS = (
    "log_words",
    "word_length",
    "distinct_words",
    "upper_case",
    "digits",
    "punctuation",
    "symbols",
    "exclamations",
    "lines_repeated",
    "lines_of_symbols",
    "lines_in_capitals",
    "words_a_line",
)

_UPPER = bytes(range(65, 91))
_LOWER = bytes(range(97, 123))
_DIGITS = b"0123456789"
_PUNCTUATION = b".,;:?!'\"()-"
_SYMBOLS = b"#$%&*+/<=>@[\\]^_`{|}~"


def _count(text: bytes, characters: bytes) -> int:
    return len(text) - len(text.translate(None, characters))


def statistics(text: bytes | None) -> list[float]:
    """The values of ``STATISTICS`` for a text; zeros for null and blank ones."""
    words = text.split() if text else []
    if not words:
        return [0.0] * len(STATISTICS)
    size = sum(map(len, words))
    upper = _count(text, _UPPER)
    lines = [line for line in text.split(b"\n") if line.strip()]
    symbols = sum(_count(line, _SYMBOLS) * 20 > len(line) for line in lines)
    capitals = sum(_count(line, _UPPER) > _count(line, _LOWER) for line in lines)
    return [
        float(np.log1p(len(words))),
        size / len(words),
        len(set(words)) / len(words),
        upper / size,
        _count(text, _DIGITS) / size,
        _count(text, _PUNCTUATION) / size,
        _count(text, _SYMBOLS) / size,
        text.count(b"!") / size,
        1 - len(set(lines)) / len(lines),
        symbols / len(lines),
        capitals / len(lines),
        len(words) / len(lines),
    ]


def statistics_column(text: str | Column) -> Column:
    """``STATISTICS`` of a text column, as an array of doubles."""

    @F.arrow_udf("array<double>")
    def measured(texts: pa.Array) -> pa.Array:
        return pa.array([statistics(value.as_py()) for value in texts], pa.list_(pa.float64()))

    return measured.asNondeterministic()(text_bytes(text))


@dataclass(frozen=True)
class Rule:
    """All conditions must hold: statistic number, True for "at most", limit."""

    conditions: tuple[tuple[int, bool, float], ...]

    def column(self, values: Column) -> Column:
        """Whether an array of statistics meets the rule."""
        tests = [values[i] <= limit if at_most else values[i] > limit for i, at_most, limit in self.conditions]
        return reduce(Column.__and__, tests)


@dataclass(frozen=True)
class RuleEnsemble:
    """Weighted rules; a score is the logistic function of their sum."""

    intercept: float
    weights: dict[Rule, float]

    def score(self, values: Column) -> Column:
        """Probability of label 1 for an array of statistics."""
        terms = [F.when(rule.column(values), weight).otherwise(0.0) for rule, weight in self.weights.items()]
        return 1 / (1 + F.exp(-reduce(Column.__add__, terms, F.lit(self.intercept))))


def _paths(node, held: tuple = ()) -> Iterator[Rule]:
    """Rules for the paths from a tree's root to each of its other nodes."""
    if held:
        yield Rule(held)
    if node.subtreeDepth() > 0:
        split = node.split()
        for child, at_most in ((node.leftChild(), True), (node.rightChild(), False)):
            yield from _paths(child, (*held, (split.featureIndex(), at_most, split.threshold())))


def fit_rules(rows: DataFrame, trees: int = 12, depth: int = 3, penalty: float = 0.002, seed: int = 7) -> RuleEnsemble:
    """Learn a rule ensemble from ``values`` (statistics) and ``label`` (0.0 or 1.0).

    With one class only, or no rows, every score is that class's share among the
    rows and one row of each class.
    """
    counts = dict(rows.groupBy("label").count().collect())
    zeros, ones = counts.get(0.0, 0), counts.get(1.0, 0)
    if not zeros or not ones:
        return RuleEnsemble(float(np.log((ones + 1) / (zeros + 1))), {})
    forest = RandomForestClassifier(
        featuresCol="features", labelCol="label", numTrees=trees, maxDepth=depth, seed=seed, minInstancesPerNode=5
    ).fit(rows.select("label", array_to_vector("values").alias("features")))
    rules = list(dict.fromkeys(rule for tree in forest.trees for rule in _paths(tree._call_java("rootNode"))))
    if not rules:
        return RuleEnsemble(float(np.log(ones / zeros)), {})
    met = F.array(*[rule.column(F.col("values")).cast("double") for rule in rules])
    lasso = LogisticRegression(
        featuresCol="met", labelCol="label", elasticNetParam=1.0, regParam=penalty, standardization=False, maxIter=60
    ).fit(rows.select("label", array_to_vector(met).alias("met")))
    weights = {rule: float(weight) for rule, weight in zip(rules, lasso.coefficients, strict=True) if weight}
    return RuleEnsemble(float(lasso.intercept), weights)


def fit_quality(
    docs: DataFrame, labels: DataFrame, usable: Column, label_col: str = "quality", max_rows: int = 20_000
) -> RuleEnsemble:
    """Learn quality from at most ``max_rows`` labelled documents for which ``usable`` holds.

    ``usable`` is a condition on the columns of ``labels``.
    """
    rows = training_rows(docs, labels, label_col, usable, max_rows)
    return fit_rules(written(rows.select("label", statistics_column("text").alias("values")), "statistics"))
