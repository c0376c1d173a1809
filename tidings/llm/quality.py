"""Text quality by a sparse ensemble of rules.

A small forest of shallow trees is fitted on statistics of labelled texts. Each
path from a root to a node is a rule ("few distinct words and many symbols"),
a logistic regression with a lasso penalty keeps the rules that matter, and the
result is one Spark column expression over the statistics.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from operator import add, and_, eq

import numpy as np
import pandas as pd
from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidings.llm.columns import unused_name
from tidings.llm.labels import labelled_sample
from tidings.session import materialize

SAMPLE = 20_000  # labelled documents learned from, at most

STATISTICS = [
    "log_words",  # logarithm of the number of words
    "word_length",  # bytes per word
    "letters",  # shares of all bytes
    "capitals",
    "digits",
    "marks",  # sentence punctuation
    "symbols",  # any other printable sign
    "lines",  # line breaks per word
    "distinct",  # distinct words, as a share of all
    "repeated",  # words equal to the word before them
    "distinct_halves",  # distinct words of the first half that the second half lacks
]

_BYTES = np.arange(256)
_CAPITAL = (_BYTES >= 65) & (_BYTES <= 90)
_LETTER = _CAPITAL | ((_BYTES >= 97) & (_BYTES <= 122)) | (_BYTES >= 128)
_DIGIT = (_BYTES >= 48) & (_BYTES <= 57)
_MARK = np.isin(_BYTES, list(b".,;:'\"?-()"))
_SYMBOL = (_BYTES > 32) & (_BYTES < 127) & ~_LETTER & ~_DIGIT & ~_MARK


def _statistics(text: str) -> list[float]:
    data = text.encode()
    words = text.split()
    if not words:
        return [0.0] * len(STATISTICS)
    counts = np.bincount(np.frombuffer(data, np.uint8), minlength=256)
    n, size, half = len(words), len(data), len(words) // 2
    front = set(words[:half])
    back = set(words[half:])
    shares = [float(counts[kind].sum()) / size for kind in (_LETTER, _CAPITAL, _DIGIT, _MARK, _SYMBOL)]
    return [
        float(np.log(n)),
        size / n,
        *shares,
        float(counts[10]) / n,
        len(front | back) / n,
        sum(map(eq, words, words[1:])) / n,
        len(front - back) / max(1, len(front)),
    ]


def text_statistics(text: Column) -> Column:
    """A struct of :data:`STATISTICS` over the whole text; all 0 without any word."""

    @F.pandas_udf(", ".join(f"{name} double" for name in STATISTICS))
    def measure(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            yield pd.DataFrame([_statistics(t or "") for t in texts], columns=STATISTICS, dtype="float64")

    return measure(text)


@dataclass(frozen=True)
class RuleModel:
    """Weighted rules; each rule is a tuple of ``(statistic, is above, threshold)``."""

    intercept: float
    rules: tuple[tuple[float, tuple[tuple[str, bool, float], ...]], ...]

    def score(self, statistics: str) -> Column:
        """The probability of label 1 from a struct column of statistics."""
        terms = [F.lit(w) * rule_column(rule, statistics) for w, rule in self.rules]
        return F.lit(1.0) / (F.lit(1.0) + F.exp(-reduce(add, terms, F.lit(self.intercept))))


def rule_column(rule: tuple[tuple[str, bool, float], ...], statistics: str) -> Column:
    """1.0 where all conditions of a rule hold, else 0.0."""
    tests = [
        F.col(f"{statistics}.{name}") > limit if above else F.col(f"{statistics}.{name}") <= limit
        for name, above, limit in rule
    ]
    return reduce(and_, tests).cast("double")


def tree_rules(description: str) -> set[tuple[tuple[str, bool, float], ...]]:
    """Every path of a fitted tree, read from its printed form."""
    found, path = set(), []
    for line in description.splitlines():
        if m := re.match(r"( *)(?:If|Else) \(feature (\d+) (<=|>) (\S+)\)", line):
            path = [p for p in path if p[0] < len(m[1])]
            path.append((len(m[1]), (STATISTICS[int(m[2])], m[3] == ">", float(m[4]))))
            found.add(tuple(condition for _, condition in path))
    return found


def fit_rules(
    labelled: DataFrame, label: str, trees: int = 12, depth: int = 3, penalty: float = 0.002, seed: int = 0
) -> RuleModel:
    """Fit on rows with a struct ``statistics`` and a 0/1 ``label``. With fewer than
    two classes the score is the same for every text: the label seen, or 0.5."""
    classes = {r[0]: r[1] for r in labelled.groupBy(label).count().collect()}
    if len(classes) < 2:
        return RuleModel({0.0: -20.0, 1.0: 20.0}.get(next(iter(classes), None), 0.0), ())
    numbers = [f"statistics.{name}" for name in STATISTICS]
    table = VectorAssembler(inputCols=STATISTICS, outputCol="features").transform(
        labelled.select(F.col(label).alias("label"), "statistics", *numbers)
    )
    forest = RandomForestClassifier(
        numTrees=trees, maxDepth=depth, featureSubsetStrategy="onethird", minInstancesPerNode=5, seed=seed
    ).fit(table)
    rules = sorted(set().union(*(tree_rules(t.toDebugString) for t in forest.trees)))
    if not rules:
        share = classes[1.0] / sum(classes.values())
        return RuleModel(float(np.log(share / (1 - share))), ())
    names = [f"rule_{i}" for i in range(len(rules))]
    held = labelled.select(
        F.col(label).alias("label"), *(rule_column(r, "statistics").alias(n) for n, r in zip(names, rules))
    )
    fitted = LogisticRegression(elasticNetParam=1.0, regParam=penalty, maxIter=60).fit(
        materialize(VectorAssembler(inputCols=names, outputCol="features").transform(held).select("label", "features"))
    )
    weights = fitted.coefficients.toArray().tolist()
    return RuleModel(fitted.intercept, tuple((w, r) for w, r in zip(weights, rules) if w))


def score_quality(
    docs: DataFrame, labels: DataFrame, learn_from: DataFrame, rows: int = SAMPLE, score: str = "quality_score"
) -> DataFrame:
    """``docs`` with a column ``score`` from 0 to 1 (higher: label 1 is
    likelier), learned from ``labels`` (``doc_id, quality``) of ``learn_from``.

    NULL texts are scored as empty ones. Only the text is judged: no other
    column enters a score."""
    sample = labelled_sample(learn_from, labels, ["quality"], rows)
    labelled = materialize(
        sample.select("quality", text_statistics(F.col("text")).alias("statistics")).coalesce(8)
    )
    model = fit_rules(labelled, "quality")
    statistics = unused_name(docs, "text_statistics")
    return (
        docs.withColumn(statistics, text_statistics(F.col("text")))
        .withColumn(score, model.score(statistics))
        .drop(statistics)
    )
