"""Toxicity by a chain of linear classifiers.

The categories are predicted one after another. Each is a logistic regression
over the words of a text and the probabilities of the categories before it.
While fitting, those probabilities are predicted for documents that the earlier
model hasn't seen (out of fold), so that later models learn how far to trust
them.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizerModel, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidings.llm.labels import labelled_sample
from tidings.llm.tokens import WORDS_KEPT
from tidings.session import materialize

SAMPLE = 20_000  # labelled documents learned from, at most
TERMS = 1000  # most telling terms kept per category
FOLDS = 3

PARTS = re.compile(r"[^\W\d_]+|[^\w\s]+")


def word_terms(word: str) -> tuple[str, ...]:
    """Runs of letters, in lower case, and runs of signs within a word."""
    return tuple(PARTS.findall(word.lower()))


def distinct_terms(text: Column) -> Column:
    @F.pandas_udf("array<string>")
    def terms(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([list({p for w in set((t or "").split()) for p in word_terms(w)}) for t in texts], dtype=object)

    return terms(text)


def telling_terms(labelled: DataFrame, categories: list[str], count: int, least: int = 5) -> list[str]:
    """For each category the terms whose share of documents differs most, in
    standard errors, between its two classes."""
    totals = labelled.agg(F.count("*").alias("n"), *(F.sum(c).alias(c) for c in categories)).first()
    seen = materialize(
        labelled.select(*categories, F.explode("terms").alias("term"))
        .groupBy("term")
        .agg(F.count("*").alias("n"), *(F.sum(c).alias(c) for c in categories))
        .filter(F.col("n") >= least)
    )
    kept: set[str] = set()
    for c in categories:
        yes, no = totals[c] or 0, totals["n"] - (totals[c] or 0)
        if yes and no:
            share = F.col("n") / F.lit(float(totals["n"]))
            gap = F.col(c) / yes - (F.col("n") - F.col(c)) / no
            score = F.abs(gap) / F.sqrt(share * (1 - share) * (1 / yes + 1 / no) + 1e-12)
            kept |= {r[0] for r in seen.orderBy(score.desc(), "term").limit(count).select("term").collect()}
    return sorted(kept)


class Chain:
    """Weights of a fitted chain: one row per category, over terms and then over
    the probabilities of earlier categories."""

    def __init__(self, terms: list[str], biases: list[float], weights: list[np.ndarray]):
        self.biases, self.weights = biases, weights
        self.position = {t: i for i, t in enumerate(terms)}

    def probabilities(self, terms: set[int]) -> list[float]:
        found, at = [], np.fromiter(terms, np.int64, len(terms))
        for bias, w in zip(self.biases, self.weights):
            z = bias + w[at].sum() + w[len(self.position) :] @ np.asarray(found)
            found.append(float(1 / (1 + np.exp(-np.clip(z, -500, 500)))))
        return found


def fit_chain(labelled: DataFrame, categories: list[str], penalty: float = 0.002) -> Chain:
    """Fit on rows with ``terms`` (array) and a 0/1 column for each category, in the
    order of ``categories``. A category with one class keeps that class's
    probability for every text; without rows it is 0."""
    terms = telling_terms(labelled, categories, TERMS)
    if not terms:
        terms = [""]
    counted = CountVectorizerModel.from_vocabulary(terms, inputCol="terms", outputCol="words")
    counted.setBinary(True)
    table = materialize(
        counted.transform(labelled).select(
            *categories, "words", F.pmod(F.xxhash64("doc_id"), F.lit(FOLDS)).alias("fold")
        )
    )
    biases, weights, earlier = [], [], []
    for c in categories:
        inputs = VectorAssembler(inputCols=["words", *earlier], outputCol="features")
        ready = inputs.transform(table).withColumn("label", F.col(c))
        classes = {r[0] for r in table.select(c).distinct().collect()}
        if len(classes) < 2:
            biases.append(20.0 if classes == {1.0} else -20.0)
            weights.append(np.zeros(len(terms) + len(earlier)))
            table = table.withColumn(f"p_{c}", F.lit(float(classes == {1.0})))
        else:
            regression = LogisticRegression(regParam=penalty, maxIter=20)
            model = regression.fit(ready)
            biases.append(float(model.intercept))
            weights.append(model.coefficients.toArray())
            if c != categories[-1]:
                parts = None
                for fold in range(FOLDS):
                    model = regression.fit(ready.filter(F.col("fold") != fold))
                    part = model.transform(ready.filter(F.col("fold") == fold)).select(
                        *table.columns, vector_to_array("probability")[1].alias(f"p_{c}")
                    )
                    parts = parts.unionByName(part) if parts else part
                table = materialize(parts.coalesce(8))
        earlier.append(f"p_{c}")
    return Chain(terms, biases, weights)


def chain_probabilities(text: Column, chain: Chain, categories: list[str]) -> Column:
    """A struct with the probability of each category; NULL texts count as empty."""

    @F.pandas_udf(", ".join(f"{c} double" for c in categories))
    def predict(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        known: dict[str, tuple[int, ...]] = {}
        position = chain.position
        for texts in batches:
            rows = []
            for t in texts:
                words = set((t or "").split())
                if len(known) > WORDS_KEPT:
                    known = {}
                for w in words:
                    if w not in known:
                        known[w] = tuple(position[p] for p in word_terms(w) if p in position)
                rows.append(chain.probabilities({i for w in words for i in known[w]}))
            yield pd.DataFrame(rows, columns=categories, dtype="float64")

    return predict(text)


def score_toxicity(
    docs: DataFrame, labels: DataFrame, categories: list[str], rows: int = SAMPLE
) -> DataFrame:
    """``docs`` with a struct ``toxicity``: the probability of each category of
    ``categories``, columns of ``labels`` (beside ``doc_id``) in chain order."""
    sample = labelled_sample(docs, labels, categories, rows)
    labelled = materialize(
        sample.select("doc_id", *categories, distinct_terms(F.col("text")).alias("terms")).coalesce(8)
    )
    chain = fit_chain(labelled, categories)
    return docs.withColumn("toxicity", chain_probabilities(F.col("text"), chain, categories))
