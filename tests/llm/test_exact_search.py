"""Exact inner-product search against all products."""

import math

import numpy as np
import pytest

from tidings.llm import exact_search

SCHEMA = "vec_id long, embedding array<double>"


def all_products(rows, queries, k, scale=256):
    whole = {}
    for key, vector in rows:
        if key is not None and vector and all(x is not None and math.isfinite(x) for x in vector):
            values = [math.floor(scale * x) for x in vector]
            whole[key] = min(whole.get(key, values), values)
    out = []
    for query in queries:
        if query in whole:
            scores = sorted((-sum(x * y for x, y in zip(whole[query], v)), key) for key, v in whole.items() if key != query)
            out += [(query, rank, key, -score) for rank, (score, key) in enumerate(scores[:k], 1)]
    return sorted(out)


def found(spark, rows, every, k):
    vectors = spark.createDataFrame(rows, SCHEMA)
    result = exact_search.best_products(vectors, vectors.filter(f"vec_id % {every} = 0"), k)
    return sorted(tuple(row) for row in result.collect())


@pytest.mark.parametrize("length", [1.0, 1e5])
def test_equals_all_products(spark, monkeypatch, length):
    monkeypatch.setattr(exact_search, "BLOCK", 60)
    monkeypatch.setattr(exact_search, "PIVOTS", 6)
    rng = np.random.default_rng(5)
    centers = rng.normal(size=(5, 12))
    vectors = (centers[rng.integers(0, 5, 700)] + 0.2 * rng.normal(size=(700, 12))) * rng.uniform(0.2, 2, (700, 1)) * length
    rows = [(i, list(map(float, v))) for i, v in enumerate(vectors)]
    rows += [(1000 + i, rows[4][1]) for i in range(200)]  # many equal vectors
    rows += [(2000, None), (2001, []), (2010, [0.0] * 12), (2020, [None] * 12), (2030, [float("nan")] * 12), (None, rows[0][1])]
    rows += [(10, rows[3][1]), (2040, [1.0, -2.0])]
    keys = {key for key, _ in rows if key is not None and key % 10 == 0}
    assert found(spark, rows, 10, 5) == all_products(rows, keys, 5)


def test_few_or_no_vectors(spark):
    assert found(spark, [(0, [1.0, 0.5]), (1, [0.5, 1.0]), (2, [0.5, 1.0])], 1, 5) == all_products(
        [(0, [1.0, 0.5]), (1, [0.5, 1.0]), (2, [0.5, 1.0])], [0, 1, 2], 5
    )
    assert found(spark, [(0, [1.0])], 1, 5) == []
    assert found(spark, [(0, None)], 1, 5) == []
