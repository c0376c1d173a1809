"""Ranked lexical search against scoring every document. All texts are made up for the tests."""

import math
import random
import re
from collections import Counter

from tidings.llm import lexical_search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def score_all(docs, items, k):
    """``item_id, rank, doc_id, score`` by the plain definition."""
    lower = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})
    counts = [(i, Counter(TERM.findall((text or "").translate(lower)))) for i, text in docs]
    documents = sum(bool(c) for _, c in counts)
    total = sum(sum(c.values()) for _, c in counts)
    holding = Counter(term for _, c in counts for term in c)
    out = []
    for item_id, text in items:
        terms = set(TERM.findall((text or "").translate(lower)))
        weight = {t: math.floor(1000 * math.log((2 * documents + 2) / (2 * holding[t] + 1))) for t in terms}
        scores = []
        for doc_id, c in counts:
            length = 50 + 50 * sum(c.values()) * documents // total if total else 0
            score = sum(weight[t] * (1_000_000_000 * c[t] // (1000 * c[t] + 20 * length)) for t in terms if c[t])
            if score > 0 and doc_id is not None:
                scores.append((-score, doc_id))
        out += [(item_id, rank, doc_id, -score) for rank, (score, doc_id) in enumerate(sorted(scores)[:k], 1)]
    return sorted(out)


def ranked(spark, docs, items, k):
    docs = spark.createDataFrame(docs, "doc_id long, text string").repartition(5)
    found = lexical_search.rank_documents(docs, spark.createDataFrame(items, "item_id long, text string"), k)
    return sorted(tuple(row) for row in found.collect())


def test_equals_scoring_every_document(spark, monkeypatch):
    monkeypatch.setattr(lexical_search, "ITEMS", 7)
    rng = random.Random(3)
    words = [f"w{i}" for i in range(60)] + ["Æble", "ÆBLE", "é1", "X2"]
    often = [1 / (i + 1) for i in range(len(words))]

    def text(longest):
        return rng.choice([" ", ", ", "\n"]).join(rng.choices(words, often, k=rng.randint(1, longest)))

    docs = [(i, text(40)) for i in range(900)]
    docs += [(1000 + i, docs[7][1]) for i in range(60)] + [(2000, None), (2001, ""), (2002, "-- ?"), (None, docs[7][1]), (3, docs[3][1])]
    items = [(i, text(12)) for i in range(15)] + [(50, docs[7][1]), (51, None), (52, "nowhere"), (3, "w1"), (3, "w1")]
    assert ranked(spark, docs, items, 10) == score_all(docs, items, 10)


def test_empty_tables_and_texts_without_terms(spark):
    assert ranked(spark, [], [(1, "a b")], 5) == []
    assert ranked(spark, [(1, "a b")], [], 5) == []
    assert ranked(spark, [(1, "?"), (2, None)], [(1, "a b")], 5) == []
    assert ranked(spark, [(1, "A b"), (2, "c"), (4, "c")], [(1, "a")], 5) == score_all([(1, "A b"), (2, "c"), (4, "c")], [(1, "a")], 5)
