"""Invariants for queries whose values depend on a trained model or a random draw."""

from __future__ import annotations

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from tidings.operators.interactions import sample_users
from tidings.plans import content
from tidings.plans.common import Inputs
from tidings.plans.content import _fit_topics, text_model
from tidings.sources import ARTICLES_SCHEMA


def test_sample_is_exact_repeatable_and_order_free(spark, sf001):
    cohort = Inputs(spark, sf001).cohort()
    everyone = {r.user_id for r in cohort.collect()}
    a = {r.user_id for r in sample_users(cohort, 100, 0).collect()}
    b = {r.user_id for r in sample_users(cohort.repartition(7).orderBy(F.rand(3)), 100, 0).collect()}
    c = {r.user_id for r in sample_users(cohort, 100, 1).collect()}
    assert len(a) == min(100, len(everyone)) and a <= everyone
    assert a == b and a != c
    small = spark.createDataFrame([(1,), (2,), (2,)], "user_id bigint")
    assert sorted(r.user_id for r in sample_users(small, 100, 0).collect()) == [1, 2]


def test_topic_mixtures_sum_to_one_and_empty_articles_are_uniform(spark):
    rows = [
        dict(article_id=i, title=text, subtitle=None, body=None, category_str=None, article_type="standard",
             premium=False, published_time=None, last_modified_time=dt.datetime(2023, 6, 1),
             total_pageviews=None, total_read_time=None)
        for i, text in enumerate(["storm regn vind", "regn vind sol", "fotball kamp mål", "kamp mål seier", "!!"])
    ]
    arts = spark.createDataFrame(rows, ARTICLES_SCHEMA)
    stops = spark.createDataFrame([("og", "function")], "word string, kind string")
    model = text_model(arts, stops, 1000)
    first = {r.article_id: r.topics for r in _fit_topics(model, 3, 10, 1, None).collect()}
    again = {r.article_id: r.topics for r in _fit_topics(model, 3, 10, 1, None).collect()}
    assert set(first) == set(range(5))
    for topics in first.values():
        assert len(topics) == 3 and min(topics) >= 0 and sum(topics) == pytest.approx(1.0, abs=1e-6)
    assert first[4] == pytest.approx([1 / 3] * 3)
    for key in first:
        assert first[key] == pytest.approx(again[key], abs=1e-12)


def test_topic_profiles_are_mixtures(spark, sf0001):
    profiles = content.topic_profiles(spark, sf0001).collect()
    assert profiles
    for row in profiles:
        assert len(row.topics) == 20 and sum(row.topics) == pytest.approx(1.0, abs=1e-6)


def test_lda_lists_are_unread_and_serve_the_tfidf_targets(spark, sf0001):
    inputs = Inputs(spark, sf0001)
    read = {r.user_id: set(r.article_id_fixed) for r in inputs.history_train.collect()}
    lda = {r.user_id: r.recommended_article_ids for r in content.recommend_lda_job(spark, sf0001).collect()}
    tfidf = {r.user_id for r in content.recommend_tfidf_job(spark, sf0001).collect()}
    assert set(lda) == tfidf
    for user, ids in lda.items():
        assert 0 < len(ids) <= 10 and len(set(ids)) == len(ids)
        assert not set(ids) & read.get(user, set())


def test_the_corpus_is_picked_without_moving_texts(spark, sf001, monkeypatch):
    picked = []

    def pick(catalog, *rest, of=content.content_corpus_ids):
        picked.append(catalog.columns)
        return of(catalog, *rest)

    monkeypatch.setattr(content, "content_corpus_ids", pick)
    inputs = Inputs(spark, sf001)
    _, ids = content.corpus_text_model(inputs, inputs.cohort(), content.AS_OF, 15, 100)
    assert ids.count() > 0 and picked == [["article_id", "published_time"]]
