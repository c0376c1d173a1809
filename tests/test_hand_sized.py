"""Small hand-built tables with values worked out by hand from the formulas."""

from __future__ import annotations

import datetime as dt

import pytest
from tidings.operators import popularity as pop
from tidings.operators import text as tx
from tidings.operators.blocks import blocked_top_n
from tidings.plans.content import text_model, tfidf_of
from tidings.sources import ARTICLES_SCHEMA, HISTORY_SCHEMA

AS_OF = dt.datetime(2023, 6, 8)


def catalogue(spark, rows):
    base = dict(
        title="t", subtitle=None, body=None, category_str=None, article_type="standard", premium=False,
        last_modified_time=dt.datetime(2023, 6, 7), total_pageviews=None, total_read_time=None, published_time=None,
    )
    return spark.createDataFrame([{**base, **r} for r in rows], ARTICLES_SCHEMA)


@pytest.fixture(scope="module")
def popular(spark):
    t = dt.datetime
    return catalogue(
        spark,
        [
            dict(article_id=101, published_time=t(2023, 6, 7, 10), total_pageviews=1000, total_read_time=30000.0),
            dict(article_id=102, published_time=t(2023, 6, 6, 10), total_pageviews=800, total_read_time=48000.0),
            dict(article_id=103, published_time=t(2023, 6, 9, 10), total_pageviews=600, total_read_time=30000.0),
            dict(article_id=104, published_time=t(2023, 6, 7, 12), total_pageviews=500, total_read_time=10000.0),
            dict(article_id=105, published_time=t(2023, 6, 6, 12), total_pageviews=500, total_read_time=45000.0),
            dict(article_id=106, published_time=t(2023, 6, 5, 0), total_pageviews=5000, total_read_time=500000.0),
            dict(article_id=107, published_time=t(2023, 6, 7, 8), total_pageviews=0, total_read_time=0.0),
            dict(article_id=108, published_time=t(2023, 6, 7, 9)),
        ],
    )


def test_pool_and_reranked_list(spark, popular):
    pool = [r.article_id for r in pop.popular_pool(popular, AS_OF, 3, 4).orderBy("rank").collect()]
    assert pool == [101, 102, 103, 104]
    ranked = [r.article_id for r in pop.popular_ranking(popular, AS_OF, 3, 2).orderBy("rank").collect()]
    assert ranked == [102, 103]
    users = spark.createDataFrame([(1,), (2,)], "user_id bigint")
    lists = {r.user_id: r.recommended_article_ids for r in pop.recommend_popular(users, popular, AS_OF, 3, 2).collect()}
    assert lists == {1: [102, 103], 2: [102, 103]}


def test_popularity_scores_relative_to_best(spark, popular):
    scores = {r.article_id: r.score for r in pop.popularity_scores(popular, AS_OF, 2, 20).collect()}
    assert scores == pytest.approx({105: 1.0, 102: 0.666667, 103: 0.555556, 101: 0.333333, 104: 0.222222}, abs=1e-6)


@pytest.fixture(scope="module")
def titles(spark):
    arts = catalogue(
        spark,
        [
            dict(article_id=1, title="Storm, storm og regn!"),
            dict(article_id=2, title="Regn i Århus"),
            dict(article_id=3, title="Nielsen: covid-19 Århus"),
        ],
    )
    stops = spark.createDataFrame([("og", "function"), ("nielsen", "surname")], "word string, kind string")
    return arts, stops


def test_tokens_and_tfidf(spark, titles):
    arts, stops = titles
    tokens = {r.article_id: r.tokens for r in tx.article_tokens(tx.article_text(arts), stops).collect()}
    assert tokens == {1: ["storm", "storm", "regn"], 2: ["regn", "århus"], 3: ["covid19", "århus"]}
    model = text_model(arts, stops, 1000)
    weights = {(r.article_id, r.term): r.weight for r in tfidf_of(model).collect()}
    assert weights == pytest.approx(
        {
            (1, "storm"): 0.934702, (1, "regn"): 0.355432,
            (2, "regn"): 0.707107, (2, "århus"): 0.707107,
            (3, "covid19"): 0.795961, (3, "århus"): 0.605349,
        },
        abs=1e-6,
    )


def test_read_articles_and_unseen_candidates(spark, popular):
    from tidings.operators.interactions import read_articles, unseen_candidates

    history = spark.createDataFrame(
        [(1, [dt.datetime(2023, 6, 1)] * 3, [None] * 3, [101, 101, 999], [1.0] * 3)], HISTORY_SCHEMA
    )
    users = spark.createDataFrame([(1,), (1,)], "user_id bigint")
    assert [r.article_id for r in read_articles(popular, history, users).collect()] == [101]
    cands = spark.createDataFrame([(1, 101), (1, 102), (2, 101)], "user_id bigint, article_id bigint")
    seen = spark.createDataFrame([(1, 101), (1, 101)], "user_id bigint, article_id bigint")
    assert sorted((r.user_id, r.article_id) for r in unseen_candidates(cands, seen).collect()) == [(1, 102), (2, 101)]


def test_scan_tables_declares_every_schema(spark, sf0001):
    from tidings.sources import SCHEMAS, scan_tables

    loaded = scan_tables(spark, sf0001)
    assert {name: df.schema for name, df in loaded.items()} == SCHEMAS
