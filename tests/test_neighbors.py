"""Neighbour operators on hand-built clicks, and the hot/cold plan against brute force."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from tidings.operators import neighbors as nb
from tidings.operators.interactions import interaction_matrix
from tidings.sources import BEHAVIORS_SCHEMA


def behaviors(spark, lists):
    rows = []
    for i, (user, clicked) in enumerate(lists):
        rows.append(
            dict(
                impression_id=i, user_id=user, session_id=i, impression_time=dt.datetime(2023, 6, 1),
                article_id=None, article_ids_inview=[1], article_ids_clicked=clicked, read_time=None,
                scroll_percentage=None, device_type=1, is_subscriber=None,
            )
        )
    return spark.createDataFrame(rows, BEHAVIORS_SCHEMA)


@pytest.fixture(scope="module")
def small(spark):
    return interaction_matrix(
        behaviors(spark, [(1, [101, 102]), (1, [101]), (2, [101, 102, 103]), (3, [102, 104]), (4, [999]), (5, [])])
    )


def test_similarity_values(spark, small):
    got = {(r.user_id, r.neighbor_id): r.similarity for r in nb.user_similarity(small, 0.2).collect()}
    assert got[(1, 2)] == pytest.approx(0.816497, abs=1e-6)
    assert got[(1, 3)] == pytest.approx(0.5)
    assert got[(2, 3)] == pytest.approx(0.408248, abs=1e-6)
    assert got[(2, 1)] == got[(1, 2)]
    assert small.count() == 8


def test_mean_scores_and_lists(spark, small):
    hoods = nb.user_neighborhoods(small, 0.2, 10)
    scores = {(r.user_id, r.article_id): r.score for r in nb.knn_mean_scores(nb.neighbor_candidates(hoods, small)).collect()}
    assert scores[(1, 101)] == pytest.approx(0.816497, abs=1e-6)
    assert scores[(1, 103)] == pytest.approx(0.816497, abs=1e-6)
    assert scores[(1, 102)] == pytest.approx(0.658248, abs=1e-6)
    assert scores[(1, 104)] == pytest.approx(0.5)
    users = spark.createDataFrame([(1,), (4,)], "user_id bigint")
    ranked = nb.recommend_knn(users, small, 10, 0.2, 10).where("user_id = 1").orderBy("rank")
    assert [r.article_id for r in ranked.collect()] == [101, 103, 102, 104]
    unseen = nb.recommend_knn(users, small, 10, 0.2, 10, exclude_seen=True).orderBy("rank")
    assert [r.article_id for r in unseen.collect()] == [103, 104]
    only_best = nb.user_neighborhoods(small, 0.5, 10).where("user_id = 1").collect()
    assert [r.neighbor_id for r in only_best] == [2]


def test_weighted_score_formula(spark):
    cands = spark.createDataFrame(
        [(1, 10, 0.8, 7), (1, 11, 0.2, 7)], "user_id bigint, neighbor_id bigint, similarity double, article_id bigint"
    )
    ratings = spark.createDataFrame([(10, 7, 1.0), (11, 7, 0.25)], "user_id bigint, article_id bigint, rating double")
    row = nb.knn_weighted_scores(cands, ratings, 0.5).first()
    assert row.score == pytest.approx(0.85)


def brute_force(rows, threshold, k):
    clicks = {}
    for u, a in rows:
        clicks.setdefault(u, set()).add(a)
    sims = {}
    for u in clicks:
        for v in clicks:
            if u != v:
                c = len(clicks[u] & clicks[v])
                if c:
                    s = (c * c / (len(clicks[u]) * len(clicks[v]))) ** 0.5
                    if s > threshold:
                        sims[(u, v)] = s
    hoods = {}
    for (u, v), s in sims.items():
        hoods.setdefault(u, []).append((-round(s, 9), v))
    return sims, {u: [v for _, v in sorted(c)[:k]] for u, c in hoods.items()}


@pytest.mark.parametrize("seed", [1, 2])
def test_hot_cold_plan_matches_brute_force(spark, seed):
    rng = random.Random(seed)
    rows = set()
    hot = [1000 + i for i in range(5)]
    for user in range(1, 121):
        for _ in range(rng.randint(1, 6)):
            rows.add((user, rng.choice(hot) if rng.random() < 0.6 else rng.randint(1, 40)))
    rows.add((500, 1000))  # a reader of one hot article only
    rows.add((501, 1000))
    df = spark.createDataFrame(sorted(rows), "user_id bigint, article_id bigint").withColumn("clicked", F.lit(1.0))
    sims, hoods = brute_force(rows, 0.2, 3)
    got_sims = {(r.user_id, r.neighbor_id): r.similarity for r in nb.user_similarity(df, 0.2, hot_readers=10).collect()}
    assert set(got_sims) == set(sims)
    for key, s in sims.items():
        assert got_sims[key] == pytest.approx(s, abs=1e-12)
    got = {}
    for r in nb.user_neighborhoods(df, 0.2, 3, hot_readers=10).orderBy("user_id", "rank").collect():
        got.setdefault(r.user_id, []).append(r.neighbor_id)
    assert got == hoods


@pytest.mark.parametrize("seed", [3, 4])
def test_thirty_hot_articles_match_brute_force_in_small_blocks(spark, monkeypatch, seed):
    monkeypatch.setattr(nb, "GROUPS", 20)
    monkeypatch.setattr(nb, "MEMBERS", 7)
    rng = random.Random(seed)
    rows = {(user, 1000 + min(29, int(rng.expovariate(0.15)))) for user in range(1, 301) for _ in range(rng.randint(1, 7))}
    rows |= {(user, rng.randint(1, 400)) for user in range(1, 301, 2) for _ in range(rng.randint(0, 3))}
    rows |= {(999, article) for article in [*range(1000, 1030), *range(1, 400)]}  # one account that reads everything
    df = spark.createDataFrame(sorted(rows), "user_id bigint, article_id bigint").repartition(7)
    sims, hoods = brute_force(rows, 0.2, 4)
    got = {(r.user_id, r.neighbor_id): r.similarity for r in nb.user_similarity(df, 0.2, hot_readers=5).collect()}
    assert got == pytest.approx(sims)
    users = spark.createDataFrame([(u,) for u in range(0, 1000, 3)], "user_id bigint")
    for targets in (None, users):
        found = {}
        for r in nb.user_neighborhoods(df, 0.2, 4, hot_readers=5, users=targets).orderBy("user_id", "rank").collect():
            found.setdefault(r.user_id, []).append(r.neighbor_id)
        assert found == {u: h for u, h in hoods.items() if targets is None or u % 3 == 0}


def test_unseen_lists_match_filtering_all_scores_then_ranking(spark, odd):
    from tidings.plans import neighbors as plans
    from tidings.plans.common import Inputs

    got = {r.user_id: list(r.recommended_article_ids) for r in plans.recommend_knn_unseen(spark, odd).collect()}
    clicks = interaction_matrix(Inputs(spark, odd).behaviors).select("user_id", "article_id").toPandas()
    seen = set(zip(clicks.user_id, clicks.article_id))
    scores = plans.knn_mean_scores(spark, odd).toPandas()
    scores = scores[[(u, a) not in seen for u, a in zip(scores.user_id, scores.article_id)]]
    scores = scores.assign(key=scores.score.round(9)).sort_values(["user_id", "key", "article_id"], ascending=[True, False, True])
    want = {u: list(g.article_id[:10]) for u, g in scores.groupby("user_id")}
    assert set(got) == set(clicks.user_id)
    for user, articles in got.items():
        assert not any((user, a) in seen for a in articles)
        assert articles == want.get(user, [])
