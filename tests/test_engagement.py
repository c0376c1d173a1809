"""Read-next lists, list measures, and models that don't depend on ids or settings."""

from __future__ import annotations

import datetime as dt
import re

import pytest
from pyspark.sql import functions as F

from tidings.operators import engagement as en
from tidings.operators import factorization as mf
from tidings import session
from tidings.plans import basics, content, engagement


def test_related_articles_equal_all_dot_products(spark, sf0001):
    vectors = {}
    for r in content.tfidf_vectors(spark, sf0001).collect():
        vectors.setdefault(r.article_id, {})[r.term] = r.weight
    got = {}
    for r in content.related_articles(spark, sf0001).orderBy("article_id", "rank").collect():
        got.setdefault(r.article_id, []).append((r.related_id, round(r.similarity, 6)))
    for a, v in vectors.items():
        scores = ((b, sum(x * w.get(t, 0.0) for t, x in v.items())) for b, w in vectors.items() if b != a)
        best = sorted((-round(s, 9), b) for b, s in scores if round(s, 9) > 0)[:10]
        assert [s for _, s in got[a]] == pytest.approx([-s for s, _ in best], abs=2e-6)
        assert len({b for b, _ in got[a]} & {b for _, b in best}) >= len(best) - 1


def test_factors_for_ids_beyond_32_bits(spark):
    big = 2**40
    pairs = spark.range(60).select((F.col("id") % 7 + big).alias("user_id"), (F.col("id") % 11 - big).alias("article_id"))
    rows = mf.als_factors(mf.training_pairs(pairs), 3, 2).collect()
    assert sorted(r.id for r in rows if r.side == "user") == [big + i for i in range(7)]
    assert sorted(r.id for r in rows if r.side == "article") == [i - big for i in range(11)]


def test_topics_do_not_follow_the_shuffle_partitions(spark, sf0001):
    before, found = spark.conf.get("spark.sql.shuffle.partitions"), []
    try:
        for parts in ("3", "7"):
            spark.conf.set("spark.sql.shuffle.partitions", parts)
            rows = content.lda_topics(spark, sf0001, n_topics=4, n_iterations=3).collect()
            found.append({r.article_id: r.topics for r in rows})
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    for article, topics in found[0].items():
        assert found[1][article] == pytest.approx(topics, abs=1e-6)


def test_a_title_that_returns_is_a_new_headline(spark):
    def at(hour):
        return dt.datetime(2023, 6, 1, hour)

    versions = [(1, at(h), t) for h, t in ((2, "a"), (2, "a"), (4, "a"), (6, "b"), (8, "a"))] + [(2, at(1), "x"), (2, at(3), "x")]
    articles = spark.createDataFrame(versions, "article_id long, last_modified_time timestamp_ntz, title string")
    log = [(1, at(0), [1, 2], [1]), (1, at(0), [1, 2], [1]), (2, at(6), [1, 1], None), (3, at(7), [2], [1, 1]), (4, at(5), None, [1])]
    impressions = spark.createDataFrame(
        log, "impression_id long, impression_time timestamp_ntz, article_ids_inview array<long>, article_ids_clicked array<long>"
    )
    rows = en.headline_changes(articles, impressions).orderBy("headline").collect()
    assert [tuple(r) for r in rows] == [
        (1, 1, "a", at(2), at(6), 2, 2, 1.0),
        (1, 2, "b", at(6), at(8), 2, 1, 0.5),
        (1, 3, "a", at(8), None, 0, 0, None),
    ]
    assert en.headline_changes(articles.limit(0), impressions).count() == 0


def test_a_rerun_replaces_the_histories(spark, odd, tmp_path):
    first = {r.user_id: r for r in basics.update_histories(spark, odd, f"{tmp_path}/histories").collect()}
    again = {r.user_id: r for r in basics.update_histories(spark, odd, f"{tmp_path}/histories").collect()}
    assert len(first) > 0 and repr(sorted(first.items())) == repr(sorted(again.items()))


def test_profiles_are_made_without_grouping_rows_by_reader_and_term(spark, sf0001):
    plan = content.user_profiles(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
    assert "MapInArrow" in plan and "Aggregate" not in plan


def test_every_pass_of_the_topic_model_counts_every_article(spark, sf0001, tmp_path):
    content.lda_topics(spark, sf0001, n_topics=4, n_iterations=2, model_dir=f"{tmp_path}/model")
    model = spark.read.parquet(f"{tmp_path}/model")
    counted = content.term_counts(spark, sf0001).agg(F.sum("count")).first()[0]
    assert model.agg(F.sum("weight")).first()[0] == pytest.approx(counted + model.count() / 4, rel=1e-5)


@pytest.mark.parametrize("report", [engagement.session_features, engagement.article_performance])
def test_longer_logs_are_dealt_over_more_tasks(spark, sf0001, monkeypatch, report):
    whole = sorted(map(repr, report(spark, sf0001).select("clicks").collect()))
    monkeypatch.setattr(session, "ROWS_PER_PART", 100)
    dealt = report(spark, sf0001)
    plan = dealt._jdf.queryExecution().executedPlan().toString()
    parts = [int(n) for n in re.findall(r"hashpartitioning\(impression_id#\d+L?, (\d+)\)", plan)]
    assert parts and min(parts) >= 10
    assert sorted(map(repr, dealt.select("clicks").collect())) == whole
