"""Profiles on hand-built rows, sketches against exact values, and the reports."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tidings.operators import approx, profiling, quality
from tidings.plans import profiles
from tidings.sources import ARTICLES_SCHEMA, BEHAVIORS_SCHEMA


def articles_rows(spark, rows):
    base = dict(
        article_id=1, title="t", subtitle=None, body=None, category_str=None, article_type="standard",
        premium=False, published_time=dt.datetime(2023, 6, 1), last_modified_time=dt.datetime(2023, 6, 1),
        total_pageviews=None, total_read_time=None,
    )
    return spark.createDataFrame([{**base, **r} for r in rows], ARTICLES_SCHEMA)


def behaviors_rows(spark, rows):
    base = dict(
        impression_id=1, user_id=1, session_id=1, impression_time=dt.datetime(2023, 6, 1), article_id=None,
        article_ids_inview=[1], article_ids_clicked=[], read_time=None, scroll_percentage=None,
        device_type=1, is_subscriber=None,
    )
    return spark.createDataFrame([{**base, **r} for r in rows], BEHAVIORS_SCHEMA)


def test_histogram_constant_and_clipping(spark):
    arts = articles_rows(
        spark,
        [
            dict(article_id=1, total_pageviews=1, total_read_time=500.0),
            dict(article_id=2, total_pageviews=2, total_read_time=1000.0),
            dict(article_id=3, total_pageviews=0, total_read_time=5.0),
        ],
    )
    rows = profiling.read_time_histogram(arts).orderBy("bin").collect()
    assert len(rows) == 50
    assert rows[0].bin_start == pytest.approx(299.5) and rows[-1].bin_end == pytest.approx(300.5)
    assert sum(r.articles for r in rows) == 2
    assert rows[25].articles == 2


def test_histogram_edges_and_empty(spark):
    arts = articles_rows(
        spark, [dict(article_id=i, total_pageviews=1, total_read_time=float(v)) for i, v in enumerate([0, 50, 100])]
    )
    rows = profiling.read_time_histogram(arts, bins=2).orderBy("bin").collect()
    assert [r.articles for r in rows] == [1, 2]
    empty = articles_rows(spark, [dict(article_id=1)])
    assert profiling.read_time_histogram(empty).count() == 0


def test_click_summary_median_of_even_count(spark):
    beh = behaviors_rows(
        spark,
        [
            dict(impression_id=1, user_id=1, article_ids_clicked=[5]),
            dict(impression_id=2, user_id=1, article_ids_clicked=[5, 5, 6]),
            dict(impression_id=3, user_id=2, article_ids_clicked=None),
            dict(impression_id=4, user_id=3, article_ids_clicked=[7, 8]),
        ],
    )
    row = profiling.click_summary(beh).first()
    assert (row.users, row.impressions, row.total_clicks, row.max_clicks) == (3, 4, 6, 3)
    assert row.median_clicks == 1.5 and row.mean_clicks == 1.5 and row.clicks_per_user == 2.0


def test_correlation_constant_side_is_null(spark):
    arts = articles_rows(
        spark,
        [dict(article_id=i, total_pageviews=10, total_read_time=float(i)) for i in range(1, 5)],
    )
    cells = {(r.metric_x, r.metric_y): r.correlation for r in profiling.engagement_correlation(arts).collect()}
    assert len(cells) == 9
    assert cells[("total_pageviews", "total_read_time")] is None
    assert cells[("total_read_time", "read_time_per_view")] == pytest.approx(1.0)


def test_outliers_need_two_rows(spark):
    beh = behaviors_rows(spark, [dict(article_ids_clicked=[1, 2, 3])])
    assert quality.activity_outliers(beh).count() == 0


def test_null_and_zero_counts_follow_schema(spark):
    df = spark.createDataFrame(
        [(1, float("nan"), True, [1]), (0, -0.0, None, None), (None, 2.0, False, [])],
        "a bigint, b double, c boolean, d array<bigint>",
    )
    nulls = {r.column_name: r.nulls for r in quality.null_counts(df).collect()}
    zeros = {r.column_name: r.zeros for r in quality.zero_counts(df).collect()}
    assert nulls == {"a": 1, "b": 1, "c": 1, "d": 1}
    assert zeros == {"a": 1, "b": 1}


def test_sketches_within_bounds(spark, sf001):
    behaviors = profiles._behaviors(spark, sf001)
    exact = profiling.click_summary(behaviors).first()
    sketch = approx.approx_click_summary(behaviors).first()
    assert sketch.users == exact.users and sketch.total_clicks == exact.total_clicks
    clicks = sorted(r.c for r in quality.clicks_in_rows(behaviors).select(F.col("clicks").alias("c")).collect())
    n = len(clicks)
    ranks = [i for i, c in enumerate(clicks) if c == sketch.median_clicks]
    assert ranks and min(abs(r - (n - 1) / 2) for r in ranks) <= 0.01 * n

    counts = approx.approx_distinct_counts(behaviors).first()
    exact_users = behaviors.select("user_id").distinct().count()
    exact_sessions = behaviors.select("session_id").distinct().count()
    exact_ids = quality.clicked_ids(behaviors).count()
    assert abs(counts.users - exact_users) <= 0.05 * exact_users
    assert abs(counts.sessions - exact_sessions) <= 0.05 * exact_sessions
    assert abs(counts.clicked_articles - exact_ids) <= 0.05 * exact_ids


def test_sketched_quartiles_within_rank_bound(spark, sf001):
    articles = profiles._articles(spark, sf001)
    values = {}
    for r in profiling.engagement_long(articles).collect():
        values.setdefault(r.metric, []).append(r.value)
    for row in approx.approx_engagement_quantiles(articles).collect():
        xs = sorted(values.get(row.metric, []))
        assert row.n == len(xs)
        for q, got in ((0.25, row.p25), (0.5, row.median), (0.75, row.p75)):
            ranks = [i for i, x in enumerate(xs) if x == got]
            assert ranks and min(abs(i - q * (len(xs) - 1)) for i in ranks) <= 0.01 * len(xs) + 1


@pytest.mark.parametrize(
    "report", [profiles.profile_catalog_report, profiles.profile_behavior_report, profiles.data_quality_report]
)
def test_reports_cover_every_section(spark, sf001, report):
    rows = report(spark, sf001)
    assert rows.columns == ["section", "detail"]
    assert rows.select("section").distinct().count() >= 2


def brute_quantile(xs, q):
    xs = sorted(xs)
    pos = q * (len(xs) - 1)
    lo, hi = int(pos // 1), -int(-pos // 1)
    return xs[lo] + (pos - lo) * (xs[hi] - xs[lo])


@pytest.mark.parametrize("bins", [4096, 2])
def test_exact_quantiles_match_brute_force(spark, bins):
    import random

    rnd = random.Random(7)
    rows = []
    # One metric with a hot value holding a third of its rows, one spread out,
    # one with a single row and one with negative and repeated values.
    rows += [("hot", 5.0)] * 300 + [("hot", float(rnd.randint(0, 1000))) for _ in range(600)]
    rows += [("spread", rnd.uniform(-50, 50)) for _ in range(777)]
    rows += [("single", 3.5)]
    rows += [("few", v) for v in (-1.0, -1.0, 2.0, 8.0)]
    long = spark.createDataFrame(rows, "metric string, value double")
    qs = [0.0, 0.25, 0.5, 0.75, 0.9, 1.0]
    got = {(r.metric, r.q): r.quantile for r in profiling.exact_quantiles(long, qs, bins).collect()}
    by_metric = {}
    for m, v in rows:
        by_metric.setdefault(m, []).append(v)
    assert len(got) == len(by_metric) * len(qs)
    for m, xs in by_metric.items():
        for q in qs:
            assert got[(m, q)] == pytest.approx(brute_quantile(xs, q), abs=1e-9)
