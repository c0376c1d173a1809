"""Popularity recommender jobs and the metrics of its lists."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidings.operators import evaluation as ev
from tidings.operators import popularity as pop
from tidings.operators.interactions import sample_users as draw_users
from tidings.plans.common import AS_OF, Inputs, output_path, write_metrics, write_table

POOL_COLUMNS = ["title", "published_time", "total_pageviews", "total_read_time"]


def popular_pool(spark: SparkSession, data_dir: str, as_of=AS_OF, days: float = 3, size: int = 20) -> DataFrame:
    """The ``size`` most viewed recent articles with their rank."""
    catalog = Inputs(spark, data_dir).catalog(POOL_COLUMNS)
    return pop.popular_pool(catalog, as_of, days, size).select(
        "article_id", "rank", "total_pageviews", "published_time"
    )


def popularity_scores(spark: SparkSession, data_dir: str, as_of=AS_OF, days: float = 2, size: int = 20) -> DataFrame:
    """The pool of the last two days scored by read time per view relative to its best."""
    catalog = Inputs(spark, data_dir).catalog(POOL_COLUMNS)
    return pop.popularity_scores(catalog, as_of, days, size)


def popular_lists_for(inputs: Inputs, users: DataFrame, as_of=AS_OF, days: float = 30, n: int = 10) -> DataFrame:
    return pop.recommend_popular(users, inputs.catalog(POOL_COLUMNS), as_of, days, n)


def recommend_popular(spark: SparkSession, data_dir: str, as_of=AS_OF, days: float = 3, n: int = 10) -> DataFrame:
    """The same three-day list for every evaluation-cohort reader."""
    inputs = Inputs(spark, data_dir)
    return popular_lists_for(inputs, inputs.cohort(), as_of, days, n)


def recommend_popular_job(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of=AS_OF,
    days: float = 30,
    n: int = 10,
) -> DataFrame:
    """Write the 30-day popularity list for every validation reader; return the written table."""
    inputs = Inputs(spark, data_dir)
    recs = popular_lists_for(inputs, inputs.valid_users(), as_of, days, n)
    return write_table(recs, output_path(spark, "recommend_popular_job", output_dir))


def _cohort_lists(spark: SparkSession, data_dir: str, as_of, days: float, n: int):
    inputs = Inputs(spark, data_dir)
    return popular_lists_for(inputs, inputs.cohort(), as_of, days, n), inputs.history_valid


def recommendation_hits(spark: SparkSession, data_dir: str, as_of=AS_OF, days: float = 30, n: int = 10) -> DataFrame:
    """Hit or miss for each position of the cohort's popularity lists."""
    recs, truth = _cohort_lists(spark, data_dir, as_of, days, n)
    return ev.recommendation_hits(recs, truth)


def user_ndcg(spark: SparkSession, data_dir: str, as_of=AS_OF, days: float = 30, n: int = 10) -> DataFrame:
    """Per-reader nDCG of the popularity lists."""
    recs, truth = _cohort_lists(spark, data_dir, as_of, days, n)
    return ev.user_ndcg(recs, truth)


def precision_at_n(spark: SparkSession, data_dir: str, as_of=AS_OF, days: float = 30, n: int = 10) -> DataFrame:
    """Micro precision of the popularity lists."""
    recs, truth = _cohort_lists(spark, data_dir, as_of, days, n)
    return ev.precision(recs, truth)


def mean_ndcg(spark: SparkSession, data_dir: str, as_of=AS_OF, days: float = 30, n: int = 10) -> DataFrame:
    """Mean nDCG of the popularity lists."""
    recs, truth = _cohort_lists(spark, data_dir, as_of, days, n)
    return ev.mean_ndcg(recs, truth)


def evaluate_popular(
    spark: SparkSession, data_dir: str, as_of=AS_OF, days: float = 30, n: int = 10, output_dir: str | None = None
) -> DataFrame:
    """Metrics row of method ``bas``, written: the 30-day popularity list for the cohort."""
    recs, truth = _cohort_lists(spark, data_dir, as_of, days, n)
    return write_metrics(ev.evaluate_lists(recs, truth, "bas"), "evaluate_popular", output_dir)


def evaluate_popular_sample(
    spark: SparkSession, data_dir: str, sample: int = 100, seed: int = 0, as_of=AS_OF, days: float = 30, n: int = 10
) -> DataFrame:
    """Metrics of the popularity lists on a seeded draw of cohort readers."""
    inputs = Inputs(spark, data_dir)
    drawn = draw_users(inputs.cohort(), sample, seed)
    recs = popular_lists_for(inputs, drawn, as_of, days, n)
    return ev.evaluate_lists(recs, inputs.history_valid)
