"""Popularity: the most viewed recent articles, re-ranked by read time per view.

Every step after the recency filter works on at most ``2n`` rows, so the shared
list is attached to users as a scalar subquery: it is computed once and
broadcast, and the users table is never shuffled for it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidings.functions import read_time_per_view
from tidings.operators.catalog import recent_articles


def popular_pool(catalog: DataFrame, as_of, days: float = 3, size: int = 20) -> DataFrame:
    """The ``size`` most viewed articles published after ``as_of - days`` with views.

    Ties go to the later publication, then the lower id. ``orderBy().limit()``
    plans as a per-task top-k merged on one task, so only ``size`` rows move.
    """
    eligible = recent_articles(catalog, as_of, days, viewed_only=True)
    order = [
        F.col("total_pageviews").desc(),
        F.col("published_time").desc(),
        F.col("article_id").asc(),
    ]
    top = eligible.orderBy(*order).limit(int(size))
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))


def popularity_scores(catalog: DataFrame, as_of, days: float = 2, size: int = 20) -> DataFrame:
    """Pool articles scored by read time per view over the pool's best ratio."""
    pool = popular_pool(catalog, as_of, days, size).withColumn("_ratio", read_time_per_view())
    best = F.max("_ratio").over(Window.partitionBy())
    return pool.select(
        "article_id",
        "title",
        F.try_divide(F.col("_ratio"), best).alias("score"),
    )


def popular_ranking(catalog: DataFrame, as_of, days: float = 3, n: int = 10) -> DataFrame:
    """The shared list: the ``2n`` most viewed recent articles re-ranked by read
    time per view (NULL last, ties lower id), first ``n``; columns ``rank, article_id``."""
    pool = popular_pool(catalog, as_of, days, 2 * int(n)).withColumn("_ratio", read_time_per_view())
    order = [F.col("_ratio").desc_nulls_last(), F.col("article_id").asc()]
    top = pool.orderBy(*order).limit(int(n))
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), "article_id"
    )


def popular_list(catalog: DataFrame, as_of, days: float = 3, n: int = 10) -> DataFrame:
    """The shared list as one row with ``recommended_article_ids``, best first."""
    ranked = popular_ranking(catalog, as_of, days, n)
    return ranked.agg(
        F.transform(
            F.array_sort(F.collect_list(F.struct("rank", "article_id"))), lambda x: x["article_id"]
        ).alias("recommended_article_ids")
    )


def recommend_popular(users: DataFrame, catalog: DataFrame, as_of, days: float = 3, n: int = 10) -> DataFrame:
    """Every user gets the same list; read articles stay in."""
    shared = popular_list(catalog, as_of, days, n)
    return users.select(
        "user_id", shared.select("recommended_article_ids").scalar().alias("recommended_article_ids")
    )
