"""The article catalogue: latest versions, recency windows and engagement ratios."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidings.functions import published_after, read_time_per_view


def latest_versions(articles: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """One row per ``article_id``: the version with the greatest ``last_modified_time``.

    Rows equal in id and modification time are identical copies, so there is no
    tie to break. ``max_by`` is an aggregate, so each task reduces its own rows
    before the shuffle on ``article_id``; ``columns`` narrows what is carried so
    that Parquet reads only those columns.
    """
    wanted = [c for c in (columns or articles.columns) if c != "article_id"]
    carried = list(dict.fromkeys(wanted + ["last_modified_time"]))
    latest = articles.groupBy("article_id").agg(
        F.max_by(F.struct(*carried), F.col("last_modified_time")).alias("_v")
    )
    return latest.select("article_id", *[F.col(f"_v.{c}").alias(c) for c in wanted])


def recent_articles(
    catalog: DataFrame, as_of, days: float, viewed_only: bool = False
) -> DataFrame:
    """Catalogue rows published strictly after ``as_of - days``.

    There is no upper bound: an article published after ``as_of`` qualifies.
    With ``viewed_only`` the article also needs ``total_pageviews > 0``.
    """
    condition = published_after(as_of, days)
    if viewed_only:
        condition = condition & (F.col("total_pageviews") > 0)
    return catalog.where(condition)


def article_engagement(catalog: DataFrame) -> DataFrame:
    """Page views, seconds read and read time per view (NULL on zero or NULL views)."""
    return catalog.select(
        "article_id",
        "total_pageviews",
        "total_read_time",
        read_time_per_view().alias("read_time_per_view"),
    )


def article_titles(ids: DataFrame, catalog: DataFrame, placeholder: str = "Unknown Title") -> DataFrame:
    """Attach the catalogue title to each ``article_id`` row of ``ids``.

    An id missing from the catalogue gets ``placeholder``; a known article's NULL
    title stays NULL, so the test is on the matched key, not on the title.
    """
    titles = catalog.select(F.col("article_id").alias("_aid"), F.col("title").alias("_title"))
    joined = ids.join(titles, ids["article_id"] == titles["_aid"], "left")
    return joined.withColumn(
        "title", F.when(F.col("_aid").isNull(), F.lit(placeholder)).otherwise(F.col("_title"))
    ).drop("_aid", "_title")
