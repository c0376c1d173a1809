"""Per-user top-n and the packed recommendation-list output."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidings.functions import rounded


def top_n_per_user(
    scored: DataFrame,
    n: int,
    score: str = "score",
    item: str = "article_id",
    user: str = "user_id",
) -> DataFrame:
    """Keep each user's ``n`` best items with a 1-based ``rank``.

    Order: score rounded to 9 places descending, then item id ascending. The
    ``row_number() <= n`` filter plans as a ``WindowGroupLimit``, which keeps
    only ``n`` rows per user inside each task before the shuffle.
    """
    order = Window.partitionBy(user).orderBy(rounded(score).desc_nulls_last(), F.col(item).asc())
    return (
        scored.withColumn("rank", F.row_number().over(order))
        .where(F.col("rank") <= int(n))
    )


def recommendation_lists(
    ranked: DataFrame,
    users: DataFrame | None = None,
    item: str = "article_id",
    user: str = "user_id",
) -> DataFrame:
    """Pack ``(user_id, rank, article_id)`` rows into ``recommended_article_ids``.

    With ``users``, every listed user gets a row; those without items get an
    empty list.
    """
    packed = ranked.groupBy(user).agg(
        F.transform(
            F.array_sort(F.collect_list(F.struct(F.col("rank"), F.col(item)))),
            lambda x: x[item],
        ).alias("recommended_article_ids")
    )
    if users is None:
        return packed
    empty = F.array().cast("array<bigint>")
    return (
        users.select(user)
        .join(packed, user, "left")
        .select(user, F.coalesce("recommended_article_ids", empty).alias("recommended_article_ids"))
    )


def exploded_lists(recs: DataFrame, user: str = "user_id") -> DataFrame:
    """Back to long form: ``(user_id, rank, article_id)`` from packed lists."""
    return recs.select(user, F.posexplode("recommended_article_ids").alias("_pos", "article_id")).select(
        user, (F.col("_pos") + 1).cast("int").alias("rank"), "article_id"
    )
