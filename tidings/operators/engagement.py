"""How sessions and articles are read, from the impression log.

Impressions can be delivered twice; rows with equal ``impression_id`` count once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidings.functions import list_length, ratio
from tidings.operators.joins import broadcast_if_small
from tidings.session import materialize, parts_by_size


def _number(column: str) -> F.Column:
    """``column``, with NaN as NULL, which aggregates skip."""
    return F.when(~F.isnan(column), F.col(column))


def session_features(impressions: DataFrame) -> DataFrame:
    """One row per reader and session: when it began and ended, its impressions, clicks
    and distinct clicked articles, seconds read and scroll depth.

    The distinct articles are counted as rows of their own beside the impressions, so
    that no session's clicks are gathered in one place."""
    key = ["user_id", "session_id"]
    parts = parts_by_size(impressions)
    once = impressions.repartition(parts, "impression_id").select(
        *key,
        "impression_id",
        "impression_time",
        list_length("article_ids_clicked").alias("clicks"),
        _number("read_time").alias("read_time"),
        _number("scroll_percentage").alias("scroll"),
        F.lit(1).alias("impression"),
        F.lit(0).alias("article"),
    ).dropDuplicates(["impression_id"])
    articles = (
        impressions.select(*key, F.explode("article_ids_clicked").alias("article_id"))
        .repartition(parts, *key, "article_id")
        .distinct()
        .select(*key, F.lit(0).alias("impression"), F.lit(1).alias("article"))
    )
    return (
        once.unionByName(articles, allowMissingColumns=True)
        .groupBy(*key)
        .agg(
            F.min("impression_time").alias("started"),
            F.max("impression_time").alias("ended"),
            F.sum("impression").alias("impressions"),
            F.sum("clicks").alias("clicks"),
            F.sum("article").alias("articles"),
            F.sum("read_time").alias("total_read_time"),
            F.avg("read_time").alias("mean_read_time"),
            F.avg("scroll").alias("mean_scroll"),
            F.max("scroll").alias("max_scroll"),
        )
    )


def article_performance(catalog: DataFrame, behaviors: DataFrame) -> DataFrame:
    """One row per article of ``catalog``: how often it was shown and clicked, by how many
    readers, and how deeply it was read after a click.

    Clicks are first summed per article and reader, which spreads very popular articles
    over many tasks and leaves one row per reader to count."""
    none = F.array().cast("array<bigint>")
    clicked = F.coalesce("article_ids_clicked", none)
    dealt = behaviors.repartition(parts_by_size(behaviors), "impression_id")
    listed = dealt.dropDuplicates(["impression_id"]).select(
        "user_id",
        _number("read_time").alias("read_time"),
        _number("scroll_percentage").alias("scroll"),
        clicked.alias("clicked"),
        F.explode(F.array_union(F.coalesce("article_ids_inview", none), clicked)).alias("article_id"),
    )
    hit = F.array_contains("clicked", F.col("article_id"))
    by_reader = listed.groupBy("article_id", "user_id").agg(
        F.count("*").alias("shown"),
        F.count_if(hit).alias("clicks"),
        *[f(F.when(hit, F.col(c))).alias(f"{c}_{n}") for c in ("read_time", "scroll") for n, f in (("sum", F.sum), ("n", F.count))],
    )
    totals = by_reader.groupBy("article_id").agg(
        F.count_if((F.col("clicks") > 0) & F.col("user_id").isNotNull()).alias("readers"),
        *[F.sum(c).alias(c) for c in by_reader.columns[2:]],
    )
    return catalog.join(totals, "article_id", "left").select(
        "article_id",
        "title",
        "category_str",
        *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("shown", "clicks")],
        ratio(F.col("clicks"), F.col("shown")).alias("click_rate"),
        F.coalesce("readers", F.lit(0)).cast("long").alias("readers"),
        ratio(F.col("read_time_sum"), F.col("read_time_n")).alias("mean_read_time"),
        ratio(F.col("scroll_sum"), F.col("scroll_n")).alias("mean_scroll"),
    )


def headlines(articles: DataFrame) -> DataFrame:
    """The headlines of every article that had more than one, and when each was live.

    Successive versions with the same title are one headline; a title that returns later
    is a new one."""
    by_time = Window.partitionBy("article_id").orderBy("last_modified_time")
    versions = articles.groupBy("article_id", "last_modified_time").agg(F.min("title").alias("title"))
    changes = versions.withColumn("earlier", F.lag(F.struct("title")).over(by_time)).where(
        F.col("earlier").isNull() | ~F.col("earlier.title").eqNullSafe(F.col("title"))
    )
    return (
        changes.select(
            "article_id",
            F.row_number().over(by_time).alias("headline"),
            "title",
            F.col("last_modified_time").alias("live_from"),
            F.lead("last_modified_time").over(by_time).alias("live_until"),
        )
        .where((F.col("headline") > 1) | F.col("live_until").isNotNull())
    )


def headline_changes(articles: DataFrame, impressions: DataFrame) -> DataFrame:
    """How often each edited article was shown and clicked under each of its headlines.

    Impressions from before the first headline count for it. Few articles are edited, so
    the log is reduced to them before impressions delivered twice are removed."""
    edited = materialize(headlines(articles))
    starts = edited.groupBy("article_id").agg(F.sort_array(F.collect_list("live_from")).alias("starts"))
    none = F.array().cast("array<bigint>")
    clicked = F.coalesce("article_ids_clicked", none)
    listed = impressions.select(
        "impression_id",
        "impression_time",
        clicked.alias("clicked"),
        F.explode(F.array_union(F.coalesce("article_ids_inview", none), clicked)).alias("article_id"),
    ).select("impression_id", "impression_time", "article_id", F.array_contains("clicked", F.col("article_id")).alias("hit"))
    begun = F.size(F.filter("starts", lambda start: start <= F.col("impression_time")))
    counts = (
        listed.join(broadcast_if_small(materialize(starts), 1_000_000), "article_id")
        .dropDuplicates(["impression_id", "article_id"])
        .groupBy("article_id", F.greatest(begun, F.lit(1)).alias("headline"))
        .agg(F.count("*").alias("shown"), F.count_if("hit").alias("clicks"))
    )
    return edited.join(counts, ["article_id", "headline"], "left").select(
        *edited.columns,
        *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("shown", "clicks")],
        ratio(F.col("clicks"), F.col("shown")).alias("click_rate"),
    )
