"""Approximate profiles for logs too large to sort or hold exactly.

Quantiles use Spark's Greenwald-Khanna sketch (``percentile_approx``) and
distinct counts HyperLogLog++ (``approx_count_distinct``); both merge
fixed-size per-task sketches, so memory does not grow with the data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidings.functions import list_length
from tidings.operators.profiling import ENGAGEMENT_METRICS, engagement_long

# Sketch accuracy: rank error at most 1/ACCURACY of the row count.
ACCURACY = 10_000
# Relative standard deviation of the distinct-count sketch.
DISTINCT_RSD = 0.01


def approx_click_summary(behaviors: DataFrame) -> DataFrame:
    """The click summary with a sketched median; everything else exact."""
    clicks = list_length("article_ids_clicked")
    return behaviors.agg(
        F.count_distinct("user_id").alias("users"),
        F.count(F.lit(1)).alias("impressions"),
        F.avg(clicks).alias("mean_clicks"),
        F.percentile_approx(clicks, 0.5, ACCURACY).cast("double").alias("median_clicks"),
        F.max(clicks).cast("long").alias("max_clicks"),
        F.coalesce(F.sum(clicks), F.lit(0)).cast("long").alias("total_clicks"),
    ).withColumn(
        "clicks_per_user", F.try_divide(F.col("total_clicks").cast("double"), F.col("users").cast("double"))
    )


def approx_distinct_counts(behaviors: DataFrame) -> DataFrame:
    """Sketched distinct readers, sessions and clicked ids."""
    people = behaviors.agg(
        F.approx_count_distinct("user_id", DISTINCT_RSD).alias("users"),
        F.approx_count_distinct("session_id", DISTINCT_RSD).alias("sessions"),
    )
    clicked = behaviors.select(F.explode("article_ids_clicked").alias("a")).agg(
        F.approx_count_distinct("a", DISTINCT_RSD).alias("n")
    )
    return people.select("users", "sessions", clicked.scalar().alias("clicked_articles"))


def approx_engagement_quantiles(articles: DataFrame) -> DataFrame:
    """Exact counts and sketched quartiles of the three engagement metrics."""
    stats = engagement_long(articles).groupBy("metric").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("value", [0.25, 0.5, 0.75], ACCURACY).alias("_q"),
    )
    names = F.array(*[F.lit(m) for m in ENGAGEMENT_METRICS])
    every_metric = articles.sparkSession.range(1).select(F.explode(names).alias("metric"))
    return every_metric.join(stats, "metric", "left").select(
        "metric",
        F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("n"),
        F.col("_q")[0].alias("p25"),
        F.col("_q")[1].alias("median"),
        F.col("_q")[2].alias("p75"),
    )
