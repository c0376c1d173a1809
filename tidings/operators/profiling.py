"""Engagement and click-log profiles: the tables behind the usual report charts.

All profiles measure the table as stored (versions and copies each count).
Global results are one-row aggregates; every aggregate is partial per task,
so only a few numbers per task are shuffled.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import Window
from pyspark.sql import functions as F

from tidings.functions import list_length, read_time_per_view
from tidings.session import materialize

ENGAGEMENT_METRICS = ["total_pageviews", "total_read_time", "read_time_per_view"]


def engagement_values(articles: DataFrame) -> DataFrame:
    """The three engagement metrics per row, as doubles."""
    return articles.select(
        F.col("total_pageviews").cast("double").alias("total_pageviews"),
        F.col("total_read_time").cast("double").alias("total_read_time"),
        read_time_per_view().alias("read_time_per_view"),
    )


def engagement_long(articles: DataFrame) -> DataFrame:
    """``(metric, value)`` rows with NULL values dropped."""
    return (
        engagement_values(articles)
        .unpivot([], ENGAGEMENT_METRICS, "metric", "value")
        .where(F.col("value").isNotNull() & ~F.isnan("value"))
    )


def catalog_summary(articles: DataFrame) -> DataFrame:
    """Row count and the first and last publication dates."""
    return articles.agg(
        F.count(F.lit(1)).alias("articles"),
        F.min(F.to_date("published_time")).alias("first_published"),
        F.max(F.to_date("published_time")).alias("last_published"),
    )


QUARTILES = [0.25, 0.5, 0.75]

BINS = 4096  # of one histogram


def exact_quantiles(long: DataFrame, qs: list[float], bins: int = BINS) -> DataFrame:
    """Exact interpolated quantiles of ``value`` per ``metric``, as ``(metric, q, quantile)``.

    ``long`` holds ``(metric, value)`` rows without NULLs. The quantile at ``q`` is
    interpolated at position ``q * (n - 1)`` between the two nearest order statistics.
    ``long`` is read once, into its distinct values and their counts. A histogram of these
    tells in which bin each wanted value lies, the next histogram covers that bin alone, and
    so on until a bin holds one value: two or three times as a rule, for all metrics at
    once, and without sorting more than ``bins`` rows in a task."""
    spark = long.sparkSession
    counted = materialize(long.groupBy("metric", "value").agg(F.count("*").alias("count")))
    wanted = {}  # (metric, rank from 0) -> least and greatest value left, and how many are less
    positions = []
    for row in counted.groupBy("metric").agg(F.sum("count").alias("n"), F.min("value").alias("low"), F.max("value").alias("high")).collect():
        for q in qs:
            at = q * (row["n"] - 1)
            positions.append((row["metric"], q, at))
            for rank in (math.floor(at), math.ceil(at)):
                wanted[row["metric"], rank] = (row["low"], row["high"], 0)
    place = F.floor((F.col("value") - F.col("low")) / (F.col("high") - F.col("low")) * bins)
    upto = F.col("below") + F.sum("count").over(Window.partitionBy("metric", "rank").orderBy("bin"))
    while open_ranges := [(*key, *left) for key, left in wanted.items() if left[0] < left[1]]:
        ranges = spark.createDataFrame(open_ranges, "metric string, rank bigint, low double, high double, below bigint")
        histogram = (
            counted.join(F.broadcast(ranges), "metric")
            .filter(F.col("value").between(F.col("low"), F.col("high")))
            .groupBy("metric", "rank", "below", place.alias("bin"))
            .agg(F.sum("count").alias("count"), F.min("value").alias("low"), F.max("value").alias("high"))
        )
        found = histogram.withColumn("upto", upto).filter((F.col("upto") > F.col("rank")) & (F.col("upto") - F.col("count") <= F.col("rank")))
        for row in found.collect():
            wanted[row["metric"], row["rank"]] = (row["low"], row["high"], row["upto"] - row["count"])
    rows = []
    for metric, q, at in positions:
        first, second = wanted[metric, math.floor(at)][0], wanted[metric, math.ceil(at)][0]
        rows.append((metric, q, first + (at - math.floor(at)) * (second - first)))
    return spark.createDataFrame(rows, "metric string, q double, quantile double")


def engagement_stats(articles: DataFrame) -> DataFrame:
    """Count, mean, sample standard deviation, min, quartiles and max per metric.

    Quartiles are exact, interpolated at position ``q * (n - 1)``
    (see :func:`exact_quantiles`).
    """
    long = engagement_long(articles)
    stats = long.groupBy("metric").agg(
        F.count(F.lit(1)).alias("n"),
        F.avg("value").alias("mean"),
        F.stddev_samp("value").alias("stddev"),
        F.min("value").alias("min"),
        F.max("value").alias("max"),
    )
    quartiles = (
        exact_quantiles(long, QUARTILES)
        .groupBy("metric")
        .pivot("q", QUARTILES)
        .agg(F.first("quantile"))
        .toDF("metric", "p25", "median", "p75")
    )
    names = F.array(*[F.lit(m) for m in ENGAGEMENT_METRICS])
    every_metric = articles.sparkSession.range(1).select(F.explode(names).alias("metric"))
    return (
        every_metric.join(stats, "metric", "left")
        .join(quartiles, "metric", "left")
        .select(
            "metric",
            F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("n"),
            "mean",
            "stddev",
            "min",
            "p25",
            "median",
            "p75",
            "max",
        )
    )


def engagement_correlation(articles: DataFrame) -> DataFrame:
    """Pearson correlation for each ordered pair of the three metrics.

    Each pair uses its own complete rows. ``regr_sxy / sqrt(regr_sxx * regr_syy)``
    gives NULL (not an error) for a constant side or fewer than two rows.
    """
    values = engagement_values(articles)
    pairs = [(x, y) for x in ENGAGEMENT_METRICS for y in ENGAGEMENT_METRICS]
    aggs = []
    for i, (x, y) in enumerate(pairs):
        sxy = F.regr_sxy(F.col(y), F.col(x))
        sxx = F.regr_sxx(F.col(y), F.col(x))
        syy = F.regr_syy(F.col(y), F.col(x))
        aggs.append(F.try_divide(sxy, F.sqrt(sxx * syy)).alias(f"c{i}"))
    row = values.agg(*aggs)
    cells = F.array(
        *[
            F.struct(F.lit(x).alias("metric_x"), F.lit(y).alias("metric_y"), F.col(f"c{i}").alias("correlation"))
            for i, (x, y) in enumerate(pairs)
        ]
    )
    return row.select(F.explode(cells).alias("cell")).select("cell.*")


def daily_articles(articles: DataFrame) -> DataFrame:
    """Rows per publication date; NULL dates left out, empty days absent."""
    return (
        articles.where(F.col("published_time").isNotNull())
        .groupBy(F.to_date("published_time").alias("published_date"))
        .agg(F.count(F.lit(1)).alias("articles"))
    )


def daily_pageviews(articles: DataFrame) -> DataFrame:
    """Lifetime page views summed by publication date (0 when all are NULL)."""
    return (
        articles.where(F.col("published_time").isNotNull())
        .groupBy(F.to_date("published_time").alias("published_date"))
        .agg(F.coalesce(F.sum("total_pageviews"), F.lit(0)).cast("long").alias("pageviews"))
    )


def session_length_distribution(behaviors: DataFrame) -> DataFrame:
    """Impressions per click-list length."""
    return (
        behaviors.select(list_length("article_ids_clicked").cast("int").alias("clicks"))
        .groupBy("clicks")
        .agg(F.count(F.lit(1)).alias("impressions"))
    )


def _click_totals(behaviors: DataFrame) -> DataFrame:
    clicks = list_length("article_ids_clicked")
    return behaviors.agg(
        F.count_distinct("user_id").alias("users"),
        F.count(F.lit(1)).alias("impressions"),
        F.avg(clicks).alias("mean_clicks"),
        F.max(clicks).cast("long").alias("max_clicks"),
        F.coalesce(F.sum(clicks), F.lit(0)).cast("long").alias("total_clicks"),
    )


def click_summary(behaviors: DataFrame) -> DataFrame:
    """Readers, impressions and clicks per impression (mean, exact median, max).

    The exact median is taken from the histogram of list lengths, which has one
    row per distinct length, so no task ever holds the whole column.
    """
    histogram = session_length_distribution(behaviors)
    median = histogram.agg(F.percentile(F.col("clicks"), F.lit(0.5), F.col("impressions")).alias("m"))
    return _click_totals(behaviors).select(
        "users",
        "impressions",
        "mean_clicks",
        median.scalar().cast("double").alias("median_clicks"),
        "max_clicks",
        "total_clicks",
        F.try_divide(F.col("total_clicks").cast("double"), F.col("users").cast("double")).alias("clicks_per_user"),
    )


def read_time_histogram(
    articles: DataFrame, lo: float = 0.0, hi: float = 300.0, bins: int = 50
) -> DataFrame:
    """Read time per view clipped to ``[lo, hi]`` in ``bins`` equal bins spanning
    the observed clipped range; bins are closed on the left, the last on both sides."""
    clipped = (
        engagement_values(articles)
        .where(F.col("read_time_per_view").isNotNull())
        .select(F.least(F.greatest(F.col("read_time_per_view"), F.lit(float(lo))), F.lit(float(hi))).alias("x"))
    )
    span = clipped.agg(F.min("x").alias("lo"), F.max("x").alias("hi")).select(
        F.when(F.col("lo") == F.col("hi"), F.col("lo") - 0.5).otherwise(F.col("lo")).alias("lo"),
        F.when(F.col("lo") == F.col("hi"), F.col("hi") + 0.5).otherwise(F.col("hi")).alias("hi"),
    )
    b = F.lit(int(bins))
    lo_s = span.select("lo").scalar()
    hi_s = span.select("hi").scalar()

    def edge(i):
        return lo_s + (hi_s - lo_s) * i.cast("double") / b

    raw = F.floor((F.col("x") - lo_s) * b / (hi_s - lo_s)).cast("int") + 1
    staged = clipped.select("x", raw.alias("b0"))
    fixed = (
        F.when(F.col("x") < edge(F.col("b0") - 1), F.col("b0") - 1)
        .when(F.col("x") >= edge(F.col("b0")), F.col("b0") + 1)
        .otherwise(F.col("b0"))
    )
    counts = (
        staged.select(F.least(F.greatest(fixed, F.lit(1)), b).alias("bin"))
        .groupBy("bin")
        .agg(F.count(F.lit(1)).alias("articles"))
    )
    spark = articles.sparkSession
    grid = spark.range(1, int(bins) + 1).select(F.col("id").cast("int").alias("bin"))
    return (
        grid.join(counts, "bin", "left")
        .select(
            "bin",
            edge(F.col("bin") - 1).alias("bin_start"),
            edge(F.col("bin")).alias("bin_end"),
            F.coalesce(F.col("articles"), F.lit(0)).cast("long").alias("articles"),
        )
        .where(lo_s.isNotNull())
    )


def category_distribution(articles: DataFrame) -> DataFrame:
    """Rows per exact section name, largest first; NULL sections left out."""
    return (
        articles.where(F.col("category_str").isNotNull())
        .groupBy(F.col("category_str").alias("category"))
        .agg(F.count(F.lit(1)).alias("articles"))
        .orderBy(F.col("articles").desc(), F.col("category").asc())
    )
