"""Profiling, data-quality and approximate-profile queries, and the three reports.

The reports gather their sections into one long table, one row per row of each
section, with the section's row rendered as JSON. That keeps one stable schema
for reports whose sections have different columns.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidings.operators import approx, profiling, quality
from tidings.plans.common import Inputs
from tidings.sources import tables


def _articles(spark, data_dir):
    return Inputs(spark, data_dir).articles


def _behaviors(spark, data_dir):
    return Inputs(spark, data_dir).behaviors


def catalog_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row count and first and last publication dates of the catalogue file."""
    return profiling.catalog_summary(_articles(spark, data_dir))


def engagement_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Descriptive statistics of views, read time and read time per view."""
    return profiling.engagement_stats(_articles(spark, data_dir))


def engagement_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson correlations between the three engagement metrics."""
    return profiling.engagement_correlation(_articles(spark, data_dir))


def daily_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalogue rows per publication date."""
    return profiling.daily_articles(_articles(spark, data_dir))


def daily_pageviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lifetime views by publication date."""
    return profiling.daily_pageviews(_articles(spark, data_dir))


def click_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readers, impressions and clicks per impression."""
    return profiling.click_summary(_behaviors(spark, data_dir))


def session_length_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impressions per click-list length."""
    return profiling.session_length_distribution(_behaviors(spark, data_dir))


def read_time_histogram(spark: SparkSession, data_dir: str, lo: float = 0.0, hi: float = 300.0, bins: int = 50) -> DataFrame:
    """Fifty-bin histogram of clipped read time per view."""
    return profiling.read_time_histogram(_articles(spark, data_dir), lo, hi, bins)


def category_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per section name, largest first."""
    return profiling.category_distribution(_articles(spark, data_dir))


def table_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows of both tables and distinct article ids."""
    return quality.table_counts(_articles(spark, data_dir), _behaviors(spark, data_dir))


def null_counts_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing values per column of the catalogue file, whatever its columns."""
    return quality.null_counts(tables.read_raw(spark, data_dir, "articles"))


def null_counts_behaviors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing values per column of the click log, whatever its columns."""
    return quality.null_counts(tables.read_raw(spark, data_dir, "behaviors"))


def zero_counts_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Zeros per numeric column of the catalogue file."""
    return quality.zero_counts(tables.read_raw(spark, data_dir, "articles"))


def zero_counts_behaviors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Zeros per numeric column of the click log."""
    return quality.zero_counts(tables.read_raw(spark, data_dir, "behaviors"))


def duplicate_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Article ids with more than one row."""
    return quality.duplicate_ids(_articles(spark, data_dir))


def duplicate_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Headlines used by more than one row."""
    return quality.duplicate_titles(_articles(spark, data_dir))


def activity_outliers(spark: SparkSession, data_dir: str, sigmas: float = 2.0) -> DataFrame:
    """Impressions with more clicks than mean + 2 standard deviations."""
    return quality.activity_outliers(_behaviors(spark, data_dir), sigmas)


def click_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct clicked ids as a percentage of catalogue rows."""
    return quality.click_coverage(_articles(spark, data_dir), _behaviors(spark, data_dir))


def orphan_clicks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clicked ids missing from the catalogue, with clicks and readers."""
    return quality.orphan_clicks(_articles(spark, data_dir), _behaviors(spark, data_dir))


def approx_click_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Click summary with a sketched median."""
    return approx.approx_click_summary(_behaviors(spark, data_dir))


def approx_distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sketched distinct readers, sessions and clicked ids."""
    return approx.approx_distinct_counts(_behaviors(spark, data_dir))


def approx_engagement_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sketched quartiles of the engagement metrics."""
    return approx.approx_engagement_quantiles(_articles(spark, data_dir))


def as_report(sections: dict[str, DataFrame]) -> DataFrame:
    """Union sections into ``(section, row, detail)`` with each row as JSON."""
    parts = []
    for name, df in sections.items():
        parts.append(
            df.select(
                F.lit(name).alias("section"),
                F.to_json(F.struct(*[F.col(f"`{c}`") for c in df.columns])).alias("detail"),
            )
        )
    return reduce(DataFrame.unionByName, parts)


def profile_catalog_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalogue report: size and span, engagement statistics and correlations,
    daily output, read-time histogram and section counts."""
    articles = _articles(spark, data_dir)
    return as_report(
        {
            "catalog_summary": profiling.catalog_summary(articles),
            "engagement_stats": profiling.engagement_stats(articles),
            "engagement_correlation": profiling.engagement_correlation(articles),
            "daily_articles": profiling.daily_articles(articles),
            "daily_pageviews": profiling.daily_pageviews(articles),
            "read_time_histogram": profiling.read_time_histogram(articles),
            "category_distribution": profiling.category_distribution(articles),
        }
    )


def profile_behavior_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Click-log report: readers, clicks per impression, totals and list lengths."""
    behaviors = _behaviors(spark, data_dir)
    return as_report(
        {
            "click_summary": profiling.click_summary(behaviors),
            "session_length_distribution": profiling.session_length_distribution(behaviors),
        }
    )


def data_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality report: counts, nulls, zeros, duplicates, outliers, coverage and orphans."""
    articles = _articles(spark, data_dir)
    behaviors = _behaviors(spark, data_dir)
    raw_articles = tables.read_raw(spark, data_dir, "articles")
    raw_behaviors = tables.read_raw(spark, data_dir, "behaviors")
    return as_report(
        {
            "table_counts": quality.table_counts(articles, behaviors),
            "null_counts_articles": quality.null_counts(raw_articles),
            "null_counts_behaviors": quality.null_counts(raw_behaviors),
            "zero_counts_articles": quality.zero_counts(raw_articles),
            "zero_counts_behaviors": quality.zero_counts(raw_behaviors),
            "duplicate_ids": quality.duplicate_ids(articles),
            "duplicate_titles": quality.duplicate_titles(articles),
            "activity_outliers": quality.activity_outliers(behaviors),
            "click_coverage": quality.click_coverage(articles, behaviors),
            "orphan_clicks": quality.orphan_clicks(articles, behaviors),
        }
    )
