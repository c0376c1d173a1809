"""Streaming jobs as table-level queries over a data folder.

Each runs its streams until the files present are consumed (``availableNow``)
and returns the resulting table. For continuous use, call the ``run_*``
functions of ``tidings.streaming.clicks`` with ``available_now=False`` and a
fixed ``root`` so restarts resume from the checkpoints kept there.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidings.session import work_path
from tidings.sources import tables
from tidings.streaming import clicks


def impressions_source(data_dir: str) -> str:
    """A path pattern matching the impression files of a data folder."""
    return f"{data_dir.rstrip('/')}/behaviors.parque[t]"


def stream_interaction_matrix(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Reader-article table with first click time and impression count, kept by a stream."""
    root = root or work_path(spark, "stream_interaction_matrix")
    clicks.run_interaction_matrix(spark, impressions_source(data_dir), root)
    return clicks.read_interaction_matrix(spark, root)


def stream_daily_clicks(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Per-day impressions, readers and clicks, kept by a stream."""
    root = root or work_path(spark, "stream_daily_clicks")
    clicks.run_daily_clicks(spark, impressions_source(data_dir), root)
    return clicks.read_daily_clicks(spark, root)


def stream_orphan_clicks(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Clicks, readers and first sighting of clicked ids missing from the catalogue."""
    root = root or work_path(spark, "stream_orphan_clicks")
    catalog_ids = (
        tables.read_articles(spark, data_dir).select("article_id").where(F.col("article_id").isNotNull()).distinct()
    )
    clicks.run_orphan_clicks(spark, impressions_source(data_dir), catalog_ids, root)
    return clicks.read_orphan_clicks(spark, root)


def stream_trending_articles(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """The ten articles most readers clicked in the 24 hours before every full hour, kept by a stream."""
    root = root or work_path(spark, "stream_trending_articles")
    clicks.run_trending_articles(spark, impressions_source(data_dir), root)
    return clicks.read_trending_articles(spark, root)
