"""Catalogue and click-log building blocks as table-level queries.

Each function takes ``(spark, data_dir)`` plus keyword parameters and returns
a DataFrame; nothing is collected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidings.functions import published_after
from tidings.operators import catalog as cat
from tidings.operators import interactions as ia
from tidings.plans.common import AS_OF, Inputs, output_path, write_table
from tidings.sources.merged import MergedTable
from tidings.sources.tables import ARTICLES_SCHEMA


def current_catalogue(spark: SparkSession, path: str, buckets: int = 8) -> MergedTable:
    """The catalogue table under ``path``, into which feeds of article versions are merged."""
    return MergedTable(spark, path, ["article_id"], ARTICLES_SCHEMA, cat.latest_versions, buckets)


def latest_article_versions(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """The current catalogue: one row per article id, its latest version, all columns.

    With the ``output_dir`` of an earlier run, the feed's versions replace older ones there."""
    catalogue = current_catalogue(spark, output_path(spark, "latest_article_versions", output_dir))
    catalogue.merge(Inputs(spark, data_dir).articles)
    return catalogue.read()


def recent_articles(
    spark: SparkSession, data_dir: str, as_of=AS_OF, days: float = 15, viewed_only: bool = False
) -> DataFrame:
    """Catalogue articles published after ``as_of - days`` (optionally with views)."""
    catalog = Inputs(spark, data_dir).catalog(["published_time", "total_pageviews"])
    return cat.recent_articles(catalog, as_of, days, viewed_only).select(
        "article_id", "published_time", "total_pageviews"
    )


def article_engagement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per catalogue article: views, seconds read and read time per view."""
    catalog = Inputs(spark, data_dir).catalog(["total_pageviews", "total_read_time"])
    return cat.article_engagement(catalog)


def explode_clicks(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per clicked article per impression row, repeats kept."""
    return ia.explode_clicks(Inputs(spark, data_dir).behaviors)


def explode_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per read in the training history."""
    return ia.explode_history(Inputs(spark, data_dir).history_train)


def interaction_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct reader-article click pairs with ``clicked = 1.0``."""
    return ia.interaction_matrix(Inputs(spark, data_dir).behaviors)


def evaluation_cohort(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readers in both the click log and the validation history."""
    return Inputs(spark, data_dir).cohort()


def sample_users(spark: SparkSession, data_dir: str, n: int = 100, seed: int = 0) -> DataFrame:
    """A seeded uniform draw of ``n`` cohort readers without replacement."""
    return ia.sample_users(Inputs(spark, data_dir).cohort(), n, seed)


def warm_cold_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validation readers marked warm (any impression) or cold."""
    inputs = Inputs(spark, data_dir)
    return ia.warm_cold_split(inputs.history_valid, inputs.behaviors)


def recent_clicks(
    spark: SparkSession, data_dir: str, as_of=AS_OF, days: float = 30
) -> DataFrame:
    """Cohort readers' click counts on articles published in the window."""
    inputs = Inputs(spark, data_dir)
    recent = cat.recent_articles(inputs.catalog(["published_time"]), as_of, days)
    return ia.recent_clicks(inputs.behaviors, inputs.cohort(), recent)


def content_corpus_ids(
    catalog: DataFrame, history_train: DataFrame, targets: DataFrame, as_of, days: float
) -> DataFrame:
    """Catalogue ids that are recent or read by a target, with both flags."""
    read = (
        ia.history_reads(ia.restrict_to_users(history_train, targets))
        .select("article_id")
        .distinct()
        .withColumn("read_by_target", F.lit(True))
    )
    flagged = catalog.select("article_id", published_after(as_of, days).alias("in_window")).join(
        read, "article_id", "left"
    )
    return flagged.select(
        "article_id",
        F.coalesce(F.col("in_window"), F.lit(False)).alias("in_window"),
        F.coalesce(F.col("read_by_target"), F.lit(False)).alias("read_by_target"),
    ).where(F.col("in_window") | F.col("read_by_target"))


def content_corpus(spark: SparkSession, data_dir: str, as_of=AS_OF, days: float = 15) -> DataFrame:
    """Recent catalogue articles plus every catalogue article a cohort reader has read."""
    inputs = Inputs(spark, data_dir)
    return content_corpus_ids(
        inputs.catalog(["published_time"]), inputs.history_train, inputs.cohort(), as_of, days
    )


def article_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Titles for each position of the validation histories; unknown ids get a placeholder."""
    inputs = Inputs(spark, data_dir)
    positions = inputs.history_valid.select(
        "user_id", F.posexplode("article_id_fixed").alias("_pos", "article_id")
    ).select("user_id", (F.col("_pos") + 1).cast("int").alias("position"), "article_id")
    return cat.article_titles(positions, inputs.catalog(["title"])).select(
        "user_id", "position", "article_id", "title"
    )


def update_histories(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Readers' histories with the past week's clicks added, for the next training run.

    The new table is written apart from the stored histories, so a rerun replaces it."""
    inputs = Inputs(spark, data_dir)
    histories = ia.extended_histories(inputs.history_train, inputs.behaviors_valid)
    return write_table(histories, output_path(spark, "update_histories", output_dir))
