"""The click ranker: training on the impression log, ranking of the following week."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidings.operators import click_ranking as cr
from tidings.plans.common import Inputs, output_path, write_table
from tidings.session import materialize


def _reads(history: DataFrame) -> DataFrame:
    reads = history.select("user_id", F.explode(F.arrays_zip("article_id_fixed", "impression_time_fixed")).alias("read"))
    return reads.select("user_id", F.col("read.article_id_fixed").alias("article_id"), F.to_date("read.impression_time_fixed").alias("day"))


def train_click_ranker(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Learn from the impression log which shown articles readers click, and rank the articles
    of the next week's impressions. The model is kept beside the written table."""
    inputs = Inputs(spark, data_dir)
    path = output_path(spark, "train_click_ranker", output_dir)
    catalog, reads = materialize(inputs.catalog(["category_str", "published_time", "premium"])), _reads(inputs.history_train)
    log = materialize(cr.shown_articles(inputs.behaviors))
    model = cr.fit_click_model(materialize(cr.click_features(log, log, reads, catalog)))
    model.write().overwrite().save(f"{path}_model")
    shown = materialize(cr.shown_articles(inputs.behaviors_valid))
    return write_table(cr.rank_shown(model, cr.click_features(shown, log, reads, catalog)), path)
