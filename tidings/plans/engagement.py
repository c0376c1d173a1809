"""Reports on sessions and on the performance of articles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidings.operators import engagement as en
from tidings.plans.common import Inputs


def session_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reading depth of every reader's sessions, over the training and validation logs."""
    inputs = Inputs(spark, data_dir)
    return en.session_features(inputs.behaviors.unionByName(inputs.behaviors_valid))


def article_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """The editors' report: views, clicks, readers and reading depth of each article."""
    inputs = Inputs(spark, data_dir)
    return en.article_performance(inputs.catalog(["title", "category_str"]), inputs.behaviors)


def headline_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether a new headline helped: views and clicks of edited articles per headline."""
    inputs = Inputs(spark, data_dir)
    return en.headline_changes(inputs.articles, inputs.behaviors.unionByName(inputs.behaviors_valid))
