"""Shared pieces of the table-level jobs: defaults, table access and table writes."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from tidings.operators.catalog import latest_versions
from tidings.operators.interactions import distinct_users, evaluation_cohort
from tidings.session import checkpoint_root, work_path
from tidings.sources import tables

# The moment the training period ends and the validation reads begin.
AS_OF = dt.datetime(2023, 6, 8)


class Inputs:
    """Lazy access to the tables of one data folder."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir
        checkpoint_root(spark)

    @property
    def articles(self) -> DataFrame:
        return tables.read_articles(self.spark, self.data_dir)

    @property
    def behaviors(self) -> DataFrame:
        return tables.read_behaviors(self.spark, self.data_dir)

    @property
    def behaviors_valid(self) -> DataFrame:
        return tables.read_behaviors_valid(self.spark, self.data_dir)

    @property
    def history_train(self) -> DataFrame:
        return tables.read_history_train(self.spark, self.data_dir)

    @property
    def history_valid(self) -> DataFrame:
        return tables.read_history_valid(self.spark, self.data_dir)

    @property
    def stop_words(self) -> DataFrame:
        return tables.read_stop_words(self.spark, self.data_dir)

    def catalog(self, columns: list[str] | None = None) -> DataFrame:
        """Latest version of every article, carrying only ``columns``."""
        return latest_versions(self.articles, columns)

    def cohort(self) -> DataFrame:
        """Users with an impression and a validation history."""
        return evaluation_cohort(self.behaviors, self.history_valid)

    def valid_users(self) -> DataFrame:
        """Every distinct user of the validation history."""
        return distinct_users(self.history_valid)


def write_table(df: DataFrame, path: str, partitions: int | None = None) -> DataFrame:
    """Write ``df`` as Parquet at ``path`` (replacing earlier or partial output)
    and return the table read back, so later steps start from the written data."""
    out = df.repartition(partitions) if partitions else df
    out.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


def write_metrics(row: DataFrame, name: str, output_dir: str | None) -> DataFrame:
    """Write an evaluation's metrics as one file and return the written table."""
    return write_table(row, output_path(row.sparkSession, name, output_dir), partitions=1)


def output_path(spark: SparkSession, name: str, output_dir: str | None) -> str:
    return output_dir if output_dir else work_path(spark, name)
