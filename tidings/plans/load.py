"""Load, validate and clean the raw tables for the other jobs.

The raw files are read with declared schemas (a type mismatch fails the scan)
and written as clean tables:

* ``articles``: one row per article id, its latest version;
* ``behaviors``: one row per impression id, a NULL click list made empty;
* ``history_train`` / ``history_valid``: rows with a NULL user or lists of
  unequal length are rejected.

Writes replace earlier output, so a rerun after a stop leaves complete tables.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidings.operators.catalog import latest_versions
from tidings.plans.common import output_path
from tidings.sources import tables

log = logging.getLogger(__name__)

HISTORY_LISTS = ["impression_time_fixed", "scroll_percentage_fixed", "article_id_fixed", "read_time_fixed"]


def clean_articles(articles: DataFrame) -> DataFrame:
    return latest_versions(articles).select(*tables.ARTICLES_SCHEMA.fieldNames())


def clean_behaviors(behaviors: DataFrame) -> DataFrame:
    unique = behaviors.dropDuplicates(["impression_id"])
    empty = F.array().cast("array<bigint>")
    return unique.withColumn("article_ids_clicked", F.coalesce("article_ids_clicked", empty)).select(
        *tables.BEHAVIORS_SCHEMA.fieldNames()
    )


def valid_history(history: DataFrame) -> DataFrame:
    """Rows with a user id and four lists of one common length."""
    first = F.size(HISTORY_LISTS[0])
    same = F.lit(True)
    for name in HISTORY_LISTS:
        same = same & F.col(name).isNotNull()
    for name in HISTORY_LISTS[1:]:
        same = same & (F.size(name) == first)
    return history.where(F.col("user_id").isNotNull() & same)


CLEANERS = {
    "articles": clean_articles,
    "behaviors": clean_behaviors,
    "history_train": valid_history,
    "history_valid": valid_history,
}


def load_tables(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Write the four clean tables under ``output_dir``; one row per table with
    ``rows_read`` and ``rows_written`` (their difference is what was rejected or merged)."""
    root = output_path(spark, "load_tables", output_dir)
    reports = []
    for name, clean in CLEANERS.items():
        raw = tables.read_table(spark, data_dir, name)
        path = f"{root}/{name}"
        clean(raw).write.mode("overwrite").parquet(path)
        written = spark.read.parquet(path)
        reports.append(
            raw.agg(F.count(F.lit(1)).alias("rows_read")).select(
                F.lit(name).alias("table"),
                "rows_read",
                written.agg(F.count(F.lit(1)).alias("n")).scalar().alias("rows_written"),
            )
        )
    report = reports[0]
    for r in reports[1:]:
        report = report.unionByName(r)
    report = report.checkpoint()
    for row in report.collect():
        log.info("%s: %d rows read, %d written, %d not carried over", row.table, row.rows_read, row.rows_written,
                 row.rows_read - row.rows_written)
    return report
