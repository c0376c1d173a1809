"""Data-quality checks over the catalogue and the click log.

The null and zero profiles work on whatever columns a table has, so they are
built from the schema: one ``count_if`` per column in a single pass, then
unpivoted to one row per column.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidings.functions import list_length

NUMERIC_TYPES = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType, T.DecimalType)


def _per_column(table: DataFrame, conditions: dict[str, F.Column], value_name: str) -> DataFrame:
    spark = table.sparkSession
    if not conditions:
        return spark.createDataFrame([], f"column_name string, {value_name} bigint")
    row = table.agg(*[F.count_if(cond).alias(f"c{i}") for i, cond in enumerate(conditions.values())])
    cells = F.array(
        *[
            F.struct(F.lit(name).alias("column_name"), F.col(f"c{i}").cast("long").alias(value_name))
            for i, name in enumerate(conditions)
        ]
    )
    return row.select(F.explode(cells).alias("cell")).select("cell.*")


def null_counts(table: DataFrame) -> DataFrame:
    """Per column: rows that are NULL, or NaN in a floating column."""
    conditions = {}
    for field in table.schema.fields:
        col = F.col(f"`{field.name}`")
        if isinstance(field.dataType, T.FloatType | T.DoubleType):
            conditions[field.name] = col.isNull() | F.isnan(col)
        else:
            conditions[field.name] = col.isNull()
    return _per_column(table, conditions, "nulls")


def zero_counts(table: DataFrame) -> DataFrame:
    """Per numeric column (not boolean): rows equal to 0 (−0.0 included)."""
    conditions = {
        field.name: F.coalesce(F.col(f"`{field.name}`") == 0, F.lit(False))
        for field in table.schema.fields
        if isinstance(field.dataType, NUMERIC_TYPES)
    }
    return _per_column(table, conditions, "zeros")


def table_counts(articles: DataFrame, behaviors: DataFrame) -> DataFrame:
    """Article rows, distinct article ids and behaviour rows, as one row."""
    article_stats = articles.agg(
        F.count(F.lit(1)).alias("article_rows"), F.count_distinct("article_id").alias("distinct_article_ids")
    )
    behavior_rows = behaviors.agg(F.count(F.lit(1)).alias("n"))
    return article_stats.select(
        "article_rows", "distinct_article_ids", behavior_rows.scalar().alias("behavior_rows")
    )


def duplicate_ids(articles: DataFrame) -> DataFrame:
    """Ids in two or more rows, with ``rows`` and ``extra = rows - 1``."""
    return (
        articles.where(F.col("article_id").isNotNull())
        .groupBy("article_id")
        .agg(F.count(F.lit(1)).alias("rows"))
        .where(F.col("rows") > 1)
        .select("article_id", "rows", (F.col("rows") - 1).alias("extra"))
    )


def duplicate_titles(articles: DataFrame) -> DataFrame:
    """Non-NULL titles used by two or more rows, by exact match."""
    return (
        articles.where(F.col("title").isNotNull())
        .groupBy("title")
        .agg(F.count(F.lit(1)).alias("rows"))
        .where(F.col("rows") > 1)
    )


def activity_outliers(behaviors: DataFrame, sigmas: float = 2.0) -> DataFrame:
    """Rows whose click count exceeds mean + ``sigmas`` × sample standard deviation."""
    with_clicks = behaviors.select("impression_id", "user_id", list_length("article_ids_clicked").cast("int").alias("clicks"))
    threshold = with_clicks.agg(
        (F.avg("clicks") + F.lit(float(sigmas)) * F.stddev_samp("clicks")).alias("t")
    ).scalar()
    return with_clicks.where(F.col("clicks") > threshold)


def clicked_ids(behaviors: DataFrame) -> DataFrame:
    """Distinct ids over all click lists (orphans included)."""
    return behaviors.select(F.explode(F.array_distinct("article_ids_clicked")).alias("article_id")).distinct()


def click_coverage(articles: DataFrame, behaviors: DataFrame) -> DataFrame:
    """Distinct clicked ids as a percentage of catalogue rows (can exceed 100)."""
    clicked = clicked_ids(behaviors).agg(F.count(F.lit(1)).alias("n"))
    rows = articles.agg(F.count(F.lit(1)).alias("n"))
    return clicked.select(
        F.col("n").alias("clicked_articles"), rows.scalar().alias("article_rows")
    ).withColumn(
        "coverage_percent",
        F.try_divide(F.col("clicked_articles") * F.lit(100.0), F.col("article_rows").cast("double")),
    )


def orphan_clicks(articles: DataFrame, behaviors: DataFrame) -> DataFrame:
    """Clicked ids that match no catalogue row, with click and reader counts.

    Clicks are first reduced to ``(article_id, user_id, clicks)`` so the
    anti-join against the catalogue moves one row per pair, not per click.
    """
    pairs = (
        behaviors.select("user_id", F.explode("article_ids_clicked").alias("article_id"))
        .groupBy("article_id", "user_id")
        .agg(F.count(F.lit(1)).alias("clicks"))
    )
    known = articles.select("article_id").where(F.col("article_id").isNotNull()).distinct()
    return (
        pairs.join(known, "article_id", "left_anti")
        .groupBy("article_id")
        .agg(F.sum("clicks").cast("long").alias("clicks"), F.count("user_id").alias("users"))
    )


def clicks_in_rows(behaviors: DataFrame) -> DataFrame:
    return behaviors.select(list_length("article_ids_clicked").alias("clicks"))
