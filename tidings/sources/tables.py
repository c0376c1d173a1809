"""Declared schemas and readers for the four news tables and the stop-word list.

Every reader passes the declared schema to ``spark.read``, so a file whose
column types disagree fails at scan time instead of flowing on silently, and
Catalyst can prune columns and push filters into the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

ARTICLES_SCHEMA = T.StructType(
    [
        T.StructField("article_id", T.LongType()),
        T.StructField("title", T.StringType()),
        T.StructField("subtitle", T.StringType()),
        T.StructField("body", T.StringType()),
        T.StructField("category_str", T.StringType()),
        T.StructField("article_type", T.StringType()),
        T.StructField("premium", T.BooleanType()),
        T.StructField("published_time", T.TimestampNTZType()),
        T.StructField("last_modified_time", T.TimestampNTZType()),
        T.StructField("total_pageviews", T.LongType()),
        T.StructField("total_read_time", T.DoubleType()),
    ]
)

BEHAVIORS_SCHEMA = T.StructType(
    [
        T.StructField("impression_id", T.LongType()),
        T.StructField("user_id", T.LongType()),
        T.StructField("session_id", T.LongType()),
        T.StructField("impression_time", T.TimestampNTZType()),
        T.StructField("article_id", T.LongType()),
        T.StructField("article_ids_inview", T.ArrayType(T.LongType())),
        T.StructField("article_ids_clicked", T.ArrayType(T.LongType())),
        T.StructField("read_time", T.DoubleType()),
        T.StructField("scroll_percentage", T.DoubleType()),
        T.StructField("device_type", T.IntegerType()),
        T.StructField("is_subscriber", T.BooleanType()),
    ]
)

HISTORY_SCHEMA = T.StructType(
    [
        T.StructField("user_id", T.LongType()),
        T.StructField("impression_time_fixed", T.ArrayType(T.TimestampNTZType())),
        T.StructField("scroll_percentage_fixed", T.ArrayType(T.DoubleType())),
        T.StructField("article_id_fixed", T.ArrayType(T.LongType())),
        T.StructField("read_time_fixed", T.ArrayType(T.DoubleType())),
    ]
)

STOP_WORDS_SCHEMA = T.StructType(
    [
        T.StructField("word", T.StringType()),
        T.StructField("kind", T.StringType()),
    ]
)

SCHEMAS = {
    "articles": ARTICLES_SCHEMA,
    "behaviors": BEHAVIORS_SCHEMA,
    "history_train": HISTORY_SCHEMA,
    "history_valid": HISTORY_SCHEMA,
    "stop_words": STOP_WORDS_SCHEMA,
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one table of ``data_dir`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "articles")


def read_behaviors(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "behaviors")


def read_behaviors_valid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impressions of the validation week."""
    return spark.read.schema(BEHAVIORS_SCHEMA).parquet(table_path(data_dir, "behaviors_valid"))


def read_history_train(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "history_train")


def read_history_valid(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "history_valid")


def read_stop_words(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "stop_words")


def read_raw(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with the schema stored in its files (for schema-agnostic profiles)."""
    return spark.read.parquet(table_path(data_dir, name))


def scan_tables(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """All five tables of ``data_dir``, each read lazily with its declared schema."""
    return {name: read_table(spark, data_dir, name) for name in SCHEMAS}
