"""Learn from shown and clicked articles which of the shown ones a reader will click.

An example is an article shown in an impression. Its features come from the impression
itself, from the catalogue, and from what had been shown, clicked and read on earlier days;
so a model never sees the click that it is to predict, nor a later one.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidings.operators.joins import broadcast_if_small
from tidings.session import materialize

PRIOR = 20  # showings that an article's or section's own click rate weighs against
FEATURES = [
    "article_rate", "article_shown", "section_rate", "age", "unpublished", "interest", "read_before", "list_size", "place", "premium", "premium_subscriber",
]


def shown_articles(impressions: DataFrame) -> DataFrame:
    """One row per impression and distinct article shown, with ``clicked``; impressions that
    are delivered again count once."""
    once = impressions.dropDuplicates(["impression_id"])
    clicked = F.coalesce(F.array_contains("article_ids_clicked", F.col("article_id")), F.lit(False))
    return once.select(
        "impression_id", "user_id", "impression_time", "is_subscriber", "article_ids_clicked",
        F.size("article_ids_inview").alias("shown"), F.posexplode(F.array_distinct("article_ids_inview")).alias("position", "article_id"),
    ).select(
        "impression_id", "user_id", "article_id", "impression_time", "is_subscriber", "shown", "position",
        F.to_date("impression_time").alias("day"), clicked.alias("clicked"),
    )


def totals_before(facts: DataFrame, asked: DataFrame, keys: list[str], values: list[str]) -> DataFrame:
    """For each ``keys, day`` of ``asked``: the sums of ``values`` in ``facts`` over earlier days."""
    both = facts.select(*keys, "day", *values, F.lit(False).alias("asked")).unionByName(
        asked.select(*keys, "day", *(F.lit(0).alias(v) for v in values), F.lit(True).alias("asked"))
    )
    days = both.groupBy(*keys, "day").agg(*(F.sum(v).alias(v) for v in values), F.max("asked").alias("asked"))
    earlier = Window.partitionBy(*keys).orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    return days.select(*keys, "day", "asked", *(F.coalesce(F.sum(v).over(earlier), F.lit(0)).alias(v) for v in values)).filter("asked").drop("asked")


def _rate(clicks: str, shown: str, usual: float) -> Column:
    """Logarithm of a click rate that starts at the ``usual`` one."""
    return F.log((F.coalesce(clicks, F.lit(0)) + PRIOR * usual) / (F.coalesce(shown, F.lit(0)) + PRIOR))


def click_features(examples: DataFrame, log: DataFrame, reads: DataFrame, catalog: DataFrame) -> DataFrame:
    """``examples`` (see :func:`shown_articles`) with the columns ``FEATURES``.

    ``log`` holds the examples whose clicks are known, ``reads`` (``user_id, article_id, day``)
    what readers have read, ``catalog`` one row per article. Unknown articles and readers get
    the values of an average one."""
    section = F.coalesce(F.lower(F.trim("category_str")), F.lit(""))
    articles = broadcast_if_small(catalog.select("article_id", section.alias("section"), "published_time", F.col("premium").cast("int").alias("premium")))
    per_day = materialize(log.groupBy("article_id", "day").agg(F.count("*").alias("views"), F.count_if("clicked").alias("clicks")))
    usual = per_day.agg(F.coalesce(F.sum("clicks") / F.sum("views"), F.lit(0.1))).first()[0] or 0.1
    rows = examples.join(articles, "article_id", "left").fillna({"section": ""})

    by_article = totals_before(per_day, rows.select("article_id", "day").distinct(), ["article_id"], ["views", "clicks"])
    sections = per_day.join(articles, "article_id").groupBy("section", "day").agg(F.sum("views").alias("s_views"), F.sum("clicks").alias("s_clicks"))
    by_section = totals_before(sections, rows.select("section", "day").distinct(), ["section"], ["s_views", "s_clicks"])
    read = materialize(reads.join(articles, "article_id").groupBy("user_id", "section", "day").agg(F.count("*").alias("own")))
    by_interest = totals_before(read, rows.select("user_id", "section", "day").distinct(), ["user_id", "section"], ["own"])
    all_read = read.groupBy("user_id", "day").agg(F.sum("own").alias("all"))
    by_reader = totals_before(all_read, rows.select("user_id", "day").distinct(), ["user_id"], ["all"])

    age = F.unix_seconds(F.col("impression_time").cast("timestamp")) - F.unix_seconds(F.col("published_time").cast("timestamp"))
    joined = (
        rows.join(broadcast_if_small(materialize(by_article)), ["article_id", "day"], "left")
        .join(broadcast_if_small(materialize(by_section)), ["section", "day"], "left")
        .join(by_interest, ["user_id", "section", "day"], "left")
        .join(by_reader, ["user_id", "day"], "left")
    )
    return joined.select(
        *examples.columns,
        _rate("clicks", "views", usual).alias("article_rate"),
        F.log1p(F.coalesce("views", F.lit(0))).alias("article_shown"),
        _rate("s_clicks", "s_views", usual).alias("section_rate"),
        F.log1p(F.greatest(F.coalesce(age, F.lit(86_400)), F.lit(0)) / 3600).alias("age"),
        (age.isNull() | (age < 0)).cast("int").alias("unpublished"),
        F.log((F.coalesce("own", F.lit(0)) + 1) / (F.coalesce("all", F.lit(0)) + 14)).alias("interest"),
        F.log1p(F.coalesce("all", F.lit(0))).alias("read_before"),
        F.log("shown").alias("list_size"),
        (F.col("position") / F.col("shown")).alias("place"),
        F.coalesce("premium", F.lit(0)).alias("premium"),
        (F.coalesce("premium", F.lit(0)) * F.coalesce(F.col("is_subscriber").cast("int"), F.lit(0))).alias("premium_subscriber"),
    )


def fit_click_model(features: DataFrame, passes: int = 30, penalty: float = 1e-4) -> PipelineModel:
    """A logistic regression of ``clicked`` on the columns ``FEATURES``."""
    steps = [
        VectorAssembler(inputCols=FEATURES, outputCol="features"),
        LogisticRegression(featuresCol="features", labelCol="label", maxIter=passes, regParam=penalty),
    ]
    return Pipeline(stages=steps).fit(features.withColumn("label", F.col("clicked").cast("double")))


def rank_shown(model: PipelineModel, features: DataFrame) -> DataFrame:
    """``impression_id, user_id, article_id, clicked, probability, rank``: the shown articles of
    every impression, the likeliest click first (ties: lower id)."""
    scored = model.transform(features).withColumn("probability", vector_to_array("probability")[1])
    order = Window.partitionBy("impression_id").orderBy(F.desc("probability"), "article_id")
    return scored.select("impression_id", "user_id", "article_id", "clicked", "probability", F.row_number().over(order).alias("rank"))
