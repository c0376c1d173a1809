"""The articles that most readers clicked within overlapping windows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

EPOCH = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"


def hour_number(time: str) -> Column:
    """Full hours from 1970 to ``time``, rounded down."""
    return F.floor(F.expr(f"timestampdiff(MICROSECOND, {EPOCH}, {time})") / 3_600_000_000).cast("long")


def trending_articles(clicks: DataFrame, hours: int = 24, n: int = 10) -> DataFrame:
    """``window_end, rank, article_id, readers`` for windows of ``hours`` that end at every
    full hour, from distinct ``hour, article_id, user_id`` (see :func:`hour_number`).

    A click counts in all windows that end 1 to ``hours`` hours after its hour began, less
    those in which the reader's click before it counts already. So each reader adds one to
    a stretch of windows, and only the stretches' ends are counted and summed up."""
    end = F.col("hour") + hours
    before = F.lag("hour").over(Window.partitionBy("article_id", "user_id").orderBy("hour"))
    since = F.greatest(F.col("hour") + 1, F.col("before") + hours + 1)
    ends = clicks.withColumn("before", before).select(
        "article_id",
        F.explode(F.array(F.struct(since.alias("at"), F.lit(1).alias("by")), F.struct((end + 1).alias("at"), F.lit(-1).alias("by")))).alias("e"),
    )
    steps = ends.groupBy("article_id", F.col("e.at").alias("at")).agg(F.sum("e.by").alias("by"))
    in_order = Window.partitionBy("article_id").orderBy("at")
    stretches = steps.select(
        "article_id", "at", F.sum("by").over(in_order).alias("readers"), (F.lead("at").over(in_order) - 1).alias("last")
    ).filter("readers > 0")
    windows = stretches.select("article_id", "readers", F.explode(F.sequence("at", "last")).alias("window"))
    best = Window.partitionBy("window").orderBy(F.desc("readers"), "article_id")
    return (
        windows.withColumn("rank", F.row_number().over(best))
        .filter(F.col("rank") <= n)
        .select(F.expr(f"timestampadd(HOUR, window, {EPOCH})").alias("window_end"), "rank", "article_id", "readers")
    )
