"""Click-log tables kept up to date from the impression stream.

Impressions arrive as appended Parquet files, with re-delivered copies (same
``impression_id``) and late rows (an earlier ``impression_time`` than rows
already seen). Every job keeps exact results however late a row is, so no
watermark drops anything:

* ``dropDuplicates("impression_id")`` keeps each impression once (its state
  grows with the number of distinct impressions; use the RocksDB state store
  at scale, which these jobs select when the session has no store configured).
* Each micro-batch is merged into one keyed table (:class:`MergedTable`). What counts
  distinct readers keeps a row per reader there, and the rows of the result that the
  batch touches are computed anew from it. So all columns of a result come from the
  same stream and change together.
* Batches are merged under their number. A batch replayed after a failure changes
  nothing that it has changed already, so a restart from the checkpoint neither loses
  nor double-counts anything.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidings.functions import list_length
from tidings.operators.trending import EPOCH, hour_number, trending_articles
from tidings.session import materialize
from tidings.sources.merged import MergedTable
from tidings.sources.tables import BEHAVIORS_SCHEMA

STATE_STORE_KEY = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB_STORE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
WINDOW_HOURS = 24


def impression_stream(spark: SparkSession, source: str, files_per_batch: int | None = None) -> DataFrame:
    """The impression log as a stream of Parquet files, read in arrival order: all that
    wait at once, or at most ``files_per_batch``."""
    reader = spark.readStream.schema(BEHAVIORS_SCHEMA)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(source)


def _run(
    spark: SparkSession,
    source: str,
    root: str,
    merge: Callable[[DataFrame, int], None],
    available_now: bool = True,
    files_per_batch: int | None = None,
):
    """Give each batch of new impressions to ``merge``, with its number."""
    if not spark.conf.get(STATE_STORE_KEY, None):
        spark.conf.set(STATE_STORE_KEY, ROCKSDB_STORE)
    stream = impression_stream(spark, source, files_per_batch).dropDuplicates(["impression_id"])
    writer = stream.writeStream.option("checkpointLocation", f"{root}/_checkpoint").foreachBatch(merge)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    query = writer.start()
    if available_now:
        query.awaitTermination()
    return query


def _summed(*keys: str, **values: Callable) -> Callable[[DataFrame], DataFrame]:
    """Combine rows of equal ``keys`` by an aggregate function per column."""
    return lambda rows: rows.groupBy(*keys).agg(*(f(c).alias(c) for c, f in values.items()))


def _pairs(spark: SparkSession, root: str) -> MergedTable:
    return MergedTable(
        spark, f"{root}/pairs", ["user_id", "article_id"],
        "user_id bigint, article_id bigint, first_clicked timestamp_ntz, impressions bigint",
        _summed("user_id", "article_id", first_clicked=F.min, impressions=F.sum),
    )


def run_interaction_matrix(spark: SparkSession, source: str, root: str, **trigger):
    """Keep ``(user_id, article_id, first_clicked, impressions)`` under ``root``. ``trigger``
    takes ``available_now`` (False: run on) and ``files_per_batch``."""
    pairs = _pairs(spark, root)

    def merge(batch: DataFrame, number: int) -> None:
        clicks = batch.select("user_id", F.col("impression_time"), F.explode(F.array_distinct("article_ids_clicked")).alias("article_id"))
        counted = clicks.groupBy("user_id", "article_id").agg(
            F.min("impression_time").alias("first_clicked"), F.count("*").alias("impressions")
        )
        pairs.merge(materialize(counted), number)

    return _run(spark, source, root, merge, **trigger)


def read_interaction_matrix(spark: SparkSession, root: str) -> DataFrame:
    return _pairs(spark, root).read()


def _days(spark: SparkSession, root: str) -> MergedTable:
    return MergedTable(
        spark, f"{root}/days", ["impression_date"], "impression_date date, impressions bigint, users bigint, clicks bigint", buckets=1
    )


def run_daily_clicks(spark: SparkSession, source: str, root: str, **trigger):
    """Keep impressions, readers and clicks per day under ``root``."""
    readers = MergedTable(
        spark, f"{root}/readers", ["impression_date", "user_id"], "impression_date date, user_id bigint, impressions bigint, clicks bigint",
        _summed("impression_date", "user_id", impressions=F.sum, clicks=F.sum), bucket_by=["impression_date"],
    )
    days = _days(spark, root)

    def merge(batch: DataFrame, number: int) -> None:
        rows = batch.select(F.to_date("impression_time").alias("impression_date"), "user_id", list_length("article_ids_clicked").alias("c"))
        counted = materialize(
            rows.groupBy("impression_date", "user_id").agg(F.count("*").alias("impressions"), F.sum("c").cast("long").alias("clicks"))
        )
        readers.merge(counted, number)
        touched = readers.beside(counted).join(counted.select("impression_date").distinct(), "impression_date", "left_semi")
        totals = touched.groupBy("impression_date").agg(
            F.sum("impressions").alias("impressions"), F.count("*").alias("users"), F.sum("clicks").alias("clicks")
        )
        days.merge(materialize(totals), number)

    return _run(spark, source, root, merge, **trigger)


def read_daily_clicks(spark: SparkSession, root: str) -> DataFrame:
    return _days(spark, root).read()


def _orphans(spark: SparkSession, root: str) -> MergedTable:
    return MergedTable(
        spark, f"{root}/orphans", ["article_id"], "article_id bigint, clicks bigint, users bigint, first_seen timestamp_ntz", buckets=1
    )


def run_orphan_clicks(spark: SparkSession, source: str, catalog_ids: DataFrame, root: str, **trigger):
    """Keep clicks, readers and first sighting per clicked id that ``catalog_ids`` lacks, under ``root``."""
    readers = MergedTable(
        spark, f"{root}/readers", ["article_id", "user_id"], "article_id bigint, user_id bigint, clicks bigint, first_seen timestamp_ntz",
        _summed("article_id", "user_id", clicks=F.sum, first_seen=F.min), bucket_by=["article_id"],
    )
    orphans = _orphans(spark, root)

    def merge(batch: DataFrame, number: int) -> None:
        clicks = batch.select("user_id", "impression_time", F.explode("article_ids_clicked").alias("article_id"))
        unknown = clicks.join(catalog_ids, "article_id", "left_anti").groupBy("article_id", "user_id")
        counted = materialize(unknown.agg(F.count("*").alias("clicks"), F.min("impression_time").alias("first_seen")))
        readers.merge(counted, number)
        touched = readers.beside(counted).join(counted.select("article_id").distinct(), "article_id", "left_semi")
        totals = touched.groupBy("article_id").agg(
            F.sum("clicks").alias("clicks"), F.count("*").alias("users"), F.min("first_seen").alias("first_seen")
        )
        orphans.merge(materialize(totals), number)

    return _run(spark, source, root, merge, **trigger)


def read_orphan_clicks(spark: SparkSession, root: str) -> DataFrame:
    return _orphans(spark, root).read()


def _trending(spark: SparkSession, root: str) -> MergedTable:
    return MergedTable(
        spark, f"{root}/trending", ["window_end", "rank"], "window_end timestamp_ntz, rank int, article_id bigint, readers bigint", buckets=1
    )


def run_trending_articles(spark: SparkSession, source: str, root: str, n: int = 10, **trigger):
    """Keep the ``n`` articles with most readers in the 24 hours before every full hour, under
    ``root``. Late impressions correct the windows that they fall into."""
    readers = MergedTable(
        spark, f"{root}/readers", ["day", "hour", "article_id", "user_id"], "day bigint, hour bigint, article_id bigint, user_id bigint",
        lambda rows: rows.distinct(), bucket_by=["day"],
    )
    trending = _trending(spark, root)

    def merge(batch: DataFrame, number: int) -> None:
        hour = hour_number("impression_time").alias("hour")
        clicks = batch.select(hour, "user_id", F.explode("article_ids_clicked").alias("article_id"))
        new = materialize(clicks.select(F.floor(F.col("hour") / 24).cast("long").alias("day"), "hour", "article_id", "user_id").distinct())
        readers.merge(new, number)
        # A click changes the next 24 windows, which hold clicks of 23 hours before and after it.
        hours = new.select("hour").distinct()
        near = materialize(hours.select(F.explode(F.sequence(F.col("hour") - WINDOW_HOURS + 1, F.col("hour") + WINDOW_HOURS - 1)).alias("hour")).distinct())
        stored = readers.beside(near.select(F.floor(F.col("hour") / 24).cast("long").alias("day")).distinct())
        changed = hours.select(F.explode(F.sequence(F.col("hour") + 1, F.col("hour") + WINDOW_HOURS)).alias("window")).distinct()
        changed = changed.select(F.expr(f"timestampadd(HOUR, window, {EPOCH})").alias("window_end"))
        lists = trending_articles(stored.join(near, "hour", "left_semi"), WINDOW_HOURS, n)
        trending.merge(materialize(lists.join(changed, "window_end", "left_semi")), number)

    return _run(spark, source, root, merge, **trigger)


def read_trending_articles(spark: SparkSession, root: str) -> DataFrame:
    return _trending(spark, root).read()
