"""Click and reading events in long form, target-user sets and their joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def distinct_users(table: DataFrame) -> DataFrame:
    """Distinct ``user_id``; the partial aggregate collapses a heavy account's
    rows inside each task before anything is shuffled."""
    return table.select("user_id").where(F.col("user_id").isNotNull()).distinct()


def evaluation_cohort(behaviors: DataFrame, history_valid: DataFrame) -> DataFrame:
    """Users with at least one impression (clicks or not) and a validation history."""
    return distinct_users(history_valid).join(distinct_users(behaviors), "user_id", "left_semi")


def warm_cold_split(targets: DataFrame, behaviors: DataFrame) -> DataFrame:
    """``warm`` is true when the target has any behaviour row, even one with no clicks."""
    active = distinct_users(behaviors).withColumn("warm", F.lit(True))
    return (
        distinct_users(targets)
        .join(active, "user_id", "left")
        .select("user_id", F.coalesce(F.col("warm"), F.lit(False)).alias("warm"))
    )


def explode_clicks(behaviors: DataFrame) -> DataFrame:
    """One row per element of ``article_ids_clicked``; repeats and orphan ids kept."""
    return behaviors.select(
        "impression_id",
        "user_id",
        "impression_time",
        F.posexplode("article_ids_clicked").alias("_pos", "article_id"),
    ).select(
        "impression_id",
        "user_id",
        "impression_time",
        "article_id",
        (F.col("_pos") + 1).cast("int").alias("position"),
    )


def explode_history(history: DataFrame) -> DataFrame:
    """One row per read of the aligned history lists, with time, scroll and read time."""
    zipped = F.arrays_zip(
        F.col("article_id_fixed").alias("article_id"),
        F.col("impression_time_fixed").alias("read_at"),
        F.col("scroll_percentage_fixed").alias("scroll_percentage"),
        F.col("read_time_fixed").alias("read_time"),
    )
    return history.select("user_id", F.posexplode(zipped).alias("_pos", "_r")).select(
        "user_id",
        (F.col("_pos") + 1).cast("int").alias("position"),
        F.col("_r.article_id").alias("article_id"),
        F.col("_r.read_at").alias("read_at"),
        F.col("_r.scroll_percentage").alias("scroll_percentage"),
        F.col("_r.read_time").alias("read_time"),
    )


def history_reads(history: DataFrame) -> DataFrame:
    """``(user_id, article_id)`` per read of ``article_id_fixed``, repeats kept."""
    return history.select("user_id", F.explode("article_id_fixed").alias("article_id"))


def interaction_matrix(behaviors: DataFrame) -> DataFrame:
    """The binary reader-by-article click matrix in long form.

    Each row's list is de-duplicated before the explode, and the pair
    aggregate runs partially in every task, so a heavy reader or a hot article
    never reaches the shuffle with its raw repeats.
    """
    return (
        behaviors.select("user_id", F.explode(F.array_distinct("article_ids_clicked")).alias("article_id"))
        .groupBy("user_id", "article_id")
        .agg(F.lit(1.0).alias("clicked"))
    )


def click_counts(behaviors: DataFrame) -> DataFrame:
    """Per ``(user_id, article_id)``: occurrences over all click lists, repeats included."""
    return (
        behaviors.select("user_id", F.explode("article_ids_clicked").alias("article_id"))
        .groupBy("user_id", "article_id")
        .agg(F.count(F.lit(1)).alias("clicks"))
    )


def restrict_to_users(table: DataFrame, users: DataFrame) -> DataFrame:
    """Rows of ``table`` whose ``user_id`` is in ``users`` (a semi-join)."""
    return table.join(users.select("user_id"), "user_id", "left_semi")


def read_articles(catalog: DataFrame, history: DataFrame, users: DataFrame) -> DataFrame:
    """Catalogue rows that at least one of ``users`` has read."""
    read = history_reads(restrict_to_users(history, distinct_users(users))).select("article_id").distinct()
    return catalog.join(read, "article_id", "left_semi")


def unseen_candidates(candidates: DataFrame, seen: DataFrame) -> DataFrame:
    """Candidate ``(user_id, article_id, ...)`` rows minus each user's ``seen`` pairs."""
    return candidates.join(seen.select("user_id", "article_id").distinct(), ["user_id", "article_id"], "left_anti")


def recent_clicks(
    behaviors: DataFrame, users: DataFrame, recent: DataFrame
) -> DataFrame:
    """Target users' clicks on the given (recent) articles, with click counts.

    Click time plays no part; recency is a property of the article. Clicks are
    counted per pair first (a partial aggregate), so a heavy account reaches the
    joins as one row per article it clicked, not one row per click.
    """
    counts = click_counts(behaviors.select("user_id", "article_ids_clicked"))
    return (
        restrict_to_users(counts, distinct_users(users))
        .join(recent.select("article_id"), "article_id", "left_semi")
        .select("user_id", "article_id", "clicks")
    )


def sample_users(users: DataFrame, n: int = 100, seed: int = 0) -> DataFrame:
    """Exactly ``min(n, |users|)`` users, each equally likely, repeatable for a seed.

    Ordering by a seeded hash of the id gives a uniformly random permutation
    that does not depend on row order or partitioning; ``orderBy().limit()``
    keeps only ``n`` rows per task before merging.
    """
    key = F.xxhash64(F.lit(int(seed)), F.col("user_id"))
    return (
        distinct_users(users)
        .orderBy(key, F.col("user_id"))
        .limit(int(n))
    )


def extended_histories(history: DataFrame, behaviors: DataFrame) -> DataFrame:
    """``history`` with every click of ``behaviors`` added as a read, one row per reader.

    Impressions delivered twice count once, and so does an id that repeats in one click
    list. Reads are ordered by time, article, read time and scroll depth, missing values
    first. New reads are gathered per reader before they meet the stored lists, which are
    never taken apart."""
    read = ["impression_time_fixed", "article_id_fixed", "read_time_fixed", "scroll_percentage_fixed"]
    clicks = (
        behaviors.select(
            "impression_id", "user_id", "impression_time", "read_time", "scroll_percentage", "article_ids_clicked"
        )
        .where(F.size("article_ids_clicked") > 0)
        .dropDuplicates(["impression_id"])
        .select(
            "user_id",
            F.col("impression_time").alias(read[0]),
            F.explode(F.array_distinct("article_ids_clicked")).alias(read[1]),
            F.col("read_time").alias(read[2]),
            F.col("scroll_percentage").alias(read[3]),
        )
    )
    new = clicks.groupBy("user_id").agg(F.collect_list(F.struct(*read)).alias("new"))
    old = history.select("user_id", F.arrays_zip(*read).alias("old"))
    reads = F.sort_array(F.concat(*[F.coalesce(c, F.array()) for c in ("old", "new")]))
    return (
        old.join(new, "user_id", "full_outer")
        .select("user_id", reads.alias("reads"))
        .select("user_id", *[F.col(f"reads.{c}").alias(c) for c in history.columns if c in read])
    )
