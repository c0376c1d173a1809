"""User-based nearest-neighbour queries and the kNN recommendation job."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidings.operators import evaluation as ev
from tidings.operators import neighbors as nb
from tidings.operators.interactions import distinct_users, interaction_matrix
from tidings.operators.ranking import recommendation_lists
from tidings.plans.common import Inputs, output_path, write_metrics, write_table

THRESHOLD = 0.2
NEIGHBOURS = 10


def _interactions(spark, data_dir):
    return interaction_matrix(Inputs(spark, data_dir).behaviors)


def user_similarity(spark: SparkSession, data_dir: str, threshold: float = THRESHOLD) -> DataFrame:
    """Every ordered reader pair with cosine similarity above the threshold."""
    return nb.user_similarity(_interactions(spark, data_dir), threshold)


def user_neighborhoods(
    spark: SparkSession, data_dir: str, threshold: float = THRESHOLD, k: int = NEIGHBOURS
) -> DataFrame:
    """Each reader's ten most similar readers above the threshold."""
    return nb.user_neighborhoods(_interactions(spark, data_dir), threshold, k)


def approx_user_neighborhoods(
    spark: SparkSession, data_dir: str, threshold: float = THRESHOLD, k: int = NEIGHBOURS
) -> DataFrame:
    """Neighbourhoods for large skewed logs.

    The hot/cold plan of ``user_neighborhoods`` already keeps the work
    proportional to the data on skewed clicks, so this returns the exact
    neighbourhoods (a recall of 1.0) with exact similarities.
    """
    return user_neighborhoods(spark, data_dir, threshold, k).select("user_id", "neighbor_id", "similarity")


def _candidates(spark, data_dir, threshold, k):
    interactions = _interactions(spark, data_dir)
    hoods = nb.user_neighborhoods(interactions, threshold, k)
    return nb.neighbor_candidates(hoods, interactions)


def knn_mean_scores(spark: SparkSession, data_dir: str, threshold: float = THRESHOLD, k: int = NEIGHBOURS) -> DataFrame:
    """Per reader and candidate article: mean similarity of the neighbours who clicked it."""
    return nb.knn_mean_scores(_candidates(spark, data_dir, threshold, k))


def knn_weighted_scores(
    spark: SparkSession, data_dir: str, threshold: float = THRESHOLD, k: int = NEIGHBOURS, base: float = 0.5
) -> DataFrame:
    """Similarity-weighted deviation of neighbours' graded ratings from ``base``.

    Clicks carry no grade, so a neighbour's rating of an article is the greatest
    scroll depth (as a fraction) of the impressions in which they clicked it.
    """
    ratings = nb.graded_ratings(Inputs(spark, data_dir).behaviors)
    return nb.knn_weighted_scores(_candidates(spark, data_dir, threshold, k), ratings, base)


def knn_lists(
    inputs: Inputs,
    users: DataFrame,
    n: int = 10,
    threshold: float = THRESHOLD,
    k: int = NEIGHBOURS,
    exclude_seen: bool = False,
) -> DataFrame:
    """Packed lists for ``users``; users without neighbours get an empty list."""
    interactions = interaction_matrix(inputs.behaviors)
    ranked = nb.recommend_knn(users, interactions, n, threshold, k, exclude_seen=exclude_seen)
    return recommendation_lists(ranked, users)


def recommend_knn(spark: SparkSession, data_dir: str, n: int = 10, threshold: float = THRESHOLD, k: int = NEIGHBOURS) -> DataFrame:
    """Top-ten neighbour-scored articles for every reader of the click log."""
    inputs = Inputs(spark, data_dir)
    return knn_lists(inputs, distinct_users(inputs.behaviors), n, threshold, k)


def recommend_knn_unseen(
    spark: SparkSession, data_dir: str, n: int = 10, threshold: float = THRESHOLD, k: int = NEIGHBOURS
) -> DataFrame:
    """Top-ten neighbour-scored articles per reader, leaving out what the reader already clicked.

    The anti-join on ``(user_id, article_id)`` runs on the candidate rows before
    the per-reader top-n, so a reader still gets ``n`` articles when neighbours
    offer enough unread ones.
    """
    inputs = Inputs(spark, data_dir)
    return knn_lists(inputs, distinct_users(inputs.behaviors), n, threshold, k, exclude_seen=True)


def recommend_knn_job(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    n: int = 10,
    threshold: float = THRESHOLD,
    k: int = NEIGHBOURS,
) -> DataFrame:
    """Write neighbour lists for every validation reader; return the written table."""
    inputs = Inputs(spark, data_dir)
    recs = knn_lists(inputs, inputs.valid_users(), n, threshold, k)
    return write_table(recs, output_path(spark, "recommend_knn_job", output_dir))


def evaluate_knn(
    spark: SparkSession,
    data_dir: str,
    n: int = 10,
    threshold: float = THRESHOLD,
    k: int = NEIGHBOURS,
    output_dir: str | None = None,
) -> DataFrame:
    """Metrics row of method ``knn`` for the evaluation cohort, written."""
    inputs = Inputs(spark, data_dir)
    recs = knn_lists(inputs, inputs.cohort(), n, threshold, k)
    return write_metrics(ev.evaluate_lists(recs, inputs.history_valid, "knn"), "evaluate_knn", output_dir)


def neighbour_ranking(inputs: Inputs, users: DataFrame, n: int, threshold: float = THRESHOLD, k: int = NEIGHBOURS) -> DataFrame:
    """Long ``(user_id, rank, article_id, score)`` neighbour lists (for fusion)."""
    return nb.recommend_knn(users, interaction_matrix(inputs.behaviors), n, threshold, k).select(
        "user_id", F.col("rank").cast("int"), "article_id", "score"
    )
