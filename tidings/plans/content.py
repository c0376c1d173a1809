"""Text features and the TF-IDF and topic-model content recommenders.

The content recommenders build their corpus for the whole target set at once:
recent articles plus every article any target read. The corpus is therefore a
property of the batch of targets, and the targets are never split before it
is built.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidings.operators import content as ct
from tidings.operators import evaluation as ev
from tidings.operators import text as tx
from tidings.operators import topics as tp
from tidings.operators.blocks import blocked_means, blocked_top_n, dense_rows
from tidings.operators.ranking import recommendation_lists
from tidings.plans.basics import content_corpus_ids
from tidings.plans.common import AS_OF, Inputs, output_path, write_metrics, write_table
from tidings.session import materialize, spread, work_path

TEXT_COLUMNS = ["title", "subtitle", "body", "category_str", "published_time"]


def _empty(element: str) -> F.Column:
    return F.array().cast(f"array<{element}>")


@dataclass
class TextModel:
    corpus: DataFrame  # article_id of every corpus article
    vocab: DataFrame
    counts: DataFrame


def text_model(corpus_articles: DataFrame, stop_words: DataFrame, n_features: int) -> TextModel:
    """Tokens, vocabulary and term counts of a corpus. Its texts are materialised once;
    token rows are many times larger, so each later step splits the texts again."""
    texts = materialize(spread(tx.article_text(corpus_articles), "article_id"))
    rows = tx.token_rows(texts, stop_words)
    vocab = materialize(tx.vocabulary(rows, n_features))
    return TextModel(texts.select("article_id"), vocab, tx.term_counts(rows, vocab))


def catalogue_text_model(inputs: Inputs, n_features: int) -> TextModel:
    return text_model(inputs.catalog(TEXT_COLUMNS), inputs.stop_words, n_features)


def corpus_text_model(inputs: Inputs, targets: DataFrame, as_of, days: float, n_features: int) -> tuple[TextModel, DataFrame]:
    dated = inputs.catalog(["published_time"])  # no texts: they would be shuffled along
    ids = materialize(content_corpus_ids(dated, inputs.history_train, targets, as_of, days).select("article_id"))
    corpus = inputs.catalog(TEXT_COLUMNS).join(ids, "article_id", "left_semi")
    return text_model(corpus, inputs.stop_words, n_features), ids


def tfidf_of(model: TextModel) -> DataFrame:
    corpus_size = model.corpus.agg(F.count(F.lit(1)).alias("n")).scalar()
    return tx.tfidf_vectors(model.counts, corpus_size)


def _count_lists(model: TextModel) -> DataFrame:
    """``(article_id, indices, values)``: each corpus article's term counts."""
    indexed = model.counts.join(F.broadcast(model.vocab), "term")
    return _item_rows(model.corpus, tx.sparse_indexed(indexed, "article_id", "count", "int"), "int")


def count_rows(model: TextModel) -> tuple[DataFrame, np.ndarray]:
    """Each corpus article's term counts, ``(article_id, indices, values)``, and the inverse
    document frequency by term index: scaled by it and to unit length, counts are TF-IDF
    vectors, and they take a third of the room."""
    counts = materialize(_count_lists(model))
    idf = np.zeros(model.vocab.count())
    # At most n_features rows.
    for row in tx.inverse_frequencies(counts.select(F.explode("indices").alias("term")), counts.count()).collect():
        idf[row.term] = row.idf
    return counts, idf


def article_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalised text of every catalogue article."""
    return tx.article_text(Inputs(spark, data_dir).catalog(TEXT_COLUMNS))


def article_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word tokens of every catalogue article, stop words removed."""
    inputs = Inputs(spark, data_dir)
    return tx.article_tokens(tx.article_text(inputs.catalog(TEXT_COLUMNS)), inputs.stop_words)


def term_counts(spark: SparkSession, data_dir: str, n_features: int = 1000) -> DataFrame:
    """Counts of the catalogue's most frequent terms in each article."""
    return catalogue_text_model(Inputs(spark, data_dir), n_features).counts


def tfidf_vectors(spark: SparkSession, data_dir: str, n_features: int = 1000) -> DataFrame:
    """Unit-length TF-IDF vectors of the catalogue articles."""
    return tfidf_of(catalogue_text_model(Inputs(spark, data_dir), n_features))


def user_profiles(spark: SparkSession, data_dir: str, n_features: int = 1000) -> DataFrame:
    """Each training reader's mean TF-IDF vector over the catalogue."""
    inputs = Inputs(spark, data_dir)
    model = catalogue_text_model(inputs, n_features)
    counts, idf = count_rows(model)
    users = inputs.history_train.select("user_id").distinct()
    readers = materialize(ct.read_lists(ct.corpus_reads(inputs.history_train, users, model.corpus)))
    profiles = blocked_means(readers, counts, len(idf), idf)
    weights = profiles.select("user_id", F.explode(F.arrays_zip("indices", "values")).alias("_w"))
    return (
        weights.select("user_id", F.col("_w.indices").alias("index"), F.col("_w.values").alias("weight"))
        .join(F.broadcast(model.vocab), "index")
        .select("user_id", "term", "weight")
    )


def _item_rows(corpus_ids: DataFrame, sparse: DataFrame, kind: str) -> DataFrame:
    return corpus_ids.join(sparse, "article_id", "left").select(
        "article_id",
        F.coalesce("indices", _empty("int")).alias("indices"),
        F.coalesce("values", _empty(kind)).alias("values"),
    )


def tfidf_ranking(
    inputs: Inputs,
    targets: DataFrame,
    n: int = 10,
    as_of=AS_OF,
    days: float = 15,
    n_features: int = 1000,
    scored_users: DataFrame | None = None,
    prepared: tuple[TextModel, DataFrame] | None = None,
) -> DataFrame:
    """Long TF-IDF lists ``(user_id, rank, article_id, score)``.

    The corpus is built for all ``targets``; lists are made for ``scored_users``
    (default: the targets). ``prepared`` passes in a corpus text model built
    once for several rankings."""
    model, ids = prepared or corpus_text_model(inputs, targets, as_of, days, n_features)
    counts, idf = count_rows(model)
    reads = ct.corpus_reads(inputs.history_train, targets if scored_users is None else scored_users, ids)
    return blocked_top_n(materialize(ct.read_lists(reads)), counts, len(idf), n, column_weights=idf)


def recommend_tfidf(spark: SparkSession, data_dir: str, n: int = 10, as_of=AS_OF, days: float = 15, n_features: int = 1000) -> DataFrame:
    """Ten unread articles per evaluation-cohort reader by TF-IDF similarity."""
    inputs = Inputs(spark, data_dir)
    return recommendation_lists(tfidf_ranking(inputs, inputs.cohort(), n, as_of, days, n_features))


def recommend_tfidf_job(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    n: int = 10,
    as_of=AS_OF,
    days: float = 15,
    n_features: int = 1000,
) -> DataFrame:
    """Write TF-IDF lists for every validation reader; return the written table."""
    inputs = Inputs(spark, data_dir)
    recs = recommendation_lists(tfidf_ranking(inputs, inputs.valid_users(), n, as_of, days, n_features))
    return write_table(recs, output_path(spark, "recommend_tfidf_job", output_dir))


def evaluate_bow(spark: SparkSession, data_dir: str, n: int = 10, as_of=AS_OF, output_dir: str | None = None) -> DataFrame:
    """Metrics row of method ``bow`` (TF-IDF) for the evaluation cohort, written."""
    inputs = Inputs(spark, data_dir)
    recs = recommendation_lists(tfidf_ranking(inputs, inputs.cohort(), n, as_of))
    return write_metrics(ev.evaluate_lists(recs, inputs.history_valid, "bow"), "evaluate_bow", output_dir)


def related_articles(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, n: int = 10, n_features: int = 1000
) -> DataFrame:
    """The read-next table: each catalogue article's ``n`` most similar others by TF-IDF.

    Articles are scored against each other in blocks, as readers are against articles.
    Articles without a word of the vocabulary have no neighbours and are none."""
    model = catalogue_text_model(Inputs(spark, data_dir), n_features)
    indexed = tfidf_of(model).join(F.broadcast(model.vocab), "term").select("article_id", "index", "weight")
    items = materialize(tx.sparse_indexed(indexed, "article_id"))
    # Both sides come from one table; aliases let Spark tell their columns apart.
    own = {"user_id": F.col("article_id"), "indices": F.col("indices"), "values": F.col("values"), "seen": F.array("article_id")}
    pages = items.select(*[c.alias(name) for name, c in own.items()])
    related = blocked_top_n(pages, items, n_features, n).where(F.round("score", 9) > 0)
    table = related.select(
        F.col("user_id").alias("article_id"), "rank", F.col("article_id").alias("related_id"), F.col("score").alias("similarity")
    )
    return write_table(table, output_path(spark, "related_articles", output_dir))


def _fit_topics(model: TextModel, n_topics: int, n_iterations: int, seed: int, model_dir: str | None):
    counts = tp.settled(_count_lists(model))
    topics = tp.fit_lda(counts, model.vocab.count(), n_topics, n_iterations, seed)
    if model_dir:
        write_table(tp.topic_terms(topics, model.vocab), model_dir, partitions=1)
    return tp.topic_mixtures(topics, counts)


def lda_topics(
    spark: SparkSession, data_dir: str, n_topics: int = 20, n_iterations: int = 10, n_features: int = 1000, seed: int = 1,
    model_dir: str | None = None,
) -> DataFrame:
    """Topic mixture of every catalogue article; the trained model is saved."""
    model = catalogue_text_model(Inputs(spark, data_dir), n_features)
    return _fit_topics(model, n_topics, n_iterations, seed, model_dir or work_path(spark, "lda_topics_model"))


def topic_profiles(
    spark: SparkSession, data_dir: str, n_topics: int = 20, n_iterations: int = 10, n_features: int = 1000, seed: int = 1
) -> DataFrame:
    """Each training reader's mean topic mixture over the catalogue articles they read."""
    inputs = Inputs(spark, data_dir)
    model = catalogue_text_model(inputs, n_features)
    mixtures = _fit_topics(model, n_topics, n_iterations, seed, None).checkpoint()
    users = inputs.history_train.select("user_id").distinct()
    reads = ct.corpus_reads(inputs.history_train, users, model.corpus)
    return ct.profile_mixtures(reads, mixtures)


def lda_ranking(
    inputs: Inputs,
    targets: DataFrame,
    n: int = 10,
    as_of=AS_OF,
    days: float = 15,
    n_features: int = 1000,
    n_topics: int = 57,
    n_iterations: int = 10,
    seed: int = 1,
    model_dir: str | None = None,
    scored_users: DataFrame | None = None,
    prepared: tuple[TextModel, DataFrame] | None = None,
) -> DataFrame:
    """Long topic-model lists ``(user_id, rank, article_id, score)``; the corpus is
    built for all ``targets``, lists are made for ``scored_users`` (default: the targets)."""
    model, ids = prepared or corpus_text_model(inputs, targets, as_of, days, n_features)
    mixtures = _fit_topics(model, n_topics, n_iterations, seed, model_dir).checkpoint()
    reads = ct.corpus_reads(inputs.history_train, targets if scored_users is None else scored_users, ids)
    profiles = ct.profile_mixtures(reads, mixtures)
    users = (
        dense_rows(profiles, "user_id", "topics").join(ct.seen_lists(reads), "user_id", "left").checkpoint()
    )
    items = dense_rows(mixtures, "article_id", "topics").checkpoint()
    return blocked_top_n(users, items, n_topics, n)


def recommend_lda_job(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    n: int = 10,
    n_topics: int = 57,
    model_dir: str | None = None,
    as_of=AS_OF,
    days: float = 15,
) -> DataFrame:
    """Write topic-model lists for every validation reader (the model is saved too)."""
    inputs = Inputs(spark, data_dir)
    path = output_path(spark, "recommend_lda_job", output_dir)
    model_dir = model_dir or f"{path}_model"
    ranked = lda_ranking(inputs, inputs.valid_users(), n, as_of, days, n_topics=n_topics, model_dir=model_dir)
    return write_table(recommendation_lists(ranked), path)


def evaluate_lda(
    spark: SparkSession, data_dir: str, n: int = 10, n_topics: int = 57, as_of=AS_OF, output_dir: str | None = None
) -> DataFrame:
    """Metrics row of method ``lda`` for the evaluation cohort, written."""
    inputs = Inputs(spark, data_dir)
    recs = recommendation_lists(lda_ranking(inputs, inputs.cohort(), n, as_of, n_topics=n_topics))
    return write_metrics(ev.evaluate_lists(recs, inputs.history_valid, "lda"), "evaluate_lda", output_dir)
