"""Article text features: normalised text, tokens, vocabulary, counts and TF-IDF.

Everything runs as built-in expressions (regex, higher-order array functions)
and aggregates; the only broadcasts are the stop-word list, behind a check of its
size, and the vocabulary, bounded by ``n_features``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidings.functions import normalised_text, tokens_of
from tidings.operators.joins import broadcast_if_small

# Stop lists up to this number of words are sent to every task; longer ones are shuffled.
BROADCAST_STOP_WORDS = 100_000


def article_text(catalog: DataFrame) -> DataFrame:
    """``(article_id, text)``: the normalised text the content models read."""
    return catalog.select("article_id", normalised_text().alias("text"))


def token_rows(texts: DataFrame, stop_words: DataFrame) -> DataFrame:
    """``(article_id, pos, term)``: one row per token, stop words removed.

    Removal is an anti-join: with a usual stop list each token costs one lookup."""
    words = stop_words.select(F.col("word").alias("term")).where(F.col("term").isNotNull()).distinct()
    words = broadcast_if_small(words, BROADCAST_STOP_WORDS)
    return (
        texts.select("article_id", F.posexplode(tokens_of(F.col("text"))).alias("pos", "term"))
        .join(words, "term", "left_anti")
        .select("article_id", "pos", "term")
    )


def token_lists(texts: DataFrame, rows: DataFrame) -> DataFrame:
    """``(article_id, tokens)`` in text order; articles without tokens get ``[]``."""
    lists = rows.groupBy("article_id").agg(
        F.transform(F.array_sort(F.collect_list(F.struct("pos", "term"))), lambda e: e["term"]).alias("tokens")
    )
    return (
        texts.select("article_id")
        .join(lists, "article_id", "left")
        .select("article_id", F.coalesce("tokens", F.array().cast("array<string>")).alias("tokens"))
    )


def article_tokens(texts: DataFrame, stop_words: DataFrame) -> DataFrame:
    """``(article_id, tokens)``: word runs in order, stop words removed, repeats kept."""
    return token_lists(texts, token_rows(texts, stop_words))


def vocabulary(rows: DataFrame, n_features: int = 1000) -> DataFrame:
    """The ``n_features`` most frequent terms of the token rows (ties: term
    ascending), with a 0-based ``index``. Counting is a partial aggregate; the
    cut is a bounded top-k."""
    totals = (
        rows.groupBy("term")
        .agg(F.count(F.lit(1)).alias("occurrences"))
    )
    order = [F.col("occurrences").desc(), F.col("term").asc()]
    top = totals.orderBy(*order).limit(int(n_features))
    return top.select("term", (F.row_number().over(Window.orderBy(*order)) - 1).cast("int").alias("index"))


def term_counts(rows: DataFrame, vocab: DataFrame) -> DataFrame:
    """``(article_id, term, count)`` for vocabulary terms occurring in each article."""
    return (
        rows.join(F.broadcast(vocab.select("term")), "term", "left_semi")
        .groupBy("article_id", "term")
        .agg(F.count(F.lit(1)).alias("count"))
    )


def inverse_frequencies(counts: DataFrame, corpus_size: F.Column | int) -> DataFrame:
    """``(term, idf)`` from one row per article and term, see ``tfidf_vectors``."""
    n_docs = F.lit(corpus_size) if isinstance(corpus_size, int) else corpus_size
    df = counts.groupBy("term").agg(F.count(F.lit(1)).alias("df"))
    return df.select(
        "term", (F.log((F.lit(1.0) + n_docs) / (F.lit(1.0) + F.col("df"))) + F.lit(1.0)).alias("idf")
    )


def tfidf_vectors(counts: DataFrame, corpus_size: F.Column | int) -> DataFrame:
    """Unit-length TF-IDF weights ``(article_id, term, weight)``.

    ``weight = count * (ln((1 + N) / (1 + df)) + 1)`` with ``N`` the corpus size
    (articles without terms included) and ``df`` the articles holding the term.
    """
    idf = inverse_frequencies(counts, corpus_size)
    raw = counts.join(F.broadcast(idf), "term").select(
        "article_id", "term", (F.col("count") * F.col("idf")).alias("_w")
    )
    norm = F.sqrt(F.sum(F.col("_w") * F.col("_w")).over(Window.partitionBy("article_id")))
    return raw.select("article_id", "term", (F.col("_w") / norm).alias("weight"))


def sparse_indexed(indexed: DataFrame, key: str, value: str = "weight", kind: str = "double") -> DataFrame:
    """``(key, indices, values)`` rows from long ``(key, index, value)`` rows."""
    packed = indexed.groupBy(key).agg(F.array_sort(F.collect_list(F.struct("index", value))).alias("_e"))
    return packed.select(
        key,
        F.transform("_e", lambda e: e["index"]).alias("indices"),
        F.transform("_e", lambda e: e[value].cast(kind)).alias("values"),
    )
