"""The training-data operators applied to the tables of one data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidings.llm import (
    decontamination,
    exact_search,
    lexical_search,
    nearest,
    packing,
    personal_data,
    quality,
    repeated_passages,
    similar_texts,
    toxicity,
)
from tidings.llm import token_counts as counts
from tidings.llm.labels import held_out
from tidings.llm.tokens import tokenizer_path


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def token_counts(spark: SparkSession, data_dir: str, limit: int = 4096) -> DataFrame:
    """Bytes and tokens of every document, whether it exceeds ``limit`` tokens, and
    how many of its characters fit into them."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    return counts.count_tokens(docs, tokenizer_path("piece_bpe_32k.model"), limit).select(
        "doc_id",
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        "tokens.n_tokens",
        (F.col("tokens.n_tokens") > limit).alias("over_limit"),
        "tokens.fitting_chars",
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's pieces with their places in sequences of 1024 tokens."""
    return packing.pack_documents(
        _table(spark, data_dir, "documents"), tokenizer_path("byte_bpe_50k.json"), capacity=1024, end_id=2
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest embeddings of every twentieth one, among all others."""
    vectors = _table(spark, data_dir, "embeddings")
    return nearest.nearest_neighbours(vectors, vectors.filter(F.col("vec_id") % 20 == 0), k=20)


def quality_scores(spark: SparkSession, data_dir: str, threshold: float = 0.3) -> DataFrame:
    """Every document's quality score, and whether it passes ``threshold``."""
    docs, labels = _table(spark, data_dir, "documents"), _table(spark, data_dir, "labels")
    return quality.score_quality(docs.select("doc_id", "text"), labels, docs).select(
        "doc_id",
        held_out(F.col("doc_id")).alias("held_out"),
        F.col("quality_score").alias("score"),
        (F.col("quality_score") >= threshold).cast("int").alias("predicted"),
    )


def toxic_documents(spark: SparkSession, data_dir: str, threshold: float = 0.5) -> DataFrame:
    """Every document's toxicity. The chain first predicts whether a text is junk,
    whose words would otherwise pass for toxic ones, and then whether it is toxic."""
    docs, labels = _table(spark, data_dir, "documents"), _table(spark, data_dir, "labels")
    junk = labels.select("doc_id", (1 - F.col("quality")).alias("junk"), "toxic")
    return toxicity.score_toxicity(docs.select("doc_id", "text"), junk, ["junk", "toxic"]).select(
        "doc_id",
        (F.col("toxicity.toxic") >= threshold).alias("toxic"),
        F.col("toxicity.toxic").alias("toxic_score"),
        F.col("toxicity.junk").alias("junk_score"),
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data of every document: counts per kind, the positions, and a digest
    of the positions of emails, addresses, cards and phones."""
    docs = personal_data.find_personal_data(_table(spark, data_dir, "documents").select("doc_id", "text"))
    spans = F.col("personal_data")
    base = F.filter(spans, lambda s: s["order"] < len(personal_data.BASE_KINDS))
    kinds = F.transform(spans, lambda s: s["kind"])
    counts = [
        (F.size(kinds) - F.size(F.array_remove(kinds, kind))).cast("long").alias(f"n_{kind}")
        for kind in personal_data.BASE_KINDS
    ]
    return docs.select(
        "doc_id",
        *counts,
        F.sha2(personal_data.span_list(base).cast("binary"), 256).alias("base_sha256"),
        personal_data.span_list(spans).alias("spans"),
        F.array_max(F.transform(spans, lambda s: s["score"])).alias("highest_score"),
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that contain passages of the benchmark, with the passages' places."""
    return decontamination.find_leaks(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's class of near duplicates and its number of similar documents."""
    return similar_texts.similar_classes(_table(spark, data_dir, "documents")).select(
        "doc_id", "class_id", "links", "copies"
    )


def repeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """What remains of every document without the passages of 50 bytes or more that an
    earlier document has, as counts and a digest."""
    return repeated_passages.remove_repeats(_table(spark, data_dir, "documents"), with_bytes=False)


def documents_for_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 50 documents that share the most telling words with each benchmark item."""
    return lexical_search.rank_documents(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"), k=50)


def highest_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 5 other embeddings with the highest inner product for every fiftieth one,
    exactly, with components in steps of 1/256."""
    vectors = _table(spark, data_dir, "embeddings")
    return exact_search.best_products(vectors, vectors.filter(F.col("vec_id") % 50 == 0), k=5, scale=256)
