"""From raw documents to packed training sequences.

Every stage takes the documents that the one before it kept, is written, and is read
again by the next: a lost executor costs one stage's work at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidings.llm.columns import unused_name
from tidings.llm.decontamination import without_leaks
from tidings.llm.packing import pack_documents
from tidings.llm.personal_data import mask_personal_data
from tidings.llm.quality import score_quality
from tidings.llm.similar_texts import one_of_each_class
from tidings.llm.tokens import tokenizer_path
from tidings.session import work_path


def keep_good_text(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents with a quality score of 0.3 or more."""
    labels = spark.read.parquet(f"{data_dir}/labels.parquet")
    score = unused_name(docs, "quality_score")
    return score_quality(docs, labels, docs, score=score).filter(F.col(score) >= 0.3).select(*docs.columns)


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each class of near duplicates."""
    return one_of_each_class(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without passages of the benchmark."""
    return without_leaks(docs, spark.read.parquet(f"{data_dir}/benchmark.parquet"))


def mask_persons(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, with personal data replaced by its kind."""
    return mask_personal_data(docs)


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents' pieces and their places in sequences of 1024 tokens."""
    return pack_documents(docs, tokenizer_path("byte_bpe_50k.json"))


STAGES = [
    ("quality", keep_good_text),
    ("near_duplicates", keep_one_of_similar),
    ("decontamination", drop_benchmark_leaks),
    ("personal_data", mask_persons),
    ("packing", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents`` and return the packed pieces."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    folder = work_path(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, data_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
