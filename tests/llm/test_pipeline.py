"""The pipeline keeps clean documents, their columns, and every token of what it packs."""

from pyspark.sql import functions as F

import corpus_pipeline


def test_columns_of_the_input_survive_every_stage_but_the_last(spark, odd):
    clashing = ["quality_score", "personal_data", "text_statistics"]
    docs = spark.read.parquet(f"{odd}/documents.parquet").withColumns({c: F.concat(F.lit(c), "doc_id") for c in clashing})
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, odd).checkpoint()
        assert kept.columns == docs.columns and 0 < kept.count() <= docs.count(), name
        for c in clashing:
            assert kept.filter(~F.col(c).eqNullSafe(F.concat(F.lit(c), "doc_id"))).isEmpty()
        docs = kept


def test_packed_pieces_belong_to_clean_documents(spark, sf0001):
    packed = corpus_pipeline.run(spark, sf0001).toPandas()
    labels = spark.read.parquet(f"{sf0001}/labels.parquet").toPandas().set_index("doc_id")["quality"]
    known = packed["doc_id"][packed["doc_id"].isin(labels.index)].unique()
    assert labels[known].mean() > 0.95
    ends = packed.groupby("sequence_id").agg(used=("length", "sum"), n=("offset", "nunique"), rows=("offset", "size"))
    assert (ends["used"] <= 1024).all() and (ends["n"] == ends["rows"]).all()
