"""Dates and settings reach every part of a job, and results are written."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from tidings.operators import text as tx


def test_long_stop_lists_work(spark, monkeypatch):
    monkeypatch.setattr(tx, "BROADCAST_STOP_WORDS", 10)
    texts = spark.createDataFrame([(1, "word7 stays word99")], "article_id bigint, text string")
    stops = spark.range(100).select(F.concat(F.lit("word"), "id").alias("word"))
    assert [r.term for r in tx.token_rows(texts, stops).collect()] == ["stays"]
