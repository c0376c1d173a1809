"""Labelled documents to fit a classifier on."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def held_out(doc_id: Column, parts: int = 5) -> Column:
    """True for the rows, about one in ``parts``, that no classifier may learn from."""
    return F.coalesce(F.pmod(F.crc32(doc_id.cast("string").cast("binary")), F.lit(parts)) == 0, F.lit(False))


def labelled_sample(docs: DataFrame, labels: DataFrame, columns: list[str], rows: int) -> DataFrame:
    """Texts and labels of at most ``rows`` labelled documents, picked by a hash of
    their ids; the sample is the same in every run.

    Held-out documents, NULL labels and ids with contradictory labels are left out."""
    clear = labels.filter(F.col("doc_id").isNotNull() & ~held_out(F.col("doc_id")))
    agreed = clear.groupBy("doc_id").agg(*(F.avg(c).alias(c) for c in columns))
    for c in columns:
        agreed = agreed.filter(F.col(c).isin(0.0, 1.0))
    picked = agreed.orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows)
    return docs.select("doc_id", "text").join(F.broadcast(picked), "doc_id")
