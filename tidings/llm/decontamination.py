"""Find benchmark passages in training texts, tolerating replaced words.

Every run of eight words is hashed under fixed masks that look at five of the
words and ignore the others, so a passage with some words replaced still
shares hashes with its source. Test and training hashes are joined. Around each
hit, the words of both texts are then compared place by place, and a passage
counts when enough words of a stretch are equal.

Only Spark SQL functions are used. Words are runs of letters and digits, in
lower case.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidings.operators.joins import broadcast_if_small
from tidings.session import materialize

# Word positions that each mask looks at, within a run of eight. Whichever word of every
# three or more is replaced, one of the masks never looks at it.
MASKS = [(0, 1, 3, 4, 7), (0, 1, 5, 6, 7), (0, 2, 4, 5, 7)]
SPAN = 8

# Test hashes up to this number are sent to every task (about 40 bytes each).
BROADCAST_HASHES = 1_000_000


def words_of(text: Column) -> Column:
    return F.array_remove(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), "")


def masked_hashes(df: DataFrame, *keep: str) -> DataFrame:
    """``keep`` columns, ``place`` (word position), ``mask`` and ``hash`` of every run of
    eight ``words``; texts with fewer words have none."""
    runs = df.filter(F.size("words") >= SPAN).select(
        *keep, "words", F.explode(F.sequence(F.lit(0), F.size("words") - SPAN)).alias("place")
    )
    hashes = F.array(*(F.xxhash64(*(F.get("words", F.col("place") + o) for o in mask)) for mask in MASKS))
    return runs.select(*keep, "place", F.posexplode(hashes).alias("mask", "hash"))


def text_key(text: str) -> Column:
    """Equal texts share their findings."""
    return F.struct(F.xxhash64(text).alias("hash"), F.length(text).alias("length"))


def _longest_dense(places: Column, share: float) -> Column:
    """``start, size`` of the longest run of ascending ``places`` that makes up ``share`` of the
    stretch from its first to its last.

    A run from i to j does if i - share * place[i] <= j + 1 - share * (place[j] + 1). In the
    order of these values, each end thus meets all its possible starts before it."""
    starts = F.transform(places, lambda p, i: F.struct(F.round(i - p * share, 6).alias("value"), F.lit(0).alias("end"), i.alias("i")))
    ends = F.transform(places, lambda p, i: F.struct(F.round(i + 1 - (p + 1) * share, 6).alias("value"), F.lit(1).alias("end"), i.alias("i")))

    def step(best: Column, at: Column) -> Column:
        size = at["i"] - best["first"] + 1
        longer = (at["end"] == 1) & (size > best["size"])
        return F.struct(
            F.when(at["end"] == 0, F.least(best["first"], at["i"])).otherwise(best["first"]).alias("first"),
            F.when(longer, best["first"]).otherwise(best["start"]).alias("start"),
            F.when(longer, size).otherwise(best["size"]).alias("size"),
        )

    none = F.struct(F.lit(2**31 - 1).alias("first"), F.lit(0).alias("start"), F.lit(0).alias("size"))
    return F.aggregate(F.array_sort(F.concat(starts, ends)), none, step, lambda best: F.struct(best["start"], best["size"]))


def matching_texts(docs: DataFrame, benchmark: DataFrame, least: int = 8, share: float = 0.6) -> DataFrame:
    """``text_key, item_id, equal_words, item_words, first_word, last_word`` for each passage
    of ``benchmark`` (``item_id, text``) in a text of ``docs``.

    A passage counts with ``least`` words equal in place that make up ``share`` of the
    stretch between the first and the last of them; of several with the same item and
    shift, the longest is given. NULL, empty and shorter texts and
    items match nothing. Positions are word positions in the document."""
    items = materialize(benchmark.select("item_id", words_of(F.col("text")).alias("words")).distinct())
    tests = materialize(masked_hashes(items, "item_id").withColumnRenamed("place", "item_place").distinct())
    texts = docs.select(text_key("text").alias("text_key"), words_of(F.col("text")).alias("words"))
    hits = masked_hashes(texts, "text_key").join(broadcast_if_small(tests, BROADCAST_HASHES), ["hash", "mask"])
    proposed = materialize(
        hits.groupBy("text_key", "item_id").agg(F.collect_set(F.col("place") - F.col("item_place")).alias("shifts"))
    )
    hit_texts = broadcast_if_small(proposed.select("text_key").distinct(), BROADCAST_HASHES)
    compared = (
        docs.select(text_key("text").alias("text_key"), "text")
        .join(hit_texts, "text_key", "left_semi")
        .dropDuplicates(["text_key"])
        .select("text_key", words_of(F.col("text")).alias("words"))
        .join(proposed, "text_key")
        .join(broadcast_if_small(items.toDF("own_id", "item"), BROADCAST_HASHES), F.col("item_id").eqNullSafe(F.col("own_id")))
        .select("text_key", "item_id", "words", "item", F.size("item").alias("item_words"), F.explode("shifts").alias("shift"))
    )
    shared = F.sequence(F.greatest(F.lit(0), "shift"), F.least(F.size("words"), F.col("shift") + F.size("item")) - 1)
    equal = F.filter(shared, lambda i: F.get("words", i) == F.get("item", i - F.col("shift")))
    size = F.size("places")
    whole = size >= share * (F.element_at("places", -1) - F.element_at("places", 1) + 1)
    return (
        compared.select("text_key", "item_id", "item_words", equal.alias("places"))
        .filter(F.size("places") >= least)
        .withColumn("run", F.when(whole, F.struct(F.lit(0).alias("start"), size.alias("size"))).otherwise(_longest_dense(F.col("places"), share)))
        .filter(F.col("run.size") >= least)
        .select(
            "text_key",
            "item_id",
            F.col("run.size").alias("equal_words"),
            "item_words",
            F.get("places", F.col("run.start")).alias("first_word"),
            F.get("places", F.col("run.start") + F.col("run.size") - 1).alias("last_word"),
        )
    )


def find_leaks(docs: DataFrame, benchmark: DataFrame, **rule) -> DataFrame:
    """One row per document and benchmark item that it contains: ``doc_id`` and the
    columns of :func:`matching_texts`, for the longest such passage."""
    found = matching_texts(docs, benchmark, **rule)
    best = found.groupBy("text_key", "item_id").agg(
        F.max(F.struct("equal_words", "item_words", "first_word", "last_word")).alias("best")
    )
    return docs.select("doc_id", text_key("text").alias("text_key")).join(best, "text_key").select("doc_id", "item_id", "best.*")


def without_leaks(docs: DataFrame, benchmark: DataFrame, **rule) -> DataFrame:
    """``docs`` without the documents that contain a passage of ``benchmark``."""
    found = matching_texts(docs, benchmark, **rule).select("text_key").distinct()
    return docs.join(found, text_key("text") == found["text_key"], "left_anti")
