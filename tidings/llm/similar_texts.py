"""Join texts whose word n-grams are similar (Jaccard), and group them into classes.

1. Equal texts are reduced to one, with their number.
2. MinHash bands propose groups: texts meet when one of their ``TREES`` sequences of
   minimum hashes is equal. The sequences are as long as the wanted recall of pairs
   at the threshold allows, ``DEPTH`` at most.
3. Within the proposed groups every pair is compared exactly, in blocks, so that
   neither a task nor the output grows with the square of a group.

Words are letters and digits in lower case, without other signs. A text with
fewer words than an n-gram counts as one n-gram; texts without words are only
similar to equal ones.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidings.llm.components import connected_components
from tidings.llm.tokens import WORDS_KEPT
from tidings.operators.joins import broadcast_if_small
from tidings.session import materialize

TREES = 24
DEPTH = 8
BLOCK = 500  # texts compared with each other at once
TASK = 2000  # texts per task, about

MIX = np.uint64(0x9E3779B97F4A7C15)


def matched_depth(threshold: float, recall: float) -> int:
    """The longest sequences of which pairs at ``threshold`` share one with ``recall``."""
    for depth in range(DEPTH, 1, -1):
        if 1 - (1 - threshold**depth) ** TREES >= recall:
            return depth
    return 1


class WordNumbers:
    """Texts as arrays of 64-bit word hashes; each distinct word is hashed once."""

    def __init__(self):
        self.known: dict[str, int] = {}

    def number(self, word: str) -> int:
        plain = "".join(filter(str.isalnum, word.lower()))
        if not plain:
            return 0
        import xxhash

        return xxhash.xxh3_64_intdigest(plain) | 1

    def of(self, text: str) -> np.ndarray:
        words, known = text.split(), self.known
        try:
            numbers = [known[w] for w in words]
        except KeyError:
            if len(known) > WORDS_KEPT:
                known.clear()
            for w in words:
                if w not in known:
                    known[w] = self.number(w)
            numbers = [known[w] for w in words]
        out = np.array(numbers, np.uint64)
        return out[out != 0]


def ngram_hashes(words: np.ndarray, n: int) -> np.ndarray:
    """Hashes of all runs of ``n`` words, in order."""
    if not len(words):
        return words
    n = min(n, len(words))
    out = words[: len(words) - n + 1].copy()
    for i in range(1, n):
        out *= MIX
        out += words[i : len(words) - n + 1 + i]
    out ^= out >> np.uint64(31)
    out *= MIX
    return out ^ (out >> np.uint64(29))


def trie_prefixes(text: Column, n: int, depth: int) -> Column:
    """One hash per band: that of the text's ``depth`` minimum hashes there."""
    seeds = np.random.default_rng(5).integers(1, 2**63, (TREES * depth, 1), dtype=np.uint64) | np.uint64(1)

    @F.pandas_udf("array<bigint>")
    def prefixes(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        numbers = WordNumbers()
        for texts in batches:
            rows = []
            for t in texts:
                grams = ngram_hashes(numbers.of(t), n)
                if not len(grams):
                    rows.append(None)
                    continue
                least = np.full(len(seeds), np.iinfo(np.uint64).max, np.uint64)
                for i in range(0, len(grams), 4096):  # bounded memory for very long texts
                    np.minimum(least, (grams[None, i : i + 4096] * seeds).min(1), out=least)
                trie = least.reshape(TREES, depth)
                label = np.arange(1, TREES + 1, dtype=np.uint64)
                for level in range(depth):
                    label = (label ^ (trie[:, level] >> np.uint64(7))) * MIX
                    label ^= label >> np.uint64(32)
                rows.append(label.view(np.int64))
            yield pd.Series(rows, dtype=object)

    return prefixes(text)


def ngram_sets(text: Column, n: int) -> Column:
    """The distinct n-gram hashes of a text, sorted, as little-endian 64-bit integers."""

    @F.pandas_udf("binary")
    def sets(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        numbers = WordNumbers()
        for texts in batches:
            yield pd.Series([np.unique(ngram_hashes(numbers.of(t), n)).tobytes() for t in texts])

    return sets(text)


def similar_pairs(sets: list[np.ndarray], threshold: float) -> np.ndarray:
    """A symmetric matrix: which of the sets are similar to which others."""
    sizes = np.array([len(s) for s in sets])
    owner = np.repeat(np.arange(len(sets)), sizes)
    _, gram, seen = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = seen[gram] > 1
    owner, gram = owner[shared], np.unique(gram[shared], return_inverse=True)[1]
    order = np.argsort(gram, kind="stable")
    owner, gram = owner[order], gram[order]
    common = np.zeros((len(sets), len(sets)), np.float32)
    for low in range(0, int(gram[-1]) + 1 if len(gram) else 0, 4096):
        a, b = np.searchsorted(gram, [low, low + 4096])
        held = np.zeros((len(sets), 4096), np.float32)
        held[owner[a:b], gram[a:b] - low] = 1
        common += held @ held.T
    similar = common >= threshold * (sizes[:, None] + sizes - common) - 1e-6
    np.fill_diagonal(similar, False)
    return similar


def _compare(threshold: float):
    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        out = []
        for (_, low, high), group in rows.groupby(["root", "low", "high"], sort=False):
            own, copies = group["block"].to_numpy(), group["copies"].to_numpy()
            similar = similar_pairs([np.frombuffer(s, np.uint64) for s in group["grams"]], threshold)
            if low != high:  # pairs within a block are compared once, on their own
                similar &= own[:, None] != own
            ids = group["text_id"].to_numpy()
            label = ids.copy()
            while True:  # spread the smallest id along the links
                near = np.where(similar, label, np.iinfo(np.int64).max).min(1)
                new = np.minimum(label, near)
                if (new == label).all():
                    break
                label = new
            out.append(pd.DataFrame({"text_id": ids, "links": similar @ copies, "to": label}))
        return pd.concat(out)

    return compare


def similar_classes(
    docs: DataFrame, n: int = 5, threshold: float = 0.8, recall: float = 0.9999
) -> DataFrame:
    """``doc_id, text_id, class_id, links, copies, is_first`` for every row of ``docs``.

    ``class_id`` is the smallest ``doc_id`` among the rows that similar pairs connect
    (NULL if none has one), ``links`` the number of other rows similar to this one,
    ``copies`` the rows with an equal text, itself included. ``is_first`` marks one row's
    text per class. NULL texts count as empty."""
    text = F.coalesce("text", F.lit(""))
    rows = docs.select("doc_id", text.alias("text"), F.xxhash64(text).alias("text_id"))
    depth = matched_depth(threshold, recall)
    texts = materialize(
        rows.select("doc_id", "text_id", trie_prefixes(F.col("text"), n, depth).alias("prefixes"))
        .groupBy("text_id")
        .agg(F.min("doc_id").alias("first_id"), F.count("*").alias("copies"), F.first("prefixes").alias("prefixes"))
    )
    places = texts.select("text_id", F.posexplode("prefixes").alias("trie", "prefix"))
    met = places.groupBy("trie", "prefix").agg(F.min("text_id").alias("b"), F.count("*").alias("n")).filter("n > 1")
    proposed = connected_components(places.join(met, ["trie", "prefix"]).select(F.col("text_id").alias("a"), "b"))

    sizes = proposed.groupBy("root").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"))
    members = materialize(
        proposed.join(sizes, "root")
        .join(texts.select(F.col("text_id").alias("node"), "first_id", "copies"), "node")
        .select(F.col("node").alias("text_id"), "root", "blocks", "first_id", "copies")
    )
    small = broadcast_if_small(members, 1_000_000)
    with_text = rows.join(small, "text_id").filter(F.col("doc_id").eqNullSafe(F.col("first_id")))
    block = F.pmod(F.xxhash64("text_id", F.lit(1)), F.col("blocks")).cast("int")
    compared = (
        with_text.select("text_id", "root", "blocks", "copies", ngram_sets(F.col("text"), n).alias("grams"), block.alias("block"))
        .dropDuplicates(["text_id"])
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .withColumns({"low": F.least("block", "other"), "high": F.greatest("block", "other")})
    )
    tasks = max(1, members.count() // TASK)
    links = materialize(
        compared.withColumn("task", F.pmod(F.xxhash64("root", "low", "high"), F.lit(tasks)))
        .groupBy("task")
        .applyInPandas(_compare(threshold), "text_id bigint, links bigint, `to` bigint")
    )
    classes = connected_components(links.select(F.col("text_id").alias("a"), F.col("to").alias("b")))
    counted = links.groupBy("text_id").agg(F.sum("links").alias("links"))
    grouped = (
        texts.select("text_id", "first_id", "copies")
        .join(classes.toDF("text_id", "root"), "text_id", "left")
        .join(counted, "text_id", "left")
        .withColumn("root", F.coalesce("root", "text_id"))
    )
    first = grouped.groupBy("root").agg(F.min(F.struct(F.col("first_id").isNull(), "first_id", "text_id")).alias("first"))
    result = materialize(
        grouped.join(first, "root").select(
            "text_id",
            F.col("first.first_id").alias("class_id"),
            (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("links"),
            "copies",
            (F.col("first.text_id") == F.col("text_id")).alias("is_first"),
        )
    )
    return rows.select("doc_id", "text_id").join(result, "text_id")


def one_of_each_class(docs: DataFrame, **rule) -> DataFrame:
    """``docs`` with one row per class of similar texts: the one with the smallest id."""
    kept = similar_classes(docs, **rule).filter(F.col("is_first") & F.col("doc_id").eqNullSafe(F.col("class_id")))
    kept = materialize(kept.groupBy("text_id", F.col("class_id").alias("kept_id")).agg(F.count("*").alias("times")))
    text_id = F.xxhash64(F.coalesce("text", F.lit("")))

    def rows(wanted: DataFrame) -> DataFrame:
        small = broadcast_if_small(wanted, 1_000_000)
        return docs.join(small, (text_id == small["text_id"]) & docs["doc_id"].eqNullSafe(small["kept_id"]), "left_semi")

    once, repeated = rows(kept.filter("times = 1")), kept.filter("times > 1")
    return once if repeated.isEmpty() else once.unionByName(rows(repeated).dropDuplicates(["doc_id", "text"]))
