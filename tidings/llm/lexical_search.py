"""Rank documents for many stated texts by the words they share.

Every task lays a stretch of its documents out as a grid of terms and documents
that holds how much each term adds to each document. The grid is kept as a
quadtree: a cell knows the largest entry within it, which of its quarters hold
any, and where they are. A search follows the rows of all terms of a text down
together, over ranges of documents: the sum of the rows' largest entries bounds
what any document in a range can reach, so the best ranges are opened first and
those below the best documents found so far never.

A first search over a thirty-second of the documents gives each text a score that
its last place reaches in any case. All other tasks start from it, so they open and
return little.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from itertools import batched

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F

from tidings.session import materialize

ITEMS = 2000  # texts searched at once; their terms are sent to every task
SHARD = 16_384  # documents in one grid
OPENED = 512  # ranges opened at once
PILOT = 32  # one in so many documents is searched first

# Terms consist of letters and digits and of everything beyond ASCII. Bytes that belong
# to a term are kept, A to Z in lower case, and all others become spaces.
TERM_BYTES = bytes(
    byte + 32 if 65 <= byte <= 90 else byte if byte >= 128 or 48 <= byte <= 57 or 97 <= byte <= 122 else 32 for byte in range(256)
)
COUNTED = "n bigint, terms array<int>, times array<int>"
FOUND = "item int, doc_id bigint, score bigint"


def terms_of(text: str | None) -> list[bytes]:
    return (text or "").encode("utf-8", "surrogatepass").translate(TERM_BYTES).split()


def _count_terms(known: dict[bytes, int]):
    """A column function: a text's number of terms and its counts of the ``known`` ones."""

    @F.pandas_udf(COUNTED)
    def count(texts: pd.Series) -> pd.DataFrame:
        out = []
        for text in texts:
            words = terms_of(text)
            times = Counter(words)
            shared = known.keys() & times.keys()
            out.append((len(words), [known[w] for w in shared], [times[w] for w in shared]))
        return pd.DataFrame(out, columns=["n", "terms", "times"])

    return count


def _spread_bits(values: np.ndarray) -> np.ndarray:
    """Numbers below 2**31 with a zero between each two of their bits."""
    for shift, mask in (
        (16, 0x0000FFFF0000FFFF), (8, 0x00FF00FF00FF00FF), (4, 0x0F0F0F0F0F0F0F0F), (2, 0x3333333333333333), (1, 0x5555555555555555),
    ):
        values = (values | (values << shift)) & mask
    return values


class TermGrid:
    """A quadtree over ``(term, document)`` entries; node 0 stands for an empty cell."""

    # Filled quarters of a node before quarter q, by the node's bits.
    BEFORE = np.array([[(bits & ((1 << q) - 1)).bit_count() for q in range(4)] for bits in range(16)])

    def __init__(self, terms: np.ndarray, documents: np.ndarray, entries: np.ndarray):
        self.levels = int(max(terms.max(), documents.max(), 1)).bit_length()
        cells = (_spread_bits(terms) << 1) | _spread_bits(documents)
        order = np.argsort(cells)
        cells, largest = cells[order], entries[order]
        all_largest, all_filled, all_first = [np.zeros(1, np.int64), largest], [np.zeros(len(cells) + 1, np.int64)], [np.zeros(len(cells) + 1, np.int64)]
        below = 1
        for _ in range(self.levels):
            starts = np.flatnonzero(np.r_[True, cells[1:] >> 2 != cells[:-1] >> 2])
            all_filled.append(np.bitwise_or.reduceat(1 << (cells & 3), starts))
            all_first.append(starts + below)
            largest = np.maximum.reduceat(largest, starts)
            all_largest.append(largest)
            below += len(cells)
            cells = cells[starts] >> 2
        self.largest, self.filled, self.first = map(np.concatenate, (all_largest, all_filled, all_first))
        self.root = below

    def quarter(self, nodes: np.ndarray, quarters: np.ndarray) -> np.ndarray:
        filled = self.filled[nodes]
        return np.where((filled >> quarters) & 1, self.first[nodes] + self.BEFORE[filled, quarters], 0)

    def best(self, terms: np.ndarray, weights: np.ndarray, ids: np.ndarray, k: int, floor: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and scores of the ``k`` best documents among those that score ``floor``
        or more, best first, equal ones by id."""
        nodes = np.full((1, len(terms)), self.root)
        level, start = np.array([self.levels]), np.array([0])
        bound = self.largest[nodes] @ weights
        found_ids, found = np.empty(0, np.int64), np.empty(0, np.int64)
        while len(bound):
            first = np.argpartition(-bound, OPENED)[:OPENED] if len(bound) > OPENED else np.arange(len(bound))
            rest = np.ones(len(bound), bool)
            rest[first] = False
            own, depth, column = nodes[first], level[first] - 1, start[first]
            row_bit = (terms[None] >> depth[:, None]) & 1
            opened = np.concatenate([self.quarter(own, 2 * row_bit + half) for half in (0, 1)])
            columns = np.concatenate([column, column + (1 << depth)])
            depth = np.concatenate([depth, depth])
            reach = self.largest[opened] @ weights
            single = (depth == 0) & (reach >= floor)
            if single.any():
                found_ids = np.concatenate([found_ids, ids[columns[single]]])
                found = np.concatenate([found, reach[single]])
                order = np.lexsort((found_ids, -found))[:k]
                found_ids, found = found_ids[order], found[order]
                if len(found) == k:
                    floor = max(floor, int(found[-1]))
            ranges = (depth > 0) & (reach >= floor)
            rest &= bound >= floor
            nodes = np.concatenate([nodes[rest], opened[ranges]])
            level = np.concatenate([level[rest], depth[ranges]])
            start = np.concatenate([start[rest], columns[ranges]])
            bound = np.concatenate([bound[rest], reach[ranges]])
        return found_ids, found


def _search(
    items: list[tuple[int, np.ndarray, np.ndarray]], rows: np.ndarray, floors: dict[int, int], k: int, documents: int, words: int
):
    """The best ``k`` documents of a task for each item of ``number, rows, weights``;
    ``rows`` holds each term's row in the grid."""

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        best = {number: (np.empty(0, np.int64), np.empty(0, np.int64)) for number, _, _ in items}
        reached = dict(floors)

        def search_shard(shard: pd.DataFrame) -> None:
            sizes = shard["terms"].map(len).to_numpy()
            if not sizes.sum():
                return
            ids = shard["doc_id"].to_numpy()
            length = 50 + 50 * shard["n"].to_numpy() * documents // words
            times = np.concatenate(shard["times"].to_numpy()).astype(np.int64)
            entries = 1_000_000_000 * times // (1000 * times + 20 * np.repeat(length, sizes))
            grid = TermGrid(rows[np.concatenate(shard["terms"].to_numpy())], np.repeat(np.arange(len(shard)), sizes), entries)
            for number, own, weights in items:
                inside = own < 1 << grid.levels
                new_ids, new = grid.best(own[inside], weights[inside], ids, k, reached.get(number, 1))
                if len(new):
                    all_ids, scores = (np.concatenate(pair) for pair in zip(best[number], (new_ids, new)))
                    order = np.lexsort((all_ids, -scores))[:k]
                    best[number] = all_ids[order], scores[order]
                    if len(order) == k:
                        reached[number] = max(reached.get(number, 1), int(scores[order[-1]]))

        waiting, size = [], 0
        for batch in batches:
            waiting.append(batch)
            size += len(batch)
            if size >= SHARD:
                search_shard(pd.concat(waiting, ignore_index=True))
                waiting, size = [], 0
        if size:
            search_shard(pd.concat(waiting, ignore_index=True))
        for number, (ids, scores) in best.items():
            yield pd.DataFrame({"item": np.full(len(ids), number, np.int32), "doc_id": ids, "score": scores})

    return search


def _first(found: DataFrame, k: int) -> DataFrame:
    order = Window.partitionBy("item").orderBy(F.desc("score"), "doc_id")
    return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)


def _rank_items(docs: DataFrame, items: tuple[Row, ...], k: int) -> DataFrame:
    spark = docs.sparkSession
    wanted = [sorted(set(terms_of(item["text"]))) for item in items]
    known = {word: i for i, word in enumerate(sorted({word for words in wanted for word in words}))}
    counted = materialize(docs.select("doc_id", _count_terms(known)("text").alias("counts"))).select("doc_id", "counts.*")
    documents, words = counted.agg(F.count_if(F.col("n") > 0), F.coalesce(F.sum("n"), F.lit(0))).first()
    holding = np.zeros(len(known), np.int64)
    for row in counted.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
        holding[row["term"]] = row["count"]
    weights = np.array([math.floor(1000 * math.log((2 * documents + 2) / (2 * int(df) + 1))) for df in holding], np.int64)
    # Frequent terms lie together, so that rare ones don't look frequent in large cells.
    place = np.empty(len(known), np.int64)
    place[np.argsort(-holding, kind="stable")] = np.arange(len(known))
    searched = []
    for number, own in enumerate(wanted):
        terms = np.array([known[w] for w in own if holding[known[w]]], np.int64)
        if len(terms):
            searched.append((number, place[terms], weights[terms]))
    ranked = spark.createDataFrame([(i, item["item_id"]) for i, item in enumerate(items)], "item int, item_id bigint")
    if not searched:
        return ranked.select("item_id", F.lit(0).alias("rank"), F.lit(0).cast("long").alias("doc_id"), F.lit(0).cast("long").alias("score")).limit(0)

    def search(part: DataFrame, floors: dict[int, int]) -> DataFrame:
        return part.mapInPandas(_search(searched, place, floors, k, documents, words), FOUND)

    cores = spark.sparkContext.defaultParallelism
    listed = counted.filter("doc_id IS NOT NULL")
    early = F.pmod(F.xxhash64("doc_id"), F.lit(PILOT)) == 0
    pilot = listed.filter(early).repartition(max(cores, math.ceil(documents / PILOT / SHARD)))
    pilot = materialize(_first(search(pilot, {}), k))
    floors = {row["item"]: row["score"] for row in pilot.filter(F.col("rank") == k).collect()}
    others = search(listed.filter(~early).coalesce(max(2 * cores, math.ceil(documents / (16 * SHARD)))), floors)
    return (
        _first(pilot.select("item", "doc_id", "score").unionByName(others), k)
        .join(F.broadcast(ranked), "item")
        .select("item_id", F.col("rank").cast("int").alias("rank"), "doc_id", "score")
    )


def rank_documents(docs: DataFrame, items: DataFrame, k: int = 50, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The ``k`` best documents for each row of ``items`` (``item_id, text``), as
    ``item_id, rank, doc_id, score``; equal scores by ascending document id.

    A document's score is the sum of what each of the item's terms adds to it: more for
    rare terms, for repeated ones and for short documents, in whole numbers. Documents
    without any of the terms are not listed, and an item without terms has no rows.

    NULL texts have no terms. A document without an id can't be listed but counts in
    the statistics. Documents that repeat an id are listed one by one, as are items."""
    docs = docs.select(F.col(key).cast("long").alias("doc_id"), F.col(text).cast("string").alias("text"))
    rows = items.select(F.col("item_id").cast("long").alias("item_id"), F.col("text").cast("string").alias("text"))
    found = None
    for block in batched(rows.toLocalIterator(), ITEMS):
        ranked = _rank_items(docs, block, k)
        found = ranked if found is None else found.unionByName(ranked)
    if found is None:
        return docs.sparkSession.createDataFrame([], "item_id bigint, rank int, doc_id bigint, score bigint")
    return found
