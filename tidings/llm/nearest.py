"""Nearest neighbours by inner product over balanced posting lists.

Vectors are grouped around centroids; a vector near a border is stored in
every list that is almost as close as its nearest one. A search walks an
in-memory graph of the centroids, keeps the lists whose distance is within a
ratio of the nearest, and scores only their vectors, exactly. The ratio comes from
the data: some queries are also compared with every vector, and it is set so that the
search finds ``RECALL`` of their true neighbours.

Inner products are turned into distances by one more coordinate that gives all
vectors the same length, so vectors of any length can be indexed. Centroids are
fitted on a sample of ``SAMPLE`` vectors; every vector is indexed.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidings.session import materialize

SAMPLE = 40_000  # vectors that centroids are fitted on, at most
FOUND = "query_id bigint, ids array<bigint>, scores array<double>"
CENTROIDS = 4096  # at most; they are sent to every task
RECALL = 0.95  # of the neighbours of ``MEASURED`` queries, for at least 0.9 of all
MEASURED = 256
WIDTH = 32  # centroids that a query's walk looks for at first
BLOCK = 8192  # vectors of one list scored together; larger lists are split


class CentroidGraph:
    """Centroids, each linked to its nearest ones and to a few spread-out ones."""

    def __init__(self, centroids: np.ndarray, near: int = 16, far: int = 4):
        self.centroids = centroids
        self.squares = (centroids**2).sum(1)
        n = len(centroids)
        near = min(near, n)
        links = np.empty((n, near + far), np.int64)
        for i in range(0, n, 1024):
            gaps = self.squares - 2 * centroids[i : i + 1024] @ centroids.T
            links[i : i + 1024, :near] = np.argpartition(gaps, near - 1, axis=1)[:, :near]
        links[:, near:] = np.random.default_rng(0).integers(0, n, (n, far))
        self.links = links

    def search(self, vectors: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
        """The nearest ``width`` centroids of each vector and their distances, nearest
        first, by best-first walks from the same entry points."""
        n, width = len(self.centroids), min(width, len(self.centroids))
        rows = np.arange(len(vectors))[:, None]
        squares = (vectors**2).sum(1)[:, None]

        def gaps(ids: np.ndarray) -> np.ndarray:
            dots = np.einsum("ijk,ik->ij", self.centroids[ids], vectors)
            return np.sqrt(np.maximum(squares + self.squares[ids] - 2 * dots, 0))

        found = np.repeat(np.linspace(0, n - 1, width).astype(np.int64)[None], len(vectors), 0)
        gap = gaps(found)
        walked = np.zeros((len(vectors), n), bool)
        seen = np.zeros((len(vectors), n), bool)
        seen[rows, found] = True
        while True:
            waiting = np.where(walked[rows, found], np.inf, gap)
            step = waiting.argmin(1)
            if not np.isfinite(waiting.min(1)).any():
                break
            at = found[rows[:, 0], step]
            walked[rows[:, 0], at] = True
            new = self.links[at]
            new_gap = np.where(seen[rows, new], np.inf, gaps(new))
            seen[rows, new] = True
            new, first = np.sort(new, 1), np.argsort(new, 1)  # one link can lead there twice
            new_gap = np.take_along_axis(new_gap, first, 1)
            new_gap[:, 1:][new[:, 1:] == new[:, :-1]] = np.inf
            found, gap = np.hstack([found, new]), np.hstack([gap, new_gap])
            best = np.argsort(gap, 1, kind="stable")[:, :width]
            found, gap = found[rows, best], gap[rows, best]
        return found, gap


def balanced_centroids(vectors: np.ndarray, count: int, rounds: int = 12, seed: int = 0) -> np.ndarray:
    """k-means that evens out sizes: a large cluster looks farther away than it is,
    and clusters left with few vectors restart inside the largest ones."""
    rng = np.random.default_rng(seed)
    vectors = np.unique(vectors, axis=0)
    count = min(count, len(vectors))
    # Start between single vectors and their mean: a lone vector attracts only itself.
    centroids = (vectors[rng.choice(len(vectors), count, replace=False)] + 2 * vectors.mean(0)) / 3
    weight = np.ones(count)
    for turn in range(rounds):
        own = np.empty(len(vectors), np.int64)
        squares = (centroids**2).sum(1)
        for i in range(0, len(vectors), 4096):
            block = vectors[i : i + 4096]
            gaps = (block**2).sum(1)[:, None] + squares - 2 * block @ centroids.T
            own[i : i + 4096] = (np.maximum(gaps, 0) * weight).argmin(1)
        sizes = np.bincount(own, minlength=count)
        order = np.argsort(own, kind="stable")
        kept = np.flatnonzero(sizes)
        sums = np.add.reduceat(vectors[order], (np.cumsum(sizes) - sizes)[kept], axis=0)
        centroids[kept] = sums / sizes[kept, None]
        weight *= np.clip(sizes * count / len(vectors), 0.5, 2) ** 0.3
        few = np.flatnonzero(sizes < len(vectors) / count / 4)
        if turn < rounds - 3:
            large = np.argsort(-sizes, kind="stable")[: len(few)]
            member = vectors[order[(np.cumsum(sizes) - sizes)[large]]]
            centroids[few] = centroids[large] + 0.1 * (member - centroids[large])
            weight[few] = weight[large]
    return centroids


def usable(vectors: DataFrame, key: str, vector: str) -> DataFrame:
    """``key, vector`` as doubles, without rows whose key or vector is NULL, or
    whose vector is empty, zero or holds a NULL or non-finite number."""
    v = F.col(vector).cast("array<double>")
    finite = F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return vectors.select(F.col(key).alias("key"), v.alias("vector")).filter(
        F.col("key").isNotNull() & finite & F.exists("vector", lambda x: x != 0)
    )


def _evened(vectors: np.ndarray, longest: float) -> np.ndarray:
    """The vectors with one more coordinate that makes all of them equally long."""
    missing = np.sqrt(np.maximum(longest**2 - (vectors**2).sum(1), 0))
    return np.hstack([vectors, missing[:, None]])


def _lengthened(queries: np.ndarray, longest: float) -> np.ndarray:
    """Queries as long as the longest vector, which doesn't change their rankings."""
    return queries * (longest / np.sqrt((queries**2).sum(1)))[:, None]


def _within(gap: np.ndarray, ratio: float, usual: float) -> np.ndarray:
    """Which lists are near enough. A vector that happens to lie on a centroid would find no
    second list within any ratio, so its nearest distance counts as the ``usual`` one at least."""
    return gap <= ratio * np.maximum(gap[:, :1], usual)


def lists_to_search(
    graph: CentroidGraph, queries: np.ndarray, ratio: float, usual: float, sizes: np.ndarray, least: int
) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of a query's row and a list: the lists within the ratio, and more until they
    hold ``least`` vectors. Walks are repeated with a greater width for the queries whose
    farthest centroid found is still wanted."""
    rows, found = [], []
    unsure, width = np.arange(len(queries)), WIDTH
    while len(unsure):
        lists, gap = graph.search(queries[unsure], width)
        held = sizes[lists]
        wanted = _within(gap, ratio, usual) | (np.cumsum(held, 1) - held < least)
        sure = ~wanted[:, -1] | (width >= len(graph.centroids))
        row, place = np.nonzero(wanted & sure[:, None])
        rows.append(unsure[row])
        found.append(lists[row, place])
        unsure, width = unsure[~sure], 4 * width
    return np.concatenate(rows), np.concatenate(found)


def _routes(graph: CentroidGraph, longest: float, choose, queries: bool = False):
    """``key, vector, list`` for each list that ``choose`` gives a vector, to be stored in,
    or to be searched for ``queries``."""

    def route(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for i in range(0, len(batch), 1024):
                rows = batch.iloc[i : i + 1024]
                given = np.stack(rows["vector"].to_numpy())
                if queries:
                    given = _lengthened(given, longest)
                row, lists = choose(_evened(given, longest))
                yield pd.DataFrame(
                    {
                        "key": rows["key"].to_numpy()[row],
                        "vector": rows["vector"].to_numpy()[row],
                        "list": lists,
                    }
                )

    return route


def _nearest_in_list(k: int):
    """Each query's best ``k`` in one block of a list, as arrays."""

    def search(queries: pd.DataFrame, stored: pd.DataFrame) -> pd.DataFrame:
        out = []
        if len(queries) and len(stored):
            ids, vectors = stored["key"].to_numpy(), np.stack(stored["vector"].to_numpy())
            order = np.argsort(ids, kind="stable")
            ids, vectors = ids[order], vectors[order]
            for i in range(0, len(queries), 512):
                own = queries["key"].to_numpy()[i : i + 512]
                wanted = np.stack(queries["vector"].to_numpy()[i : i + 512])
                rough = wanted @ vectors.T
                rough[own[:, None] == ids[None]] = -np.inf
                for q, row, vector in zip(own, rough, wanted):
                    kth = np.partition(row, len(row) - k)[len(row) - k] if len(row) > k else -np.inf
                    near = np.flatnonzero((row >= kth - 1e-9 * (1 + abs(kth))) & (row > -np.inf)) if kth > -np.inf else np.flatnonzero(row > -np.inf)
                    # Equal vectors must score equally, which a matrix product doesn't promise.
                    exact = (vectors[near] * vector).sum(1)
                    best = np.lexsort((ids[near], -exact))[:k]
                    out.append((q, ids[near][best], exact[best]))
        return pd.DataFrame(out, columns=["query_id", "ids", "scores"])

    return search


def _nearest_of_all(queries: pd.DataFrame, k: int):
    """Each query's best ``k`` among the vectors of a task."""
    nearest = _nearest_in_list(k)

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        best: dict[int, tuple[np.ndarray, np.ndarray]] = {}
        for batch in batches:
            for query, ids, scores in nearest(queries, batch).itertuples(index=False):
                if query in best:
                    ids, scores = np.concatenate([best[query][0], ids]), np.concatenate([best[query][1], scores])
                    first = np.lexsort((ids, -scores))[:k]
                    ids, scores = ids[first], scores[first]
                best[query] = ids, scores
        yield pd.DataFrame([(q, *found) for q, found in best.items()], columns=["query_id", "ids", "scores"])

    return search


def _best(found: DataFrame, count: int) -> DataFrame:
    """``query_id, first``: the best ``count`` (``away, id``) of each query's findings."""
    pairs = F.arrays_zip(F.transform("scores", lambda s: -s).alias("away"), F.col("ids").alias("id"))
    first = F.slice(F.array_sort(F.flatten(F.collect_list(pairs))), 1, count)
    return found.groupBy("query_id").agg(first.alias("first"))


def needed_ratio(
    stored: DataFrame, postings: DataFrame, asked: DataFrame, graph: CentroidGraph, longest: float, usual: float, k: int
) -> float:
    """The ratio at which some of the queries ``asked`` find ``RECALL`` of their true neighbours."""
    queries = asked.orderBy(F.xxhash64("key"), "key").limit(MEASURED).toPandas()
    if not len(queries):
        return 1.0
    true = _best(stored.mapInPandas(_nearest_of_all(queries, k), FOUND), k)
    true = true.select("query_id", F.explode("first.id").alias("key"))
    places = postings.select("key", "list").join(F.broadcast(true), "key").toPandas()
    if not len(places):
        return 1.0
    vectors = _evened(_lengthened(np.stack(queries["vector"].to_numpy()), longest), longest)
    gap = np.sqrt(np.maximum((vectors**2).sum(1)[:, None] + graph.squares - 2 * vectors @ graph.centroids.T, 0))
    gap /= np.maximum(gap.min(1, keepdims=True), usual)
    places["ratio"] = gap[pd.Index(queries["key"]).get_indexer(places["query_id"]), places["list"]]
    needed = places.groupby(["query_id", "key"])["ratio"].min()
    return float(np.quantile(needed, RECALL, method="higher")) * (1 + 1e-9)


def nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 20,
    key: str = "vec_id",
    vector: str = "embedding",
    list_size: int = 1000,
    stored_ratio: float = 1.05,
    searched_ratio: float = 1.07,
    copies: int = 4,
) -> DataFrame:
    """Each query's ``k`` nearest other rows of ``vectors``: ``query_id, rank, vec_id, score``.

    ``score`` is the inner product in double precision; ties go to the smaller
    key. A query has fewer than ``k`` rows only if there are no more vectors. Rows
    without a usable vector take no part (see :func:`usable`); of rows that repeat
    a key, the one with the smallest vector counts. ``searched_ratio`` is
    the least ratio of the search; :func:`needed_ratio` can raise it."""
    spark = vectors.sparkSession
    stored = materialize(usable(vectors, key, vector).groupBy("key").agg(F.min("vector").alias("vector")))
    asked = materialize(usable(queries, key, vector).groupBy("key").agg(F.min("vector").alias("vector")))
    squares = F.aggregate("vector", F.lit(0.0), lambda s, x: s + x * x)
    count, longest = stored.agg(F.count("*"), F.sqrt(F.max(squares))).first()
    schema = "query_id bigint, rank int, vec_id bigint, score double"
    if not count:
        return spark.createDataFrame([], schema)
    sample = stored.orderBy(F.xxhash64("key"), "key").limit(SAMPLE).select("vector").toPandas()["vector"]
    lists = max(1, min(CENTROIDS, math.ceil(count / list_size)))
    fitted = _evened(np.stack(sample.to_numpy()), longest)
    graph = CentroidGraph(balanced_centroids(fitted, lists))
    usual = float(np.median(graph.search(fitted[:2000], 1)[1]))

    def lists_to_store(given: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        lists, gap = graph.search(given, copies)
        row, place = np.nonzero(_within(gap, stored_ratio, usual))
        return row, lists[row, place]

    routed = "key bigint, vector array<double>, list bigint"
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    postings = materialize(
        stored.repartition(tasks, "key").mapInPandas(_routes(graph, longest, lists_to_store), routed)
    )
    searched_ratio = max(searched_ratio, needed_ratio(stored, postings, asked, graph, longest, usual, k))
    sizes = np.zeros(len(graph.centroids), np.int64)
    for held in postings.groupBy("list").count().collect():
        sizes[held["list"]] = held["count"]
    # A list that grew large, as one of many equal vectors does, is split into blocks.
    blocks = postings.groupBy("list").agg(F.ceil(F.count("*") / BLOCK).cast("long").alias("blocks"))
    block = F.pmod(F.xxhash64("key"), F.col("blocks"))
    postings = postings.join(F.broadcast(blocks), "list").select("key", "vector", "list", block.alias("block"))

    def search(given: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return lists_to_search(graph, given, searched_ratio, usual, sizes, copies * (k + 1))

    searches = (
        asked.repartition(tasks, "key")
        .mapInPandas(_routes(graph, longest, search, queries=True), routed)
        .join(F.broadcast(blocks.toDF("list", "parts")), "list")
        .select("key", "vector", "list", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)).alias("block"))
    )
    found = (
        searches.groupBy("list", "block")
        .cogroup(postings.groupBy("list", "block"))
        .applyInPandas(_nearest_in_list(k), FOUND)
    )
    # At most k rows per list searched; copies of a vector in several lists count once.
    # Each has at most ``copies`` of them, with equal scores.
    return (
        _best(found, k * copies)
        .select("query_id", F.posexplode(F.slice(F.array_distinct("first"), 1, k)).alias("place", "one"))
        .select(
            "query_id",
            (F.col("place") + 1).alias("rank"),
            F.col("one.id").alias("vec_id"),
            (-F.col("one.away")).alias("score"),
        )
    )
