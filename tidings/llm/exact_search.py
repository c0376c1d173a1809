"""Exact best inner products over whole-number vectors, by elimination with pivots.

A few stored vectors serve as pivots, and every vector's distances to them are
computed once. For a query, the difference between its own distance to a pivot
and a candidate's is never more than the distance of the two, so the largest
difference over all pivots bounds that distance from below and the inner product
from above. Candidates are evaluated by descending bound, until no bound left
reaches the k-th best product found: the result is exact.

Vectors are dealt into groups by their nearest pivot, and groups into blocks. Every
query first searches one block of the group with the highest bound. What it finds
there is its least score in all further blocks, and groups whose bound is lower are
left out. Queries come in blocks, too, so no task holds more than two blocks.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidings.session import materialize

PIVOTS = 32
SAMPLE = 4096  # vectors that pivots are chosen from, at most
BLOCK = 8192  # vectors, or queries, in one block, about
UNKNOWN = -(2**63)  # the least score of a query that hasn't searched yet
EXACT = 2.0**53  # whole numbers below this are exact in double precision

ROUTED = "key bigint, vector array<bigint>, least bigint, near int, first boolean"
FOUND = "query_id bigint, ids array<bigint>, scores array<bigint>"


def whole_vectors(vectors: DataFrame, key: str, vector: str, scale: int) -> DataFrame:
    """``key, vector`` with every component ``x`` as ``floor(scale * x)``, without rows
    whose key or vector is NULL or empty, or whose vector holds a NULL or non-finite
    number. Of rows that repeat a key, the one with the smallest vector counts."""
    v = F.col(vector).cast("array<double>")
    finite = F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    whole = F.transform(v, lambda x: F.floor(x * scale).cast("long"))
    rows = vectors.filter(F.col(key).isNotNull() & finite & (F.size(v) > 0)).select(F.col(key).cast("long").alias("key"), whole.alias("vector"))
    return rows.groupBy("key").agg(F.min("vector").alias("vector"))


def _stacked(vectors: pd.Series, size: int) -> np.ndarray:
    """Vectors as rows of doubles; shorter ones end in zeros."""
    out = np.zeros((len(vectors), size))
    for row, vector in zip(out, vectors):
        row[: len(vector)] = vector
    return out


def spread_pivots(vectors: np.ndarray, count: int) -> np.ndarray:
    """Vectors that lie far from each other, each the farthest from those before it."""
    chosen = [int(np.argmax((vectors**2).sum(1)))]
    away = ((vectors - vectors[chosen[0]]) ** 2).sum(1)
    while len(chosen) < count and away.max() > 0:
        chosen.append(int(away.argmax()))
        away = np.minimum(away, ((vectors - vectors[chosen[-1]]) ** 2).sum(1))
    return vectors[chosen]


def distances(vectors: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    squares = (vectors**2).sum(1)[:, None] + (pivots**2).sum(1) - 2 * vectors @ pivots.T
    return np.sqrt(np.maximum(squares, 0))


def _highest(squares, other_squares, away):
    """No inner product of two vectors that lie at least ``away`` apart is higher.

    The margin covers rounding, which may only make a bound weaker."""
    return (squares + other_squares - np.maximum(away, 0) ** 2) / 2 + 1e-6 * (squares + other_squares) + 1


def _products(stored: np.ndarray, query: np.ndarray, limit: float) -> np.ndarray:
    """Exact inner products as 64-bit integers."""
    if limit < EXACT:
        return (stored @ query).astype(np.int64)
    return stored.astype(np.int64) @ query.astype(np.int64)


def _with_distances(pivots: np.ndarray):
    """The table of distances: each stored vector with its own and its nearest pivot."""

    def measure(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            away = distances(_stacked(batch["vector"], pivots.shape[1]), pivots)
            yield batch.assign(away=list(away), near=away.argmin(1).astype(np.int32))

    return measure


def _routes(pivots: np.ndarray, groups: pd.DataFrame):
    """The groups that can hold something a query still needs: for a query without a
    ``least`` score the one with the highest bound, else all that reach that score.
    ``first`` marks the group with the highest bound."""
    low, high = np.stack(groups["low"].to_numpy()), np.stack(groups["high"].to_numpy())
    squares, names = groups["squares"].to_numpy(), groups["near"].to_numpy()

    def route(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            vectors, least = _stacked(batch["vector"], pivots.shape[1]), batch["least"].to_numpy()
            own, away = (vectors**2).sum(1)[:, None], distances(vectors, pivots)[:, None]
            reach = _highest(own, squares, np.maximum(low - away, away - high).max(2))
            first = np.arange(len(names)) == reach.argmax(1)[:, None]
            row, group = np.nonzero(np.where(least[:, None] == UNKNOWN, first, reach >= least[:, None]))
            yield batch.iloc[row].assign(near=names[group], first=first[row, group])

    return route


def _search(pivots: np.ndarray, k: int, limit: float):
    """Each query's best ``k`` in one block that score ``least`` or more."""

    def search(queries: pd.DataFrame, stored: pd.DataFrame) -> pd.DataFrame:
        out = []
        if len(queries) and len(stored):
            ids, vectors = stored["key"].to_numpy(), _stacked(stored["vector"], pivots.shape[1])
            away, squares = np.stack(stored["away"].to_numpy()), (vectors**2).sum(1)
            asked = _stacked(queries["vector"], pivots.shape[1])
            for query, vector, least, own in zip(queries["key"], asked, queries["least"], distances(asked, pivots)):
                reach = _highest((vector**2).sum(), squares, np.abs(away - own).max(1))
                reach[ids == query] = -np.inf
                order = np.flatnonzero(reach >= least)
                order = order[np.argsort(-reach[order], kind="stable")]
                best_ids, best, at = np.empty(0, np.int64), np.empty(0, np.int64), 0
                while at < len(order) and reach[order[at]] >= least:
                    some = order[at : at + 64 + 2 * at]
                    scores = _products(vectors[some], vector, limit)
                    best_ids, best = np.concatenate([best_ids, ids[some]]), np.concatenate([best, scores])
                    first = np.lexsort((best_ids, -best))[:k]
                    best_ids, best, at = best_ids[first], best[first], at + len(some)
                    if len(best) == k:
                        least = max(least, int(best[-1]))
                out.append((query, best_ids, best))
        return pd.DataFrame(out, columns=["query_id", "ids", "scores"])

    return search


def _merged(found: DataFrame, k: int) -> DataFrame:
    """``query_id, first``: each query's best ``k`` as ``(away, id)``, best first."""
    pairs = F.arrays_zip(F.transform("scores", lambda s: -s).alias("away"), F.col("ids").alias("id"))
    return found.groupBy("query_id").agg(F.slice(F.array_sort(F.flatten(F.collect_list(pairs))), 1, k).alias("first"))


def best_products(
    vectors: DataFrame, queries: DataFrame, k: int = 5, key: str = "vec_id", vector: str = "embedding", scale: int = 256
) -> DataFrame:
    """Each query's ``k`` highest inner products with other rows of ``vectors``, as
    ``query_id, rank, vec_id, score``; equal scores by ascending id.

    Components are taken as whole numbers, ``floor(scale * x)``, so scores are exact as
    long as they fit into 64 bits. A query has fewer than ``k`` rows only if there are no
    more vectors. See :func:`whole_vectors` for rows that take no part. Where vectors
    differ in length, the missing components of the shorter one count as 0."""
    spark = vectors.sparkSession
    stored = materialize(whole_vectors(vectors, key, vector, scale))
    largest = F.array_max(F.transform("vector", lambda x: F.abs(x)))
    count, size, component = stored.agg(F.count("*"), F.max(F.size("vector")), F.max(largest)).first()
    if not count:
        return spark.createDataFrame([], "query_id bigint, rank int, vec_id bigint, score bigint")
    limit = float(component) ** 2 * size
    sample = stored.select("key", "vector").orderBy(F.xxhash64("key"), "key").limit(SAMPLE).toPandas()
    pivots = spread_pivots(_stacked(sample["vector"], size), PIVOTS)

    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    table = "key bigint, vector array<bigint>, away array<double>, near int"
    measured = materialize(stored.repartition(tasks, "key").mapInPandas(_with_distances(pivots), table))
    lengths = F.aggregate("vector", F.lit(0.0), lambda s, x: s + x.cast("double") * x.cast("double"))
    per_pivot = [F.col("away")[i] for i in range(len(pivots))]
    groups = measured.groupBy("near").agg(
        F.array(*map(F.min, per_pivot)).alias("low"),
        F.array(*map(F.max, per_pivot)).alias("high"),
        F.max(lengths).alias("squares"),
        F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"),
    ).toPandas()
    blocks = F.broadcast(spark.createDataFrame(groups[["near", "blocks"]], "near int, blocks int"))

    asked = materialize(whole_vectors(queries, key, vector, scale).withColumn("least", F.lit(UNKNOWN).cast("long")))
    parts = math.ceil(asked.count() / BLOCK)
    held = measured.join(blocks, "near").select(
        "key", "vector", "away", "near",
        F.pmod(F.xxhash64("key"), "blocks").cast("int").alias("block"),
        F.explode(F.sequence(F.lit(0), F.lit(max(parts, 1) - 1))).alias("part"),
    )

    def searched(asked: DataFrame, first: bool) -> DataFrame:
        """In one block of the nearest group ``first``, later in all other blocks."""
        routed = asked.repartition(tasks, "key").mapInPandas(_routes(pivots, groups), ROUTED).join(blocks, "near")
        last = F.lit(0) if first else F.col("blocks") - 1
        routed = routed.select(
            "key", "vector", "least", "near", "first", F.explode(F.sequence(F.lit(0), last)).alias("block"),
            F.pmod(F.xxhash64("key"), F.lit(max(parts, 1))).cast("int").alias("part"),
        )
        if not first:
            routed = routed.filter(~F.col("first") | (F.col("block") > 0))
        place = ["near", "block", "part"]
        return routed.groupBy(*place).cogroup(held.groupBy(*place)).applyInPandas(_search(pivots, k, limit), FOUND)

    near = materialize(searched(asked, True))
    # With k results, the last one is what any other has to reach.
    reached = near.select(F.col("query_id").alias("key"), F.when(F.size("scores") == k, F.array_min("scores")).alias("reached"))
    known = asked.join(reached, "key", "left").select("key", "vector", F.coalesce("reached", F.lit(UNKNOWN + 1)).alias("least"))
    return (
        _merged(near.unionByName(searched(known, False)), k)
        .select("query_id", F.posexplode("first").alias("place", "one"))
        .select("query_id", (F.col("place") + 1).alias("rank"), F.col("one.id").alias("vec_id"), (-F.col("one.away")).alias("score"))
    )
