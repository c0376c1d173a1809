"""Blocked all-pairs scoring: the top ``n`` items per user by dot product.

Content and factor models score every user against every candidate item.
Expressed as a join on terms or factors, that product is far larger than the
users × items result, so users are hashed into a few large blocks instead, and
each block reads all items once. A task holds the vectors of its block's users and
a few thousand items at a time, multiplies them as dense NumPy matrices, masks the
items a user must not get, and keeps each user's best ``n`` (ties: lower item id).

Items are written once, in pages of ``ITEMS_AT_ONCE``, and each block reads them from
there: blocks are crossed with pages, so nothing is copied, shuffled or sorted for
each block. Blocks are as large as a task's memory allows; on few rows they are
smaller, to keep all cores busy. Items can be dealt into blocks too; a window then
merges the winners of each.

Users may come without vectors, as lists of the items they read. Their vectors, the
means of those items, are then made in the same task: they are much larger than the
lists and never have to be moved.
"""

from __future__ import annotations

import itertools
import math
import sys
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidings.operators.ranking import top_n_per_user
from tidings.session import materialize

# The Arrow batch functions below run in executor Python workers, which need
# not have this package installed: ship them by value with the task.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

BLOCK_CELLS = 40_000_000  # numbers in the vectors of one block's users
AT_ONCE = 1024  # users multiplied together
ITEMS_AT_ONCE = 2048
PAIRS_AT_ONCE = 4096  # single pairs multiplied together

USER, READ_ITEM, ITEM = 0, 1, 2  # the order in which a task uses its rows

SCORE_SCHEMA = "user_id bigint, article_id bigint, score double"
MEAN_SCHEMA = "user_id bigint, indices array<int>, values array<double>, seen array<bigint>"


def dense_rows(df: DataFrame, key: str, vector: str) -> DataFrame:
    """``(key, indices, values)`` from a dense ``array<double>`` column."""
    return df.select(
        key,
        F.sequence(F.lit(0), F.size(vector) - 1).alias("indices"),
        F.col(vector).cast("array<double>").alias("values"),
    )


def _lists(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The lengths of a list column's rows (null: 0) and all their elements."""
    lengths = pc.fill_null(pc.list_value_length(column), 0)
    return lengths.to_numpy(zero_copy_only=False), column.flatten().to_numpy(zero_copy_only=False)


def _matrix(rows: pa.RecordBatch, dim: int, weights: np.ndarray | None = None) -> np.ndarray:
    """Dense vectors; with ``weights``, one per column, scaled by them and to unit length."""
    lengths, indices = _lists(rows.column("indices"))
    out = np.zeros((rows.num_rows, dim))
    out[np.repeat(np.arange(rows.num_rows), lengths), indices] = _lists(rows.column("values"))[1]
    if weights is not None:
        out *= weights
        norms = np.linalg.norm(out, axis=1, keepdims=True)
        np.divide(out, norms, out=out, where=norms > 0)
    return out


class _Block:
    """The users of one block with the best items found for them so far."""

    def __init__(self, users: pa.RecordBatch, dim: int, n: int, weights: np.ndarray | None):
        self.dim, self.n, self.weights = dim, n, weights
        self.ids = users.column("id").to_numpy()
        self.seen = users.column("seen")
        lengths, items = _lists(self.seen)
        order = np.argsort(items, kind="stable")
        self.seen_items = items[order]
        self.seen_users = np.repeat(np.arange(len(self.ids)), lengths)[order]
        self.vectors = _matrix(users, dim)
        if users.column("times").null_count < users.num_rows:
            times = _lists(users.column("times"))[1]
            self.shares = times[order] / np.bincount(self.seen_users, times[order], len(self.ids))[self.seen_users]
        self.singles = None
        self.best_ids = np.full((len(self.ids), n), np.iinfo(np.int64).max)
        self.best_scores = np.full((len(self.ids), n), -np.inf)
        self.lowest = np.full(len(self.ids), -np.inf)
        self.longest = 0.0
        self.step = 4 * n

    def learn(self, items: pa.RecordBatch) -> None:
        """Add the items to the vectors of the users who read them."""
        ids = items.column("id").to_numpy()
        first, last = (np.searchsorted(self.seen_items, ids, side) for side in ("left", "right"))
        for start in range(0, len(ids), ITEMS_AT_ONCE):
            vectors = _matrix(items.slice(start, ITEMS_AT_ONCE), self.dim, self.weights)
            for i, vector in enumerate(vectors, start):
                if first[i] < last[i]:
                    reads = slice(first[i], last[i])
                    held = np.flatnonzero(vector)
                    self.vectors[np.ix_(self.seen_users[reads], held)] += np.outer(self.shares[reads], vector[held])

    def score(self, items: pa.RecordBatch) -> None:
        """Compare the items with every user."""
        if self.singles is None:
            self.singles = self.vectors.astype(np.float32)
            self.lengths = np.linalg.norm(self.vectors, axis=1)
        start = 0
        while start < items.num_rows:
            some = items.slice(start, self.step)
            self._score(some.column("id").to_numpy(), _matrix(some, self.dim, self.weights))
            start += self.step
            # The first items are new to every list; later ones seldom enter one.
            self.step = min(2 * self.step, ITEMS_AT_ONCE)

    def _score(self, ids: np.ndarray, vectors: np.ndarray) -> None:
        singles = vectors.astype(np.float32).T
        self.longest = max(self.longest, np.linalg.norm(vectors, axis=1).max())
        # Single precision finds the pairs that may enter a list: it errs by less than this.
        slack = (self.dim + 8) * 2.0**-24 * self.longest * self.lengths
        limits = np.nextafter((self.lowest - slack).astype(np.float32), np.float32(-np.inf))
        first, last = (np.searchsorted(self.seen_items, ids, side) for side in ("left", "right"))
        seen_cols = np.repeat(np.arange(len(ids)), last - first)
        seen_rows = np.concatenate([self.seen_users[a:b] for a, b in zip(first, last)])
        order = np.argsort(seen_rows, kind="stable")
        seen_rows, seen_cols = seen_rows[order], seen_cols[order]
        for start in range(0, len(self.ids), AT_ONCE):
            part = slice(start, start + AT_ONCE)
            near = self.singles[part] @ singles
            masked = slice(*np.searchsorted(seen_rows, [start, start + AT_ONCE]))
            near[seen_rows[masked] - start, seen_cols[masked]] = -np.inf
            rows, cols = np.divmod(np.flatnonzero(near > limits[part, None]), len(ids))
            if len(rows):
                self._keep(rows + start, ids[cols], self._products(part, rows, vectors, cols))

    def _products(self, part: slice, rows: np.ndarray, vectors: np.ndarray, cols: np.ndarray) -> np.ndarray:
        users = self.vectors[part]
        if 16 * len(rows) > len(users) * len(vectors):
            return (users @ vectors.T)[rows, cols]
        out = np.empty(len(rows))
        for start in range(0, len(rows), PAIRS_AT_ONCE):
            some = slice(start, start + PAIRS_AT_ONCE)
            out[some] = np.einsum("ij,ij->i", users[rows[some]], vectors[cols[some]])
        return out

    def _keep(self, rows: np.ndarray, ids: np.ndarray, scores: np.ndarray) -> None:
        near, last = np.round(scores, 9), self.lowest[rows]
        better = np.isfinite(scores) & ((near > last) | (near == last) & (ids < self.best_ids[rows, -1]))
        users = np.unique(rows[better])
        rows = np.concatenate([np.repeat(users, self.n), rows[better]])
        ids = np.concatenate([self.best_ids[users].ravel(), ids[better]])
        scores = np.concatenate([self.best_scores[users].ravel(), scores[better]])
        order = np.lexsort((ids, -np.round(scores, 9), rows))
        rows = rows[order]
        place = np.arange(len(rows)) - np.searchsorted(rows, rows)
        kept = place < self.n
        self.best_ids[rows[kept], place[kept]] = ids[order][kept]
        self.best_scores[rows[kept], place[kept]] = scores[order][kept]
        self.lowest[users] = np.round(self.best_scores[users, -1], 9)

    def best(self) -> Iterator[pa.RecordBatch]:
        for start in range(0, len(self.ids), AT_ONCE):
            part = slice(start, start + AT_ONCE)
            rows, cols = np.nonzero(self.best_scores[part] > -np.inf)
            columns = [self.ids[part][rows], self.best_ids[part][rows, cols], self.best_scores[part][rows, cols]]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["user_id", "article_id", "score"])

    def means(self) -> Iterator[pa.RecordBatch]:
        for start in range(0, len(self.ids), AT_ONCE):
            part = self.vectors[start : start + AT_ONCE]
            rows, cols = np.nonzero(part)
            ends = np.searchsorted(rows, np.arange(len(part) + 1)).astype(np.int32)
            columns = [
                pa.array(self.ids[start : start + AT_ONCE]),
                pa.ListArray.from_arrays(ends, pa.array(cols.astype(np.int32))),
                pa.ListArray.from_arrays(ends, pa.array(part[rows, cols])),
                self.seen.slice(start, AT_ONCE),
            ]
            yield pa.RecordBatch.from_arrays(columns, ["user_id", "indices", "values", "seen"])


def _runs(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, pa.RecordBatch]]:
    """The rows cut wherever their kind changes."""
    for batch in batches:
        kinds = batch.column("kind").to_numpy()
        cuts = [0, *(np.flatnonzero(np.diff(kinds)) + 1), len(kinds)]
        for start, end in zip(cuts, cuts[1:]):
            if start < end:
                yield int(kinds[start]), batch.slice(start, end - start)


def _blocks(dim: int, n: int | None, weights: np.ndarray | None, read_items: int):
    """A function over a partition's rows, one block of users and the items: each user's
    ``n`` best items, or with no ``n`` the users' vectors.

    Rows that come too early wait: items for the users, and those to be scored for all
    ``read_items`` that the users' vectors are made of."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        users, block, waiting, unread = [], None, [], read_items
        for kind, rows in itertools.chain(_runs(batches), [(None, None)]):
            if kind == USER:
                users.append(rows)
                continue
            if kind is not None:
                waiting.append((kind, rows))
            if users:
                table = pa.Table.from_batches(users).combine_chunks()
                block, users = _Block(table.to_batches()[0], dim, n or 1, weights), []
            if block:
                for read in [r for k, r in waiting if k == READ_ITEM]:
                    block.learn(read)
                    unread -= read.num_rows
                waiting = [(k, r) for k, r in waiting if k == ITEM]
                if not unread:
                    for _, items in waiting:
                        block.score(items)
                    waiting = []
        if waiting and block:
            raise ValueError(f"{unread} items that users' vectors are made of did not come")
        if block:
            yield from block.means() if n is None else block.best()

    return run


def block_counts(n_users: int, dim: int, parallelism: int) -> int:
    """User blocks of at most about ``BLOCK_CELLS`` numbers, in full rounds of
    ``parallelism`` tasks unless there are too few users for one."""
    needed = math.ceil(n_users * dim / BLOCK_CELLS)
    return max(1, min(math.ceil(n_users / 256), parallelism * math.ceil(needed / parallelism)))


def _in_blocks(users: DataFrame, items: DataFrame, dim: int, learn: bool, score: bool, user_blocks: int, item_blocks: int):
    """Users and items as ``_blocks`` needs them: one partition per block of users, into
    which the pages of items are read from where they were written."""
    index, value = ("smallint" if dim <= 2**15 else "int"), items.schema["values"].dataType.elementType.simpleString()
    value = value if learn else "double"

    def column(df: DataFrame, name: str, kind: str):
        return (F.col(name) if name in df.columns else F.lit(None)).cast(f"array<{kind}>").alias(name)

    def rows(df: DataFrame, key: str):
        lists = [column(df, *c) for c in (("indices", index), ("values", value), ("seen", "bigint"), ("times", "bigint"))]
        return df.where(F.col(key).isNotNull()).select(F.struct(F.col(key).cast("bigint").alias("id"), *lists).alias("row"))

    people = rows(users, "user_id").withColumn("block", F.pmod(F.xxhash64("row.id"), F.lit(user_blocks)).cast("int"))
    people = people.repartitionById(user_blocks, "block").select("row")
    # The first user of each block stands for it where the block meets a page.
    first = F.monotonically_increasing_id().bitwiseAND(2**33 - 1) == 0
    people = materialize(people.select(F.col("row").alias("user"), first.alias("first")))

    known = rows(items, "article_id")
    pages = max(1, math.ceil(known.count() / ITEMS_AT_ONCE))
    page = F.pmod(F.xxhash64("row.id"), F.lit(pages)).cast("int").alias("page")
    pages = materialize(known.groupBy(page).agg(F.collect_list("row").alias("items")))

    def kind(df: DataFrame, number: int):
        return df.select(F.lit(number).alias("kind"), "items")

    opening = kind(users.sparkSession.range(1, numPartitions=1).select(F.lit(None).cast(pages.schema["items"].dataType).alias("items")), USER)
    parts = []
    for part in range(item_blocks):
        streamed = [opening]
        if learn:
            streamed.append(kind(pages, READ_ITEM))
        if score:
            streamed.append(kind(pages.where(F.pmod("page", F.lit(item_blocks)) == part), ITEM))
        stream = reduce(DataFrame.unionByName, streamed).coalesce(1)
        met = stream.join(people.hint("shuffle_replicate_nl"), (F.col("kind") == USER) | F.col("first"))
        parts.append(met.select("kind", F.explode(F.when(F.col("kind") == USER, F.array("user")).otherwise(F.col("items"))).alias("row")))
    return reduce(DataFrame.unionByName, parts).select("kind", "row.*")


def blocked_top_n(
    users: DataFrame,
    items: DataFrame,
    dim: int,
    n: int,
    user_blocks: int | None = None,
    item_blocks: int | None = None,
    column_weights: np.ndarray | None = None,
) -> DataFrame:
    """Each user's ``n`` best items by dot product, as ``(user_id, rank, article_id, score)``.

    ``users`` holds ``user_id, indices, values`` and optionally ``seen``
    (item ids to leave out); ``items`` holds ``article_id, indices, values``.
    Users with ``seen`` and ``times`` instead of a vector get the mean of the items
    they saw, each counted that many times. With ``column_weights``, item vectors
    are scaled by them and then to unit length.
    The number of user blocks defaults to one derived from the row count.
    """
    parallelism = users.sparkSession.sparkContext.defaultParallelism
    user_blocks = user_blocks or block_counts(users.count(), dim, parallelism)
    learn = "values" not in users.columns
    dealt = _in_blocks(users, items, int(dim), learn, True, int(user_blocks), int(item_blocks or 1))
    read_items = items.where("article_id IS NOT NULL").count() if learn else 0
    return top_n_per_user(dealt.mapInArrow(_blocks(int(dim), int(n), column_weights, read_items), SCORE_SCHEMA), n)


def blocked_means(users: DataFrame, items: DataFrame, dim: int, column_weights: np.ndarray | None = None) -> DataFrame:
    """``(user_id, indices, values, seen)``: the mean vector of the items each user saw.

    ``users`` holds ``user_id, seen, times``; the rest is as in ``blocked_top_n``."""
    parallelism = users.sparkSession.sparkContext.defaultParallelism
    dealt = _in_blocks(users, items, int(dim), True, False, block_counts(users.count(), dim, parallelism), 1)
    read_items = items.where("article_id IS NOT NULL").count()
    return dealt.mapInArrow(_blocks(int(dim), None, column_weights, read_items), MEAN_SCHEMA)
