"""User-based nearest neighbours on binary click vectors.

Similarity of readers ``u`` and ``v`` is the cosine of their click sets,
``c / sqrt(n_u * n_v)`` with ``c`` shared and ``n`` clicked distinct articles,
computed as ``sqrt(c*c / (n_u*n_v))`` so that equal fractions give equal doubles.

The naive plan joins the click table with itself on the article, which emits
``sum(readers(a)^2)`` rows; one popular article read by a third of all readers
alone makes that quadratic in the data. The plan here is exact and avoids it:

* ``sqrt(min(n)/max(n))`` bounds the similarity, so a click counts only if some
  other reader of the article has clicked enough articles to be similar.
* Articles with few readers ("cold") bring each unordered pair of readers together
  once per shared article. These meetings are by far the most there is, so they are
  never moved: readers are dealt into blocks, and the task of a block reads all
  articles' reader lists, counts its readers' meetings and returns only pairs that
  can still reach the threshold with the hot articles both have read.
* Readers who share only "hot" articles meet at the rarest one they share. All
  articles lie in one order, rarest first, so what else they share lies behind
  that one: the similarity depends on the other reader only through the clicks
  behind it and ``n``. Readers of a hot article with the same clicks behind it
  form a group, and groups are compared instead of readers. A group's ``k + 1``
  readers with the fewest clicks stand for all of it in neighbourhoods, and one
  list of ``k + 1`` candidates serves every member.
* The prefix rule leaves out articles so late in a reader's order that too few
  clicks lie behind them to reach the threshold.

Groups of one article are compared in blocks of ``GROUPS``, so no task gets more
pairs than a fixed number, however popular the article is.
"""

from __future__ import annotations

import math
import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidings.functions import rounded
from tidings.operators.blocks import _lists
from tidings.operators.factorization import dense_numbers
from tidings.operators.joins import broadcast_if_small
from tidings.operators.ranking import top_n_per_user
from tidings.session import materialize, spread

# The Arrow batch functions below run in executor Python workers, which need
# not have this package installed: ship them by value with the task.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

MEETINGS = 8_000_000  # meetings of two readers at a cold article, counted in one task
FEW_MEETINGS = 250_000  # not worth a task of their own
GROUPS = 500  # groups of a hot article compared with as many others at once
MEMBERS = 1000  # readers of one kind paired with as many others at once
PROFILES = 200_000  # readers whose hot articles are sent to every task, at most


def _similarity(c: Column, n_u: Column, n_v: Column) -> Column:
    return F.sqrt((c * c).cast("double") / (n_u * n_v).cast("double"))


def comparable_clicks(interactions: DataFrame, threshold: float) -> DataFrame:
    """``user_id, article_id, n`` for the clicks on articles that some other reader with
    more than ``threshold ** 2 * n`` clicks has read; nobody else can be similar."""
    sizes = interactions.groupBy("user_id").agg(F.count("*").alias("n"))
    clicks = materialize(interactions.join(sizes, "user_id").select("user_id", "article_id", "n"))
    most = materialize(clicks.groupBy("article_id").agg(F.max(F.struct("n", "user_id")).alias("most")))
    beside = clicks.join(broadcast_if_small(most), "article_id").filter("user_id != most.user_id")
    next_most = materialize(beside.groupBy("article_id").agg(F.max("n").alias("next")))
    largest = most.join(next_most, "article_id")
    other = F.when(F.col("user_id") == F.col("most.user_id"), F.col("next")).otherwise(F.col("most.n"))
    return (
        clicks.join(broadcast_if_small(largest), "article_id")
        .filter(other > threshold * threshold * F.col("n"))
        .select("user_id", "article_id", "n")
    )


class ClickSets:
    """Comparable clicks, split into ``cold`` ones (``user_id, article_id``) and the list
    of ``hot`` articles in ``readers`` (``user_id, n, hot``), rarest article first."""

    def __init__(self, interactions: DataFrame, threshold: float, hot_readers: int):
        if threshold < 0:
            raise ValueError("threshold must be non-negative")
        clicks = materialize(comparable_clicks(interactions.select("user_id", "article_id"), threshold))
        popular = clicks.groupBy("article_id").agg(F.count("*").alias("readers")).filter(F.col("readers") > int(hot_readers))
        flagged = clicks.join(broadcast_if_small(materialize(popular)), "article_id", "left")
        place = F.when(F.col("readers").isNotNull(), F.struct("readers", "article_id"))
        listed = F.transform(F.array_sort(F.collect_list(place)), lambda a: a["article_id"])
        self.threshold = float(threshold)
        self.readers = materialize(flagged.groupBy("user_id").agg(F.first("n").alias("n"), listed.alias("hot")))
        self.cold = flagged.filter("readers IS NULL").select("user_id", "article_id")


def _meetings(bound: float, blocks: int):
    """A function over all cold articles' reader lists, lightest reader first: how many
    articles each reader of one block shares with those behind them, for pairs that can pass."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs, needed = [np.empty(0, np.int64)], [np.empty(0, np.int32)]
        for batch in batches:
            if not batch.num_rows:
                continue
            lengths, number = _lists(batch.column("number"))
            n, mark, more = (_lists(batch.column(c))[1] for c in ("n", "mark", "more"))
            target = batch.column("target").flatten().to_numpy(zero_copy_only=False)
            own = np.flatnonzero(number % blocks == batch.column("block")[0].as_py())
            ends = np.cumsum(lengths)
            behind = ends[np.searchsorted(ends, own, "right")] - own - 1
            u = np.repeat(own, behind)
            v = u + 1 + np.arange(len(u)) - np.repeat(np.cumsum(behind) - behind, behind)
            comparable = (n[u] > bound * n[v]) & (target[u] | target[v])
            u, v = u[comparable], v[comparable]
            # Hot articles that both have read share a bit, but for those that had none left.
            hot = np.bitwise_count(mark[u] & mark[v]) + np.minimum(more[u], more[v])
            least = np.sqrt(bound * n[u] * n[v]) * (1 - 1e-9)
            pairs.append(number[u].astype(np.int64) << 32 | number[v])
            needed.append((np.floor(least) + 1 - hot).astype(np.int32))
        pairs, needed = np.concatenate(pairs), np.concatenate(needed)
        order = np.argsort(pairs)
        pairs = pairs[order]
        first = np.flatnonzero(np.diff(pairs, prepend=-1))
        shared = np.diff(first, append=len(pairs))
        passing = shared >= needed[order[first]]
        pairs, shared = pairs[first[passing]], shared[passing]
        columns = [pa.array(pairs >> 32), pa.array(pairs & (2**32 - 1)), pa.array(shared)]
        yield from pa.Table.from_arrays(columns, ["u_id", "v_id", "shared"]).to_batches(max_chunksize=100_000)

    return run


def cold_pairs(sets: ClickSets, targets: DataFrame | None = None) -> DataFrame:
    """``u, v, similarity`` above the threshold for every ordered pair that shares a cold
    article; with ``targets`` (``user_id``), only pairs whose ``u`` is one of them."""
    readers, bound = sets.readers, sets.threshold * sets.threshold
    if targets is not None:
        readers = readers.join(targets.select("user_id", F.lit(True).alias("target")), "user_id", "left")
    readers = readers.withColumn("target", F.coalesce("target", F.lit(False)) if targets is not None else F.lit(True))
    numbers = dense_numbers(readers.select(F.col("user_id").alias("id"))).withColumnRenamed("id", "user_id")
    bit = F.transform("hot", lambda a: F.call_function("shiftleft", F.lit(1).cast("long"), F.pmod(F.xxhash64(a), F.lit(64)).cast("int")))
    mark = F.aggregate(bit, F.lit(0).cast("long"), lambda held, b: held.bitwiseOR(b))
    facts = F.struct("n", "number", "user_id", "target", mark.alias("mark"), (F.size("hot") - F.bit_count(mark)).alias("more"))
    people = materialize(readers.join(numbers, "user_id").select("user_id", "number", facts.alias("reader")))
    u, v = F.col("u"), F.col("v")

    known = broadcast_if_small(people.select("user_id", "reader"))
    columns = [F.col(f"all.{c}").cast(kind).alias(c) for c, kind in
               (("number", "array<int>"), ("n", "array<int>"), ("mark", "array<long>"), ("more", "array<int>"), ("target", "array<boolean>"))]
    lists = materialize(
        spread(sets.cold.join(known, "user_id").select("article_id", "reader"), "article_id")
        .groupBy("article_id").agg(F.array_sort(F.collect_list("reader")).alias("all"))
        .filter(F.size("all") > 1).select(*columns)
    )
    size = F.size("number").cast("long")
    met = lists.agg(F.coalesce(F.sum(size * (size - 1) / 2), F.lit(0.0))).first()[0]
    session = people.sparkSession
    blocks = max(1, math.ceil(met / MEETINGS), min(session.sparkContext.defaultParallelism, math.ceil(met / FEW_MEETINGS)))
    dealt = session.range(blocks, numPartitions=blocks).select(F.col("id").alias("block"))
    counts = lists.coalesce(1).crossJoin(dealt.hint("shuffle_replicate_nl")).mapInArrow(
        _meetings(bound, blocks), "u_id bigint, v_id bigint, shared bigint"
    )
    numbered = broadcast_if_small(people.select(F.col("number").cast("long"), F.struct("reader.n", "reader.user_id", "reader.target")))
    counts = materialize(counts).join(numbered.toDF("u_id", "u"), "u_id").join(numbered.toDF("v_id", "v"), "v_id").select("u", "v", "shared")
    lists = broadcast_if_small(readers.select("user_id", "hot"), PROFILES)
    exact = (
        counts.join(lists.toDF("_u", "hot_u"), u["user_id"] == F.col("_u"))
        .join(lists.toDF("_v", "hot_v"), v["user_id"] == F.col("_v"))
        .select("u", "v", _similarity(F.col("shared") + F.size(F.array_intersect("hot_u", "hot_v")), u["n"], v["n"]).alias("similarity"))
    )
    passing = materialize(exact.filter(F.col("similarity") > sets.threshold))
    one_way = passing.filter(u["target"]).select(u["user_id"].alias("u"), v["user_id"].alias("v"), "similarity")
    return one_way.unionByName(passing.filter(v["target"]).select(v["user_id"].alias("u"), u["user_id"].alias("v"), "similarity"))


def _in_blocks(groups: DataFrame, size: int) -> tuple[DataFrame, DataFrame]:
    """``groups`` twice, as ``l`` and ``r``, with the keys ``article_id, i, j`` under which
    each two groups of an article meet exactly once, at most ``size * size`` per key."""
    blocks = groups.groupBy("article_id").agg(F.ceil(F.count("*") / size).cast("int").alias("blocks"))
    placed = groups.join(broadcast_if_small(materialize(blocks)), "article_id").select(
        "article_id", F.struct(*(c for c in groups.columns if c != "article_id")).alias("group"),
        F.pmod(F.xxhash64("id"), "blocks").cast("int").alias("own"), F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other"),
    )
    keys = ["article_id", "i", "j"]
    left = placed.select("article_id", F.col("own").alias("i"), F.col("other").alias("j"), F.col("group").alias("l"))
    right = placed.select("article_id", F.col("other").alias("i"), F.col("own").alias("j"), F.col("group").alias("r"))
    return spread(left, *keys), spread(right, *keys)


def hot_candidates(sets: ClickSets, k: int, targets: DataFrame | None = None) -> DataFrame:
    """``u, v, similarity`` with at least those pairs of a ``k`` neighbourhood that share
    only hot articles. A similarity can be too low where the two share rarer articles,
    at which they meet as well."""
    keep, bound = int(k) + 1, sets.threshold * sets.threshold
    left = F.size("hot") - F.col("at")
    entries = (
        sets.readers.select("user_id", "n", "hot", F.posexplode("hot").alias("at", "article_id"))
        .filter(left > bound * F.col("n"))
        .select("user_id", "n", "article_id", F.slice("hot", F.col("at") + 2, F.size("hot")).alias("behind"))
    )
    entries = materialize(entries)
    groups = entries.groupBy("article_id", "behind").agg(F.min(F.struct("n", "user_id")).alias("lightest"))
    groups = materialize(groups.select(F.monotonically_increasing_id().alias("id"), "*"))
    members = entries.join(groups.select("id", "article_id", "behind"), ["article_id", "behind"]).select("id", "user_id", "n")

    one, other = F.col("l"), F.col("r")
    most = 1 + F.least(F.size(one["behind"]), F.size(other["behind"]))
    lightest = bound * one["lightest"]["n"] * other["lightest"]["n"]
    by_left, by_right = _in_blocks(groups, GROUPS)
    # A group matters to another only if fewer than k + 1 have a better first reader.
    first = Window.partitionBy("id").orderBy(F.desc("value"), "user_id")
    useful = (
        by_left.join(by_right, ["article_id", "i", "j"])
        .filter(most * most > lightest)
        .select(one["id"].alias("id"), other["id"].alias("with"), other["lightest"].alias("lightest"),
                (1 + F.size(F.array_intersect(one["behind"], other["behind"]))).cast("long").alias("shared"))
        .select("id", "with", "shared", "lightest.user_id", (F.col("shared") * F.col("shared") / F.col("lightest.n")).alias("value"))
        .withColumn("_r", F.row_number().over(first)).filter(F.col("_r") <= keep)
    )
    by_size = Window.partitionBy("id").orderBy("n", "user_id")
    few = members.withColumn("_r", F.row_number().over(by_size)).filter(F.col("_r") <= keep)
    lists = (
        useful.select("id", "with", "shared")
        .join(few.select(F.col("id").alias("with"), "user_id", "n"), "with")
        .withColumn("value", F.col("shared") * F.col("shared") / F.col("n"))
        .withColumn("_r", F.row_number().over(first)).filter(F.col("_r") <= keep)
        .groupBy("id").agg(F.collect_list(F.struct(F.col("user_id").alias("v"), F.col("n").alias("n_v"), "shared")).alias("list"))
    )
    if targets is not None:
        members = members.join(targets.select("user_id"), "user_id", "left_semi")
    return (
        members.join(broadcast_if_small(materialize(lists), PROFILES), "id")
        .select(F.col("user_id").alias("u"), "n", F.inline("list"))
        .filter("u != v")
        .select("u", "v", _similarity(F.col("shared"), F.col("n"), F.col("n_v")).alias("similarity"))
    )


def hot_pairs(sets: ClickSets) -> DataFrame:
    """``u, v, similarity`` above the threshold by hot articles alone, for every ordered
    pair. Readers with the same hot articles and ``n`` are compared as one."""
    kinds = sets.readers.filter(F.size("hot") > 0).groupBy("hot", "n").agg(F.ceil(F.count("*") / MEMBERS).cast("int").alias("parts"))
    kinds = materialize(kinds.select(F.monotonically_increasing_id().alias("id"), "*"))
    part = F.pmod(F.xxhash64("user_id"), "parts").cast("int")
    members = materialize(sets.readers.join(kinds, ["hot", "n"]).select("id", part.alias("part"), "user_id"))
    placed = kinds.select("*", F.posexplode("hot").alias("at", "article_id"))
    left, right = _in_blocks(placed.withColumn("left", F.size("hot") - F.col("at")).drop("at"), GROUPS)
    one, other = F.col("l"), F.col("r")
    shared, most = F.array_intersect(one["hot"], other["hot"]), F.least(one["left"], other["left"])
    alike = (
        left.join(right, ["article_id", "i", "j"])
        .filter(most * most > sets.threshold * sets.threshold * one["n"] * other["n"])
        .filter(F.element_at(shared, 1) == F.col("article_id"))  # once, at the rarest one
        .select("l", "r", _similarity(F.size(shared).cast("long"), one["n"], other["n"]).alias("similarity"))
        .filter(F.col("similarity") > sets.threshold)
    )
    parts = alike.select(
        one["id"].alias("one"), other["id"].alias("other"), "similarity", other["parts"].alias("parts"),
        F.explode(F.sequence(F.lit(0), one["parts"] - 1)).alias("i"),
    ).select("one", "other", "similarity", "i", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("j"))
    return parts.join(members.toDF("one", "i", "u"), ["one", "i"]).join(members.toDF("other", "j", "v"), ["other", "j"]).filter("u != v").select(
        "u", "v", "similarity"
    )


def user_similarity(interactions: DataFrame, threshold: float = 0.2, hot_readers: int = 256) -> DataFrame:
    """Every ordered pair ``(user_id, neighbor_id)`` with similarity ``> threshold``."""
    sets = ClickSets(interactions, threshold, hot_readers)
    cold = cold_pairs(sets)
    # A pair whose hot overlap alone passes the threshold and that also shares a
    # cold article passes with its exact value too, so it is already in ``cold``.
    pure_hot = hot_pairs(sets).join(cold.select("u", "v"), ["u", "v"], "left_anti")
    return (
        cold.unionByName(pure_hot)
        .select(F.col("u").alias("user_id"), F.col("v").alias("neighbor_id"), "similarity")
    )


def user_neighborhoods(
    interactions: DataFrame, threshold: float = 0.2, k: int = 10, hot_readers: int = 256, users: DataFrame | None = None
) -> DataFrame:
    """Per user the ``k`` most similar users above ``threshold`` (rounded similarity
    descending, lower id first), as ``(user_id, rank, neighbor_id, similarity)``.

    With ``users`` (distinct ``user_id``), only theirs; neighbours come from all."""
    sets = ClickSets(interactions, threshold, hot_readers)
    best = (
        cold_pairs(sets, users).unionByName(hot_candidates(sets, k, users))
        .groupBy("u", "v")
        .agg(F.max("similarity").alias("similarity"))
        .where(F.col("similarity") > F.lit(float(threshold)))
    )
    order = Window.partitionBy("u").orderBy(rounded("similarity").desc(), F.col("v").asc())
    return (
        best.withColumn("rank", F.row_number().over(order).cast("int"))
        .where(F.col("rank") <= int(k))
        .select(F.col("u").alias("user_id"), "rank", F.col("v").alias("neighbor_id"), "similarity")
    )


def neighbor_candidates(neighborhoods: DataFrame, interactions: DataFrame) -> DataFrame:
    """Every article a neighbour clicked, per user; the user's own clicks stay in."""
    clicks = interactions.select(F.col("user_id").alias("neighbor_id"), "article_id")
    return neighborhoods.join(clicks, "neighbor_id").select("user_id", "neighbor_id", "similarity", "article_id")


def knn_mean_scores(candidates: DataFrame) -> DataFrame:
    """Mean similarity of the neighbours who clicked each article, and how many."""
    return candidates.groupBy("user_id", "article_id").agg(
        F.avg("similarity").alias("score"), F.count(F.lit(1)).alias("neighbors")
    )


def graded_ratings(behaviors: DataFrame) -> DataFrame:
    """A graded rating per ``(user_id, article_id)`` click: the greatest scroll
    depth / 100 over the rows whose list holds it, 1.0 when every depth is NULL."""
    rows = behaviors.select(
        "user_id", "scroll_percentage", F.explode(F.array_distinct("article_ids_clicked")).alias("article_id")
    )
    return rows.groupBy("user_id", "article_id").agg(
        F.coalesce(F.max(F.col("scroll_percentage") / 100.0), F.lit(1.0)).alias("rating")
    )


def knn_weighted_scores(candidates: DataFrame, ratings: DataFrame, base: float = 0.5) -> DataFrame:
    """``base + sum(w * (r - base)) / sum(|w|)`` over neighbours who clicked the article."""
    rated = candidates.join(
        ratings.select(F.col("user_id").alias("neighbor_id"), "article_id", "rating"), ["neighbor_id", "article_id"]
    )
    b = F.lit(float(base))
    agg = rated.groupBy("user_id", "article_id").agg(
        F.sum(F.col("similarity") * (F.col("rating") - b)).alias("_num"),
        F.sum(F.abs("similarity")).alias("_den"),
    )
    return agg.select(
        "user_id", "article_id", F.coalesce(b + F.try_divide("_num", "_den"), b).alias("score")
    )


def recommend_knn(
    users: DataFrame,
    interactions: DataFrame,
    n: int = 10,
    threshold: float = 0.2,
    k: int = 10,
    hot_readers: int = 256,
    exclude_seen: bool = False,
) -> DataFrame:
    """Ranked ``(user_id, rank, article_id, score)`` for the given users.

    Neighbours come from all users; only the targets' neighbourhoods are scored.
    """
    interactions = materialize(interactions.select("user_id", "article_id"))
    hoods = user_neighborhoods(interactions, threshold, k, hot_readers, materialize(users.select("user_id").distinct()))
    candidates = neighbor_candidates(hoods, interactions)
    if exclude_seen:
        candidates = candidates.join(interactions.select("user_id", "article_id"), ["user_id", "article_id"], "left_anti")
    return top_n_per_user(knn_mean_scores(candidates), n)
