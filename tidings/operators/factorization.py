"""Matrix factorization of the binary click matrix over observed pairs.

The objective is ``sum((r - p_u . q_a)^2) + reg * (|p_u|^2 + |q_a|^2)`` over the
observed pairs only (every rating is 1; no biases, no negatives). Two solvers:

* ``als_factors``: MLlib alternating least squares. It scales the penalty by
  each vector's pair count, which keeps the same minimiser family.
* ``sgd_factors``: the per-pair gradient rule (step the reader vector, then the
  article vector with the new reader vector), distributed as stratified block
  SGD: readers and articles are hashed into ``B`` blocks each; in each of the
  ``B`` sub-steps of a pass, ``B`` tasks each own one reader block and one
  article block that no other task touches, so their sequential updates never
  conflict. Readers' vectors and pairs stay in their partition for the whole pass;
  only the article blocks, which are fewer, move on to the next task. Every pass is
  written to a folder, so a stopped run resumes from the last finished pass.
"""

from __future__ import annotations

import hashlib
import math
import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel, cloudpickle
from pyspark.ml.recommendation import ALS
from pyspark.rdd import RDD
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidings.functions import sigmoid
from tidings.operators.blocks import blocked_top_n, dense_rows
from tidings.session import checkpoint_root, materialize

# The Arrow batch functions below run in executor Python workers, which need
# not have this package installed: ship them by value with the task.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

FACTOR_SCHEMA = T.StructType(
    [
        T.StructField("side", T.StringType()),
        T.StructField("id", T.LongType()),
        T.StructField("features", T.ArrayType(T.DoubleType())),
        T.StructField("sse", T.DoubleType()),
        T.StructField("pairs", T.LongType()),
    ]
)


def training_pairs(clicks: DataFrame) -> DataFrame:
    """Distinct ``(user_id, article_id)`` pairs rated 1.0."""
    return clicks.select("user_id", "article_id").distinct().withColumn("rating", F.lit(1.0))


def dense_numbers(ids: DataFrame) -> DataFrame:
    """``id, number``: the distinct ids numbered 0, 1, … in ascending order.

    Spark sorts the ids in parts; each part's numbers start where the one before it
    ends. Only the parts' sizes, one row each, are summed in one place."""
    local = F.monotonically_increasing_id()
    rows = materialize(ids.distinct().sort("id").select("id", local.alias("place")))
    part = F.shiftright("place", 33)
    sizes = rows.groupBy(part.alias("part")).agg(F.count("*").alias("size"))
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    begins = sizes.select("part", F.coalesce(F.sum("size").over(earlier), F.lit(0)).alias("begin"))
    return rows.withColumn("part", part).join(F.broadcast(begins), "part").select(
        "id", (F.col("begin") + F.col("place").bitwiseAND(2**33 - 1)).cast("int").alias("number")
    )


def als_factors(
    pairs: DataFrame, n_factors: int = 20, n_iterations: int = 10, regularization: float = 0.2, seed: int = 1
) -> DataFrame:
    """``(side, id, features)`` from MLlib ALS.

    ALS takes ids of 32 bits only, so readers and articles are numbered for it."""
    pairs = materialize(pairs)
    readers = dense_numbers(pairs.select(F.col("user_id").alias("id")))
    articles = dense_numbers(pairs.select(F.col("article_id").alias("id")))
    numbered = (
        pairs.join(readers.toDF("user_id", "reader"), "user_id")
        .join(articles.toDF("article_id", "article"), "article_id")
        .select("reader", "article", "rating")
    )
    als = ALS(
        rank=n_factors,
        maxIter=n_iterations,
        regParam=regularization,
        implicitPrefs=False,
        userCol="reader",
        itemCol="article",
        ratingCol="rating",
        seed=seed,
        coldStartStrategy="drop",
    )
    model = als.fit(numbered)
    sides = (("user", model.userFactors, readers), ("article", model.itemFactors, articles))
    users, items = (
        factors.select(F.col("id").alias("number"), F.col("features").cast("array<double>"))
        .join(ids, "number")
        .select(F.lit(side).alias("side"), "id", "features")
        for side, factors, ids in sides
    )
    return users.unionByName(items)


def initial_factors(pairs: DataFrame, n_factors: int = 20, seed: int = 1) -> DataFrame:
    """Normal(0, 1/n_factors) start values from a Box–Muller transform of hashes
    of (seed, side, id, index): repeatable and independent of partitioning."""
    users = pairs.select(F.lit("user").alias("side"), F.col("user_id").alias("id")).distinct()
    items = pairs.select(F.lit("article").alias("side"), F.col("article_id").alias("id")).distinct()
    scale = float(2**52)
    mask = F.lit(2**52 - 1).cast("long")

    def uniform(i, salt):
        h = F.xxhash64(F.lit(int(seed)), F.col("side"), F.col("id"), i, F.lit(salt))
        return (h.bitwiseAND(mask).cast("double") + F.lit(0.5)) / F.lit(scale)

    def normal(i):
        return F.sqrt(F.lit(-2.0) * F.log(uniform(i, 0))) * F.cos(F.lit(2.0 * math.pi) * uniform(i, 1))

    values = F.transform(F.sequence(F.lit(0), F.lit(n_factors - 1)), lambda i: normal(i) / F.lit(float(n_factors)))
    return users.unionByName(items).select("side", "id", values.alias("features"))


PACKED = "block int, side string, part int, ids binary, values binary"


def _pack(table: pa.Table) -> pa.Table:
    """One row for a block: its ids, ascending, and their vectors or (for pairs) articles."""
    table = table.sort_by([("id", "ascending"), *([("article", "ascending")] if "article" in table.column_names else [])])
    values = table.column("article") if "article" in table.column_names else table.column("features").combine_chunks().flatten()
    row = {name: table.column(name)[:1] for name in ("block", "side", "part")}
    packed = {"ids": [table.column("id").to_numpy().tobytes()], "values": [values.to_numpy().tobytes()]}
    return pa.table(row | {k: pa.array(v, pa.binary()) for k, v in packed.items()})


def _home(block: int) -> int:
    return block


def _dealt(rows: DataFrame, blocks: int) -> RDD:
    """``(block, (side, part, ids, values))``, each block in the partition of its number."""
    packed = rows.groupBy("block", "side", "part").applyInArrow(_pack, PACKED)

    def arrays(row):
        values = np.frombuffer(row["values"], np.int64 if row["side"] == "pairs" else np.float64)
        return row["block"], (row["side"], row["part"], np.frombuffer(row["ids"], np.int64), values)

    return packed.rdd.map(arrays).partitionBy(blocks, _home)


def _sgd_step(step: int, blocks: int, learning_rate: float, regularization: float):
    """Visit the pairs between a partition's readers and the articles that are there now."""

    def run(rows: Iterator) -> Iterator:
        held = {}
        for block, (side, part, ids, values) in rows:
            if side != "pairs" or part == step:
                held[side] = (block, ids, values)
        sse, count = held["error"][2] if "error" in held else (0.0, 0.0)
        vectors = {side: held[side][2].reshape(len(held[side][1]), -1).copy() for side in ("user", "article") if side in held}
        if "pairs" in held:
            _, readers, articles = held["pairs"]
            p_rows = np.searchsorted(held["user"][1], readers).tolist()
            q_rows = np.searchsorted(held["article"][1], articles).tolist()
            users, items, kept = vectors["user"], vectors["article"], 1.0 - learning_rate * regularization
            for u, a in zip(p_rows, q_rows):
                p, q = users[u], items[a]
                e = 1.0 - float(p.dot(q))
                sse += e * e
                p *= kept
                p += (learning_rate * e) * q
                q *= kept
                q += (learning_rate * e) * p
            count += len(p_rows)
            block = held["pairs"][0]
            yield block, ("error", 0, np.array([block]), np.array([sse, count]))
        elif "error" in held:
            yield held["error"][0], ("error", 0, *held["error"][1:])
        for side, matrix in vectors.items():
            yield held[side][0], (side, 0, held[side][1], matrix.ravel())

    return run


def _factor_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Packed blocks as rows of ``FACTOR_SCHEMA``."""
    names = FACTOR_SCHEMA.names
    for batch in batches:
        for row in batch.to_pylist():
            ids, values = np.frombuffer(row["ids"], np.int64), np.frombuffer(row["values"], np.float64)
            if row["side"] == "error":
                columns = [["error"], ids, pa.nulls(1, pa.list_(pa.float64())), values[:1], values[1:].astype(np.int64)]
            else:
                ends = np.arange(len(ids) + 1, dtype=np.int32) * (len(values) // len(ids))
                features = pa.ListArray.from_arrays(ends, pa.array(values))
                columns = [[row["side"]] * len(ids), ids, features, pa.nulls(len(ids), pa.float64()), pa.nulls(len(ids), pa.int64())]
            yield pa.RecordBatch.from_arrays([c if isinstance(c, pa.Array) else pa.array(c) for c in columns], names)


def default_blocks(n_pairs: int, pairs_per_task: int = 50_000, most: int = 24) -> int:
    """Enough blocks that one task of a sub-step holds about ``pairs_per_task`` pairs, up to
    ``most``: articles move once for each block, so with more blocks for more pairs, what
    moves would grow faster than the pairs. The number follows the data alone, so that any
    cluster visits the pairs in the same order."""
    return max(1, min(most, math.ceil(math.sqrt(n_pairs / pairs_per_task))))


def _read_pass(spark, path: str) -> DataFrame | None:
    """A pass that was written to its end, else None."""
    marker = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{path}/_SUCCESS")
    if not marker.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(marker):
        return None
    return spark.read.schema(FACTOR_SCHEMA).parquet(path)


def run_name(pairs: DataFrame, *settings) -> str:
    """Differs when the pairs or the settings do."""
    part = F.pmod(F.xxhash64("user_id", "article_id"), F.lit(2**31))
    rows, total = pairs.agg(F.count("*"), F.sum(part)).first()
    return hashlib.sha256(repr((rows, total, settings)).encode()).hexdigest()[:16]


def sgd_factors(
    pairs: DataFrame,
    work_dir: str,
    n_factors: int = 20,
    n_iterations: int = 10,
    learning_rate: float = 0.1,
    regularization: float = 0.2,
    seed: int = 1,
    blocks: int | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Train by stratified block SGD; returns ``(factors, errors)``.

    ``factors`` is ``(side, id, features)``; ``errors`` is ``(pass, mse)`` with the
    mean of the squared errors taken before each update. Passes are written below
    ``work_dir``, in a folder named for the pairs and settings; a rerun with the same
    ones continues after the last finished pass.
    """
    spark = pairs.sparkSession
    checkpoint_root(spark)
    pairs = pairs.select("user_id", "article_id").checkpoint()
    if blocks is None:
        blocks = default_blocks(pairs.count())
    work_dir = f"{work_dir}/{run_name(pairs, n_factors, learning_rate, regularization, seed, int(blocks))}"
    blocks = int(blocks)

    def block_of(column: str):
        return F.pmod(F.xxhash64(F.lit(int(seed)), column), F.lit(blocks)).cast("int")

    stratum = F.pmod(block_of("article_id") - block_of("user_id"), F.lit(blocks)).alias("part")
    own = pairs.select(block_of("user_id").alias("block"), F.lit("pairs").alias("side"), stratum, F.col("user_id").alias("id"), F.col("article_id").alias("article"))
    own = _dealt(own, blocks).persist(StorageLevel.MEMORY_AND_DISK)

    done = -1
    factors = None
    for p in range(n_iterations - 1, -1, -1):
        found = _read_pass(spark, f"{work_dir}/pass={p}")
        if found is not None:
            done, factors = p, found.where(F.col("side") != "error").select("side", "id", "features")
            break
    if factors is None:
        factors = initial_factors(pairs, n_factors, seed).checkpoint()

    for p in range(done + 1, n_iterations):
        state = _dealt(factors.select(block_of("id").alias("block"), "side", F.lit(0).alias("part"), "id", "features"), blocks)
        steps = []
        for s in range(blocks):
            if steps:
                # Article blocks go on to the readers before; everything else stays.
                moving = state.filter(lambda row: row[1][0] == "article").map(lambda row: ((row[0] - 1) % blocks, row[1]))
                state = spark.sparkContext.union([state.filter(lambda row: row[1][0] != "article"), moving.partitionBy(blocks, _home)])
            step = _sgd_step(s, blocks, float(learning_rate), float(regularization))
            state = spark.sparkContext.union([own, state]).mapPartitions(step, preservesPartitioning=True)
            steps.append(state.persist(StorageLevel.MEMORY_AND_DISK))
        packed = state.map(lambda row: (row[0], row[1][0], row[1][1], row[1][2].tobytes(), row[1][3].tobytes()))
        written = spark.createDataFrame(packed, PACKED, verifySchema=False).mapInArrow(_factor_rows, FACTOR_SCHEMA)
        written.write.mode("overwrite").parquet(f"{work_dir}/pass={p}")
        for step in steps:
            step.unpersist()
        factors = (
            spark.read.schema(FACTOR_SCHEMA)
            .parquet(f"{work_dir}/pass={p}")
            .where(F.col("side") != "error")
            .select("side", "id", "features")
        )
    own.unpersist()

    with_pass = T.StructType(FACTOR_SCHEMA.fields + [T.StructField("pass", T.IntegerType())])
    history = spark.read.schema(with_pass).parquet(work_dir)
    errors = (
        history.where(F.col("side") == "error")
        .groupBy("pass")
        .agg((F.sum("sse") / F.sum("pairs")).alias("mse"))
    )
    return factors, errors


def training_error(pairs: DataFrame, factors: DataFrame) -> DataFrame:
    """One row: mean squared error ``(1 - p.q)^2`` over the pairs."""
    users = factors.where(F.col("side") == "user").select(F.col("id").alias("user_id"), F.col("features").alias("p"))
    items = factors.where(F.col("side") == "article").select(F.col("id").alias("article_id"), F.col("features").alias("q"))
    dots = pairs.join(users, "user_id").join(items, "article_id").select(
        F.aggregate(F.zip_with("p", "q", lambda x, y: x * y), F.lit(0.0), lambda a, x: a + x).alias("d")
    )
    return dots.agg(F.avg(F.pow(F.lit(1.0) - F.col("d"), 2)).alias("mse"))


def recommend_from_factors(
    factors: DataFrame, n: int = 10, users: DataFrame | None = None, dim: int | None = None
) -> DataFrame:
    """Each user's ``n`` best articles by ``sigmoid(p.q)`` over all factor articles
    (clicked ones included): ``(user_id, rank, article_id, score)``."""
    user_rows = factors.where(F.col("side") == "user").select(F.col("id").alias("user_id"), "features")
    if users is not None:
        user_rows = user_rows.join(users.select("user_id"), "user_id", "left_semi")
    item_rows = factors.where(F.col("side") == "article").select(F.col("id").alias("article_id"), "features")
    if dim is None:
        dim = factors.select(F.max(F.size("features")).alias("d")).first()["d"] or 0
    ranked = blocked_top_n(
        dense_rows(user_rows, "user_id", "features"), dense_rows(item_rows, "article_id", "features"), int(dim), n
    )
    return ranked.withColumn("score", sigmoid(F.col("score")))
