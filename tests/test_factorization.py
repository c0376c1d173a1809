"""Factorization: one hand-checked SGD step, training invariants and resume."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from tidings.operators import factorization as mf


def test_one_sgd_step_uses_the_new_reader_vector(spark):
    pairs = spark.createDataFrame([(1, 2)], "user_id bigint, article_id bigint")
    start = spark.createDataFrame(
        [("user", 1, [0.1, 0.2]), ("article", 2, [0.3, 0.4])], "side string, id bigint, features array<double>"
    )
    work = tempfile.mkdtemp(prefix="sgd-")
    # Store the start vectors as a finished pass 0, so the run resumes from them.
    start.select("side", "id", "features", F.lit(None).cast("double").alias("sse"), F.lit(None).cast("long").alias("pairs")).write.mode(
        "overwrite"
    ).parquet(f"{work}/{mf.run_name(pairs, 2, 0.1, 0.2, 1, 1)}/pass=0")
    factors, errors = mf.sgd_factors(pairs, work, n_factors=2, n_iterations=2, blocks=1)
    got = {r.side: r.features for r in factors.collect()}
    # pass 0 was taken as done, so one more pass ran from the given vectors
    assert got["user"] == pytest.approx([0.1247, 0.2316], abs=1e-6)
    assert got["article"] == pytest.approx([0.305098, 0.412612], abs=1e-6)
    mse = {r["pass"]: r.mse for r in errors.collect()}
    assert mse[1] == pytest.approx(0.7921, abs=1e-9)


def test_other_pairs_in_the_same_folder_are_trained_anew(spark):
    work = tempfile.mkdtemp(prefix="sgd-")
    for reader in (1, 2):
        pairs = spark.createDataFrame([(reader, 9)], "user_id bigint, article_id bigint")
        factors, _ = mf.sgd_factors(pairs, work, n_factors=2, n_iterations=1)
        assert [r.id for r in factors.where("side = 'user'").collect()] == [reader]


def test_half_written_pass_is_repeated(spark):
    work = tempfile.mkdtemp(prefix="sgd-")
    pairs = spark.createDataFrame([(1, 9)], "user_id bigint, article_id bigint")
    broken = f"{work}/{mf.run_name(pairs, 2, 0.1, 0.2, 1, 1)}/pass=0/_temporary/0"
    os.makedirs(broken)
    factors, errors = mf.sgd_factors(pairs, work, n_factors=2, n_iterations=1)
    assert factors.count() == 2 and errors.count() == 1


def test_each_pass_visits_every_pair_once(spark):
    pairs = spark.range(200).selectExpr("id % 17 AS user_id", "id % 23 AS article_id").distinct()
    work = tempfile.mkdtemp(prefix="sgd-")
    mf.sgd_factors(pairs, work, n_factors=2, n_iterations=2, blocks=5)
    written = spark.read.parquet(f"{work}/*/pass=*").where("side = 'error'")
    assert written.agg(F.sum("pairs")).first()[0] == 2 * pairs.count()


def test_what_a_pass_moves_grows_no_faster_than_the_pairs():
    # Every article moves once for each block.
    assert mf.default_blocks(40_000_000) == mf.default_blocks(400_000_000) <= 24
