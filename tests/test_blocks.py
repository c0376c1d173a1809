"""The blocked scorer gives the same lists for every number of blocks."""

import itertools

import numpy as np
import pyarrow as pa
import pytest

from tidings.operators import blocks


@pytest.mark.parametrize("counts", [(1, 1), (3, 1), (4, 7), (None, None)])
def test_lists_do_not_depend_on_the_blocks(spark, monkeypatch, counts):
    monkeypatch.setattr(blocks, "AT_ONCE", 16)
    rng = np.random.default_rng(2)
    users, items = rng.integers(0, 4, (70, 6)).astype(float), rng.integers(0, 4, (90, 6)).astype(float)
    seen = [sorted(map(int, rng.choice(90, 5, replace=False))) if i % 7 else None for i in range(70)]
    every = list(range(6))
    left = spark.createDataFrame(
        [(i, every, u.tolist(), s) for i, (u, s) in enumerate(zip(users, seen))],
        "user_id bigint, indices array<int>, values array<double>, seen array<bigint>",
    )
    right = spark.createDataFrame([(i, every, v.tolist()) for i, v in enumerate(items)], "article_id bigint, indices array<int>, values array<double>")
    wanted = []
    for i, scores in enumerate(users @ items.T):
        unseen = [a for a in range(90) if a not in (seen[i] or [])]
        wanted += [(i, r, a) for r, a in enumerate(sorted(unseen, key=lambda a: (-scores[a], a))[:10], 1)]
    found = blocks.blocked_top_n(left, right, 6, 10, *counts).collect()
    assert sorted((r.user_id, r.rank, r.article_id) for r in found) == wanted


@pytest.mark.parametrize("counts", [(1, 1), (3, 1), (2, 3), (None, None)])
def test_readers_without_vectors_get_the_mean_of_their_items(spark, monkeypatch, counts):
    monkeypatch.setattr(blocks, "AT_ONCE", 16)
    monkeypatch.setattr(blocks, "ITEMS_AT_ONCE", 32)
    rng = np.random.default_rng(5)
    terms, weights = rng.integers(0, 3, (90, 6)), rng.random(6) + 0.5
    terms[40:60] = terms[3]  # equal items: ties go to the lower id
    terms[7] = 0  # an item without terms counts in the mean
    seen = [sorted(map(int, rng.choice(90, 5, replace=False))) for _ in range(70)] + [[7]]
    times = rng.integers(1, 4, (71, 5)).tolist()[:70] + [[2]]
    left = spark.createDataFrame(list(zip(range(71), seen, times)), "user_id bigint, seen array<bigint>, times array<bigint>")
    every = list(range(6))
    right = spark.createDataFrame([(i, every, v.tolist()) for i, v in enumerate(terms)], "article_id bigint, indices array<int>, values array<int>")
    vectors = terms * weights / np.maximum(np.linalg.norm(terms * weights, axis=1, keepdims=True), 1e-12)
    wanted = []
    for i, (items, count) in enumerate(zip(seen, times)):
        scores = np.round(vectors @ np.average(vectors[items], axis=0, weights=count), 9)
        unseen = [a for a in range(90) if a not in items]
        wanted += [(i, r, a) for r, a in enumerate(sorted(unseen, key=lambda a: (-scores[a], a))[:10], 1)]
    found = blocks.blocked_top_n(left, right, 6, 10, *counts, column_weights=weights).collect()
    assert sorted((r.user_id, r.rank, r.article_id) for r in found) == wanted


def test_more_items_bring_no_more_copies_of_users(spark):
    users = spark.range(50).selectExpr("id AS user_id", "array(0) AS indices", "array(1D) AS values")
    for n_items in (10, 40_000):
        items = spark.range(n_items).selectExpr("id AS article_id", "array(0) AS indices", "array(double(id % 9)) AS values")
        shuffled = blocks.blocked_top_n(users, items, 1, 2)
        assert [r.score for r in shuffled.where("user_id = 7 AND rank = 1").collect()] == [min(n_items - 1, 8)]
        dealt = blocks._in_blocks(users, items, 1, False, True, blocks.block_counts(50, 1, 4), 1)
        assert dealt.where(dealt.kind == blocks.USER).count() == 50


def test_items_are_not_shuffled_or_sorted_for_each_block(spark, capsys):
    users = spark.range(50).selectExpr("id AS user_id", "array(id) AS seen", "array(1L) AS times")
    items = spark.range(60).selectExpr("id AS article_id", "array(0) AS indices", "array(1) AS values")
    dealt = blocks._in_blocks(users, items, 1, True, True, 5, 1)
    assert dealt.rdd.getNumPartitions() == 5
    assert dealt.where(dealt.kind == blocks.ITEM).count() == 5 * 60
    dealt.explain()
    plan = capsys.readouterr().out
    assert "CartesianProduct" in plan and "Exchange" not in plan and "Sort" not in plan


def test_rows_may_come_in_any_order():
    def rows(kind, ids, **lists):
        columns = {"kind": [kind] * len(ids), "id": ids} | {c: lists.get(c, [None] * len(ids)) for c in ("indices", "values", "seen", "times")}
        types = {"kind": pa.int32(), "id": pa.int64(), "indices": pa.list_(pa.int16()), "values": pa.list_(pa.int32())}
        return pa.record_batch([pa.array(v, types.get(c, pa.list_(pa.int64()))) for c, v in columns.items()], list(columns))

    vectors = {"indices": [[0], [1], [0]], "values": [[1], [1], [1]]}
    parts = [rows(blocks.USER, [7], seen=[[1]], times=[[1]]), rows(blocks.READ_ITEM, [1, 2, 3], **vectors), rows(blocks.ITEM, [1, 2, 3], **vectors)]
    for order in itertools.permutations(parts):
        found = [r for b in blocks._blocks(2, 5, None, 3)(iter(order)) for r in b.to_pylist()]
        assert [(r["article_id"], r["score"]) for r in found] == [(3, 1.0), (2, 0.0)]
