"""A keyed table under repeated merges: replays, halfway stops and readers in between."""

import os

import pytest
from pyspark.sql import functions as F

from tests.oracle import assert_same
from tidings.plans import basics
from tidings.plans import sql as reference_sql
from tidings.sources.merged import MergedTable

SCHEMA = "k bigint, v bigint"


def summed(rows):
    return rows.groupBy("k").agg(F.sum("v").alias("v"))


def contents(table):
    return sorted((tuple(r) for r in table.read().collect()), key=str)


def test_merges_replays_and_old_states(spark, tmp_path):
    table = MergedTable(spark, str(tmp_path / "t"), ["k"], SCHEMA, summed, buckets=4)
    assert contents(table) == []
    wanted = {}
    for number in range(8):
        rows = [(k, number) for k in range(number, number + 5)]
        for k, v in rows:
            wanted[k] = wanted.get(k, 0) + v
        before = table.read()  # still readable while and after the next merge switches
        old = contents(table)
        table.merge(spark.createDataFrame(rows, SCHEMA), number)
        assert sorted((tuple(r) for r in before.collect()), key=str) == old
        table.merge(spark.createDataFrame(rows, SCHEMA), number)  # a replay
        assert contents(table) == sorted(wanted.items(), key=str)
    assert sorted(p.name for p in (tmp_path / "t" / "versions").glob("*.json")) == ["5.json", "6.json", "7.json"]
    again = MergedTable(spark, str(tmp_path / "t"), ["k"], SCHEMA, summed, buckets=9)  # keeps its 4 buckets
    again.merge(spark.createDataFrame([(1, 100), (None, 1)], SCHEMA))
    assert contents(again) == sorted([(None, 1), *(wanted | {1: wanted[1] + 100}).items()], key=str)


def test_only_touched_buckets_are_written(spark, tmp_path):
    table = MergedTable(spark, str(tmp_path / "t"), ["k"], SCHEMA, buckets=16)
    table.merge(spark.createDataFrame([(k, 0) for k in range(200)], SCHEMA))
    table.merge(spark.createDataFrame([(7, 1)], SCHEMA))
    written = [name for name in os.listdir(tmp_path / "t" / "data" / "version=1") if name.startswith("_bucket")]
    assert len(written) == 1
    assert contents(table) == sorted({k: int(k == 7) for k in range(200)}.items(), key=str)


def test_a_merge_that_stops_halfway_leaves_the_old_table(spark, tmp_path, monkeypatch):
    table = MergedTable(spark, str(tmp_path / "t"), ["k"], SCHEMA, summed)
    table.merge(spark.createDataFrame([(1, 1)], SCHEMA), 0)
    with monkeypatch.context() as stopped:
        stopped.setattr(MergedTable, "_switch", lambda *_: (_ for _ in ()).throw(RuntimeError("stopped")))
        with pytest.raises(RuntimeError):
            table.merge(spark.createDataFrame([(1, 5)], SCHEMA), 1)
    assert contents(table) == [(1, 1)]
    table.merge(spark.createDataFrame([(1, 5)], SCHEMA), 1)
    assert contents(table) == [(1, 6)]


def test_a_second_feed_replaces_older_versions(spark, odd, tmp_path):
    articles = spark.read.parquet(f"{odd}/articles.parquet")
    middle = articles.agg(F.percentile_approx(F.unix_micros(F.col("last_modified_time").cast("timestamp")), 0.5)).first()[0]
    early = F.unix_micros(F.col("last_modified_time").cast("timestamp")) < middle
    for name, part in (("late", ~early), ("early", early)):  # the order of feeds doesn't matter
        articles.filter(part).write.parquet(str(tmp_path / name / "articles.parquet"))
        basics.latest_article_versions(spark, str(tmp_path / name), str(tmp_path / "catalogue"))
    catalogue = basics.current_catalogue(spark, str(tmp_path / "catalogue"))
    assert_same(catalogue.read(), odd, reference_sql.load("latest_article_versions"))
