"""Streaming jobs over files arriving in order, stopped and resumed midway."""

from __future__ import annotations

import os
import shutil
import tempfile

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.oracle import assert_same
from tidings.plans import sql as reference_sql
from tidings.sources import tables
from tidings.streaming import clicks


def split_into_files(source: str, parts: int) -> list[str]:
    table = pq.read_table(source)
    folder = tempfile.mkdtemp(prefix="arrivals-")
    step = -(-table.num_rows // parts)
    paths = []
    for i in range(parts):
        path = os.path.join(folder, f"part-{i:03d}.parquet")
        pq.write_table(table.slice(i * step, step), path)
        paths.append(path)
    return paths


@pytest.mark.parametrize("job", ["stream_interaction_matrix", "stream_daily_clicks", "stream_orphan_clicks", "stream_trending_articles"])
def test_resume_gives_the_whole_table_result(spark, sf001, job):
    files = split_into_files(f"{sf001}/behaviors.parquet", 4)
    incoming = tempfile.mkdtemp(prefix="incoming-")
    root = tempfile.mkdtemp(prefix="stream-")
    catalog = tables.read_articles(spark, sf001).select("article_id").where(F.col("article_id").isNotNull()).distinct()

    def run():
        if job == "stream_interaction_matrix":
            clicks.run_interaction_matrix(spark, incoming, root, files_per_batch=1)
            return clicks.read_interaction_matrix(spark, root)
        if job == "stream_daily_clicks":
            clicks.run_daily_clicks(spark, incoming, root, files_per_batch=1)
            return clicks.read_daily_clicks(spark, root)
        if job == "stream_trending_articles":
            clicks.run_trending_articles(spark, incoming, root, files_per_batch=1)
            return clicks.read_trending_articles(spark, root)
        clicks.run_orphan_clicks(spark, incoming, catalog, root, files_per_batch=1)
        return clicks.read_orphan_clicks(spark, root)

    for path in files[:2]:
        shutil.copy(path, incoming)
    run()
    for path in files[2:]:
        shutil.copy(path, incoming)
    result = run()
    assert_same(result, sf001, reference_sql.load(job))
    assert len(os.listdir(os.path.join(root, "_checkpoint", "commits"))) >= 4
