"""Spark session settings and the shared working folder for written tables."""

from __future__ import annotations

import math
import os
import tempfile
import uuid

from pyspark.sql import SparkSession

ROWS_PER_PART = 250_000


def build_session(
    master: str | None = None,
    app_name: str = "tidings",
    shuffle_partitions: int = 8,
    extra: dict[str, str] | None = None,
) -> SparkSession:
    """Create (or reuse) a session with the settings these jobs are tuned for.

    AQE coalesces small shuffle partitions and splits skewed join partitions
    (one reader account and a dozen articles carry a large share of the click
    log). Time zone is pinned to UTC because the input timestamps carry no zone.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    settings = {
        "spark.sql.shuffle.partitions": str(shuffle_partitions),
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
        "spark.ui.enabled": "false",
    }
    settings.update(extra or {})
    for key, value in settings.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir`` (or set on the context).

    On a cluster this must be set to a shared file system. Only when nothing is
    set and the session runs in local mode (tests, a laptop) do we create a
    local folder.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir() or configured
    if sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="tidings-checkpoints-"))
        return sc.getCheckpointDir()
    raise RuntimeError(
        "spark.checkpoint.dir is not set; point it at a shared folder so that "
        "written tables and checkpoints survive the loss of an executor"
    )


def materialize(df):
    """Write ``df`` to the shared checkpoint folder and cut its lineage, so that a
    result used several times is computed once and survives a lost executor."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def spread(df, *keys):
    """Hash-partition ``df`` on ``keys`` into ``spark.sql.shuffle.partitions`` parts.

    Used before a step that multiplies rows (a join that fans out ~100×):
    adaptive execution sizes partitions by the small input and would coalesce
    them into a few tasks; an explicit partition count is kept, and the hash
    partitioning on ``keys`` also serves the aggregates that follow."""
    parts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.repartition(parts, *keys)


def parts_by_size(df) -> int:
    """A number of partitions that gives each about ``ROWS_PER_PART`` rows of ``df``.

    For an aggregate that keeps most of its rows: its memory in one task then stays the
    same however long the table is. Adaptive execution joins small parts until they hold
    64 MB of compressed rows, which need many times that when unpacked."""
    parts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return max(parts, math.ceil(df.count() / ROWS_PER_PART))


def work_path(spark: SparkSession, name: str, fresh: bool = True) -> str:
    """A folder for a job's written tables under the shared checkpoint root.

    With ``fresh`` the folder name carries a random suffix, so repeated runs in
    one application never read each other's partial output.
    """
    suffix = f"-{uuid.uuid4().hex[:12]}" if fresh else ""
    return os.path.join(checkpoint_root(spark), "tidings", f"{name}{suffix}")
