"""Join helpers: broadcast a side only after measuring it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A broadcast side is shipped whole to every executor; keep it well below
# executor memory. Rows are counted, not guessed.
MAX_BROADCAST_ROWS = 5_000_000


def broadcast_if_small(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """``broadcast(df)`` when it has at most ``max_rows`` rows, else ``df`` as it
    is (a shuffle join, where adaptive execution splits skewed partitions).

    ``df`` should be materialised: the check runs a count over it."""
    return F.broadcast(df) if df.count() <= max_rows else df
