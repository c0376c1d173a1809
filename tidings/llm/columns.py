"""Column names that don't clash with those of the input."""

from __future__ import annotations

from pyspark.sql import DataFrame


def unused_name(docs: DataFrame, name: str) -> str:
    """``name``, with underscores behind it until no column of ``docs`` has it."""
    taken = {column.lower() for column in docs.columns}
    while name.lower() in taken:
        name += "_"
    return name
