"""DuckDB reference SQL for the deterministic queries, one file per query.

Each file runs over views named after the input tables (``articles``,
``behaviors``, ``history_train``, ``history_valid``, ``stop_words``) and
states what the query of the same name returns. The tests compare the Spark
result with it.
"""

from __future__ import annotations

from importlib import resources


def names() -> list[str]:
    return sorted(
        p.name[: -len(".sql")]
        for p in resources.files(__package__).iterdir()
        if p.name.endswith(".sql")
    )


def load(name: str) -> str:
    return resources.files(__package__).joinpath(f"{name}.sql").read_text()
