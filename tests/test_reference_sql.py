"""Every query with reference SQL matches DuckDB on sf0.01 and on the odd tables.

The query function is the one of the same name in the ``tidings.plans`` modules.
"""

from __future__ import annotations

import importlib

import pytest

from tests.oracle import assert_same
from tidings.plans import sql as reference_sql

PLAN_MODULES = ["basics", "popularity", "profiles", "neighbors", "content", "hybrid", "factorization", "load", "engagement"]


def find_query(name: str):
    if name.startswith("stream_"):
        return getattr(importlib.import_module("tidings.streaming.jobs"), name)
    for module_name in PLAN_MODULES:
        try:
            module = importlib.import_module(f"tidings.plans.{module_name}")
        except ModuleNotFoundError:
            continue
        if hasattr(module, name):
            return getattr(module, name)
    raise LookupError(name)


@pytest.mark.parametrize("name", reference_sql.names())
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_matches_reference_sql(spark, request, folder, name):
    data_dir = request.getfixturevalue(folder)
    assert_same(find_query(name)(spark, data_dir), data_dir, reference_sql.load(name))
