"""Compare a Spark result with DuckDB reference SQL over the same Parquet files."""

from __future__ import annotations

import datetime as dt
import math

import duckdb
import numpy as np
import pandas as pd

TABLES = ["articles", "behaviors", "behaviors_valid", "history_train", "history_valid", "stop_words"]


def duckdb_rows(data_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{data_dir}/{name}.parquet')")
    return con.execute(sql).df()


def _norm(value):
    if value is None or value is np.ma.masked:
        return None
    if isinstance(value, float | np.floating):
        if math.isnan(value):
            return None
        return round(float(value), 6)
    if isinstance(value, np.integer):
        return int(value)
    if isinstance(value, np.bool_):
        return bool(value)
    if isinstance(value, pd.Timestamp):
        return value.to_pydatetime().replace(tzinfo=None)
    if isinstance(value, dt.datetime):
        return value.replace(tzinfo=None)
    if isinstance(value, dt.date):
        return dt.datetime(value.year, value.month, value.day)
    if isinstance(value, np.ndarray | list | tuple):
        return tuple(_norm(v) for v in value)
    if value is pd.NaT:
        return None
    try:
        if pd.isna(value):
            return None
    except (TypeError, ValueError):
        pass
    return value


def normalised(df: pd.DataFrame, columns: list[str]) -> list[tuple]:
    rows = [tuple(_norm(v) for v in rec) for rec in df[columns].itertuples(index=False, name=None)]
    return sorted(rows, key=lambda r: tuple((x is None, str(type(x)), x if x is not None else 0) for x in r))


def _same(a, b) -> bool:
    """Equal, or doubles that a different order of summing rounded to neighbouring values."""
    return a == b or (isinstance(a, float) and isinstance(b, float) and math.isclose(a, b, rel_tol=0, abs_tol=1.5e-6))


def assert_same(spark_df, data_dir: str, sql: str) -> int:
    """Assert equal row multisets (doubles to 6 places); return the row count."""
    got = spark_df.toPandas()
    want = duckdb_rows(data_dir, sql)
    columns = list(got.columns)
    assert sorted(columns) == sorted(want.columns), (columns, list(want.columns))
    left, right = normalised(got, columns), normalised(want, columns)
    assert len(left) == len(right), (len(left), len(right))
    for a, b in zip(left, right):
        assert a == b or all(map(_same, a, b)), (a, b)
    return len(left)
