"""A keyed Parquet table that new rows are merged into.

Rows are dealt into buckets by their key. A merge rewrites only the buckets that new
rows fall into, in a folder of its own, and then switches to them by one small file that
names the folder of every bucket. Until that file is there, readers see the table as
it was; a merge that stopped halfway leaves nothing visible and can be repeated.
"""

from __future__ import annotations

import json
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


class MergedTable:
    """The table under ``path`` with one row per value of ``keys``.

    ``combine`` makes one row per key out of stored and new rows; without it, new rows
    replace stored ones. One writer at a time may merge, any number may read. ``buckets``
    counts when the table is made; give it about one per GB that the table will hold.
    ``bucket_by`` names the keys that decide the bucket: with a date, say, only the days
    that new rows belong to are rewritten."""

    KEPT = 2  # earlier states that stay readable for those who have begun to read them

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: list[str],
        schema: str,
        combine: Callable[[DataFrame], DataFrame] | None = None,
        buckets: int = 8,
        bucket_by: list[str] | None = None,
    ):
        self.spark, self.path, self.keys, self.schema, self.combine = spark, path, keys, schema, combine
        self.first_buckets, self.bucket_by = buckets, bucket_by or keys
        self.states: list[tuple[int, set[str]]] = []  # recent versions of this object and what they read
        self.made: set[str] = set()  # folders that this object wrote
        hadoop = spark.sparkContext._jvm.org.apache.hadoop.fs
        self._path = hadoop.Path
        self._files = hadoop.Path(path).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())

    def _state(self) -> dict:
        """``version``, ``buckets`` and the ``folders`` of the newest finished merge."""
        folder = self._path(f"{self.path}/versions")
        names = [f.getPath().getName() for f in self._files.listStatus(folder)] if self._files.exists(folder) else []
        versions = [int(name[:-5]) for name in names if name.endswith(".json")]
        if not versions:
            return {"version": -1, "buckets": self.first_buckets, "folders": {}}
        stream = self._files.open(self._path(f"{self.path}/versions/{max(versions)}.json"))
        try:
            return json.loads(self.spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8"))
        finally:
            stream.close()

    def _switch(self, state: dict) -> None:
        begun, final = (self._path(f"{self.path}/versions/{state['version']}.{end}") for end in ("begun", "json"))
        stream = self._files.create(begun, True)
        stream.write(bytearray(json.dumps(state).encode()))
        stream.close()
        if not self._files.rename(begun, final):
            raise OSError(f"could not finish version {state['version']} of {self.path}")

    def _rows(self, folders: list[str]) -> DataFrame:
        if not folders:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(*(f"{self.path}/data/{folder}" for folder in sorted(folders)))

    @property
    def version(self) -> int:
        return self._state()["version"]

    def read(self) -> DataFrame:
        """The table as it is now."""
        return self._rows(list(self._state()["folders"].values()))

    def _buckets_of(self, rows: DataFrame, state: dict) -> list[int]:
        return [r[0] for r in rows.select(self._bucket(state)).distinct().collect()]

    def _bucket(self, state: dict) -> Column:
        return F.pmod(F.xxhash64(*self.bucket_by), F.lit(state["buckets"])).cast("int")

    def beside(self, rows: DataFrame) -> DataFrame:
        """The stored rows of all buckets that ``rows`` fall into, by their ``bucket_by`` columns."""
        state = self._state()
        return self._rows([state["folders"][str(b)] for b in self._buckets_of(rows, state) if str(b) in state["folders"]])

    def merge(self, rows: DataFrame, version: int | None = None) -> None:
        """Merge ``rows`` in. ``version`` numbers the batches of a stream: a batch that the
        table already holds changes nothing. ``rows`` should be written or checkpointed."""
        state = self._state()
        if version is not None and version <= state["version"]:
            return
        version = state["version"] + 1 if version is None else version
        touched = self._buckets_of(rows, state)
        stored = self._rows([state["folders"][str(b)] for b in touched if str(b) in state["folders"]])
        rows = rows.select(*stored.columns)
        if self.combine:
            merged = self.combine(stored.unionByName(rows)).select(*stored.columns)
        else:
            same = F.lit(True)
            for key in self.keys:
                same &= stored[key].eqNullSafe(F.col(f"new.{key}"))
            merged = stored.join(rows.alias("new"), same, "left_anti").unionByName(rows)
        folder = f"version={version}"
        if touched:
            placed = merged.withColumn("_bucket", self._bucket(state)).repartition(len(touched), "_bucket")
            placed.write.mode("overwrite").partitionBy("_bucket").parquet(f"{self.path}/data/{folder}")
            self.made.add(folder)
        folders = state["folders"] | {str(b): f"{folder}/_bucket={b}" for b in touched}
        self._switch({"version": version, "buckets": state["buckets"], "folders": folders})
        self.states.append((version, {name.split("/")[0] for name in folders.values()}))
        self._drop_replaced()

    def _drop_replaced(self) -> None:
        """Delete what this object wrote itself and no recent state reads any more."""
        old, self.states = self.states[: -self.KEPT - 1], self.states[-self.KEPT - 1 :]
        for version, _ in old:
            self._files.delete(self._path(f"{self.path}/versions/{version}.json"), False)
        for folder in self.made - set().union(*(read for _, read in self.states)):
            self._files.delete(self._path(f"{self.path}/data/{folder}"), True)
            self.made.remove(folder)
