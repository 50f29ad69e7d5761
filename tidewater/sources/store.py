"""A stored table updated by idempotent, batch-identified upserts.

Rows lie in a fixed number of buckets by a hash of one column.  An upsert
rewrites only the buckets that its batch touches, and then writes a numbered
commit that says where each bucket lies and which batches were merged.  Readers
use the newest commit, so a job killed half-way leaves the previous state in
force, and a batch that was merged before is skipped: re-running it, or a stream
replaying its last micro-batch after a restart, changes nothing.

Paths go through Hadoop's FileSystem API, so the table may live on any file
system Spark can write to.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

_PREFIX = "commit-"
_ENTRY = "kind string, name string, value string"
#: Bucket folders written by this process that later commits replaced, oldest first, by table.
_replaced: dict[str, list[list[str]]] = {}
_own: set[str] = set()


class SnapshotTable:
    """``bucket_by`` must be a column of the stored rows and of every batch."""

    def __init__(self, spark: SparkSession, path: str, bucket_by: str = "series_id", buckets: int = 64):
        self.spark = spark
        self.path = path.rstrip("/")
        self.bucket_by = bucket_by
        self.buckets = buckets

    def _path(self, *parts: str):
        return self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path("/".join([self.path, *parts]))

    def _files(self):
        return self._path().getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())

    def _bucket(self) -> Column:
        return F.pmod(F.xxhash64(self.bucket_by), F.lit(self.buckets)).cast("int")

    def latest(self) -> int | None:
        """Sequence number of the newest commit, if any."""
        found = self._files().globStatus(self._path(f"{_PREFIX}*", "_SUCCESS")) or []
        return max((int(status.getPath().getParent().getName()[len(_PREFIX):]) for status in found), default=None)

    def _state(self) -> dict[str, dict[str, str]]:
        """What the newest commit says: the schema, the folder of each bucket, the merged batches."""
        state: dict[str, dict[str, str]] = {"schema": {}, "bucket": {}, "batch": {}}
        seq = self.latest()
        if seq is not None:
            for row in self.spark.read.schema(_ENTRY).parquet(f"{self.path}/{_PREFIX}{seq:010d}").collect():
                state[row["kind"]][row["name"]] = row["value"]
        return state

    def _read(self, state: dict[str, dict[str, str]], buckets: Sequence[str]) -> DataFrame | None:
        if not state["schema"]:
            return None
        schema = T.StructType.fromJson(json.loads(state["schema"][""]))
        paths = [f"{self.path}/{state['bucket'][b]}/bucket={b}" for b in buckets if b in state["bucket"]]
        return self.spark.read.schema(schema).parquet(*paths) if paths else self.spark.createDataFrame([], schema)

    def read(self) -> DataFrame | None:
        """All rows as of the newest commit; None before the first."""
        state = self._state()
        return self._read(state, list(state["bucket"]))

    def _touched(self, batch: DataFrame) -> list[str]:
        return [str(row[0]) for row in batch.select(self._bucket()).distinct().collect()]

    def read_beside(self, batch: DataFrame) -> DataFrame | None:
        """The buckets that hold all rows with the batch's values of ``bucket_by``."""
        return self._read(self._state(), self._touched(batch))

    def batches(self) -> set[str]:
        """Ids of all batches merged so far."""
        return set(self._state()["batch"])

    def upsert(self, batch: DataFrame, batch_id: str | Sequence[str],
               merge: Callable[[DataFrame | None, DataFrame], DataFrame]) -> bool:
        """Merge ``batch`` unless it was merged before; True if it was applied.

        ``merge`` gets the stored rows of the touched buckets and the batch.  A batch
        made of several named parts may give all their ids.
        """
        ids = [batch_id] if isinstance(batch_id, str) else list(batch_id)
        state = self._state()
        if all(i in state["batch"] for i in ids):
            return False
        touched = self._touched(batch)
        merged = merge(self._read(state, touched), batch)
        folder = f"rows-{uuid.uuid4().hex[:12]}"
        # Rebalancing gives files of an even size: Spark splits a large bucket and joins small ones.
        (merged.withColumn("bucket", self._bucket()).hint("rebalance", "bucket")
         .write.partitionBy("bucket").parquet(f"{self.path}/{folder}"))
        before = {state["bucket"][b] + f"/bucket={b}" for b in touched if b in state["bucket"]}
        state["schema"][""] = merged.schema.json()
        state["bucket"].update({b: folder for b in touched})
        state["batch"].update({i: "" for i in ids})
        entries = [(kind, name, value) for kind, found in state.items() for name, value in found.items()]
        seq = self.latest()
        self.spark.createDataFrame(entries, _ENTRY).coalesce(1).write.parquet(
            f"{self.path}/{_PREFIX}{0 if seq is None else seq + 1:010d}")
        self._clear(folder, touched, before)
        return True

    def _clear(self, folder: str, touched: Sequence[str], before: set[str]) -> None:
        """Remove buckets that were replaced two commits ago, if this process wrote them."""
        _own.update(f"{self.path}/{folder}/bucket={b}" for b in touched)
        waiting = _replaced.setdefault(self.path, [])
        waiting.append([b for b in before if f"{self.path}/{b}" in _own])
        if len(waiting) > 2:
            for old in waiting.pop(0):
                self._files().delete(self._path(old), True)
