"""Files that a job replaces on every run, without disturbing those who still read the earlier ones.

Each run writes a version of its own and then a small numbered pointer to it.
Readers follow the pointer with the highest number, so they see the old
version or the new one, never a mixture.  The run before the last stays for
readers that opened it; what this process wrote before that is removed.
"""

from __future__ import annotations

import threading
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tidewater.session import work_path

_own: dict[str, list[str]] = {}
_lock = threading.Lock()


class Published:
    """The files published under ``name`` below the session's shared folder."""

    def __init__(self, spark: SparkSession, *name: str):
        self.spark = spark
        self.folder = work_path(spark, "published", *name)

    def _path(self, *parts: str):
        return self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path("/".join([self.folder, *parts]))

    def _files(self):
        return self._path().getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())

    def _newest(self) -> tuple[int, str | None]:
        found = [status.getPath().getName() for status in self._files().globStatus(self._path("current-*")) or []]
        if not found:
            return 0, None
        _, number, version = max(found).split("-")
        return int(number), f"{self.folder}/version-{version}"

    def path(self) -> str | None:
        """Where the newest version lies; None before the first run."""
        return self._newest()[1]

    def read(self) -> DataFrame:
        """The newest version of a table published as Parquet."""
        return self.spark.read.parquet(self.path())

    def replace(self, write: Callable[[str], None]) -> str:
        """Let ``write`` fill a new folder, and point readers to it; returns its path."""
        version = uuid.uuid4().hex[:12]
        made = f"{self.folder}/version-{version}"
        write(made)
        with _lock:
            files = self._files()
            files.create(self._path(f"current-{self._newest()[0] + 1:010d}-{version}"), False).close()
            own = _own.setdefault(self.folder, [])
            own.append(made)
            while len(own) > 2:
                old = own.pop(0)
                pointers = files.globStatus(self._path(f"current-*-{old.rsplit('-', 1)[1]}")) or []
                for status in pointers:
                    files.delete(status.getPath(), False)
                files.delete(self._path(old.rsplit("/", 1)[1]), True)
        return made

    def replace_table(self, table: DataFrame) -> DataFrame:
        """Publish a table as Parquet and return it as written."""
        return self.spark.read.schema(table.schema).parquet(self.replace(table.write.parquet))
