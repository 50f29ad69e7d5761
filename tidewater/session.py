"""Session helpers: where jobs may write intermediate tables.

Jobs that materialise a table (the cleaned manifest, the current readings,
CSV exports, stream checkpoints) write below the folder named by the
session's ``spark.checkpoint.dir``.  On a cluster this must be a shared file
system; the setting is read from the session and never overridden.  Only a
local-mode session without the setting gets a fresh private folder, which
keeps tests and one-machine runs self-contained.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def _configured_dir(spark: SparkSession) -> str | None:
    value = spark.conf.get("spark.checkpoint.dir", None)
    if value:
        return value
    try:
        return spark.sparkContext.getCheckpointDir()
    except Exception:
        return None


def shared_dir(spark: SparkSession) -> str:
    """The shared folder for materialised tables and checkpoints."""
    found = _configured_dir(spark)
    if found:
        return found.rstrip("/")
    master = spark.sparkContext.master or ""
    if not master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a shared folder "
            "(for example an object-store or HDFS path) before running jobs"
        )
    local = tempfile.mkdtemp(prefix="tidewater-")
    spark.sparkContext.setCheckpointDir(local)
    return local


def work_path(spark: SparkSession, *parts: str) -> str:
    """A path below the shared folder; nothing is created."""
    return "/".join([shared_dir(spark), "tidewater", *parts])


def fresh_path(spark: SparkSession, name: str) -> str:
    """A new, unused path below the shared folder for one run of a job."""
    return work_path(spark, "runs", f"{name}-{uuid.uuid4().hex[:12]}")


def written(table: DataFrame, name: str) -> DataFrame:
    """The table as Parquet below the shared folder: computed once, and safe when executors are lost."""
    path = fresh_path(table.sparkSession, name)
    table.write.parquet(path)
    return table.sparkSession.read.schema(table.schema).parquet(path)


def local_path(path: str) -> str:
    """Strip a ``file:`` scheme so a path can be used with ``os`` calls."""
    if path.startswith("file://"):
        return path[len("file://"):]
    if path.startswith("file:"):
        return path[len("file:"):]
    return path


def is_local_filesystem(path: str) -> bool:
    return "://" not in path or path.startswith("file:")


def ensure_local_dir(path: str) -> None:
    if is_local_filesystem(path):
        os.makedirs(local_path(path), exist_ok=True)
