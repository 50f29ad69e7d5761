"""Which files a table was read from, how many rows each gave, and when it changed.

Counts and modification times come from the reader's file metadata columns
in a single scan, so the row counts and the time always describe the same
read.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.functions.formatting import minute_text


def source_freshness(scan: DataFrame) -> DataFrame:
    """``(file_name, row_count, modified_at, modified_text)`` per file of a scan."""
    meta = scan.select(F.col("_metadata.file_name").alias("file_name"),
                       F.col("_metadata.file_modification_time").alias("modified_at"))
    return (meta.groupBy("file_name")
            .agg(F.count(F.lit(1)).alias("row_count"), F.max("modified_at").alias("modified_at"))
            .select("file_name", "row_count", "modified_at", minute_text("modified_at").alias("modified_text")))


def is_folder(spark: SparkSession, path: str) -> bool:
    """Whether a table is a folder of part files rather than a single file."""
    place = spark._jvm.org.apache.hadoop.fs.Path(path)
    return place.getFileSystem(spark._jsc.hadoopConfiguration()).getFileStatus(place).isDirectory()


def source_files(spark: SparkSession, path: str) -> dict[str, str]:
    """The files of a table, each with a name for its present content: its path, size and modification time."""
    place = spark._jvm.org.apache.hadoop.fs.Path(path)
    files = place.getFileSystem(spark._jsc.hadoopConfiguration()).listFiles(place, True)
    seen = {}
    while files.hasNext():
        file = files.next()
        if not file.getPath().getName().startswith(("_", ".")):
            seen[str(file.getPath())] = f"{file.getPath()} {file.getLen()} {file.getModificationTime()}"
    return seen


def source_version(spark: SparkSession, path: str) -> str:
    """A name for the present content of a table.

    Appending, replacing or removing a file changes the name.
    """
    return hashlib.sha1("\n".join(sorted(source_files(spark, path).values())).encode("utf-8")).hexdigest()[:20]
