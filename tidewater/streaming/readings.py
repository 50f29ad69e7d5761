"""Structured Streaming maintenance of the current readings and monthly means.

Readings arrive as Parquet files.  Each micro-batch is merged into the
stored current table with ``foreachBatch``; the stream's checkpoint records
which files were consumed, and the store records which batch ids were
merged, so a restart replays at most the last batch and the replay is a
no-op.  No watermark is used: a reading that arrives years after it was
observed still replaces older versions of its key.

The monthly table is maintained from the current table: each batch
recomputes only the (series, month) keys it touched, from the updated
current rows of those keys, and replaces them.  Revisions therefore replace
earlier values instead of adding to them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.operators import readings as R
from tidewater.sources.store import SnapshotTable
from tidewater.sources.tables import READINGS_SCHEMA

MONTH_KEY = ["series_id", "month_end"]


def readings_stream(spark: SparkSession, source_dir: str, file_glob: str | None = None,
                    max_files_per_trigger: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(READINGS_SCHEMA)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(int(max_files_per_trigger)))
    return reader.parquet(source_dir)


def _replace_months(current: DataFrame):
    """Merge function for the monthly table given the updated current table."""

    def merge(old: DataFrame | None, touched: DataFrame) -> DataFrame:
        keys = touched.select(*MONTH_KEY).distinct()
        rows = (current.withColumn("month_end", R.utc_month_end("observed_at"))
                .join(keys, MONTH_KEY, "left_semi"))
        fresh = (rows.groupBy(*MONTH_KEY)
                 .agg(F.count("value").alias("n"), F.avg("value").alias("mean_value")))
        if old is None:
            return fresh
        return old.join(keys, MONTH_KEY, "left_anti").unionByName(fresh)

    return merge


def apply_batch(spark: SparkSession, batch: DataFrame, batch_id: str, current_path: str,
                monthly_path: str | None = None) -> None:
    """Merge one batch of raw readings into the stored tables (idempotent)."""
    current = SnapshotTable(spark, current_path)
    current.upsert(batch, batch_id, R.merge_current)
    if monthly_path is None:
        return
    monthly = SnapshotTable(spark, monthly_path)
    touched = batch.select("series_id", R.utc_month_end("observed_at").alias("month_end"))
    monthly.upsert(touched, batch_id, _replace_months(current.read_beside(batch)))


def run_current_stream(spark: SparkSession, source_dir: str, current_path: str, checkpoint: str,
                       monthly_path: str | None = None, file_glob: str | None = None,
                       max_files_per_trigger: int | None = None, available_now: bool = True):
    """Start (or resume) the stream; with ``available_now`` it stops when caught up."""
    stream = readings_stream(spark, source_dir, file_glob, max_files_per_trigger)

    def each(batch: DataFrame, epoch: int) -> None:
        batch = batch.persist()
        try:
            # The stream's id lies in its checkpoint: it survives restarts, and a new checkpoint starts anew.
            stream_id = batch.sparkSession.sparkContext.getLocalProperty("sql.streaming.queryId")
            apply_batch(spark, batch, f"stream:{stream_id}:{epoch}", current_path, monthly_path)
        finally:
            batch.unpersist()

    writer = stream.writeStream.foreachBatch(each).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer
    query = writer.start()
    if available_now:
        query.awaitTermination()
    return query


def read_current(spark: SparkSession, current_path: str) -> DataFrame | None:
    return SnapshotTable(spark, current_path).read()


def read_monthly(spark: SparkSession, monthly_path: str) -> DataFrame | None:
    table = SnapshotTable(spark, monthly_path).read()
    if table is None:
        return None
    return table.select("series_id", "month_end", F.col("n").cast("bigint").alias("n"), "mean_value")
