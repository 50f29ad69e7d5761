"""Stream jobs: the current readings and monthly means kept up to date.

The registered jobs stream the readings table of a data folder through
Structured Streaming into tables below the shared folder and return the
stored result once the stream has caught up.  Pointing the same call at the
same checkpoint again resumes where it stopped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidewater.session import fresh_path
from tidewater.sources.freshness import is_folder
from tidewater.sources.tables import table_path
from tidewater.streaming.readings import read_current, read_monthly, run_current_stream


def _source(spark: SparkSession, data_dir: str) -> dict[str, str | None]:
    """The readings table as a stream source: its folder, or the one file in the data folder."""
    table = table_path(data_dir, "readings")
    if is_folder(spark, table):
        return {"source_dir": table}
    return {"source_dir": data_dir, "file_glob": "readings.parquet"}


def readings_stream_current_job(spark: SparkSession, data_dir: str, run_dir: str | None = None) -> DataFrame:
    base = run_dir or fresh_path(spark, "readings_stream")
    run_current_stream(spark, current_path=f"{base}/current", checkpoint=f"{base}/checkpoint", **_source(spark, data_dir))
    return read_current(spark, f"{base}/current")


def readings_stream_monthly_job(spark: SparkSession, data_dir: str, run_dir: str | None = None) -> DataFrame:
    base = run_dir or fresh_path(spark, "readings_stream_monthly")
    run_current_stream(spark, current_path=f"{base}/current", checkpoint=f"{base}/checkpoint",
                       monthly_path=f"{base}/monthly", **_source(spark, data_dir))
    return read_monthly(spark, f"{base}/monthly")
