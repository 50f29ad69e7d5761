"""File jobs: CSV round trip of the cleaned manifest and source freshness."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidewater.plans.cleaned import CLEANED_SCHEMA, cleaned_manifest, source_key
from tidewater.sources.csv import read_csv_typed, write_csv
from tidewater.sources.freshness import source_freshness
from tidewater.sources.published import Published
from tidewater.sources.tables import read_passengers


def exported_manifest(spark: SparkSession, data_dir: str) -> Published:
    """Where the newest CSV export of the cleaned manifest of a source lies."""
    return Published(spark, "cleaned_manifest_csv", source_key(data_dir))


def csv_export_cleaned_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the cleaned manifest as headered CSV in place of the last export, and read it back with its schema."""
    made = exported_manifest(spark, data_dir).replace(lambda path: write_csv(cleaned_manifest(spark, data_dir), path))
    return read_csv_typed(spark, made, CLEANED_SCHEMA, null_tokens=())


def source_freshness_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return source_freshness(read_passengers(spark, data_dir))
