"""Dashboard jobs: headline tiles and breakdowns for every saved selection.

The selections table is small and fixed, but the manifest is not; the
operators fold the manifest into (class, sex, port) cells before matching
selections, so the cost of adding selections does not multiply the rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidewater.operators import dashboard as DB
from tidewater.plans.cleaned import cleaned_manifest
from tidewater.sources.tables import read_selections

SELECTION_LISTS = {"pclass": "classes", "sex": "sexes", "embark_town": "ports"}


def selection_kpis_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return DB.selection_kpis(cleaned_manifest(spark, data_dir), read_selections(spark, data_dir),
                             "survived", "selection_id", SELECTION_LISTS)


def selection_breakdowns_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return DB.selection_breakdowns(cleaned_manifest(spark, data_dir), read_selections(spark, data_dir),
                                   "survived", "selection_id", SELECTION_LISTS)
