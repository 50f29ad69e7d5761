"""Stored results follow their source tables; wrong values of small inputs stay fixed."""

from __future__ import annotations

import datetime as dt

from tests.compare import assert_same_rows
from tidewater.operators.metrics import linear_association
from tidewater.operators.readings import readings_quality
from tidewater.plans import series, streams
from tidewater.plans.cleaned import clean, cleaned_manifest
from tidewater.sources.tables import READINGS_SCHEMA, read_passengers


def test_stored_tables_and_streams_see_appended_files(spark, small_dir, tmp_path):
    folder = f"file://{tmp_path}"
    for name in ("passengers", "readings"):
        table = spark.read.parquet(f"{small_dir}/{name}.parquet")
        for part in (0, 1):
            key = "voyage_id" if name == "passengers" else "series_id"
            table.where(f"{key} % 2 = {part}").coalesce(1).write.mode("append").parquet(f"{folder}/{name}.parquet")
            if name == "passengers":
                assert_same_rows(cleaned_manifest(spark, folder).collect(), clean(read_passengers(spark, folder)).collect())
            else:
                fresh = series.current_readings(spark, folder).collect()
                stored = series.readings_current_job(spark, folder).collect()
                assert_same_rows(stored, fresh)
                assert_same_rows(streams.readings_stream_current_job(spark, folder).collect(), fresh)


def test_correlation_is_null_without_spread_or_rows(spark):
    rows = spark.createDataFrame([("a", 1.0, 5.0), ("a", 2.0, 5.0), ("b", 3.0, 5.0)], "g string, x double, y double")
    assert {r["r"] for r in linear_association(rows, "x", "y", "g").collect()} == {None}


def test_late_means_thirty_full_days_in_any_time_zone(spark):
    utc = dt.timezone.utc
    seen = dt.datetime(2021, 3, 1, 12, tzinfo=utc)  # New York changes its clocks within the 30 days
    rows = [(1, seen, 1.0, None, seen + dt.timedelta(days=30)), (1, seen, 2.0, None, seen + dt.timedelta(days=30, seconds=1))]
    stations = spark.createDataFrame([(1,)], "series_id long")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        assert readings_quality(spark.createDataFrame(rows, READINGS_SCHEMA), stations).first()["late"] == 1
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
