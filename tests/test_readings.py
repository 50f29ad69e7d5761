"""Current readings: merge rules, idempotent upserts and the restartable stream."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

from pyspark.sql import functions as F

from tests.compare import assert_same_rows
from tidewater.operators.readings import current_readings, merge_current
from tidewater.sources.store import SnapshotTable
from tidewater.sources.tables import READINGS_SCHEMA, read_readings
from tidewater.streaming.readings import read_current, read_monthly, run_current_stream

T0 = dt.datetime(2020, 1, 5, 12, 0)
L1, L2 = dt.datetime(2020, 1, 6), dt.datetime(2020, 3, 1)

# Invented readings of one key: a repeat, a later revision, and ties on load time.
ROWS = [
    (1, T0, 10.0, None, L1), (1, T0, 10.0, None, L1), (1, T0, 11.0, "revised", L2),
    (2, T0, 5.0, "a", L1), (2, T0, 7.0, None, L1), (2, T0, None, "z", L1),
    (3, T0, -999.99, None, L1), (4, T0, float("nan"), "missing", L1),
]


def test_latest_load_wins_with_ties(spark):
    got = {r["series_id"]: r for r in current_readings(spark.createDataFrame(ROWS, READINGS_SCHEMA)).collect()}
    assert (got[1]["value"], got[1]["flag"], got[1]["versions"]) == (11.0, "revised", 3)
    assert (got[2]["value"], got[2]["flag"], got[2]["versions"]) == (7.0, None, 3)
    assert got[3]["value"] is None and got[4]["value"] is None


def test_batches_in_any_order_give_the_same_table(spark):
    df = spark.createDataFrame(ROWS, READINGS_SCHEMA)
    whole = current_readings(df)
    a = merge_current(merge_current(None, df.where("loaded_at = '2020-03-01'")), df.where("loaded_at < '2020-03-01'"))
    assert_same_rows([tuple(r) for r in a.collect()], [tuple(r) for r in whole.collect()])


def test_upsert_skips_a_batch_it_has_seen(spark):
    path = tempfile.mkdtemp(prefix="tidewater-store-")
    store = SnapshotTable(spark, path)
    df = spark.createDataFrame(ROWS, READINGS_SCHEMA)
    assert store.upsert(df, "b1", merge_current)
    assert not store.upsert(df, "b1", merge_current)
    assert {r["versions"] for r in store.read().where("series_id = 1").collect()} == {3}


def test_a_small_batch_rewrites_only_its_own_buckets(spark):
    path = tempfile.mkdtemp(prefix="tidewater-store-")
    store = SnapshotTable(spark, path, buckets=16)
    many = spark.range(200).selectExpr("id AS series_id", "timestamp'2020-01-05' AS observed_at", "1.0D AS value",
                                       "string(null) AS flag", "timestamp'2020-01-06' AS loaded_at")
    store.upsert(many, "first", merge_current)
    before = set(store.read().inputFiles())
    for number in range(4):
        revised = many.where("series_id = 7").withColumn("value", F.lit(float(number))).withColumn("loaded_at", F.expr(f"timestamp'2021-01-0{number + 1}'"))
        assert store.upsert(revised, f"revision {number}", merge_current)
    after = set(store.read().inputFiles())
    assert len({os.path.dirname(f) for f in before & after}) == 15 and len({os.path.dirname(f) for f in after - before}) == 1
    assert store.read().count() == 200 and store.read().where("series_id = 7").first()["value"] == 3.0
    assert len([d for d in os.listdir(path) if d.startswith("rows-")]) == 5
    assert store.batches() == {"first", *(f"revision {n}" for n in range(4))}
    assert SnapshotTable(spark, tempfile.mkdtemp()).read() is None


def test_an_empty_batch_leaves_an_empty_table(spark):
    store = SnapshotTable(spark, tempfile.mkdtemp(prefix="tidewater-store-"))
    store.upsert(spark.createDataFrame([], READINGS_SCHEMA), "nothing", merge_current)
    assert store.read().count() == 0 and "versions" in store.read().columns


def test_stream_survives_a_restart(spark, data_root):
    source = os.path.join(data_root, "odd")
    readings = read_readings(spark, source)
    feed = tempfile.mkdtemp(prefix="tidewater-feed-")
    # Split the table into arrival files by load time, oldest first.
    bounds = readings.agg(F.min("loaded_at"), F.max("loaded_at")).first()
    cut = bounds[0] + (bounds[1] - bounds[0]) / 2
    readings.where(F.col("loaded_at") < F.lit(cut)).coalesce(2).write.parquet(f"{feed}/part=1")
    base = tempfile.mkdtemp(prefix="tidewater-run-")
    run_current_stream(spark, f"{feed}/part=1", f"{base}/current", f"{base}/ckpt",
                       monthly_path=f"{base}/monthly", max_files_per_trigger=1)
    readings.where(F.col("loaded_at") >= F.lit(cut)).coalesce(3).write.parquet(f"{feed}/part=1/later")
    later = spark.read.parquet(f"{feed}/part=1/later")
    for f in later.inputFiles():
        os.replace(f.replace("file:", ""), os.path.join(feed, "part=1", os.path.basename(f)))
    run_current_stream(spark, f"{feed}/part=1", f"{base}/current", f"{base}/ckpt",
                       monthly_path=f"{base}/monthly", max_files_per_trigger=1)
    want = current_readings(readings)
    assert_same_rows([tuple(r) for r in read_current(spark, f"{base}/current").collect()],
                     [tuple(r) for r in want.collect()])
    from tidewater.operators.readings import monthly_means

    assert_same_rows([tuple(r) for r in read_monthly(spark, f"{base}/monthly").collect()],
                     [tuple(r) for r in monthly_means(want).collect()])


def test_late_arrivals_boundary_and_load_month(spark):
    from tidewater.operators.readings import late_arrivals

    obs = dt.datetime(2021, 1, 1, 0, 0)
    day30 = obs + dt.timedelta(days=30)
    # Invented deliveries: exactly 30 days (not late), one microsecond more
    # (late, twice: a repeat), and a row loaded two hours after observation
    # but in the next month.
    rows = [
        (7, obs, 1.0, None, day30),
        (7, obs, 1.5, "revised", day30 + dt.timedelta(microseconds=1)),
        (7, obs, 1.5, "revised", day30 + dt.timedelta(microseconds=1)),
        (7, dt.datetime(2021, 1, 31, 23, 0), float("nan"), None, dt.datetime(2021, 2, 1, 1, 0)),
    ]
    got = {r["load_month"]: r for r in late_arrivals(spark.createDataFrame(rows, READINGS_SCHEMA)).collect()}
    jan = got[dt.date(2021, 1, 31)]
    assert (jan["rows"], jan["late"]) == (3, 2)
    assert abs(jan["late_pct"] - 200.0 / 3) < 1e-9
    assert abs(jan["max_delay_days"] - (30 + 1e-6 / 86400)) < 1e-9
    feb = got[dt.date(2021, 2, 28)]
    assert (feb["rows"], feb["late"], feb["late_pct"]) == (1, 0, 0.0)
    assert abs(feb["max_delay_days"] - 2 / 24) < 1e-12
