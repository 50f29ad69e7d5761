"""Jobs over the measurement readings and their stations.

Raw readings hold repeats, revisions, late loads, a missing-value sentinel
and NaN.  Every series job starts from the current readings (one row per
series and observation time, latest load wins), builds regular monthly
series, splits off the last 24 months as a holdout, and scores a seasonal
naive forecast and a seasonal ARIMA against it.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.functions.numeric import bias_corrected_skewness
from tidewater.operators import forecasting as FC
from tidewater.operators import readings as R
from tidewater.operators import timeseries as TS
from tidewater.operators.quantiles import exact_quantiles_wide
from tidewater.plans.cleaned import source_key
from tidewater.session import work_path, written
from tidewater.sources.freshness import source_files
from tidewater.sources.store import SnapshotTable
from tidewater.sources.tables import read_readings, read_stations, table_path

HOLDOUT = 24
SEASON = 12


def current_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current readings computed from the whole raw table (lazy)."""
    return R.current_readings(read_readings(spark, data_dir))


def current_table(spark: SparkSession, data_dir: str, present: set[str]) -> SnapshotTable:
    """The stored current readings of a source whose files are ``present``.

    A table that holds readings of a file that is no longer there, or has changed
    since, cannot be mended; a new one is begun beside it.
    """
    for number in count():
        store = SnapshotTable(spark, work_path(spark, "tables", "readings_current", source_key(data_dir), str(number)))
        if store.batches() <= present:
            return store


def readings_current_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the raw readings into the stored current table and return it.

    Each file of the source is a batch: files merged before are not read again,
    and new ones rewrite only the buckets of the series that they hold.
    """
    files = source_files(spark, table_path(data_dir, "readings"))
    store = current_table(spark, data_dir, set(files.values()))
    merged = store.batches()
    new = {path: batch for path, batch in files.items() if batch not in merged}
    if new:
        arrived = read_readings(spark, data_dir).schema
        store.upsert(spark.read.schema(arrived).parquet(*new), list(new.values()), merge=R.merge_current)
    return store.read()


def readings_quality_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.readings_quality(read_readings(spark, data_dir), read_stations(spark, data_dir))


def readings_late_arrivals_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """How late the feed delivers: late rows per series and load month."""
    return R.late_arrivals(read_readings(spark, data_dir))


def reading_spikes_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings to look at before they distort monthly means and forecasts."""
    return R.spikes(written(current_readings(spark, data_dir).select(*R.KEY, "value", "flag"), "current_readings"))


def monthly_series_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return TS.monthly_series(current_readings(spark, data_dir))


def holdout_split_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return TS.holdout_split(monthly_series_job(spark, data_dir), h=HOLDOUT)


def series_span_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return TS.series_span(holdout_split_job(spark, data_dir))


def seasonal_naive_forecast_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return TS.seasonal_naive(holdout_split_job(spark, data_dir), season=SEASON)


def forecast_mae_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return TS.forecast_mae(seasonal_naive_forecast_job(spark, data_dir))


def series_tail_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return TS.series_tail(monthly_series_job(spark, data_dir), n=48)


def station_monthly_summary_job(spark: SparkSession, data_dir: str) -> DataFrame:
    monthly = monthly_series_job(spark, data_dir)
    per = monthly.groupBy("series_id").agg(
        F.min("period").alias("first_period"), F.max("period").alias("last_period"),
        F.count(F.lit(1)).alias("periods"), F.count_if("was_filled").alias("filled"),
        F.avg("value").alias("mean_value"))
    stations = read_stations(spark, data_dir).select("series_id", "station_code", "unit")
    return (per.join(stations, "series_id", "left")
            .select("series_id", "station_code", "unit", "first_period", "last_period", "periods",
                    "filled", "mean_value"))


def series_value_profile_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distribution statistics of each series' current values."""
    current = current_readings(spark, data_dir)
    keys = current.select("series_id").distinct()
    vals = current.where(F.col("value").isNotNull()).select("series_id", "value")
    moments = vals.groupBy("series_id").agg(
        F.count(F.lit(1)).alias("n"), F.avg("value").alias("mean"),
        F.stddev_samp("value").alias("_std"), F.min("value").alias("min"),
        F.max("value").alias("max"), F.var_pop("value").alias("_m2"),
        F.skewness("value").alias("_g1"))
    quarts = exact_quantiles_wide(vals, ["series_id"], {"q1": 0.25, "median": 0.5, "q3": 0.75}).drop("n")
    skew = F.when(F.col("_m2") > 0, bias_corrected_skewness(F.col("n"), F.col("_g1")))
    return (keys.join(moments, "series_id", "left").join(quarts, "series_id", "left")
            .select("series_id", F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("n"), "mean",
                    F.when(F.col("n") >= 2, F.col("_std")).alias("std"), "min", "q1", "median", "q3",
                    "max", skew.alias("skewness")))


def sarima_fit_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return FC.sarima_fit(holdout_split_job(spark, data_dir), season=SEASON)


def sarima_forecast_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return FC.sarima_forecast(holdout_split_job(spark, data_dir), season=SEASON)


def sarima_order_search_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The seasonal ARIMA order that suits each series best, beside the standard one."""
    return FC.sarima_order_search(holdout_split_job(spark, data_dir), season=SEASON)


def _improvement(split: DataFrame) -> DataFrame:
    naive = TS.seasonal_naive(split, season=SEASON)
    model = FC.sarima_forecast(split, season=SEASON).where(F.col("status") == "ok")
    actual = split.where(F.col("split") == "test").select("series_id", "period", F.col("value").alias("actual"))
    model_mae = TS.forecast_mae(model.join(actual, ["series_id", "period"], "inner"))
    return TS.forecast_improvement(model_mae, TS.forecast_mae(naive))


def forecast_improvement_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return _improvement(written(holdout_split_job(spark, data_dir), "holdout_split"))


def forecast_alignment_job(spark: SparkSession, data_dir: str) -> DataFrame:
    split = written(holdout_split_job(spark, data_dir), "holdout_split")
    naive = TS.seasonal_naive(split, season=SEASON).select("series_id", "period", F.col("forecast").alias("naive"))
    model = (FC.sarima_forecast(split, season=SEASON).where(F.col("status") == "ok")
             .select("series_id", "period", "forecast", "lower", "upper"))
    base = split.select("series_id", "period", "split", F.col("value").alias("actual"))
    return (base.join(naive, ["series_id", "period"], "full").join(model, ["series_id", "period"], "full")
            .select("series_id", "period", "split", "actual", "naive", "forecast", "lower", "upper"))



def series_trend_season_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Yearly rise, seasonal swing, peak and trough month of every series."""
    return TS.trend_and_season(monthly_series_job(spark, data_dir))


def series_outlook_job(spark: SparkSession, data_dir: str, months: int = 24) -> DataFrame:
    """Forecast every series past its last month with the method that did better on its holdout.

    The monthly series are written once, with their holdout marked: the comparison
    and the new fit to all months both read them.  A series whose new fit fails, or that has no
    comparison, repeats its last twelve months and has no bounds.
    """
    split = written(holdout_split_job(spark, data_dir), "holdout_split")
    better = _improvement(split).where("model_mae < naive_mae").select("series_id")
    ahead = TS.with_following_months(split.select("series_id", "period", "value"), months)
    model = (FC.sarima_forecast(ahead.join(better, "series_id", "left_semi"), season=SEASON).where("status = 'ok'")
             .select("series_id", "step", F.col("forecast").alias("_model"), "lower", "upper"))
    return (TS.seasonal_naive(ahead, season=SEASON).join(model, ["series_id", "step"], "left")
            .select("series_id", "step", "period",
                    F.when(F.col("_model").isNotNull(), "sarima").otherwise("seasonal_naive").alias("method"),
                    F.coalesce("_model", "forecast").alias("forecast"), "lower", "upper"))
