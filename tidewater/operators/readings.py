"""Versioned measurement readings: current versions and feed quality.

A reading may arrive several times: exact repeats, revisions with a new
value, and late loads.  The current table keeps one row per
``(series_id, observed_at)``: the row loaded last, ties broken by the
greatest value and then the greatest flag (nulls last in both).  The choice
is a ``max`` over an ordering struct and the version count a ``sum``; both
are associative and commutative, so merging batches in any order or size
gives the same table, and partial aggregation keeps a hot series cheap.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewater.operators.common import join_groups
from tidewater.operators.quantiles import exact_quantiles_wide
from tidewater.session import written

KEY = ["series_id", "observed_at"]
SENTINEL = -999.99


def clean_value(col: Column | str = "value") -> Column:
    """The sentinel -999.99 and NaN become null."""
    c = F.col(col) if isinstance(col, str) else col
    return F.when(~F.isnan(c) & (c != F.lit(SENTINEL)), c)


def version_rows(readings: DataFrame) -> DataFrame:
    """Raw rows as mergeable versions: ``(key..., w, versions)``."""
    return readings.select(
        *KEY, F.struct(F.col("loaded_at"), clean_value("value").isNotNull().alias("has_value"),
                       clean_value("value").alias("value"), F.col("flag").isNotNull().alias("has_flag"),
                       F.col("flag")).alias("w"),
        F.lit(1).cast("bigint").alias("versions"))


def fold_versions(versions: DataFrame) -> DataFrame:
    """Merge version rows per key (associative, so usable for upserts)."""
    return versions.groupBy(*KEY).agg(F.max("w").alias("w"), F.sum("versions").alias("versions"))


def expand(folded: DataFrame) -> DataFrame:
    return folded.select(*KEY, F.col("w.value").alias("value"), F.col("w.flag").alias("flag"),
                         F.col("w.loaded_at").alias("loaded_at"),
                         F.col("versions").cast("bigint").alias("versions"))


def as_versions(current: DataFrame) -> DataFrame:
    """A current table back in mergeable form."""
    return current.select(
        *KEY, F.struct(F.col("loaded_at"), F.col("value").isNotNull().alias("has_value"),
                       F.col("value"), F.col("flag").isNotNull().alias("has_flag"),
                       F.col("flag")).alias("w"),
        F.col("versions").cast("bigint").alias("versions"))


def current_readings(readings: DataFrame) -> DataFrame:
    """One row per (series_id, observed_at): the latest version, with its count."""
    return expand(fold_versions(version_rows(readings)))


def merge_current(current: DataFrame | None, batch: DataFrame) -> DataFrame:
    """Upsert raw ``batch`` rows into an existing current table."""
    parts = version_rows(batch)
    if current is not None:
        parts = as_versions(current).unionByName(parts)
    return expand(fold_versions(parts))


def utc_month_end(ts: Column | str) -> Column:
    """Last day of the UTC calendar month of a timestamp, whatever the session zone."""
    c = F.col(ts) if isinstance(ts, str) else ts
    day = F.date_from_unix_date(F.floor(F.unix_seconds(c) / F.lit(86400)).cast("int"))
    return F.last_day(day)


def monthly_means(current: DataFrame) -> DataFrame:
    """Per series and UTC month: non-null count and mean of the current values."""
    return (current.withColumn("month_end", utc_month_end("observed_at"))
            .groupBy("series_id", "month_end")
            .agg(F.count("value").alias("n"), F.avg("value").alias("mean_value")))


def readings_quality(readings: DataFrame, stations: DataFrame, late_days: int = 30) -> DataFrame:
    """Per series: rows, exact repeats, revised keys, missing, sentinels, late rows."""
    distinct = readings.groupBy("series_id", "observed_at", "value", "flag", "loaded_at").agg(
        F.count(F.lit(1)).alias("c"))
    v = F.col("value")
    late = F.unix_micros("loaded_at") - F.unix_micros("observed_at") > F.lit(int(late_days) * 86_400_000_000)
    per_key = distinct.groupBy("series_id", "observed_at").agg(
        F.sum("c").alias("rows"), F.count(F.lit(1)).alias("distinct_rows"),
        F.sum(F.when(v.isNull() | F.isnan(v), F.col("c")).otherwise(0)).alias("null_values"),
        F.sum(F.when(v == F.lit(SENTINEL), F.col("c")).otherwise(0)).alias("sentinels"),
        F.sum(F.when(late, F.col("c")).otherwise(0)).alias("late"))
    per_series = per_key.groupBy("series_id").agg(
        F.sum("rows").cast("bigint").alias("rows"),
        (F.sum("rows") - F.sum("distinct_rows")).cast("bigint").alias("exact_repeats"),
        F.count_if(F.col("distinct_rows") > 1).alias("revised_keys"),
        F.sum("null_values").cast("bigint").alias("null_values"),
        F.sum("sentinels").cast("bigint").alias("sentinels"),
        F.sum("late").cast("bigint").alias("late"))
    listed = stations.select("series_id").distinct().withColumn("listed", F.lit(True))
    return (per_series.join(listed, "series_id", "left")
            .select("series_id", "rows", "exact_repeats", "revised_keys", "null_values",
                    "sentinels", "late", F.coalesce(F.col("listed"), F.lit(False)).alias("listed")))


def late_arrivals(readings: DataFrame, late_days: int = 30) -> DataFrame:
    """Feed latency per series and UTC load month, over every delivered row.

    ``rows`` counts all rows loaded in the month (repeats and revisions
    included), ``late`` those loaded more than ``late_days`` after they were
    observed, ``late_pct`` their percentage, and ``max_delay_days`` the
    longest gap between observation and load.  A partial aggregate, so a
    hot series folds on the map side.
    """
    late = F.unix_micros("loaded_at") - F.unix_micros("observed_at") > F.lit(int(late_days) * 86_400_000_000)
    delay = (F.unix_micros("loaded_at") - F.unix_micros("observed_at")) / F.lit(86400e6)
    return (readings
            .select("series_id", utc_month_end("loaded_at").alias("load_month"),
                    late.alias("_late"), delay.alias("_delay"))
            .groupBy("series_id", "load_month")
            .agg(F.count(F.lit(1)).alias("rows"), F.count_if("_late").alias("late"),
                 F.max("_delay").alias("max_delay_days"))
            .select("series_id", "load_month", "rows", "late",
                    (F.col("late") * F.lit(100.0) / F.col("rows")).alias("late_pct"), "max_delay_days"))


__all__ = ["clean_value", "current_readings", "late_arrivals", "merge_current", "monthly_means",
           "readings_quality", "utc_month_end"]


def spikes(current: DataFrame, factor: float = 10.0) -> DataFrame:
    """Current readings far off what their series usually shows in that quarter.

    ``usual`` is the median of the series in the same calendar quarter of the
    same year (UTC), ``deviation`` the distance from it, and ``spread`` the median
    size of the series' deviations.  A reading is a spike when its deviation is
    more than ``factor`` spreads (and 1e-6) wide.  Reads ``current`` several times;
    the usual values are written once, as both the spread and the choice need them,
    and so are the few spreads, which lets Spark send them to the readings.
    """
    valued = (current.where(F.col("value").isNotNull())
              .select(*KEY, "value", "flag", F.date_trunc("quarter", "observed_at").alias("_quarter")))
    quarter = ["series_id", "_quarter"]
    usual = exact_quantiles_wide(valued, quarter, {"usual": 0.5}).drop("n")
    placed = written(join_groups(valued, usual, quarter).drop("_quarter"), "usual-values").withColumn("deviation", F.col("value") - F.col("usual"))
    sizes = placed.select("series_id", F.abs("deviation").alias("value"))
    spread = written(exact_quantiles_wide(sizes, ["series_id"], {"spread": 0.5}).drop("n"), "spreads")
    return (join_groups(placed, spread, ["series_id"])
            .where(F.abs("deviation") > factor * F.col("spread") + 1e-6)
            .select(*KEY, "value", "flag", "usual", "deviation", "spread"))
