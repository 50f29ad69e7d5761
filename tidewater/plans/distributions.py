"""Distribution review of the cleaned manifest, class by class."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.operators import distributions as D
from tidewater.operators.common import join_groups
from tidewater.operators.normality import shapiro_wilk
from tidewater.plans.cleaned import cleaned_manifest
from tidewater.sources.published import Published

MEASURES = ["age", "fare", "family_size", "fare_per_person"]


def distribution_review(df: DataFrame, cols: list[str], keys: list[str], quarts: DataFrame | None = None) -> DataFrame:
    """Centre, spread, outliers, shape and normality of every column in every group, one row each."""
    by = [*keys, "column_name"]
    spread = D.measures_long(df, cols, keys).groupBy(*by).agg(F.avg("value").alias("mean"), F.stddev_samp("value").alias("std"))
    logs = D.log_skew_compare(df, cols, keys).select(*by, F.col("skew_log").alias("skewness_log"))
    review = D.every_column(df, cols, keys)
    for part in (D.moments(df, cols, keys), spread, D.box_stats(df, cols, keys=keys, quarts=quarts), logs,
                 shapiro_wilk(df, cols, keys=keys).drop("n", "normal")):
        review = join_groups(review, part, by, "left")
    counts = [F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("n", "outliers")]
    return review.select(*by, counts[0], "mean", "std", "q1", "median", "q3", "lower_fence", "upper_fence", counts[1],
                         "skewness", "kurtosis", "skewness_log", "w", "p_value")


def class_distributions_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """How every measure is distributed within each passenger class.

    Publishes what charts need as the tables ``class_histograms`` and
    ``class_density_curves``: bins and density curve of each class and measure,
    over that class's own range.
    """
    cleaned = cleaned_manifest(spark, data_dir)
    quarts = D.quartiles(D.measures_long(cleaned, MEASURES, ["pclass"]), ["pclass"])
    Published(spark, "class_histograms").replace_table(D.histogram_auto(cleaned, MEASURES, ["pclass"], quarts))
    Published(spark, "class_density_curves").replace_table(D.kde_curve(cleaned, MEASURES, keys=["pclass"], quarts=quarts))
    return distribution_review(cleaned, MEASURES, ["pclass"], quarts)
