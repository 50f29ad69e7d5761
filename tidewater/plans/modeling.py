"""Sampling, normality, bootstrap intervals, feature scaling and k-means jobs.

All read the cleaned manifest.  Clustering uses age, ln(1 + fare) and
family size, standardised with the population standard deviation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.functions.numeric import log1p_safe
from tidewater.operators import clustering as K
from tidewater.operators.normality import shapiro_wilk
from tidewater.operators.sampling import bootstrap_mean_interval, bootstrap_rate_interval, sample_rows
from tidewater.plans.cleaned import cleaned_manifest

FEATURES = ["age", "fare_log", "family_size"]
SCALED = [f"{c}_scaled" for c in FEATURES]
NUMERIC = ["age", "fare", "family_size", "fare_per_person"]


def sample_rows_job(spark: SparkSession, data_dir: str, size: int = 500, seed: int = 42) -> DataFrame:
    cols = ["voyage_id", "survived", "pclass", "sex", "age", "fare", "embark_town", "family_size"]
    return sample_rows(cleaned_manifest(spark, data_dir), size=size, seed=seed).select(*cols)


def normality_test_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shapiro-Wilk per numeric column on one seeded sample of 500 rows."""
    return shapiro_wilk(cleaned_manifest(spark, data_dir), NUMERIC, size=500, seed=42)


def group_rate_ci_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return bootstrap_rate_interval(cleaned_manifest(spark, data_dir), "survived", ["pclass", "sex"])


def measure_mean_ci_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean of every measure per class and sex, with its bootstrap interval."""
    return bootstrap_mean_interval(cleaned_manifest(spark, data_dir), NUMERIC, ["pclass", "sex"])


def clustering_features(cleaned: DataFrame) -> DataFrame:
    feats = cleaned.select(F.col("age").cast("double").alias("age"),
                           log1p_safe("fare").alias("fare_log"),
                           F.col("family_size").cast("double").alias("family_size"))
    return K.standardize(feats, FEATURES)


def standardize_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return clustering_features(cleaned_manifest(spark, data_dir)).select(*FEATURES, *SCALED)


def kmeans_fit_job(spark: SparkSession, data_dir: str, k: int = 3, starts: int = 10,
                   seed: int = 42) -> DataFrame:
    feats = clustering_features(cleaned_manifest(spark, data_dir))
    return K.kmeans(feats, SCALED, k, starts=starts, seed=seed,
                    names=["age_c", "fare_log_c", "family_size_c"])


def kmeans_elbow_job(spark: SparkSession, data_dir: str, starts: int = 10, seed: int = 42) -> DataFrame:
    feats = clustering_features(cleaned_manifest(spark, data_dir))
    return K.elbow(feats, SCALED, range(1, 10), starts=starts, seed=seed)
