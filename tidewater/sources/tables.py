"""Readers for the Parquet tables the jobs consume, with their schemas.

Each reader takes the folder that holds the tables and returns a lazy scan,
so filters and projections applied later reach the Parquet reader.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# Column names and types of the raw passenger manifest, in table order.
PASSENGER_SCHEMA = T.StructType([
    T.StructField("voyage_id", T.LongType()),
    T.StructField("survived", T.IntegerType()),
    T.StructField("pclass", T.IntegerType()),
    T.StructField("sex", T.StringType()),
    T.StructField("age", T.DoubleType()),
    T.StructField("sibsp", T.IntegerType()),
    T.StructField("parch", T.IntegerType()),
    T.StructField("fare", T.DoubleType()),
    T.StructField("embarked", T.StringType()),
    T.StructField("class", T.StringType()),
    T.StructField("who", T.StringType()),
    T.StructField("adult_male", T.BooleanType()),
    T.StructField("deck", T.StringType()),
    T.StructField("embark_town", T.StringType()),
    T.StructField("alive", T.StringType()),
    T.StructField("alone", T.BooleanType()),
])

READINGS_SCHEMA = T.StructType([
    T.StructField("series_id", T.LongType()),
    T.StructField("observed_at", T.TimestampType()),
    T.StructField("value", T.DoubleType()),
    T.StructField("flag", T.StringType()),
    T.StructField("loaded_at", T.TimestampType()),
])


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def validate_schema(df: DataFrame, expected: T.StructType, what: str) -> DataFrame:
    """Fail unless ``df`` has exactly the expected column names and types."""
    got = [(f.name, f.dataType) for f in df.schema.fields]
    want = [(f.name, f.dataType) for f in expected.fields]
    if got != want:
        raise ValueError(
            f"{what}: schema mismatch; expected "
            f"{[(n, t.simpleString()) for n, t in want]}, got "
            f"{[(n, t.simpleString()) for n, t in got]}"
        )
    return df


def read_passengers(spark: SparkSession, data_dir: str) -> DataFrame:
    return validate_schema(read_table(spark, data_dir, "passengers"), PASSENGER_SCHEMA, "passengers")


def read_voyages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "voyages")


def read_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return validate_schema(read_table(spark, data_dir, "readings"), READINGS_SCHEMA, "readings")


def read_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "stations")


def read_selections(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "selections")
