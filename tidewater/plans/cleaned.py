"""The cleaned passenger manifest: built once, written as a table, then read.

Every metric, segment and distribution job reads the cleaned manifest.  The
cleaning steps run in a fixed order, because deduplicating after imputation
or after dropping a column would merge rows that differ:

1. drop whole-row repeats (all 16 columns, nulls equal);
2. ``survived`` becomes boolean (non-zero is true);
3. strip Unicode white space and lower-case the six label columns;
4. flag missing ages and fill them with the exact median of step 1's ages;
5. drop rows whose normalised port code or port name is null;
6. drop ``deck``;
7. derive ``family_size``, ``is_alone`` and ``fare_per_person``.

The job writes the result as Parquet below the session's shared folder,
replacing any earlier copy, and records the row count after each stage in a
small reconciliation table beside it.  The counts come from the Parquet
footers of the written stages, so recording them costs no extra pass over
the data.  Within one Python process the written table is reused by later
jobs over the same source.
"""

from __future__ import annotations

import hashlib
import threading

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from tidewater.operators import cleaning as C
from tidewater.sources.freshness import source_version
from tidewater.sources.published import Published
from tidewater.sources.tables import PASSENGER_SCHEMA, read_passengers, table_path

LABEL_COLUMNS = ["sex", "embarked", "class", "who", "embark_town", "alive"]
PORT_COLUMNS = ["embarked", "embark_town"]

CLEANED_SCHEMA = T.StructType([
    T.StructField("voyage_id", T.LongType()),
    T.StructField("survived", T.BooleanType()),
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
    T.StructField("embark_town", T.StringType()),
    T.StructField("alive", T.StringType()),
    T.StructField("alone", T.BooleanType()),
    T.StructField("age_missing", T.BooleanType()),
    T.StructField("family_size", T.IntegerType()),
    T.StructField("is_alone", T.BooleanType()),
    T.StructField("fare_per_person", T.DoubleType()),
])

STAGES = [(0, "raw"), (1, "deduplicated"), (2, "complete_port")]

_lock = threading.Lock()
_written: dict[tuple[str, str], tuple[str, str]] = {}


def deduplicate_and_normalize(raw: DataFrame) -> DataFrame:
    """Steps 1 to 3 of the cleaning: repeats removed, labels normalised."""
    return (raw
            .transform(C.drop_duplicates)
            .transform(C.cast_boolean, "survived")
            .transform(C.normalize_text_columns, LABEL_COLUMNS))


def _check_raw(raw: DataFrame) -> None:
    for f in PASSENGER_SCHEMA.fields:
        if f.name not in raw.columns:
            raise ValueError(f"raw manifest lacks column {f.name}")


def finish(staged: DataFrame, median: DataFrame) -> DataFrame:
    """Steps 4 to 7 from deduplicated, normalised rows and a one-row median."""
    return (staged
            .transform(C.flag_nulls, "age", "age_missing")
            .transform(C.impute_from, "age", median, "median")
            .transform(C.drop_null_rows, PORT_COLUMNS)
            .transform(C.drop_columns, ["deck"])
            .transform(C.derive_family)
            .select(*[f.name for f in CLEANED_SCHEMA.fields]))


def clean(raw: DataFrame) -> DataFrame:
    """The cleaned rows, not written as a table; the median age is searched at once."""
    _check_raw(raw)
    staged = deduplicate_and_normalize(raw)
    return finish(staged, C.exact_median(staged, "age"))


def write_cleaned(spark: SparkSession, raw: DataFrame, location: str) -> None:
    """Run the cleaning and write the table and its stage counts (overwriting).

    The deduplicated, normalised rows are written once as a staging table:
    the median and the final rows both read it, so the whole-row shuffle of
    the deduplication runs a single time, and a lost executor only costs the
    tasks of the current stage.  Row counts come from the Parquet footers.
    """
    _check_raw(raw)
    deduplicate_and_normalize(raw).write.mode("overwrite").parquet(f"{location}/staged")
    staged = spark.read.parquet(f"{location}/staged")
    finish(staged, C.exact_median(staged, "age")).write.mode("overwrite").parquet(f"{location}/rows")
    counts = [raw.count(), staged.count(), spark.read.parquet(f"{location}/rows").count()]
    rows = []
    for (no, name), after in zip(STAGES, counts):
        removed = None if no == 0 else counts[no - 1] - after
        rows.append((no, name, int(after), removed))
    schema = "stage_no int, stage string, rows_after bigint, rows_removed bigint"
    spark.createDataFrame(rows, schema).coalesce(1).write.mode("overwrite").parquet(
        f"{location}/stages")


def source_key(data_dir: str) -> str:
    """A short name for a data folder, so that each keeps its own published files."""
    return hashlib.sha1(data_dir.rstrip("/").encode("utf-8")).hexdigest()[:12]


def published_manifest(spark: SparkSession, data_dir: str) -> Published:
    """The cleaned manifest of a source under a fixed name; other applications find the newest build here."""
    return Published(spark, "cleaned_manifest", source_key(data_dir))


def cleaned_location(spark: SparkSession, data_dir: str) -> str:
    """Path of the cleaned manifest's newest build, made once for each content of the source table.

    A new build replaces the last one for everybody who looks it up, but
    readers that opened the last one are not disturbed.
    """
    version = source_version(spark, table_path(data_dir, "passengers"))
    key = (spark.sparkContext.applicationId, data_dir)
    with _lock:
        if _written.get(key, ("", ""))[0] != version:
            raw = read_passengers(spark, data_dir)
            _written[key] = version, published_manifest(spark, data_dir).replace(lambda path: write_cleaned(spark, raw, path))
        return _written[key][1]


def cleaned_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cleaned manifest for the passengers table in ``data_dir``."""
    return spark.read.schema(CLEANED_SCHEMA).parquet(f"{cleaned_location(spark, data_dir)}/rows")


def stage_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows after and removed at each cleaning stage, as recorded by the write."""
    return spark.read.parquet(f"{cleaned_location(spark, data_dir)}/stages")
