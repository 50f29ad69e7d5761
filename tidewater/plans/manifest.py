"""Jobs over the passenger manifest.

Each job takes the Spark session and the folder holding the tables and
returns a lazy DataFrame.  Jobs over the raw manifest read the Parquet
table directly; the others read the cleaned manifest, which is built and
written once per source (see :mod:`tidewater.plans.cleaned`).  Passenger
column names live here, not in the operators.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.functions.formatting import count_text, currency_text, fixed_text, percent_text
from tidewater.functions.numeric import log1p_safe, nan_to_null
from tidewater.functions.text import normalize_text
from tidewater.operators import cleaning as C
from tidewater.operators import distributions as D
from tidewater.operators import metrics as M
from tidewater.operators import profiling as P
from tidewater.operators.common import attach_row, numeric_columns, string_columns
from tidewater.operators.odds import outcome_odds
from tidewater.operators.quantiles import exact_quantiles_long
from tidewater.plans.cleaned import (
    LABEL_COLUMNS,
    PORT_COLUMNS,
    cleaned_manifest,
    deduplicate_and_normalize,
    stage_counts,
)
from tidewater.session import fresh_path, written
from tidewater.sources.tables import read_passengers, read_voyages

MEASURES = ["age", "fare", "family_size", "fare_per_person"]
OUTCOME = "survived"


# --------------------------------------------------------------------------
# Cleaning and its checks
# --------------------------------------------------------------------------

def clean_manifest_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cleaned manifest (written once as a table, then read back)."""
    return cleaned_manifest(spark, data_dir)


def manifest_row_reconciliation_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows after and removed at the raw, deduplicated and complete-port stages."""
    return stage_counts(spark, data_dir).select(
        F.col("stage_no").cast("int"), "stage", F.col("rows_after").cast("bigint"),
        F.col("rows_removed").cast("bigint"))


def independent_expected_count(raw: DataFrame) -> DataFrame:
    """Distinct raw rows minus those with a null normalised port, from the raw table."""
    port_null = F.lit(False)
    for c in PORT_COLUMNS:
        port_null = port_null | normalize_text(c).isNull()
    prints = P.by_fingerprint(raw, raw.columns, port_null.alias("_port_null"))
    distinct = prints.groupBy("_print_0", "_print_1").agg(F.max("_port_null").alias("_port_null"))
    return distinct.agg(F.count_if(~F.col("_port_null")).alias("expected"))


def expect_row_count(actual_rows: DataFrame, expected: DataFrame, strict: bool = False) -> DataFrame:
    """``(actual, expected, passed)``; in strict mode a mismatch fails the job."""
    actual = actual_rows.agg(F.count(F.lit(1)).alias("actual"))
    out = attach_row(actual, expected.select(F.col("expected").cast("bigint")))
    passed = F.col("actual") == F.col("expected")
    if strict:
        passed = F.when(passed, F.lit(True)).otherwise(
            F.raise_error(F.concat(F.lit("row count check failed: actual "),
                                   F.col("actual").cast("string"), F.lit(", expected "),
                                   F.col("expected").cast("string"))).cast("boolean"))
    return out.select(F.col("actual").cast("bigint"), F.col("expected").cast("bigint"),
                      passed.alias("passed"))


def expect_cleaned_row_count_job(spark: SparkSession, data_dir: str, expected: int | None = None,
                                 strict: bool = False) -> DataFrame:
    """Check the cleaned row count against an expected figure."""
    if expected is None:
        exp = independent_expected_count(read_passengers(spark, data_dir))
    else:
        exp = spark.createDataFrame([(int(expected),)], "expected bigint")
    return expect_row_count(cleaned_manifest(spark, data_dir), exp, strict=strict)


# --------------------------------------------------------------------------
# Profiling of the raw manifest
# --------------------------------------------------------------------------

def table_shape_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.table_shape(read_passengers(spark, data_dir))


def schema_profile_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.schema_profile(read_passengers(spark, data_dir))


def describe_numeric_job(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = read_passengers(spark, data_dir)
    return P.describe_numeric(raw, numeric_columns(raw))


def missing_summary_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.missing_summary(read_passengers(spark, data_dir))


def columns_with_nulls_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return missing_summary_job(spark, data_dir).where(F.col("missing_count") > 0)


def duplicate_count_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.duplicate_count(read_passengers(spark, data_dir))


def duplicate_sensitivity_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.duplicate_sensitivity(read_passengers(spark, data_dir))


def distinct_values_job(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = read_passengers(spark, data_dir)
    return P.value_counts(raw, string_columns(raw))


def label_consistency_job(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = read_passengers(spark, data_dir)
    return P.label_consistency(raw, string_columns(raw))


def candidate_keys_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.candidate_keys(read_passengers(spark, data_dir))


def range_check_job(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = read_passengers(spark, data_dir)
    return P.range_check(raw, numeric_columns(raw))


def numeric_columns_job(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = read_passengers(spark, data_dir)
    return raw.select(*numeric_columns(raw))


def fill_missing_deck_job(spark: SparkSession, data_dir: str, value: str = "unknown") -> DataFrame:
    raw = read_passengers(spark, data_dir)
    return C.fill_nulls(raw, "deck", value).select("voyage_id", "pclass", "deck")


def quality_audit(raw: DataFrame, skew_exclude=("voyage_id",), high: float = 0.10,
                  skew_limit: float = 2.0) -> DataFrame:
    """Issue list: nulls, repeats, label variants, missing key and strong skew.

    Severity: 'high' for nulls or repeats on at least ``high`` of the rows,
    'medium' for |skewness| above ``skew_limit``, 'low' otherwise.
    """
    missing = P.missing_summary(raw).where(F.col("missing_count") > 0)
    rows = raw.agg(F.count(F.lit(1)).alias("_rows"))
    nulls = attach_row(missing, rows).select(
        F.lit("nulls").alias("check"), "column_name",
        (F.col("missing_count") / F.col("_rows")).alias("measure"))
    dups = P.duplicate_count(raw).where(F.col("duplicates") > 0).select(
        F.lit("duplicates").alias("check"), F.lit(None).cast("string").alias("column_name"),
        (F.col("duplicates") / F.col("rows")).alias("measure"))
    variants = (P.label_consistency(raw, string_columns(raw)).select("column_name").distinct()
                .select(F.lit("label_variants").alias("check"), "column_name",
                        F.lit(None).cast("double").alias("measure")))
    keys = P.candidate_keys(raw).agg(F.count_if("is_key").alias("_keys")).where(F.col("_keys") == 0).select(
        F.lit("no_key").alias("check"), F.lit(None).cast("string").alias("column_name"),
        F.lit(None).cast("double").alias("measure"))
    skew_cols = [c for c in numeric_columns(raw) if c not in skew_exclude]
    skew = D.moments(raw, skew_cols).where(F.abs("skewness") > skew_limit).select(
        F.lit("skew").alias("check"), "column_name", F.col("skewness").alias("measure"))
    issues = nulls.unionByName(dups).unionByName(variants).unionByName(keys).unionByName(skew)
    chk = F.col("check")
    severity = (F.when(chk.isin("nulls", "duplicates") & (F.col("measure") >= high), F.lit("high"))
                .when(chk == "skew", F.lit("medium")).otherwise(F.lit("low")))
    fix = (F.when(chk == "nulls", F.lit("impute (median or mode), flag, or drop the column if too sparse"))
           .when(chk == "duplicates", F.lit("drop whole-row repeats before any other step"))
           .when(chk == "label_variants", F.lit("strip white space and lower-case the labels"))
           .when(chk == "no_key", F.lit("add a surrogate row key; order-dependent steps need one"))
           .otherwise(F.lit("log-transform or cap at the box-plot fences before modelling")))
    return issues.select("check", "column_name", "measure", severity.alias("severity"), fix.alias("fix"))


def quality_audit_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality_audit(read_passengers(spark, data_dir))


# --------------------------------------------------------------------------
# Metrics and segments of the cleaned manifest
# --------------------------------------------------------------------------

SEGMENT_GRAINS = {"overall": [], "pclass": ["pclass"], "sex": ["sex"], "pclass_sex": ["pclass", "sex"]}


def segment_benchmark_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which segments fall furthest below the overall survival rate?"""
    return M.segment_benchmark(cleaned_manifest(spark, data_dir), OUTCOME, SEGMENT_GRAINS)


def baseline_metrics_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.metric_table(cleaned_manifest(spark, data_dir), OUTCOME,
                          count_name="passenger_count", rate_name="survival_rate",
                          by={"survival_rate_by_class": "pclass", "survival_rate_by_sex": "sex"},
                          means={"mean_fare": "fare", "mean_age": "age"})


def rate_by_class_sex_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.group_rate(cleaned_manifest(spark, data_dir), OUTCOME, ["pclass", "sex"])


def rate_by_port_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.group_rate(cleaned_manifest(spark, data_dir), OUTCOME, ["embark_town"])


def segment_rate_job(spark: SparkSession, data_dir: str, equalities=None) -> DataFrame:
    eq = equalities or {"pclass": 3, "sex": "male"}
    return M.segment_filter_rate(cleaned_manifest(spark, data_dir), OUTCOME, eq)


def segment_gap_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.segment_gap(cleaned_manifest(spark, data_dir), OUTCOME,
                         ["pclass", "sex", "embark_town", "who"])


def banded_rate_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.banded_rate(cleaned_manifest(spark, data_dir), OUTCOME, "family_size", [2, 5])


def uplift_estimate_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.uplift_estimate(cleaned_manifest(spark, data_dir), OUTCOME, "pclass", 3, 1, [1.0, 0.5])


def simpson_check_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.simpson_check(cleaned_manifest(spark, data_dir), OUTCOME, "sex", "pclass")


def linear_association_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.linear_association(cleaned_manifest(spark, data_dir), "age", "fare", OUTCOME)


def composition_share_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.composition_share(cleaned_manifest(spark, data_dir), "embark_town", "pclass")


def largest_group_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.largest_group(cleaned_manifest(spark, data_dir), ["pclass", "sex"])


def rate_by_family_size_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Survival rate and passenger count for every family size."""
    return M.group_rate(cleaned_manifest(spark, data_dir), OUTCOME, ["family_size"])


def rate_by_class_who_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Survival rate and count per class and passenger kind (man, woman, child).

    Within each class it shows whether children fared like the women or the
    men, which separates a "women and children first" effect from class.
    """
    return M.group_rate(cleaned_manifest(spark, data_dir), OUTCOME, ["pclass", "who"])


def dimension_label_consistency_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label variants (case or white space only) in the voyage and station lists."""
    from tidewater.sources.tables import read_stations

    voyages = P.label_consistency(read_voyages(spark, data_dir), ["ship_name", "home_port"])
    stations = P.label_consistency(read_stations(spark, data_dir), ["station_code", "site_name", "unit"])
    return (voyages.select(F.lit("voyages").alias("table_name"), "*")
            .unionByName(stations.select(F.lit("stations").alias("table_name"), "*")))


def voyage_rates_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per voyage: passengers, rate and mean fare, with ship and departure."""
    cleaned = cleaned_manifest(spark, data_dir)
    per_voyage = cleaned.groupBy("voyage_id").agg(
        F.count(F.lit(1)).alias("n"), F.avg(F.col(OUTCOME).cast("double")).alias("rate"),
        F.avg("fare").alias("mean_fare"))
    voyages = read_voyages(spark, data_dir).select("voyage_id", "ship_name", "departed_on")
    return (per_voyage.join(voyages, "voyage_id", "left")
            .select("voyage_id", "ship_name", "departed_on", "n", "rate", "mean_fare"))


def voyages_vs_expected_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Survivors of each voyage against what its classes and sexes would lead one to expect."""
    found = M.observed_and_expected(cleaned_manifest(spark, data_dir), OUTCOME, "voyage_id", ["pclass", "sex"])
    voyages = read_voyages(spark, data_dir).select("voyage_id", "ship_name", "departed_on")
    return (found.join(voyages, "voyage_id", "left")
            .select("voyage_id", "ship_name", "departed_on", "n", F.col("observed").alias("survivors"), "expected", "difference", "z"))


def formatted_kpis_job(spark: SparkSession, data_dir: str) -> DataFrame:
    cleaned = cleaned_manifest(spark, data_dir)
    row = cleaned.agg(
        F.avg(F.col(OUTCOME).cast("double")).alias("survival_rate"),
        F.avg("fare").alias("mean_fare"),
        F.count(F.lit(1)).cast("double").alias("passengers"),
        (F.avg(F.col("age_missing").cast("double")) * 100).alias("age_missing_pct"))
    entries = F.array(
        F.struct(F.lit("survival_rate").alias("metric"), F.col("survival_rate").alias("value"),
                 percent_text("survival_rate", 1).alias("text")),
        F.struct(F.lit("mean_fare").alias("metric"), F.col("mean_fare").alias("value"),
                 currency_text("mean_fare").alias("text")),
        F.struct(F.lit("passengers").alias("metric"), F.col("passengers").alias("value"),
                 count_text("passengers").alias("text")),
        F.struct(F.lit("age_missing_pct").alias("metric"), F.col("age_missing_pct").alias("value"),
                 fixed_text("age_missing_pct", 2).alias("text")))
    return row.select(F.inline(entries))


def head_rows_job(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    return (cleaned_manifest(spark, data_dir)
            .select("voyage_id", "survived", "pclass", "sex", "age", "fare", "embark_town")
            .limit(n))


def fare_ranking_job(spark: SparkSession, data_dir: str, k: int = 100) -> DataFrame:
    """Rows ranked by fare (competition ranking), every row with rank <= k.

    The k-th highest fare is found with a top-k (each task keeps k rows).
    Ranks then come from row counts per distinct fare at or above it -- at
    most k values -- so rows tied at the boundary are all kept without
    sorting them in one task.
    """
    cleaned = cleaned_manifest(spark, data_dir).select("voyage_id", "pclass", "sex", "fare")
    top = cleaned.where(F.col("fare").isNotNull()).orderBy(F.desc("fare")).limit(k)
    cutoff = top.agg(F.min("fare").alias("_cut"), F.count(F.lit(1)).alias("_m"))
    # Null fares rank after every fare; they are only reachable when fewer
    # than k rows have a fare.
    candidates = attach_row(cleaned, cutoff).where(
        (F.col("fare") >= F.col("_cut")) | (F.col("_m") < k)).drop("_cut", "_m")
    per_fare = candidates.groupBy("fare").agg(F.count(F.lit(1)).alias("_c"))
    # At most k + 1 distinct fares (nulls included): a small table.
    before = F.sum("_c").over(Window.orderBy(F.desc_nulls_last("fare"))
                              .rowsBetween(Window.unboundedPreceding, -1))
    ranks = per_fare.select(F.col("fare").alias("_rank_fare"),
                            (F.coalesce(before, F.lit(0)) + 1).cast("int").alias("rank"))
    return (candidates.join(F.broadcast(ranks), F.col("fare").eqNullSafe(F.col("_rank_fare")), "inner")
            .where(F.col("rank") <= k)
            .select("rank", "voyage_id", "pclass", "sex", "fare"))


# --------------------------------------------------------------------------
# Distributions
# --------------------------------------------------------------------------

def histogram_fixed_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return D.histogram_fixed(cleaned_manifest(spark, data_dir), MEASURES, bins=30)


def histogram_auto_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return D.histogram_auto(cleaned_manifest(spark, data_dir), MEASURES)


def kde_curve_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return D.kde_curve(cleaned_manifest(spark, data_dir), ["age", "fare"], points=200)


def box_stats_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return D.box_stats(cleaned_manifest(spark, data_dir), MEASURES)


def outlier_rows_job(spark: SparkSession, data_dir: str) -> DataFrame:
    cleaned = cleaned_manifest(spark, data_dir).select("voyage_id", "pclass", "sex", "fare")
    return D.outlier_rows(cleaned, "fare")


def cap_outliers_job(spark: SparkSession, data_dir: str, k: float = 1.5) -> DataFrame:
    cleaned = cleaned_manifest(spark, data_dir).select("voyage_id", "pclass", "sex", "fare")
    return C.cap_at_fences(cleaned, "fare", D.column_fences(cleaned, "fare", k), "fare_capped")


def scatter_grid_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return D.scatter_grid(cleaned_manifest(spark, data_dir), "age", "fare", OUTCOME, bins=20)


def skewness_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return D.moments(cleaned_manifest(spark, data_dir), MEASURES).select("column_name", "n", "skewness")


def kurtosis_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return D.moments(cleaned_manifest(spark, data_dir), MEASURES).select("column_name", "n", "kurtosis")


def log_skew_compare_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return D.log_skew_compare(cleaned_manifest(spark, data_dir), ["fare", "family_size", "fare_per_person"])


def approx_quantiles_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deciles of fare and age; exact here, which meets any stated rank error."""
    long = D.measures_long(cleaned_manifest(spark, data_dir), ["age", "fare"])
    probs = [round(i / 10, 1) for i in range(1, 10)]
    return exact_quantiles_long(long, ["column_name"], probs).select(
        "column_name", F.col("p").alias("q"), F.col("quantile").alias("value"))


# --------------------------------------------------------------------------
# Labels and levels
# --------------------------------------------------------------------------

def impute_mode_job(spark: SparkSession, data_dir: str) -> DataFrame:
    normalized = written(deduplicate_and_normalize(read_passengers(spark, data_dir)).select("voyage_id", "pclass", "sex", "embark_town"), "distinct-passengers")
    filled = C.impute_mode(normalized, "embark_town", flag="town_imputed")
    return filled.select("voyage_id", "pclass", "sex", "embark_town", "town_imputed")


def category_levels(df: DataFrame, cols: list[str]) -> DataFrame:
    """Level table ``(column_name, level, code)``; codes from 0 in sorted order.

    Sorting is by the column's own type (numeric order for numbers), and
    each column's levels are ranked within that column only.
    """
    parts = []
    for c in cols:
        levels = df.where(F.col(c).isNotNull()).select(c).distinct()
        w = Window.partitionBy(F.lit(c)).orderBy(F.col(c))
        parts.append(levels.select(F.lit(c).alias("column_name"),
                                   F.col(c).cast("string").alias("level"),
                                   (F.row_number().over(w) - 1).cast("int").alias("code")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def category_levels_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return category_levels(cleaned_manifest(spark, data_dir), ["pclass", "sex", "embark_town", "who"])


def filter_options_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dashboard filter values in display order.

    Class numbers are sorted; sex and port follow first appearance in the raw
    table as read (files by name, rows by position within a file), taken
    from the file metadata columns of the Parquet reader.
    """
    raw = read_passengers(spark, data_dir).select(
        "pclass", *LABEL_COLUMNS,
        F.col("_metadata.file_name").alias("_file"), F.col("_metadata.row_index").alias("_row"))
    kept = raw.select(
        "pclass", *[normalize_text(c).alias(c) for c in LABEL_COLUMNS], "_file", "_row")
    kept = kept.where(F.col("embarked").isNotNull() & F.col("embark_town").isNotNull())
    first_seen = []
    for dim in ["sex", "embark_town"]:
        firsts = (kept.where(F.col(dim).isNotNull()).groupBy(dim)
                  .agg(F.min(F.struct("_file", "_row")).alias("_first")))
        w = Window.partitionBy(F.lit(dim)).orderBy("_first")
        first_seen.append(firsts.select(F.lit(dim).alias("dimension"), F.col(dim).alias("value"),
                                        F.row_number().over(w).cast("int").alias("position")))
    classes = kept.where(F.col("pclass").isNotNull()).select("pclass").distinct()
    wc = Window.partitionBy(F.lit("pclass")).orderBy("pclass")
    by_class = classes.select(F.lit("pclass").alias("dimension"), F.col("pclass").cast("string").alias("value"),
                              F.row_number().over(wc).cast("int").alias("position"))
    return by_class.unionByName(first_seen[0]).unionByName(first_seen[1])


__all__ = [name for name in dir() if name.endswith("_job")] + ["quality_audit", "category_levels",
                                                                 "independent_expected_count",
                                                                 "expect_row_count"]


def log_measures_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cleaned manifest with ln(1 + x) of fare and fare per person, for methods that need less skew."""
    return cleaned_manifest(spark, data_dir).withColumns(
        {f"{c}_log": log1p_safe(nan_to_null(c)) for c in ["fare", "fare_per_person"]})


def port_gap_explained_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each port's survival gap to the overall rate: the part due to its class mix, and the rest."""
    return M.gap_decomposition(cleaned_manifest(spark, data_dir), OUTCOME, "embark_town", "pclass")


def survival_drivers_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Odds of survival by class, sex, age and family size, each with the others held equal."""
    return outcome_odds(cleaned_manifest(spark, data_dir), OUTCOME, {
        "class_1": F.col("pclass") == 1, "class_2": F.col("pclass") == 2, "female": F.col("sex") == "female",
        "age": F.col("age"), "family_size": F.col("family_size")})


def contradictions(raw: DataFrame) -> DataFrame:
    """The raw manifest with ``reasons``: which of its columns contradict each other, empty if none do."""
    who, alive, label, port, town = (normalize_text(c) for c in ["who", "alive", "class", "embarked", "embark_town"])
    label_of = F.when(F.col("pclass") == 1, "first").when(F.col("pclass") == 2, "second").when(F.col("pclass") == 3, "third")
    agrees = {
        "adult_male": F.col("adult_male").eqNullSafe(who.eqNullSafe("man")),
        "alive": alive.eqNullSafe(F.when(F.col("survived") != 0, "yes").otherwise("no")),
        "alone": F.col("alone").eqNullSafe(F.col("sibsp") + F.col("parch") == 0),
        "class": F.coalesce(label == label_of, F.lit(False)),
        "port": port.eqNullSafe(F.substring(town, 1, 1)),
    }
    return raw.withColumn("reasons", F.concat_ws(",", *[F.when(~ok, name) for name, ok in agrees.items()]))


def manifest_quarantine_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write accepted and contradicting raw rows as two tables; return the contradicting ones with their reasons."""
    raw = read_passengers(spark, data_dir)
    marked = contradictions(raw)
    folder = fresh_path(spark, "manifest_quarantine")
    marked.where("reasons = ''").drop("reasons").write.parquet(f"{folder}/accepted")
    marked.where("reasons <> ''").write.parquet(f"{folder}/quarantined")
    accepted, quarantined = (spark.read.parquet(f"{folder}/{part}") for part in ["accepted", "quarantined"])
    if (split := accepted.count() + quarantined.count()) != (rows := raw.count()):
        raise RuntimeError(f"the split manifest has {split} rows, the raw one {rows}")
    return quarantined
