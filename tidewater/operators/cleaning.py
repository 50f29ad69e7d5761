"""Cleaning operators: deduplication, casts, text normalisation, imputation.

Each operator is a function from a DataFrame to a DataFrame, so a cleaning
pipeline is a chain of ``df.transform`` calls.  Statistics used for
imputation are computed as one-row aggregates and broadcast back to the rows;
no input row passes through the driver.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.functions.text import normalize_text
from tidewater.operators.common import attach_row, require_columns
from tidewater.operators.quantiles import exact_median


#: Rows whose distinct ones a task holds in memory while it looks for repeats.
ROWS_PER_TASK = 100_000
#: The most parts that a task writes to directly (Spark's own default); for more, it first sorts all its rows in memory.
MOST_PARTS = 200


def drop_duplicates(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """Whole-row DISTINCT (or over ``cols``); nulls compare equal.

    Equal rows meet before they are compared.  A task then holds the distinct rows
    of one part, and the rows are counted first so that a larger table has more
    parts, not larger ones; folding first would hold those of a whole input split,
    which may be a large file.  The parts stay few enough for rows to be written as
    they are read: a split of a well compressed table is many times larger in memory,
    and sorting it there would spill nearly all of it.  Copies of a hot row pass
    through one task, which keeps one of them.
    """
    if cols is not None:
        require_columns(df, cols)
    needed = df.count() // ROWS_PER_TASK + 1
    usual = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    parts = min(max(needed, usual), MOST_PARTS)
    return df.repartition(*([] if parts == usual else [parts]), *(cols or df.columns)).dropDuplicates(cols and list(cols))


def cast_boolean(df: DataFrame, col: str) -> DataFrame:
    """Non-zero becomes true, zero false, null stays null."""
    require_columns(df, [col])
    return df.withColumn(col, F.col(col) != 0)


def normalize_text_columns(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Strip Unicode white space at both ends and lower-case each column."""
    require_columns(df, cols)
    return df.withColumns({c: normalize_text(c) for c in cols})


def flag_nulls(df: DataFrame, col: str, flag: str) -> DataFrame:
    """Add a boolean column recording whether ``col`` is null."""
    require_columns(df, [col])
    return df.withColumn(flag, F.col(col).isNull())


def fill_nulls(df: DataFrame, col: str, value) -> DataFrame:
    """Replace nulls of ``col`` with a given scalar."""
    require_columns(df, [col])
    return df.withColumn(col, F.coalesce(F.col(col), F.lit(value).cast(df.schema[col].dataType)))


def impute_from(df: DataFrame, col: str, stat: DataFrame, stat_col: str) -> DataFrame:
    """Fill nulls of ``col`` from a one-row statistic table."""
    require_columns(df, [col])
    order = df.columns
    joined = attach_row(df, stat.select(F.col(stat_col).alias("_fill")))
    return (joined.withColumn(col, F.coalesce(F.col(col), F.col("_fill").cast(df.schema[col].dataType)))
            .select(*order))


def impute_median(df: DataFrame, col: str) -> DataFrame:
    """Fill nulls with the exact interpolated median of the non-null values."""
    return impute_from(df, col, exact_median(df, col), "median")


def mode_value(df: DataFrame, col: str) -> DataFrame:
    """One-row table with the commonest non-null value; ties to the smallest.

    Counting is a grouped aggregate (partial, skew-safe); picking the winner
    is a global ``max_by`` over one row per distinct value.
    """
    counts = df.where(F.col(col).isNotNull()).groupBy(col).agg(F.count(F.lit(1)).alias("_n"))
    return counts.agg(
        F.min_by(F.col(col), F.struct((-F.col("_n")).alias("neg_n"), F.col(col).alias("v"))).alias("mode"))


def impute_mode(df: DataFrame, col: str, flag: str | None = None) -> DataFrame:
    """Fill nulls with the commonest value; optionally flag the filled rows."""
    out = df if flag is None else df.withColumn(flag, F.col(col).isNull())
    order = out.columns
    joined = attach_row(out, mode_value(df, col).select(F.col("mode").alias("_fill")))
    return joined.withColumn(col, F.coalesce(F.col(col), F.col("_fill"))).select(*order)


def drop_null_rows(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Drop a row when any listed column is null."""
    require_columns(df, cols)
    return df.na.drop(how="any", subset=list(cols))


def drop_columns(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Remove columns; unknown names are an error rather than ignored."""
    require_columns(df, cols)
    return df.drop(*cols)


def derive_family(df: DataFrame, siblings: str = "sibsp", parents: str = "parch",
                  fare: str = "fare") -> DataFrame:
    """family_size = siblings + parents + 1, is_alone, fare_per_person."""
    require_columns(df, [siblings, parents, fare])
    size = F.col(siblings) + F.col(parents) + F.lit(1)
    return (df.withColumn("family_size", size.cast("int"))
            .withColumn("is_alone", F.col("family_size").eqNullSafe(1))
            .withColumn("fare_per_person", F.try_divide(F.col(fare).cast("double"),
                                                        F.col("family_size").cast("double"))))


def cap_at_fences(df: DataFrame, col: str, fences: DataFrame, flag: str) -> DataFrame:
    """Clamp ``col`` to [lower_fence, upper_fence] from a one-row table; nulls stay."""
    order = df.columns
    joined = attach_row(df, fences.select("lower_fence", "upper_fence"))
    x = F.col(col)
    capped = (F.when(x < F.col("lower_fence"), F.col("lower_fence"))
              .when(x > F.col("upper_fence"), F.col("upper_fence"))
              .otherwise(x))
    return (joined.withColumn(flag, F.coalesce((x < F.col("lower_fence")) | (x > F.col("upper_fence")),
                                               F.lit(False)))
            .withColumn(col, capped)
            .select(*order, flag))
