"""Profiling and data-quality operators over any flat table.

All columns are profiled together: wide statistics come from one global
aggregate, and per-value statistics from one long ``(column_name, value)``
table grouped once.  Nothing loops over columns with a job per column.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidewater.functions.text import normalize_text
from tidewater.operators.common import (
    attach_row,
    numeric_columns,
    require_columns,
    string_columns,
    to_long,
)
from tidewater.operators.quantiles import exact_quantiles_wide

#: Rows whose fingerprints, one for each column left out, fit well into the memory of a task.
ROWS_PER_TASK = 300_000


def _is_missing(df: DataFrame, name: str):
    c = F.col(name)
    if isinstance(df.schema[name].dataType, (T.FloatType, T.DoubleType)):
        return c.isNull() | F.isnan(c)
    return c.isNull()


def _long_of_one_row(row: DataFrame, names: Sequence[str], fields: dict[str, str],
                     extra_position: bool = False) -> DataFrame:
    """Turn a one-row aggregate with ``<field>__<column>`` columns into rows."""
    structs = []
    for i, n in enumerate(names):
        parts = [F.lit(n).alias("column_name")]
        if extra_position:
            parts.append(F.lit(i + 1).alias("position"))
        parts += [F.col(f"{f}__{n}").cast(t).alias(f) for f, t in fields.items()]
        structs.append(F.struct(*parts))
    return row.select(F.inline(F.array(*structs)))


def table_shape(df: DataFrame) -> DataFrame:
    """One row: all rows (repeats included) and the number of columns."""
    return df.agg(F.count(F.lit(1)).alias("rows"),
                  F.lit(len(df.columns)).cast("int").alias("columns"))


def schema_profile(df: DataFrame) -> DataFrame:
    """Position, name, simple type name and non-null count of every column."""
    names = df.columns
    row = df.agg(*[F.count(F.col(n)).alias(f"non_null__{n}") for n in names])
    structs = [F.struct(F.lit(i + 1).alias("position"), F.lit(n).alias("column_name"),
                        F.lit(df.schema[n].dataType.simpleString()).alias("data_type"),
                        F.col(f"non_null__{n}").alias("non_null"))
               for i, n in enumerate(names)]
    return row.select(F.inline(F.array(*structs)))


def missing_summary(df: DataFrame, places: int = 2) -> DataFrame:
    """Null count (NaN counts) and percent per column; rank 1 = most nulls."""
    names = df.columns
    row = df.agg(F.count(F.lit(1)).alias("_rows"),
                 *[F.count_if(_is_missing(df, n)).alias(f"missing_count__{n}") for n in names])
    structs = [F.struct(F.lit(n).alias("column_name"), F.lit(i + 1).alias("_pos"),
                        F.col(f"missing_count__{n}").alias("missing_count"),
                        F.col("_rows").alias("_rows"))
               for i, n in enumerate(names)]
    long = row.select(F.inline(F.array(*structs)))
    # One row per column: a small table, so an unpartitioned window is cheap.
    w = Window.orderBy(F.desc("missing_count"), F.asc("_pos"))
    return long.select(
        "column_name", "missing_count",
        F.bround(F.try_divide(F.col("missing_count").cast("double") * 100,
                              F.col("_rows").cast("double")), places).alias("missing_pct"),
        F.row_number().over(w).cast("int").alias("rank"))


def _column_hashes(cols: Sequence[str], half: int) -> list[Column]:
    """A hash of each column's value and place; ``half`` is 0 or 1 for two independent ones."""
    return [F.xxhash64(F.lit(2 * i + half), F.col(n)) for i, n in enumerate(cols)]


def row_fingerprint(cols: Sequence[str]) -> list[Column]:
    """The two halves of a 128-bit fingerprint: equal for equal rows, nulls included.

    Counting repeats by fingerprint keeps two numbers per row in memory and
    shuffles them, not the row.  Two different rows are taken for equal with a
    probability of 2^-128.
    """
    return [reduce(Column.bitwiseXOR, _column_hashes(cols, half)).alias(f"_print_{half}") for half in (0, 1)]


def by_fingerprint(df: DataFrame, cols: Sequence[str], *others: Column) -> DataFrame:
    """Fingerprints of the rows, with ``others`` beside them, dealt out so that equal ones meet before they are counted.

    A task then holds the fingerprints of one shuffle partition, not those of a
    whole input split, which may be a large file.
    """
    return df.select(*row_fingerprint(cols), *others).repartition("_print_0", "_print_1")


def duplicate_count(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """rows, distinct rows and repeats beyond the first copy; nulls compare equal."""
    distinct = by_fingerprint(df, cols or df.columns).groupBy("_print_0", "_print_1").agg(F.count(F.lit(1)).alias("_c"))
    return distinct.agg(F.sum("_c").cast("bigint").alias("rows"),
                        F.count(F.lit(1)).alias("distinct_rows")).select(
        F.coalesce(F.col("rows"), F.lit(0)).cast("bigint").alias("rows"),
        "distinct_rows",
        (F.coalesce(F.col("rows"), F.lit(0)) - F.col("distinct_rows")).cast("bigint").alias("duplicates"))


def _halves(df: DataFrame) -> tuple[list[int], list[int]]:
    """Places of the columns in two parts, such that both have columns with many values."""
    known = df.agg(*[F.approx_count_distinct(F.col(n)) for n in df.columns]).first()
    ranked = sorted(range(len(known)), key=lambda i: (-known[i], i))
    return sorted(ranked[0::4] + ranked[3::4]), sorted(ranked[1::4] + ranked[2::4])


def _repeats_without(df: DataFrame, left_out: Sequence[int], shared: Sequence[int], whole: bool) -> DataFrame:
    """``(column, duplicates)`` for each column of ``left_out``, and for -1 with all columns if ``whole``.

    Rows that agree but for one of these columns agree in all ``shared`` ones, so
    they meet in one task by these, and each row is sent once however many columns
    are tried.  Where a task would get too many rows that way, fingerprints are
    sent instead, one for each column tried.
    """
    names = df.columns
    keyed = df.withColumn("_key", F.xxhash64(F.lit(0), *[F.col(names[i]) for i in shared]))
    rows, largest = keyed.groupBy("_key").count().agg(F.sum("count"), F.max("count")).first()
    parts = max(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), (rows or 0) // ROWS_PER_TASK)
    together = keyed.repartition(parts, "_key") if (largest or 0) <= ROWS_PER_TASK else keyed
    hashes = [_column_hashes(names, half) for half in (0, 1)]
    prints = together.select("_key", *[h.alias(f"{'ab'[half]}{i}") for half in (0, 1) for i, h in enumerate(hashes[half])])
    whole_row = [reduce(Column.bitwiseXOR, [F.col(f"{half}{i}") for i in range(len(names))]) for half in "ab"]
    tried = [F.struct(F.lit(i).alias("column"), *[w.bitwiseXOR(F.col(f"{half}{i}")).alias(half) for half, w in zip("ab", whole_row)])
             for i in left_out]
    if whole:
        tried.append(F.struct(F.lit(-1).alias("column"), *[w.alias(half) for half, w in zip("ab", whole_row)]))
    counted = prints.select("_key", F.inline(F.array(*tried))).groupBy("_key", "column", "a", "b").agg(F.count(F.lit(1)).alias("c"))
    return counted.groupBy("column").agg((F.sum("c") - F.count(F.lit(1))).alias("duplicates"))


def duplicate_sensitivity(df: DataFrame) -> DataFrame:
    """Repeat counts with all columns and with each column left out in turn.

    Rows are compared by 128-bit fingerprints: the exclusive or of one hash per
    column and place.  Taking a column's hash out again gives the fingerprint of
    the row without it.  Two different rows are taken for equal with a
    probability of 2^-128.
    """
    first, second = _halves(df)
    repeats = _repeats_without(df, first, second, whole=True)
    if second:
        repeats = repeats.unionByName(_repeats_without(df, second, first, whole=False))
    labels = df.sparkSession.createDataFrame([(i - 1, n) for i, n in enumerate([None, *df.columns])], "column int, left_out string")
    return (labels.join(repeats, "column", "left")
            .select("left_out", F.coalesce(F.col("duplicates"), F.lit(0)).cast("bigint").alias("duplicates")))


def value_counts(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """``(column_name, value, n)`` for every distinct raw value, null included."""
    long = to_long(df, cols, value_type="string")
    return long.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n"))


def label_consistency(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """Normalised labels that have more than one raw spelling, per column."""
    cols = list(cols or string_columns(df))
    counts = value_counts(df, cols).where(F.col("value").isNotNull())
    return (counts.withColumn("normalized", normalize_text("value"))
            .groupBy("column_name", "normalized")
            .agg(F.count(F.lit(1)).alias("variants"), F.sum("n").cast("bigint").alias("rows"))
            .where(F.col("variants") > 1))


def candidate_keys(df: DataFrame) -> DataFrame:
    """Per column: distinct non-null values, nulls, and whether it is a key."""
    names = df.columns
    counts = value_counts(df, names)
    per_col = counts.groupBy("column_name").agg(
        F.count_if(F.col("value").isNotNull()).alias("distinct_count"),
        F.coalesce(F.sum(F.when(F.col("value").isNull(), F.col("n"))), F.lit(0)).cast("bigint").alias("null_count"))
    rows = df.agg(F.count(F.lit(1)).alias("_rows"))
    order = df.sparkSession.createDataFrame([(n,) for n in names], "column_name string")
    joined = attach_row(order.join(per_col, "column_name", "left"), rows)
    return joined.select(
        "column_name",
        F.coalesce(F.col("distinct_count"), F.lit(0)).cast("bigint").alias("distinct_count"),
        F.coalesce(F.col("null_count"), F.lit(0)).cast("bigint").alias("null_count"),
        ((F.coalesce(F.col("null_count"), F.lit(0)) == 0)
         & (F.coalesce(F.col("distinct_count"), F.lit(0)) == F.col("_rows"))).alias("is_key"))


def range_check(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """Per numeric column: negative, zero and missing (null or NaN) counts."""
    cols = list(cols or numeric_columns(df))
    aggs = []
    for n in cols:
        c = F.col(n)
        aggs += [F.count_if(c < 0).alias(f"negatives__{n}"),
                 F.count_if(c == 0).alias(f"zeros__{n}"),
                 F.count_if(_is_missing(df, n)).alias(f"nulls__{n}")]
    row = df.agg(*aggs)
    return _long_of_one_row(row, cols, {"negatives": "bigint", "zeros": "bigint", "nulls": "bigint"})


def describe_numeric(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """Count, mean, sample std, min, exact quartiles and max per numeric column."""
    cols = list(cols or numeric_columns(df))
    require_columns(df, cols)
    long = to_long(df, cols).where(F.col("value").isNotNull() & ~F.isnan("value"))
    moments = long.groupBy("column_name").agg(
        F.count(F.lit(1)).alias("count"), F.avg("value").alias("mean"),
        F.stddev_samp("value").alias("std"), F.min("value").alias("min"),
        F.max("value").alias("max"))
    quarts = exact_quantiles_wide(long, ["column_name"], {"q1": 0.25, "median": 0.5, "q3": 0.75})
    order = df.sparkSession.createDataFrame([(n, i) for i, n in enumerate(cols)],
                                            "column_name string, _pos int")
    return (order.join(moments, "column_name", "left")
            .join(quarts.drop("n"), "column_name", "left")
            .select("column_name",
                    F.coalesce(F.col("count"), F.lit(0)).cast("bigint").alias("count"),
                    "mean",
                    F.when(F.col("count") >= 2, F.col("std")).alias("std"),
                    "min", "q1", "median", "q3", "max"))
