"""Small building blocks shared by the operators."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

NUMERIC_TYPES = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType,
                 T.DecimalType)


def attach_row(df: DataFrame, one_row: DataFrame) -> DataFrame:
    """Put the columns of a one-row aggregate beside every row of ``df``.

    ``one_row`` must be a global aggregate.  It becomes a scalar subquery:
    Spark runs it once, inlines its value into the projection (no join at
    all), and fails the query if it ever returns more than one row.
    """
    names = one_row.columns
    packed = one_row.select(F.struct(*names).alias("_row")).scalar()
    return df.withColumn("_attached", packed).select(
        *[F.col(c) for c in df.columns], *[F.col(f"_attached.{n}").alias(n) for n in names])


def join_groups(left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner") -> DataFrame:
    """Join on ``keys``, where nulls are equal; ``how`` is inner, left or left_semi.

    Grouping puts rows with a null key in a group of their own, so joining the
    results of groupings must find that group again.
    """
    renamed = right.select(*[F.col(k).alias(f"_right_{k}") if k in keys else F.col(k) for k in right.columns])
    matched = F.lit(True)
    for k in keys:
        matched = matched & F.col(k).eqNullSafe(F.col(f"_right_{k}"))
    return left.join(renamed, matched, how).drop(*[f"_right_{k}" for k in keys])


def columns_of_type(df: DataFrame, kinds: Sequence[type]) -> list[str]:
    """Names of the columns whose type is one of ``kinds``, in table order."""
    return [f.name for f in df.schema.fields if isinstance(f.dataType, tuple(kinds))]


def numeric_columns(df: DataFrame) -> list[str]:
    """Integer, decimal and floating columns; booleans are not numeric."""
    return columns_of_type(df, NUMERIC_TYPES)


def string_columns(df: DataFrame) -> list[str]:
    return columns_of_type(df, (T.StringType,))


def require_columns(df: DataFrame, cols: Sequence[str]) -> None:
    missing = [c for c in cols if c not in df.columns]
    if missing:
        raise ValueError(f"unknown columns {missing}; table has {df.columns}")


def to_long(df: DataFrame, columns: Sequence[str], keys: Sequence[str] = (),
            value_type: str = "double", name: str = "column_name",
            value: str = "value") -> DataFrame:
    """Unpivot ``columns`` to ``(keys..., column_name, value)`` rows.

    One output row per input row and column; nothing is shuffled.
    """
    cols = list(columns)
    require_columns(df, [*keys, *cols])
    entries = F.array(*[
        F.struct(F.lit(c).alias(name), F.col(c).cast(value_type).alias(value)) for c in cols
    ])
    return (df.select(*keys, F.inline(entries)))


def null_or_nan(col: Column, data_type: T.DataType) -> Column:
    """True when a value is missing: null, or NaN for floating columns."""
    if isinstance(data_type, (T.FloatType, T.DoubleType)):
        return col.isNull() | F.isnan(col)
    return col.isNull()
