"""Shapiro-Wilk normality test per column, and per group where keys are given.

Spark draws the seeded sample and unpivots it; each grouped pandas call then
tests one column's values, at most ``size`` of them, so no group grows with
the data.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.operators import normality_kernel
from tidewater.operators.common import to_long
from tidewater.operators.sampling import sample_groups, sample_rows
from tidewater.operators.workers import ship_by_value

RESULT_SCHEMA = "column_name string, n bigint, w double, p_value double, normal boolean"


def shapiro_wilk(df: DataFrame, cols: Sequence[str], size: int = 500, seed: int = 42,
                 alpha: float = 0.05, keys: Sequence[str] = ()) -> DataFrame:
    """``(keys..., column_name, n, w, p_value, normal)`` on seeded samples.

    Without ``keys``, all columns are tested on one sample of ``size`` rows.  With
    them, each column of each group has a sample of its own of ``size`` values, or
    of all where there are fewer.  ``normal`` is false when p < alpha; statistics
    are null for fewer than three values or a constant sample.  The test's
    p-values hold for samples of up to 5,000 values; a larger ``size`` is an error.
    """
    if size > 5_000:
        raise ValueError(f"the Shapiro-Wilk test takes at most 5000 rows, not {size}")
    ship_by_value(df.sparkSession, normality_kernel)
    present = F.col("value").isNotNull() & ~F.isnan("value")
    if keys:
        ordered = df.withColumn("_order", F.xxhash64(F.lit(seed), *[F.col(c) for c in df.columns]))
        long = sample_groups(to_long(ordered, cols, [*keys, "_order"]).where(present), [*keys, "column_name"], "_order", size).drop("_order")
    else:
        long = to_long(sample_rows(df, size=size, seed=seed).select(*cols), cols).where(present)
    by = [*keys, "column_name"]
    schema = "".join(f"{k} {df.schema[k].dataType.simpleString()}, " for k in keys) + RESULT_SCHEMA
    return long.groupBy(*by).applyInPandas(normality_kernel.test_group(alpha, by), schema)
