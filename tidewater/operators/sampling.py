"""Seeded sampling and bootstrap intervals.

``sample_rows`` takes the ``min(size, n)`` rows with the smallest seeded hash of
their content: the same rows for the same seed and input however the data is
partitioned.  Each task keeps only its ``size`` smallest, so the table is never
shuffled.  Copies of a row share a hash and are drawn together; sample rows
that still hold their keys, and select columns afterwards.

``bootstrap_rate_interval`` gives the percentile bootstrap interval of a
rate.  Resampling n outcomes of a 0/1 variable with replacement makes the
success count Binomial(n, rate), so the bootstrap percentiles are binomial
quantiles divided by n -- the limit of infinitely many resamples, computed
from two numbers per group instead of multiplying the rows.

``bootstrap_mean_interval`` does the same for the mean of any measure, where no
closed form exists.  It resamples the sums of small random blocks of rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidewater.operators import binomial_kernel, resampling_kernel
from tidewater.operators.common import to_long
from tidewater.operators.workers import ship_by_value


def sample_rows(df: DataFrame, size: int = 500, seed: int = 42) -> DataFrame:
    """Exactly ``min(size, n)`` rows, chosen by a seeded hash of their content."""
    key = F.xxhash64(F.lit(seed), *[F.col(c) for c in df.columns])
    return df.orderBy(key, *df.columns).limit(size)


def sample_groups(df: DataFrame, keys: Sequence[str], order: str, size: int) -> DataFrame:
    """The ``size`` rows with the smallest ``order`` in each group of ``keys``.

    Tasks are dealt into up to 1,000 lots.  Each lot keeps its own smallest rows
    of a group before the lots meet, so no group is ever gathered whole; the
    result does not depend on how rows are dealt.
    """
    def smallest(rows: DataFrame, by: Sequence[str]) -> DataFrame:
        rank = F.row_number().over(Window.partitionBy(*by).orderBy(order))
        return rows.withColumn("_rank", rank).where(F.col("_rank") <= size).drop("_rank")

    lots = df.withColumn("_lot", F.spark_partition_id() % 1000)
    return smallest(smallest(lots, [*keys, "_lot"]), keys).drop("_lot")


def bootstrap_rate_interval(df: DataFrame, y: str, keys: Sequence[str], level: float = 0.95) -> DataFrame:
    """Per group: n, rate and the percentile bootstrap interval of the rate."""
    keys = list(keys)
    cond = F.lit(True)
    for k in keys:
        cond = cond & F.col(k).isNotNull()
    counts = df.where(cond & F.col(y).isNotNull()).groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n"), F.sum(F.col(y).cast("long")).alias("successes"))
    ship_by_value(df.sparkSession, binomial_kernel)
    lo_q, hi_q = (1 - level) / 2, 1 - (1 - level) / 2
    fields = [f for f in counts.schema.fields if f.name in keys]
    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in fields)
    schema += ", n bigint, rate double, lower double, upper double"
    key_names = list(keys)

    def per_partition(batches):
        for pdf in batches:
            out = binomial_kernel.interval_frame(pdf, lo_q, hi_q)
            yield out[key_names + ["n", "rate", "lower", "upper"]]

    return counts.mapInPandas(per_partition, schema)



def bootstrap_mean_interval(df: DataFrame, cols: Sequence[str], keys: Sequence[str], level: float = 0.95,
                            resamples: int = 1000, seed: int = 42, blocks: int = 5000) -> DataFrame:
    """Mean of each column in each group, with its percentile bootstrap interval.

    Rows fall into ``blocks`` blocks at random, and each resample takes every
    block a Poisson number of times.  In groups of fewer rows than blocks, most
    rows are resampled one by one; in larger ones the blocks keep the work the
    same, and the width of the interval is off by about 1 percent.  Null and NaN values
    are left out, as are columns without any; a null key is a group of its own.
    Returns ``keys..., column_name, n, mean, lower, upper``; the same seed gives
    the same bounds as long as the rows are partitioned alike.
    """
    ship_by_value(df.sparkSession, resampling_kernel)
    by = [*keys, "column_name"]
    dealt = df.withColumn("_block", F.floor(F.rand(seed) * blocks).cast("int"))
    value = F.col("value")
    sums = (to_long(dealt, cols, [*keys, "_block"]).where(value.isNotNull() & ~F.isnan(value))
            .groupBy(*by, F.col("_block").alias("block"))
            .agg(F.count(F.lit(1)).alias("n"), F.sum(value).alias("total"), F.min(value).alias("low"), F.max(value).alias("high")))
    schema = "".join(f"{k} {df.schema[k].dataType.simpleString()}, " for k in keys)
    return sums.groupBy(*by).applyInPandas(resampling_kernel.interval_group(by, level, resamples, seed),
                                           schema + "column_name string, n bigint, mean double, lower double, upper double")
