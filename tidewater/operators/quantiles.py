"""Exact quantiles with linear interpolation, computed without gathering a group.

``percentile`` keeps every distinct value of a group in one aggregation
buffer, which does not survive a hot group at scale.  This operator instead
works in distributed steps over a long table ``(keys..., value)``:

1. Bracket each target rank with ``percentile_approx``, whose rank error is
   at most ``n / accuracy``; widening by two error bounds on each side makes
   the bracket certain to contain the exact order statistic.
2. While a bracket may still hold more than ``4 * accuracy`` distinct values,
   narrow it: sketch the values inside it alone and keep the few steps of that
   sketch around the target rank.  The size of the largest group, read from the
   written sketches, tells how often; up to ``accuracy ** 2`` values it is never.
3. Collapse equal values: ``groupBy(keys, value).count()``.  Partial
   aggregation folds repeats before the shuffle, so a value held by a third
   of all rows costs one row per map task.  In a large group, the values between
   two brackets only have to be counted and fold into one, so neither memory nor
   shuffle grows with its distinct values.
4. Count the values below each bracket with a partial aggregate and run a
   cumulative window only over the distinct values inside the bracket.

The order statistics at ranks ``floor(1 + p (n - 1))`` and ``ceil(...)`` are
then interpolated, as pandas, numpy and DuckDB's ``quantile_cont`` do.  A
bracket that fails its count check raises instead of returning a wrong value.
With adaptive execution on, the join of the distinct values to the (small)
targets table becomes a broadcast when it fits and a skew-split sort-merge
join when it does not.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidewater.operators.common import join_groups
from tidewater.session import written


def _values(long_df: DataFrame, keys: Sequence[str], value: str) -> DataFrame:
    return (long_df.select(*keys, F.col(value).cast("double").alias("v"))
            .where(F.col("v").isNotNull() & ~F.isnan("v")))


def _first_brackets(vals: DataFrame, keys: Sequence[str], probs: Sequence[float], accuracy: int) -> DataFrame:
    """``keys, n, p, lo, hi, r1, r2, frac`` for each group and probability, from one sketch per group."""
    margin = 2.0 / accuracy
    inner = sorted({b for p in probs for b in (p - margin, p + margin) if 0.0 < b < 1.0})
    aggs = [F.count(F.lit(1)).alias("n"), F.min("v").alias("vmin"), F.max("v").alias("vmax")]
    if inner:
        aggs.append(F.percentile_approx("v", inner, accuracy).alias("approx"))

    def approx_at(b: float, end: str):
        return F.element_at("approx", inner.index(b) + 1) if b in inner else F.col(end)

    # In groups of at most ``small`` values the +-1 rank of the interpolation is
    # wider than the sketch's margin, so they use their whole range.
    small = F.col("n") <= F.lit(4 * accuracy)
    targets = [F.struct(F.lit(p).alias("p"),
                        F.when(small, F.col("vmin")).otherwise(approx_at(p - margin, "vmin")).alias("lo"),
                        F.when(small, F.col("vmax")).otherwise(approx_at(p + margin, "vmax")).alias("hi"))
               for p in probs]
    pos = F.lit(1.0) + F.col("p") * (F.col("n") - 1)
    return (vals.groupBy(*keys).agg(*aggs).select(*keys, "n", F.inline(F.array(*targets)))
            .select("*", F.floor(pos).cast("long").alias("r1"), F.ceil(pos).cast("long").alias("r2"),
                    (pos - F.floor(pos)).alias("frac")))


def _narrowed(vals: DataFrame, targets: DataFrame, keys: Sequence[str], accuracy: int) -> DataFrame:
    """The same targets with brackets that hold about ``40 / accuracy`` of the values strictly inside the old ones."""
    steps = accuracy // 10
    inside = (F.col("v") > F.col("lo")) & (F.col("v") < F.col("hi"))
    near = F.percentile_approx(F.when(inside, F.col("v")), [i / steps for i in range(1, steps)], accuracy)
    told = (join_groups(vals, targets, keys).groupBy(*keys, "p")
            .agg(*[F.first(c).alias(c) for c in ("n", "lo", "hi", "r1", "r2", "frac")],
                 F.count_if(F.col("v") <= F.col("lo")).alias("_below"), F.count_if(inside).alias("_inside"), near.alias("_near")))

    def step(rank: str, shift: int):
        return F.floor(F.try_divide((F.col(rank) - F.col("_below")) * steps, F.col("_inside"))).cast("int") + shift

    low, high = step("r1", -1), step("r2", 2)
    return told.select(
        *keys, "n", "p",
        F.when((F.col("r1") > F.col("_below")) & low.between(1, steps - 1), F.get("_near", low - 1)).otherwise(F.col("lo")).alias("lo"),
        F.when((F.col("r2") <= F.col("_below") + F.col("_inside")) & high.between(1, steps - 1), F.get("_near", high - 1))
        .otherwise(F.col("hi")).alias("hi"),
        "r1", "r2", "frac")


def rank_brackets(vals: DataFrame, keys: Sequence[str], probs: Sequence[float], accuracy: int) -> DataFrame:
    """For each group and probability, a range of values that holds the wanted ranks and few distinct values."""
    targets = written(_first_brackets(vals, keys, probs, accuracy), "quantile-brackets")
    largest = targets.agg(F.max("n")).first()[0] or 0
    within = 4 * largest / accuracy if largest > 4 * accuracy else 0
    while within > 4 * accuracy:
        targets = written(_narrowed(vals, targets, keys, accuracy), "quantile-brackets")
        within *= 40 / accuracy
    return targets


def _folded(vals: DataFrame, targets: DataFrame, keys: Sequence[str], probs: Sequence[float], accuracy: int) -> DataFrame:
    """``vals`` with ``between``: true for values outside all brackets of a large group, which become the bracket end below them.

    Groups of more than ``4 * accuracy`` values are few enough to send their brackets to every task.
    """
    ends = [F.max(F.when(F.col("p") == p, F.col(end))).alias(f"_{end}{i}") for i, p in enumerate(probs) for end in ("lo", "hi")]
    large = targets.where(F.col("n") > 4 * accuracy).groupBy(*keys).agg(*ends)
    v, inside, below = F.col("v"), F.lit(False), [F.lit(float("-inf"))] * 2
    for i in range(len(probs)):
        inside = inside | v.between(F.col(f"_lo{i}"), F.col(f"_hi{i}"))
        below.append(F.when(F.col(f"_hi{i}") < v, F.col(f"_hi{i}")))
    return (join_groups(vals, F.broadcast(large), keys, "left").withColumn("between", F.coalesce(~inside, F.lit(False)))
            .select(*keys, F.when(F.col("between"), F.greatest(*below)).otherwise(v).alias("v"), "between"))


def exact_quantiles_long(
    long_df: DataFrame,
    keys: Sequence[str],
    probs: Sequence[float],
    value: str = "value",
    accuracy: int = 10000,
) -> DataFrame:
    """Exact quantiles per group of ``keys``; one row per (keys..., p).

    Output columns: keys..., ``p`` (double), ``n`` (bigint, non-null values)
    and ``quantile`` (double).  Null and NaN values are ignored.  Groups with
    no values at all are absent; a null key is a group of its own.  The
    sketches run when the function is called, the rest when its result is read.
    """
    if accuracy < 50:
        raise ValueError(f"accuracy must be at least 50, not {accuracy}")
    keys = list(keys)
    vals = _values(long_df, keys, value)
    probs = sorted({float(p) for p in probs})
    targets = rank_brackets(vals, keys, probs, accuracy)
    counts = _folded(vals, targets, keys, probs, accuracy).groupBy(*keys, "v", "between").agg(F.count(F.lit(1)).alias("c"))
    paired = join_groups(counts, targets, keys)
    is_inside = ~F.col("between") & (F.col("v") >= F.col("lo")) & (F.col("v") <= F.col("hi"))
    below = paired.groupBy(*keys, "p").agg(F.sum(F.when(F.col("v") < F.col("lo"), F.col("c")).otherwise(0)).alias("below"))
    w = (Window.partitionBy(*keys, "p").orderBy("v")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    inside = paired.where(is_inside).select(*keys, "p", "n", "v", "r1", "r2", "frac", F.sum("c").over(w).alias("cum"))
    rank_end = F.col("below") + F.col("cum")
    picked = (join_groups(inside, below, [*keys, "p"]).groupBy(*keys, "p")
              .agg(F.first("n").alias("n"), F.first("frac").alias("frac"), F.first("r1").alias("r1"), F.first("below").alias("below"),
                   F.min(F.when(rank_end >= F.col("r1"), F.col("v"))).alias("v1"),
                   F.min(F.when(rank_end >= F.col("r2"), F.col("v"))).alias("v2")))
    missed = F.raise_error(F.lit("exact quantile bracket missed its rank; raise accuracy")).cast("double")
    return picked.select(*keys, "p", "n",
                         F.when((F.col("below") < F.col("r1")) & F.col("v2").isNotNull(),
                                F.col("v1") + F.col("frac") * (F.col("v2") - F.col("v1"))).otherwise(missed).alias("quantile"))


def exact_quantiles_wide(
    long_df: DataFrame,
    keys: Sequence[str],
    probs: dict[str, float],
    value: str = "value",
    accuracy: int = 10000,
) -> DataFrame:
    """Exact quantiles per group as named columns, e.g. ``{"q1": 0.25}``."""
    keys = list(keys)
    plist = sorted(set(probs.values()))
    long = exact_quantiles_long(long_df, keys, plist, value=value, accuracy=accuracy)
    cols = [F.max(F.when(F.col("p") == F.lit(p), F.col("quantile"))).alias(name)
            for name, p in probs.items()]
    return long.groupBy(*keys).agg(F.max("n").alias("n"), *cols)


def exact_median(df: DataFrame, column: str, accuracy: int = 10000) -> DataFrame:
    """One-row DataFrame holding the exact interpolated median of ``column``.

    The row is always present; ``median`` is null when there are no values.
    """
    long = df.select(F.lit(0).alias("_g"), F.col(column).alias("value"))
    q = exact_quantiles_long(long, ["_g"], [0.5], accuracy=accuracy)
    anchor = df.sparkSession.range(1).select(F.lit(0).alias("_g"))
    return (anchor.join(q, on="_g", how="left")
            .select(F.col("quantile").alias("median")))
