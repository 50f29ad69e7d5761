"""Rates, means and segment comparisons.

Grouped results drop groups whose key is null, as analysts expect from a
group-by; several grains are computed in one scan with grouping sets, and
``grouping_id`` tells a subtotal from a null key.  All aggregates are
partial-then-final, so a hot segment is folded on the map side.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidewater.operators.common import attach_row, join_groups, require_columns


def _rate(y: str) -> Column:
    return F.avg(F.col(y).cast("double"))


def global_mean(df: DataFrame, y: str, name: str = "mean") -> DataFrame:
    """Mean of the non-null values (a rate for a boolean); always one row."""
    require_columns(df, [y])
    return df.agg(_rate(y).alias(name))


def group_rate(df: DataFrame, y: str, keys: Sequence[str], count_name: str = "n",
               rate_name: str = "rate") -> DataFrame:
    """Row count and mean of ``y`` per group; groups with a null key are dropped."""
    keys = list(keys)
    require_columns(df, [y, *keys])
    cond = F.lit(True)
    for k in keys:
        cond = cond & F.col(k).isNotNull()
    return (df.where(cond).groupBy(*keys)
            .agg(F.count(F.lit(1)).alias(count_name), _rate(y).alias(rate_name)))


def segment_filter_rate(df: DataFrame, y: str, equalities: Mapping[str, object]) -> DataFrame:
    """Rows and rate inside one segment given by equality predicates."""
    cond = F.lit(True)
    for c, v in equalities.items():
        cond = cond & (F.col(c) == F.lit(v))
    inside = F.coalesce(cond, F.lit(False))
    return df.agg(F.count_if(inside).alias("n"),
                  F.avg(F.when(inside, F.col(y).cast("double"))).alias("rate"))


def segment_text(keys: Sequence[str]) -> Column:
    """Segment label: the key as text, or 'a|b' for several keys."""
    if len(keys) == 1:
        return F.col(keys[0]).cast("string")
    return F.concat_ws("|", *[F.col(k).cast("string") for k in keys])


def grain_rates(df: DataFrame, y: str, grains: Mapping[str, Sequence[str]],
                extra: Mapping[str, Column] | None = None) -> DataFrame:
    """``(grain, segment, n, rate, extra...)`` for several grains in one scan.

    ``grains`` maps a grain name to its key columns; an empty list is the
    overall grain, whose segment is null.  Rows with a null key form no
    segment of that grain.
    """
    dims = sorted({k for ks in grains.values() for k in ks})
    require_columns(df, [y, *dims])
    sets = [[F.col(k) for k in ks] for ks in grains.values()]
    aggs = [F.count(F.lit(1)).alias("n"), _rate(y).alias("rate")]
    aggs += [c.alias(name) for name, c in (extra or {}).items()]
    aggs += [F.grouping_id(*[F.col(d) for d in dims]).alias("_gid")] if dims else []
    if dims:
        grouped = df.groupingSets(sets, *[F.col(d) for d in dims]).agg(*aggs)
    else:
        grouped = df.agg(*aggs).withColumn("_gid", F.lit(0))
    parts = []
    for name, ks in grains.items():
        gid = sum(1 << (len(dims) - 1 - i) for i, d in enumerate(dims) if d not in ks)
        cond = F.col("_gid") == gid
        for k in ks:
            cond = cond & F.col(k).isNotNull()
        seg = segment_text(ks) if ks else F.lit(None).cast("string")
        parts.append(grouped.where(cond).select(
            F.lit(name).alias("grain"), seg.alias("segment"), "n", "rate", *(extra or {}).keys()))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def segment_benchmark(df: DataFrame, y: str, grains: Mapping[str, Sequence[str]]) -> DataFrame:
    """Segment size and rate with ratio to and difference from the overall rate."""
    rates = grain_rates(df, y, grains)
    overall = df.agg(_rate(y).alias("overall_rate"))
    return (attach_row(rates, overall)
            .withColumn("ratio_to_overall", F.try_divide(F.col("rate"), F.col("overall_rate")))
            .withColumn("diff_to_overall", F.col("rate") - F.col("overall_rate"))
            .select("grain", "segment", "n", "rate", "overall_rate", "ratio_to_overall",
                    "diff_to_overall"))


def segment_gap(df: DataFrame, y: str, dims: Sequence[str]) -> DataFrame:
    """Best-to-worst rate gap per dimension, ranked by gap (largest first)."""
    parts = []
    for d in dims:
        r = group_rate(df, y, [d]).select(F.lit(d).alias("dimension"),
                                          F.col(d).cast("string").alias("value"), "rate")
        parts.append(r)
    rates = parts[0]
    for p in parts[1:]:
        rates = rates.unionByName(p)
    per_dim = rates.groupBy("dimension").agg(
        F.min_by(F.struct("value", "rate"), F.struct((-F.col("rate")).alias("k"), F.col("value"))).alias("b"),
        F.min_by(F.struct("value", "rate"), F.struct(F.col("rate").alias("k"), F.col("value"))).alias("w"))
    out = per_dim.select(
        "dimension",
        F.col("b.value").alias("best"), F.col("b.rate").alias("best_rate"),
        F.col("w.value").alias("worst"), F.col("w.rate").alias("worst_rate"),
        (F.col("b.rate") - F.col("w.rate")).alias("gap"),
        F.try_divide(F.col("b.rate"), F.col("w.rate")).alias("ratio"))
    # One row per dimension: a small table, so an unpartitioned window is cheap.
    w = Window.orderBy(F.desc_nulls_last("gap"), F.asc("dimension"))
    return out.withColumn("rank", F.row_number().over(w).cast("int"))


def _band_label(lo: int, hi: int | None) -> str:
    if hi is None:
        return f"{lo}+"
    return str(lo) if hi - 1 == lo else f"{lo}-{hi - 1}"


def banded_rate(df: DataFrame, y: str, col: str, edges: Sequence[int], start: int = 1) -> DataFrame:
    """Rate by integer band: [start, e0), [e0, e1), ..., [e_last, inf).

    With edges [2, 5] the bands are '1', '2-4' and '5+'.  Values below
    ``start`` fall into the first band as well; nulls form no band.
    """
    x = F.col(col)
    bounds = [start, *edges]
    band = F.when(x < edges[0], F.lit(_band_label(start, edges[0])))
    for lo, hi in zip(bounds[1:], bounds[2:]):
        band = band.when((x >= lo) & (x < hi), F.lit(_band_label(lo, hi)))
    band = band.when(x >= edges[-1], F.lit(_band_label(edges[-1], None)))
    return (df.withColumn("band", band).where(F.col("band").isNotNull())
            .groupBy("band").agg(F.count(F.lit(1)).alias("n"), _rate(y).alias("rate")))


def uplift_estimate(df: DataFrame, y: str, dim: str, source, target,
                    shares: Sequence[float]) -> DataFrame:
    """Extra outcomes if ``source`` closed ``share`` of its gap to ``target``."""
    is_src = F.coalesce(F.col(dim) == F.lit(source), F.lit(False))
    is_tgt = F.coalesce(F.col(dim) == F.lit(target), F.lit(False))
    stats = df.agg(
        F.count_if(is_src).alias("n_source"),
        F.avg(F.when(is_src, F.col(y).cast("double"))).alias("rate_source"),
        F.avg(F.when(is_tgt, F.col(y).cast("double"))).alias("rate_target"))
    share_rows = df.sparkSession.createDataFrame([(float(s),) for s in shares], "share double")
    return (attach_row(share_rows, stats)
            .withColumn("extra", F.col("share") * F.col("n_source")
                        * (F.col("rate_target") - F.col("rate_source")))
            .select("share", "n_source", "rate_source", "rate_target", "extra"))


def simpson_check(df: DataFrame, y: str, group: str, stratum: str) -> DataFrame:
    """Does the difference between two groups hold, shrink or reverse within strata?

    Works on aggregates only: rates per group and per (group, stratum) are
    small tables, and the pairwise comparison joins those, never rows.
    """
    overall = group_rate(df, y, [group]).select(F.col(group).cast("string").alias("g"), "rate")
    strat = group_rate(df, y, [group, stratum]).select(
        F.col(group).cast("string").alias("g"), F.col(stratum).alias("s"), "rate")
    a, b = overall.alias("a"), overall.alias("b")
    pairs = (a.join(b, F.col("a.g") < F.col("b.g"))
             .select(F.col("a.g").alias("group_a"), F.col("b.g").alias("group_b"),
                     (F.col("a.rate") - F.col("b.rate")).alias("overall_diff")))
    sa, sb = strat.alias("sa"), strat.alias("sb")
    sdiff = (sa.join(sb, (F.col("sa.s") == F.col("sb.s")) & (F.col("sa.g") < F.col("sb.g")))
             .select(F.col("sa.g").alias("group_a"), F.col("sb.g").alias("group_b"),
                     (F.col("sa.rate") - F.col("sb.rate")).alias("d")))
    joined = pairs.join(sdiff, ["group_a", "group_b"], "left")
    sign_o = F.signum("overall_diff")
    agg = joined.groupBy("group_a", "group_b", "overall_diff").agg(
        F.count("d").alias("strata"),
        F.count_if((F.signum("d") == sign_o) & (sign_o != 0)).alias("same_sign"),
        F.count_if((F.signum("d") == -sign_o) & (sign_o != 0)).alias("opposite"))
    return agg.select(
        "group_a", "group_b", "overall_diff", "strata", "same_sign",
        ((F.col("strata") > 0) & (F.col("same_sign") == 0)
         & (F.col("opposite") == F.col("strata"))).alias("reversal"))


def linear_association(df: DataFrame, a: str, b: str, by: str) -> DataFrame:
    """Pearson correlation of two measures overall (``by`` null) and per ``by`` value."""
    both = df.where(F.col(a).isNotNull() & F.col(b).isNotNull() & ~F.isnan(a) & ~F.isnan(b))

    def corr_aggs():
        return [F.count(F.lit(1)).alias("n"),
                F.covar_samp(a, b).alias("_cov"),
                F.stddev_samp(a).alias("_sa"),
                F.stddev_samp(b).alias("_sb")]

    overall = both.agg(*corr_aggs()).select(F.lit(None).cast(df.schema[by].dataType).alias(by), "*")
    per = both.groupBy(by).agg(*corr_aggs())
    out = overall.unionByName(per.select(by, "n", "_cov", "_sa", "_sb"))
    r = F.when((F.col("n") >= 2) & (F.col("_sa") > 0) & (F.col("_sb") > 0),
               F.col("_cov") / (F.col("_sa") * F.col("_sb")))
    return out.select(by, "n", F.when(r.isNotNull(), F.least(F.lit(1.0), F.greatest(F.lit(-1.0), r))).alias("r"))


def composition_share(df: DataFrame, group: str, stratum: str) -> DataFrame:
    """Share of each stratum within its group; shares of a group sum to 1."""
    counts = df.groupBy(group, stratum).agg(F.count(F.lit(1)).alias("n"))
    totals = counts.groupBy(group).agg(F.sum("n").alias("_total"))
    return (counts.join(totals, on=group, how="inner")
            .select(group, stratum, "n", (F.col("n") / F.col("_total")).alias("share")))


def gap_decomposition(df: DataFrame, y: str, group: str, stratum: str) -> DataFrame:
    """Split each group's gap to the overall rate into a mix and a within part.

    ``mix_part`` is the gap that the group would have if each stratum had its
    overall rate; ``within_part`` is the rest.  Rows are counted once per
    (group, stratum); everything else works on those few cells.
    """
    same_stratum = Window.partitionBy(stratum)
    cells = df.groupBy(group, stratum).agg(F.count(F.lit(1)).alias("n"), F.sum(F.col(y).cast("double")).alias("_hits"))
    expected = F.col("n") * F.sum("_hits").over(same_stratum) / F.sum("n").over(same_stratum)
    groups = (cells.withColumn("_expected", expected).groupBy(group)
              .agg(F.sum("n").alias("n"), F.sum("_hits").alias("_hits"), F.sum("_expected").alias("_expected")))
    overall = cells.agg((F.sum("_hits") / F.sum("n")).alias("_overall"))
    rate = F.col("_hits") / F.col("n")
    return attach_row(groups, overall).select(
        group, "n", rate.alias("rate"), (rate - F.col("_overall")).alias("gap"),
        (F.col("_expected") / F.col("n") - F.col("_overall")).alias("mix_part"),
        ((F.col("_hits") - F.col("_expected")) / F.col("n")).alias("within_part"))


def largest_group(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """The group with the most rows; ties to the smallest keys.  No row if empty."""
    keys = list(keys)
    cond = F.lit(True)
    for k in keys:
        cond = cond & F.col(k).isNotNull()
    grouped = df.where(cond).groupBy(*keys).agg(F.count(F.lit(1)).alias("n"))
    order = F.struct((-F.col("n")).alias("neg_n"), *[F.col(k) for k in keys])
    best = grouped.agg(F.min_by(F.struct(*keys, "n"), order).alias("b"), F.count(F.lit(1)).alias("_g"))
    return best.where(F.col("_g") > 0).select(*[F.col(f"b.{k}").alias(k) for k in keys],
                                              F.col("b.n").alias("n"))


def metric_table(df: DataFrame, y: str, count_name: str, rate_name: str,
                 by: Mapping[str, str], means: Mapping[str, str]) -> DataFrame:
    """Headline metrics as ``(metric, grain, segment, value)``.

    Overall figures come from a plain global aggregate, so empty input still
    yields a count of 0 and null means; per-segment rates use one grouping-
    sets scan.
    """
    overall_aggs = [F.count(F.lit(1)).cast("double").alias(count_name), _rate(y).alias(rate_name)]
    overall_aggs += [F.avg(F.col(c).cast("double")).alias(m) for m, c in means.items()]
    overall = df.agg(*overall_aggs)
    names = [count_name, rate_name, *means.keys()]
    overall_long = overall.select(F.inline(F.array(*[
        F.struct(F.lit(m).alias("metric"), F.lit("overall").alias("grain"),
                 F.lit(None).cast("string").alias("segment"), F.col(m).cast("double").alias("value"))
        for m in names])))
    grains = {metric: [col] for metric, col in by.items()}
    seg = grain_rates(df, y, grains)
    seg_long = seg.select(F.col("grain").alias("metric"),
                          F.col("grain").alias("_m"), "segment", F.col("rate").alias("value"))
    lookup = {metric: col for metric, col in by.items()}
    grain_col = F.lit(None).cast("string")
    for metric, col in lookup.items():
        grain_col = F.when(F.col("_m") == metric, F.lit(col)).otherwise(grain_col)
    seg_long = seg_long.select("metric", grain_col.alias("grain"), "segment", "value")
    return overall_long.unionByName(seg_long)


def observed_and_expected(df: DataFrame, y: str, unit: str, mix: Sequence[str]) -> DataFrame:
    """Successes of each ``unit`` beside those that its mix of groups would lead one to expect.

    A row's chance is the rate of ``y`` among all rows with the same ``mix``
    columns.  Rows are folded into cells of unit and mix first; everything else
    follows from the cells.  Returns ``unit, n, observed, expected, difference,
    z``; ``z`` is the difference in standard deviations, null where chance leaves none.
    """
    cells = df.groupBy(unit, *mix).agg(F.count(F.lit(1)).alias("n"), F.count_if(F.col(y).cast("boolean")).alias("observed"))
    chances = cells.groupBy(*mix).agg((F.sum("observed") / F.sum("n")).alias("chance"))
    chance = F.col("chance")
    summed = join_groups(cells, chances, mix).groupBy(unit).agg(
        F.sum("n").alias("n"), F.sum("observed").alias("observed"), F.sum(F.col("n") * chance).alias("expected"),
        F.sqrt(F.sum(F.col("n") * chance * (1 - chance))).alias("_spread"))
    difference = F.col("observed") - F.col("expected")
    return summed.select(unit, "n", "observed", "expected", difference.alias("difference"),
                         F.try_divide(difference, F.col("_spread")).alias("z"))
