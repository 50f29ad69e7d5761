"""Normality test, k-means, sampling and bootstrap intervals on made-up data."""

from __future__ import annotations

import math
from fractions import Fraction
from statistics import NormalDist

import numpy as np
import pandas as pd
import pytest
from tidewater.operators.binomial_kernel import binomial_quantile
from tidewater.operators.normality import shapiro_wilk
from tidewater.operators.normality_kernel import shapiro_wilk as sw_kernel
from tidewater.operators.sampling import bootstrap_mean_interval, bootstrap_rate_interval, sample_rows


def test_shapiro_wilk_known_values():
    w, p = sw_kernel(np.array([1.0, 2.0, 4.0]))
    assert w == pytest.approx(0.9642857, abs=1e-6)
    assert p == pytest.approx(0.6368869, abs=1e-5)
    assert sw_kernel(np.array([2.0, 2.0, 2.0])) == (None, None)


def test_shapiro_wilk_tells_normal_from_skewed(spark):
    rng = np.random.default_rng(5)
    rows = [(float(a), float(b)) for a, b in zip(rng.normal(10, 2, 800), rng.exponential(3, 800))]
    df = spark.createDataFrame(rows, "normal double, skewed double")
    got = {r["column_name"]: r for r in shapiro_wilk(df, ["normal", "skewed"], size=500).collect()}
    assert got["normal"]["n"] == 500 and got["normal"]["normal"]
    assert not got["skewed"]["normal"] and got["skewed"]["p_value"] < 1e-6


def test_sample_is_exact_size_and_partition_independent(spark):
    rows = [(i % 37, float(i % 5)) for i in range(3000)] + [(999, 1.0)] * 800
    df = spark.createDataFrame(rows, "k long, v double")
    a = sorted(tuple(r) for r in sample_rows(df.repartition(3), 500, 42).collect())
    b = sorted(tuple(r) for r in sample_rows(df.repartition(11), 500, 42).collect())
    assert len(a) == 500 and a == b
    assert len(sample_rows(df.limit(20), 500, 42).collect()) == 20


def test_bootstrap_interval_close_to_resampling(spark):
    rng = np.random.default_rng(1)
    outcomes = (rng.random(300) < 0.3).astype(int)
    df = spark.createDataFrame([("g", int(o)) for o in outcomes], "grp string, y int")
    r = bootstrap_rate_interval(df, "y", ["grp"]).first()
    boots = rng.choice(outcomes, size=(4000, len(outcomes))).mean(axis=1)
    lo, hi = np.percentile(boots, [2.5, 97.5])
    assert r["rate"] == pytest.approx(outcomes.mean())
    assert r["lower"] == pytest.approx(lo, abs=0.02)
    assert r["upper"] == pytest.approx(hi, abs=0.02)


@pytest.mark.parametrize("n, p", [(1, 0.5), (12, 0.3), (300, 0.01), (5_000, 0.62)])
def test_binomial_quantiles_match_summed_terms(n, p):
    terms = np.cumsum([math.comb(n, k) * Fraction(p) ** k * Fraction(1 - p) ** (n - k) for k in range(n + 1)]) if n <= 300 else None
    for q in [0.025, 0.5, 0.975]:
        got = binomial_quantile(n, p, q)
        if terms is not None:
            assert got == next(k for k, total in enumerate(terms) if total >= q)
        else:
            assert got == pytest.approx(n * p + NormalDist().inv_cdf(q) * math.sqrt(n * p * (1 - p)), abs=1.5)


def test_binomial_quantiles_of_a_very_large_group():
    n, p = 10**10, 0.4
    assert binomial_quantile(n, p, 0.975) == pytest.approx(n * p + 1.959964 * math.sqrt(n * p * (1 - p)), abs=3)


def test_normality_test_refuses_samples_beyond_its_range(spark):
    with pytest.raises(ValueError, match="at most 5000"):
        shapiro_wilk(spark.range(10).selectExpr("double(id) AS x"), ["x"], size=6_000)


def test_mean_interval_agrees_with_plain_resampling(spark):
    rng = np.random.default_rng(4)
    values = {("skewed", 1): rng.lognormal(3, 1, 400), ("large", 2): 1e6 + rng.normal(0, 1, 30_000), (None, 3): np.array([0.1] * 7), ("two", 4): np.array([1.0, 5.0])}
    rows = pd.concat([pd.DataFrame({"g": g, "k": k, "x": v}) for (g, k), v in values.items()] + [pd.DataFrame({"g": ["none"], "k": [5], "x": [np.nan]})])
    found = {(r["g"], r["k"]): r for r in bootstrap_mean_interval(spark.createDataFrame(rows, "g string, k int, x double"), ["x"], ["g", "k"]).collect()}
    assert set(found) == set(values)
    for key, v in values.items():
        r = found[key]
        assert r["n"] == len(v) and r["mean"] == pytest.approx(v.mean(), rel=1e-12) and v.min() <= r["lower"] <= r["mean"] <= r["upper"] <= v.max()
        if len(v) > 30:
            plain = np.array([rng.choice(v, len(v)).mean() for _ in range(2000)])
            assert 0.5 < (plain < r["lower"]).mean() * 100 < 6 and 94 < (plain < r["upper"]).mean() * 100 < 99.5
    assert found[None, 3]["lower"] == found[None, 3]["upper"] == found[None, 3]["mean"]
