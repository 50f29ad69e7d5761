"""Exact quantiles against numpy, including groups large enough to use the sketch bracket."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest
from tidewater.operators.quantiles import exact_median, exact_quantiles_long, rank_brackets


def test_small_fixture(spark):
    df = spark.createDataFrame([(float(v),) for v in [0, 1, 2, 3, 5, 8, 13, 40]], "value double")
    df = df.selectExpr("'x' AS g", "value")
    got = {r["p"]: r["quantile"] for r in exact_quantiles_long(df, ["g"], [0.25, 0.5, 0.75]).collect()}
    assert got == pytest.approx({0.25: 1.75, 0.5: 4.0, 0.75: 9.25})


@pytest.mark.parametrize("accuracy", [50, 10000])
def test_matches_numpy_with_hot_value_and_groups(spark, accuracy):
    rng = np.random.default_rng(7)
    rows = []
    # Group "a": 6000 values, a third of them one hot value; "b": a few; "c": one.
    for v in np.concatenate([rng.lognormal(2, 1, 4000), np.full(2000, 3.25)]):
        rows.append(("a", float(v)))
    rows += [("b", 1.0), ("b", 2.0), ("b", 2.0), ("b", 10.0), ("c", 5.0), ("b", None)]
    df = spark.createDataFrame(rows, "g string, value double").repartition(7)
    probs = [0.0, 0.1, 0.25, 0.5, 0.75, 0.9, 1.0]
    got = {(r["g"], r["p"]): r["quantile"]
           for r in exact_quantiles_long(df, ["g"], probs, accuracy=accuracy).collect()}
    for g in ["a", "b", "c"]:
        vals = np.array([v for k, v in rows if k == g and v is not None])
        for p in probs:
            assert got[(g, p)] == pytest.approx(float(np.quantile(vals, p)), rel=1e-12), (g, p)


def test_median_of_nothing_is_null(spark):
    df = spark.createDataFrame([(None,)], "age double")
    assert exact_median(df, "age").first()["median"] is None


def test_brackets_hold_few_values_however_large_the_group(spark):
    accuracy, probs = 200, [0.0, 0.25, 0.5, 0.999]
    for n in (3_000, 300_000):
        rng = np.random.default_rng(n)
        # A third of the values are equal, and the others spread over many magnitudes.
        values = np.where(rng.random(n) < 1 / 3, 1.0, np.exp(rng.normal(0, 6, n)))
        df = spark.createDataFrame(pd.DataFrame({"g": "hot", "value": values}))
        targets = rank_brackets(df.select("g", df.value.alias("v")), ["g"], probs, accuracy).collect()
        assert max(len(np.unique(values[(values >= t["lo"]) & (values <= t["hi"])])) for t in targets) <= 5 * accuracy
        got = {r["p"]: r["quantile"] for r in exact_quantiles_long(df, ["g"], probs, accuracy=accuracy).collect()}
        assert got == pytest.approx({p: np.quantile(values, p) for p in probs}, rel=1e-12)


def test_a_null_key_is_a_group_of_its_own(spark):
    df = spark.createDataFrame([(None, 1.0), (None, 4.0), ("a", 3.0)], "g string, value double")
    assert {r["g"]: r["quantile"] for r in exact_quantiles_long(df, ["g"], [0.5]).collect()} == {None: 2.5, "a": 3.0}
