"""Distributions per group: each group as if it were alone, and numpy on the same values."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same_rows
from tidewater.operators.normality import shapiro_wilk
from tidewater.plans.cleaned import cleaned_manifest
from tidewater.plans.distributions import MEASURES, class_distributions_job, distribution_review
from tidewater.sources.published import Published


@pytest.fixture(scope="module")
def groups(spark):
    """A group with most rows, one of few distinct values, one constant, one without values, one without a key."""
    rng = np.random.default_rng(3)
    parts = {"hot": rng.lognormal(3, 1, 6000), "few": np.append(rng.integers(0, 4, 298), [30.0, -20.0]), "one": np.full(20, 7.0),
             "none": np.full(5, np.nan), None: rng.normal(-50, 2, 200)}
    rows = pd.concat([pd.DataFrame({"g": g, "x": v, "y": v[::-1] * 2}) for g, v in parts.items()])
    return spark.createDataFrame(rows, "g string, x double, y double").repartition(5).cache()


def test_normality_has_a_bounded_sample_for_every_group_and_column(groups):
    got = {(r["g"], r["column_name"]): r for r in shapiro_wilk(groups, ["x", "y"], keys=["g"]).collect()}
    assert {k: r["n"] for k, r in got.items() if k[1] == "x"} == {("hot", "x"): 500, ("few", "x"): 300, ("one", "x"): 20, (None, "x"): 200}
    assert not got["hot", "x"]["normal"] and got[None, "y"]["normal"] and got["one", "x"]["w"] is None
    again = shapiro_wilk(groups.repartition(13), ["x", "y"], keys=["g"]).collect()
    assert_same_rows([tuple(r) for r in got.values()], [tuple(r) for r in again])


def test_class_review_equals_reviews_of_single_classes(spark, small_dir):
    got = class_distributions_job(spark, small_dir)
    rows = got.collect()
    cleaned = cleaned_manifest(spark, small_dir)
    assert sorted((r["pclass"], r["column_name"]) for r in rows) == sorted((c, m) for c in (1, 2, 3) for m in MEASURES)
    alone = distribution_review(cleaned.where("pclass = 2"), MEASURES, ["pclass"]).collect()
    assert_same_rows([tuple(r) for r in rows if r["pclass"] == 2], [tuple(r) for r in alone], rel=1e-9)
    table = cleaned.toPandas()
    for r in rows:
        values = table.loc[table.pclass == r["pclass"], r["column_name"]].dropna().astype(float)
        want = (len(values), values.mean(), values.std(), values.median(), values.skew(), values.kurt(), np.log1p(values).skew())
        assert (r["n"], r["mean"], r["std"], r["median"], r["skewness"], r["kurtosis"], r["skewness_log"]) == pytest.approx(want)
    bins = Published(spark, "class_histograms").read().groupBy("pclass", "column_name").agg(F.sum("n").alias("n")).collect()
    assert {(r["pclass"], r["column_name"], r["n"]) for r in bins} == {(r["pclass"], r["column_name"], r["n"]) for r in rows}
    assert Published(spark, "class_density_curves").read().count() == 200 * len(rows)
