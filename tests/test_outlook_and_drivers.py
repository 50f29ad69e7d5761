"""Forecasts past the last month, holdout comparisons and the odds of an outcome."""

from __future__ import annotations

import math
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from tidewater.operators.odds import outcome_odds
from tidewater.plans import series


@pytest.fixture(scope="module")
def readings_dir(spark, tmp_path_factory):
    """Invented monthly readings: a yearly pattern with a trend (1), noise (2), and ten months only (3)."""
    noise = np.random.default_rng(5).normal(size=80)
    rows = [(1, m, 100.0 + 0.5 * m + 3 * math.sin(m % 12)) for m in range(80)]
    rows += [(2, m, 50.0 + float(noise[m])) for m in range(80)] + [(3, m, 1.0) for m in range(10)]
    folder = str(tmp_path_factory.mktemp("outlook"))
    at = F.make_timestamp(F.lit(2000) + F.floor(F.col("m") / 12), F.col("m") % 12 + 1, F.lit(15), F.lit(0), F.lit(0), F.lit(0))
    (spark.createDataFrame(rows, "series_id long, m int, value double")
     .select("series_id", at.alias("observed_at"), "value", F.lit(None).cast("string").alias("flag"), at.alias("loaded_at"))
     .write.parquet(os.path.join(folder, "readings.parquet")))
    return folder


def test_outlook_continues_a_pattern_with_its_trend(spark, readings_dir):
    rows = series.series_outlook_job(spark, readings_dir).orderBy("series_id", "step").collect()
    assert [(r.series_id, r.step) for r in rows] == [(s, i) for s in (1, 2) for i in range(1, 25)]
    first = rows[:24]
    assert {r.method for r in first} == {"sarima"}
    assert str(first[0].period) == "2006-09-30"
    for r in first:
        m = 79 + r.step
        assert r.forecast == pytest.approx(100 + 0.5 * m + 3 * math.sin(m % 12), rel=0.01)
        assert r.lower <= r.forecast <= r.upper
    assert len({r.method for r in rows[24:]}) == 1


def test_model_beats_repetition_where_there_is_a_trend(spark, readings_dir):
    found = {r.series_id: r for r in series.forecast_improvement_job(spark, readings_dir).collect()}
    assert set(found) == {1, 2}
    assert found[1].naive_mae == pytest.approx(9.0) and found[1].improvement_pct > 99


def test_alignment_keeps_every_month_once(spark, readings_dir):
    rows = series.forecast_alignment_job(spark, readings_dir).where("series_id = 1").orderBy("period").collect()
    assert len(rows) == len({r.period for r in rows}) == 80
    assert all((r.naive is None) == (r.forecast is None) == (r.split == "train") for r in rows)


def odds(df):
    return {r.term: r for r in outcome_odds(df, "y", {"x": F.col("x")}).collect()}


def test_odds_of_a_two_by_two_table(spark):
    # 30 of 40 against 10 of 40: the odds ratio is 3 / (1/3) = 9.
    rows = [(True, 1.0)] * 30 + [(False, 1.0)] * 10 + [(True, 0.0)] * 10 + [(False, 0.0)] * 30 + [(True, None), (None, 1.0), (True, float("nan"))]
    df = spark.createDataFrame(rows, "y boolean, x double")
    once, twice = odds(df), odds(df.union(df))
    assert once["x"].n == 80 and once["x"].odds_ratio == pytest.approx(9, rel=1e-6)
    assert once["intercept"].coefficient == pytest.approx(-math.log(3), rel=1e-6)
    assert once["x"].std_error == pytest.approx(math.sqrt(2 / 30 + 2 / 10), rel=1e-5)
    assert twice["x"].std_error == pytest.approx(once["x"].std_error / math.sqrt(2), rel=1e-5)


@pytest.mark.parametrize("rows", [[], [(True, 1.0), (False, 0.0)] * 9, [(True, 1.0), (False, 1.0)], [(True, 1.0), (True, 0.0)]])
def test_odds_without_a_finite_answer_are_null(spark, rows):
    found = odds(spark.createDataFrame(rows, "y boolean, x double"))
    assert [(r.n, r.coefficient, r.odds_ratio, r.std_error) for r in found.values()] == [(len(rows), None, None, None)] * 2


def test_terms_that_depend_on_each_other_have_no_estimates(spark):
    # Made-up passengers of two classes only, so one class flag is the other's opposite.
    rows = [(i % 3 == 0, float(i % 2), float(i % 7)) for i in range(200)]
    terms = {"first": F.col("c"), "second": 1 - F.col("c"), "age": F.col("age")}
    found = outcome_odds(spark.createDataFrame(rows, "y boolean, c double, age double"), "y", terms).collect()
    assert [(r.n, r.coefficient, r.odds_ratio, r.std_error) for r in found] == [(200, None, None, None)] * 4
