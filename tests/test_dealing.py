"""Steps over whole rows deal them out before they compare them, so that no task holds a whole input split."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tidewater.operators import cleaning, quantiles
from tidewater.operators import profiling as P
from tidewater.operators.cleaning import drop_duplicates
from tidewater.operators.readings import spikes


def _steps(df) -> str:
    """The physical plan, first step last."""
    return df._jdf.queryExecution().executedPlan().toString()


def _rows(spark):
    rows = [(i % 7, f"t{i % 3}", None if i % 5 == 0 else float(i % 4), i % 2 == 0) for i in range(200)]
    return spark.createDataFrame(rows, "a int, b string, c double, d boolean").repartition(3)


def test_repeated_rows_meet_before_they_are_folded(spark):
    df = _rows(spark)
    for cols in (None, ["a", "b"]):
        found = drop_duplicates(df, cols)
        steps = _steps(found)
        assert steps.rfind("HashAggregate") < steps.rfind("Exchange hashpartitioning")
        assert found.count() == len(df.toPandas().drop_duplicates(cols))


def test_fingerprints_meet_before_they_are_counted(spark):
    df = _rows(spark)
    found = P.duplicate_count(df)
    steps = _steps(found)
    assert steps.rfind("HashAggregate") < steps.rfind("Exchange hashpartitioning")
    assert found.first()["distinct_rows"] == len(df.toPandas().drop_duplicates())


@pytest.mark.parametrize("rows_per_task", [1, 300_000])
def test_sensitivity_sends_a_row_once_for_half_of_the_columns(spark, monkeypatch, rows_per_task):
    monkeypatch.setattr(P, "ROWS_PER_TASK", rows_per_task)
    df = _rows(spark)
    table = df.toPandas()
    expected = {left_out: len(table) - len(table.drop_duplicates([c for c in table if c != left_out])) for left_out in [None, *table]}
    assert {r["left_out"]: r["duplicates"] for r in P.duplicate_sensitivity(df).collect()} == expected
    if rows_per_task > 1:
        steps = _steps(P._repeats_without(df, [0, 1], [2, 3], whole=True))
        assert steps.rfind("Generate") < steps.rfind("Exchange hashpartitioning(_key")


def test_sensitivity_of_one_column_and_of_no_rows(spark):
    one = spark.createDataFrame([(1,), (1,), (None,)], "a int")
    assert {r["left_out"]: r["duplicates"] for r in P.duplicate_sensitivity(one).collect()} == {None: 1, "a": 2}
    assert {r["duplicates"] for r in P.duplicate_sensitivity(_rows(spark).limit(0)).collect()} == {0}


def test_spikes_are_chosen_from_written_values_without_another_shuffle(spark):
    hours = pd.date_range("2020-01-01", periods=60, freq="D")
    rows = [(1, t.to_pydatetime(), 500.0 if i == 30 else float(i % 3), None) for i, t in enumerate(hours)]
    found = spikes(spark.createDataFrame(rows, "series_id long, observed_at timestamp, value double, flag string"))
    assert "Exchange hashpartitioning" not in _steps(found)
    assert found.agg(F.max("value"), F.count("value")).first() == (500.0, 1)


def test_more_rows_are_dealt_into_more_parts(spark, monkeypatch):
    monkeypatch.setattr(cleaning, "ROWS_PER_TASK", 10)
    table = spark.range(200).select((F.col("id") % 50).alias("a"))
    found = drop_duplicates(table)
    assert found.rdd.getNumPartitions() >= 20 and found.count() == 50


def test_rows_are_dealt_without_sorting_them_first(spark, monkeypatch):
    monkeypatch.setattr(cleaning, "ROWS_PER_TASK", 1)
    found = drop_duplicates(spark.range(300).select((F.col("id") % 50).alias("a")))
    # With more parts than this, Spark sorts a task's rows in memory before it writes them.
    assert found.rdd.getNumPartitions() <= 200 and found.count() == 50


def test_large_groups_fold_what_lies_between_the_brackets(spark):
    values = spark.range(50_000).select(F.lit("x").alias("g"), (F.col("id") * 0.5).alias("v"))
    probs = [0.25, 0.5]
    targets = quantiles.rank_brackets(values, ["g"], probs, 1000)
    assert quantiles._folded(values, targets, ["g"], probs, 1000).distinct().count() < 2_000
    found = quantiles.exact_quantiles_long(values, ["g"], probs, value="v", accuracy=1000).orderBy("p").collect()
    assert [r["quantile"] for r in found] == [49_999 * 0.5 * p for p in probs]
