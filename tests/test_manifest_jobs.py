"""First rows, filter options and the strict row count of the cleaned manifest."""

from __future__ import annotations

from collections import Counter

import pandas as pd
import pytest

from tidewater.plans import manifest
from tidewater.plans.cleaned import cleaned_manifest


def test_head_rows_are_rows_of_the_cleaned_manifest(spark, small_dir):
    head = manifest.head_rows_job(spark, small_dir)
    rows = Counter(map(tuple, head.collect()))
    assert sum(rows.values()) == 5
    assert not rows - Counter(map(tuple, cleaned_manifest(spark, small_dir).select(*head.columns).collect()))


def test_filter_options_follow_the_raw_table(spark, small_dir):
    got = manifest.filter_options_job(spark, small_dir).orderBy("dimension", "position").collect()
    raw = pd.read_parquet(f"{small_dir}/passengers.parquet")
    for name in ["sex", "embark_town"]:
        want = list(dict.fromkeys(raw[name].dropna().str.strip().str.lower()))
        assert [r["value"].lower() for r in got if r["dimension"] == name] == want
    assert [r["value"] for r in got if r["dimension"] == "pclass"] == ["1", "2", "3"]


def test_strict_row_count_fails_on_a_difference(spark, small_dir):
    n = cleaned_manifest(spark, small_dir).count()
    manifest.expect_cleaned_row_count_job(spark, small_dir, expected=n, strict=True).collect()
    with pytest.raises(Exception, match="(?i)row"):
        manifest.expect_cleaned_row_count_job(spark, small_dir, expected=n + 1, strict=True).collect()
