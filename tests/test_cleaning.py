"""The cleaning order on a small hand-made manifest (rows invented for the test).

Each ordering mistake gives a different answer here: deduplicating after the
label clean-up or after dropping ``deck`` merges different rows, and taking
the median before deduplication or after the row drop gives 31, not 35.5.
"""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tidewater.operators import profiling as P
from tidewater.plans.cleaned import CLEANED_SCHEMA, clean
from tidewater.sources.tables import PASSENGER_SCHEMA

# Made-up passenger rows: two pairs of exact copies, one pair differing only
# in deck, untidy sex label, missing ages and one row without a port.
ROWS = [
    (1, 1, 1, "female", 40.0, 1, 0, 80.0, "C", "First", "woman", False, "B", "Cherbourg", "yes", False),
    (1, 1, 1, "female", 40.0, 1, 0, 80.0, "C", "First", "woman", False, "D", "Cherbourg", "yes", False),
    (1, 0, 3, "male", 20.0, 0, 0, 8.0, "S", "Third", "man", True, None, "Southampton", "no", True),
    (1, 0, 3, "male", 20.0, 0, 0, 8.0, "S", "Third", "man", True, None, "Southampton", "no", True),
    (1, 0, 3, "male", None, 0, 0, 7.0, "Q", "Third", "man", True, None, "Queenstown", "no", True),
    (1, 0, 3, "male", None, 0, 0, 7.0, "Q", "Third", "man", True, None, "Queenstown", "no", True),
    (1, 1, 3, " MALE ", 26.0, 0, 0, 0.0, "S", "Third", "man", True, None, "Southampton", "yes", True),
    (1, 1, 2, "female", 4.0, 1, 2, 36.0, "S", "Second", "child", False, None, "Southampton", "yes", False),
    (1, 0, 2, "male", 55.0, 0, 0, 13.0, "S", "Second", "man", True, None, "Southampton", "no", True),
    (1, 0, 1, "male", 31.0, 0, 1, 496.0, "C", "First", "man", True, "A", "Cherbourg", "no", False),
    (1, 1, 1, "female", 70.0, 0, 0, 90.0, None, "First", "woman", False, "B", None, "yes", True),
]


@pytest.fixture(scope="module")
def raw(spark):
    return spark.createDataFrame(ROWS, PASSENGER_SCHEMA)


@pytest.fixture(scope="module")
def cleaned(raw):
    return clean(raw).cache()


def test_row_counts(raw, cleaned):
    assert raw.count() == 11
    assert raw.dropDuplicates().count() == 9
    assert cleaned.count() == 8
    assert [(f.name, f.dataType) for f in cleaned.schema] == [(f.name, f.dataType) for f in CLEANED_SCHEMA]


def test_duplicates_with_and_without_deck(raw):
    sens = {r["left_out"]: r["duplicates"] for r in P.duplicate_sensitivity(raw).collect()}
    assert sens[None] == 2
    assert sens["deck"] == 3


def test_imputed_age_is_median_after_dedup_before_drop(cleaned):
    filled = cleaned.where("age_missing").select("age").distinct().collect()
    assert [r["age"] for r in filled] == [35.5]


def test_means_and_rates(cleaned):
    r = cleaned.agg(F.avg(F.col("survived").cast("double")).alias("s"), F.avg("fare").alias("f"),
                    F.avg("age").alias("a"), F.avg("fare_per_person").alias("p")).first()
    assert r["s"] == pytest.approx(0.5)
    assert r["f"] == pytest.approx(90.0)
    assert r["a"] == pytest.approx(31.4375)
    assert r["p"] == pytest.approx(45.625)
    by_class = {x["pclass"]: x["r"] for x in cleaned.groupBy("pclass").agg(
        F.avg(F.col("survived").cast("double")).alias("r")).collect()}
    assert by_class == pytest.approx({1: 2 / 3, 2: 1 / 2, 3: 1 / 3})
    by_sex = {x["sex"]: x["r"] for x in cleaned.groupBy("sex").agg(
        F.avg(F.col("survived").cast("double")).alias("r")).collect()}
    assert by_sex == pytest.approx({"female": 1.0, "male": 0.2})


def test_flags_and_counts(cleaned):
    r = cleaned.agg(F.count_if("age_missing").alias("m"), F.count_if("is_alone").alias("a"),
                    F.count_if(F.col("fare") == 0).alias("z")).first()
    assert (r["m"], r["a"], r["z"]) == (1, 4, 1)


def test_labels_are_normalised_without_merging_rows(cleaned):
    assert sorted(r["sex"] for r in cleaned.select("sex").distinct().collect()) == ["female", "male"]


def test_unicode_white_space_is_stripped(spark):
    from tidewater.functions.text import normalize_text

    # Invented labels padded with tab, no-break space, ideographic space and newline.
    df = spark.createDataFrame([("\tMale",), ("female ",), ("　Q ",), ("x\n",), (None,)], "s string")
    got = [r[0] for r in df.select(normalize_text("s")).collect()]
    assert got == ["male", "female", "q", "x", None]


def test_schema_is_validated(spark):
    from tidewater.sources.tables import validate_schema

    bad = spark.createDataFrame([(1,)], "voyage_id int")
    with pytest.raises(ValueError):
        validate_schema(bad, PASSENGER_SCHEMA, "passengers")


def test_repeats_are_counted_without_moving_whole_rows(spark):
    df = spark.createDataFrame([("a", None, 0.0), ("a", None, -0.0), (None, "a", 0.0), ("a", "a", None)], "note string, other string, x double")
    found = P.duplicate_count(df)
    assert tuple(found.first()) == (4, 3, 1)
    assert "hashpartitioning(note" not in found._jdf.queryExecution().toString()
