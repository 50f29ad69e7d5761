"""CSV export and ingest round trips, parse failures and file freshness."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same_rows
from tidewater.plans.cleaned import CLEANED_SCHEMA, cleaned_location, cleaned_manifest, published_manifest
from tidewater.sources.csv import fields_span_lines, read_csv_typed, write_csv
from tidewater.sources.freshness import source_freshness
from tidewater.sources.published import Published
from tidewater.sources.tables import PASSENGER_SCHEMA, read_passengers


def scratch(name: str) -> str:
    return os.path.join(tempfile.mkdtemp(prefix="tidewater-csv-"), name)


def test_manifest_round_trips_with_both_null_spellings(spark, small_dir):
    raw = read_passengers(spark, small_dir)
    plain = scratch("plain")
    write_csv(raw, plain)
    tokens = scratch("tokens")
    as_text = [F.coalesce(F.col(f.name).cast("string"), F.lit("NA")).alias(f.name) for f in raw.schema.fields]
    write_csv(raw.select(*as_text), tokens)
    want = [tuple(r) for r in raw.collect()]
    assert_same_rows([tuple(r) for r in read_csv_typed(spark, plain, PASSENGER_SCHEMA).collect()], want, rel=0)
    assert_same_rows([tuple(r) for r in read_csv_typed(spark, tokens, PASSENGER_SCHEMA).collect()], want, rel=0)


def test_awkward_text_and_doubles_survive(spark):
    # Invented values: commas, quotes, newlines, padding, Unicode and awkward doubles.
    rows = [(1, 'a,b "quoted"', 0.1 + 0.2, "  padded  "), (2, "line\nbreak", 1e-300, " nbsp"),
            (3, None, None, ""), (4, "naïve ☃", -0.0, "x")]
    df = spark.createDataFrame(rows, "id long, t string, d double, u string")
    path = scratch("awkward")
    write_csv(df, path)
    back = read_csv_typed(spark, path, df.schema, null_tokens=())
    assert_same_rows([tuple(r) for r in back.collect()], rows, rel=0)


def test_bad_field_fails_the_job(spark):
    path = scratch("bad")
    os.makedirs(path)
    with open(os.path.join(path, "part-0.csv"), "w") as fh:
        fh.write("a,b\n1,2.5\nx,3\n4,y\n,\n")
    schema = PASSENGER_SCHEMA.__class__.fromJson(
        {"type": "struct", "fields": [{"name": "a", "type": "long", "nullable": True, "metadata": {}},
                                      {"name": "b", "type": "double", "nullable": True, "metadata": {}}]})
    with pytest.raises(ValueError, match="2 rows of .* failed to parse"):
        read_csv_typed(spark, path, schema)


def test_large_files_are_split_unless_a_field_spans_lines(spark):
    # Invented text with quotes and commas in many rows, and one line break in the second table.
    rows = spark.range(20_000).selectExpr("id", """concat('say "', id, '", ', repeat('x', 100)) AS t""")
    for table, spans in ((rows, False), (rows.union(spark.createDataFrame([(-1, 'a "b\nc')], rows.schema)), True)):
        path = scratch("split")
        write_csv(table.coalesce(1), path)
        assert fields_span_lines(spark, path) is spans
        size = spark.conf.get("spark.sql.files.maxPartitionBytes")
        spark.conf.set("spark.sql.files.maxPartitionBytes", "500000")
        try:
            back = read_csv_typed(spark, path, rows.schema)
            assert (len(back.inputFiles()) > 2) is not spans
        finally:
            spark.conf.set("spark.sql.files.maxPartitionBytes", size)
        assert back.exceptAll(table).isEmpty() and back.count() == table.count()


def test_published_files_are_replaced_without_disturbing_readers(spark):
    table = Published(spark, "test", os.path.basename(tempfile.mkdtemp()))
    assert table.path() is None
    first = table.replace_table(spark.range(3))
    table.replace_table(spark.range(5))
    assert table.read().count() == 5 and first.count() == 3
    table.replace_table(spark.range(7))
    assert table.read().count() == 7
    assert len(os.listdir(table.folder)) == 2 * 2 + 2  # two versions and their pointers, with checksums


def test_a_second_export_replaces_the_first(spark, small_dir):
    from tidewater.plans.files import csv_export_cleaned_job, exported_manifest

    csv_export_cleaned_job(spark, small_dir)
    first = exported_manifest(spark, small_dir).path()
    csv_export_cleaned_job(spark, small_dir)
    second = exported_manifest(spark, small_dir).path()
    assert first != second and spark.read.option("header", True).csv(second).count() == cleaned_manifest(spark, small_dir).count()
    assert published_manifest(spark, small_dir).path() == cleaned_location(spark, small_dir)


def test_cleaned_export_reads_back(spark, small_dir):
    from tidewater.plans.files import csv_export_cleaned_job

    back = csv_export_cleaned_job(spark, small_dir)
    assert [(f.name, f.dataType) for f in back.schema] == [(f.name, f.dataType) for f in CLEANED_SCHEMA]
    assert_same_rows([tuple(r) for r in back.collect()],
                     [tuple(r) for r in cleaned_manifest(spark, small_dir).collect()], rel=0)


def test_freshness_counts_rows_per_file(spark, small_dir):
    rows = source_freshness(read_passengers(spark, small_dir)).collect()
    assert len(rows) == 1
    assert rows[0]["row_count"] == read_passengers(spark, small_dir).count()
    assert rows[0]["modified_text"] == rows[0]["modified_at"].strftime("%Y-%m-%d %H:%M")
