"""Shared column expressions and table helpers of the training-data operators."""

from __future__ import annotations

import math
import string
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.session import fresh_path, shared_dir

#: A run of letters, digits and non-ASCII characters.
WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
#: A run of characters other than ASCII white space.
TOKEN = r"[^\x20\x09-\x0D]+"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    shared_dir(spark)  # checkpoints need it
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def ascii_lower(text: Column) -> Column:
    """Lower-case A to Z only; every other character stays as it is."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def words(text: Column) -> Column:
    """The lower-cased words of a text; an empty array for null."""
    return F.coalesce(F.regexp_extract_all(ascii_lower(text), F.lit(WORD), F.lit(0)),
                      F.array().cast("array<string>"))


def text_key(text: Column) -> Column:
    """Hash that tells apart texts filed under the same document id."""
    return F.xxhash64(text)


def sha256_text(text: Column) -> Column:
    return F.sha2(text.cast("binary"), 256)


def written(table: DataFrame, name: str) -> DataFrame:
    """The table as Parquet below the session's shared folder: smaller than a checkpoint, and as safe."""
    path = fresh_path(table.sparkSession, name)
    table.write.parquet(path)
    return table.sparkSession.read.parquet(path)


def meeting_blocks(table: DataFrame, key: str, member: str, most: int) -> DataFrame:
    """Split large groups so that any two members of a group still meet.

    Groups of up to ``most`` rows become one block.  A larger group is dealt
    into parts by a hash of ``member``, and every pair of parts forms a block,
    so no block holds much over ``2 * most`` rows and no pair is lost.  Rows of
    groups with a single member are left out: they have nobody to meet.  Adds
    ``block``, a hash that names the block.  The sizes go through a written
    table, so that the join deals both sides anew and Spark can split a hot key.
    """
    sizes = written(table.groupBy(key).agg(F.count(F.lit(1)).alias("_size")).where("_size > 1"), "sizes")
    parts = F.ceil(F.col("_size") / F.lit(most)).cast("int")
    part = F.pmod(F.xxhash64(F.lit("part"), F.col(member)), F.col("_parts")).cast("int")
    others = F.filter(F.sequence(F.lit(0), F.col("_parts") - 1), lambda o: o != F.col("_part"))
    partners = F.when(F.col("_parts") == 1, F.array(F.lit(0))).otherwise(others)
    return (table.join(sizes, key)
            .withColumn("_parts", parts).withColumn("_part", part)
            .withColumn("_other", F.explode(partners))
            .withColumn("block", F.xxhash64(key, F.least("_part", "_other"), F.greatest("_part", "_other")))
            .drop("_size", "_parts", "_part", "_other"))


def connected_components(edges: DataFrame) -> DataFrame:
    """Label the nodes of ``edges(a, b)`` with the smallest node they reach.

    Alternates two grouped steps: each node hands its larger neighbours, then
    its smaller ones, to the smallest node it knows.  The edge table never
    grows and paths shorten by about half each time, until every node is either
    a smallest one or linked to its smallest one alone.  Each step goes through
    a written table: nothing is computed twice, and the joins deal both sides
    anew, so that Spark can split a node with very many neighbours.  Returns
    ``node, component``.
    """
    def distinct_edges(pairs: DataFrame) -> DataFrame:
        edges = pairs.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
        return written(edges, "edges")

    def fold(pairs: DataFrame) -> DataFrame:
        lowest = pairs.groupBy("a").agg(F.min("b").alias("low")).withColumn("low", F.least("a", "low"))
        return pairs.join(written(lowest, "lowest"), "a")

    def settled(pairs: DataFrame) -> bool:
        ends = pairs.select(F.explode(F.array(F.struct(F.col("a").alias("node"), F.lit(1).alias("smaller")),
                                              F.struct(F.col("b").alias("node"), F.lit(0).alias("smaller")))).alias("end"))
        counts = ends.groupBy("end.node").agg(F.sum("end.smaller").alias("smaller"), F.count(F.lit(1)).alias("links"))
        return counts.where("smaller > 0 and links > 1").isEmpty()

    current = distinct_edges(edges)
    while not settled(current):
        both = current.union(current.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = distinct_edges(fold(both).where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")))
        down = fold(large)
        current = distinct_edges(down.select("a", F.col("low").alias("b"))
                                 .union(down.where("b <> low").select(F.col("b").alias("a"), F.col("low").alias("b"))))
    return (current.select(F.col("a").alias("node"), F.col("b").alias("component"))
            .union(current.select(F.col("b"), F.col("b")).distinct()))


def parts_for(rows: int, per_part: int) -> int:
    return max(1, math.ceil(rows / per_part))


def whole_groups(batches: Iterator[pd.DataFrame], column: str) -> Iterator[pd.DataFrame]:
    """Runs of equal ``column`` from sorted batches, each run whole."""
    rest: list[pd.DataFrame] = []
    for batch in batches:
        if not len(batch):
            continue
        values = batch[column].to_numpy()
        cuts = np.flatnonzero(values[1:] != values[:-1]) + 1
        if rest and rest[-1][column].iloc[-1] != values[0]:
            yield pd.concat(rest) if len(rest) > 1 else rest[0]
            rest = []
        for start, end in zip([0, *cuts[:-1]], cuts):
            yield pd.concat([*rest, batch.iloc[start:end]]) if rest else batch.iloc[start:end]
            rest = []
        rest.append(batch.iloc[cuts[-1] if len(cuts) else 0:])
    if rest:
        yield pd.concat(rest) if len(rest) > 1 else rest[0]


def by_group(table: DataFrame, column: str) -> DataFrame:
    """Rows of one group together, in one partition and in order."""
    return table.repartition(column).sortWithinPartitions(column)
