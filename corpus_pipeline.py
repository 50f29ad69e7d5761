"""Prepare a training corpus: five stages from raw documents to a weighted mix.

Each stage takes the documents that the one before has kept and returns its
own; ``run`` writes every stage's result as Parquet below the session's
``spark.checkpoint.dir`` and reads it again for the next.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.common import read_table, text_key
from tidewater.llm.decontamination import contamination
from tidewater.llm.mixing import mix_documents, passages
from tidewater.llm.near_duplicates import group_near_duplicates
from tidewater.llm.pii import redacted, train_spans
from tidewater.llm.toxicity import held_out, train_toxicity
from tidewater.session import fresh_path


def _matching(docs: DataFrame, decided: DataFrame, how: str) -> DataFrame:
    """Documents with (``left_semi``) or without (``left_anti``) a row in ``decided``, by id and text."""
    names = decided.select(F.col("doc_id").alias("_id"), F.col("_key").alias("_text"))
    same = F.col("doc_id").eqNullSafe(F.col("_id")) & text_key(F.col("text")).eqNullSafe(F.col("_text"))
    return docs.join(names, same, how)


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are likelier toxic than not."""
    labels = read_table(spark, sf_dir, "labels").where(~held_out(F.col("doc_id")))
    return train_toxicity(docs, labels).score(docs).where("toxicity < 0.5").select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group that shares four fifths of its word shingles."""
    grouped = group_near_duplicates(docs, percent=80)
    return _matching(docs, grouped.where("kept"), "left_semi").dropDuplicates(["doc_id", "text"])


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents of which a twentieth or more repeats benchmark items."""
    checked = contamination(docs, read_table(spark, sf_dir, "benchmark"))
    return _matching(docs, checked.where("contaminated"), "left_anti")


def redact_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data by its kind in brackets."""
    clean = redacted(F.col("text"), train_spans(docs))
    return docs.withColumn("text", clean).select(*docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The training mix: texts, and how often to take each."""
    return passages(mix_documents(docs, weights=[3, 1, 2]))


STAGES = [
    ("drop toxic documents", drop_toxic),
    ("drop near duplicates", drop_near_duplicates),
    ("drop contaminated documents", drop_contaminated),
    ("redact personal data", redact_personal_data),
    ("mix sources", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder."""
    docs = read_table(spark, sf_dir, "documents")
    folder = fresh_path(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
