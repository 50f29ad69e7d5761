"""Score texts for toxicity with boosted trees over dense features."""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass

import pandas as pd
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.common import read_table

#: Second-person words in English, German, French and Spanish.
SECOND_PERSON = frozenset("you your yours yourself du dich dir dein deine euch tu te toi ton ta tes vous votre ti tus usted".split())
#: Word beginnings of these lengths join the words in the learned lexicon, so that inflected forms count.
STEMS = (4, 5, 6)

_WORD = re.compile(r"[^\W\d_]+")
_SHOUT = re.compile(r"[!?]")
_MASKED = re.compile(r"[^\W\d_][*@#$%&0-9]+[^\W\d_]|([^\w\s])\1\1")


def _entries(word: str) -> tuple[str, ...]:
    """The lexicon entries that a word can match: itself and its beginnings."""
    return (word, *(f"{word[:n]}~" for n in STEMS if len(word) > n))


def _features(text: str | None, lexicon: dict[str, float], weights: dict[str, float]) -> list[float]:
    """Dense features of one text; ``weights`` remembers the words that were looked up."""
    text = text or ""
    words = _WORD.findall(text)
    n, size = max(1, len(words)), max(1, len(text))
    hits = strongest = total = near = 0.0
    second = hit = -100
    for place, word in enumerate(words):
        weight = weights.get(word)
        if weight is None:
            low = word.lower()
            weight = max((lexicon.get(e, 0.0) for e in _entries(low)), default=0.0)
            weight = weights[word] = -1.0 if low in SECOND_PERSON and weight == 0 else weight
        if weight == 0.0:
            continue
        if weight < 0:
            second = place
        else:
            hits += 1
            total += weight
            strongest = max(strongest, weight)
            hit = place
        near += 0 <= second and 0 <= hit and abs(second - hit) <= 5
    capitals = sum(1 for w in words if len(w) > 1 and w.isupper())
    return [hits / n, total / n, strongest, hits, near / n, capitals / n,
            len(_SHOUT.findall(text)) / size, len(_MASKED.findall(text)) / n]


def features(text: Column, lexicon: dict[str, float]) -> Column:
    """Lexicon densities, second-person proximity, capitals, punctuation and obfuscation rates of a text."""
    @F.pandas_udf("array<double>")
    def dense(texts: pd.Series) -> pd.Series:
        weights: dict[str, float] = {}
        return pd.Series([_features(t, lexicon, weights) for t in texts])

    return dense(text)


def learn_lexicon(labelled: DataFrame, least_documents: int = 4, least_rate: float = 4.0, most: int = 5_000) -> dict[str, float]:
    """Words and word beginnings that mark toxic texts, with the log of how much likelier they make them.

    An entry must occur in ``least_documents`` toxic texts.  The ``most``
    strongest come back to the driver, few rows whatever the input.
    """
    @F.pandas_udf("array<string>")
    def entries(texts: pd.Series) -> pd.Series:
        return pd.Series([sorted({e for w in set(_WORD.findall((t or "").lower())) for e in _entries(w)}) for t in texts])

    n = labelled.agg(F.sum("toxic").alias("toxic"), F.count(F.lit(1)).alias("all")).first()
    clean, toxic = (n["all"] or 0) - (n["toxic"] or 0), n["toxic"] or 0
    counts = (labelled.select("toxic", F.explode(entries("text")).alias("entry")).groupBy("entry")
              .agg(F.sum("toxic").alias("toxic"), F.count(F.lit(1)).alias("all")).where(F.col("toxic") >= least_documents))
    ratio = ((F.col("toxic") + 0.5) / (toxic + 1.0)) / ((F.col("all") - F.col("toxic") + 0.5) / (clean + 1.0))
    strongest = counts.select("entry", F.log(ratio).alias("weight")).where(ratio >= least_rate).orderBy(F.desc("weight"), "entry").limit(most)
    return {r["entry"]: r["weight"] for r in strongest.collect()}


@dataclass(frozen=True)
class ToxicityModel:
    """A learned lexicon, boosted trees over the features, and their calibration."""

    lexicon: dict[str, float]
    trees: GBTClassificationModel | None
    calibration: IsotonicRegressionModel | None
    rate: float

    def score(self, documents: DataFrame) -> DataFrame:
        """Add ``toxicity``, the calibrated probability that a text is toxic."""
        if self.trees is None:
            return documents.withColumn("toxicity", F.lit(self.rate))
        scored = self.trees.transform(documents.withColumn("_features", array_to_vector(features(F.col("text"), self.lexicon))))
        margin = scored.withColumn("_margin", vector_to_array("_probability")[1])
        return (self.calibration.transform(margin)
                .withColumn("toxicity", F.greatest(F.lit(0.0), F.least(F.lit(1.0), "_calibrated")))
                .drop("_features", "_raw", "_probability", "_margin", "_class", "_calibrated"))


def train_toxicity(documents: DataFrame, labels: DataFrame, sample_rows: int = 20_000, seed: int = 5) -> ToxicityModel:
    """Learn from at most about ``sample_rows`` labelled documents, drawn by a seeded hash of their ids.

    The lexicon, the trees and the calibration each learn from their own part
    of the sample.  ``labels`` has ``doc_id, toxic``; rows with nulls are
    skipped.  With labels of one kind only, every text gets their mean.
    """
    draw = F.pmod(F.xxhash64(F.lit(seed), "doc_id"), F.lit(1_000_000))
    usable = labels.select("doc_id", "toxic").where("doc_id is not null and toxic in (0, 1)").distinct()
    share = min(1.0, sample_rows / max(1, usable.count()))
    chosen = F.broadcast(usable.where(draw < int(share * 1_000_000)))
    part = F.pmod(F.xxhash64(F.lit(seed + 1), "doc_id"), F.lit(10))
    sample = documents.select("doc_id", "text").join(chosen, "doc_id").withColumn("_part", part).checkpoint()
    seen = sample.groupBy("_part", "toxic").count().collect()
    by_part = Counter()
    for row in seen:
        by_part["lexicon" if row["_part"] < 5 else "trees" if row["_part"] < 8 else "calibration", row["toxic"]] += row["count"]
    if len(by_part) < 6:
        n = sum(by_part.values())
        return ToxicityModel({}, None, None, sum(c for (_, toxic), c in by_part.items() if toxic) / n if n else 0.0)
    lexicon = learn_lexicon(sample.where("_part < 5"))
    prepared = sample.where("_part >= 5").select(
        "_part", F.col("toxic").cast("double").alias("toxic"), array_to_vector(features(F.col("text"), lexicon)).alias("_features")).checkpoint()
    trees = GBTClassifier(labelCol="toxic", featuresCol="_features", predictionCol="_class",
                          maxIter=12, maxDepth=3, stepSize=0.3, seed=seed).fit(prepared.where("_part < 8").coalesce(4))
    trees.setRawPredictionCol("_raw").setProbabilityCol("_probability")
    margins = trees.transform(prepared.where("_part >= 8")).select("toxic", vector_to_array("_probability")[1].alias("_margin"))
    calibration = IsotonicRegression(labelCol="toxic", featuresCol="_margin", predictionCol="_calibrated").fit(margins.coalesce(1))
    return ToxicityModel(lexicon, trees, calibration, 0.0)


def held_out(doc_id: Column) -> Column:
    """The fifth of the documents that no model learns from."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0, F.lit(False))


def score_documents(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Toxicity of every document, learned from labels outside the held-out fifth.

    Returns ``doc_id, held_out, score, predicted``, one row per input row.
    Null and empty texts are scored like texts without any marks; a null id is
    scored but never learned from; other columns are ignored.
    """
    model = train_toxicity(documents, labels.where(~held_out(F.col("doc_id"))))
    return model.score(documents.select("doc_id", "text")).select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), F.col("toxicity").alias("score"),
        (F.col("toxicity") >= 0.5).cast("int").alias("predicted"))


def toxicity_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity score of every document."""
    return score_documents(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"))
