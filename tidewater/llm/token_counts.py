"""Token totals per source and language, kept up to date by signed changes."""

from __future__ import annotations

import base64
import os
from collections.abc import Iterable, Iterator
from functools import lru_cache

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.common import read_table
from tidewater.session import fresh_path

#: Where a byte-level vocabulary splits text before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Texts are encoded in pieces of about this many characters, cut at white space.
PIECE = 20_000

CHANGES = "batch string, source string, lang string, tokenizer string, documents long, characters long, tokens long"


@lru_cache(maxsize=2)
def _encoding(name: str, ranks: bytes):
    import tiktoken

    merges = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
    return tiktoken.Encoding(name, pat_str=SPLIT, mergeable_ranks=merges, special_tokens={})


def _pieces(text: str) -> Iterator[str]:
    """Cut before a space that follows a letter and precedes one: no token crosses such a place."""
    start = 0
    while len(text) - start > PIECE:
        cut = start + PIECE
        while cut < len(text) - 1 and not (text[cut] == " " and text[cut - 1].isalpha() and text[cut + 1].isalpha()):
            cut += 1
        if cut >= len(text) - 1:
            break
        yield text[start:cut]
        start = cut
    yield text[start:]


def count_tokens(documents: DataFrame, vocabulary: str) -> DataFrame:
    """Add ``tokens`` to each document, by a byte-level rank file read once on the driver.

    Null texts have 0 tokens.
    """
    name = os.path.basename(vocabulary)
    with open(vocabulary, "rb") as file:
        ranks = documents.sparkSession.sparkContext.broadcast(file.read())

    @F.pandas_udf("long")
    def tokens(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        encoding = _encoding(name, ranks.value)
        for batch in texts:
            yield pd.Series([sum(len(encoding.encode_ordinary(piece)) for piece in _pieces(text)) if text else 0
                             for text in batch], dtype="int64")

    return documents.withColumn("tokens", tokens("text"))


class TokenTotals:
    """Additive totals below one folder, changed by batches of signed rows.

    Each batch is a folder of its own with one row per source, language and
    tokenizer version; totals are the sums over all batches.  A batch is
    visible once complete, and committing a batch id again changes nothing,
    so a job that was cut off can simply run again.  One writer at a time.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path

    def _changes(self) -> DataFrame:
        folder = self.spark._jvm.org.apache.hadoop.fs.Path(self.path)
        store = folder.getFileSystem(self.spark._jsc.hadoopConfiguration())
        parts = [f.getPath() for f in store.listStatus(folder)] if store.exists(folder) else []
        done = [p.toString() for p in parts if store.exists(self.spark._jvm.org.apache.hadoop.fs.Path(p, "_SUCCESS"))]
        return self.spark.read.schema(CHANGES).parquet(*done) if done else self.spark.createDataFrame([], CHANGES)

    def commit(self, batch: str, changes: DataFrame) -> bool:
        """Add ``changes(source, lang, tokenizer, sign, characters, tokens)``; False if the batch was there already.

        ``sign`` is 1 for a document that comes and -1 for one that goes; a
        revised document is both, with its old and its new counts.
        """
        if self._changes().where(F.col("batch") == batch).limit(1).count():
            return False
        signed = lambda c: F.coalesce(F.sum(F.col("sign") * F.coalesce(c, F.lit(0))), F.lit(0)).cast("long")
        name = "batch-" + batch.encode().hex()
        (changes.groupBy("source", "lang", "tokenizer")
         .agg(F.sum("sign").cast("long").alias("documents"), signed("characters").alias("characters"), signed("tokens").alias("tokens"))
         .select(F.lit(batch).alias("batch"), "source", "lang", "tokenizer", "documents", "characters", "tokens")
         .write.mode("overwrite").parquet(f"{self.path}/{name}"))
        return True

    def totals(self) -> DataFrame:
        """Documents, characters and tokens by source, language and tokenizer; groups that came to nothing are left out."""
        sums = [F.sum(c).alias(c) for c in ("documents", "characters", "tokens")]
        return (self._changes().groupBy("source", "lang", "tokenizer").agg(*sums)
                .where("documents <> 0 or characters <> 0 or tokens <> 0"))


def text_changes(texts: DataFrame, vocabulary: str) -> DataFrame:
    """The signed counts of ``texts(source, lang, text, sign)``."""
    return count_tokens(texts.select("source", "lang", "text", "sign"), vocabulary).select(
        "source", "lang", F.lit(os.path.basename(vocabulary)).alias("tokenizer"), "sign",
        F.coalesce(F.length("text"), F.lit(0)).alias("characters"), "tokens")


def default_vocabulary() -> str:
    """The byte-level rank file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def token_totals_after(spark: SparkSession, batches: Iterable[tuple[str, DataFrame]], vocabulary: str | None = None) -> DataFrame:
    """Token totals by source, language and tokenizer version after some batches of changes.

    Each batch has a name and rows ``source, lang, text, sign``: 1 for a text
    that comes, -1 for one that goes, both for a revised one.  A name that
    comes again changes nothing.  Null sources and languages form groups of
    their own.
    """
    totals = TokenTotals(spark, fresh_path(spark, "token-totals"))
    for name, changes in batches:
        totals.commit(name, text_changes(changes, vocabulary or default_vocabulary()))
    return totals.totals()


def token_totals_job(spark: SparkSession, data_dir: str, vocabulary: str | None = None) -> DataFrame:
    """Token totals of all documents, by source, language and tokenizer version."""
    arrived = read_table(spark, data_dir, "documents").withColumn("sign", F.lit(1))
    return token_totals_after(spark, [("documents", arrived)], vocabulary)
