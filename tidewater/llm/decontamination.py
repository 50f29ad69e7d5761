"""Find benchmark passages in documents through a positional index of rare terms."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.common import read_table, sha256_text, text_key, words, written


def _run(left: Column, right: Column) -> Column:
    """How many leading elements of two arrays agree."""
    same = F.zip_with(left, right, lambda x, y: x.eqNullSafe(y))
    first_other = F.array_position(same, False)
    return F.when(first_other == 0, F.size(same)).otherwise(first_other - 1).cast("int")


def _around(all_words: str, place: Column, reach: int) -> list[Column]:
    """Up to ``reach`` words before a place, nearest first, and after it."""
    before = F.least(place, F.lit(reach))
    return [F.reverse(F.slice(all_words, place - before + 1, before)).alias("before"),
            F.slice(all_words, place + 2, F.lit(reach)).alias("after")]


def _small(table: DataFrame, most_rows: int) -> DataFrame:
    """Have a written table handed to every task if it has few rows; leave the join to Spark otherwise."""
    return F.broadcast(table) if table.count() <= most_rows else table


def rarest_terms(documents: DataFrame, items: DataFrame, window: int, most_rows: int) -> DataFrame:
    """The rarest word of every window of every item, with its surroundings.

    ``items`` has ``item_id, _words``.  Words are ranked by their number of
    occurrences in ``documents``; neighbouring windows mostly share their
    rarest word, so few terms are left.
    """
    vocabulary = written(items.select(F.explode("_words").alias("term")).distinct(), "vocabulary")
    seen = (documents.select(F.explode(words(F.col("text"))).alias("term"))
            .join(_small(vocabulary, most_rows), "term").groupBy("term").agg(F.count(F.lit(1)).alias("uses")))
    length = F.size("_words")
    spans = (items.withColumn("_start", F.explode(F.sequence(F.lit(0), F.greatest(F.lit(0), length - window))))
             .withColumn("place", F.explode(F.sequence(F.col("_start"), F.least(F.col("_start") + window, length) - 1)))
             .withColumn("term", F.get("_words", F.col("place"))))
    rank = F.struct(F.coalesce("uses", F.lit(0)), "term", "place")
    ways_in = (spans.join(seen, "term", "left").groupBy("item_id", "_words", "_start")
               .agg(F.min_by("place", rank).alias("place")).select("item_id", "_words", "place").distinct())
    return ways_in.select("item_id", F.get("_words", F.col("place")).alias("term"),
                          F.least(length, F.lit(window)).alias("needed"),
                          *_around("_words", F.col("place"), window - 1))


def postings(documents: DataFrame, terms: DataFrame, reach: int) -> DataFrame:
    """Positional postings of ``terms(term)`` with the words around them.

    One row per occurrence, and one for the end of each document, under the
    term ``""``, so that every document stays in the index.
    """
    every_word = F.posexplode(F.concat("_words", F.array(F.lit("")))).alias("at", "term")
    return (documents.withColumn("_words", words(F.col("text")))
            .select("_row", "doc_id", "_key", "_words", every_word).join(terms, "term")
            .select("_row", "doc_id", "_key", F.size("_words").cast("long").alias("n_words"), "at", "term",
                    *_around("_words", F.col("at"), reach)))


def match_items(documents: DataFrame, benchmark: DataFrame, window: int = 13, near_share: float = 0.7,
                most_rows: int = 500_000) -> DataFrame:
    """Where windows of benchmark items stand in documents, word for word or nearly.

    A positional index over the documents, written once for all items, holds
    the postings of the rarest term of each item window.  An item's and a
    document's posting meet at equal terms; the words around both, compared by
    relative position, give the run of equal words.  A run of a whole window is
    an exact match; a place where ``near_share`` of the surrounding item words
    stand in place is a near one.  The documents are read twice, however large
    the benchmark; its tables are broadcast up to ``most_rows`` rows and
    shuffled beyond.

    Returns one row per document (``_row`` tells repeated rows apart):
    ``spans``, the distinct ``(start, end)`` of exact runs; ``items``, their
    distinct item ids; ``near_items``, ids that match nearly.
    """
    rows = documents.select("doc_id", "text", text_key(F.col("text")).alias("_key"),
                            F.monotonically_increasing_id().alias("_row"))
    items = (benchmark.where(F.col("item_id").isNotNull())
             .select("item_id", words(F.col("text")).alias("_words")).where(F.size("_words") > 0).distinct())
    ways_in = written(rarest_terms(documents, items, window, most_rows), "ways-in")
    end = documents.sparkSession.range(1).select(F.lit("").alias("term"))
    terms = written(ways_in.select("term").distinct().union(end), "terms")
    index = written(postings(rows, _small(terms, most_rows), window - 1), "postings")
    test = _small(ways_in.select("term", "item_id", "needed", F.col("before").alias("_b"), F.col("after").alias("_a")), most_rows)
    back, forth = _run(F.col("before"), F.col("_b")), _run(F.col("after"), F.col("_a"))
    in_place = sum((F.size(F.filter(F.zip_with(mine, theirs, lambda x, y: x == y), lambda same: same))
                    for mine, theirs in (("before", "_b"), ("after", "_a"))), F.lit(1))
    exact = (F.col("_back") + F.col("_forth") + 1) >= F.col("needed")
    near = ~exact & (F.col("_in_place") >= near_share * (F.size("_b") + F.size("_a") + 1))
    return (index.join(test, "term", "left")
            .withColumn("_back", back).withColumn("_forth", forth).withColumn("_in_place", in_place)
            .groupBy("_row", "doc_id", "_key", "n_words")
            .agg(F.collect_set(F.when(exact, F.struct((F.col("at") - F.col("_back")).alias("start"),
                                                      (F.col("at") + F.col("_forth") + 1).alias("end")))).alias("spans"),
                 F.collect_set(F.when(exact, F.col("item_id"))).alias("items"),
                 F.collect_set(F.when(near, F.col("item_id"))).alias("near_items")))


def contamination(documents: DataFrame, benchmark: DataFrame, window: int = 13, most_rows: int = 500_000) -> DataFrame:
    """How much of each document repeats benchmark items.

    A document is contaminated when words inside occurrences of item windows
    make up a twentieth of its words or more.  Returns ``doc_id, n_words,
    n_hit, n_items, items_sha256, contaminated, near_items``, one row per input
    row, and ``_key``, the hash of its text.  Null and empty texts have no
    words and no hits; items without an id or without words are skipped;
    repeated rows, of either table, change nothing for the others; an empty
    benchmark leaves every document clean.
    """
    covered = F.aggregate(
        F.array_sort("spans"), F.struct(F.lit(0).alias("words"), F.lit(0).alias("upto")),
        lambda seen, s: F.struct(
            (seen["words"] + F.greatest(F.lit(0), s["end"] - F.greatest(s["start"], seen["upto"]))).cast("int").alias("words"),
            F.greatest(seen["upto"], s["end"]).cast("int").alias("upto")),
        lambda seen: seen["words"].cast("long"))
    ids = F.array_join(F.array_sort(F.col("items").cast("array<string>")), ",")
    return (match_items(documents, benchmark, window, most_rows=most_rows)
            .withColumn("n_hit", covered)
            .select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                    sha256_text(ids).alias("items_sha256"),
                    ((F.col("n_hit") > 0) & (20 * F.col("n_hit") >= F.col("n_words"))).alias("contaminated"),
                    F.size("near_items").cast("long").alias("near_items"), "_key"))


def contamination_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark words in every document."""
    return contamination(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark")).drop("_key")
