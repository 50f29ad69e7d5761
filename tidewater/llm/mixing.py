"""Mix sources to target weights by Sainte-Laguë apportionment of equal blocks."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window as W

from tidewater.llm.common import TOKEN, read_table, text_key, written


def word_count(text: Column) -> Column:
    """Words between ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(TOKEN)), F.lit(0)).cast("long")


def first_words(text: Column, n: Column) -> Column:
    """The text up to the end of its ``n``-th word, white space as it stands."""
    spaced = F.regexp_extract_all(text, F.lit(rf"[\x20\x09-\x0D]*{TOKEN}"), F.lit(0))
    return F.array_join(F.slice(spaced, F.lit(1), n.cast("int")), "")


def apportion(parties: DataFrame, house: str, party: list[str], votes: str, seats: str) -> DataFrame:
    """Give every house its number of ``seats`` by highest quotients votes / (2k + 1).

    ``parties`` has one row per party with its house's name, its votes and the
    seats of the house.  Seats that a party holds under any outcome are
    granted at once; only the quotients near the cut, about three per party,
    are ranked.  Ties go to the party that sorts first.  Adds ``won``.
    """
    of_house = W.partitionBy(house)
    share = F.try_divide(F.col(votes), F.col("_votes"))
    rounded = lambda total: F.greatest(F.lit(0), F.floor(F.coalesce(share, F.lit(0.0)) * total + 0.5)).cast("long")
    bounds = (parties.withColumn("_votes", F.sum(votes).over(of_house).cast("double"))
              .withColumn("_n", F.count(F.lit(1)).over(of_house))
              .withColumn("_sure", rounded(F.col(seats) - F.col("_n") / 2))
              .withColumn("_most", rounded(F.col(seats) + F.col("_n") / 2))
              .withColumn("_left", F.col(seats) - F.sum("_sure").over(of_house)))
    quotients = (bounds.where("_most > _sure")
                 .withColumn("_k", F.explode(F.sequence("_sure", F.col("_most") - 1)))
                 .withColumn("_rank", F.row_number().over(
                     of_house.orderBy(F.desc(F.col(votes) / (2 * F.col("_k") + 1)), *party, "_k")))
                 .where("_rank <= _left")
                 .groupBy(*[F.col(c).alias(f"_of_{c}") for c in (house, *party)]).agg(F.count(F.lit(1)).alias("_extra")))
    same = [F.col(c).eqNullSafe(F.col(f"_of_{c}")) for c in (house, *party)]
    return (bounds.join(quotients, same, "left")
            .select(*parties.columns, (F.col("_sure") + F.coalesce("_extra", F.lit(0))).alias("won")))


def source_targets(sources: DataFrame, share: float, most_repeats: float) -> DataFrame:
    """Share out ``share`` times all words by ``weight``, at most ``most_repeats`` times a source's size.

    What a full source cannot take goes to the others by weight.  Sources fill
    up in order of size over weight, so running sums over the (small) source
    list find the common level at once.  Adds ``target``.
    """
    everything = W.partitionBy(F.lit(0))
    order = everything.orderBy(F.col("_cap") / F.col("weight"), F.col("source").asc_nulls_last())
    before = order.rowsBetween(W.unboundedPreceding, -1)
    rest = order.rowsBetween(0, W.unboundedFollowing)
    level = ((F.col("_total") - F.coalesce(F.sum("_cap").over(before), F.lit(0.0))) / F.sum("weight").over(rest))
    return (sources.withColumn("_cap", F.col("source_size") * F.lit(float(most_repeats)))
            .withColumn("_total", F.sum("source_size").over(everything) * F.lit(float(share)))
            .withColumn("_level", level)
            .withColumn("_place", F.row_number().over(order))
            .withColumn("_open", F.min_by("_level", F.when(F.col("_cap") >= F.col("_level") * F.col("weight"), F.col("_place"))).over(everything))
            .withColumn("target", F.least("_cap", F.coalesce(F.col("_open") * F.col("weight"), F.col("_cap"))))
            .drop("_cap", "_total", "_level", "_place", "_open"))


def mix_documents(documents: DataFrame, weights: list[float], share: float = 1.5, most_repeats: int = 2,
                  block_words: int = 32, shard_words: int = 50_000, most_shards: int = 4096,
                  seed: int = 17) -> DataFrame:
    """The text that a weighted mix of the sources takes from each document.

    Sources in order of their names (null last) get ``weights`` in turn.
    Their targets are turned into equal blocks of ``block_words`` words:
    Sainte-Laguë quotients give each source its number of blocks, and again
    each shard of a source its quota.  A shard lays its documents on one line
    in a seeded order and takes the first blocks, going round once more where
    the quota exceeds its words.  A large source has many shards (of about
    ``shard_words``, then larger ones beyond ``most_shards``), so no task
    holds a whole source.

    Returns ``doc_id, source, size, source_size, target, text, repeats,
    beginning``, one row per input row.  The mix takes ``text``, the whole
    document, ``repeats`` times (null and 0 where it never does), and once more
    its ``beginning`` where the last block of a shard ends inside it (else
    null).  Null and empty texts have size 0 and give nothing; a null source is
    a source of its own; repeated rows count each; an empty table gives an
    empty result.  Other columns are ignored.
    """
    rows = written(documents.select(
        "doc_id", "source", "text", word_count(F.col("text")).alias("size"),
        F.xxhash64(F.lit(seed), "doc_id", text_key(F.col("text"))).alias("_order"),
        F.monotonically_increasing_id().alias("_row")), "sized")
    sized = rows.drop("text")
    turn = F.row_number().over(W.partitionBy(F.lit(0)).orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (turn % len(weights) + 1).cast("int"))
    sources = (sized.groupBy("source").agg(F.sum("size").alias("source_size"))
               .withColumn("weight", weight))
    targets = (source_targets(sources, share, most_repeats)
               .withColumn("_house", F.lit(0))
               .withColumn("_blocks", F.round(F.sum("target").over(W.partitionBy(F.lit(0))) / block_words).cast("long")))
    plan = (apportion(targets, "_house", ["source"], "target", "_blocks")
            .withColumnRenamed("won", "_source_blocks")
            .withColumn("_shards", F.least(F.lit(most_shards), F.greatest(F.lit(1), F.ceil(F.col("source_size") / shard_words))))
            .select(F.col("source").alias("_source"), "source_size", "target", "_source_blocks", "_shards")).checkpoint()
    dealt = (sized.join(plan, F.col("source").eqNullSafe(F.col("_source")))
             .withColumn("_shard", F.pmod(F.xxhash64(F.lit("shard"), "_order"), F.col("_shards"))))
    shards = dealt.groupBy("_source", "_source_blocks", "_shard").agg(F.sum("size").alias("_shard_size"))
    quotas = (apportion(shards, "_source", ["_shard"], "_shard_size", "_source_blocks")
              .select(F.col("_source").alias("_s"), F.col("_shard").alias("_h"), "_shard_size",
                      (F.col("won") * block_words).alias("_quota")))
    line = W.partitionBy("_source", "_shard").orderBy("_order", "doc_id", "size", "_row")
    whole = F.when(F.col("_shard_size") > 0, F.floor(F.col("_quota") / F.col("_shard_size"))).otherwise(0)
    rest = F.col("_quota") - whole * F.col("_shard_size")
    partial = F.greatest(F.lit(0), F.least(F.col("size"), rest - F.col("_before")))
    taken = F.least(F.col("size") * most_repeats, F.col("size") * whole + partial)
    repeats = F.when(F.col("size") > 0, F.floor(F.col("_taken") / F.col("size"))).otherwise(0).cast("int")
    chosen = (dealt.join(quotas, F.col("_source").eqNullSafe(F.col("_s")) & (F.col("_shard") == F.col("_h")))
            .withColumn("_before", F.sum("size").over(line.rowsBetween(W.unboundedPreceding, 0)) - F.col("size"))
            .withColumn("_taken", taken.cast("long"))
            .select("_row", "doc_id", "source", "size", "source_size", "target", repeats.alias("repeats"),
                    (F.col("_taken") - repeats * F.col("size")).alias("_more")))
    return (chosen.join(rows.select("_row", "text"), "_row")
            .select("doc_id", "source", "size", "source_size", "target",
                    F.when(F.col("repeats") > 0, F.col("text")).alias("text"), "repeats",
                    F.when(F.col("_more") > 0, first_words(F.col("text"), F.col("_more"))).alias("beginning")))


def passages(mixed: DataFrame) -> DataFrame:
    """The texts of a mix, ``doc_id, source, text, repeats``: whole documents and beginnings, each with how often it is taken."""
    taken = F.array(F.struct("text", "repeats"), F.struct(F.col("beginning").alias("text"), F.lit(1).alias("repeats")))
    return mixed.select("doc_id", "source", F.inline(taken)).where("text is not null")


def mixed_documents_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that a 3 : 1 : 2 mix of the sources takes from each document."""
    taken = word_count(F.col("text")) * F.col("repeats") + word_count(F.col("beginning"))
    return (mix_documents(read_table(spark, data_dir, "documents"), weights=[3, 1, 2])
            .select("doc_id", "size", "source_size", "target", taken.alias("taken"), "source"))
