"""Exact nearest vectors by inner product: a KD-tree per shard, searched best first."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window as W

from tidewater.llm.common import parts_for, read_table

LEAF = 256


def median_leaves(vectors: np.ndarray) -> list[np.ndarray]:
    """Leaves of a KD-tree: halves at the median of the widest side, down to ``LEAF`` vectors."""
    leaves, waiting = [], [np.arange(len(vectors))]
    while waiting:
        rows = waiting.pop()
        part = vectors[rows]
        if len(rows) <= LEAF:
            leaves.append(rows)
            continue
        widest = int(np.argmax(part.max(axis=0) - part.min(axis=0)))
        order = np.argpartition(part[:, widest], len(rows) // 2)
        waiting += [rows[order[:len(rows) // 2]], rows[order[len(rows) // 2:]]]
    return leaves


def search(vectors: np.ndarray, rows: np.ndarray, queries: np.ndarray, query_rows: np.ndarray, k: int) -> Iterator[tuple[np.ndarray, ...]]:
    """Pairs (query, vector, score) among which are each query's ``k`` best, ties included.

    Every leaf has a tight box; the largest inner product that its corners
    allow bounds its vectors.  Each query opens leaves from the best bound on
    and stops once a bound falls below its k-th score so far.  A query never
    meets its own row.
    """
    leaves = median_leaves(vectors)
    low = np.stack([vectors[leaf].min(axis=0) for leaf in leaves])
    high = np.stack([vectors[leaf].max(axis=0) for leaf in leaves])
    bounds = np.maximum(queries, 0) @ high.T + np.minimum(queries, 0) @ low.T
    turn = np.argsort(-bounds, axis=1)
    best = np.full((len(queries), k), -np.inf)
    active = np.arange(len(queries))
    for step in range(len(leaves)):
        leaf_of = turn[active, step]
        open_still = bounds[active, leaf_of] >= best[active, 0]
        active, leaf_of = active[open_still], leaf_of[open_still]
        if not len(active):
            break
        for leaf in np.unique(leaf_of):
            asked, inside = active[leaf_of == leaf], leaves[leaf]
            scores = queries[asked] @ vectors[inside].T
            scores[query_rows[asked][:, None] == rows[inside]] = -np.inf
            best[asked] = np.partition(np.hstack([best[asked], scores]), -k, axis=1)[:, -k:]
            best[asked] = np.sort(best[asked], axis=1)
            query, vector = np.nonzero((scores >= best[asked][:, :1]) & (scores > -np.inf))
            yield asked[query], inside[vector], scores[query, vector]


def nearest_vectors(vectors: DataFrame, is_query: Column, k: int = 5, shard_rows: int = 8_192, block_queries: int = 4_096) -> DataFrame:
    """The ``k`` largest integer inner products of each query with all other vectors.

    Components become ``floor(256 * x)``; sums stay exact below 2 ** 53.  The
    vectors are dealt into shards and the queries into blocks; each shard
    searches a KD-tree for each block and returns its best few, which are
    ranked per query.

    Returns ``query_id, rank, vec_id, score``; ties go to the smaller
    ``vec_id``.  Vectors that are null or empty or hold a null or non-finite
    component take no part; vectors of different lengths never meet; repeated
    rows are vectors of their own, so copies find each other; a query without
    any other vector has no rows; other columns are ignored.
    """
    usable = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    known = (vectors.where(F.col("embedding").isNotNull() & (F.size("embedding") > 0)).where(usable)
             .select("vec_id", F.transform("embedding", lambda x: F.floor(x.cast("double") * 256).cast("double")).alias("_v"),
                     F.size("embedding").alias("_size"), F.coalesce(is_query, F.lit(False)).alias("_asks"),
                     F.monotonically_increasing_id().alias("_row"))).checkpoint()
    count = known.agg(F.count(F.lit(1)).alias("all"), F.count_if("_asks").alias("asks")).first()
    shards, blocks = parts_for(count["all"], shard_rows), parts_for(count["asks"], block_queries)
    dealt = lambda salt, parts: F.pmod(F.xxhash64(F.lit(salt), "_row"), F.lit(parts)).cast("int")
    every = lambda parts: F.explode(F.sequence(F.lit(0), F.lit(parts - 1)))
    stored = known.select("_size", dealt("shard", shards).alias("_shard"), every(blocks).alias("_block"), "_row", "vec_id", "_v")
    asking = known.where("_asks").select("_size", every(shards).alias("_shard"), dealt("block", blocks).alias("_block"), "_row", "vec_id", "_v")

    def best(side: pd.DataFrame, asked: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(side) and len(asked):
            ids, own, own_ids = side["vec_id"].to_numpy(), asked["_row"].to_numpy(), asked["vec_id"].to_numpy()
            for query, vector, score in search(np.stack(side["_v"]), side["_row"].to_numpy(), np.stack(asked["_v"]), own, k):
                found.append(pd.DataFrame({"_row": own[query], "query_id": own_ids[query], "vec_id": ids[vector], "score": score.astype(np.int64)}))
        if not found:
            return pd.DataFrame({"_row": [], "query_id": [], "vec_id": [], "score": []}, dtype="int64")
        return pd.concat(found).sort_values(["_row", "score", "vec_id"], ascending=[True, False, True]).groupby("_row").head(k)

    keys = ["_size", "_shard", "_block"]
    pairs = stored.groupBy(*keys).cogroup(asking.groupBy(*keys)).applyInPandas(best, "_row long, query_id long, vec_id long, score long")
    rank = F.row_number().over(W.partitionBy("_row").orderBy(F.desc("score"), "vec_id"))
    return pairs.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_vectors_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five best matches of every fiftieth vector."""
    return nearest_vectors(read_table(spark, data_dir, "embeddings"), F.col("vec_id") % 50 == 0)
