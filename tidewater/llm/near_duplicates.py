"""Group near-duplicate documents: MinHash bands, odd sketches, exact confirmation."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.common import by_group, connected_components, read_table, text_key, whole_groups, written

SHINGLE = 5
ROWS = 5
SAMPLES, SKETCH_BITS = 192, 512
#: A text counts once for every so many shingles when texts are dealt into blocks.
LONG = 2_000

_numbers = np.random.default_rng(20240501)
_draw = lambda n: _numbers.integers(0, 2**64, n, dtype=np.uint64) | np.uint64(1)
_BYTE, _PLACE, _FACTOR, _SHIFT, _BIT = _draw(256), _draw(SHINGLE), _draw(SAMPLES), _draw(SAMPLES), _draw(SAMPLES)
_BASE = np.uint64(0x9E3779B97F4A7C15)

_SPACE = np.zeros(256, bool)
_SPACE[[32, *range(9, 14)]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def _mixed(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(29))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(32))


def word_hashes(text: str) -> np.ndarray:
    """A 64-bit hash for each word, A to Z taken as lower case."""
    raw = np.frombuffer(text.encode("utf-8", "surrogatepass"), np.uint8)
    space = _SPACE[raw]
    begins = ~space
    begins[1:] &= space[:-1]
    starts = np.flatnonzero(begins)
    if not len(starts):
        return np.empty(0, np.uint64)
    place = np.arange(len(raw)) - starts[np.maximum(np.cumsum(begins) - 1, 0)]
    place[space] = 0
    powers = np.multiply.accumulate(np.full(int(place.max()) + 1, _BASE))
    values = np.where(space, np.uint64(0), _BYTE[_LOWER[raw]] * powers[place])
    return _mixed(np.add.reduceat(values, starts))


def shingles(text: str | None) -> np.ndarray:
    """The sorted distinct hashes of a text's 5-word shingles; of all its words where it has fewer."""
    words = word_hashes(text or "")
    width = min(SHINGLE, len(words))
    if not width:
        return words
    total = np.full(len(words) - width + 1, np.uint64(width))
    for i in range(width):
        total += words[i:len(words) - width + 1 + i] * _PLACE[i]
    return np.unique(_mixed(total))


def min_hashes(members: np.ndarray) -> np.ndarray:
    lowest = np.full(SAMPLES, np.uint64(2**64 - 1))
    for start in range(0, len(members), 1024):
        part = members[start:start + 1024]
        np.minimum(lowest, (_FACTOR[:, None] * part + _SHIFT[:, None]).min(axis=1), out=lowest)
    return lowest


def banding(percent: int, missed: float = 1e-5) -> tuple[int, int]:
    """Bands, and samples in each, that leave at most ``missed`` of the pairs sharing ``percent`` without a common band."""
    for rows in range(ROWS, 0, -1):
        bands = math.ceil(math.log(missed) / math.log1p(-min(percent / 100, 0.99) ** rows))
        if bands * rows <= SAMPLES:
            return bands, rows
    raise ValueError(f"{SAMPLES} samples cannot find pairs that share only {percent} percent")


def odd_sketch(samples: np.ndarray) -> bytes:
    """Parity bitmap of the samples: equal samples cancel in the XOR of two sketches."""
    bits = (_mixed(samples ^ _BIT) % np.uint64(SKETCH_BITS)).astype(np.int64)
    return np.packbits((np.bincount(bits, minlength=SKETCH_BITS) & 1).astype(np.uint8)).tobytes()


def most_differing_bits(similarity: float, deviations: float = 4.5) -> int:
    """XOR bits that a pair of this similarity stays below, but for one pair in some hundred thousand."""
    differing = (1 - similarity) * SAMPLES + deviations * math.sqrt(SAMPLES * similarity * (1 - similarity))
    bits = SKETCH_BITS / 2 * (1 - (1 - 2 / SKETCH_BITS) ** (2 * differing))
    return math.ceil(bits + math.sqrt(bits))


def spanning_links(n: int, near: Callable[[int, np.ndarray], np.ndarray]) -> list[tuple[int, int]]:
    """Links from the first member of each cluster that ``near`` connects to its other members."""
    links, waiting = [], np.arange(n)
    while len(waiting):
        first, waiting = int(waiting[0]), waiting[1:]
        reached = [first]
        while reached and len(waiting):
            one = reached.pop()
            hit = near(one, waiting)
            links += [(first, int(other)) for other in waiting[hit]]
            reached += waiting[hit].tolist()
            waiting = waiting[~hit]
    return links


def _sketch_links(batches: Iterator[pd.DataFrame], most: int) -> Iterator[pd.DataFrame]:
    for group in whole_groups(batches, "block"):
        group = group.sort_values("set_id")
        ids = group["set_id"].to_numpy()
        sketches = np.frombuffer(b"".join(group["sketch"]), np.uint64).reshape(len(ids), -1)
        near = lambda one, others: np.bitwise_count(sketches[others] ^ sketches[one]).sum(axis=1) <= most
        if links := spanning_links(len(ids), near):
            yield pd.DataFrame({"a": [ids[a] for a, _ in links], "b": [ids[b] for _, b in links]})


def _exact_links(batches: Iterator[pd.DataFrame], percent: int) -> Iterator[pd.DataFrame]:
    for group in whole_groups(batches, "block"):
        group = group.drop_duplicates("set_id").sort_values("set_id")
        ids, sets = group["set_id"].to_numpy(), [shingles(t) for t in group["text"]]
        sizes = np.array([len(s) for s in sets])
        places, known = np.unique(np.concatenate(sets), return_inverse=True)
        starts = np.concatenate([[0], np.cumsum(sizes)])
        marked = np.zeros(len(places), np.int64)

        def near(one: int, others: np.ndarray) -> np.ndarray:
            low, high = np.minimum(sizes[others], sizes[one]), np.maximum(sizes[others], sizes[one])
            likely = np.flatnonzero(100 * low >= percent * high)
            hit = np.zeros(len(others), bool)
            if len(likely):
                own = known[starts[one]:starts[one + 1]]
                marked[own] = 1
                chosen = others[likely]
                theirs = np.concatenate([known[starts[i]:starts[i + 1]] for i in chosen])
                shared = np.add.reduceat(marked[theirs], np.cumsum(sizes[chosen]) - sizes[chosen])
                marked[own] = 0
                hit[likely] = 100 * shared >= percent * (sizes[chosen] + sizes[one] - shared)
            return hit

        if links := spanning_links(len(ids), near):
            yield pd.DataFrame({"a": [ids[a] for a, _ in links], "b": [ids[b] for _, b in links]})


def links_within_groups(members: DataFrame, key: str, compare: Callable[[DataFrame], DataFrame], most: int) -> DataFrame:
    """Links that connect the members of each group as far as any comparison of two members would.

    ``members`` has ``key, set_id, load``; ``compare`` takes rows with a
    ``block`` and returns links ``a, b`` inside each block, a cluster's from its
    smallest member.  A group with a load over ``most`` is dealt into parts, and
    its smallest member joins each of them.  Members connected to it need no
    further comparison with each other; only those that it misses visit the
    other parts.  So the rows copied grow with the group and with the number
    of missed members, not with the number of pairs.
    """
    sizes = written(members.groupBy(key).agg(F.count(F.lit(1)).alias("_n"), F.ceil(F.sum("load") / most).cast("int").alias("_parts"),
                                             F.min("set_id").alias("_first")).where("_n > 1").drop("_n"), "sizes")
    dealt = members.join(sizes, key).withColumn("_part", F.pmod(F.xxhash64(F.lit("part"), "set_id"), F.col("_parts")).cast("int"))
    everywhere = F.sequence(F.lit(0), F.col("_parts") - 1)
    home = dealt.withColumn("_at", F.explode(F.when(F.col("set_id") == F.col("_first"), everywhere).otherwise(F.array("_part"))))
    links = written(compare(home.withColumn("block", F.xxhash64(key, "_at")).drop("_parts", "_first", "_part", "_at")), "links")
    if sizes.where("_parts > 1").isEmpty():
        return links

    split = dealt.where("_parts > 1")
    reached = links.select(F.col("a").alias("_first"), F.col("b").alias("set_id"))
    missed = written(split.where("set_id <> _first").join(reached, ["_first", "set_id"], "left_anti"), "missed")
    chunks = missed.groupBy(key).agg(F.ceil(F.sum("load") / most).cast("int").alias("_chunks"))
    hosts = split.join(chunks, key).withColumn("_chunk", F.explode(F.sequence(F.lit(0), F.col("_chunks") - 1))).withColumn("_at", F.col("_part"))
    guests = (missed.join(chunks, key).withColumn("_chunk", F.pmod(F.xxhash64(F.lit("chunk"), "set_id"), F.col("_chunks")).cast("int"))
              .withColumn("_at", F.explode(F.filter(everywhere, lambda part: part != F.col("_part")))))
    visits = hosts.unionByName(guests).withColumn("block", F.xxhash64(key, "_at", "_chunk"))
    return links.union(compare(visits.select("block", *members.columns)))


def describe(documents: DataFrame, n_bands: int, n_rows: int) -> DataFrame:
    """Each document's set size, set id, bands and odd sketch; ``set_id`` is null for a text without words."""
    @F.pandas_udf("n_shingles long, set_id long, bands array<long>, sketch binary")
    def described(texts: pd.Series) -> pd.DataFrame:
        rows = []
        for text in texts:
            members = shingles(text)
            if not len(members):
                rows.append((0, None, None, None))
                continue
            samples = min_hashes(members)
            bands = _mixed((samples[:n_bands * n_rows].reshape(n_bands, n_rows) * _PLACE[:n_rows]).sum(axis=1) + np.arange(n_bands, dtype=np.uint64))
            rows.append((len(members), int(_mixed(members * _BASE).sum().astype(np.int64)), bands.astype(np.int64), odd_sketch(samples)))
        frame = pd.DataFrame(rows, columns=["n_shingles", "set_id", "bands", "sketch"])
        return frame.astype({"set_id": "Int64"})

    return documents.select("doc_id", text_key(F.col("text")).alias("_key"), described("text").alias("_d")).select("doc_id", "_key", "_d.*")


def group_near_duplicates(documents: DataFrame, percent: int = 85, most: int = 1_000) -> DataFrame:
    """Connect documents whose 5-word shingle sets share ``percent`` of their union, or more.

    Equal sets become one member first.  Members that share a MinHash band
    meet in blocks of bounded size, where the XOR of their odd sketches tells
    likely pairs from others.  Each cluster of likely pairs is then settled on
    the full sets of its texts.  Only links that connect something leave a
    block, never all pairs.

    Returns ``doc_id, n_shingles, component_id, kept`` and ``_key``, the hash
    of the text, one row per input row.  ``component_id`` is the smallest id
    reachable; ``kept`` marks the text with that id, the one with the smallest
    hash where several share it or none has an id.  Null texts, and texts without words, have no shingles and stay
    alone; repeated rows are copies of each other; null ids never name a
    component that has others; other columns are ignored.
    """
    rows = describe(documents, *banding(percent)).checkpoint()
    sets = (rows.where("set_id is not null").groupBy("set_id")
            .agg(F.min(F.struct(F.col("doc_id").isNull().alias("_nameless"), "doc_id", "_key")).alias("_one"),
                 F.first("n_shingles").alias("n_shingles"), F.first("bands").alias("bands"), F.first("sketch").alias("sketch"))).checkpoint()
    bits = most_differing_bits(percent / 100)

    def by_sketch(blocks: DataFrame) -> DataFrame:
        sketches = blocks.select("block", "set_id").join(sets.select("set_id", "sketch"), "set_id")
        return by_group(sketches, "block").mapInPandas(lambda b: _sketch_links(b, bits), "a long, b long")

    def by_text(blocks: DataFrame) -> DataFrame:
        named = blocks.join(sets.select("set_id", F.col("_one.doc_id").alias("_id"), F.col("_one._key").alias("_text")), "set_id")
        texts = (documents.select("doc_id", "text", text_key(F.col("text")).alias("_key"))
                 .join(named, F.col("doc_id").eqNullSafe(F.col("_id")) & (F.col("_key") == F.col("_text"))).select("block", "set_id", "text"))
        return by_group(texts, "block").mapInPandas(lambda b: _exact_links(b, percent), "a long, b long")

    banded = sets.select("set_id", F.lit(1).alias("load"), F.explode("bands").alias("band"))
    likely = connected_components(links_within_groups(banded, "band", by_sketch, most))
    load = F.ceil(F.col("n_shingles") / LONG).alias("load")
    members = likely.withColumnRenamed("node", "set_id").join(sets.select("set_id", load), "set_id")
    linked = connected_components(links_within_groups(members, "component", by_text, most))

    of_set = sets.select("set_id", "_one").join(linked.withColumnRenamed("node", "set_id"), "set_id", "left").withColumn(
        "component", F.coalesce("component", "set_id"))
    lowest = of_set.groupBy("component").agg(F.min("_one").alias("_first"))
    named = of_set.join(lowest, "component").select("set_id", "_first")
    first = F.col("doc_id").eqNullSafe(F.col("_first.doc_id")) & F.col("_key").eqNullSafe(F.col("_first._key"))
    return (rows.select("doc_id", "_key", "n_shingles", "set_id").join(named, "set_id", "left")
            .withColumn("component_id", F.coalesce("_first.doc_id", "doc_id"))
            .select("doc_id", "n_shingles", "component_id", (F.col("_first").isNull() | first).alias("kept"), "_key"))


def near_duplicates_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate group of every document."""
    return group_near_duplicates(read_table(spark, data_dir, "documents")).drop("_key")
