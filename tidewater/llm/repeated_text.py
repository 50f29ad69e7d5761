"""Cut out byte strings that stand elsewhere too, found by a column-wise BWT of text segments."""

from __future__ import annotations

import hashlib
import tempfile
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.common import by_group, meeting_blocks, read_table, text_key, whole_groups, written

#: Bytes of the strings by which segments are aligned.
GRAM = 24

_BYTE = np.random.default_rng(20240502).integers(0, 2**64, 256, dtype=np.uint64)
_FACTOR = 0x9E3779B97F4A7C15
_INVERSE = pow(_FACTOR, -1, 2**64)
_powers: list[np.ndarray] = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def _mixed(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


def _powers_to(n: int) -> tuple[np.ndarray, np.ndarray]:
    if len(_powers[0]) < n:
        for i, base in enumerate((_FACTOR, _INVERSE)):
            steps = np.full(2 * n, np.uint64(base))
            steps[0] = 1
            _powers[i] = np.multiply.accumulate(steps)
    return _powers[0][:n], _powers[1][:n]


def segments(raw: bytes, length: int) -> tuple[np.ndarray, ...]:
    """Cut the windows of ``length`` bytes into runs that share an anchor.

    A window's anchor is the ``GRAM``-byte string in it with the lowest hash,
    the first of equals, so equal windows have equal anchors at equal places.
    Returns a value for each run in ``anchor`` and ``whole``, hashes of the
    anchor and of all bytes under the run's windows, ``start``, ``lead``, the
    anchor's distance from the first window, and ``n``, the number of windows.
    """
    n = len(raw)
    if n < length:
        return (np.empty(0, np.int64),) * 5
    up, down = _powers_to(n + 1)
    sums = np.zeros(n + 1, np.uint64)
    np.cumsum(_BYTE[np.frombuffer(raw, np.uint8)] * up[:n], out=sums[1:])
    grams = _mixed((sums[GRAM:] - sums[:-GRAM]) * down[:n - GRAM + 1])
    ranked = (grams & np.uint64(0xFFFFFFFF00000000)) | np.arange(len(grams), dtype=np.uint64)
    width = length - GRAM + 1
    rows = -(-len(ranked) // width)
    padded = np.full(rows * width, np.uint64(2**64 - 1))
    padded[:len(ranked)] = ranked
    table = padded.reshape(rows, width)
    ahead = np.minimum.accumulate(table, axis=1).ravel()
    behind = np.minimum.accumulate(table[:, ::-1], axis=1)[:, ::-1].ravel()
    windows = n - length + 1
    anchors = np.minimum(behind[:windows], ahead[width - 1:width - 1 + windows]) & np.uint64(0xFFFFFFFF)
    start = np.concatenate([[0], np.flatnonzero(anchors[1:] != anchors[:-1]) + 1])
    count = np.diff(np.append(start, windows))
    place = anchors[start].astype(np.int64)
    whole = _mixed((sums[start + count - 1 + length] - sums[start]) * down[start] + count.astype(np.uint64))
    return grams[place].astype(np.int64), whole.astype(np.int64), start, place - start, count


def repeated_windows(texts: list[bytes], leads: np.ndarray, length: int) -> np.ndarray:
    """Which windows of the segments stand in another segment at the same distance from the anchor.

    The collection's Burrows-Wheeler transform grows by a column a round: each
    segment puts one more byte, right to left, before its suffix.  The new
    order is the old one sorted stably by that byte; the common prefix of new
    neighbours is one more than the least common prefix between their old
    ranks.  Columns lie in a file and are read in sequence, so a round holds
    one byte, rank and prefix per segment.  A window repeats when its suffix
    shares ``length`` bytes with a neighbour.  Returns a row for each segment:
    a flag for each distance of a window's start before the anchor.
    """
    n, reach = len(texts), length - GRAM
    sizes = np.array([len(t) for t in texts])
    order, common = np.arange(n), np.zeros(n + 1, np.uint16)
    flags = np.zeros((n, reach + 1), bool)
    with tempfile.TemporaryFile() as columns:
        rows = np.zeros((length + reach, n), np.uint16)
        for i, (text, lead) in enumerate(zip(texts, leads)):
            rows[reach - lead:reach - lead + len(text), i] = np.frombuffer(text, np.uint8)
            rows[reach - lead:reach - lead + len(text), i] += 1
        columns.write(rows[::-1].tobytes())
        del rows
        columns.seek(0)
        for column in range(length - 1, -reach - 1, -1):
            symbols = np.frombuffer(columns.read(2 * n), np.uint16)[order]
            moved = np.argsort(symbols, kind="stable")
            least = [common[:n]]
            while 2 ** len(least) <= n:
                half = 2 ** (len(least) - 1)
                least.append(np.minimum(least[-1][:-half], least[-1][half:]))
            before, after = moved[:-1] + 1, moved[1:] + 1
            same = np.flatnonzero((symbols[moved[1:]] == symbols[moved[:-1]]) & (symbols[moved[1:]] > 0))
            before, after = before[same], after[same]
            level = np.frexp((after - before).astype(np.float64))[1] - 1
            shared = np.zeros(n + 1, np.uint16)
            for depth in np.unique(level):
                at = level == depth
                row = least[depth]
                shared[same[at] + 1] = np.minimum(row[before[at]], row[after[at] - 2 ** int(depth)]) + 1
            order, common = order[moved], np.minimum(shared, length)
            if column <= 0:
                flags[order, -column] = np.maximum(common[:n], common[1:]) >= length
    del sizes
    return flags


def _marks(batches: Iterator[pd.DataFrame], length: int, most: int) -> Iterator[pd.DataFrame]:
    def settled(groups: list[pd.DataFrame]) -> pd.DataFrame:
        rows = pd.concat(groups).drop_duplicates(["anchor", "whole"]) if len(groups) > 1 else groups[0]
        leads, counts = rows["lead"].to_numpy(), rows["n"].to_numpy()
        flags = repeated_windows([bytes(t) for t in rows["bytes"]], leads, length)
        marks = [np.packbits(flag[lead - n + 1:lead + 1][::-1]).tobytes() for flag, lead, n in zip(flags, leads, counts)]
        found = np.array([any(m) for m in marks], bool)
        return pd.DataFrame({"anchor": rows["anchor"], "whole": rows["whole"], "marks": marks})[found]

    waiting, size = [], 0
    for group in whole_groups(batches, "block"):
        if size and size + len(group) > most:
            yield settled(waiting)
            waiting, size = [], 0
        waiting.append(group)
        size += len(group)
    if waiting:
        yield settled(waiting)


def _covered(size: int, spans: list, length: int) -> np.ndarray:
    """Bytes under a repeated window; a span without marks repeats throughout."""
    steps = np.zeros(size + 1, np.int64)
    for start, n, marks in spans:
        if marks is None:
            steps[start] += 1
            steps[start + n - 1 + length] -= 1
        else:
            hit = start + np.flatnonzero(np.unpackbits(np.frombuffer(marks, np.uint8), count=n))
            np.add.at(steps, hit, 1)
            np.add.at(steps, hit + length, -1)
    return np.cumsum(steps[:-1]) > 0


def _cut(batches: Iterator[pd.DataFrame], length: int) -> Iterator[pd.DataFrame]:
    for batch in batches:
        runs = [segments((t or "").encode("utf-8", "surrogatepass"), length) for t in batch["text"]]
        found = dict(zip(("anchor", "whole", "start", "lead", "n"), map(np.concatenate, zip(*runs))))
        sizes = [len(r[0]) for r in runs]
        yield pd.DataFrame({"_id": np.repeat(batch["_id"].to_numpy(), sizes), "_key": np.repeat(batch["_key"].to_numpy(), sizes), **found})


def repeated_spans(texts: DataFrame, length: int, most: int) -> DataFrame:
    """Runs of repeated windows of ``texts(_id, _key, text)``, as ``_id, _key, _spans`` with ``start, n, marks`` for each run."""
    places = texts.mapInPandas(lambda b: _cut(b, length), "_id long, _key long, anchor long, whole long, start int, lead short, n short")
    anchors = written(places.groupBy("anchor").agg(F.count(F.lit(1)).alias("uses"), (F.min("whole") == F.max("whole")).alias("alike"))
                      .where("uses > 1").drop("uses"), "anchor-uses")
    met = written(places.join(anchors, "anchor"), "anchors")
    mixed = met.where("not alike")
    one = F.struct("_id", "_key", "start", "lead", "n")
    kinds = written(mixed.groupBy("anchor", "whole").agg(F.count(F.lit(1)).alias("uses"), F.min(one).alias("_one")), "kinds")
    blocks = meeting_blocks(kinds.select("anchor", "whole", "_one"), "anchor", "whole", most)
    wanted = (blocks.select("block", "anchor", "whole", "_one.*").groupBy("_id", "_key")
              .agg(F.collect_list(F.struct("block", "anchor", "whole", "start", "lead", "n")).alias("_w")))
    raw = F.col("text").cast("binary")
    pieces = (texts.join(wanted, ["_id", "_key"])
              .select(F.explode(F.transform("_w", lambda w: F.struct(
                  w["block"].alias("block"), w["anchor"].alias("anchor"), w["whole"].alias("whole"), w["lead"].alias("lead"), w["n"].alias("n"),
                  F.substring(raw, w["start"] + 1, w["n"] - 1 + length).alias("bytes")))).alias("_p")).select("_p.*"))
    marks = (by_group(pieces, "block").mapInPandas(lambda b: _marks(b, length, 20 * most), "anchor long, whole long, marks binary")
             .groupBy("anchor", "whole").agg(F.collect_list("marks").alias("_marks")))
    several = kinds.where("uses > 1").select("anchor", "whole", F.lit(None).cast("array<binary>").alias("_marks"))
    single = marks.join(kinds.where("uses = 1").select("anchor", "whole"), ["anchor", "whole"])
    told = mixed.join(several.unionByName(single), ["anchor", "whole"]).select("_id", "_key", "start", "n", F.explode_outer("_marks").alias("marks"))
    alike = met.where("alike").select("_id", "_key", "start", "n", F.lit(None).cast("binary").alias("marks"))
    return alike.union(told).groupBy("_id", "_key").agg(F.collect_list(F.struct("start", "n", "marks")).alias("_spans"))


def cut_repeated_text(documents: DataFrame, length: int = 200, most: int = 2_000) -> DataFrame:
    """Remove every byte under a string of ``length`` bytes that also starts anywhere else.

    Windows are grouped by an anchor inside them.  Runs of windows that are
    equal as a whole need no closer look; the others, at the edges of shared
    passages, meet in blocks of bounded size where a suffix order built a
    column at a time finds the equal windows.

    Returns ``doc_id, n_bytes, n_removed, n_spans, kept_sha256, kept``, one
    row per input row; ``kept`` is what is left, as bytes.  Null texts count
    as empty; texts under ``length`` bytes stay whole; repeated rows are copies
    of each other, so both lose their text; other columns are ignored.
    """
    no_id = F.lit(-2**63)
    texts = documents.select(F.coalesce("doc_id", no_id).alias("_id"), F.coalesce(text_key(F.col("text")), F.lit(0)).alias("_key"), "text")
    spans = repeated_spans(texts, length, most)

    @F.pandas_udf("n_bytes long, n_removed long, n_spans long, kept_sha256 string, kept binary")
    def removed(column: pd.Series, found: pd.Series) -> pd.DataFrame:
        rows = []
        for text, spans in zip(column, found):
            raw = (text or "").encode("utf-8", "surrogatepass")
            gone, runs = 0, 0
            kept = raw
            if spans is not None and len(spans):
                covered = _covered(len(raw), [(s["start"], s["n"], s["marks"]) for s in spans], length)
                gone, runs = int(covered.sum()), int(covered[0]) + int((covered[1:] & ~covered[:-1]).sum())
                kept = np.frombuffer(raw, np.uint8)[~covered].tobytes()
            rows.append((len(raw), gone, runs, hashlib.sha256(kept).hexdigest(), kept))
        return pd.DataFrame(rows, columns=["n_bytes", "n_removed", "n_spans", "kept_sha256", "kept"])

    return (texts.join(spans, ["_id", "_key"], "left")
            .select(F.nullif(F.col("_id"), no_id).alias("doc_id"), removed("text", "_spans").alias("_r")).select("doc_id", "_r.*"))


def repeated_text_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes of every document that stand elsewhere too."""
    return cut_repeated_text(read_table(spark, data_dir, "documents")).drop("kept")
