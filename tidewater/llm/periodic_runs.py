"""Find and collapse stretches of words that repeat with a fixed period, through Lyndon words.

A run's repeated part, started at the right place, is a Lyndon word: smaller
than all of its own endings, under the order of the words or its reverse.  The
longest Lyndon word at every place, under both orders, thus gives all periods
worth a look, and the common extensions to both sides give the runs.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Words that are searched at a time; a longer text is searched whole.
_CHUNK = 400_000


def lyndon_lengths(symbols: np.ndarray) -> np.ndarray:
    """The length of the longest Lyndon word that starts at each place.

    This is the first phase of Baier's suffix sorting.  Places start in groups
    by their symbol, and groups are taken from the highest down.  Each place of
    a group points to the nearest one before it in a lower group; that one's
    Lyndon word takes in the words that point to it, and it moves to a new
    group just above its old one, higher up the more words it took in.
    """
    n = len(symbols)
    ranked = np.argsort(symbols, kind="stable")
    cuts = np.flatnonzero(np.diff(symbols[ranked])) + 1
    members = [part.tolist() for part in np.split(ranked, cuts)] if n else []
    owner = np.zeros(n, np.int64)
    owner[ranked[cuts]] = 1
    owner[ranked] = np.cumsum(owner[ranked])
    owner = owner.tolist()
    size = [1] * len(members)
    below, above = list(range(-1, len(members) - 1)), [*range(1, len(members)), -1]
    before, done = list(range(-1, n - 1)), [False] * (n + 1)
    found = [0] * n
    group = len(members) - 1
    while group >= 0:
        inside = [i for i in members[group] if owner[i] == group]
        taken: dict[int, int] = {}
        for i in inside:
            done[i] = True
            found[i] = size[group]
        for i in inside:
            j = before[i]
            while done[j]:
                nearer = before[j]
                if done[nearer]:
                    nearer = before[j] = before[nearer]
                j = nearer
            before[i] = j
            if j >= 0:
                taken[j] = taken.get(j, 0) + 1
        moved: dict[tuple[int, int], list[int]] = {}
        for j, times in taken.items():
            moved.setdefault((times, owner[j]), []).append(j)
        for times, old in sorted(moved, reverse=True) if len(moved) > 1 else moved:
            new, places, upper = len(members), moved[times, old], above[old]
            members.append(places)
            size.append(size[old] + times * size[group])
            below.append(old)
            above.append(upper)
            above[old] = new
            if upper >= 0:
                below[upper] = new
            for j in places:
                owner[j] = new
        group = below[group]
    return np.array(found, np.int64)


class CommonExtensions:
    """How far two places of a sequence agree, to the right or to the left.

    Level k names every block of 2^k symbols, equal blocks alike; the last
    level is the first one whose blocks all differ.
    """

    def __init__(self, symbols: np.ndarray):
        self.levels = []
        names = np.unique(symbols, return_inverse=True)[1].astype(np.int64)
        while len(names) and names.max() + 1 < len(names):
            self.levels.append(names)
            step = 2 ** (len(self.levels) - 1)
            names = np.unique(names[:-step] * len(symbols) + names[step:], return_inverse=True)[1].astype(np.int64)

    def right(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Symbols from a on that equal those from b on, where a < b."""
        reach = np.zeros(len(a), np.int64)
        for level in range(len(self.levels) - 1, -1, -1):
            names = self.levels[level]
            fits = np.flatnonzero(b + reach < len(names))
            same = names[a[fits] + reach[fits]] == names[b[fits] + reach[fits]]
            reach[fits[same]] += 2 ** level
        return reach

    def left(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Symbols just before a that equal those just before b, where a < b."""
        reach = np.zeros(len(a), np.int64)
        for level in range(len(self.levels) - 1, -1, -1):
            names, step = self.levels[level], 2 ** level
            fits = np.flatnonzero((a - reach >= step) & (b - reach - step < len(names)))
            same = names[a[fits] - reach[fits] - step] == names[b[fits] - reach[fits] - step]
            reach[fits[same]] += step
        return reach


def runs_of(symbols: np.ndarray, shortest: int) -> np.ndarray:
    """All runs of at least ``shortest`` symbols and twice their period: rows of start, length, period, in order."""
    extensions, found = CommonExtensions(symbols), []
    for ordered in (symbols, -symbols):
        period = lyndon_lengths(ordered)
        start = np.flatnonzero(np.arange(len(symbols)) + period < len(symbols))
        period = period[start]
        left, right = extensions.left(start, start + period), extensions.right(start, start + period)
        is_run = (left + right >= period) & (left + right + period >= shortest)
        found.append(np.stack([start - left, left + right + period, period], axis=1)[is_run])
    runs = np.unique(np.concatenate(found), axis=0)
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def _repeating_parts(symbols: np.ndarray, text: np.ndarray, shortest: int) -> list[tuple[int, int]]:
    """Parts of the texts outside which no run lies, as start and end.

    A run of period q has at least half of ``shortest`` symbols more than q.  So
    a piece of that half length that starts in the run stands in it again, q
    before or after, but for fewer places in its middle than a piece is long.
    """
    piece = max(1, shortest // 2)
    if len(symbols) < piece + 1:
        return []
    places = len(symbols) - piece + 1
    hashes = text[:places].astype(np.uint64)
    for ahead in range(piece):
        hashes = hashes * np.uint64(0x9E3779B97F4A7C15) + symbols[ahead:ahead + places].astype(np.uint64)
        hashes ^= hashes >> np.uint64(29)
    ranked = np.argsort(hashes)
    same = hashes[ranked[1:]] == hashes[ranked[:-1]]
    again = np.zeros(places, bool)
    again[ranked[1:][same]] = True
    again[ranked[:-1][same]] = True
    at = np.flatnonzero(again & (text[:places] == text[piece - 1:]))
    if not len(at):
        return []
    cut = np.flatnonzero((np.diff(at) > piece) | (np.diff(text[at]) > 0)) + 1
    return [(int(part[0]), int(part[-1]) + piece) for part in np.split(at, cut)]


def runs_of_texts(texts: list[list[bytes]], shortest: int) -> list[np.ndarray]:
    """The runs of each text, given as its words."""
    sizes = np.array([len(words) for words in texts], np.int64)
    symbols = np.concatenate([np.empty(0, np.int64), *(np.fromiter(map({}.setdefault, words, count()), np.int64, len(words)) for words in texts)])
    text = np.repeat(np.arange(len(texts)), sizes)
    parts = _repeating_parts(symbols, text, shortest)
    out = [np.empty((0, 3), np.int64)] * len(texts)
    if not parts:
        return out
    # All parts are searched as one sequence; after each stands a symbol found nowhere else.
    joined = np.concatenate([np.append(symbols[start:end], len(symbols) + i) for i, (start, end) in enumerate(parts)])
    offsets = np.cumsum([0, *(end - start + 1 for start, end in parts)])
    runs = runs_of(joined, shortest)
    part = np.searchsorted(offsets, runs[:, 0], side="right") - 1
    starts = np.array([start for start, _ in parts])
    owner = text[starts[part]]
    runs[:, 0] += starts[part] - offsets[part] - (np.cumsum(sizes) - sizes)[owner]
    for i in np.unique(owner):
        out[i] = runs[owner == i]
    return out


def _collapsed(words: list[bytes], runs: np.ndarray) -> bytes:
    """The words but for those that a run repeats after its first period."""
    if len(runs):
        steps = np.zeros(len(words) + 1, np.int64)
        np.add.at(steps, runs[:, 0] + runs[:, 2], 1)
        np.add.at(steps, runs[:, 0] + runs[:, 1], -1)
        words = [words[i] for i in np.flatnonzero(np.cumsum(steps[:-1]) == 0)]
    return b" ".join(words)


_RUN = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))


def _search(batches: Iterator[pa.RecordBatch], shortest: int) -> Iterator[pa.RecordBatch]:
    def searched(ids: list, texts: list[list[bytes]]) -> pa.RecordBatch:
        runs = runs_of_texts(texts, shortest)
        rows = pa.array([[dict(zip(("start", "length", "period"), run)) for run in found.tolist()] for found in runs], _RUN)
        return pa.RecordBatch.from_arrays(
            [pa.array(ids, pa.int64()), pa.array([len(t) for t in texts], pa.int64()), rows,
             pa.array([_collapsed(*pair) for pair in zip(texts, runs)], pa.binary())], ["doc_id", "n_words", "runs", "text"])

    ids, texts, size = [], [], 0
    for batch in batches:
        for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"]):
            words = (text.as_py() or b"").split()  # splits bytes at ASCII white space only
            if texts and size + len(words) > _CHUNK:
                yield searched(ids, texts)
                ids, texts, size = [], [], 0
            ids.append(doc_id)
            texts.append(words)
            size += len(words)
    if texts:
        yield searched(ids, texts)


def find_periodic_runs(documents: DataFrame, shortest: int = 12) -> DataFrame:
    """Runs of words in every text, and the text with each of them cut to one period.

    A run is a stretch of at least ``shortest`` words, and of at least twice its
    smallest period, that no neighbouring word extends.  Words are what stands
    between ASCII white space, compared as they are.

    Returns ``doc_id, n_words, runs, collapsed``, one row per input row.
    ``runs`` holds start (a word number from 0), length and period, by start
    and then period; runs may overlap.  ``collapsed`` has the words that no run
    repeats, with single spaces.  Null and empty texts have no words; repeated
    rows come back as often; other columns are ignored.
    """
    found = documents.select("doc_id", F.col("text").cast("binary").alias("text")).mapInArrow(
        lambda batches: _search(batches, shortest),
        "doc_id long, n_words long, runs array<struct<start: long, length: long, period: long>>, text binary")
    return found.select("doc_id", "n_words", "runs", F.col("text").cast("string").alias("collapsed"))


def run_digests(found: DataFrame) -> DataFrame:
    """The number of runs, the longest of them, and hashes of all runs and of the collapsed text."""
    longest = F.array_max(F.transform("runs", lambda r: F.struct(r["length"].alias("length"), (-r["start"]).alias("start"), (-r["period"]).alias("period"))))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"].cast("string"), r["length"].cast("string"), r["period"].cast("string")), F.lit("\n")))
    return (found.withColumn("_longest", longest)
            .select("doc_id", F.size("runs").cast("long").alias("n_runs"), (-F.col("_longest.start")).alias("start"), F.col("_longest.length").alias("length"),
                    (-F.col("_longest.period")).alias("period"),
                    F.floor(F.lit(1000) * F.col("_longest.length") / -F.col("_longest.period")).cast("long").alias("exponent_milli"),
                    F.sha2(F.array_join(lines, "").cast("binary"), 256).alias("runs_sha256"),
                    F.sha2(F.col("collapsed").cast("binary"), 256).alias("collapsed_sha256")))
