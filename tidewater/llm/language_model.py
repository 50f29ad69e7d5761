"""Score texts with an n-gram model of the whole corpus, run as a weighted automaton with failure arcs.

The counts of all n-grams of a large corpus fit no single task.  Documents are
therefore dealt into buckets of bounded size.  Each bucket names the n-grams
that its own texts hold, learns how often the whole corpus has them, and builds
the part of the automaton that its texts can reach.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.common import parts_for, read_table, written

_BYTE = np.random.default_rng(20240917).integers(0, 2**64, 256, dtype=np.uint64)
_FACTOR = np.uint64(0x9E3779B97F4A7C15)
#: Stands before a text as its first context and after it as its last token.
END = np.uint64(0x5DEECE66D1234567)
_SPACE = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])


def _mixed(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


def _longer(context: np.ndarray, word: np.ndarray) -> np.ndarray:
    """The hash of an n-gram from those of its first words and of its last one."""
    return _mixed(context * _FACTOR + word)


def _word_hashes(text: bytes) -> np.ndarray:
    letters = np.frombuffer(text, np.uint8)
    inside = ~_SPACE[letters]
    edges = np.flatnonzero(np.diff(np.concatenate([[False], inside, [False]])))
    sizes = edges[1::2] - edges[::2]
    if not len(sizes):
        return np.empty(0, np.uint64)
    first = np.cumsum(sizes) - sizes
    powers = np.full(int(sizes.max()), _FACTOR)
    powers[0] = 1
    place = np.arange(int(sizes.sum())) - np.repeat(first, sizes)
    return _mixed(np.add.reduceat(_BYTE[letters[inside]] * np.multiply.accumulate(powers)[place], first))


def token_stream(texts: list[bytes | None]) -> tuple[np.ndarray, np.ndarray]:
    """All tokens of the texts in a row, led by ``END`` and with ``END`` after each text, and each text's number of tokens."""
    parts, sizes = [np.array([END])], np.empty(len(texts), np.int64)
    for i, text in enumerate(texts):
        found = _word_hashes((text or b"").lower())
        parts += [found, parts[0]]
        sizes[i] = len(found) + 1
    return np.concatenate(parts), sizes


def grams(stream: np.ndarray, order: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For 1 to ``order`` words: the hash of the n-gram that ends at each place, and the places where one does.

    No n-gram reaches back beyond the ``END`` before its text.
    """
    hashes, valid = stream, np.arange(len(stream)) > 0
    yield hashes, np.flatnonzero(valid)
    for words in range(2, order + 1):
        hashes = np.concatenate([[END], _longer(hashes[:-1], stream[1:])])
        if words > 2:
            valid = np.concatenate([[False], valid[:-1] & (stream[:-1] != END)])
        yield hashes, np.flatnonzero(valid)


def _packed(values: np.ndarray) -> bytes:
    """Rising numbers as their steps, in as few bytes each as the largest step needs."""
    steps = np.diff(values, prepend=values[:1])
    width = max(1, (int(steps.max()).bit_length() + 7) // 8)
    return steps.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :width].tobytes()


def _unpacked(low: int, steps: bytes, n: int) -> np.ndarray:
    wide = np.zeros((n, 8), np.uint8)
    wide[:, :len(steps) // n] = np.frombuffer(steps, np.uint8).reshape(n, -1)
    return np.cumsum(wide.view("<u8").ravel(), dtype=np.uint64) + np.int64(low).astype(np.uint64)


_ASKED = "bucket int, words int, range int, low long, steps binary, counts binary"
_TOTALS = "bucket int, words int, range int, totals binary, tokens long, distinct_words long"


def _ask(order: int, ranges: int):
    def ask(rows: pa.Table) -> pa.Table:
        stream, sizes = token_stream(rows["text"].to_pylist())
        learn = np.concatenate([[False], np.repeat(rows["training"].to_numpy(), sizes)])
        out = []
        for words, (hashes, places) in enumerate(grams(stream, order), 1):
            keys, which = np.unique(hashes[places], return_inverse=True)
            counts = np.bincount(which, weights=learn[places]).astype("<u4")
            cuts = np.flatnonzero(np.diff(_range_of(keys, ranges), prepend=-1))
            for start, end in zip(cuts, [*cuts[1:], len(keys)]):
                out.append((rows["bucket"][0].as_py(), words, int(_range_of(keys[start:start + 1], ranges)[0]), int(keys[start].astype(np.int64)),
                            _packed(keys[start:end]), counts[start:end].tobytes()))
        return _table(out, [pa.int32(), pa.int32(), pa.int32(), pa.int64(), pa.binary(), pa.binary()], _ASKED)
    return ask


def _range_of(keys: np.ndarray, ranges: int) -> np.ndarray:
    return ((keys >> np.uint64(32)) * np.uint64(ranges) >> np.uint64(32)).astype(np.int64)


def _table(rows: list[tuple], types: list[pa.DataType], schema: str) -> pa.Table:
    names = [field.split()[0] for field in schema.split(", ")]
    columns = list(zip(*rows)) if rows else [()] * len(names)
    return pa.table({name: pa.array(column, kind) for name, column, kind in zip(names, columns, types)})


def _total(rows: pa.Table) -> pa.Table:
    """The corpus counts of one range of n-grams, for each bucket in the order in which it asked."""
    asked = rows.to_pylist()
    counts = [np.frombuffer(r["counts"], "<u4") for r in asked]
    keys = np.concatenate([_unpacked(r["low"], r["steps"], len(c)) for r, c in zip(asked, counts)])
    _, which = np.unique(keys, return_inverse=True)
    sums = np.bincount(which, weights=np.concatenate(counts))
    totals = np.split(sums[which].astype("<i8"), np.cumsum([len(c) for c in counts])[:-1])
    facts = [(int(sums.sum()), int((sums > 0).sum()))] + [(0, 0)] * (len(asked) - 1)
    return _table([(r["bucket"], r["words"], r["range"], t.tobytes(), *fact) for r, t, fact in zip(asked, totals, facts)],
                  [pa.int32(), pa.int32(), pa.int32(), pa.binary(), pa.int64(), pa.int64()], _TOTALS)


class Automaton:
    """States are known n-grams; an arc reads a word, a failure arc forgets the oldest word of the state.

    ``keys`` holds the sorted hashes of the n-grams.  Reading the last word of
    n-gram i costs ``weight[i]`` and leads to state ``after[i]``; in state i,
    failing costs ``back[i]`` and leads to ``fail[i]``.  The last entry is the
    state without context.
    """

    def __init__(self, stream: np.ndarray, order: int, totals: list[np.ndarray], tokens: int, distinct: int, prior: float):
        self.unknown = np.log10(0.1 / (tokens + 0.1 * (distinct + 1)))
        keys, weight, back, suffix, below = [], [], [], [], None
        offset = 0
        for words, (hashes, places) in enumerate(grams(stream, order), 1):
            found, first = np.unique(hashes[places], return_index=True)
            counts, at = totals[words - 1], places[first]
            if words == 1:
                chance, shorter = (counts + 0.1) / (tokens + 0.1 * (distinct + 1)), np.full(len(found), -1)
                self.words, self.word_counts, self.word_weights = found, counts, np.log10(chance)
            else:
                names, seen, likely, start = below
                shorter = np.searchsorted(names, previous[at])
                context = np.searchsorted(names, previous[at - 1])
                chance = (counts + prior * likely[shorter]) / (seen[context] + prior)
                shorter = shorter + start
            keys.append(found)
            weight.append(np.log10(chance))
            back.append(np.log10(prior / (counts + prior)))
            suffix.append(shorter)
            below, previous = (found, counts, chance, offset), hashes
            offset += len(found)
        top = np.arange(offset) >= offset - len(keys[-1])
        known = np.concatenate(totals) > 0
        names, suffixes = np.concatenate(keys), np.concatenate(suffix)
        ranked = np.flatnonzero(known)[np.argsort(names[known])]
        root = len(ranked)
        place = np.full(offset + 1, root)
        place[ranked] = np.arange(root)
        self.keys, self.root = names[ranked], root
        self.weight = np.concatenate(weight)[ranked]
        self.back = np.append(np.concatenate(back)[ranked], 0.0)
        self.fail = np.append(place[suffixes[ranked]], root)
        self.after = np.where(top[ranked], self.fail[:-1], np.arange(root)) if order > 1 else np.full(root, root)
        self.names = np.append(self.keys, np.uint64(0))

    def find(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        at = np.minimum(np.searchsorted(self.keys, keys), max(self.root - 1, 0))
        return at, self.keys[at] == keys if self.root else np.zeros(len(keys), bool)

    def scores(self, stream: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """Read all texts from left to right, a token of each in every step, and add up the weights on their ways."""
        longest = np.argsort(-sizes, kind="stable")
        starts, left = (np.cumsum(sizes) - sizes + 1)[longest], sizes[longest]
        begin, known = self.find(np.array([END]))
        state = np.full(len(sizes), begin[0] if known[0] and self.after[begin[0]] != self.root else self.root)
        total = np.zeros(len(sizes))
        active = len(sizes)
        for step in range(int(left[0]) if len(left) else 0):
            while left[active - 1] <= step:
                active -= 1
            reading, word = np.arange(active), stream[starts[:active] + step]
            while len(reading):
                at = state[reading]
                key = np.where(at == self.root, word, _longer(self.names[at], word))
                arc, taken = self.find(key)
                total[reading[taken]] += self.weight[arc[taken]]
                state[reading[taken]] = self.after[arc[taken]]
                lost = ~taken & (at == self.root)
                total[reading[lost]] += self.unknown
                failing = ~taken & ~lost
                reading, word, at = reading[failing], word[failing], at[failing]
                total[reading] += self.back[at]
                state[reading] = self.fail[at]
        out = np.empty(len(sizes))
        out[longest] = total
        return out


def _score(order: int, tokens: int, distinct: int, prior: float):
    def score(rows: pa.Table, answers: pa.Table) -> pa.Table:
        stream, sizes = token_stream(rows["text"].to_pylist())
        answers = answers.sort_by([("words", "ascending"), ("range", "ascending")]).to_pylist()
        totals = [np.frombuffer(b"".join(a["totals"] for a in answers if a["words"] == words), "<i8") for words in range(1, order + 1)]
        model = Automaton(stream, order, totals, tokens, distinct, prior)
        word = np.searchsorted(model.words, stream[1:])
        text = np.repeat(np.arange(len(sizes)), sizes)
        return pa.table({
            "doc_id": rows["doc_id"], "held_out": pa.array(~rows["training"].to_numpy()), "n_tokens": pa.array(sizes),
            "n_known": pa.array(np.bincount(text, weights=model.word_counts[word] > 0, minlength=len(sizes)).astype(np.int64)),
            "train_tokens": pa.array(np.full(len(sizes), tokens)),
            "base_score": pa.array(np.bincount(text, weights=model.word_weights[word], minlength=len(sizes))),
            "score": pa.array(model.scores(stream, sizes))})
    return score


def score_texts(documents: DataFrame, training: Column, order: int = 2, prior: float = 300.0, bucket_bytes: int = 12 << 20) -> DataFrame:
    """The log10 probability of every text under a model of the texts where ``training`` holds.

    Tokens are the words between white space, A to Z lower-cased, and one end
    for each text.  The chance of a word after a context is its count there plus
    ``prior`` times its chance after the context without its oldest word, over
    the context's count plus ``prior``; single words have 0.1 added to their
    counts, and all unknown words together count as one.

    Returns ``doc_id, held_out, n_tokens, n_known, train_tokens, base_score,
    score``, one row per input row: the tokens, those known from training, the
    tokens trained on, and the log10 probability by single words and by the
    model.  Null and empty texts are one end; where ``training`` is null the row
    is held out; repeated rows count each time; other columns are ignored.
    Words are compared by 64-bit hashes.
    """
    text = F.col("text").cast("binary")
    rows = documents.select("doc_id", F.coalesce(training, F.lit(False)).alias("training"), text.alias("text"))
    size = rows.agg(F.sum(F.coalesce(F.length("text"), F.lit(0)) + 8).alias("n")).first()["n"] or 0
    buckets = parts_for(size, bucket_bytes)
    dealt = (rows.withColumn("bucket", F.pmod(F.xxhash64("doc_id", "text"), F.lit(buckets)).cast("int"))
             .repartition(buckets, "bucket"))
    asked = dealt.groupBy("bucket").applyInArrow(_ask(order, buckets), _ASKED)
    totals = written(asked.repartition(buckets, "words", "range").groupBy("words", "range").applyInArrow(_total, _TOTALS), "gram-totals")
    facts = totals.where("words = 1").agg(F.sum("tokens").alias("n"), F.sum("distinct_words").alias("v")).first()
    return (dealt.groupBy("bucket").cogroup(totals.groupBy("bucket"))
            .applyInArrow(_score(order, facts["n"] or 0, facts["v"] or 0, prior),
                          "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double"))


def text_scores_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document scored by a model of nine tenths of them, chosen by their ids."""
    training = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 10 != 0
    return score_texts(read_table(spark, data_dir, "documents"), training)
