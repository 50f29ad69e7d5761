"""Periodic runs against a search over all periods and places, on small rows that the test builds."""

from __future__ import annotations

import random

import numpy as np
import pytest

from tidewater.llm.periodic_runs import find_periodic_runs, lyndon_lengths, run_digests, runs_of, runs_of_texts


def plain_runs(words, shortest):
    found = {}
    for q in range(1, len(words) // 2 + 1):
        start = 0
        while start + q < len(words):
            end = start
            while end + q < len(words) and words[end] == words[end + q]:
                end += 1
            if end - start + q >= max(2 * q, shortest):
                found.setdefault((start, end - start + q), q)  # the smallest period comes first
            start = max(end, start) + 1
    return sorted([s, n, q] for (s, n), q in found.items())


def sequences():
    draw = random.Random(7)
    for case in range(300):
        size, kinds = draw.randint(0, 60), draw.randint(1, 4)
        line = [draw.randrange(kinds) for _ in range(size)]
        if case % 2:
            part = line[:draw.randint(1, 9)]
            line = line[:draw.randint(0, 20)] + part * draw.randint(2, 6) + line[:draw.randint(0, 9)]
        yield line
    a, b = [0], [0, 1]
    for _ in range(9):
        a, b = b, b + a
    yield b  # a Fibonacci word has runs of very many periods
    yield [0] * 500


def test_lyndon_words_equal_their_definition():
    for line in sequences():
        if len(line) < 40:
            got = lyndon_lengths(np.array(line, np.int64)).tolist()
            assert got == [max(e - s for e in range(s + 1, len(line) + 1) if all(line[s:e] < line[k:e] for k in range(s + 1, e))) for s in range(len(line))]


@pytest.mark.parametrize("shortest", [2, 5, 12])
def test_runs_equal_a_search_over_all_periods(shortest):
    lines = list(sequences())
    for line in lines:
        assert runs_of(np.array(line, np.int64), shortest).tolist() == plain_runs(line, shortest)
    together = runs_of_texts([[b"w%d" % s for s in line] for line in lines], shortest)
    assert [runs.tolist() for runs in together] == [plain_runs(line, shortest) for line in lines]


def test_texts_lose_what_a_run_repeats(spark):
    line = "all work and no play "
    texts = ["start " + line * 4 + "end", "ha " * 12, "ha " * 11, None, "", " \n", "é é " * 12, "one two", (line * 3000) + "x", "start " + line * 4 + "end"]
    rows = [(i, t, "clash", -1) for i, t in enumerate(texts)] + [(None, "ha " * 12, None, None)]
    got = find_periodic_runs(spark.createDataFrame(rows, "doc_id long, text string, runs string, n_words int"))
    found = {r["doc_id"]: r for r in got.collect()}
    assert len(found) == len(rows)
    assert found[0]["collapsed"] == found[9]["collapsed"] == "start all work and no play end"
    assert [tuple(r) for r in found[0]["runs"]] == [(1, 20, 5)]
    assert found[1]["collapsed"] == found[None]["collapsed"] == "ha" and found[2]["collapsed"] == " ".join(["ha"] * 11)
    assert [found[i]["collapsed"] for i in (3, 4, 5)] == ["", "", ""]
    assert found[6]["collapsed"] == "é é" and found[8]["collapsed"] == line + "x"
    digests = {r["doc_id"]: r for r in run_digests(got).collect()}
    assert tuple(digests[0])[1:6] == (1, 1, 20, 5, 4000) and tuple(digests[7])[1:6] == (0, None, None, None, None)
    assert find_periodic_runs(got.limit(0).select("doc_id", got.collapsed.alias("text"))).count() == 0
