"""Text scores against a plain recursive model, on small rows that the test builds."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tidewater.llm.language_model import score_texts


def plain_scores(texts, learn, order, prior):
    """The model's formula word by word, with counts in dictionaries."""
    split = [[w.translate({c: c + 32 for c in range(65, 91)}) for w in re.findall(r"[^\x20\x09-\x0D]+", t or "")] + [None] for t in texts]
    counts = Counter()
    for tokens, known in zip(split, learn):
        line = [None, *tokens]
        for end in range(1, len(line)):
            for words in range(1, order + 1):
                if known and end - words + 1 >= 0:
                    counts[tuple(line[end - words + 1:end + 1])] += 1
    total = sum(n for g, n in counts.items() if len(g) == 1)
    distinct = sum(len(g) == 1 for g in counts)

    def chance(context, word):
        if not context:
            return (counts[(word,)] + 0.1) / (total + 0.1 * (distinct + 1))
        return (counts[(*context, word)] + prior * chance(context[1:], word)) / (counts[context] + prior)

    out = []
    for tokens in split:
        line = [None, *tokens]
        model = sum(math.log10(chance(tuple(line[max(0, end - order + 1):end]), line[end])) for end in range(1, len(line)))
        out.append((len(tokens), sum(counts[(t,)] > 0 for t in tokens), total, sum(math.log10(chance((), t)) for t in tokens), model))
    return out


@pytest.mark.parametrize("order", [1, 2, 3])
def test_scores_equal_the_plain_model(spark, order):
    draw = random.Random(3)
    words = ["Ba", "ba", "ke", "é", "É", "lo-mi", "tu", "x" * 300]
    texts = [" \t".join(draw.choice(words) for _ in range(draw.randint(0, 30))) for _ in range(40)]
    texts += [None, "", " \n", "unseen words only", texts[0], texts[0], "ke " * 3000]
    learn = [i % 5 != 0 and t != "unseen words only" for i, t in enumerate(texts)]
    rows = [(i, t, k, -1.0) for i, (t, k) in enumerate(zip(texts, learn))]
    got = score_texts(spark.createDataFrame(rows, "doc_id long, text string, known boolean, score double"), F.col("known"), order, 5.0, bucket_bytes=4000)
    found = {r["doc_id"]: r for r in got.collect()}
    assert len(found) == len(texts)
    for i, want in enumerate(plain_scores(texts, learn, order, 5.0)):
        r = found[i]
        assert r["held_out"] is (not learn[i])
        assert (r["n_tokens"], r["n_known"], r["train_tokens"]) == want[:3]
        assert r["base_score"] == pytest.approx(want[3], rel=1e-9) and r["score"] == pytest.approx(want[4], rel=1e-9)


def test_odd_rows_and_an_empty_table(spark):
    rows = spark.createDataFrame([(None, None), (None, "a b"), (None, "a b"), (2**62 + 1, "a")], "doc_id long, text string")
    got = score_texts(rows, F.col("doc_id") > 0).collect()
    assert sorted(r["doc_id"] or 0 for r in got) == [0, 0, 0, 2**62 + 1]
    assert {r["train_tokens"] for r in got} == {2}
    assert score_texts(rows.limit(0), F.lit(True)).count() == 0
    assert score_texts(rows, F.lit(False)).where("score <= 0 and n_known = 0").count() == 4


def test_a_text_like_the_corpus_scores_above_its_single_words(spark):
    # Invented sentences: the held-out ones repeat turns of phrase of the others.
    draw = random.Random(5)
    phrases = [" ".join(draw.choice("ba ke lo mi tu re so na".split()) for _ in range(6)) for _ in range(5)]
    rows = [(i, " ".join(draw.choice(phrases) for _ in range(20))) for i in range(60)]
    got = score_texts(spark.createDataFrame(rows, "doc_id long, text string"), F.col("doc_id") % 4 != 0).where("held_out").collect()
    assert len(got) == 15 and all(r["score"] > r["base_score"] for r in got)
