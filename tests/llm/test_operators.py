"""The training-data operators against plain versions, on small rows that the tests build."""

from __future__ import annotations

import base64
import hashlib
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from corpus_pipeline import drop_near_duplicates, mix_sources
from tidewater.llm import repeated_text
from tidewater.llm.decontamination import contamination
from tidewater.llm.licences import scan_licences
from tidewater.llm.mixing import apportion, mix_documents
from tidewater.llm.near_duplicates import banding, group_near_duplicates, links_within_groups
from tidewater.llm.pii import find_personal_data, fixed_spans, redacted, train_spans
from tidewater.llm.repeated_text import cut_repeated_text
from tidewater.llm.token_counts import TokenTotals, token_totals_after
from tidewater.llm.toxicity import score_documents, train_toxicity
from tidewater.llm.url_filter import filter_urls, page_outcomes
from tidewater.llm.vector_search import nearest_vectors

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long, size long, words string"


def prose(seed: int, n: int) -> str:
    # Invented words.
    draw = random.Random(seed)
    return " ".join("".join(draw.choice(["ba", "ke", "lo", "mi", "tu", "ré"]) for _ in range(draw.randint(1, 4))) for _ in range(n))


def documents(spark, texts, sources=None):
    """Documents with ids from 0, and two more columns whose names clash with ones that the operators add."""
    sources = sources or ["a"] * len(texts)
    return spark.createDataFrame([(i, t, None, s, None, -1, "x") for i, (t, s) in enumerate(zip(texts, sources))], DOCUMENTS)


@pytest.fixture(scope="module")
def odd(spark):
    """Nulls in every column, an empty text, repeated rows, one long text."""
    long_text = prose(1, 30_000)
    rows = [(None, None, None, None, None, None, None), (1, "", "en", "a", 0, 0, ""), (2, " \n\t", "en", None, 0, 0, ""),
            (3, long_text, "en", "a", 1, 1, ""), (4, long_text, "en", "b", 1, 1, ""), (5, "one", "en", "b", 1, 1, ""), (5, "one", "en", "b", 1, 1, "")]
    return spark.createDataFrame(rows, DOCUMENTS)


def benchmark(spark, rows):
    return spark.createDataFrame(rows, "item_id long, text string")


def operators(spark):
    labels = spark.createDataFrame([(1, 0), (3, 1), (None, 1)], "doc_id long, toxic int")
    return {
        "repeated text": cut_repeated_text,
        "contamination": lambda d: contamination(d, benchmark(spark, [(1, prose(1, 20)), (None, "x"), (2, None), (2, None)])),
        "near duplicates": group_near_duplicates,
        "toxicity": lambda d: score_documents(d, labels),
        "licences": scan_licences,
        "mixing": lambda d: mix_documents(d, [3, 1, 2]),
        "personal data": lambda d: find_personal_data(d, None),
    }


@pytest.mark.parametrize("name", ["repeated text", "contamination", "near duplicates", "toxicity", "licences", "mixing", "personal data"])
def test_every_row_comes_back_whatever_it_holds(spark, odd, name):
    run = operators(spark)[name]
    got = sorted((r["doc_id"] for r in run(odd).collect()), key=lambda i: (i is not None, i))
    assert got == [None, 1, 2, 3, 4, 5, 5]
    assert run(odd.limit(0)).count() == 0


def test_repeated_text_matches_brute_force(spark):
    shared, run = prose(2, 120), "ab" * 400
    texts = [prose(3, 80) + shared + prose(4, 50), shared[7:] + prose(5, 90), prose(6, 300), run, prose(7, 10) + shared[:260], shared[:199], shared[:199] + "!"]
    raw = [t.encode() for t in texts]
    starts = {}
    for d, text in enumerate(raw):
        for i in range(len(text) - 199):
            starts.setdefault(text[i:i + 200], []).append((d, i))
    gone = [np.zeros(len(t), bool) for t in raw]
    for places in starts.values():
        if len(places) > 1:
            for d, i in places:
                gone[d][i:i + 200] = True
    for most in (2_000, 1):  # with one segment to a part, every pair meets in a block of its own
        got = {r["doc_id"]: r for r in cut_repeated_text(documents(spark, texts), most=most).collect()}
        for d, text in enumerate(raw):
            kept = bytes(np.frombuffer(text, np.uint8)[~gone[d]])
            assert (got[d]["n_bytes"], got[d]["n_removed"], bytes(got[d]["kept"])) == (len(text), int(gone[d].sum()), kept)
            assert got[d]["kept_sha256"] == hashlib.sha256(kept).hexdigest()


def test_column_wise_suffix_order_finds_equal_windows():
    draw = random.Random(8)
    length, leads = 30, np.array([draw.randint(0, 6) for _ in range(40)])
    texts = [bytes(draw.choice(b"ab") for _ in range(2)) * 20 for _ in leads]
    texts = [text[:lead + length] for text, lead in zip(texts, leads)]
    flags = repeated_text.repeated_windows(texts, leads, length)
    for i, lead in enumerate(leads):
        for distance in range(lead + 1):
            window = texts[i][lead - distance:lead - distance + length]
            same = any(leads[j] >= distance and texts[j][leads[j] - distance:leads[j] - distance + length] == window for j in range(len(texts)) if j != i)
            assert flags[i, distance] == same


def test_benchmark_windows_hit_where_they_stand(spark):
    item = prose(10, 20).split()
    texts = [" ".join(["xx"] * 5 + item[3:17] + ["yy"] * 4), " ".join(item[:12]), "SHORT, item here", " ".join(["zz"] * 400 + item[:13])]
    got = {r["doc_id"]: r for r in contamination(documents(spark, texts), benchmark(spark, [(7, " ".join(item)), (8, "short item"), (7, " ".join(item))])).collect()}
    assert [(got[i]["n_words"], got[i]["n_hit"], got[i]["n_items"], got[i]["contaminated"]) for i in range(4)] == [
        (23, 14, 1, True), (12, 0, 0, False), (3, 2, 1, True), (413, 13, 1, False)]
    assert got[0]["items_sha256"] == hashlib.sha256(b"7").hexdigest()


@pytest.mark.parametrize("most_rows", [500_000, 0])
def test_contamination_matches_brute_force(spark, most_rows):
    """With broadcast and with shuffled benchmark tables."""
    items = [(i, prose(60 + i, n)) for i, n in enumerate([13, 14, 40, 5, 1, 0])] + [(9, prose(62, 20)), (9, None)]
    pieces = [text for _, text in items if text]
    draw = random.Random(5)
    texts = [None, ""] + [" ".join(draw.choice([" ".join(draw.choice(pieces).split()[draw.randint(0, 2):]), prose(draw.randint(100, 999), 30)])
                                   for _ in range(draw.randint(1, 8))) for _ in range(40)]
    expected = {}
    for d, text in enumerate(texts):
        found, hit, ids = (text or "").split(), set(), set()
        for item, passage in items:
            wanted = (passage or "").split()
            size = min(13, len(wanted))
            windows = {tuple(wanted[i:i + size]) for i in range(len(wanted) - size + 1)} if size else set()
            for i in range(len(found) - size + 1):
                if tuple(found[i:i + size]) in windows:
                    hit.update(range(i, i + size))
                    ids.add(str(item))
        expected[d] = (len(found), len(hit), hashlib.sha256(",".join(sorted(ids)).encode()).hexdigest())
    got = contamination(documents(spark, texts), benchmark(spark, items), most_rows=most_rows).collect()
    assert {r["doc_id"]: (r["n_words"], r["n_hit"], r["items_sha256"]) for r in got} == expected


def test_near_duplicates_link_through_others(spark):
    base = prose(11, 200).split()
    texts = [" ".join(base[i:i + 150]) for i in (0, 8, 16, 50)] + [prose(12, 150), " ".join(base[:150]).upper().replace("É", "é"), "a b c", "A  B\nC", None]
    for most in (1_000, 1):
        got = {r["doc_id"]: (r["component_id"], r["kept"]) for r in group_near_duplicates(documents(spark, texts), most=most).collect()}
        assert got == {0: (0, True), 1: (0, False), 2: (0, False), 3: (3, True), 4: (4, True), 5: (0, False), 6: (6, True), 7: (6, False), 8: (8, True)}


def test_large_near_copy_group_is_not_compared_in_pairs(spark):
    """Twice the members make about twice the rows to compare, and members that differ from the first still find each other."""
    def rows_compared(n):
        seen = []
        # All but the last two are near each other; the last two are near nothing else.
        frame = spark.range(n).select(F.lit(7).alias("key"), F.col("id").alias("set_id"), F.lit(1).alias("load"))

        def compare(blocks):
            near = lambda one: F.col(one) >= n - 2
            seen.append(blocks.count())
            return (blocks.alias("x").join(blocks.alias("y"), "block").select(F.col("x.set_id").alias("a"), F.col("y.set_id").alias("b"))
                    .where(F.col("a") < F.col("b")).where(near("a") == near("b"))
                    .where((F.col("a") == 0) | near("a")))

        links = {(r["a"], r["b"]) for r in links_within_groups(frame, "key", compare, most=20).collect()}
        assert links == {(0, i) for i in range(1, n - 2)} | {(n - 2, n - 1)}
        return sum(seen)

    assert rows_compared(800) < 2.2 * rows_compared(400)


def test_corpus_keeps_one_of_a_pair_that_shares_four_fifths(spark):
    base = [f"w{i}" for i in range(204)]
    texts = [" ".join(base), " ".join(base[:168])]  # 164 of 200 shingles
    assert group_near_duplicates(documents(spark, texts)).where("kept").count() == 2
    assert drop_near_duplicates(spark, documents(spark, texts), "").count() == 1


def test_one_of_several_near_copies_without_an_id_is_kept(spark):
    text = prose(20, 200)
    frame = documents(spark, [text, text + " ba", text + " ke", prose(21, 50)]).withColumn("doc_id", F.lit(None).cast("long"))
    assert group_near_duplicates(frame).where("kept").count() == 2


@pytest.mark.parametrize("percent", [100, 85, 80, 50, 10])
def test_bands_miss_hardly_any_pair(percent):
    bands, rows = banding(percent)
    assert (1 - (percent / 100) ** rows) ** bands <= 1e-5


def insulting(n):
    """Made-up texts and their labels; the marked ones carry an invented insult in several forms."""
    draw = random.Random(13)
    texts = [prose(i, 40) + (f" grumpox{draw.choice(['', 'en', 'a'])} you grumpoxa " if i % 3 == 0 else " ") + prose(i + 9_000, 20) for i in range(n)]
    return texts, [(i, int(i % 3 == 0)) for i in range(n)]


def test_toxicity_holds_on_documents_it_never_saw(spark):
    texts, labels = insulting(900)
    rows = score_documents(documents(spark, texts), spark.createDataFrame(labels, "doc_id long, toxic int")).where("held_out").collect()
    assert len(rows) > 100 and np.mean([r["predicted"] == (r["doc_id"] % 3 == 0) for r in rows]) > 0.97


def test_vector_search_matches_brute_force(spark):
    vectors = np.random.default_rng(14).normal(0, 0.2, (700, 8)).round(2)
    rows = [(i, [float(x) for x in v], 1) for i, v in enumerate(vectors)] + [(900, None, 1), (950, [float("nan")] * 8, 1), (650, [float(x) for x in vectors[0]], 1)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, score int")
    got = sorted(tuple(r) for r in nearest_vectors(table, F.col("vec_id") % 50 == 0, shard_rows=300, block_queries=6).collect())
    ids = np.array([i for i, v, _ in rows if v and v[0] == v[0]])
    whole = np.floor(np.array([v for _, v, _ in rows if v and v[0] == v[0]]) * 256)
    want = []
    for q in np.flatnonzero(ids % 50 == 0):
        scores = whole @ whole[q]
        best = [x for x in np.lexsort((ids, -scores)) if x != q][:5]
        want += [(ids[q], n + 1, ids[x], scores[x]) for n, x in enumerate(best)]
    assert got == sorted(want)


def test_url_rules_come_before_reputation(spark):
    urls = ["http://WWW.example.com/en/1", "https://a.example.com/en/1?x", "http://b.com/", "http://x.net/fr/2#t", "no url", None, "http://bad.org/1"]
    rows = [(i, u, 0) for i, u in enumerate(urls)] + [(10 + i, "http://bad.org/2", 1) for i in range(40)]
    pages = spark.createDataFrame(rows + [(100 + i, f"http://good{i % 5}.org/", int(i < 5)) for i in range(200)], "page_id long, url string, bad int")
    got = {r["page_id"]: (r["host"], r["path"], r["rule"], r["verdict"]) for r in filter_urls(pages, pages).collect()}
    assert [got[i] for i in range(7)] == [
        ("www.example.com", "/en/1", "www.example.com/en/", "allow"), ("a.example.com", "/en/1", "example.com/en/", "block"),
        ("b.com", "/", "com/", "allow"), ("x.net", "/fr/2", "net/fr/", "block"), ("", "", None, "allow"), ("", "", None, "allow"),
        ("bad.org", "/1", None, "block")]
    assert got[100][3] == "allow" and filter_urls(pages.limit(0), pages.limit(0)).count() == 0


def test_hosts_are_judged_by_the_texts_of_their_pages(spark):
    texts, labels = insulting(900)
    model = train_toxicity(documents(spark, texts), spark.createDataFrame(labels, "doc_id long, toxic int"))
    # An insult in a host's name or a link says nothing; bad.org insults its readers.
    html = {"http://grumpox.you.org/": f'<a href="http://grumpox.you.org/">{prose(1, 50)}</a>', "http://plain.ca/grumpox": prose(2, 60),
            "http://bad.org/": f"<p>{prose(3, 40)} grumpoxa you grumpoxen {prose(4, 20)}</p>"}
    pages = spark.createDataFrame([(i, u, h) for i in range(40) for u, h in html.items()] + [(-1, "http://plain.ca/", None)], "page_id long, url string, html string")
    got = {(r["host"], r["verdict"]) for r in filter_urls(pages, page_outcomes(pages, model)).collect()}
    assert got == {("grumpox.you.org", "allow"), ("plain.ca", "allow"), ("bad.org", "block")}


def test_licence_places_and_labels(spark):
    texts = ["Released under the MIT License. Under the MIT license", "CC-BY NC, then Apache License, Version 2.0",
             "This work is licensed under the GNU General Public License, version 3.", "under the mit licenses"]
    got = {r["doc_id"]: r for r in scan_licences(documents(spark, texts)).collect()}
    assert [(r["n_base"], r["first_word"], r["last_word"], r["base_labels"], r["labels"]) for r in map(got.get, range(4))] == [
        (2, 1, 5, "mit", "mit"), (2, 0, 4, "apache-2,cc-by-nc", "apache-2,cc-by-nc"), (0, None, None, "", "gpl-3"), (0, None, None, "", "")]


def test_licences_are_known_by_name_and_version_in_any_sentence(spark):
    wanted = {
        "Released under the GNU General Public License version 3": "gpl-3", "GNU General Public License v2 or later": "gpl-2",
        "licensed under the Mozilla Public License 2.0": "mpl-2", "the Mozilla Public License, v. 2.0": "mpl-2",
        "BSD 3-Clause License": "bsd-3", "a 2-clause BSD license": "bsd-2", "GNU Lesser General Public License, version 3": "lgpl-3",
        "licensed under the GNU Lesser General Public License version 2.1": "", "the Mozilla Public License 1.1": ""}
    got = {r["doc_id"]: r for r in scan_licences(documents(spark, list(wanted))).collect()}
    assert [got[i]["labels"] for i in range(len(wanted))] == list(wanted.values())
    assert all((r["score"] > 0) == bool(r["labels"]) for r in got.values())


def test_seats_go_to_the_highest_quotients(spark):
    votes = {"a": 53, "b": 24, "c": 23, "d": 0}
    parties = spark.createDataFrame([(0, p, v, 7) for p, v in votes.items()], "house int, party string, votes long, seats long")
    got = {r["party"]: r["won"] for r in apportion(parties, "house", ["party"], "votes", "seats").collect()}
    quotients = sorted(((v / (2 * k + 1), p) for p, v in votes.items() for k in range(7)), reverse=True)[:7]
    assert got == {p: sum(q[1] == p for q in quotients) for p in votes}


def test_mix_comes_near_its_targets(spark):
    texts = [prose(i, 5 + i % 60) for i in range(300)]
    frame = documents(spark, texts, [[None, "a", "b"][i % 3 if i % 2 else 1] for i in range(300)])
    n_words = lambda text: len((text or "").split())
    taken = lambda r: n_words(r["text"]) * r["repeats"] + n_words(r["beginning"])
    rows = mix_documents(frame, [3, 1, 2], shard_words=500).collect()
    total = sum(r["size"] for r in rows)
    by_source = {}
    for r in rows:
        assert 0 <= taken(r) <= 2 * r["size"]
        by_source.setdefault(r["source"], [r["target"], 0])[1] += taken(r)
    assert abs(sum(t for t, _ in by_source.values()) - 1.5 * total) < 1e-6
    assert all(abs(t - got) <= 64 for t, got in by_source.values())
    again = {(r["doc_id"], taken(r)) for r in mix_documents(frame.repartition(3), [3, 1, 2], shard_words=500).collect()}
    assert again == {(r["doc_id"], taken(r)) for r in rows}


def test_corpus_holds_the_mixed_texts(spark):
    texts = ["\n " + prose(i, 30 + i).replace(" ", "  \n", 9) for i in range(40)]
    rows = mix_sources(spark, documents(spark, texts, ["a", "b"] * 20), "").collect()
    assert all(r["repeats"] >= 1 and r["text"].strip() and texts[r["doc_id"]].startswith(r["text"]) for r in rows)
    assert any(r["text"] != texts[r["doc_id"]] for r in rows)
    total = sum(len(t.split()) for t in texts)
    assert abs(sum(len(r["text"].split()) * r["repeats"] for r in rows) - 1.5 * total) <= 32


def test_token_totals_add_up_and_ignore_repeated_batches(spark, tmp_path):
    totals = TokenTotals(spark, f"file://{tmp_path}/totals")
    change = lambda *rows: spark.createDataFrame(rows, "source string, lang string, tokenizer string, sign int, characters long, tokens long")
    first = change(("a", "en", "v1", 1, 10, 3), ("a", "en", "v1", 1, 20, 5), (None, None, "v1", 1, 1, None))
    assert totals.totals().count() == 0
    assert totals.commit("first", first) and not totals.commit("first", first)
    totals.commit("revised", change(("a", "en", "v1", -1, 10, 3), ("a", "en", "v1", 1, 12, 4), (None, None, "v1", -1, 1, None)))
    assert [tuple(r) for r in totals.totals().collect()] == [("a", "en", "v1", 2, 32, 9)]


def test_tokens_of_changed_texts_add_up(spark, tmp_path):
    """One token for each byte, and one for two made-up pairs: totals after changes equal a count of what is left."""
    vocabulary = tmp_path / "pairs.ranks"
    tokens = [bytes([b]) for b in range(256)] + [b"ba", b"ke"]
    vocabulary.write_text("".join(f"{base64.b64encode(t).decode()} {i}\n" for i, t in enumerate(tokens)))
    rows = lambda *r: spark.createDataFrame(r, "source string, lang string, text string, sign int")
    revised = rows(("a", "en", "bake", -1), ("a", "en", "bakes", 1), ("b", None, "x", -1))
    batches = [("new", rows(("a", "en", "bake", 1), ("a", "en", None, 1), ("b", None, "x", 1))), ("revised", revised), ("revised", revised)]
    assert [tuple(r) for r in token_totals_after(spark, batches, str(vocabulary)).collect()] == [("a", "en", "pairs.ranks", 2, 5, 3)]


@pytest.fixture(scope="module")
def clean(spark):
    """Redacts lines by a model that has seen ordinary prose only."""
    model = train_spans(documents(spark, [prose(i, 30) for i in range(50)]))

    def of(lines):
        return [r[0] for r in documents(spark, lines).orderBy("doc_id").select(redacted(F.col("text"), model)).collect()]
    return of


def test_secrets_without_digits_and_foreign_addresses_are_redacted(clean):
    # Made-up credentials and addresses.
    assert clean(["password: hunter2", "Password = swordfish, ok", "write to anna@münchen.de today"]) == [
        "password: [SECRET]", "Password = [SECRET], ok", "write to [SECRET] today"]
    plain = ["the secret garden", "at 12:30:45 on 2024-05-01", "an @Override of version 2.0.1", "a covid-19-related key point"]
    assert clean(plain) == plain


def test_padded_secrets_and_long_addresses_go_whole(clean):
    # Made-up secrets and an address reserved for documentation.
    assert clean(['token = "QUJDREVGMTIzNDU2Nzg5MA=="', "from 2001:db8:85a3::8a2e:370:7334 again", "x token=QUJDREVGMTIzNDU2Nzg5MA== y"]) == [
        'token = "[SECRET]"', "from [SECRET] again", "x token=[SECRET] y"]


def test_fixed_formats_match_plain_expressions():
    # Random strings over the characters of the formats, not real data.
    email = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
    address = re.compile(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
    phone = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
    draw = random.Random(15)
    for _ in range(5_000):
        text = "".join(draw.choice("a1@.+ -9(%2b5") for _ in range(40))
        want = [("email", *m.span()) for m in email.finditer(text)]
        want += [("ip", *m.span()) for m in address.finditer(text) if all(int(p) <= 255 for p in m[0].split("."))]
        want += [("phone", *m.span()) for m in phone.finditer(text) if 9 <= sum(c.isdigit() for c in m[0]) <= 15]
        assert [s for s in fixed_spans(text) if s[0] != "card"] == want
    assert fixed_spans("card 4111-1111 11111111, 4111111111111112") == [("card", 5, 23)]
