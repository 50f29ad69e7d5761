"""Find licence statements through a positional index of their rarest words."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.common import read_table, words


@dataclass(frozen=True)
class Template:
    """A licence statement; ``key`` is the phrase in it that must stand in full."""

    label: str
    text: str
    key: str


#: Phrases that always count as a statement of their licence.
BASE = (
    Template("mit", "released under the mit license", "under the mit license"),
    Template("apache-2", "licensed under the apache license version 2 0", "apache license version 2"),
    Template("cc-by-nc", "licensed under cc by nc 4 0", "cc by nc"),
)

#: Further statements, one for each usual wording of a licence's name and version.
FURTHER = (
    Template("gpl-3", "this work is licensed under the gnu general public license version 3",
             "gnu general public license version 3"),
    Template("gpl-3", "licensed under the gnu general public license v3", "gnu general public license v3"),
    Template("gpl-2", "licensed under the gnu general public license version 2", "gnu general public license version 2"),
    Template("gpl-2", "licensed under the gnu general public license v2", "gnu general public license v2"),
    Template("lgpl-3", "licensed under the gnu lesser general public license version 3",
             "gnu lesser general public license version 3"),
    Template("lgpl-3", "licensed under the gnu lesser general public license v3", "gnu lesser general public license v3"),
    Template("agpl-3", "licensed under the gnu affero general public license version 3",
             "gnu affero general public license version 3"),
    Template("agpl-3", "licensed under the gnu affero general public license v3", "gnu affero general public license v3"),
    Template("mpl-2", "subject to the terms of the mozilla public license version 2 0", "mozilla public license version 2"),
    Template("mpl-2", "subject to the terms of the mozilla public license v 2 0", "mozilla public license v 2"),
    Template("mpl-2", "licensed under the mozilla public license 2 0", "mozilla public license 2"),
    Template("bsd-3", "released under the bsd 3 clause license", "bsd 3 clause"),
    Template("bsd-3", "released under the 3 clause bsd license", "3 clause bsd"),
    Template("bsd-2", "released under the bsd 2 clause license", "bsd 2 clause"),
    Template("bsd-2", "released under the 2 clause bsd license", "2 clause bsd"),
    Template("cc-by-sa", "licensed under cc by sa 4 0", "cc by sa"),
    Template("cc0", "released under the cc0 public domain dedication", "cc0 public domain"),
    Template("cc0", "released under cc0 1 0 universal", "cc0 1 0 universal"),
)


def document_frequencies(texts: DataFrame, vocabulary: list[str]) -> dict[str, int]:
    """In how many texts each word of a short list occurs (one count per listed word comes back)."""
    listed = F.array_intersect(words(F.col("text")), F.array(*[F.lit(w) for w in vocabulary]))
    counts = texts.select(F.explode(listed).alias("word")).groupBy("word").count()
    return {r["word"]: r["count"] for r in counts.collect()}


def scan_licences(documents: DataFrame, base: tuple[Template, ...] = BASE, further: tuple[Template, ...] = FURTHER) -> DataFrame:
    """Places and labels of licence statements in each document.

    The rarest word of every key phrase over all documents is its way in: a
    document's words are looked up in that short list, each posting gives the
    relative position where the template would start, and the key phrase is
    then checked word by word.  Every key phrase that stands gives its label,
    whatever the words around it; ``score`` is the largest share of a
    template's words in place, over all places found.

    Returns ``doc_id, n_words, n_base, first_word, last_word, base_labels,
    labels, score``, one row per input row.  Null and empty texts have no
    words and no labels (empty strings, score 0); repeated rows give repeated
    results; other columns are ignored.
    """
    templates = [*base, *further]
    seen = document_frequencies(documents, sorted({w for t in templates for w in t.key.split()}))
    rarest = [min(t.key.split(), key=lambda w: (seen.get(w, 0), w)) for t in templates]

    way_in = sorted(set(rarest))
    text_words = documents.select("doc_id", words(F.col("text")).alias("_words"))
    places = F.filter(F.transform("_words", lambda w, i: F.when(w.isin(way_in), i)), lambda i: i.isNotNull())
    found = text_words.select("doc_id", F.col("_words"), places.alias("_places"))

    def statements(template: Template, rare: str) -> Column:
        """Starts of the key phrase, with the share of the template's words in place around it."""
        key, full = template.key.split(), template.text.split()
        lead = next(i for i in range(len(full)) if full[i:i + len(key)] == key)

        def at(place: Column, offset: int) -> Column:
            return F.get("_words", place + offset)

        starts = [key_at for key_at, w in enumerate(key) if w == rare]
        hits = []
        for tried in starts:
            whole = [at_word for at_word in range(len(key))]
            stands = lambda p: _all(F.coalesce(at(p, i - tried) == key[i], F.lit(False)) for i in whole)
            aligned = lambda p: sum((F.when(at(p, i - lead - tried) == w, 1.0).otherwise(0.0)
                                     for i, w in enumerate(full)), F.lit(0.0)) / len(full)
            hits.append(F.transform(F.filter("_places", stands), lambda p: F.struct(
                (p - tried).cast("long").alias("start"), aligned(p).alias("share"), F.lit(template.label).alias("label"))))
        return F.array_distinct(F.flatten(F.array(*hits)))

    def gather(chosen: list[tuple[Template, str]]) -> Column:
        return F.flatten(F.array(*[statements(t, r) for t, r in chosen]))

    pairs = list(zip(templates, rarest))
    none = F.array().cast("array<struct<start:bigint,share:double,label:string>>")
    some = F.size("_places") > 0
    hits = found.select("doc_id", F.size("_words").cast("long").alias("n_words"),
                        F.when(some, gather(pairs[:len(base)])).otherwise(none).alias("_base"),
                        F.when(some, gather(pairs[len(base):])).otherwise(none).alias("_more")) if further else found.select(
        "doc_id", F.size("_words").cast("long").alias("n_words"),
        F.when(some, gather(pairs)).otherwise(none).alias("_base"), none.alias("_more"))
    joined = lambda labels: F.array_join(F.array_sort(F.array_distinct(labels)), ",")
    return hits.select(
        "doc_id", "n_words", F.size("_base").cast("long").alias("n_base"),
        F.array_min("_base.start").alias("first_word"), F.array_max("_base.start").alias("last_word"),
        joined(F.col("_base.label")).alias("base_labels"),
        joined(F.concat("_base.label", "_more.label")).alias("labels"),
        F.coalesce(F.array_max(F.concat("_base.share", "_more.share")), F.lit(0.0)).alias("score"))


def _all(conditions) -> Column:
    result = None
    for condition in conditions:
        result = condition if result is None else result & condition
    return result


def licence_scan_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence statements of every document."""
    return scan_licences(read_table(spark, data_dir, "documents"))
