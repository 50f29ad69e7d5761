"""Judge pages by the reputation of their hosts, shrunk towards their domains."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.common import ascii_lower, read_table
from tidewater.llm.toxicity import ToxicityModel, train_toxicity

#: Rules (verdict, host, path start), stated by the owner of the crawl.
RULES = (
    ("allow", "com", "/"),
    ("block", "example.com", "/en/"),
    ("allow", "www.example.com", "/en/"),
    ("block", "net", "/es/"),
    ("block", "net", "/fr/"),
)

#: Suffixes of more than one label below which names belong to different owners.
SHARED_SUFFIXES = ("co.uk", "com.au", "co.jp", "com.br", "github.io", "blogspot.com")


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host (lower case) and path of a url; both empty without ``://``."""
    mark = F.instr(url, "://")
    rest = F.when(mark > 0, url.substr(mark + 3, F.length(url)))
    host = ascii_lower(F.regexp_extract(rest, r"(?s)^([^/?#]*)", 1))
    path = F.regexp_extract(rest, r"(?s)^[^/?#]*([^?#]*)", 1)
    return F.coalesce(host, F.lit("")), F.coalesce(path, F.lit(""))


def domain_levels(host: Column, shared_suffixes: tuple[str, ...]) -> tuple[Column, Column]:
    """Registered domain and suffix of a host."""
    labels = F.split(host, r"\.")
    last = lambda n: F.array_join(F.slice(labels, -F.least(F.size(labels), F.lit(n)), F.least(F.size(labels), F.lit(n))), ".")
    shared = last(2).isin(*shared_suffixes)
    return F.when(shared, last(3)).otherwise(last(2)), F.when(shared, last(2)).otherwise(last(1))


def page_outcomes(pages: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add ``bad``: 1 for a page whose text the model finds toxic, null without content.

    Neither the url nor what stands in tags counts, links to the own host
    among them: a host's name says nothing about its pages.
    """
    text = F.regexp_replace("html", "<[^>]*>", " ")
    scored = model.score(pages.select("url", F.col("html").isNotNull().alias("_content"), text.alias("text")))
    return scored.select("url", F.when(F.col("_content"), (F.col("toxicity") >= 0.5).cast("int")).alias("bad"))


def prior_strength(units: DataFrame) -> float:
    """How many pages the shared rate of a level is worth, from the spread of its units' rates.

    Method of moments for a beta-binomial: the spread of the rates beyond what
    binomial noise explains.  ``units`` has ``n, k``; stays within 1 and 1000.
    """
    total = units.agg(F.sum("n").alias("n"), F.sum("k").alias("k"), F.count(F.lit(1)).alias("units"),
                      F.sum(F.col("n").cast("double") ** 2).alias("squares"),
                      F.sum(F.col("k").cast("double") ** 2 / F.col("n")).alias("rates")).first()
    if not total["n"] or total["k"] in (0, total["n"]) or total["units"] < 2 or total["squares"] >= total["n"] ** 2:
        return 1000.0
    rate = total["k"] / total["n"]
    noise = rate * (1 - rate)
    spread = (total["rates"] - total["n"] * rate ** 2 - (total["units"] - 1) * noise) / (total["n"] - total["squares"] / total["n"])
    share = min(1.0, max(1e-3, spread / noise))
    return min(1000.0, max(1.0, 1 / share - 1))


def host_reputation(labelled: DataFrame, certainty: float = 1.64) -> DataFrame:
    """Beta-binomial reputation of every host in ``labelled(host, domain, suffix, bad)``.

    Rates shrink from the whole crawl to suffixes, from suffixes to registered
    domains and from those to hosts, each by a strength fitted to the level.
    A host is ``bad_host`` when even the lower posterior bound of its rate of
    bad pages (``certainty`` standard deviations below the mean) passes the rate
    of the whole crawl; a host with few pages follows its domain but stays uncertain.
    """
    hosts = (labelled.where(F.col("bad").isNotNull()).groupBy("host", "domain", "suffix")
             .agg(F.count(F.lit(1)).alias("n"), F.sum("bad").alias("k"))).checkpoint()
    crawl = hosts.agg(F.sum("k") / F.sum("n")).first()[0] or 0.0
    priors = None
    for name in ("suffix", "domain"):
        keys = ["suffix"] if name == "suffix" else ["suffix", "domain"]
        units = hosts.groupBy(*keys).agg(F.sum("n").alias("n"), F.sum("k").alias("k"))
        strength = prior_strength(units)
        above = units.withColumn("prior", F.lit(crawl)) if priors is None else units.join(priors, "suffix")
        priors = above.select(*keys, ((F.col("k") + strength * F.col("prior")) / (F.col("n") + strength)).alias("prior"))
    strength = prior_strength(hosts)
    mean = (F.col("k") + strength * F.col("prior")) / (F.col("n") + strength)
    deviation = F.sqrt(F.col("bad_rate") * (1 - F.col("bad_rate")) / (F.col("n") + strength + 1))
    return (hosts.join(priors, ["suffix", "domain"]).withColumn("bad_rate", mean)
            .withColumn("bad_rate_low", F.greatest(F.lit(0.0), F.col("bad_rate") - certainty * deviation))
            .select("host", "bad_rate", "bad_rate_low", (F.col("bad_rate_low") > crawl).alias("bad_host")))


def filter_urls(pages: DataFrame, outcomes: DataFrame, rules: tuple[tuple[str, str, str], ...] = RULES,
                shared_suffixes: tuple[str, ...] = SHARED_SUFFIXES) -> DataFrame:
    """Allow or block every page by the longest fitting rule, else by its host's reputation.

    ``outcomes`` tells for pages of the crawl, by ``url``, whether they are ``bad``
    (1 or 0, null if unknown).  A rule fits its host and all its subdomains where
    the path starts with the rule's.  Returns ``page_id, host, path, rule, verdict,
    bad_rate, bad_rate_low``, one row per input row.  A null url, or one without
    ``://``, has an empty host and path and counts as one host; hosts without
    known outcomes are allowed.  Repeated rows count each; other columns are ignored.
    """
    host, path = url_parts(F.col("url"))
    domain, suffix = domain_levels(F.col("host"), shared_suffixes)
    hosts = host_reputation(outcomes.select("bad", host.alias("host")).select("host", domain.alias("domain"), suffix.alias("suffix"), "bad"))
    rule = verdict = F.lit(None).cast("string")
    for says, at, start in sorted(rules, key=lambda r: len(r[1] + r[2])):
        fits = ((F.col("host") == at) | F.col("host").endswith(f".{at}")) & F.col("path").startswith(start)
        rule, verdict = F.when(fits, at + start).otherwise(rule), F.when(fits, says).otherwise(verdict)
    judged = pages.select("page_id", host.alias("host"), path.alias("path")).join(hosts, "host", "left")
    own = F.when(F.col("bad_host"), "block").otherwise("allow")
    return judged.select("page_id", "host", "path", rule.alias("rule"), F.coalesce(verdict, own).alias("verdict"),
                         "bad_rate", "bad_rate_low")


def url_filter_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verdict on every page of the crawl; what makes a page bad is learned from labelled documents."""
    pages = read_table(spark, data_dir, "pages")
    model = train_toxicity(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"))
    return filter_urls(pages, page_outcomes(pages, model))
