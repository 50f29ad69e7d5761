"""Find and redact personal data: fixed formats, and further spans that boosted trees accept."""

from __future__ import annotations

import random
import re
from dataclasses import dataclass
from ipaddress import AddressValueError, IPv6Address

import pandas as pd
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.common import read_table, sha256_text

#: Kinds in the order in which spans with one start are listed.
KINDS = ("email", "ip", "card", "phone", "secret", "number")

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# A number that fails from its first digit fails from the others too.
_IP = re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_ENDING = ".!?*#%&$"
_DIGIT = re.compile(r"[0-9]")
_MARK = re.compile(r"[0-9@]")
_EDGE = re.compile(r"""[\s"'<>,;()\[\]{}]""")
_NUMBER = re.compile(r"(?<![0-9])[0-9]{2,}(?:[)(. /-]{1,2}[0-9]{2,})+")
_CUE = re.compile(r"(?i)(password|passwd|secret|token|key|pin|tel|phone|mobile|call|card|iban|konto|account|mail)\W*$")
_NAMED = re.compile(r"""(?i)(?:passw(?:or)?d|passwort|passphrase|pwd|secret|token|key|\bpin)(?=[\s"':=])["']?\s{0,3}[:=]{0,2}\s{0,3}["']?([^\s"'<>,;()\[\]{}]+)""")
_NAMES = ("passw", "passphrase", "pwd", "secret", "token", "key", "pin")
_ASSIGNED = re.compile(r"""(?i)(?:passw(?:or)?d|passwort|passphrase|pwd|secret|token|(?:api|access|private|secret)[ _-]?key|\bpin)["']?\s*[:=]+\s*["']?$""")
_PREFIX = re.compile(r"[^\W\d][\w.-]*[:=]+")
_MAILBOX = re.compile(r"[^@\s]+@[^@\s.]+(?:\.[^@\s.]+)+")
_PLAIN = re.compile(r"v?[0-9]{1,4}(?:[-/.:T][0-9]{1,2})+Z?|[a-z]+://.*")

Span = tuple[str, int, int]


def _passes_luhn(digits: str) -> bool:
    total = 0
    for place, digit in enumerate(reversed(digits)):
        value = int(digit) * (1 + place % 2)
        total += value - 9 * (value > 9)
    return total % 10 == 0


def fixed_spans(text: str) -> list[Span]:
    """Emails, IPv4 addresses, card numbers and international phone numbers, leftmost first for each kind."""
    spans: list[Span] = []
    end, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > end and text[start - 1] in _LOCAL:
            start -= 1
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            end = domain.end()
            spans.append(("email", start, end))
        at = text.find("@", max(at + 1, end))
    if not _DIGIT.search(text):
        return spans
    for found in _IP.finditer(text):
        if all(len(part.lstrip("0")) <= 3 and int(part.lstrip("0") or 0) <= 255 for part in found[0].split(".")):
            spans.append(("ip", *found.span()))
    for found in _CARD.finditer(text):
        digits = found[0].replace(" ", "").replace("-", "")
        if 12 <= len(digits) <= 19 and _passes_luhn(digits):
            spans.append(("card", *found.span()))
    if "+" in text:
        for found in _PHONE.finditer(text):
            if 9 <= len(_DIGIT.findall(found[0])) <= 15:
                spans.append(("phone", *found.span()))
    return spans


def candidates(text: str) -> list[Span]:
    """Overlapping spans that may be personal: words with a digit or @, whole and without a leading ``name=``, what follows a name such as password, groups of digits."""
    spans: list[Span] = []
    lower = text.replace("İ", "i").lower()  # the one letter whose lower case is longer
    for name in _NAMES:
        at = lower.find(name)
        while at >= 0:
            found = _NAMED.match(text, at)
            if found and (value := found[1].rstrip(_ENDING)):
                spans.append(("secret", found.start(1), found.start(1) + len(value)))
            at = lower.find(name, at + 1)
    mark = _MARK.search(text)
    while mark:
        start = mark.start()
        while start > 0 and not _EDGE.match(text[start - 1]):
            start -= 1
        edge = _EDGE.search(text, mark.end())
        end = edge.start() if edge else len(text)
        last = end
        while last > start and text[last - 1] in _ENDING:
            last -= 1
        name = None if _shape(text[start:last]) else _PREFIX.match(text, start, last)
        spans += [("secret", value, last) for value in (start, name.end() if name else start) if value < last]
        mark = _MARK.search(text, end)
    return list(dict.fromkeys(spans)) + [("number", *found.span()) for found in _NUMBER.finditer(text)]


def _shape(value: str) -> float:
    """1 for a mailbox or IPv6 address, -1 for a date, time, version or link, 0 for all else."""
    if _PLAIN.fullmatch(value):
        return -1.0
    if value.count(":") >= 2:
        try:
            IPv6Address(value)
            return 1.0
        except AddressValueError:
            return 0.0
    return float(bool("@" in value and _MAILBOX.fullmatch(value)))


def _describe(text: str, span: Span) -> list[float]:
    """Format and context of a candidate."""
    kind, start, end = span
    value = text[start:end]
    size = end - start
    digits = sum(c.isdigit() for c in value)
    letters = sum(c.isalpha() for c in value)
    switches = sum(a.isdigit() != b.isdigit() for a, b in zip(value, value[1:]))
    return [float(size), float(digits), digits / size, letters / size, sum(c.isupper() for c in value) / size,
            float(switches), len(set(value)) / size, float("@" in value[1:-1]), float(kind == "number"),
            2.0 if _ASSIGNED.search(text, max(0, start - 24), start) else float(bool(_CUE.search(text, max(0, start - 24), start))),
            _shape(value)]


def _overlaps(span: Span, others: list[Span]) -> bool:
    return any(span[1] < other[2] and other[1] < span[2] for other in others)


def _weak_label(text: str, span: Span, fixed: list[Span], seen: list[float]) -> float | None:
    """1 for a known format or a named secret, 0 for dates, short numbers and plain words, None where only the trees can tell."""
    if _overlaps(span, fixed) or seen[10] > 0 or (seen[9] == 2 and seen[0] >= 4) or (seen[9] and seen[0] >= 8 and seen[1] >= 3):
        return 1.0
    return 0.0 if seen[10] < 0 or (seen[1] <= 5 and not seen[7] and (seen[0] <= 10 or seen[1] <= 2)) else None


def _lessons(n: int = 300, seed: int = 5) -> list[str]:
    """Invented lines with the formats that a table may lack, so that the trees know them all."""
    draw = random.Random(seed)
    word = lambda: "".join(draw.choice("bcdfglmnprst") + draw.choice("aeiou") for _ in range(draw.randint(2, 6)))
    number = lambda most: str(draw.randint(1, most))
    lines = []
    for _ in range(n):
        name, sign = draw.choice(["password", "Passwd", "secret", "token", "api_key"]), draw.choice([": ", "=", " = "])
        lines += [f"{name}{sign}{word()}{draw.choice(['', number(99)])}", f"the {draw.choice(['key', 'secret', 'token'])} {word()} {word()}",
                  f"{word()}@{word()}{draw.choice('üéñø')}.{draw.choice(['de', 'fr', 'es'])}", f"@{word()}{word()} {word()}-{number(99)}-{word()}",
                  f"{number(23)}:{draw.randint(10, 59)}:{draw.randint(10, 59)} 20{draw.randint(10, 29)}-{draw.randint(10, 12)}-{draw.randint(10, 28)}",
                  ":".join(f"{draw.randint(1, 65535):x}" for _ in range(8)), f"https://{word()}.org/{word()}/{number(99999)}"]
    return lines


@dataclass(frozen=True)
class SpanModel:
    """Boosted trees as nested ``(feature, threshold, left, right)`` or leaf values, and the margin that redacts."""

    trees: tuple
    weights: tuple[float, ...]
    least_margin: float

    def margin(self, features: list[float]) -> float:
        total = 0.0
        for tree, weight in zip(self.trees, self.weights):
            while isinstance(tree, tuple):
                tree = tree[2] if features[tree[0]] <= tree[1] else tree[3]
            total += weight * tree
        return total


def _plain_tree(node) -> tuple | float:
    if node.subtreeDepth() == 0:
        return float(node.prediction())
    split = node.split()
    return split.featureIndex(), float(split.threshold()), _plain_tree(node.leftChild()), _plain_tree(node.rightChild())


def train_spans(documents: DataFrame, sample_rows: int = 20_000, least_probability: float = 0.9, seed: int = 3) -> SpanModel | None:
    """Learn which candidates are personal from those that a fixed format or a name beside them settles.

    About ``sample_rows`` candidates, drawn by a seeded hash of their text,
    are enough for trees over eleven features, with some invented lines for
    formats that the table lacks; a quarter of them calibrates the margin.  None where the sample has candidates of one kind only.
    """
    @F.pandas_udf("array<array<double>>")
    def examples(texts: pd.Series) -> pd.Series:
        def of(text: str) -> list[list[float]]:
            fixed, rows = fixed_spans(text), []
            for span in candidates(text):
                seen = _describe(text, span)
                label = _weak_label(text, span, fixed, seen)
                rows += [[label, *seen]] if label is not None else []
            return rows
        return pd.Series([of(t or "") for t in texts])

    total = documents.count()
    share = min(1.0, 2 * sample_rows / max(1, total))
    drawn = documents.select("text").where(F.pmod(F.xxhash64(F.lit(seed), "text"), F.lit(1_000_000)) < int(share * 1_000_000))
    drawn = drawn.union(documents.sparkSession.createDataFrame([(line,) for line in _lessons()], "text string"))
    rows = (drawn.select(F.xxhash64(F.lit(seed + 1), "text").alias("_text"), F.explode(examples("text")).alias("_row"))
            .select(F.col("_row")[0].alias("label"), array_to_vector(F.slice("_row", 2, 11)).alias("features"),
                    F.pmod("_text", F.lit(4)).alias("part"))).checkpoint()
    fit, check = rows.where("part > 0"), rows.where("part = 0")
    if min(part.select("label").distinct().count() for part in (fit, check)) < 2:
        return None
    model = GBTClassifier(labelCol="label", maxIter=10, maxDepth=3, stepSize=0.3, seed=seed).fit(fit.coalesce(4))
    margins = model.transform(check).select("label", vector_to_array("rawPrediction")[1].alias("margin"))
    calibration = IsotonicRegression(labelCol="label", featuresCol="margin").fit(margins.coalesce(1))
    sure = [m for m, p in zip(calibration.boundaries, calibration.predictions) if p >= least_probability]
    if not sure:
        return None
    return SpanModel(tuple(_plain_tree(t._java_obj.rootNode()) for t in model.trees), tuple(model.treeWeights), float(min(sure)))


def personal_spans(text: str, model: SpanModel | None) -> list[Span]:
    """Fixed formats, and accepted candidates that overlap neither them nor a stronger candidate."""
    fixed = fixed_spans(text)
    spans = list(fixed)
    if model:
        scored = []
        for span in candidates(text):
            seen = _describe(text, span)
            if not _overlaps(span, fixed) and (margin := model.margin(seen)) >= model.least_margin:
                scored.append((-margin, -seen[9], span))
        taken: list[Span] = []
        for *_, span in sorted(scored):
            if not _overlaps(span, taken):
                taken.append(span)
        spans += taken
    return sorted(spans, key=lambda s: (s[1], KINDS.index(s[0]), s[2]))


def _listed(spans: list[Span]) -> str:
    return ",".join(f"{kind}:{start}:{end}" for kind, start, end in spans)


def find_personal_data(documents: DataFrame, model: SpanModel | None) -> DataFrame:
    """Personal data in every document.

    Returns ``doc_id, n_email, n_ip, n_card, n_phone, base_sha256, spans``, one
    row per input row; spans are ``kind:start:end`` in code points, the end
    exclusive.  Null and empty texts have none; repeated rows give repeated
    results; other columns are ignored.
    """
    @F.pandas_udf("n_email long, n_ip long, n_card long, n_phone long, base string, spans string")
    def found(texts: pd.Series) -> pd.DataFrame:
        rows = []
        for text in texts:
            spans = personal_spans(text or "", model)
            base = [s for s in spans if s[0] in KINDS[:4]]
            rows.append((*(sum(s[0] == kind for s in base) for kind in KINDS[:4]), _listed(base), _listed(spans)))
        return pd.DataFrame(rows, columns=["n_email", "n_ip", "n_card", "n_phone", "base", "spans"])

    return (documents.select("doc_id", found("text").alias("_f"))
            .select("doc_id", "_f.n_email", "_f.n_ip", "_f.n_card", "_f.n_phone",
                    sha256_text(F.col("_f.base")).alias("base_sha256"), "_f.spans"))


def redacted(text: Column, model: SpanModel | None) -> Column:
    """The text with each personal span replaced by its kind in brackets; overlapping spans go as one."""
    @F.pandas_udf("string")
    def clean(texts: pd.Series) -> pd.Series:
        def of(text: str | None) -> str | None:
            if not text:
                return text
            kept, end = [], 0
            for kind, start, stop in personal_spans(text, model):
                if start >= end:
                    kept += [text[end:start], f"[{kind.upper()}]"]
                end = max(end, stop)
            return "".join(kept) + text[end:]
        return pd.Series([of(t) for t in texts], dtype=object)

    return clean(text)


def personal_data_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in every document."""
    documents = read_table(spark, data_dir, "documents")
    return find_personal_data(documents, train_spans(documents))
