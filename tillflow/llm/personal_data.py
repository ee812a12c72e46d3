"""Find personal data and secrets in texts.

Fixed patterns find e-mail and IP addresses, card and phone numbers.  Generators with a
higher recall propose more spans, which may overlap: each long digit run inside a rejected
number, and long runs of mixed letters and digits, as access tokens are.  Boosted trees
score the proposals from their format and context, a word such as "password" before them
included.  They learn from all spans that the patterns accept or reject and from all tokens with
and without such a word, frequent kinds weighing no more than others; made-up ones stand in where
a table has too few.  A threshold per kind is set on held-out documents so that few accepted spans
are wrong.
"""

from __future__ import annotations

import hashlib
import random
import re

import pyarrow as pa
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillflow.llm.arrow import saved, with_computed

KINDS = ("email", "ip", "card", "phone", "secret")
MOST_WEIGHT = 2_000
PRECISION = 0.95
STEPS = 10_000
THRESHOLD = 0.5
LEAST_EXAMPLES = 20
SEED = 7

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
# Numbers lie in runs of these characters, so the patterns below need only search there.
_NUMBERS = re.compile(r"[0-9+][0-9+().\x20-]*")
# A match can't start inside digits: what follows them would have matched from their start.
_IP = re.compile(r"(?<![0-9])[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
_CARD = re.compile(r"[0-9]([\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_DIGITS = re.compile(r"[0-9]{9,19}")
_TOKEN = re.compile(r"(?<![A-Za-z0-9_+/=-])[A-Za-z0-9_+/=-]{20,}")
_NAMED = re.compile(r"(?i)(key|secret|token|password|passwd|credential)s?\s*[:=]\s*[\"']?$")

Span = tuple[str, int, int]


def luhn(digits: str) -> bool:
    """Whether the last digit is the check digit of the others."""
    total = 0
    for i, d in enumerate(map(int, reversed(digits))):
        total += d if i % 2 == 0 else 2 * d - 9 * (d > 4)
    return total % 10 == 0


def _emails(text: str) -> list[Span]:
    out, past, at = [], 0, text.find("@")
    while at >= 0:
        start = at
        while start > past and text[start - 1] in _LOCAL:
            start -= 1
        match = _DOMAIN.match(text, at + 1) if start < at else None
        past = match.end() if match else at + 1
        if match:
            out.append(("email", start, past))
        at = text.find("@", past)
    return out


def attempts(text: str) -> list[tuple[str, int, int, bool]]:
    """Leftmost non-overlapping matches of each kind's pattern, and whether each is valid."""
    out = [(*span, True) for span in _emails(text)]
    for zone in _NUMBERS.finditer(text):
        low, high = zone.span()
        if high - low < 7:
            continue
        for m in _IP.finditer(text, low, high):
            out.append(("ip", *m.span(), all(len(p.lstrip("0")) <= 3 and int(p.lstrip("0") or 0) <= 255 for p in m[0].split("."))))
        for m in _CARD.finditer(text, low, high):
            digits = m[0].replace(" ", "").replace("-", "")
            out.append(("card", *m.span(), 12 <= len(digits) <= 19 and luhn(digits)))
        for m in _PHONE.finditer(text, low, high):
            out.append(("phone", *m.span(), 9 <= sum(c.isdigit() for c in m[0]) <= 15))
    return out


def features(text: str, start: int, end: int) -> list[float]:
    """Format of a span and its nearest context, as numbers."""
    span = text[start:end]
    digits = "".join(c for c in span if c in "0123456789")
    before, after = text[max(0, start - 12):start], text[end:end + 1]
    return [float(x) for x in (
        len(span), len(digits), sum(c.isalpha() for c in span), len(set(span)), len(digits) / len(span),
        sum(c in "0123456789abcdefABCDEF" for c in span) / len(span), span.count("."), span.count(" ") + span.count("-"), "@" in span,
        span[0] == "+", 12 <= len(digits) <= 19 and luhn(digits), max((int(x) for x in re.findall("[0-9]{1,4}", span)), default=0) <= 255,
        before[-1:].isalnum(), after.isalnum(), before[-1:] in "\"'" and before != "", "=" in before or ":" in before,
        _NAMED.search(text[max(0, start - 24):start]) is not None)]


def proposals(text: str, tried: list[tuple[str, int, int, bool]]) -> list[dict]:
    """Spans to learn from (label 0 or 1) and spans to decide on (label null)."""
    out = [(kind, start, end, int(valid)) for kind, start, end, valid in tried if end - start >= 7]
    for kind, start, end, valid in tried:
        if kind == "card" and not valid:
            runs = [m.span() for m in _DIGITS.finditer(text, start, end)]
            out += [("card" if b - a >= 12 else "phone", a, b, None) for a, b in runs if (a, b) != (start, end)]
    for m in _TOKEN.finditer(text):
        mixed = any(c.isdigit() for c in m[0]) and any(c.isalpha() for c in m[0])
        named = mixed and _NAMED.search(text[max(0, m.start() - 24):m.start()])
        out.append(("secret", *m.span(), 1 if named else None if mixed else 0))
    return [{"kind": k, "start": a, "end": b, "label": label, "features": features(text, a, b)} for k, a, b, label in out]


def _digest(spans: list[Span]) -> str:
    return ",".join(f"{k}:{a}:{b}" for k, a, b in sorted(spans, key=lambda s: (s[1], KINDS.index(s[0]))))


_FOUND = "array<struct<kind:string,start:int,end:int,label:int,features:array<double>>>"
_FOUND_TYPE = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("label", pa.int32()), ("features", pa.list_(pa.float64()))]))


def _search(texts: pa.Array) -> list[pa.Array]:
    rows = []
    for text in texts.to_pylist():
        tried = attempts(text or "")
        base = [t[:3] for t in tried if t[3]]
        rows.append((*(sum(k == kind for k, *_ in base) for kind in KINDS[:4]), _digest(base), proposals(text or "", tried)))
    columns = list(zip(*rows, strict=True))
    return ([pa.array(c, pa.int64()) for c in columns[:4]] + [pa.array(columns[4]), pa.array([hashlib.sha256(x.encode()).hexdigest() for x in columns[4]])]
            + [pa.array(columns[5], _FOUND_TYPE)])


def made_up_examples(rounds: int = 60) -> list[dict]:
    """Labelled spans of invented texts: valid and invalid ones of each kind but e-mail, which has no invalid ones."""
    draw = random.Random(SEED)

    def some(chars: str, least: int, most: int) -> str:
        return "".join(draw.choice(chars) for _ in range(draw.randint(least, most)))

    letters, digits = "abcdefghijklmnopqrstuvwxyz", "0123456789"
    out = []
    for _ in range(rounds):
        number = draw.choice("3456") + some(digits, 14, 14)
        check = next(d for d in digits if luhn(number + d))
        wrong = draw.choice([d for d in digits if d != check])
        address = [str(draw.randrange(256)) for _ in range(4)]
        texts = [
            f"{some(letters, 3, 9)}.{some(letters, 3, 9)}@{some(letters, 4, 9)}.org", ".".join(address), ".".join([*address[:3], some("3456789", 3, 4)]),
            number + check, number + wrong, some(digits, 9, 11), f"+{some('123456789', 1, 2)} {some(digits, 3, 3)} {some(digits, 6, 7)}", f"+{some(digits, 2, 3)} {some(digits, 3, 4)}",
            f"{draw.choice(['key', 'token', 'password'])} = {some(letters + letters.upper() + digits, 24, 40)}7a", some(letters, 20, 30), some("-=_", 20, 40)]
        for text in texts:
            text = f"{some(letters, 2, 8)}{draw.choice([' ', ' ', ': '])}{text} {some(letters, 2, 8)}"
            out += [p for p in proposals(text, attempts(text)) if p["label"] is not None]
    return out


def examples(found: DataFrame) -> DataFrame:
    """All labelled spans: kind, label, features, whether held out, and ``uses``, how many spans are equal in these."""
    held = F.pmod(F.xxhash64("draw", F.lit("held")), F.lit(4)) == 0
    return found.filter("label is not null").groupBy("kind", "label", "features", held.alias("held")).agg(F.count(F.lit(1)).alias("uses"))


def learn(found: DataFrame) -> tuple[GBTClassificationModel, dict[str, float]]:
    """Boosted trees and a threshold for each kind, from all labelled spans.

    ``found`` has draw, a number that follows from the document, kind, label and features.  All spans of one kind and
    label together weigh as much as 2,000 at most.  Made-up examples are added for each kind and label with fewer than
    20 spans.  A kind whose held-out spans set no threshold gets 0.5.
    """
    known = examples(found).transform(saved)
    groups = known.groupBy("kind", "label").agg(F.sum("uses").alias("spans"), F.count(F.lit(1)).alias("different")).collect()
    counts = {(r.kind, r.label): r.spans for r in groups}
    added = [(e["kind"], e["label"], e["features"], False, 1) for e in made_up_examples() if counts.get((e["kind"], e["label"]), 0) < LEAST_EXAMPLES]
    if added:
        known = known.union(found.sparkSession.createDataFrame(added, known.schema))
    weight = F.lit(1.0)
    for (kind, label), n in counts.items():
        weight = F.when((F.col("kind") == kind) & (F.col("label") == label), min(1.0, MOST_WEIGHT / n)).otherwise(weight)
    # In a fixed order, as the trees' split points follow from the order of rows.
    known = known.repartition(max(8, sum(r.different for r in groups) // 100_000), "features").sortWithinPartitions("features", "kind", "label", "held")
    known = known.select("kind", "label", "held", "uses", (F.col("uses") * weight).alias("weight"), array_to_vector("features").alias("vector")).transform(saved)
    model = GBTClassifier(featuresCol="vector", labelCol="label", weightCol="weight", maxIter=10, maxDepth=3, seed=SEED).fit(known.filter("not held"))
    step = F.floor(vector_to_array("probability")[1] * STEPS).alias("step")
    steps = model.transform(known.filter("held")).groupBy("kind", step).agg(F.sum("uses").alias("spans"), F.sum(F.col("uses") * F.col("label")).alias("right")).collect()
    thresholds = {}
    for kind in KINDS:
        right, total, good = 0, 0, THRESHOLD
        for r in sorted((r for r in steps if r.kind == kind), key=lambda r: -r.step):
            right += r.right
            total += r.spans
            good = r.step / STEPS if right >= PRECISION * total else good
        thresholds[kind] = max(good, THRESHOLD)
    return model, thresholds


def find_personal_data(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: key, n_email, n_ip, n_card, n_phone, base_sha256, spans, n_more.

    Spans are written kind:start:end in code points, end exclusive, by start and then kind.
    The counts and the digest cover what the fixed patterns find; ``spans`` holds that and
    the ``n_more`` spans that the trees add.  A null or empty text has none.
    """
    searched = with_computed(docs, f"n_email long, n_ip long, n_card long, n_phone long, base string, base_sha256 string, found {_FOUND}", _search, text, [key])
    searched = searched.withColumn("row", F.monotonically_increasing_id()).transform(saved)
    found = searched.select("row", F.xxhash64(key, "base_sha256").alias("draw"), F.explode("found").alias("span")).select("row", "draw", "span.*")
    model, thresholds = learn(found)
    base = F.filter(F.split("base", ","), lambda s: s != "")
    limit = F.create_map(*[F.lit(x) for kv in thresholds.items() for x in kv])
    open_spans = found.filter("label is null or kind = 'secret'").withColumn("vector", array_to_vector("features"))
    more = (model.transform(open_spans).filter(vector_to_array("probability")[1] >= limit[F.col("kind")])
            .groupBy("row").agg(F.collect_set(F.concat_ws(":", "kind", "start", "end")).alias("more")))
    none = F.array().cast("array<string>")

    def place(span):
        part = F.split(span, ":")
        return F.struct(part[1].cast("int").alias("start"), F.array_position(F.lit(list(KINDS)), part[0]).alias("rank"), span.alias("span"))

    spans = F.transform(F.array_sort(F.transform(F.array_union(base, F.coalesce("more", none)), place)), lambda s: s["span"])
    return searched.join(more, "row", "left").select(
        key, "n_email", "n_ip", "n_card", "n_phone", "base_sha256", F.concat_ws(",", spans).alias("spans"),
        (F.size(spans) - F.size(base)).cast("long").alias("n_more"))


def personal_data_spans(spark, root: str) -> DataFrame:
    """Personal data and secrets in every document."""
    return find_personal_data(spark.read.parquet(f"{root}/documents.parquet"))
