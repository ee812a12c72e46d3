"""The audit against plain Python with unbounded whole numbers."""

import re
from collections import Counter, defaultdict

import numpy as np

from tillflow.llm import source_divergence as audit

TERM = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")


def expected(rows):
    uses, documents, groups = defaultdict(Counter), defaultdict(Counter), defaultdict(set)
    for lang, source, text in rows:
        lang, source = lang or "", source or ""
        groups[lang].add(source)
        found = [re.sub("[A-Z]", lambda m: m[0].lower(), t) for t in TERM.findall(text or "")]
        uses[lang, source].update(found)
        documents[lang].update(set(found))
    out = set()
    for lang, sources in groups.items():
        kept = [t for t, n in documents[lang].items() if n >= 30]

        def prices(counts):
            size = sum(counts[t] for t in kept)
            return {t: 1 + 10**9 * (counts[t] + 5) // (size + 5 * len(kept)) for t in kept}

        shares = {s: prices(uses[lang, s]) for s in sources}
        whole = prices(sum((uses[lang, s] for s in sources), Counter()))
        for s in sources:
            pairs = [(-sum(abs(shares[s][t] - shares[o][t]) for t in kept), o.encode(), o) for o in sources if o != s]
            terms = [(whole[t] - shares[s][t], t.encode(), t) for t in kept if uses[lang, s][t] and shares[s][t] > whole[t]]
            for part, items in (("pair", sorted(pairs)), ("term", sorted(terms)[:50])):
                out |= {(lang, s, part, item, -value, rank) for rank, (value, _, item) in enumerate(items, 1)}
    return out


def made_up_documents():
    rng = np.random.default_rng(3)
    words = [f"{a}{b}" for a in ("Ba", "ké", "日", "zu") for b in ("", "na", "NO", "ß", "x", "🙂", "tt", "o")] * 4 + ["rare" + chr(97 + i) for i in range(26)]
    rows = []
    for i in range(900):
        lang, source = [("en", "de", None)[i % 3], ("a", "b", "", None, "Z", "é")[rng.integers(0, 6)]]
        rows.append((lang, source, " ".join(rng.choice(words[i % 7:], rng.integers(0, 60))) + (", 9!" if i % 2 else "")))
    return [*rows, ("fr", "lone", None), ("fr", "lone", "two words"), ("fr", "other", ""), ("xx", "one", " ")]


def test_equals_plain_python(spark):
    rows = made_up_documents()
    docs = spark.createDataFrame([(*r, 1, "x") for r in rows], "lang string, source string, text string, n long, term string").repartition(5)
    got = audit.source_divergence(docs)
    assert got.columns == ["lang", "source", "part", "item", "value", "rank"]
    got = [tuple(r) for r in got.collect()]
    assert len(got) == len(set(got))
    assert set(got) == expected(rows)


def test_empty_table(spark):
    assert audit.source_divergence(spark.createDataFrame([], "lang string, source string, text string")).count() == 0


def test_blocks_of_terms_and_sources_add_up(monkeypatch):
    rng = np.random.default_rng(4)
    counts = rng.zipf(1.4, (300, 9)).clip(0, 10**6) - 1
    prices = audit.shares(counts, counts.sum(axis=0), len(counts))
    size = [int(s) + 5 * len(counts) for s in counts.sum(axis=0)]
    assert prices.tolist() == [[1 + 10**9 * (int(c) + 5) // s for c, s in zip(row, size, strict=True)] for row in counts]
    direct = np.abs(prices[:, :, None] - prices[:, None, :]).sum(axis=0)
    for most in (1, 4, 60, 100_000):
        monkeypatch.setattr(audit, "MOST_COLUMNS", most)
        assert (audit.differences(counts, prices) == direct).all()
