"""Text quality by a sparse ensemble of rules.

Statistics of each text feed a forest of shallow trees.  Every path in a tree is a rule, a
conjunction of thresholds; a lasso logistic regression keeps few of them and weighs them.
The result is one Spark column expression over the statistics.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillflow.llm.arrow import drawn, saved, with_computed
from tillflow.llm.language import fold
from tillflow.llm.tokens import mix, spans_hash, text_buffers, word_spans

STATISTICS = ("words", "word_bytes", "upper", "digits", "marks", "symbols", "breaks", "distinct_words", "repeats", "marked_words")
SAMPLE_ROWS = 20_000
THRESHOLD = 0.3
TREES = 20
DEPTH = 3
LASSO = 0.002
SEED = 11

_CLASSES = np.zeros((6, 256), np.uint8)
_CLASSES[0, 65:91] = 1
_CLASSES[1, 48:58] = 1
_CLASSES[2, [ord(c) for c in ".,;:?!'\"()-"]] = 1
_CLASSES[3, [c for c in range(33, 127) if not chr(c).isalnum() and chr(c) not in ".,;:?!'\"()-"]] = 1
_CLASSES[4, 10] = 1
_CLASSES[5] = _CLASSES[3]
_CLASSES[5, ord("!")] = 1


@dataclass(frozen=True)
class Rule:
    """Thresholds that hold together, as (statistic, whether above it, threshold), and their weight."""

    terms: tuple[tuple[str, bool, float], ...]
    weight: float = 0.0

    def column(self) -> Column:
        held = F.lit(True)
        for name, above, at in self.terms:
            held = held & ((F.col(name) > at) if above else (F.col(name) <= at))
        return held


def statistics(texts: pa.Array) -> list[pa.Array]:
    """The ``STATISTICS`` of each whole text; all are 0 for a text without words.

    Bytes a word, capital letters, digits, punctuation marks, other symbols and line breaks a
    byte, the share of distinct words, of words equal to the one before, and of words that
    end in a symbol or exclamation mark.
    """
    data, at = text_buffers(texts)
    starts, ends, first = word_spans(data, at)
    words = np.diff(first)
    out = np.zeros((len(STATISTICS), len(texts)))
    full = np.flatnonzero(words)
    if len(full):
        per_word, per_byte = words[full], np.diff(at)[full]
        out[0, full] = per_word
        out[1, full] = np.add.reduceat(ends - starts, first[:-1][full]) / per_word
        for k in range(5):
            sums = np.concatenate([[0], np.cumsum(_CLASSES[k][data], dtype=np.int64)])
            out[2 + k, full] = (sums[at[1:]] - sums[at[:-1]])[full] / per_byte
        hashes = spans_hash(data, starts, ends)
        owner = np.repeat(np.arange(len(texts)), words)
        same = np.zeros(len(hashes), bool)
        same[1:] = (hashes[1:] == hashes[:-1]) & (owner[1:] == owner[:-1])
        # Words sorted within their text: the text's position stands in the upper bits.
        bits = np.uint64(max(1, int(len(texts)).bit_length()))
        ranked = np.sort((mix(hashes) >> bits) | (owner.astype(np.uint64) << (np.uint64(64) - bits)))
        new = np.ones(len(ranked), bool)
        new[1:] = ranked[1:] != ranked[:-1]
        for k, flags in ((7, new), (8, same), (9, _CLASSES[5][data[ends - 1]] > 0)):
            out[k, full] = np.add.reduceat(flags.astype(np.int64), first[:-1][full]) / per_word
    return [pa.array(row) for row in out]


def with_statistics(docs: DataFrame, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """Add the ``STATISTICS`` of each text."""
    return with_computed(docs, ", ".join(f"{s} double" for s in STATISTICS), statistics, text, keep)


def paths(forest: str) -> list[Rule]:
    """The rules on the way to every node of the printed trees, each once."""
    rules: dict[tuple, None] = {}
    way: list[tuple[int, tuple[str, bool, float]]] = []
    for line in forest.splitlines():
        if term := re.match(r"( *)(?:If|Else) \(feature (\d+) (<=|>) (\S+)\)", line):
            depth = len(term[1])
            way = [w for w in way if w[0] < depth] + [(depth, (STATISTICS[int(term[2])], term[3] == ">", float(term[4])))]
            rules[tuple(sorted(w[1] for w in way))] = None
        elif line.lstrip().startswith("Tree"):
            way = []
    return [Rule(terms) for terms in rules]


def fit(labelled: DataFrame, label: str = "label", key: str = "doc_id", sample_rows: int = SAMPLE_ROWS) -> tuple[float, list[Rule]]:
    """Intercept and weighted rules from rows with the ``STATISTICS`` and a label of 0 or 1.

    Rows with a null label are left out.  Of more than ``sample_rows`` rows about that many
    are taken by a hash of ``key``.  With one label only, the result is that label at 99%;
    with none, one half.
    """
    rows = labelled.filter(F.col(label).isin(0, 1)).select(F.col(label).cast("double").alias("label"), F.col(key).alias("key"), *STATISTICS)
    count, mean = rows.agg(F.count("label"), F.avg("label")).first()
    if not count or mean in (0, 1):
        return (0.0 if not count else float(np.log(99)) * (1 if mean else -1)), []
    chosen = drawn(rows, sample_rows, count, "key", F.lit("quality")).transform(saved)
    forest = RandomForestClassifier(featuresCol="vector", labelCol="label", numTrees=TREES, maxDepth=DEPTH, seed=SEED)
    rules = paths(forest.fit(chosen.select("label", array_to_vector(F.array(*STATISTICS)).alias("vector"))).toDebugString)
    if not rules:
        return float(np.log(mean / (1 - mean))), []
    held = chosen.select("label", array_to_vector(F.array(*[r.column().cast("double") for r in rules])).alias("vector"))
    lasso = LogisticRegression(featuresCol="vector", labelCol="label", regParam=LASSO, elasticNetParam=1.0, maxIter=50).fit(held)
    return lasso.intercept, [Rule(r.terms, float(w)) for r, w in zip(rules, lasso.coefficients.toArray(), strict=True) if w]


def score(intercept: float, rules: list[Rule]) -> Column:
    """The probability of label 1, as a column over the ``STATISTICS``."""
    total = F.lit(float(intercept))
    for rule in rules:
        total = total + F.when(rule.column(), rule.weight).otherwise(0.0)
    return 1 / (1 + F.exp(-total))


def quality_scores(spark, root: str) -> DataFrame:
    """The quality of every document, learned from four fifths of the labels."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    labels = spark.read.parquet(f"{root}/labels.parquet").select("doc_id", F.col("quality").alias("label"))
    found = with_statistics(docs, keep=["doc_id"]).transform(saved)
    model = fit(found.filter(fold("doc_id", 5) != 0).join(labels, "doc_id"))
    scored = found.select("doc_id", (fold("doc_id", 5) == 0).alias("held_out"), score(*model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int"))
