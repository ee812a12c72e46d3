"""Language identification: multinomial naive Bayes over hashed character trigrams.

Every letter of a text counts as one trigram with its two neighbours; anything that is not
a letter counts as a blank.  The log-probabilities of all languages form one small matrix
that is broadcast, and each batch of texts is scored by sparse lookups in it.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillflow.llm.arrow import drawn, map_batches, with_computed
from tillflow.llm.tokens import by_size, text_buffers

UNKNOWN = "und"
BUCKETS = 1 << 15
SAMPLE_ROWS = 20_000
SAMPLE_PARTS = 16
MOST_LANGUAGES = 500


@dataclass(frozen=True)
class LanguageModel:
    """Learned languages, the log-probability of each trigram bucket in them, and their log-priors."""

    languages: list[str]
    log_probability: np.ndarray
    log_prior: np.ndarray


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    """For each code point its lower-case letter, or 0 where it is no letter."""
    table = np.zeros(0x110000, np.uint32)
    for code in range(0x110000):
        char = chr(code)
        if char.isalpha():
            low = char.lower()
            table[code] = ord(low) if len(low) == 1 else code
    return table


def trigrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bucket of each letter's trigram, and the index of each text's first one (one more at the end)."""
    data, at = text_buffers(texts)
    points = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])[at]
    letters = _letters()[np.frombuffer(data.tobytes().decode("utf-8").encode("utf-32-le"), np.uint32)]
    before, after = np.zeros_like(letters), np.zeros_like(letters)
    before[1:], after[:-1] = letters[:-1], letters[1:]
    inner = points[(points > 0) & (points < len(letters))]
    before[inner] = 0
    after[inner - 1] = 0
    which = np.flatnonzero(letters)
    mixed = (before[which] * np.uint32(0x9E3779B1) + letters[which]) * np.uint32(0x85EBCA77) + after[which]
    mixed = (mixed ^ (mixed >> np.uint32(15))) * np.uint32(0xC2B2AE3D)
    return mixed >> np.uint32(32 - BUCKETS.bit_length() + 1), np.searchsorted(which, points)


def fit(docs: DataFrame, text: str = "text", lang: str = "lang", key: str = "doc_id",
        sample_rows: int = SAMPLE_ROWS) -> LanguageModel:
    """Learn from rows whose ``lang`` is not null.

    With more than ``sample_rows`` such rows, about that many are taken, chosen by a hash of
    ``key``; so what is sent to the driver never grows with the table.  Without labelled
    rows the model knows no language.
    """
    labelled = docs.select(F.col(key).alias("key"), F.col(text).alias("text"), F.col(lang).alias("lang")).filter("lang is not null")
    rows = labelled.select("lang").count()
    chosen = drawn(labelled, sample_rows, rows, "key", F.lit("language"))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, np.ndarray] = {}
        documents: dict[str, int] = {}
        for batch in by_size(batches):
            buckets, first = trigrams(batch.column("text"))
            owner = np.repeat(np.arange(batch.num_rows), np.diff(first))
            langs = np.array(batch.column("lang").to_pylist(), object)
            for name in set(langs):
                mine = langs == name
                totals[name] = totals.get(name, 0) + np.bincount(buckets[mine[owner]], minlength=BUCKETS)
                documents[name] = documents.get(name, 0) + int(mine.sum())
                if len(totals) > MOST_LANGUAGES:
                    raise ValueError(f"more than {MOST_LANGUAGES} languages")
        if totals:
            yield pa.RecordBatch.from_arrays([
                pa.array(list(totals)), pa.array([documents[x] for x in totals], pa.int64()),
                pa.array([pa.compress(x.astype(np.int64).tobytes(), "zstd", asbytes=True) for x in totals.values()], pa.binary())], ["lang", "documents", "counts"])

    parts = map_batches(chosen.repartition(SAMPLE_PARTS, "key"), count, "lang string, documents long, counts binary").collect()
    languages = sorted({p.lang for p in parts})
    counts = np.zeros((len(languages), BUCKETS))
    documents = np.zeros(len(languages))
    for p in parts:
        counts[languages.index(p.lang)] += np.frombuffer(pa.decompress(bytes(p.counts), 8 * BUCKETS, "zstd", asbytes=True), np.int64)
        documents[languages.index(p.lang)] += p.documents
    smoothed = counts + 0.1
    return LanguageModel(languages, np.log(smoothed / smoothed.sum(axis=1, keepdims=True)).astype(np.float32),
                         np.log(documents / max(documents.sum(), 1)))


def identify(docs: DataFrame, model: LanguageModel, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """Add ``lang_pred`` and ``score``, the posterior probability of that language, from the whole text.

    A text that is null, empty or without letters gets ``und`` and 0, as does every text if
    the model knows no language.  Equal posteriors go to the first language by name.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(texts: pa.Array) -> list[pa.Array]:
        known = shared.value
        buckets, first = trigrams(texts)
        counts = np.diff(first)
        full = np.flatnonzero(counts)
        names, best = np.full(len(texts), UNKNOWN, object), np.zeros(len(texts))
        if len(full) and known.languages:
            sums = np.stack([np.add.reduceat(row[buckets], first[:-1][full], dtype=np.float64) for row in known.log_probability])
            sums += known.log_prior[:, None]
            top = sums.argmax(axis=0)
            names[full] = np.array(known.languages, object)[top]
            best[full] = 1 / np.exp(sums - sums.max(axis=0)).sum(axis=0)
        return [pa.array(names, pa.string()), pa.array(best)]

    return with_computed(docs, "lang_pred string, score double", score, text, keep)


def fold(key: str, folds: int) -> Column:
    """The fold of a row: the CRC-32 of its key as text, modulo ``folds``."""
    return F.pmod(F.crc32(F.coalesce(F.col(key).cast("string"), F.lit("")).cast("binary")), F.lit(folds))


def language_predictions(spark, root: str) -> DataFrame:
    """The language of every document, learned from three quarters of them."""
    docs = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text", "lang")
    model = fit(docs.filter(fold("doc_id", 4) != 2))
    found = identify(docs, model, keep=["doc_id"])
    return found.select("doc_id", (fold("doc_id", 4) == 2).alias("held_out"), "lang_pred", "score")
