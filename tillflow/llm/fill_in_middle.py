"""Rearrange texts so that a model learns to fill in a missing middle.

A text is cut at two random places into prefix, middle and suffix, and the middle moves to
the end, behind markers.  Cuts are drawn in words or in characters but made in UTF-8 bytes,
so positions are converted all the time; ``CharacterIndex`` does so without decoding a text.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillflow.llm.arrow import map_batches
from tillflow.llm.tokens import by_size, text_buffers, word_spans

MARKERS = ("<P>", "<S>", "<M>")
FIELDS = "n long, form string, prefix_chars long, middle_chars long, output string"


class CharacterIndex:
    """Turns byte positions of UTF-8 data into character positions and back.

    It records only the characters of several bytes: where each starts, and how many bytes
    beyond one they all have up to there.  Everywhere else both positions run in step, so a
    conversion is a binary search in this list and one addition; plain ASCII needs no entry.
    """

    def __init__(self, data: np.ndarray):
        self.starts = np.flatnonzero(data >= 0xC0)
        lead = data[self.starts]
        self.excess = np.concatenate([[0], np.cumsum(1 + (lead >= 0xE0) + (lead >= 0xF0))]).astype(np.int64)

    def characters(self, positions: np.ndarray) -> np.ndarray:
        """The number of characters before each byte position (which must not lie inside one)."""
        return positions - self.excess[np.searchsorted(self.starts, positions)]

    def bytes(self, positions: np.ndarray) -> np.ndarray:
        """The number of bytes before each character position."""
        return positions + self.excess[np.searchsorted(self.starts - self.excess[:-1], positions)]


def draws(keys: pa.Array, seed: int) -> np.ndarray:
    """Four random 32-bit numbers for each key, the same in every run."""
    digests = b"".join(hashlib.sha256(f"{seed}:{k}".encode()).digest()[:16] for k in keys.to_pylist())
    return np.frombuffer(digests, ">u4").reshape(-1, 4).astype(np.int64)


def _cuts(data: np.ndarray, at: np.ndarray, index: CharacterIndex, drawn: np.ndarray, unit: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The units of each text, and the byte positions of its two cuts."""
    if unit == "characters":
        first = index.characters(at)
        n = np.diff(first)
        low, high = np.sort(drawn[:, :2] % (n + 1)[:, None], axis=1).T
        return n, index.bytes(first[:-1] + low), index.bytes(first[:-1] + high)
    _, ends, first = word_spans(data, at)
    words = np.diff(first)
    ends = np.append(ends, len(data))
    last = np.where(words > 0, ends[first[1:] - 1], at[:-1])
    n = words + (last < at[1:])  # white space behind the last word is a unit of its own
    low, high = np.sort(drawn[:, :2] % (n + 1)[:, None], axis=1).T

    def after(units: np.ndarray) -> np.ndarray:
        inner = ends[np.minimum(first[:-1] + np.maximum(units, 1) - 1, len(ends) - 1)]
        return np.where(units == 0, at[:-1], np.where(units > words, at[1:], inner))

    return n, after(low), after(high)


def rearranged(texts: pa.Array, keys: pa.Array, seed: int, fim_percent: int, spm_percent: int, unit: str, markers: tuple[str, str, str]) -> list[pa.Array]:
    """The columns of ``FIELDS`` for a batch of texts."""
    data, at = text_buffers(texts)
    index = CharacterIndex(data)
    drawn = draws(keys, seed)
    n, low, high = _cuts(data, at, index, drawn, unit)
    marked = pc.match_substring_regex(texts, "|".join(map(re.escape, markers))).fill_null(False).to_numpy(zero_copy_only=False)
    plain = (at[1:] == at[:-1]) | marked | (drawn[:, 2] % 100 >= fim_percent)
    suffix_first = drawn[:, 3] % 100 < spm_percent
    p, s, m = (x.encode() for x in markers)
    whole = data.tobytes()
    outputs = []
    for a, b, c, d, keep, spm in zip(at[:-1].tolist(), low.tolist(), high.tolist(), at[1:].tolist(), plain.tolist(), suffix_first.tolist(), strict=True):
        if keep:
            outputs.append(whole[a:d])
        elif spm:
            outputs.append(b"".join((s, whole[c:d], p, whole[a:b], m, whole[b:c])))
        else:
            outputs.append(b"".join((p, whole[a:b], s, whole[c:d], m, whole[b:c])))
    start, low, high = index.characters(at[:-1]), index.characters(low), index.characters(high)
    form = np.where(plain, "plain", np.where(suffix_first, "spm", "psm"))
    return [pa.array(n), pa.array(form.tolist(), pa.string()), pa.array(low - start, mask=plain), pa.array(high - low, mask=plain),
            pa.array(outputs, pa.binary()).view(pa.string())]


def fill_in_middle(df: DataFrame, key: str = "doc_id", text: str = "text", seed: int = 42, fim_percent: int = 50, spm_percent: int = 80,
                   unit: str = "words", markers: tuple[str, str, str] = MARKERS) -> DataFrame:
    """``df`` with each text in the order in which a model shall read it.

    Adds n (units of the text), form, prefix_chars, middle_chars and output; columns of these
    names are replaced.  ``fim_percent`` of the texts are rearranged, ``spm_percent`` of those
    with the suffix first (form 'spm': suffix, prefix, middle), the others as 'psm'.  A text
    that is empty or null or holds a marker stays as it is ('plain', with null lengths).

    ``unit`` is 'words' (cuts fall behind words) or 'characters'.  Draws depend on ``seed``
    and the key alone, so rows of equal key and text agree, and null keys are one key.
    """
    if unit not in ("words", "characters"):
        raise ValueError(f"unit must be 'words' or 'characters', not {unit!r}")
    new = T.StructType.fromDDL(FIELDS)
    kept = [c for c in df.columns if c not in new.names]
    source = df.select(*[F.col(f"`{c}`") for c in kept], F.col(f"`{key}`").cast("string").alias("draw key"), F.col(f"`{text}`").cast("string").alias("whole text"))
    schema = T.StructType([source.schema[i] for i in range(len(kept))] + new.fields)
    names, position = schema.names, len(kept)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in by_size(batches, position + 1):
            new_columns = rearranged(batch.column(position + 1), batch.column(position), seed, fim_percent, spm_percent, unit, markers)
            yield pa.RecordBatch.from_arrays([batch.column(i) for i in range(position)] + new_columns, names)

    return map_batches(source, run, schema)


def restored(output: str | Column, form: str | Column, markers: tuple[str, str, str] = MARKERS) -> Column:
    """The original text, from the output of :func:`fill_in_middle` and its form."""
    output, form = (F.col(c) if isinstance(c, str) else c for c in (output, form))
    part = F.split(output, "|".join(rf"\Q{m}\E" for m in markers), -1)
    return (F.when(form == "psm", F.concat(part[1], part[3], part[2]))
            .when(form == "spm", F.concat(part[2], part[3], part[1])).otherwise(output))


def rearranged_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How each document was rearranged, with digests of the output and of the text restored from it."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    return fill_in_middle(docs).select("doc_id", "n", "form", "prefix_chars", "middle_chars", F.sha2("output", 256).alias("output_sha256"),
                                       F.sha2(restored("output", "form"), 256).alias("restored_sha256"))
