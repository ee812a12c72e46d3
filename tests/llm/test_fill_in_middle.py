"""Rearranged texts against a version that works on decoded text, character by character."""

import hashlib
import re

import numpy as np
import pytest

from tillflow.llm.fill_in_middle import CharacterIndex, fill_in_middle, restored

UNIT = re.compile(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+")
# Texts invented for the test: no text, white space alone or at the ends, markers, long characters.
TEXTS = [None, "", " ", "\t\n ", "one", " one", "one ", "a b c d e f g", "ä ö ü ß  é\n", "日本 語 text 😀😀 end x ", "holds a <S> marker",
         "\u0000 zero \x1f", "<P", "x" * 50, "wörter 😀 " * 3000, "same words", "same words"]


def expected(key, text, unit):
    text = text or ""
    digest = hashlib.sha256(f"42:{key}".encode()).hexdigest()
    h = [int(digest[8 * i:8 * i + 8], 16) for i in range(4)]
    units = UNIT.findall(text) if unit == "words" else list(text)
    n = len(units)
    low, high = sorted((h[0] % (n + 1), h[1] % (n + 1)))
    if not text or re.search("<[PSM]>", text) or h[2] % 100 >= 50:
        return n, "plain", None, None, text
    p, m, s = "".join(units[:low]), "".join(units[low:high]), "".join(units[high:])
    if h[3] % 100 < 80:
        return n, "spm", len(p), len(m), f"<S>{s}<P>{p}<M>{m}"
    return n, "psm", len(p), len(m), f"<P>{p}<S>{s}<M>{m}"


@pytest.mark.parametrize("unit", ["words", "characters"])
def test_matches_the_decoded_version_and_restores(spark, unit):
    rows = [(i, t, "kept", 7) for i, t in enumerate(TEXTS * 12)]
    df = spark.createDataFrame(rows, "doc_id long, text string, source string, n int").repartition(3)
    out = fill_in_middle(df, unit=unit).withColumn("back", restored("output", "form")).collect()
    assert len(out) == len(rows)
    forms = set()
    for r in out:
        text = TEXTS[r.doc_id % len(TEXTS)]
        assert (r.n, r.form, r.prefix_chars, r.middle_chars, r.output) == expected(r.doc_id, text, unit)
        assert r.back == (text or "") and r.source == "kept"
        forms.add(r.form)
    assert forms == {"plain", "psm", "spm"}


def test_empty_table_and_null_key(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert fill_in_middle(empty).columns == ["doc_id", "text", "n", "form", "prefix_chars", "middle_chars", "output"]
    assert fill_in_middle(empty).count() == 0
    row = fill_in_middle(spark.createDataFrame([(None, "a b c")], "doc_id long, text string")).withColumn("back", restored("output", "form")).first()
    assert row.back == "a b c"
    with pytest.raises(ValueError):
        fill_in_middle(empty, unit="lines")


def test_positions_convert_both_ways():
    text = "aé日😀b" * 4
    data = np.frombuffer(text.encode(), np.uint8)
    index = CharacterIndex(data)
    characters = np.arange(len(text) + 1)
    in_bytes = np.array([len(text[:i].encode()) for i in characters])
    assert index.bytes(characters).tolist() == in_bytes.tolist()
    assert index.characters(in_bytes).tolist() == characters.tolist()
    assert len(CharacterIndex(np.frombuffer(b"plain", np.uint8)).starts) == 0
