"""Token tables: exact round trips, positions, ranges, and words encoded apart."""

import os
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from tillflow.llm import token_files
from tillflow.llm.token_files import Encoder, compress, expand, packed, read_tokens, unpacked, write_tokens

FILE = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
# Texts invented for the test.
TEXTS = [None, "", "  ", "It's a test, isn't it?", "Ünïcode ñ 日本語 😀 é = ̸x", "a<|endoftext|>b", "12 345 6   wide", "tab\tand\nline ", "again " * 500,
         "same text", "same text", "İstanbul ΣΑΣ ς", "́ mark first"]
# Letters, signs and combining marks in random order, among them pairs that combine only in lower case (j and a caron).
MIXED = ["".join(np.random.default_rng(i).choice(list("aJjHTstIE'.,-<=9 \n\u030c\u0331\u0307\u0301éÉßΣ»«日<|>"), 40)) for i in range(400)]


def test_words_encoded_apart_equal_whole_texts(monkeypatch):
    tokenizer = Tokenizer.from_file(FILE)
    monkeypatch.setattr(token_files, "KNOWN_WORDS", 20)  # forgets words on the way
    encode = Encoder(tokenizer.to_str(), by_words=True)
    for texts in (TEXTS, [t for t in TEXTS if "<|" not in (t or "")], MIXED, MIXED[:50], ["endS", "éa", "END", "́ mark", "plain words"], []):
        ids, counts = encode(pa.array(texts, pa.string()))
        expected = [e.ids for e in tokenizer.encode_batch([t or "" for t in texts], add_special_tokens=False)]
        assert counts.tolist() == [len(e) for e in expected]
        assert ids.tolist() == [i for e in expected for i in e]


@pytest.mark.parametrize("ids", [[], [5], [7] * 1001, [1, 2] * 300 + [3] * 5 + [1, 2, 3] * 90, list(np.random.default_rng(1).zipf(1.3, 20000) % 60)])
def test_compression_is_exact(ids):
    ids = np.array(ids, np.uint32)
    base = int(ids.max()) + 1 if len(ids) else 1
    sequence, pairs, lengths = compress(ids, base)
    assert expand(sequence, pairs, base).tolist() == ids.tolist()
    assert lengths.tolist() == [len(expand(np.array([base + i]), pairs, base)) for i in range(len(pairs))]
    assert len(ids) < 100 or len(sequence) < 0.8 * len(ids)


def test_numbers_of_any_width():
    numbers = np.random.default_rng(2).integers(0, 1 << 17, 1000)
    data = packed(numbers, 17)
    assert len(data) == 17 * 1000 // 8
    assert unpacked(data, 17, 301, 640).tolist() == numbers[301:640].tolist()


def test_packing_takes_little_memory():
    numbers = np.arange(100_000)
    data = packed(numbers, 17)
    tracemalloc.start()
    try:
        packed(numbers, 17)
        unpacked(data, 17, 0, len(numbers))
        assert tracemalloc.get_traced_memory()[1] < 10 * numbers.nbytes
    finally:
        tracemalloc.stop()


def test_files_hold_every_document_in_order(spark, tmp_path, monkeypatch):
    rows = [(i * 3 - 4, TEXTS[i % len(TEXTS)], "other") for i in range(400)] + [(None, "no key", ""), (5, "repeated row", ""), (5, "repeated row", "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, ids string").repartition(7)
    path = str(tmp_path / "tokens")
    write_tokens(docs, path, FILE, shard_tokens=1)
    tokenizer = Tokenizer.from_file(FILE)
    expected = [(k, [*tokenizer.encode(t or "", add_special_tokens=False).ids, 2]) for k, t, _ in sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, r[1] or ""))]
    got = sorted(read_tokens(spark, path).collect(), key=lambda r: r.start)
    assert [(r.key, np.frombuffer(r.ids, "<u4").tolist()) for r in got] == expected
    assert [r.start for r in got] == np.cumsum([0] + [len(i) for _, i in expected])[:-1].tolist()
    assert all(r.n_tokens == len(r.ids) // 4 for r in got)
    flat = [i for _, ids in expected for i in ids]
    for first, last in [(0, 1), (17, 18), (100, 9000), (9000, None), (3, len(flat) + 50)]:
        part = sorted(read_tokens(spark, path, first, last).collect(), key=lambda r: r.start)
        assert [i for r in part for i in np.frombuffer(r.ids, "<u4").tolist()] == flat[first:last]
        assert part[0].start == first


def test_empty_table(spark, tmp_path):
    write_tokens(spark.createDataFrame([], "doc_id long, text string"), str(tmp_path / "none"), FILE)
    assert read_tokens(spark, str(tmp_path / "none")).count() == 0
