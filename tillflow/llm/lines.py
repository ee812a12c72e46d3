"""Remove lines that stand, with at most two edits, earlier in the corpus.

Lines of at least 20 bytes are compared by edit distance over UTF-8 bytes.  In shorter ones two
edits can change the meaning, so these have to be equal; blank ones stay, as they part paragraphs.

A long line is cut into three segments, one more than the edits allowed, so a similar line holds
one of them unchanged, at a place that the lengths confine.  The segments of all long lines and the
substrings where a similar line's segment could stand are hashed and meet in buckets; lines that
meet another one there are fetched, and a banded bit-parallel edit distance decides.

A line only has to know the earliest line it resembles.  It is compared in that order up to the
first hit, so thousands of variants of one line need few comparisons each, and no pairs are kept.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillflow.llm.arrow import buckets_for, groups, map_batches, saved
from tillflow.llm.packing import binaries, runs_of_equal
from tillflow.llm.tokens import BLOCK_BYTES, by_size, mix, spans_hash, text_buffers, word_spans

EDITS = 2
LEAST_BYTES = 20
_BASE = 0x9E3779B97F4A7C15


def within(a: bytes, b: bytes, edits: int = EDITS) -> bool:
    """Whether ``edits`` insertions, deletions and replacements turn ``a`` into ``b``.

    One bit stands for each diagonal of the band that ``edits`` allow, one word for each number
    of edits; a word's bits are the diagonals that can be reached with so many.
    """
    if abs(len(a) - len(b)) > edits:
        return False
    low, high = 0, min(len(a), len(b))
    while low < high:  # the common start, by halving
        middle = (low + high + 1) // 2
        low, high = (middle, high) if a[low:middle] == b[low:middle] else (low, middle - 1)
    a, b = a[low:], b[low:]
    where: dict[int, int] = {}
    built = 0
    band = (1 << (2 * edits + 1)) - 1
    reach = [((1 << (e + 1)) - 1) << edits & band for e in range(edits + 1)]
    for i, char in enumerate(b):
        while built <= min(i + edits, len(a) - 1):
            where[a[built]] = where.get(a[built], 0) | 1 << built
            built += 1
        match = where.get(char, 0) << edits >> i & band
        new = [reach[0] & match]
        for e in range(1, edits + 1):
            new.append((reach[e] & match | reach[e - 1] | reach[e - 1] >> 1 | new[e - 1] << 1) & band)
        if not new[-1]:
            return False
        reach = new
    return bool(reach[-1] >> (len(a) - len(b) + edits) & 1)


def line_spans(data: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Start, end, text and number in it (from 0) of every line; a text without bytes is one empty line."""
    breaks = np.flatnonzero(data == 10)
    starts = np.sort(np.concatenate([at[:-1], breaks + 1]), kind="stable")
    ends = np.sort(np.concatenate([at[1:], breaks]), kind="stable")
    before = np.searchsorted(breaks, at)
    counts = np.diff(before) + 1
    owner = np.repeat(np.arange(len(at) - 1), counts)
    return starts, ends, owner, np.arange(len(starts)) - np.repeat(np.cumsum(counts) - counts, counts)


def _long_lines(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Bytes of a batch, and start, end, text, number and hash of its lines of at least ``LEAST_BYTES``."""
    data, at = text_buffers(batch.column("text"))
    starts, ends, owner, number = line_spans(data, at)
    long = ends - starts >= LEAST_BYTES
    starts, ends, owner, number = (x[long] for x in (starts, ends, owner, number))
    return data, starts, ends, owner, number, spans_hash(data, starts, ends)


def _occurrences(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Place and hash of every line that is long or holds a word."""
    for batch in by_size(batches):
        data, at = text_buffers(batch.column("text"))
        starts, ends, owner, number = line_spans(data, at)
        words = word_spans(data, at)[0]
        counts = (ends - starts >= LEAST_BYTES) | (np.searchsorted(words, ends) > np.searchsorted(words, starts))
        starts, ends, owner, number = (x[counts] for x in (starts, ends, owner, number))
        hashes = spans_hash(data, starts, ends)
        yield pa.RecordBatch.from_arrays([batch.column("node").take(pa.array(owner)), pa.array(number.astype(np.int32)), pa.array(hashes.view(np.int64))], ["node", "number", "line"])


def line_keys(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, edits: int = EDITS) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Segments and probes of each line: position of the line, key, and whether it is a segment.

    A key is a hash of the segment's number, the length of the line that owns it and its bytes.
    """
    steps = np.full(len(data) + 1, np.uint64(_BASE))
    steps[0] = 1
    power = np.multiply.accumulate(steps)
    sums = np.zeros(len(data) + 1, np.uint64)
    # Earlier bytes count for more, so a difference times a power is the same wherever the substring stands.
    inverse = np.full(len(data) + 1, np.uint64(pow(_BASE, -1, 1 << 64)))
    inverse[0] = 1
    inverse = np.multiply.accumulate(inverse)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * power[:-1], out=sums[1:])
    lengths = ends - starts
    out: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
    for shorter in range(edits + 1):
        of = lengths - shorter  # length of the line whose segment is looked for
        for i in range(edits + 1):
            begin, end = of * i // (edits + 1), of * (i + 1) // (edits + 1)
            for shift in range(max(-i, shorter - (edits - i)), min(i, shorter + edits - i) + 1):
                fits = np.flatnonzero((begin + shift >= 0) & (end + shift <= lengths))
                a, b = (starts + begin + shift)[fits], (starts + end + shift)[fits]
                key = mix((sums[b] - sums[a]) * inverse[a] + mix(of[fits].astype(np.uint64) * np.uint64(8) + np.uint64(i)))
                out.append((fits, key, np.full(len(fits), shorter == shift == 0)))
    return tuple(np.concatenate([o[k] for o in out]) for k in range(3))


def _blocks(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Lines in blocks of about a megabyte: their positions, the bytes they span, starts and ends in them."""
    i = 0
    while i < len(starts):
        j = max(i + 1, int(np.searchsorted(ends, starts[i] + BLOCK_BYTES, side="right")))
        yield np.arange(i, j), data[starts[i]:ends[j - 1]], starts[i:j] - starts[i], ends[i:j] - starts[i]
        i = j


def _post(buckets: int):
    """The keys of each batch's different lines, by bucket."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in by_size(batches):
            data, starts, ends, _, _, hashes = _long_lines(batch)
            lines, one = np.unique(hashes, return_index=True)
            one.sort()
            parts = []
            for position, block, a, b in _blocks(data, starts[one], ends[one]):
                line, key, segment = line_keys(block, a, b)
                parts.append((hashes[one[position[line]]], (key & ~np.uint64(1)) | segment))
            if parts:
                line, key = (np.concatenate([p[k] for p in parts]) for k in (0, 1))
                bucket = ((key >> np.uint64(1)) % np.uint64(buckets)).astype(np.int32)
                order = np.argsort(bucket, kind="stable")
                a, b = runs_of_equal(bucket[order])
                yield pa.RecordBatch.from_arrays([pa.array(bucket[order][a]), binaries(line[order], a, b), binaries((key[order] & np.uint64(0xFFFFFFFF)).astype(np.uint32), a, b)],
                                                 ["bucket", "lines", "keys"])
    return run


def _meet(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Lines that share a key with another line, one of the two as a segment; and those keys."""
    parts: dict[int, list[tuple[np.ndarray, np.ndarray]]] = {}
    for batch in batches:
        for bucket, lines, keys in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            parts.setdefault(bucket, []).append((np.frombuffer(lines, np.uint64), np.frombuffer(keys, np.uint32)))
    for part in parts.values():
        lines, keys = (np.concatenate([p[k] for p in part]) for k in (0, 1))
        order = np.argsort(keys, kind="stable")
        lines, keys = lines[order], keys[order]
        first, last = runs_of_equal(keys >> 1)
        if not len(first):
            continue
        several = (np.minimum.reduceat(lines, first) < np.maximum.reduceat(lines, first)) & (np.bitwise_or.reduceat(keys, first) & 1 > 0)
        keep = np.repeat(several, last - first)
        found = np.unique(np.stack([lines[keep], (keys[keep] >> 1).astype(np.uint64)], axis=1), axis=0)
        a, b = runs_of_equal(found[:, 0])
        yield pa.RecordBatch.from_arrays([pa.array(found[:, 0][a].view(np.int64) if len(a) else np.zeros(0, np.int64)), binaries(found[:, 1].astype(np.uint32), a, b)], ["line", "keys"])


def _fetch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The bytes of each line that is asked for, once for each key it shares."""
    for batch in by_size(batches):
        data, starts, ends, owner, number, hashes = _long_lines(batch)
        nodes = batch.column("node").to_pylist()
        at = {(o, h): i for i, (o, h) in reversed(list(enumerate(zip(owner.tolist(), hashes.view(np.int64).tolist(), strict=True))))}
        rows = []
        for i, asked in enumerate(batch.column("asked").to_pylist()):
            for line in asked:
                k = at[i, line["line"]]
                text = data[starts[k]:ends[k]].tobytes()
                rows += [(int(key), nodes[i], int(number[k]), line["line"], text) for key in np.unique(np.frombuffer(b"".join(line["keys"]), np.uint32))]
        columns = list(zip(*rows, strict=True)) or [()] * 5
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int64(), pa.int32(), pa.int64(), pa.binary()), strict=True)], ["key", "node", "number", "line", "text"])


def _earliest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each line of a key the earliest other line it resembles, if that stands before it."""
    for group in groups(batches, 1):
        if group.num_rows < 2:
            continue
        texts = group.column("text").to_pylist()
        by_length: dict[int, list[int]] = {}
        line, node, number = [], [], []
        for i, text in enumerate(texts):  # in order of place
            near = sorted(j for n in range(len(text) - EDITS, len(text) + EDITS + 1) for j in by_length.get(n, ()))
            first = next((j for j in near if texts[j] != text and within(texts[j], text)), None)
            if first is not None:
                line.append(group.column("line")[i].as_py())
                node.append(group.column("node")[first].as_py())
                number.append(group.column("number")[first].as_py())
            by_length.setdefault(len(text), []).append(i)
        if line:
            yield pa.RecordBatch.from_arrays([pa.array(line, pa.int64()), pa.array(node, pa.int64()), pa.array(number, pa.int32())], ["line", "node", "number"])


def repeated_lines(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document with repeated lines: node (its key) and repeated, their sorted numbers from 0.

    A line is repeated if the same line, or one within two edits, stands earlier: in a document
    with a smaller key, or before it in its own.  Lines are judged on the input, not on what is
    left.  Lines under 20 bytes are repeated only if the same line stands earlier, and never if
    they are blank.  Keys are whole numbers; rows with a null key have no lines.
    """
    source = docs.select(F.col(key).cast("long").alias("node"), F.col(text).alias("text")).filter("node is not null and text is not null")
    buckets = buckets_for(source, source.agg(F.sum(F.octet_length("text"))).first()[0] or 0)
    lines = map_batches(source, _occurrences, "node long, number int, line long").transform(saved)
    place = F.struct("node", "number")
    firsts = lines.groupBy("line").agg(F.min(place).alias("first")).transform(saved)
    posted = map_batches(source, _post(buckets), "bucket int, lines binary, keys binary")
    met = map_batches(posted.repartition(buckets, "bucket"), _meet, "line long, keys binary").groupBy("line").agg(F.collect_list("keys").alias("keys"))
    asked = met.join(firsts, "line").groupBy(F.col("first.node").alias("node")).agg(F.collect_list(F.struct("line", "keys")).alias("asked"))
    fetched = map_batches(source.join(asked, "node"), _fetch, "key long, node long, number int, line long, text binary")
    similar = map_batches(fetched.repartition("key").sortWithinPartitions("key", "node", "number"), _earliest, "line long, node long, number int")
    # The earliest place of each line or of one that resembles it.
    least = firsts.join(similar.groupBy("line").agg(F.min(place).alias("other")), "line", "left").select("line", F.least("first", F.coalesce("other", "first")).alias("least"))
    return (lines.join(least, "line").filter(F.col("least") < place).groupBy("node").agg(F.sort_array(F.collect_list("number")).alias("repeated")))


def _drop(batches: Iterator[pa.RecordBatch], columns: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = []
        for text, gone in zip(batch.column(columns).to_pylist(), batch.column(columns + 1).to_pylist(), strict=True):
            if gone:
                gone = set(gone)
                text = "\n".join(line for i, line in enumerate(text.split("\n")) if i not in gone)
            texts.append(text)
        yield pa.RecordBatch.from_arrays([*(batch.column(i) for i in range(columns)), pa.array(texts, pa.string())], batch.schema.names[:columns + 1])


def drop_repeated_lines(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The documents without their repeated lines, other columns as they are; those left without any word go."""
    gone = repeated_lines(docs, key, text)
    others = [c for c in docs.columns if c != text]
    names = {c: f"column_{i}" for i, c in enumerate(others)} | {text: "text"}
    table = (docs.select(*[F.col(f"`{c}`").alias(n) for c, n in names.items()], F.col(f"`{key}`").cast("long").alias("node"))
             .join(gone, "node", "left").select(*names.values(), "repeated"))
    left = map_batches(table, lambda batches: _drop(batches, len(others)), table.drop("repeated").schema)
    return left.filter(F.col("text").rlike(r"[^\x20\x09-\x0D]")).select(*[F.col(names[c]).alias(c) for c in docs.columns])


def repeated_line_numbers(spark, root: str) -> DataFrame:
    """The repeated lines of every document that has any, by number, and how many they are."""
    found = repeated_lines(spark.read.parquet(f"{root}/documents.parquet"))
    return found.select(F.col("node").alias("doc_id"), F.size("repeated").cast("long").alias("n_repeated"), "repeated")
