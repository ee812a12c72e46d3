"""Remove passages of 50 bytes or more that an earlier document holds too.

The 50-byte strings of all documents are compared as in a suffix array, but only where it can
matter.  Every string is anchored at the 20-byte gram with the smallest hash inside it, so equal
strings have equal anchors, and neighbouring strings mostly share one.

1. Each batch of documents posts the hashes of its anchors; those in several documents return.
2. The strings around returned anchors are range-partitioned by the text that leads their
   anchor's suffix, at splitters from a sample.  Splitters fall between leading tokens, so equal
   strings never lie on both sides of a boundary.
3. Each partition sorts its different strings by multikey quicksort, eight bytes at a time, and
   gives every string the smallest document that holds it.
4. Each document loses the bytes that strings of a smaller document cover.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillflow.llm.arrow import buckets_for, drawn, map_batches
from tillflow.llm.packing import POSTED, by_node, from_planes, planes, post_to_nodes, runs_of_equal
from tillflow.llm.tokens import by_size, mix, text_buffers

LENGTH = 50
GRAM = 20
SPAN = LENGTH - GRAM + 1
CHUNK_BYTES = 2 << 20
CACHED_BYTES = 128 << 10
SAMPLE_ROWS = 2_000
STRETCHES = 20_000
_BASE = 0x9E3779B97F4A7C15


def _power(n: int) -> np.uint64:
    return np.uint64(pow(_BASE, n, 1 << 64))


def _gram_hashes(data: np.ndarray) -> np.ndarray:
    """A hash of the 20 bytes from each position."""
    one = data.astype(np.uint64) + np.uint64(1)
    sums, size = one, 1
    four = one
    while size < 16:
        sums = sums[:-size] * _power(size) + sums[size:]
        size *= 2
        four = sums if size == 4 else four
    return mix(sums[:-4] * _power(4) + four[16:len(sums) + 12])


def _windows_least(x: np.ndarray) -> np.ndarray:
    """The least of each ``SPAN`` neighbours."""
    step = 1
    while 2 * step <= SPAN:
        x = np.minimum(x[:-step], x[step:])
        step *= 2
    rest = SPAN - step
    return np.minimum(x[:-rest], x[rest:])


def anchored(data: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Runs of neighbouring strings that share an anchor: first start, end of starts, anchor's hash and place.

    Works through a few texts at a time, so that the hashes stay in the processor's cache.
    """
    parts, i = [], 0
    while i < len(at) - 1:
        j = max(i + 1, int(np.searchsorted(at, at[i] + CACHED_BYTES, side="right")) - 1)
        starts, ends, hashes, place = _anchored(data[at[i]:at[j]], at[i:j + 1] - at[i])
        parts.append((starts + at[i], ends + at[i], hashes, place + at[i]))
        i = j
    return tuple(np.concatenate([p[k] for p in parts]) for k in range(4))


def _anchored(data: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    if len(data) < LENGTH:
        return (*np.zeros((2, 0), np.int64), np.zeros(0, np.uint64), np.zeros(0, np.int64))
    grams = _gram_hashes(data)
    least = _windows_least(grams)
    valid = np.ones(len(least) + 1, bool)
    beyond = (at[1:, None] - 1 - np.arange(LENGTH - 1)).ravel()  # strings that start there leave their text
    valid[beyond[(beyond >= 0) & (beyond < len(valid))]] = False
    valid[-1] = False
    change = np.ones(len(valid), bool)
    change[1:-1] = (least[1:] != least[:-1]) | (valid[1:-1] != valid[:-2])
    edges = np.flatnonzero(change)
    starts, ends = edges[:-1], edges[1:]
    inside = valid[starts]
    starts, ends = starts[inside], ends[inside]
    hashes = least[starts]
    place = starts.copy()
    waiting = np.flatnonzero(grams[place] != hashes)
    while len(waiting):
        place[waiting] += 1
        waiting = waiting[grams[place[waiting]] != hashes[waiting]]
    return starts, ends, hashes, place


def _post(buckets: int):
    """Anchors of each batch by bucket.  What several documents of the batch share is known at once.

    Known anchors go back by document (``known``), and only one of their documents asks about them.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in by_size(batches, most=CHUNK_BYTES):
            data, at = text_buffers(batch.column("text"))
            nodes = batch.column("node").to_numpy()
            starts, _, hashes, _ = anchored(data, at)
            owner = nodes[np.searchsorted(at, starts, side="right") - 1]
            order = np.lexsort((owner, hashes))
            hashes, owner = hashes[order], owner[order]
            new = np.append(True, (hashes[1:] != hashes[:-1]) | (owner[1:] != owner[:-1])) if len(order) else np.zeros(0, bool)
            hashes, owner = hashes[new], owner[new]
            first, last = runs_of_equal(hashes)
            shared = np.repeat(last - first > 1, last - first)
            for known, some in ((True, np.flatnonzero(shared)), (False, first)):
                bucket = ((mix(owner[some].astype(np.uint64)) if known else hashes[some]) % np.uint64(buckets)).astype(np.int32)
                order = np.lexsort((owner[some], bucket))
                some, bucket = some[order], bucket[order]
                tags = (hashes[some] >> np.uint64(8)).astype(np.uint32)
                pieces = list(zip(*runs_of_equal(bucket), strict=True))
                if pieces:
                    yield pa.RecordBatch.from_arrays([
                        pa.array([bucket[a] for a, _ in pieces], pa.int32()), pa.array([known] * len(pieces)),
                        pa.array([planes(owner[some[a:b]]) for a, b in pieces], pa.binary()), pa.array([tags[a:b].tobytes() for a, b in pieces], pa.binary())],
                        ["bucket", "known", "nodes", "tags"])
    return run


def _answer(buckets: int):
    """The anchors of a bucket that several documents hold, sent to those documents."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts: dict[int, list[tuple[np.ndarray, np.ndarray]]] = {}
        known: list[tuple[np.ndarray, np.ndarray]] = []
        for batch in batches:
            for bucket, sure, nodes, tags in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                (known if sure else parts.setdefault(bucket, [])).append((from_planes(nodes, np.int64), np.frombuffer(tags, np.uint32)))
        for part in parts.values():
            nodes, tags = (np.concatenate([p[k] for p in part]) for k in (0, 1))
            order = np.argsort(tags, kind="stable")
            nodes, tags = nodes[order], tags[order]
            first, last = runs_of_equal(tags)
            several = np.repeat(last - first > 1, last - first)
            known.append((nodes[several], tags[several]))
        if known:
            yield post_to_nodes(*(np.concatenate([p[k] for p in known]) for k in (0, 1)), buckets)
    return run


def _eight_bytes(data: np.ndarray, places: np.ndarray) -> np.ndarray:
    """The eight bytes from each place as a number that sorts as they do; zeros follow the last byte."""
    padded = np.concatenate([data, np.zeros(LENGTH + 16, np.uint8)])
    return np.ndarray(len(padded) - 7, ">u8", padded, strides=(1,))[places].astype(np.uint64)


def _tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A few leading tokens of each text."""
    for batch in by_size(batches, most=CHUNK_BYTES):
        data, at = text_buffers(batch.column("text"))
        place = anchored(data, at)[3]
        yield pa.RecordBatch.from_arrays([pa.array(_eight_bytes(data, place[::max(1, len(place) // (8 * batch.num_rows))]).view(np.int64))], ["token"])


def _extract(splitters: np.ndarray):
    """The strings around each returned anchor, by partition of their leading token."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in by_size(batches, most=CHUNK_BYTES):
            data, at = text_buffers(batch.column("text"))
            starts, ends, hashes, place = anchored(data, at)
            owner = np.searchsorted(at, starts, side="right") - 1
            wanted = [np.frombuffer(x, np.uint32) for x in batch.column("values").to_pylist()]
            both = np.concatenate([w.astype(np.uint64) | (np.uint64(i) << np.uint64(32)) for i, w in enumerate(wanted)])
            mine = ((hashes >> np.uint64(8)) & np.uint64(0xFFFFFFFF)) | (owner.astype(np.uint64) << np.uint64(32))
            keep = np.flatnonzero(np.isin(mine, both))
            part = np.searchsorted(splitters, _eight_bytes(data, place[keep]), side="right").astype(np.int32)
            order = np.argsort(part, kind="stable")
            keep, part = keep[order], part[order]
            pieces = list(zip(*runs_of_equal(part), strict=True))
            nodes = batch.column("node").to_numpy()
            columns: list[list] = [[] for _ in range(5)]
            for a, b in pieces:
                some = keep[a:b]
                sizes = ends[some] - starts[some] + LENGTH - 1
                byte = np.repeat(starts[some] - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())
                for column, value in zip(columns, (part[a], planes(nodes[owner[some]]), (starts[some] - at[owner[some]]).astype(np.int32).tobytes(),
                                                   (ends[some] - starts[some]).astype(np.int32).tobytes(), pa.compress(data[byte].tobytes(), "zstd", asbytes=True)), strict=True):
                    column.append(value)
            if pieces:
                yield pa.RecordBatch.from_arrays([pa.array(columns[0], pa.int32()), *(pa.array(c, pa.binary()) for c in columns[1:])],
                                                 ["part", "nodes", "starts", "counts", "strings"])
    return run


def sorted_classes(data: np.ndarray, places: np.ndarray) -> np.ndarray:
    """For each place the rank of its 50-byte string among the different ones, by multikey quicksort.

    Strings are sorted by their first eight bytes; only those that tie are sorted by the next eight.
    """
    rank = np.zeros(len(places), np.int64)
    open_ = np.arange(len(places))
    for depth in range(0, LENGTH, 8):
        key = _eight_bytes(data, places[open_] + depth)
        if depth + 8 > LENGTH:
            key = key >> np.uint64(8 * (depth + 8 - LENGTH))
        if not len(open_):
            break
        first, last = runs_of_equal(rank[open_])
        uneven = ~np.logical_and.reduceat(key == np.repeat(key[first], last - first), first)
        some = np.flatnonzero(np.repeat(uneven, last - first))  # the others tie here too
        order = some[np.lexsort((key[some], rank[open_[some]]))]
        open_[some], key[some] = open_[order], key[order]
        before = rank[open_]
        first, last = runs_of_equal(before)
        new = np.append(True, (before[1:] != before[:-1]) | (key[1:] != key[:-1])) if len(before) else np.zeros(0, bool)
        # A group's ranks start at its old rank, which leaves room for all its members.
        position = np.arange(len(before))
        head = np.maximum.accumulate(np.where(new, position, 0))
        rank[open_] = before + head - np.repeat(first, last - first)
        heads, ends = runs_of_equal(rank[open_])
        open_ = open_[np.repeat(ends - heads > 1, ends - heads)]
    return rank


def _compare(batches: Iterator[pa.RecordBatch], buckets: int) -> Iterator[pa.RecordBatch]:
    """Runs of strings that a smaller document holds too, sent to their documents: first start and end of starts."""
    parts: dict[int, list[list]] = {}
    for batch in batches:
        for part, *values in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            parts.setdefault(part, []).append(values)
    while parts:
        rows = parts.popitem()[1]
        nodes = np.concatenate([from_planes(r[0], np.int64) for r in rows])
        starts, counts = (np.frombuffer(b"".join(r[k] for r in rows), np.int32).astype(np.int64) for k in (1, 2))
        sizes = counts + LENGTH - 1
        lengths = np.add.reduceat(sizes, np.cumsum([0, *(len(r[1]) // 4 for r in rows[:-1])])).tolist()
        data = np.frombuffer(b"".join(pa.decompress(r[3], n, "zstd", asbytes=True) for r, n in zip(rows, lengths, strict=True)), np.uint8)
        del rows
        at = np.cumsum(sizes) - sizes
        # Equal stretches are compared once, as the smallest document that holds them.
        names = _stretch_hashes(data, at, sizes)
        order = np.lexsort((nodes, names))
        first, last = runs_of_equal(names[order])
        one = order[first]
        of = np.empty(len(order), np.int64)
        of[order] = np.repeat(np.arange(len(first)), last - first)
        begin = np.cumsum(counts[one]) - counts[one]
        places = np.repeat(at[one] - begin, counts[one]) + np.arange(counts[one].sum())
        rank = sorted_classes(data, places)
        least = np.full(len(places), np.iinfo(np.int64).max)
        np.minimum.at(least, rank, np.repeat(nodes[one], counts[one]))
        least = least[rank]
        # Back to every document's stretch, a bounded number of strings at a time.
        for low in range(0, len(nodes), STRETCHES):
            some = slice(low, low + STRETCHES)
            n = counts[some]
            until = np.cumsum(n)
            string = np.repeat(begin[of[some]] - until + n, n) + np.arange(until[-1])
            row = np.repeat(np.arange(len(n)), n)
            gone = np.flatnonzero(least[string] < nodes[some][row])
            if not len(gone):
                continue
            offset = starts[some][row[gone]] + gone - (until - n)[row[gone]]
            breaks = np.append(True, (np.diff(gone) != 1) | (np.diff(row[gone]) != 0))
            head = np.flatnonzero(breaks)
            tail = np.append(head[1:], len(gone)) - 1
            runs = np.stack([offset[head], offset[tail] + 1], axis=1).astype(np.int32)
            yield post_to_nodes(nodes[some][row[gone[head]]], runs, buckets)


def _stretch_hashes(data: np.ndarray, at: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each stretch of bytes."""
    total = np.zeros(len(at), np.uint64)
    for step in range(0, int(sizes.max(initial=0)), 8):
        some = np.flatnonzero(sizes > step)
        word = _eight_bytes(data, at[some] + step)
        short = np.maximum(0, step + 8 - sizes[some]).astype(np.uint64) * np.uint64(8)
        total[some] = mix(total[some] * np.uint64(_BASE) + (word >> short) + np.uint64(1))
    return mix(total + sizes.astype(np.uint64))


def _remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Cut the covered bytes out of each text."""
    for batch in by_size(batches):
        out = []
        data, at = text_buffers(batch.column("text"))
        for i, runs in enumerate(batch.column("values").to_pylist()):
            text = data[at[i]:at[i + 1]]
            removed = spans = 0
            if runs:
                cover = np.frombuffer(runs, np.int32).reshape(-1, 2)
                edges = np.bincount(cover[:, 0], minlength=len(text) + 1) - np.bincount(cover[:, 1] + LENGTH - 1, minlength=len(text) + 1)
                gone = np.cumsum(edges[:len(text)]) > 0
                removed, spans = int(gone.sum()), int((gone[1:] & ~gone[:-1]).sum() + gone[0])
                text = text[~gone]
            out.append((len(data[at[i]:at[i + 1]]), removed, spans, text.tobytes()))
        columns = list(zip(*out, strict=True))
        yield pa.RecordBatch.from_arrays([batch.column("node"), *(pa.array(c, pa.int64()) for c in columns[:3]), pa.array(columns[3], pa.binary())],
                                         ["node", "n_bytes", "n_removed", "n_spans", "kept"])


def remove_repeated(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: key, n_bytes, n_removed, n_spans (removed runs) and kept, the remaining bytes.

    A byte goes if it is covered by a 50-byte string that also starts in a document with a
    smaller key; matches stay within a document, and what is removed elsewhere still counts.
    A null text is empty.  Keys are whole numbers; rows with a null key are left out.
    """
    source = docs.select(F.col(key).cast("long").alias("node"), F.coalesce(F.col(text), F.lit("")).alias("text")).filter("node is not null")
    rows, size = source.agg(F.count("node"), F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()
    buckets = buckets_for(source, size)
    posted = map_batches(source, _post(buckets), "bucket int, known boolean, nodes binary, tags binary")
    answers = map_batches(posted.repartition(buckets, "bucket"), _answer(buckets), POSTED)
    sample = drawn(source, SAMPLE_ROWS, rows, "node")
    tokens = np.sort(np.array([r.token for r in map_batches(sample, _tokens, "token long").collect()], np.int64).view(np.uint64))
    splitters = np.unique(tokens[np.linspace(0, len(tokens) - 1, buckets + 1).astype(int)[1:-1]]) if len(tokens) else tokens
    strings = map_batches(source.join(by_node(answers, buckets, "u4"), "node"), _extract(splitters), "part int, nodes binary, starts binary, counts binary, strings binary")
    covered = map_batches(strings.repartition(buckets, "part"), lambda batches: _compare(batches, buckets), POSTED)
    removed = source.join(by_node(covered, buckets, "i4", 2), "node", "left")
    return map_batches(removed, _remove, "node long, n_bytes long, n_removed long, n_spans long, kept binary").withColumnRenamed("node", key)


def repeated_text_removed(spark, root: str) -> DataFrame:
    """What remains of every document without the passages of earlier ones, as a digest."""
    left = remove_repeated(spark.read.parquet(f"{root}/documents.parquet"))
    return left.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
