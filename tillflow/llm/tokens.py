"""Words and word shingles of many texts at once, as numpy arrays over Arrow's own buffers.

A word is a run of bytes other than the space and the control characters tab to
carriage return; the letters A to Z count as lower case.  All functions work on whole
texts: a batch is cut between texts for its size, never inside one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

BATCH_BYTES = 2 << 20
BLOCK_BYTES = 1 << 20

_BASE = np.uint64(0x9E3779B97F4A7C15)
_SPACE = np.zeros(256, bool)
_SPACE[[32, *range(9, 14)]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_powers: dict[str, np.ndarray] = {}


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values over all bits; one-to-one, so equal results mean equal values."""
    x = x ^ (x >> np.uint64(30))
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def text_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of an Arrow string array and the offset of each text; a null is empty."""
    if texts.null_count:
        texts = texts.fill_null("")
    wide = pa.types.is_large_string(texts.type) or pa.types.is_large_binary(texts.type)
    _, at, data = texts.buffers()
    at = np.frombuffer(at, np.int64 if wide else np.int32)[texts.offset:texts.offset + len(texts) + 1].astype(np.int64)
    data = np.frombuffer(data, np.uint8)[at[0]:at[-1]] if data is not None and at[-1] > at[0] else np.zeros(0, np.uint8)
    return data, at - at[0]


def by_size(batches: Iterator[pa.RecordBatch], column: str | int = "text", most: int = BATCH_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches so that the texts of each hold about ``most`` bytes (one text at least)."""
    for batch in batches:
        ends = text_buffers(batch.column(column))[1][1:]
        start = 0
        while start < batch.num_rows:
            before = ends[start - 1] if start else 0
            end = max(start + 1, int(np.searchsorted(ends, before + most, side="right")))
            yield batch.slice(start, end - start)
            start = end


def _power_tables() -> tuple[np.ndarray, np.ndarray]:
    if not _powers:
        inverse = np.uint64(pow(int(_BASE), -1, 1 << 64))
        for name, base in (("up", _BASE), ("down", inverse)):
            steps = np.full(BLOCK_BYTES, base, np.uint64)
            steps[0] = 1
            _powers[name] = np.multiply.accumulate(steps)
    return _powers["up"], _powers["down"]


def spans_hash(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each byte span; spans are ordered and don't overlap."""
    up, down = _power_tables()
    out = np.zeros(len(starts), np.uint64)
    i = 0
    while i < len(starts):
        first = starts[i]
        j = int(np.searchsorted(ends, first + BLOCK_BYTES, side="right"))
        if j <= i:  # one span longer than a block: hash it piece by piece
            total = np.uint64(0)
            for at in range(int(first), int(ends[i]), BLOCK_BYTES):
                piece = data[at:min(at + BLOCK_BYTES, int(ends[i]))].astype(np.uint64) + np.uint64(1)
                total = mix(np.array([total + (piece * up[:len(piece)]).sum(dtype=np.uint64)]))[0]
            out[i] = total
            i += 1
            continue
        piece = data[first:ends[j - 1]].astype(np.uint64)
        piece += np.uint64(1)
        piece *= up[:len(piece)]
        sums = np.zeros(len(piece) + 1, np.uint64)
        np.cumsum(piece, out=sums[1:])
        a, b = starts[i:j] - first, ends[i:j] - first
        out[i:j] = (sums[b] - sums[a]) * down[np.minimum(a, BLOCK_BYTES - 1)]
        i = j
    return mix(out + (ends - starts).astype(np.uint64))


def word_spans(data: np.ndarray, at: np.ndarray, between: np.ndarray = _SPACE) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end byte of every word, and for each text the index of its first word (one more at the end).

    ``between`` tells of each byte value whether it parts words.
    """
    inside = np.zeros(len(data) + 2, bool)
    np.logical_not(between[data], out=inside[1:-1])
    edge = inside[1:] & ~inside[:-1]
    stop = inside[:-1] & ~inside[1:]
    cuts = at[(at > 0) & (at < len(data))]
    both = cuts[inside[cuts] & inside[cuts + 1]]  # a text ends inside a run: two words
    edge[both] = True
    stop[both] = True
    starts, ends = np.flatnonzero(edge), np.flatnonzero(stop)
    return starts, ends, np.searchsorted(starts, at)


def words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """A hash of every lower-cased word, and the index of each text's first word (one more at the end)."""
    data, at = text_buffers(texts)
    starts, ends, first = word_spans(data, at)
    return spans_hash(_LOWER[data], starts, ends), first


def shingles(hashes: np.ndarray, first: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """A hash of every run of ``size`` words, text by text; a shorter text is one run.

    Returns the hashes and the index of each text's first one (one more at the end).
    """
    counts = np.diff(first)
    runs = np.where(counts >= size, counts - size + 1, np.minimum(counts, 1))
    at = np.concatenate([[0], np.cumsum(runs)])
    padded = np.concatenate([hashes, np.zeros(size, np.uint64)])
    head = np.repeat(first[:-1] - at[:-1], runs) + np.arange(at[-1])
    total = np.zeros(at[-1], np.uint64)
    length = np.repeat(np.minimum(counts, size), runs)
    for k in range(size):
        word = padded[head + k]
        total = total * _BASE + np.where(length > k, mix(word + np.uint64(k + 1)), np.uint64(0))
    return mix(total + length.astype(np.uint64)), at
