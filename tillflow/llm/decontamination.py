"""Find benchmark passages in documents by greedy string tiling.

A document and a benchmark item that share a seed, a run of five words, are tiled: the
longest match between them is marked in both, then the longest among what is left, until no
match of five words remains.  Tiles may stand in any order, so a passage whose sentences
were rearranged is still covered.  An item leaks if its tiles cover enough of its words.

Benchmarks are read in blocks of bounded size, each compared with all documents in one scan.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillflow.llm.arrow import map_batches, with_computed
from tillflow.llm.tokens import by_size, shingles, words

MATCH_WORDS = 5
COVERAGE = 0.5
BLOCK_BYTES = 16 << 20
PAIRS = 1 << 19


@dataclass(frozen=True)
class Seeds:
    """The seeds of a block of items: sorted hashes with the item and word at which each stands."""

    hashes: np.ndarray
    item: np.ndarray
    word: np.ndarray
    lengths: np.ndarray
    item_ids: list[int]


def seeds_of(items: list[tuple[int, str]], size: int = MATCH_WORDS) -> Seeds:
    """Index items of at least ``size`` words; shorter ones have no seed and never leak."""
    texts = pa.array([text for _, text in items], pa.string())
    hashes, first = words(texts)
    lengths = np.diff(first)
    runs, at = shingles(hashes, first, size)
    owner = np.repeat(np.arange(len(items)), np.diff(at))
    word = np.arange(len(runs)) - at[owner]
    long = lengths[owner] >= size
    order = np.argsort(runs[long], kind="stable")
    return Seeds(runs[long][order], owner[long][order], word[long][order], lengths, [i for i, _ in items])


def _joined(runs: np.ndarray) -> np.ndarray:
    """Join runs that continue each other; rows are text, item, diagonal, start and end in the text."""
    runs = runs[:, np.lexsort(runs[3::-1])]
    go_on = (runs[:3, 1:] == runs[:3, :-1]).all(axis=0) & (runs[3, 1:] == runs[4, :-1])
    first = np.flatnonzero(np.append(True, ~go_on)[:runs.shape[1]])
    out = runs[:, first]
    out[4] = runs[4, np.append(first[1:], runs.shape[1]) - 1] if len(first) else out[4]
    return out


def _common_runs(owner: np.ndarray, word: np.ndarray, low: np.ndarray, high: np.ndarray, seeds: Seeds) -> np.ndarray:
    """Runs of seeds that a text and an item share, as ``_joined`` gives them.

    The seed at ``word`` of text ``owner`` is seeds ``low`` to ``high`` of the index.  Where a few words
    repeat, pairs of equal seeds are many and their runs few, so they are joined a block at a time.
    """
    counts = high - low
    until = np.cumsum(counts)
    parts = [np.zeros((5, 0), np.int64)]
    start = 0
    while start < len(owner):
        before = until[start - 1] if start else 0
        some = slice(start, max(start + 1, int(np.searchsorted(until, before + PAIRS, side="right"))))
        n = counts[some]
        seed = np.repeat(low[some] - (until[some] - n - before), n) + np.arange(n.sum())
        at = np.repeat(word[some], n)
        parts.append(_joined(np.stack([np.repeat(owner[some], n), seeds.item[seed], at - seeds.word[seed], at, at + 1])))
        start = some.stop
    return _joined(np.concatenate(parts, axis=1))


def tiled(matches: list[tuple[int, int, int]], size: int = MATCH_WORDS) -> int:
    """Words that greedy string tiling marks, given (words, first in the document, first in the item) of each match.

    Of equally long matches the first in the document, then in the item, is marked first.
    """
    queue = [(-n, a, b) for n, a, b in matches]
    heapq.heapify(queue)
    left: set[int] = set()
    right: set[int] = set()
    # Words of the item from which a match can still start; without any, the rest of the queue is void.
    open_ = set(range(max((b + n for n, _, b in matches), default=0) - size + 1))
    while queue and open_:
        n, a, b = heapq.heappop(queue)
        free = [a + k not in left and b + k not in right for k in range(-n)]
        if all(free):
            left.update(range(a, a - n))
            right.update(range(b, b - n))
            open_.difference_update(range(b - size + 1, b - n))
            continue
        k = 0
        while k < -n:  # what earlier tiles left of this match competes anew
            start = k
            while k < -n and free[k]:
                k += 1
            if k - start >= size:
                heapq.heappush(queue, (start - k, a + start, b + start))
            k += 1
    return len(right)


def leaks_in(texts: pa.Array, seeds: Seeds, coverage: float) -> Iterator[tuple[int, int, int, float]]:
    """For each leaked item: position of the text, position of the item, words covered, their share."""
    hashes, first = words(texts)
    runs, at = shingles(hashes, first, MATCH_WORDS)
    if not len(seeds.hashes):
        return
    found = np.searchsorted(seeds.hashes, runs)
    hits = np.flatnonzero(seeds.hashes[np.minimum(found, len(seeds.hashes) - 1)] == runs)
    owners = np.searchsorted(at, hits, side="right") - 1
    shared = _common_runs(owners, hits - at[owners], found[hits], np.searchsorted(seeds.hashes, runs[hits], side="right"), seeds)
    if not shared.shape[1]:
        return
    heads = np.flatnonzero(np.append(True, (shared[:2, 1:] != shared[:2, :-1]).any(axis=0)))
    # Most texts share a run or two with an item, far too few to cover it.
    most = np.add.reduceat(shared[4] - shared[3] + MATCH_WORDS - 1, heads)
    enough = most >= coverage * seeds.lengths[shared[1, heads]]
    for low, high in zip(heads[enough], np.append(heads[1:], shared.shape[1])[enough], strict=True):
        (owner, item), (diagonal, start, end) = shared[:2, low].tolist(), shared[2:, low:high]
        length = int(seeds.lengths[item])
        words_of = end - start + MATCH_WORDS - 1
        begin = start - diagonal
        # No tile can cover a word of the item that no seed covers.
        edges = np.bincount(begin, minlength=length + 1) - np.bincount(begin + words_of, minlength=length + 1)
        if (np.cumsum(edges) > 0).sum() >= coverage * length:
            covered = tiled(list(zip(words_of.tolist(), start.tolist(), begin.tolist(), strict=True)))
            if covered >= coverage * length:
                yield owner, item, covered, covered / length


def _blocks(benchmark: DataFrame, item: str, text: str) -> Iterator[Seeds]:
    items = benchmark.select(F.col(item).cast("long").alias("item"), F.coalesce(text, F.lit("")).alias("text"))
    size = items.agg(F.sum(F.octet_length("text") + 64)).first()[0] or 0
    blocks = -(-size // BLOCK_BYTES)
    for block in range(blocks):
        rows = items.filter(F.pmod(F.xxhash64("item", "text"), F.lit(blocks)) == block).collect()
        yield seeds_of(sorted((r.item, r.text) for r in rows if r.item is not None))


def find_leaks(docs: DataFrame, benchmark: DataFrame, coverage: float = COVERAGE, key: str = "doc_id", text: str = "text",
               item: str = "item_id", item_text: str = "text") -> DataFrame:
    """One row for each document and benchmark item it leaks: key, item_id, matched_words, coverage.

    Null and empty texts leak nothing; items without an id, and those of fewer than five
    words, aren't looked for.  An empty benchmark gives an empty result.
    """
    kind = dict(docs.dtypes)[key]
    schema = f"`{key}` {kind}, item_id long, matched_words int, coverage double"
    source = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    found = [docs.sparkSession.createDataFrame([], schema)]
    for seeds in _blocks(benchmark, item, item_text):
        shared = docs.sparkSession.sparkContext.broadcast(seeds)

        def search(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            for batch in by_size(batches):
                rows = list(leaks_in(batch.column(1), shared.value, coverage))
                yield pa.RecordBatch.from_arrays([
                    batch.column(0).take(pa.array([r[0] for r in rows], pa.int64())), pa.array([shared.value.item_ids[r[1]] for r in rows], pa.int64()),
                    pa.array([r[2] for r in rows], pa.int32()), pa.array([r[3] for r in rows], pa.float64())],
                    [key, "item_id", "matched_words", "coverage"])

        found.append(map_batches(source, search, schema))
    return reduce(DataFrame.union, found[1:] or found)


def drop_leaks(docs: DataFrame, benchmark: DataFrame, coverage: float = COVERAGE, text: str = "text",
               item: str = "item_id", item_text: str = "text") -> DataFrame:
    """The documents that leak no benchmark item, with their columns as they are."""
    columns = docs.columns
    for seeds in _blocks(benchmark, item, item_text):
        shared = docs.sparkSession.sparkContext.broadcast(seeds)

        def leaks(texts: pa.Array, shared=shared) -> list[pa.Array]:
            flags = np.zeros(len(texts), bool)
            for owner, *_ in leaks_in(texts, shared.value, coverage):
                flags[owner] = True
            return [pa.array(flags)]

        docs = with_computed(docs, "leaks_benchmark boolean", leaks, text).filter("not leaks_benchmark").select(*[f"`{c}`" for c in columns])
    return docs


def benchmark_leaks(spark, root: str) -> DataFrame:
    """Every document that holds most of a benchmark item, with the item and the share it holds."""
    return find_leaks(spark.read.parquet(f"{root}/documents.parquet"), spark.read.parquet(f"{root}/benchmark.parquet"))
