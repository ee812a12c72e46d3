"""Encode texts as token ids and keep them in compressed files that any range can be read from.

A token table is a Parquet table of shards; each row holds about ``SHARD_TOKENS`` ids of
consecutive documents, compressed by a grammar: frequent pairs of ids become one new id, again
and again, until no pair is frequent.

=========  ===========  ================================================================
part       int          the file in which the shard lies; parts follow the order of keys
shard      int          its number within the part
n_tokens   bigint       ids in the shard
keys       array        the documents' keys, ascending
ends       array        for each document, the ids of the shard up to its end
base       bigint       the first id that stands for a pair
width      int          bits of each number in ``pairs`` and ``sequence``
pairs      binary       for each new id, the two ids that it stands for
lengths    binary       for each new id, how many original ids it stands for (32 bits each)
sequence   binary       the shard's ids after all replacements
=========  ===========  ================================================================

Numbers of ``width`` bits lie at known places, and the lengths tell which of them cover a
range of ids, so a reader expands no more than it needs.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.taskcontext import TaskContext
from tokenizers import Tokenizer

from tillflow.llm.arrow import map_batches
from tillflow.llm.packing import runs_of_equal
from tillflow.llm.tokens import by_size, text_buffers, word_spans
from tillflow.session import scratch_path

SHARD_TOKENS = 1 << 19
LEAST_USES = 4
KNOWN_WORDS = 1_000_000
ENCODE_BYTES = 1 << 19
END_OF_DOCUMENT = 2

SHARDS = ("part int, shard int, n_tokens long, keys array<long>, ends array<long>, base long, width int, "
          "pairs binary, lengths binary, sequence binary")

_HASHES = np.arange(1 << 20)
_encoders: dict[tuple[str, bool], Encoder] = {}


class Encoder:
    """Encodes batches of texts; with ``by_words``, each different word only once.

    ``by_words`` suits tokenizers that drop white space, ignore case and part letters from the
    digits and signs behind them: a text's ids are then those of its pieces in a row, cut at
    white space and behind such letters (only ASCII ones, which never combine with the next
    character).  A piece of small ASCII letters alone must be one word to them, as it goes
    to the model unchanged.  About ``KNOWN_WORDS`` pieces are remembered from batch to batch.
    """

    def __init__(self, definition: str, by_words: bool):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a task on every core
        self.tokenizer = Tokenizer.from_str(definition)
        self.model = Tokenizer(self.tokenizer.model)  # the same model, without normalizing and parting
        self.by_words = by_words
        self.special = "|".join(re.escape(t.content) for t in self.tokenizer.get_added_tokens_decoder().values())
        self.known: dict[str, bytes] = {}

    def _encoded(self, texts: list[str], tokenizer: Tokenizer | None = None) -> tuple[np.ndarray, np.ndarray]:
        ids = [e.ids for e in (tokenizer or self.tokenizer).encode_batch_fast(texts, add_special_tokens=False)]
        counts = np.fromiter(map(len, ids), np.int64, len(ids))
        return np.fromiter(chain.from_iterable(ids), np.uint32, int(counts.sum())), counts

    def _learn(self, words: list[str]) -> None:
        plain = {w for w in words if w.isascii() and w.isalpha() and w.islower()}
        for part, tokenizer in (([*plain], self.model), ([w for w in words if w not in plain], self.tokenizer)):
            if part:
                ids, counts = self._encoded(part, tokenizer)
                data, ends = ids.tobytes(), (np.cumsum(counts) * ids.itemsize).tolist()
                self.known.update((word, data[a:b]) for word, a, b in zip(part, [0, *ends[:-1]], ends, strict=True))

    def __call__(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts, and how many each text has."""
        if not self.by_words or self.special and pc.any(pc.match_substring_regex(texts, self.special)).as_py():
            return self._encoded(texts.fill_null("").to_pylist())
        words, first = word_pieces(texts)
        different = words.dictionary.to_numpy(zero_copy_only=False).tolist()  # much faster than to_pylist
        ids = [self.known.get(w) for w in different]
        new = [i for i, known in enumerate(ids) if known is None]
        if len(self.known) + len(new) > KNOWN_WORDS:
            self.known.clear()
            new = range(len(different))
        self._learn([different[i] for i in new])
        for i in new:
            ids[i] = self.known[different[i]]
        data, at = text_buffers(pa.array(ids, pa.binary()).take(words.indices))
        return data.view(np.uint32), np.diff(at[first]) // 4


def _with(places: np.ndarray, others: np.ndarray, size: int) -> np.ndarray:
    """Both lists of places up to ``size`` in one, in order and without repeats."""
    marked = np.zeros(size + 1, bool)
    marked[places] = marked[others] = True
    return np.flatnonzero(marked)


def encoder(definition: str, by_words: bool) -> Encoder:
    """The encoder of this process, which keeps what it knows from task to task."""
    if (definition, by_words) not in _encoders:
        _encoders.clear()
        _encoders[definition, by_words] = Encoder(definition, by_words)
    return _encoders[definition, by_words]


def word_pieces(texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
    """The pieces of texts that :class:`Encoder` encodes apart, and the index of each text's first one (one more at the end)."""
    data, at = text_buffers(texts)
    starts, ends, _ = word_spans(data, at)
    upper, letter = (data >= 65) & (data <= 90), ((data | 32) >= 97) & ((data | 32) <= 122)
    following = np.append(data[1:], 0)
    cuts = np.flatnonzero(letter & (following < 128) & (following > 32) & ~np.append(letter[1:], False)) + 1
    starts, ends = (_with(places, cuts[cuts < len(data)], len(data)) for places in (starts, ends))
    data = np.where(upper & (following < 128), data | 32, data)
    offsets = np.concatenate([[0], np.cumsum(ends - starts)])
    inside = np.repeat(starts - offsets[:-1], ends - starts) + np.arange(offsets[-1])
    pieces = pa.StringArray.from_buffers(len(starts), pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data[inside]))
    return pieces.dictionary_encode(), np.searchsorted(starts, at)


def compress(ids: np.ndarray, base: int, least: int = LEAST_USES) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """A shorter sequence, the pairs that its new ids from ``base`` on stand for, and their lengths.

    Every round counts all neighbours and replaces the frequent pairs at once.  Where two of
    them overlap, the more frequent one wins; a pair left with fewer than ``least`` uses waits.
    Rounds end when one shortens the sequence by less than a hundredth.
    """
    sequence = ids.astype(np.int64)
    pairs, lengths = [np.zeros((0, 2), np.int64)], np.ones(base, np.int64)
    # Every round works in the same memory, as getting it anew takes longer than the counting.
    all_keys, all_hashes, all_weights = (np.empty(len(ids) + 1, np.int64) for _ in range(3))
    while len(sequence) > 1:
        n = len(sequence) - 1
        keys, hashed, weight = all_keys[:n], all_hashes[:n], all_weights[:n + 2]
        np.left_shift(sequence[:-1], 32, out=keys)
        keys |= sequence[1:]
        # Counts of hashes, which are cheap, decide which pairs to try; what is taken is then counted exactly.
        np.multiply(keys.view(np.uint64), np.uint64(0x9E3779B97F4A7C15), out=hashed.view(np.uint64))
        np.right_shift(hashed.view(np.uint64), np.uint64(44), out=hashed.view(np.uint64))
        priority = np.bincount(hashed, minlength=1 << 20)
        rare = priority < least
        priority <<= 20
        priority += _HASHES
        priority[rare] = 0
        weight[0] = weight[-1] = 0
        np.take(priority, hashed, out=weight[1:-1], mode="clip")
        # In a run of one pair, such as a a a a, every other place counts.
        again = np.flatnonzero((weight[1:] == weight[:-1]) & (weight[1:] > 0)) + 1
        starts, ends = runs_of_equal(again - np.arange(len(again)))
        weight[again[(np.arange(len(again)) - np.repeat(starts, ends - starts)) % 2 == 0]] = 0
        taken = np.flatnonzero((weight[1:-1] > weight[:-2]) & (weight[1:-1] > weight[2:]))
        found, which, uses = np.unique(keys[taken], return_inverse=True, return_counts=True)
        often = uses >= least
        taken, which = taken[often[which]], which[often[which]]
        if len(taken) * 100 < len(sequence):
            break
        sequence[taken] = (len(lengths) + np.cumsum(often) - 1)[which]
        sequence = np.delete(sequence, taken + 1)
        pairs.append(np.stack([found[often] >> 32, found[often] & 0xFFFFFFFF], axis=1))
        lengths = np.concatenate([lengths, lengths[pairs[-1]].sum(axis=1)])
    return sequence, np.concatenate(pairs), lengths[base:]


def expand(sequence: np.ndarray, pairs: np.ndarray, base: int) -> np.ndarray:
    """The original ids of a compressed sequence."""
    while True:
        joined = sequence >= base
        if not joined.any():
            return sequence
        place = np.cumsum(1 + joined) - joined - 1
        out = np.empty(len(sequence) + int(joined.sum()), np.int64)
        out[place] = sequence
        both = pairs[sequence[joined] - base]
        out[place[joined]], out[place[joined] + 1] = both.T
        sequence = out


def packed(numbers: np.ndarray, width: int) -> bytes:
    """Numbers in ``width`` bits each."""
    bits = np.unpackbits(numbers.astype("<i8").view(np.uint8).reshape(-1, 8), axis=1, count=width, bitorder="little")
    return np.packbits(bits.ravel(), bitorder="little").tobytes()


def unpacked(data: bytes, width: int, start: int, end: int) -> np.ndarray:
    """The numbers from ``start`` up to ``end``, without touching the others."""
    first = start * width // 8
    bits = np.unpackbits(np.frombuffer(data, np.uint8)[first:(end * width + 7) // 8], bitorder="little")
    bits = bits[start * width - first * 8:][:(end - start) * width].reshape(-1, width)
    numbers = np.zeros((len(bits), 8), np.uint8)
    numbers[:, :(width + 7) // 8] = np.packbits(bits, axis=1, bitorder="little")
    return numbers.view("<i8").ravel()


def _shard(part: int, shard: int, keys: list, sizes: np.ndarray, ids: np.ndarray) -> pa.RecordBatch:
    base = int(ids.max()) + 1 if len(ids) else 1
    sequence, pairs, lengths = compress(ids, base)
    width = max(1, int(base + len(pairs) - 1).bit_length())
    row = [part, shard, len(ids), keys, np.cumsum(sizes), base, width, packed(pairs.ravel(), width), lengths.astype(np.uint32).tobytes(), packed(sequence, width)]
    types = [pa.int32(), pa.int32(), pa.int64(), pa.list_(pa.int64()), pa.list_(pa.int64()), pa.int64(), pa.int32(), pa.binary(), pa.binary(), pa.binary()]
    names = ["part", "shard", "n_tokens", "keys", "ends", "base", "width", "pairs", "lengths", "sequence"]
    return pa.RecordBatch.from_arrays([pa.array([v], t) for v, t in zip(row, types, strict=True)], names)


def write_tokens(docs: DataFrame, path: str, tokenizer_file: str, end: int = END_OF_DOCUMENT, key: str = "doc_id", text: str = "text",
                 by_words: bool = False, shard_tokens: int = SHARD_TOKENS) -> None:
    """Encode whole texts and write them to a new token table at ``path``, in ascending order of their keys.

    Every document ends with the id ``end``; a null or empty text has no other.  Null keys come
    first, and rows of one key follow each other by text.  ``by_words``: see :class:`Encoder`.
    The tokenizer's file (a few MB) is read here and sent along, so executors need no copy.  A task
    holds one shard at a time: ``shard_tokens`` ids, and what its last batch of texts adds.
    """
    with open(tokenizer_file, encoding="utf-8") as f:
        definition = f.read()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(definition, by_words)
        part, shard = TaskContext.get().partitionId(), 0
        keys, sizes, ids, held = [], [], [], 0
        for batch in by_size(batches, most=ENCODE_BYTES):
            tokens, counts = encode(batch.column("text"))
            tokens = np.insert(tokens, np.cumsum(counts), end)
            keys += batch.column("key").to_pylist()
            sizes.append(counts + 1)
            ids.append(tokens)
            held += len(tokens)
            if held >= shard_tokens:
                yield _shard(part, shard, keys, np.concatenate(sizes), np.concatenate(ids))
                keys, sizes, ids, held, shard = [], [], [], 0, shard + 1
        if held:
            yield _shard(part, shard, keys, np.concatenate(sizes), np.concatenate(ids))

    ordered = docs.select(F.col(f"`{key}`").cast("long").alias("key"), F.col(f"`{text}`").cast("string").alias("text")).repartitionByRange("key")
    map_batches(ordered.sortWithinPartitions("key", "text"), run, SHARDS).write.parquet(path)


def shard_starts(shards: DataFrame) -> DataFrame:
    """part, shard and start: how many ids all shards before it hold.

    Reads the shards' sizes alone.  One window runs over all parts, one row for each file.
    """
    parts = shards.groupBy("part").agg(F.sum("n_tokens").alias("total"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select("part", F.coalesce(F.sum("total").over(before), F.lit(0)).alias("part_start"))
    before = Window.partitionBy("part").orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    within = shards.select("part", "shard", F.coalesce(F.sum("n_tokens").over(before), F.lit(0)).alias("shard_start"))
    return within.join(parts, "part").select("part", "shard", (F.col("part_start") + F.col("shard_start")).alias("start"))


def read_tokens(spark: SparkSession, path: str, first: int = 0, last: int | None = None) -> DataFrame:
    """The documents of a token table: key, start, n_tokens and ids (32 bits each, little-endian).

    ``start`` counts the ids of all documents before.  ``first`` and ``last`` limit the result to
    the ids from one position up to another: a document partly in range comes with that part of
    its ids, and only what covers the range is read and expanded.
    """
    shards = spark.read.schema(SHARDS).parquet(path)
    starts = shard_starts(shards)
    if first or last is not None:
        end = F.col("start") + F.col("n_tokens")
        starts = starts.join(shards.select("part", "shard", "n_tokens"), ["part", "shard"]).filter((end > first) & (F.col("start") < (end if last is None else last)))
        parts = starts.agg(F.min("part"), F.max("part")).first()
        starts = starts.drop("n_tokens")
        shards = shards.filter(F.col("part").between(*parts))  # known to the scan, which skips other files
    shards = shards.join(starts, ["part", "shard"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                s = {name: batch.column(name)[i].as_py() for name in batch.schema.names}
                low, high = max(0, first - s["start"]), s["n_tokens"] if last is None else min(s["n_tokens"], last - s["start"])
                ends = np.array(s["ends"], np.int64)
                begins = np.concatenate([[0], ends[:-1]])
                inside = (ends > low) & (begins < high)
                a, b = np.maximum(begins[inside], low), np.minimum(ends[inside], high)
                ids = ids_between(s, low, high).astype("<u4")
                keys = batch.column("keys")[i].values.filter(pa.array(inside))
                yield pa.RecordBatch.from_arrays([keys, pa.array(s["start"] + a), pa.array(b - a), pa.array([ids[x - low:y - low].tobytes() for x, y in zip(a, b, strict=True)], pa.binary())],
                                                 ["key", "start", "n_tokens", "ids"])

    return map_batches(shards, run, "key long, start long, n_tokens long, ids binary")


def ids_between(shard: dict, first: int, last: int) -> np.ndarray:
    """The ids of a shard from position ``first`` up to ``last``, expanding only what covers them."""
    width, base = shard["width"], shard["base"]
    lengths = np.frombuffer(shard["lengths"], np.uint32).astype(np.int64)
    sequence = unpacked(shard["sequence"], width, 0, len(shard["sequence"]) * 8 // width)
    pairs = unpacked(shard["pairs"], width, 0, 2 * len(lengths)).reshape(-1, 2)
    if first == 0 and last == shard["n_tokens"]:
        return expand(sequence, pairs, base)
    ends = np.cumsum(np.where(sequence >= base, np.append(lengths, 1)[np.maximum(sequence - base, -1)], 1))
    a, b = np.searchsorted(ends, [first, last - 1], side="right")
    skip = first - (int(ends[a - 1]) if a else 0)
    return expand(sequence[a:b + 1], pairs, base)[skip:skip + last - first]


def encoded_documents(spark: SparkSession, sf_dir: str, tokenizer_file: str | None = None) -> DataFrame:
    """Position, length and checksum of each document's ids, as read back from the files written for them."""
    path = scratch_path(spark, "token-files")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    write_tokens(docs, path, tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), by_words=True)
    return read_tokens(spark, path).select(F.col("key").alias("doc_id"), "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
