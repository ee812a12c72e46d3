"""Near-duplicate documents by an inverted join of MinHash signatures.

Documents are posted under each coordinate of their signature together with its value.  Two
documents that agree in at least 12 of 32 coordinates are compared on their full shingle sets;
such a pair must agree in one of the first 21, so only those are posted, and a pair is counted
under the first of them only.  At the lowest similarity that links, 0.75, a pair agrees in fewer
than 12 coordinates about three times in a million.

Equal sets are one document here.  A first round compares every document with one other of its
postings; the second compares only what is not yet connected.  Long postings are dealt to tasks
as pairs of blocks, so no task holds more than two blocks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillflow.llm.arrow import groups, map_batches, saved, small_enough, with_computed
from tillflow.llm.components import components
from tillflow.llm.tokens import mix, shingles, words

SHINGLE_WORDS = 5
SIMILARITY = 75
COORDINATES = 32
MATCHES = 12
POSTED = COORDINATES - MATCHES + 1
BLOCK_ROWS = 2_000

_FACTORS = mix(np.arange(1, COORDINATES + 1, dtype=np.uint64)) | np.uint64(1)
_OWNER = np.uint64(48)


def shingle_sets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The distinct shingles of each text, sorted, as 48-bit hashes; and the index of each text's first."""
    runs, at = shingles(*words(texts), SHINGLE_WORDS)
    owner = np.repeat(np.arange(len(texts), dtype=np.uint64), np.diff(at))
    ranked = np.sort((runs >> np.uint64(16)) | (owner << _OWNER))
    new = np.ones(len(ranked), bool)
    new[1:] = ranked[1:] != ranked[:-1]
    ranked = ranked[new]
    first = np.searchsorted(ranked >> _OWNER, np.arange(len(texts) + 1, dtype=np.uint64))
    return ranked & np.uint64((1 << 48) - 1), first


def _signatures(texts: pa.Array) -> list[pa.Array]:
    """n_shingles, two sums that identify the set, and the signature."""
    values, first = shingle_sets(texts)
    counts = np.diff(first)
    full = np.flatnonzero(counts)
    sums, signature = np.zeros((2, len(texts)), np.int64), np.zeros((len(texts), COORDINATES), np.int32)
    if len(full):
        at = first[:-1][full]
        for k, spread in enumerate((mix(values), values * values)):
            sums[k, full] = np.add.reduceat(spread, at).view(np.int64)
        for k, factor in enumerate(_FACTORS):
            signature[full, k] = (np.minimum.reduceat(values * factor, at) >> np.uint64(32)).astype(np.uint32).view(np.int32)
    flat = pa.ListArray.from_arrays(pa.array(np.arange(len(texts) + 1, dtype=np.int32) * COORDINATES), pa.array(signature.ravel()))
    return [pa.array(counts.astype(np.int64)), pa.array(sums[0]), pa.array(sums[1]), flat]


def _packed(texts: pa.Array) -> list[pa.Array]:
    """Each set in six bytes an element."""
    values, first = shingle_sets(texts)
    data = np.ascontiguousarray(values.view(np.uint8).reshape(-1, 8)[:, :6])
    return [pa.Array.from_buffers(pa.binary(), len(texts), [None, pa.py_buffer((first * 6).astype(np.int32)), pa.py_buffer(data)])]


def _unpacked(packed: bytes) -> np.ndarray:
    out = np.zeros((len(packed) // 6, 8), np.uint8)
    out[:, :6] = np.frombuffer(packed, np.uint8).reshape(-1, 6)
    return out.view(np.uint64).ravel()


def _alike(one: np.ndarray, others: list[np.ndarray], similarity: int) -> np.ndarray:
    """Which of the other sets reach the similarity, in percent of the union."""
    sizes = np.array([len(o) for o in others])
    joined = np.concatenate(others)
    same = one[np.minimum(np.searchsorted(one, joined), len(one) - 1)] == joined
    shared = np.add.reduceat(same.astype(np.int64), np.concatenate([[0], np.cumsum(sizes)[:-1]]))
    return 100 * shared >= similarity * (len(one) + sizes - shared)


def _candidates(signature: np.ndarray, component: np.ndarray, block: np.ndarray, coordinate: int, across: bool) -> Iterator[tuple[int, np.ndarray]]:
    """For each row the later rows to compare it with, counted under this coordinate first."""
    for i in range(len(signature) - 1):
        later = np.flatnonzero((component[i + 1:] != component[i]) & ((block[i + 1:] != block[i]) | (not across))) + i + 1
        if len(later):
            equal = signature[later] == signature[i]
            later = later[(equal.sum(axis=1) >= MATCHES) & ~equal[:, :coordinate].any(axis=1)]
            if len(later):
                yield i, later


def _columns(group: pa.RecordBatch) -> tuple[int, bool, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """coordinate, whether two blocks meet, documents, components, blocks and signatures of a posting."""
    coordinate, _, low, high = (group.column(i)[0].as_py() for i in range(4))
    node, component, block = (group.column(i).to_numpy() for i in (4, 5, 6))
    return coordinate, low != high, node, component, block, group.column(7).flatten().to_numpy().reshape(-1, COORDINATES)


_KEY = ["coordinate", "value", "low", "high"]


def _promising(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The rows of each posting that have something to be compared with."""
    for group in groups(batches, 4):
        coordinate, across, _, component, block, signature = _columns(group)
        wanted = np.zeros(group.num_rows, bool)
        for i, later in _candidates(signature, component, block, coordinate, across):
            wanted[i] = True
            wanted[later] = True
        if wanted.any():
            yield group.filter(pa.array(wanted))


def link_sets(sets: DataFrame, docs: DataFrame, key: str, text: str, similarity: int) -> DataFrame:
    """Edges ``a``, ``b`` that connect all sets which a chain of links connects.

    ``sets`` has node, a document for each different set, and signature.
    """
    postings = sets.select("node", F.posexplode(F.slice("signature", 1, POSTED)).alias("coordinate", "value"))
    shared = postings.groupBy("coordinate", "value").agg(F.count("node").alias("rows"), F.min("node").alias("pivot")).filter("rows > 1")
    members = postings.join(shared, ["coordinate", "value"]).transform(saved)

    def full_sets(nodes: DataFrame) -> DataFrame:
        wanted = small_enough(nodes.distinct().transform(saved))
        chosen = docs.select(F.col(key).cast("long").alias("node"), F.col(text).alias("text"))
        return with_computed(chosen.join(wanted, "node", "left_semi"), "shingles binary", _packed, keep=["node"])

    # First round: each document and the one it meets most often as the first of a posting.
    stars = members.filter("node != pivot").groupBy("node", "pivot").count().groupBy("node").agg(F.max_by("pivot", F.struct("count", -F.col("pivot"))).alias("pivot"))
    other = sets.select(F.col("node").alias("pivot"), F.col("signature").alias("pivot_signature"))
    agree = F.aggregate(F.zip_with("signature", "pivot_signature", lambda a, b: (a == b).cast("int")), F.lit(0), lambda x, y: x + y)
    stars = stars.join(sets, "node").join(other, "pivot").filter(agree >= MATCHES).select("node", "pivot").transform(saved)
    found = full_sets(stars.select("node").union(stars.select("pivot"))).transform(saved)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pairs = zip(batch.column(2), batch.column(3), strict=True)
            yield batch.select([0, 1]).filter(pa.array([bool(_alike(_unpacked(a.as_py()), [_unpacked(b.as_py())], similarity)[0]) for a, b in pairs], pa.bool_()))

    pairs = stars.join(found, "node").join(found.select(F.col("node").alias("pivot"), F.col("shingles").alias("pivot_shingles")), "pivot")
    first = map_batches(pairs.select(F.col("node").alias("a"), F.col("pivot").alias("b"), "shingles", "pivot_shingles"), compare, "a long, b long").transform(saved)

    # Second round: postings whose documents are in several components, in blocks.
    known = components(first).transform(saved)
    labelled = members.join(known, "node", "left").withColumn("component", F.coalesce("component", "node"))
    open_postings = labelled.groupBy("coordinate", "value").agg(F.min("component").alias("least"), F.max("component").alias("most")).filter("least < most")
    blocks = F.ceil(F.col("rows") / BLOCK_ROWS).cast("int")
    dealt = (labelled.join(open_postings, ["coordinate", "value"], "left_semi")
             .withColumn("block", F.pmod(F.xxhash64("node"), blocks).cast("int"))
             .withColumn("with", F.explode(F.sequence(F.lit(0), blocks - 1)))
             .select("coordinate", "value", F.least("block", "with").alias("low"), F.greatest("block", "with").alias("high"), "node", "component", "block")
             .join(sets, "node").select(*_KEY, "node", "component", "block", "signature"))
    schema = dealt.schema
    promising = map_batches(dealt.repartition(*_KEY).sortWithinPartitions(*_KEY), _promising, schema).transform(saved)

    def connect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in groups(batches, 4):
            coordinate, across, node, component, block, signature = _columns(group)
            full = [_unpacked(x.as_py()) for x in group.column(8)]
            component = component.copy()
            edges = []
            for i, later in _candidates(signature, component, block, coordinate, across):
                for j in later[_alike(full[i], [full[j] for j in later], similarity)]:
                    if component[i] != component[j]:
                        edges.append((node[i], node[j]))
                        component[component == component[j]] = component[i]
            if edges:
                yield pa.RecordBatch.from_arrays([pa.array([e[k] for e in edges], pa.int64()) for k in (0, 1)], ["a", "b"])

    ready = promising.join(full_sets(promising.select("node")), "node").select(*_KEY, "node", "component", "block", "signature", "shingles")
    second = map_batches(ready.repartition(*_KEY).sortWithinPartitions(*_KEY), connect, "a long, b long")
    return first.union(second)


def near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text", similarity: int = SIMILARITY) -> DataFrame:
    """One row per document: key, n_shingles, component_id (the smallest key it reaches by links) and kept.

    A text shorter than a shingle is one shingle; a null text or one without words has none and
    links with nothing.  Keys are whole numbers; rows with a null key are left out, and rows that
    share a key are expected to be copies.
    """
    signed = with_computed(docs.select(F.col(key).cast("long").alias("node"), F.col(text).alias("text")).filter("node is not null"),
                           "n_shingles long, sum_a long, sum_b long, signature array<int>", _signatures, keep=["node"]).transform(saved)
    same = ["n_shingles", "sum_a", "sum_b"]
    sets = signed.filter("n_shingles > 0").groupBy(*same).agg(F.min(F.struct("node", "signature")).alias("first")).select(*same, "first.*").transform(saved)
    edges = link_sets(sets.select("node", "signature"), docs, key, text, similarity)
    grouped = sets.select(*same, "node").join(components(edges), "node", "left").select(*same, F.coalesce("component", "node").alias("component_id"))
    return (signed.drop("signature").join(grouped, same, "left").withColumn("component_id", F.coalesce("component_id", "node"))
            .select(F.col("node").alias(key), "n_shingles", "component_id", (F.col("component_id") == F.col("node")).alias("kept")))


def near_duplicate_documents(spark, root: str) -> DataFrame:
    """The near-duplicate group of every document."""
    return near_duplicates(spark.read.parquet(f"{root}/documents.parquet"))
