"""Pack many small records into few binary values, so that shuffles move rows of a good size."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tillflow.llm.arrow import map_batches
from tillflow.llm.tokens import mix


def planes(x: np.ndarray) -> bytes:
    """Differences of whole numbers, all first bytes before all second ones, so that they compress."""
    return np.ascontiguousarray(np.diff(x, prepend=x.dtype.type(0)).view(np.uint8).reshape(len(x), -1).T).tobytes()


def from_planes(data: bytes, kind: type) -> np.ndarray:
    width = np.dtype(kind).itemsize
    return np.cumsum(np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(width, -1).T).view(kind).ravel(), dtype=kind)


def runs_of_equal(order: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where runs of equal values start and end."""
    if not len(order):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    starts = np.flatnonzero(np.append(True, order[1:] != order[:-1]))
    return starts, np.append(starts[1:], len(order))


def binaries(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
    """Consecutive slices of ``data`` as binary values."""
    width = data.dtype.itemsize * (data.shape[1] if data.ndim > 1 else 1)
    offsets = (np.append(starts, ends[-1] if len(ends) else 0) * width).astype(np.int32)
    return pa.Array.from_buffers(pa.binary(), len(starts), [None, pa.py_buffer(offsets), pa.py_buffer(np.ascontiguousarray(data))])


def post_to_nodes(nodes: np.ndarray, values: np.ndarray, buckets: int) -> pa.RecordBatch:
    """Values for nodes, packed in one row for each bucket of nodes: bucket, nodes, values."""
    bucket = (mix(nodes.astype(np.uint64)) % np.uint64(buckets)).astype(np.int32)
    order = np.lexsort((nodes, bucket))
    nodes, values, bucket = nodes[order], values[order], bucket[order]
    first, last = runs_of_equal(bucket)
    return pa.RecordBatch.from_arrays([pa.array(bucket[first]), pa.array([planes(nodes[a:b]) for a, b in zip(first, last, strict=True)], pa.binary()),
                                       binaries(values, first, last)], ["bucket", "nodes", "values"])


POSTED = "bucket int, nodes binary, values binary"


def by_node(posted: DataFrame, buckets: int, kind: str, width: int = 1) -> DataFrame:
    """One row for each node: node and values, all that ``post_to_nodes`` sent it, of ``width`` numbers each."""

    def collect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts: dict[int, list[tuple[np.ndarray, np.ndarray]]] = {}
        for batch in batches:
            for bucket, nodes, values in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                parts.setdefault(bucket, []).append((from_planes(nodes, np.int64), np.frombuffer(values, kind).reshape(-1, width)))
        while parts:
            part = parts.popitem()[1]
            nodes, values = (np.concatenate([p[k] for p in part]) for k in (0, 1))
            order = np.argsort(nodes, kind="stable")
            nodes, values = nodes[order], values[order]
            first, last = runs_of_equal(nodes)
            yield pa.RecordBatch.from_arrays([pa.array(nodes[first]), binaries(values, first, last)], ["node", "values"])

    return map_batches(posted.repartition(buckets, "bucket"), collect, "node long, values binary")
