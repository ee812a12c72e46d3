"""Add columns computed by numpy to a DataFrame, batch by batch, without moving rows."""

from __future__ import annotations

import shutil
import tempfile
from collections.abc import Callable, Iterator, Sequence
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillflow.llm.tokens import by_size
from tillflow.session import checkpoint_root

BROADCAST_ROWS = 1_000_000
BUCKET_BYTES = 128 << 20
_package = Path(__file__).resolve().parents[1]
_shipped: set[str] = set()


def map_batches(df: DataFrame, run: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]],
                schema: T.StructType | str) -> DataFrame:
    """``df.mapInArrow``, after sending this package to the executors, where it need not be installed."""
    context = df.sparkSession.sparkContext
    if context.applicationId not in _shipped:
        archive = shutil.make_archive(f"{tempfile.mkdtemp(prefix='package-')}/{_package.name}", "zip", _package.parent, _package.name)
        context.addPyFile(archive)
        _shipped.add(context.applicationId)
    return df.mapInArrow(run, schema)


def with_computed(df: DataFrame, fields: str, compute: Callable[[pa.Array], Sequence[pa.Array]],
                  text: str = "text", keep: Sequence[str] | None = None) -> DataFrame:
    """``df`` with the columns of ``fields`` (a DDL schema) that ``compute`` returns for the texts.

    ``keep`` names the columns to carry along (all, by default); a carried column that has
    the name of a new one is replaced.  Only these and the text leave the JVM.
    """
    new = T.StructType.fromDDL(fields)
    kept = [c for c in (df.columns if keep is None else keep) if c not in new.names]
    position = len(kept)
    last = "text"
    while last in kept:
        last += "_"
    source = df.select(*[F.col(f"`{c}`") for c in kept], F.col(f"`{text}`").cast("string").alias(last))
    schema = T.StructType([source.schema[i] for i in range(position)] + new.fields)
    names = schema.names

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in by_size(batches, position):
            columns = [batch.column(i) for i in range(position)]
            yield pa.RecordBatch.from_arrays(columns + list(compute(batch.column(position))), names)

    return map_batches(source, run, schema)


def saved(df: DataFrame) -> DataFrame:
    """``df`` written to the shared checkpoint folder, so that lost executors cost no earlier step."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint()


def drawn(df: DataFrame, most: int, rows: int, *by: str | Column) -> DataFrame:
    """About ``most`` of the ``rows`` rows of ``df``, or all if it has no more, chosen by a hash of ``by``."""
    steps = 10**18  # fine enough for any table: a share never rounds down to nothing
    return df if rows <= most else df.filter(F.pmod(F.xxhash64(*by), F.lit(steps)) < most * steps // rows)


def buckets_for(df: DataFrame, size: int) -> int:
    """Buckets for work on ``size`` bytes of texts: at most 128 MB of them each, and no fewer than the session's shuffle partitions."""
    return max(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), -(-size // BUCKET_BYTES))


def small_enough(df: DataFrame, most: int = BROADCAST_ROWS) -> DataFrame:
    """``df`` marked for broadcasting if it has at most ``most`` rows; else as it is, so Spark shuffles it."""
    return F.broadcast(df) if df.count() <= most else df


def groups(batches: Iterator[pa.RecordBatch], keys: int) -> Iterator[pa.RecordBatch]:
    """Split a partition sorted by its first ``keys`` columns, whole numbers, into one batch per key."""
    rest: list[pa.RecordBatch] = []
    last = None
    for batch in batches:
        if not batch.num_rows:
            continue
        values = np.stack([batch.column(i).to_numpy(zero_copy_only=False) for i in range(keys)])
        cuts = (np.flatnonzero((values[:, 1:] != values[:, :-1]).any(axis=0)) + 1).tolist()
        if rest and last != values[:, 0].tolist():
            yield pa.concat_batches(rest)
            rest = []
        for start, end in zip([0, *cuts], [*cuts, batch.num_rows], strict=True):
            piece = batch.slice(start, end - start)
            if end < batch.num_rows:
                yield pa.concat_batches([*rest, piece]) if rest else piece
                rest = []
            else:
                rest.append(piece)
        last = values[:, -1].tolist()
    if rest:
        yield pa.concat_batches(rest)
