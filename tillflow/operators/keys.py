"""Surrogate keys that are unique, and stable when a task or a batch is recomputed."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def with_surrogate_key(df: DataFrame, name: str, order_by: Sequence[str],
                       base: Column | int = 0) -> DataFrame:
    """Add a unique bigint ``name`` = base + position in a hash-partitioned sort.

    Rows are hash-partitioned and sorted on ``order_by``, which must identify a
    row; the partition index and the position within it then depend only on
    the data, so a retried task or a replayed batch assigns the same keys.  No
    single-partition window is involved: every partition numbers its own rows.
    Keys are unique but not dense.
    """
    base_col = base if isinstance(base, Column) else F.lit(base).cast("bigint")
    ordered = df.repartition(*[F.col(c) for c in order_by]).sortWithinPartitions(*order_by)
    return ordered.withColumn(name, base_col + F.monotonically_increasing_id())
