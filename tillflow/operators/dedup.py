"""Per-key selection: latest or earliest row per key, and key deduplication.

These are written as grouped ``max_by`` / ``min_by`` aggregates rather than a
ranking window: Spark combines them map-side before the shuffle, so a key that
holds a large share of the rows is reduced in every task instead of being
sorted in a single one.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _order_struct(order_by: Sequence[str | Column], nulls_last_for_min: bool) -> Column:
    parts: list[Column] = []
    for i, c in enumerate(order_by):
        col = F.col(c) if isinstance(c, str) else c
        if nulls_last_for_min:
            # (is null, value): null values sort after every real value.
            parts.append(col.isNull().alias(f"_n{i}"))
        parts.append(col.alias(f"_o{i}"))
    return F.struct(*parts)


def latest_per_key(df: DataFrame, keys: Sequence[str], order_by: Sequence[str | Column]) -> DataFrame:
    """The row with the greatest ``order_by`` tuple per key (nulls count as oldest).

    Remaining ties are broken arbitrarily.
    """
    row = F.struct(*[F.col(c) for c in df.columns])
    return (df.groupBy(*keys)
            .agg(F.max_by(row, _order_struct(order_by, False)).alias("_row"))
            .select("_row.*"))


def earliest_per_key(df: DataFrame, keys: Sequence[str], order_by: Sequence[str | Column]) -> DataFrame:
    """The row with the smallest ``order_by`` tuple per key (nulls count as latest)."""
    row = F.struct(*[F.col(c) for c in df.columns])
    return (df.groupBy(*keys)
            .agg(F.min_by(row, _order_struct(order_by, True)).alias("_row"))
            .select("_row.*"))


def dedup_by_key(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """An arbitrary row per key; all-null keys form one group."""
    return df.dropDuplicates(list(keys))
