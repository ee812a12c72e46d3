"""Batch writers: append, overwrite, replace one partition, insert, compact, re-layout.

Tables are parquet folders.  Spark cannot overwrite a folder it is reading, so
jobs that rewrite a table write the new state to a new location.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def batch_append(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
    """Append rows to a table."""
    w = df.write.mode("append")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)


def batch_overwrite(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
    """Replace a whole table; rerunning with the same rows gives the same table."""
    w = df.write.mode("overwrite")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)


def replace_partition(df: DataFrame, path: str, column: str, value) -> None:
    """Replace the rows of one partition value and keep every other partition.

    ``df`` holds the new rows of that partition (its ``column`` is dropped, the
    folder names it).  An empty ``df`` empties the partition, and a rerun writes
    the same files again, so the job is idempotent.
    """
    rows = df.drop(column) if column in df.columns else df
    rows.write.mode("overwrite").parquet(f"{path}/{column}={value}")


def insert_rows(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Rows shaped to a table's schema: columns matched by name, missing ones null."""
    have = set(df.columns)
    return df.select(*[(F.col(f.name) if f.name in have else F.lit(None)).cast(f.dataType).alias(f.name)
                       for f in schema.fields])


def add_columns(df: DataFrame, columns: Sequence[tuple[str, Column, str]]) -> DataFrame:
    """Add each (name, expression, after) column right after column ``after``.

    Existing rows get the expression's value; every other column keeps its
    position.
    """
    out = df
    order = list(df.columns)
    for name, expr, after in columns:
        out = out.withColumn(name, expr)
        if name in order:
            order.remove(name)
        order.insert(order.index(after) + 1, name)
    return out.select(*order)


def compact(df: DataFrame, path: str, partition_by: str, *cluster_by: str) -> None:
    """Rewrite a table into few large files per partition, clustered by ``cluster_by``.

    End ``cluster_by`` with a column of many values: a partition that holds much
    of one value of the others is then dealt to several tasks.

    Rows are range-partitioned on (partition_by, cluster_by), so each output
    file covers a narrow range of ``cluster_by`` within one partition, and
    sorted within each file; adaptive execution merges small ranges up to its
    advisory size, so a busy partition still gets several files rather than one
    huge task.
    """
    (df.repartitionByRange(partition_by, *cluster_by)
       .sortWithinPartitions(partition_by, *cluster_by)
       .write.mode("overwrite").partitionBy(partition_by).parquet(path))
