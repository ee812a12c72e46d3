"""Which broker offsets have landed, as unbroken ranges.

A partition's offsets count up, so what has landed is a few ranges, however many records there
are.  They serve as the record of what has landed and show where records are missing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillflow.schemas import RECORD_KEY

PARTITION = ["topic", "partition"]
RANGES_DDL = ("topic string, partition int, first_offset bigint, last_offset bigint, "
              "first_broker_time timestamp, last_broker_time timestamp")
BLOCK = 1 << 20

_ENDS = [F.min, F.max, F.min, F.max]
_NAMES = ["first_offset", "last_offset", "first_broker_time", "last_broker_time"]


def _runs(rows: DataFrame, by: list[str], sources: list[str]) -> DataFrame:
    return rows.groupBy(*by).agg(*[f(c).alias(n) for f, c, n in zip(_ENDS, sources, _NAMES, strict=True)]).select(*PARTITION, *_NAMES)


def merge_ranges(ranges: DataFrame) -> DataFrame:
    """Ranges that touch or overlap as one, in any order of arrival.  The window sees ranges, not records."""
    before = Window.partitionBy(*PARTITION).orderBy("first_offset", "last_offset").rowsBetween(Window.unboundedPreceding, -1)
    opens = F.coalesce(F.col("first_offset") > F.max("last_offset").over(before) + 1, F.lit(True)).cast("int")
    so_far = Window.partitionBy(*PARTITION).orderBy("first_offset", "last_offset").rowsBetween(Window.unboundedPreceding, 0)
    numbered = ranges.withColumn("_opens", opens).withColumn("_run", F.sum("_opens").over(so_far))
    return _runs(numbered, [*PARTITION, "_run"], _NAMES)


def offset_ranges(records: DataFrame) -> DataFrame:
    """The unbroken ranges of the records' offsets.

    Ranges are first found within blocks of offsets, so that a large partition is dealt to many
    tasks, and then merged.
    """
    offsets = records.select(*RECORD_KEY, "timestamp").distinct().withColumn("_block", F.expr(f"offset div {BLOCK}"))
    place = F.row_number().over(Window.partitionBy(*PARTITION, "_block").orderBy("offset"))
    in_blocks = offsets.dropDuplicates(RECORD_KEY).withColumn("_run", F.col("offset") - place)
    return merge_ranges(_runs(in_blocks, [*PARTITION, "_block", "_run"], ["offset", "offset", "timestamp", "timestamp"]))


def not_landed(records: DataFrame, ranges: DataFrame) -> DataFrame:
    """Records whose offset lies in none of the ranges."""
    known = ranges.select(*[F.col(c).alias(f"_{c}") for c in (*PARTITION, "first_offset", "last_offset")])
    inside = ((F.col("topic") == F.col("_topic")) & (F.col("partition") == F.col("_partition"))
              & F.col("offset").between(F.col("_first_offset"), F.col("_last_offset")))
    return records.join(known, inside, "left_anti")


def with_gaps(ranges: DataFrame) -> DataFrame:
    """Ranges with their number of records and of offsets missing between each and the one before."""
    before = F.lag("last_offset").over(Window.partitionBy(*PARTITION).orderBy("first_offset"))
    return ranges.select(*PARTITION, "first_offset", "last_offset", (F.col("last_offset") - F.col("first_offset") + 1).alias("record_count"),
                         F.coalesce(F.col("first_offset") - before - 1, F.lit(0)).alias("missing_before"), "first_broker_time", "last_broker_time")
