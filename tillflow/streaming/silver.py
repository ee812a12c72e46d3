"""Silver streams: validated sales and expenses, the region table and the raw change log.

Sales and expenses are classified once per micro-batch and both outputs are
written from that one classification (``foreachBatch``).  Each batch lands in
``batch_id=<n>`` folders; a replay writes only those that were not finished, so a
restart adds no row twice, neither to the tables nor to the streams that read them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillflow.operators import facts, quality
from tillflow.operators.dedup import latest_per_key
from tillflow.operators.parse import flatten_cdc, parse_regions
from tillflow.schemas import RECORD_KEY
from tillflow.sources.topics import read_or_empty, stream_path
from tillflow.streaming.runner import batch_sink, batch_written, file_sink, make_folder, overwrite_batch

SALES_DEDUP_DELAY = "10 minutes"


def distinct_records_stream(messages: DataFrame) -> DataFrame:
    """Drop replayed copies of a record, however late they or the record arrive.

    The state keeps the key of every record (topic, partition, offset), so that
    no record is ever dropped for its age.
    """
    return messages.dropDuplicates(RECORD_KEY)


def _write_split(clean_path: str, quarantine_path: str, clean_partition_by: tuple[str, ...] = (),
                 spread_by: tuple[str, ...] = ()):
    """Write the clean and quarantined rows of one classified micro-batch.

    Clean rows are range-partitioned on (partition columns, ``spread_by``)
    first: each table partition is then written by one or a few tasks (few
    files), while a partition too big for one task still spreads over several.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            if batch.isEmpty():
                # Watermark-only batches carry no rows; nothing to write.
                return
            good, bad = quality.split(batch)
            if clean_partition_by:
                good = good.repartitionByRange(*[F.col(c) for c in (*clean_partition_by, *spread_by)])
            if not batch_written(batch.sparkSession, clean_path, batch_id):
                overwrite_batch(good, clean_path, batch_id, clean_partition_by)
            if not batch_written(batch.sparkSession, quarantine_path, batch_id):
                overwrite_batch(bad, quarantine_path, batch_id)
        finally:
            batch.unpersist()
    return write


def sales_build(messages: DataFrame, clean_path: str, quarantine_path: str, checkpoint: str,
                dedup_delay: str = SALES_DEDUP_DELAY):
    """Stream writer for clean sales (partitioned by event_date) and their quarantine.

    Sales are deduplicated on sales_id under an event-time watermark of
    ``dedup_delay``: rows older than the watermark are dropped as late, and an
    id seen before is never emitted again.
    """
    classified = facts.classified_sales(messages, watermark=dedup_delay)
    return batch_sink(classified, _write_split(clean_path, quarantine_path, ("event_date",), ("sales_id",)),
                      checkpoint)


def expenses_build(messages: DataFrame, clean_path: str, quarantine_path: str, checkpoint: str):
    """Stream writer for clean expenses (partitioned by event_date) and their quarantine."""
    classified = facts.classified_expenses(distinct_records_stream(messages), distinct=False)
    return batch_sink(classified, _write_split(clean_path, quarantine_path, ("event_date",), ("expense_id",)),
                      checkpoint)


def latest_snapshot(spark: SparkSession, table: str, schema_ddl: str,
                    before_batch: int | None = None) -> DataFrame:
    """Rows of the newest ``batch_id=<n>`` snapshot of a table (n < before_batch).

    An absent table reads as empty.
    """
    snaps = read_or_empty(spark, table, f"{schema_ddl}, batch_id bigint")
    if before_batch is not None:
        snaps = snaps.filter(F.col("batch_id") < before_batch)
    newest = snaps.agg(F.max("batch_id").alias("batch_id"))
    return snaps.join(newest, "batch_id").drop("batch_id")


REGION_SNAPSHOT_DDL = ("region_id int, region_name string, event_time timestamp, "
                       "ingestion_time timestamp, timestamp timestamp")


def regions_build(spark: SparkSession, messages: DataFrame, table: str, checkpoint: str):
    """Stream writer keeping the region table: the latest name per region id.

    Each batch writes a full snapshot (previous snapshot plus the batch, latest
    per id) to ``batch_id=<n>``; a replay rewrites the same snapshot.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        rows = (parse_regions(batch).filter(F.col("region_id").isNotNull())
                .select("region_id", "region_name", "event_time", "ingestion_time", "timestamp"))
        prev = latest_snapshot(spark, table, REGION_SNAPSHOT_DDL, before_batch=batch_id)
        snap = latest_per_key(prev.unionByName(rows), ["region_id"],
                              ["event_time", "ingestion_time", "timestamp"])
        overwrite_batch(snap.coalesce(1), table, batch_id)
    return batch_sink(messages, write, checkpoint)


def read_regions(spark: SparkSession, table: str) -> DataFrame:
    """The current region table (region_id, region_name)."""
    return latest_snapshot(spark, table, REGION_SNAPSHOT_DDL).select("region_id", "region_name")


def cdc_flatten(messages: DataFrame, path: str, checkpoint: str):
    """Stream writer appending flattened employee changes to the raw change log."""
    flat = flatten_cdc(distinct_records_stream(messages), keep_payload=True)
    return file_sink(flat, path, checkpoint)


def read_batches(spark: SparkSession, path: str, schema_ddl: str) -> DataFrame:
    """Batch read of a table written in ``batch_id=<n>`` folders; no rows before the first batch."""
    return read_or_empty(spark, path, schema_ddl)


def stream_batches(spark: SparkSession, path: str, schema_ddl: str) -> DataFrame:
    """Stream read of a table written in ``batch_id=<n>`` folders (new batches only)."""
    make_folder(spark, path)
    return spark.readStream.schema(schema_ddl).parquet(stream_path(path))
