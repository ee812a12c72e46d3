"""Landing broker records in raw (bronze) tables, one stream per topic.

Beside each raw table lies the record of what has landed: unbroken ranges of offsets per
partition.  It stays small however many records there are, and tells copies and late records
apart at any age.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from tillflow.operators.offsets import RANGES_DDL, merge_ranges, not_landed, offset_ranges
from tillflow.schemas import RECORD_KEY
from tillflow.sources.topics import raw_envelope, read_or_empty, stream_topic, topic_exists
from tillflow.streaming.runner import batch_sink, batch_written, overwrite_batch, run_all_available_now
from tillflow.streaming.silver import latest_snapshot

RAW_COLUMNS = ["key", "value", "topic", "partition", "offset", "timestamp", "ingestion_ts"]
RAW_DDL = "key string, value string, topic string, partition int, offset bigint, timestamp timestamp, ingestion_ts timestamp"


def land(messages: DataFrame, path: str, checkpoint: str):
    """Writer that appends decoded records to the raw table at ``path``, each (topic, partition, offset) once.

    A micro-batch adds ``batch_id=<n>`` with the records that no earlier batch landed, then the
    ranges of all that has landed.  A batch that is replayed sees what its first attempt saw.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        known = latest_snapshot(spark, offsets_path(path), RANGES_DDL, before_batch=batch_id)
        if not batch_written(spark, path, batch_id):
            overwrite_batch(not_landed(raw_envelope(batch), known).dropDuplicates(RECORD_KEY).select(*RAW_COLUMNS), path, batch_id)
        landed = spark.read.schema(RAW_DDL).parquet(f"{path}/batch_id={batch_id}")
        overwrite_batch(merge_ranges(known.unionByName(offset_ranges(landed))).coalesce(1), offsets_path(path), batch_id)
    return batch_sink(messages, write, checkpoint)


def offsets_path(path: str) -> str:
    """Where the ranges of a raw table lie."""
    return f"{path}-offsets"


def read_raw(spark: SparkSession, path: str) -> DataFrame:
    """The records of a raw table."""
    return read_or_empty(spark, path, RAW_DDL)


def landed_ranges(spark: SparkSession, path: str) -> DataFrame:
    """The offset ranges that a raw table holds."""
    return latest_snapshot(spark, offsets_path(path), RANGES_DDL)


def land_topics(spark: SparkSession, root: str, raw_root: str, checkpoint_root: str,
                topics: Iterable[str] = ("sales", "expenses", "employees", "regions"),
                timeout_s: float | None = None) -> dict[str, str]:
    """Land every topic in ``<raw_root>/<topic>`` with its own checkpoint.

    All streams run concurrently and are awaited together; a failing topic does
    not stop the others, and the call raises afterwards.  Returns the raw table
    path of each topic.
    """
    writers, paths, missing = {}, {}, []
    for topic in topics:
        if not topic_exists(spark, root, topic):
            missing.append(topic)
            continue
        paths[topic] = f"{raw_root}/{topic}"
        writers[topic] = land(stream_topic(spark, root, topic), paths[topic], f"{checkpoint_root}/{topic}")
    failures = [f"topic not found: {topic}" for topic in missing]
    try:
        run_all_available_now(writers, timeout_s)
    except RuntimeError as exc:
        failures.append(str(exc))
    if failures:
        raise RuntimeError("; ".join(failures))
    return paths
