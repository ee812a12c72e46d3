"""Reading broker records, in batch or as a stream, and landing them raw."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillflow.schemas import MESSAGE, TOPIC_TABLES


def table_path(root: str, name: str) -> str:
    """Location of table ``name`` stored as ``<root>/<name>.parquet``."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Batch scan of one table; Catalyst prunes columns and pushes filters."""
    return spark.read.parquet(table_path(root, name))


def read_topic(spark: SparkSession, root: str, topic: str, partitions: int | None = None) -> DataFrame:
    """Batch scan of the records of ``topic`` ('sales', 'expenses', ...).

    ``partitions`` deals the records to so many tasks first, for a table that
    comes in a few files too large to parse in one task each.
    """
    df = read_table(spark, root, TOPIC_TABLES[topic])
    return df.repartition(partitions) if partitions else df


def read_or_empty(spark: SparkSession, path: str, schema: str | T.StructType) -> DataFrame:
    """Batch read of a table; one that no job has written yet has no rows."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as exc:
        if exc.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def topic_exists(spark: SparkSession, root: str, topic: str) -> bool:
    """Whether the table of ``topic`` can be read."""
    try:
        read_table(spark, root, TOPIC_TABLES[topic])
    except AnalysisException as exc:
        if "PATH_NOT_FOUND" not in str(exc):
            raise
        return False
    return True


def stream_path(path: str) -> str:
    """A path a file stream source accepts for a single file or a folder.

    File streams list a folder; a path naming one file is turned into a glob
    that matches exactly that file.
    """
    path = path.rstrip("/")
    if path.endswith(".parquet") or path.endswith(".json"):
        return f"{path[:-1]}[{path[-1]}]"
    return path


def stream_topic(spark: SparkSession, root: str, topic: str,
                 max_files_per_trigger: int | None = None, partitions: int | None = None) -> DataFrame:
    """Stream the records of ``topic`` from the earliest one.

    The topic table stands in for a broker topic: it has the same envelope as a
    Kafka source (key, value, topic, partition, offset, timestamp).  Records are
    parsed where they are read; ``partitions`` deals each micro-batch to so many
    tasks first, for a topic that comes in a few large files.
    """
    reader = spark.readStream.schema(MESSAGE)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    stream = reader.parquet(stream_path(table_path(root, TOPIC_TABLES[topic])))
    return stream.repartition(partitions) if partitions else stream


def kafka_topic_stream(spark: SparkSession, servers: str, topic: str,
                       options: dict[str, str] | None = None) -> DataFrame:
    """Stream a real broker topic from its earliest offset.

    Lost offsets (retention ran out) do not fail the job.  Needs the Kafka
    connector on the class path.
    """
    reader = (spark.readStream.format("kafka")
              .option("kafka.bootstrap.servers", servers)
              .option("subscribe", topic)
              .option("startingOffsets", "earliest")
              .option("failOnDataLoss", "false"))
    for key, value in (options or {}).items():
        reader = reader.option(key, value)
    return reader.load()


def distinct_records(messages: DataFrame) -> DataFrame:
    """One row per broker record.

    A replayed delivery is an exact copy of the record (same topic, partition
    and offset, same bytes), so whole-row ``distinct`` removes it; unlike a
    keyed ``dropDuplicates`` it plans as a hash aggregate with map-side
    combining, whatever the column types.  Apply it after projecting the
    columns a job needs, so that less data is shuffled.
    """
    return messages.distinct()


def raw_envelope(messages: DataFrame, now: Column | None = None) -> DataFrame:
    """Decode key and value as UTF-8 text and stamp the landing time."""
    return messages.select(
        F.col("key").cast("string").alias("key"),
        F.col("value").cast("string").alias("value"),
        "topic", "partition", "offset", "timestamp",
        (now if now is not None else F.current_timestamp()).alias("ingestion_ts"),
    )
