"""Reading only the files of a topic that can hold records newer than a load's mark.

Marks compare with the ingestion time inside the payloads, of which a file tells nothing from
outside.  So every file is parsed once when it appears, and its greatest ingestion time is
kept; later loads leave files with nothing newer than their mark closed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillflow.operators.parse import payload
from tillflow.schemas import INGESTION_ONLY, MESSAGE, TOPIC_TABLES
from tillflow.sources.sinks import batch_append
from tillflow.sources.topics import read_or_empty, table_path

# A rewritten file has another size or time, and counts as a new one.
FILE = ["file", "size", "modified"]
INDEX_DDL = "file string, size bigint, modified timestamp, newest timestamp"


def _files(spark: SparkSession, path: str) -> DataFrame:
    """Every data file below ``path``, with the path to read it by; no content is read."""
    found = spark.read.format("binaryFile").option("pathGlobFilter", "*.parquet").option("recursiveFileLookup", "true").load(path)
    meta = F.col("_metadata")
    return found.select("path", meta["file_path"].alias("file"), meta["file_size"].alias("size"), meta["file_modification_time"].alias("modified"))


def _read(spark: SparkSession, files: DataFrame) -> DataFrame:
    """The records of some files.  Their names pass through the driver, as those of every table that Spark reads."""
    paths = [r.path for r in files.select("path").collect()]
    return spark.read.schema(MESSAGE).parquet(*paths) if paths else spark.createDataFrame([], MESSAGE)


def update_index(spark: SparkSession, path: str, index: str) -> DataFrame:
    """Add files that the index doesn't know yet; returns all files with their greatest ingestion time."""
    files = _files(spark, path)
    new = files.join(read_or_empty(spark, index, INDEX_DDL), FILE, "left_anti")
    if not new.isEmpty():
        times = _read(spark, new).select("_metadata.file_path", payload("value", INGESTION_ONLY)["ingestion_time"].alias("time"))
        newest = times.groupBy(F.col("file_path").alias("file")).agg(F.max("time").alias("newest"))
        batch_append(new.join(newest, "file", "left").select(*FILE, "newest"), index)
    # An interrupted append leaves nothing; two loads at once may both add a file, to the same effect.
    return files.join(read_or_empty(spark, index, INDEX_DDL).dropDuplicates(FILE), FILE)


def records_since(spark: SparkSession, root: str, topic: str, mark: Column | None, index: str) -> DataFrame:
    """The records of the topic's files that hold any newer than the mark; of all files without a mark.

    A file may hold older records too, so the load still compares every record with its mark.
    """
    files = update_index(spark, table_path(root, TOPIC_TABLES[topic]), index)
    return _read(spark, files if mark is None else files.filter(F.col("newest") > mark))
