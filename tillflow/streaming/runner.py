"""Starting, finishing and checking streaming queries."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tillflow.session import session_conf, stream_partitions


def file_sink(df: DataFrame, path: str, checkpoint: str, partition_by: Sequence[str] = (),
              fmt: str = "parquet", output_mode: str = "append") -> DataStreamWriter:
    """Exactly-once append to a file table; its ``_spark_metadata`` log names the
    committed files, so a restart never exposes a batch twice."""
    w = (df.writeStream.format(fmt).outputMode(output_mode)
         .option("path", path).option("checkpointLocation", checkpoint))
    if partition_by:
        w = w.partitionBy(*partition_by)
    return w


def batch_sink(df: DataFrame, fn: Callable[[DataFrame, int], None], checkpoint: str) -> DataStreamWriter:
    """Run batch logic on every micro-batch (``foreachBatch``)."""
    return (df.writeStream.foreachBatch(fn).option("checkpointLocation", checkpoint)
            .outputMode("append"))


def _partitions(partitions: int | None) -> dict[str, str]:
    spark = SparkSession.getActiveSession()
    n = partitions or (stream_partitions(spark) if spark is not None else None)
    return {"spark.sql.shuffle.partitions": str(n)} if n else {}


def run_available_now(writer: DataStreamWriter, timeout_s: float | None = None,
                      partitions: int | None = None) -> StreamingQuery:
    """Process everything available now, then stop; the checkpoint resumes the next run.

    While it runs, shuffles use ``partitions`` (default: one per core), which a
    new stateful query keeps in its checkpoint.  Raises when the query fails,
    or when it has not finished within ``timeout_s``.
    """
    with session_conf(SparkSession.getActiveSession(), _partitions(partitions)):
        query = writer.trigger(availableNow=True).start()
        finished = query.awaitTermination(timeout_s) if timeout_s else query.awaitTermination()
    if timeout_s and not finished:
        query.stop()
        raise TimeoutError(f"stream {query.id} did not finish within {timeout_s} s")
    if query.exception() is not None:
        raise RuntimeError(f"stream {query.id} failed") from Exception(str(query.exception()))
    return query


def run_all_available_now(writers: dict[str, DataStreamWriter], timeout_s: float | None = None,
                          partitions: int | None = None) -> dict[str, StreamingQuery]:
    """Start every stream, wait for all of them, then raise if any failed.

    One failing stream does not stop the others; the error names every failure.
    """
    if not writers:
        return {}
    with session_conf(SparkSession.getActiveSession(), _partitions(partitions)):
        return _run_all(writers, timeout_s)


def _run_all(writers: dict[str, DataStreamWriter], timeout_s: float | None) -> dict[str, StreamingQuery]:
    queries = {name: w.trigger(availableNow=True).start() for name, w in writers.items()}
    failures = []
    for name, q in queries.items():
        try:
            if timeout_s and not q.awaitTermination(timeout_s):
                q.stop()
                failures.append(f"{name}: did not finish within {timeout_s} s")
            elif not timeout_s:
                q.awaitTermination()
        except Exception as exc:
            failures.append(f"{name}: {exc}")
            continue
        if q.exception() is not None and not any(f.startswith(f"{name}:") for f in failures):
            failures.append(f"{name}: {q.exception()}")
    if failures:
        raise RuntimeError("streams failed: " + "; ".join(failures))
    return queries


def overwrite_batch(df: DataFrame, table: str, batch_id: int, partition_by: Sequence[str] = ()) -> None:
    """Write one micro-batch's rows to ``<table>/batch_id=<n>``, replacing any earlier attempt.

    A replayed batch rewrites the same folder, so the table never holds a batch
    twice; readers see ``batch_id`` as a partition column.
    """
    w = df.write.mode("overwrite")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(f"{table}/batch_id={batch_id}")


def batch_written(spark: SparkSession, table: str, batch_id: int) -> bool:
    """Whether ``<table>/batch_id=<n>`` was written to its end.

    Streams that read the table take a rewritten file for a new one, so a replayed batch
    must leave a finished folder alone.  A table therefore belongs to one checkpoint.
    """
    context = spark.sparkContext
    done = context._jvm.org.apache.hadoop.fs.Path(f"{table}/batch_id={batch_id}/_SUCCESS")
    return done.getFileSystem(context._jsc.hadoopConfiguration()).exists(done)


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a folder unless it exists, so that a stream can start before its first file arrives."""
    context = spark.sparkContext
    folder = context._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(context._jsc.hadoopConfiguration()).mkdirs(folder)


def folders(spark: SparkSession, pattern: str) -> list[str]:
    """The paths of the folders that match a glob pattern; none if nothing matches."""
    context = spark.sparkContext
    path = context._jvm.org.apache.hadoop.fs.Path(pattern)
    found = path.getFileSystem(context._jsc.hadoopConfiguration()).globStatus(path)
    return [f.getPath().toString() for f in found or []]


def move_folder(spark: SparkSession, source: str, target: str) -> None:
    """Rename a folder to a path that does not exist yet."""
    context = spark.sparkContext
    old, new = (context._jvm.org.apache.hadoop.fs.Path(p) for p in (source, target))
    files = old.getFileSystem(context._jsc.hadoopConfiguration())
    if files.exists(new) or not files.rename(old, new):
        raise OSError(f"cannot rename {source} to {target}")
