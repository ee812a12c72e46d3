"""Session set-up and shared scratch locations."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

# Settings the jobs are built for: business times are UTC; AQE re-plans joins
# and shuffle widths from measured sizes at run time; stream state (the sales
# ids seen, open windows) lives in RocksDB off the JVM heap, with changelog
# checkpoints so a micro-batch commit uploads only what changed.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(app_name: str = "tillflow", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the library's defaults plus ``conf``."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    use_utc(spark)
    return spark


def use_utc(spark: SparkSession) -> None:
    """Pin the session zone to UTC: payload times carry no zone and are UTC."""
    if spark.conf.get("spark.sql.session.timeZone") != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Stream checkpoints, scratch tables and lineage cuts all live below it, so
    they survive the loss of any executor.  A local session, whose only machine
    is this one, gets a temporary folder if it names none.
    """
    context = spark.sparkContext
    used = context.getCheckpointDir()
    root = spark.conf.get("spark.checkpoint.dir", None) or used
    if not root:
        if not (context.master or "").startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at a shared folder "
                "(for example an object-store prefix) before running tillflow jobs")
        root = tempfile.mkdtemp(prefix="tillflow-")
    if not used:
        context.setCheckpointDir(root)
        root = context.getCheckpointDir() if not spark.conf.get("spark.checkpoint.dir", None) else root
    return root.rstrip("/")


def scratch_path(spark: SparkSession, label: str) -> str:
    """A fresh, unique folder below the checkpoint root for one run."""
    return f"{checkpoint_root(spark)}/tillflow/{label}-{uuid.uuid4().hex[:12]}"


def cluster_cores(spark: SparkSession) -> int | None:
    """Cores available to the session's jobs, or None when the session cannot tell."""
    try:
        return spark.sparkContext.defaultParallelism
    except Exception:
        return None


def stream_partitions(spark: SparkSession) -> int | None:
    """Shuffle partitions for streaming jobs: one per core of the cluster.

    A stateful stream keeps the partition count of its first run for good, and
    micro-batches run without adaptive coalescing, so the count is sized from
    the cluster rather than left at a batch-oriented default.
    """
    cores = cluster_cores(spark)
    return max(2, cores) if cores else None


@contextmanager
def session_conf(spark: SparkSession, conf: dict[str, str]) -> Iterator[None]:
    """Set SQL settings for the duration of a block, then restore the previous values."""
    previous = {k: spark.conf.get(k, None) for k in conf}
    for k, v in conf.items():
        spark.conf.set(k, v)
    try:
        yield
    finally:
        for k, v in previous.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)
