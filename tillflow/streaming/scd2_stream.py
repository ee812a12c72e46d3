"""Keeping the type-2 employee dimension current from the change-log stream.

Each micro-batch is applied as one unit (``foreachBatch``): the latest change
per employee in the batch is applied to the dimension's open versions.  These
are kept in buckets by a hash of the employee, and a batch reads and rewrites
only the buckets of the employees it changes.  It writes
``versions/batch_id=<n>``, partitioned by ``bucket`` and ``is_current``:

* ``is_current=true`` holds every open version of the bucket after batch n;
* ``is_current=false`` holds the versions of the bucket that batch n closed.

``snapshots/batch_id=<n>``, written last, names for each bucket the batch that
holds its open versions, so readers see a batch when it is complete.

Rows also carry what changed them (the stored row before the change and the
payload times of the opening and closing changes), so the dimension's change
feed and progress are read from the same folders.  A replayed batch reads the
same predecessor snapshot and overwrites its own folders: replays change
nothing, and surrogate keys, ``batch_id << 40`` plus a position fixed by a
deterministic partitioning, come out the same.
"""

from __future__ import annotations

from collections.abc import Collection

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillflow.operators import scd2
from tillflow.operators.parse import flatten_cdc
from tillflow.schemas import IMAGE_FIELDS
from tillflow.sources.topics import read_or_empty
from tillflow.streaming.runner import batch_sink, folders, overwrite_batch

DIMENSION_DDL = ("employee_sk bigint, employee_id bigint, employee_name string, role string, "
                 "department string, region_id int, joining_date date, salary bigint, "
                 "start_date date, end_date date, is_current boolean, is_deleted boolean, "
                 "processed_time timestamp")
DIMENSION_COLUMNS = [c.split(" ")[0] for c in DIMENSION_DDL.split(", ")]
_ROW_STRUCT = "struct<" + ",".join(c.replace(" ", ":", 1) for c in DIMENSION_DDL.split(", ")) + ">"
STORED_DDL = (DIMENSION_DDL.replace(", is_current boolean", "")
              + f", changed boolean, previous {_ROW_STRUCT}, opened_at timestamp, closed_at timestamp")
CHANGE_COLUMNS = ["employee_id", "operation", "event_time", "ingestion_time", *[f"after_{f}" for f in IMAGE_FIELDS]]
# Hash partitions used to number the new versions of one batch; positions stay
# below 2^39, so keys of different batches never collide.
KEY_BATCH_SHIFT = 40
BUCKETS = 32


class DimensionStore:
    """The folders of one type-2 dimension kept by :func:`scd2_upkeep`.

    ``buckets`` must stay the same for as long as the dimension is kept.  One task
    writes a bucket, so choose as many as keep a bucket's open versions in its memory.
    """

    def __init__(self, spark: SparkSession, root: str, buckets: int = BUCKETS):
        self.spark = spark
        self.root = root.rstrip("/")
        self.buckets = buckets

    @property
    def versions_path(self) -> str:
        return f"{self.root}/versions"

    @property
    def snapshots_path(self) -> str:
        return f"{self.root}/snapshots"

    def bucket(self) -> Column:
        """The bucket of a row's employee."""
        return F.pmod(F.xxhash64("employee_id"), F.lit(self.buckets)).cast("int")

    def _stored(self) -> DataFrame:
        return read_or_empty(self.spark, self.versions_path, f"{STORED_DDL}, batch_id bigint, bucket int, is_current boolean")

    def snapshot(self, before_batch: int | None = None) -> dict[int, int]:
        """For each bucket with open versions the batch that wrote them, after the newest
        batch (before ``before_batch`` when given)."""
        if before_batch is not None:
            # Every applied batch leaves its snapshot, so look further back only when the last is missing.
            try:
                last = self.spark.read.schema("written map<int,bigint>").parquet(f"{self.snapshots_path}/batch_id={before_batch - 1}")
                return last.first()["written"]
            except AnalysisException as exc:
                if exc.getCondition() != "PATH_NOT_FOUND":
                    raise
        stored = read_or_empty(self.spark, self.snapshots_path, "written map<int,bigint>, batch_id bigint")
        if before_batch is not None:
            stored = stored.filter(F.col("batch_id") < before_batch)
        newest = stored.orderBy(F.desc("batch_id")).first()
        return newest["written"] if newest else {}

    def open_versions(self, written: dict[int, int]) -> DataFrame:
        """The open versions of the buckets in ``written``, each read from the batch named there."""
        paths = [f"{self.versions_path}/batch_id={batch}/bucket={bucket}/is_current=true" for bucket, batch in written.items()]
        if not paths:
            return self.spark.createDataFrame([], DIMENSION_DDL)
        return (self.spark.read.schema(f"{STORED_DDL}, batch_id bigint, bucket int, is_current boolean")
                .option("basePath", self.versions_path).parquet(*paths).select(*DIMENSION_COLUMNS))

    def current(self) -> DataFrame:
        """Open versions after the newest batch."""
        return self.open_versions(self.snapshot())

    def replace_buckets(self, rows: DataFrame, batch_id: int, touched: Collection[int], before: dict[int, int]) -> None:
        """Write the rows of the ``touched`` buckets as batch ``batch_id``; other buckets stay where ``before`` names them.

        ``rows`` have their ``bucket``, and come with each bucket in one partition.
        """
        written = {b: n for b, n in before.items() if b not in touched}
        if touched:
            overwrite_batch(rows, self.versions_path, batch_id, partition_by=("bucket", "is_current"))
            opened = folders(self.spark, f"{self.versions_path}/batch_id={batch_id}/bucket=*/is_current=true")
            written |= {int(path.split("/bucket=")[-1].split("/")[0]): batch_id for path in opened}
        names = F.map_from_arrays(F.lit(list(written)).cast("array<int>"), F.lit(list(written.values())).cast("array<bigint>"))
        overwrite_batch(self.spark.range(0, 1, 1, 1).select(names.alias("written")), self.snapshots_path, batch_id)

    def versions(self) -> DataFrame:
        """Every version: those closed by any batch plus the newest open ones."""
        closed = self._stored().filter(~F.col("is_current")).select(*DIMENSION_COLUMNS)
        return closed.unionByName(self.current())

    def changes(self) -> DataFrame:
        """Row changes per batch: inserts, and pre- and post-images of closed versions.

        ``_commit_version`` is the batch id and ``_commit_timestamp`` the time
        the batch was applied.
        """
        rows = self._stored().filter(F.col("changed"))
        commit = [F.col("batch_id").alias("_commit_version"),
                  F.col("processed_time").alias("_commit_timestamp")]
        ins = rows.filter(F.col("previous").isNull()).select(
            *DIMENSION_COLUMNS, F.lit("insert").alias("_change_type"), *commit)
        closed = rows.filter(F.col("previous").isNotNull())
        post = closed.select(*DIMENSION_COLUMNS, F.lit("update_postimage").alias("_change_type"), *commit)
        pre = closed.select(*[F.col(f"previous.{c}").alias(c) for c in DIMENSION_COLUMNS],
                            F.lit("update_preimage").alias("_change_type"), *commit)
        return ins.unionByName(pre).unionByName(post)

    def progress(self) -> DataFrame:
        """Per applied batch: its feed version and the newest payload time it consumed."""
        rows = self._stored().filter(F.col("changed"))
        return rows.groupBy(F.col("batch_id").alias("feed_version")).agg(
            F.max(F.greatest("opened_at", "closed_at")).alias("consumed_through"))


def apply_batch(store: DimensionStore, batch: DataFrame, batch_id: int) -> None:
    """Apply one micro-batch of flattened changes to the buckets of the stored dimension that they touch."""
    latest = scd2.latest_change_per_key(scd2.cdc_changes(batch.select(*CHANGE_COLUMNS)))
    # Keys are given before the changes meet the stored versions, so that these are read and sorted only once.
    changes = latest.sortWithinPartitions("employee_id").withColumn(
        "employee_sk", F.lit(batch_id << KEY_BATCH_SHIFT).cast("bigint") + F.monotonically_increasing_id()).persist()
    try:
        touched = {r.bucket for r in changes.select(store.bucket().alias("bucket")).distinct().collect()}
        before = store.snapshot(before_batch=batch_id)
        prior = store.open_versions({b: n for b, n in before.items() if b in touched})
        versions = scd2.apply_changes(changes, ["event_time", "ingestion_time"], prior, store.bucket(), max(1, len(touched)))
        store.replace_buckets(_stored_rows(versions), batch_id, touched, before)
    finally:
        changes.unpersist()


def _stored_rows(versions: DataFrame) -> DataFrame:
    """The rows to store for the versions that a batch opened, closed or left open."""
    stored, closing = F.col("_prior"), F.col("_prior") & ~F.col("is_current")
    return versions.select(
        F.when(stored, F.col("_was.employee_sk")).otherwise(F.col("_change.employee_sk")).alias("employee_sk"),
        *[c for c in versions.columns if c in DIMENSION_COLUMNS],
        F.when(stored & ~closing, F.col("_was.processed_time")).otherwise(F.current_timestamp()).alias("processed_time"),
        (~stored | closing).alias("changed"),
        F.when(closing, F.col("_was")).alias("previous"),
        F.col("_change.ingestion_time").alias("opened_at"),
        F.col("_closed_by.ingestion_time").alias("closed_at"), "bucket")


def scd2_upkeep(spark: SparkSession, records: DataFrame, store: DimensionStore, checkpoint: str):
    """Stream writer applying each micro-batch of employee change records to ``store``."""
    flat = flatten_cdc(records)
    return batch_sink(flat, lambda df, batch_id: apply_batch(store, df, batch_id), checkpoint)
