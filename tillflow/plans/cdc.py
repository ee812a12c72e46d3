"""Employee change-data-capture jobs: raw change log, current state and type-2 dimension."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillflow.functions.text import title_case
from tillflow.operators import scd2
from tillflow.operators.keys import with_surrogate_key
from tillflow.operators.parse import flatten_cdc
from tillflow.plans.common import control, prepare
from tillflow.schemas import IMAGE_FIELDS
from tillflow.sources.control import mark_literal, newer_than_mark
from tillflow.sources.topics import distinct_records, read_table, read_topic

FLAT_COLUMNS = (["employee_id"] + [f"before_{f}" for f in IMAGE_FIELDS]
                + [f"after_{f}" for f in IMAGE_FIELDS]
                + ["operation", "event_time", "ingestion_time", "processed_time"])

DIMENSION_COLUMNS = ["employee_sk", "employee_id", *IMAGE_FIELDS, "start_date", "end_date",
                     "is_current", "is_deleted", "processed_time"]

BATCH_DIMENSION_COLUMNS = ["emp_sk", "employee_id", *IMAGE_FIELDS, "from_date", "to_date",
                           "is_current", "is_deleted", "ingestion_time"]


def change_log(spark: SparkSession, root: str) -> DataFrame:
    """Flattened change log of the distinct employee records, with the payload text."""
    prepare(spark)
    flat = flatten_cdc(read_topic(spark, root, "employees"), now=F.lit(None).cast("timestamp"),
                       keep_envelope=True, keep_payload=True)
    return distinct_records(flat).withColumn("processed_time", F.current_timestamp())


def employee_cdc_flatten(spark: SparkSession, root: str) -> DataFrame:
    """Raw change log: one row per distinct record with before_* and after_* columns."""
    return change_log(spark, root).select(*FLAT_COLUMNS)


def employee_current_state(spark: SparkSession, root: str) -> DataFrame:
    """Current attributes of every employee not deleted, from the latest change each."""
    return scd2.current_state(change_log(spark, root))


def employee_initial_load(spark: SparkSession, root: str) -> DataFrame:
    """First load of the dimension: each employee's earliest insert as one open version."""
    return scd2.initial_versions(change_log(spark, root)).withColumn(
        "ingestion_time", F.current_timestamp())


def _sk_order(versions: DataFrame) -> DataFrame:
    return versions.select("*", F.col("_change.event_time").alias("_k1"),
                           F.col("_change.ingestion_time").alias("_k2"),
                           F.col("_change.payload").alias("_k3"))


def employee_scd2_history_rebuild(spark: SparkSession, root: str) -> DataFrame:
    """Every version of every employee, rebuilt from the whole change log."""
    versions = _sk_order(scd2.history_versions(change_log(spark, root)))
    keyed = with_surrogate_key(versions, "employee_sk", ["employee_id", "_k1", "_k2", "_k3"])
    return keyed.withColumn("processed_time", F.current_timestamp()).select(*DIMENSION_COLUMNS)


def batch_employee_scd2(spark: SparkSession, root: str) -> DataFrame:
    """Batch type-2 update from changes newer than the 'employees' mark.

    Inserts, then updates, then deletes are applied to an empty dimension; text
    attributes are title-cased.
    """
    flat = change_log(spark, root)
    flat = newer_than_mark(flat, "ingestion_time", mark_literal(control(spark, root), "employees"))
    versions = scd2.batch_versions(flat).select(
        "*", F.col("_change.operation").alias("_k1"))
    keyed = with_surrogate_key(versions, "emp_sk", ["employee_id", "_k1"])
    return keyed.select(
        "emp_sk", "employee_id", title_case("employee_name").alias("employee_name"),
        title_case("role").alias("role"), title_case("department").alias("department"),
        "region_id", "joining_date", "salary", F.col("start_date").alias("from_date"),
        F.col("end_date").alias("to_date"), "is_current", "is_deleted",
        F.current_timestamp().alias("ingestion_time"))


def merged_dimension(stored: DataFrame, flat: DataFrame) -> DataFrame:
    """The stored batch dimension after one batch of changes; stored keys stay, new ones follow them."""
    kept, added = scd2.merge_changes(stored, flat)
    top = stored.agg(F.max("emp_sk")).first()[0]
    added = with_surrogate_key(added, "emp_sk", ["employee_id", "operation"], base=0 if top is None else top + 1)
    added = added.withColumns({c: title_case(c) for c in ("employee_name", "role", "department")})
    return kept.select(*BATCH_DIMENSION_COLUMNS).unionByName(
        added.withColumn("ingestion_time", F.current_timestamp()).select(*BATCH_DIMENSION_COLUMNS))


def employee_dimension_merge(spark: SparkSession, root: str) -> DataFrame:
    """The whole batch dimension after the changes newer than the 'employees' mark."""
    flat = newer_than_mark(change_log(spark, root), "ingestion_time", mark_literal(control(spark, root), "employees"))
    return merged_dimension(read_table(spark, root, "employee_dimension"), flat)


def employee_scd2_daily_backfill(spark: SparkSession, root: str) -> DataFrame:
    """The type-2 dimension the daily change stream builds, rebuilt in one batch job.

    Each UTC day of broker time is one micro-batch of the stream; applying each
    employee's latest change per day in day order gives the same versions, so a
    lost stream state can be rebuilt without replaying every day.
    """
    flat = change_log(spark, root).withColumn("run_date", F.to_date("timestamp"))
    versions = scd2.daily_run_versions(flat).select(
        "*", F.col("_change.run_date").alias("_k1"))
    keyed = with_surrogate_key(versions, "employee_sk", ["employee_id", "_k1"])
    return keyed.withColumn("processed_time", F.current_timestamp()).select(*DIMENSION_COLUMNS)
