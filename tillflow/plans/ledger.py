"""Sale-ledger jobs: merge new rows, describe the merge's changes, consume the feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillflow.operators import ledger
from tillflow.plans.common import control, prepare
from tillflow.sources.control import advance_marks, mark_literal, newer_than_mark
from tillflow.sources.topics import read_table


def merge_source(spark: SparkSession, root: str) -> DataFrame:
    """Incoming rows newer than the 'sale_ledger' mark, latest per (sale_id, sale_date)."""
    prepare(spark)
    mark = mark_literal(control(spark, root), "sale_ledger")
    updates = newer_than_mark(read_table(spark, root, "sale_updates"), "ingestion_time", mark)
    return ledger.latest_updates(updates)


def ledger_upsert(spark: SparkSession, root: str) -> DataFrame:
    """The whole ledger after merging the new rows: matches updated, new keys inserted."""
    return ledger.upsert(read_table(spark, root, "sale_ledger"), merge_source(spark, root))


def ledger_change_feed(spark: SparkSession, root: str) -> DataFrame:
    """Row changes of one ledger merge: inserts and update pre- and post-images."""
    return ledger.merge_changes(read_table(spark, root, "sale_ledger"), merge_source(spark, root))


def _unconsumed_feed(spark: SparkSession, root: str) -> DataFrame:
    prepare(spark)
    version = mark_literal(control(spark, root), "sale_ledger", "last_version")
    return ledger.feed_after(read_table(spark, root, "ledger_feed"), version)


def ledger_net_change_by_date(spark: SparkSession, root: str) -> DataFrame:
    """Net change of ledger amount per sale date since the last consumed feed version."""
    return ledger.net_change_by_date(_unconsumed_feed(spark, root))


def consumed_feed_mark(marks: DataFrame, feed: DataFrame) -> DataFrame:
    """The control table after ``feed`` was consumed: the ledger's newest version and ingestion time."""
    batch = feed.agg(F.max("_commit_version").alias("last_version"),
                     F.max("ingestion_time").alias("last_ingestion_time")).select(
        F.lit("sale_ledger").alias("topic_name"), "last_ingestion_time", "last_version")
    return advance_marks(marks, batch, ("last_ingestion_time", "last_version"))


def ledger_version_mark(spark: SparkSession, root: str) -> DataFrame:
    """Control table with the ledger's feed mark moved to the newest consumed version and time."""
    return consumed_feed_mark(control(spark, root), _unconsumed_feed(spark, root))


def ledger_as_last_consumed(spark: SparkSession, root: str) -> DataFrame:
    """The ledger as the consumers of its feed last saw it, restored from the feed alone."""
    prepare(spark)
    return ledger.as_of_version(read_table(spark, root, "ledger_feed"), mark_literal(control(spark, root), "sale_ledger", "last_version"))
