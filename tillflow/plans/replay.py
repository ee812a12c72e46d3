"""Rebuild the clean tables from the stored raw tables, accounting for every raw record.

A replay writes ``<target>/replay=<n>/<topic>``: clean and quarantined rows of one
classification in one write, parted by ``quarantined`` and ``event_date``.  It ends by storing
how many records had which outcome; only then do readers see replay n instead of the one
before.  An interrupted replay is therefore never seen, and the next one replaces its folders.

Sales that a repair takes out of quarantine lie in ``<target>/repaired/replay=<n>``.  They
belong to the clean table and no longer to the quarantine, so one write moves them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillflow.operators import facts
from tillflow.operators.scd2 import attribute_to_versions, history_versions
from tillflow.plans.cdc import change_log
from tillflow.plans.common import prepare
from tillflow.plans.streams import Workspace
from tillflow.sources.sinks import batch_append
from tillflow.sources.states import add_state, newest_state, state_number
from tillflow.sources.topics import read_or_empty
from tillflow.streaming import bronze

ID_COLUMNS = {"sales": "sales_id", "expenses": "expense_id"}


def _classified(topic: str, raw: DataFrame) -> DataFrame:
    """Rows of the clean table and the quarantine, each with the number of records it stands for."""
    rows = (facts.accounted_sales(raw) if topic == "sales"
            else facts.classified_expenses(raw, distinct=False).withColumn("record_count", F.lit(1).cast("bigint")))
    return rows.withColumn("quarantined", F.col("reject_reason").isNotNull())


def _rows(spark: SparkSession, target: str, topic: str, replay: int) -> DataFrame:
    schema = _classified(topic, spark.createDataFrame([], bronze.RAW_DDL)).schema
    return read_or_empty(spark, f"{target}/replay={replay}/{topic}", schema)


def _outcomes(topic: str, rows: DataFrame) -> DataFrame:
    """Records per outcome: clean, the reason of the quarantine, or repeated for records left out for another one."""
    kept = rows.groupBy(F.coalesce("reject_reason", F.lit("clean")).alias("outcome")).agg(
        F.count(F.lit(1)).alias("record_count"), F.sum("record_count").alias("records"))
    repeated = kept.agg((F.sum("records") - F.sum("record_count")).alias("record_count")).filter("record_count > 0")
    both = kept.select("outcome", "record_count").unionByName(repeated.select(F.lit("repeated").alias("outcome"), "record_count"))
    return both.select(F.lit(topic).alias("topic"), "outcome", "record_count")


def replay_clean_tables(spark: SparkSession, raw_root: str, target: str, topics: tuple[str, ...] = tuple(ID_COLUMNS)) -> None:
    """Rebuild clean and quarantined rows of 'sales' and 'expenses' from the raw tables below ``raw_root``."""
    prepare(spark)
    outcomes = f"{target}/outcomes"
    replay = state_number(spark, outcomes) + 1
    counts = None
    for topic in topics:
        rows = _classified(topic, bronze.read_raw(spark, f"{raw_root}/{topic}"))
        (rows.repartitionByRange("quarantined", "event_date", ID_COLUMNS[topic])
         .write.mode("overwrite").partitionBy("quarantined", "event_date").parquet(f"{target}/replay={replay}/{topic}"))
        part = _outcomes(topic, _rows(spark, target, topic, replay))
        counts = part if counts is None else counts.unionByName(part)
    add_state(counts, outcomes)


def outcomes(spark: SparkSession, target: str) -> DataFrame:
    """Records per topic and outcome of the newest finished replay; no rows before the first."""
    newest = newest_state(spark, f"{target}/outcomes")
    return spark.createDataFrame([], "topic string, outcome string, record_count bigint") if newest is None else newest


def clean_table(spark: SparkSession, target: str, topic: str) -> DataFrame:
    """Clean 'sales' or 'expenses' of the newest finished replay."""
    rows = _rows(spark, target, topic, state_number(spark, f"{target}/outcomes"))
    clean = rows.filter("not quarantined").drop("quarantined", "reject_reason", "record_count")
    return clean.unionByName(repaired_sales(spark, target)) if topic == "sales" else clean


def quarantine_table(spark: SparkSession, target: str, topic: str) -> DataFrame:
    """Quarantined rows of the newest finished replay, with the first rule that each breaks."""
    rows = _rows(spark, target, topic, state_number(spark, f"{target}/outcomes"))
    bad = rows.filter("quarantined").drop("quarantined", "record_count")
    return bad.join(repaired_sales(spark, target).select("sales_id"), "sales_id", "left_anti") if topic == "sales" else bad


def _repairs(spark: SparkSession, target: str) -> str:
    return f"{target}/repaired/replay={state_number(spark, f'{target}/outcomes')}"


def repaired_sales(spark: SparkSession, target: str) -> DataFrame:
    """Sales of the newest replay that a repair brought back from quarantine."""
    schema = _classified("sales", spark.createDataFrame([], bronze.RAW_DDL)).select(*facts.SALES_COLUMNS).schema
    return read_or_empty(spark, _repairs(spark, target), schema)


def repair_missing_regions(spark: SparkSession, target: str, versions: DataFrame) -> None:
    """Give sales quarantined only for a missing region the one that their seller worked in that day.

    ``versions`` is the employee history.  Sales stay in quarantine without a time, or if no
    version of the seller covers their day or names a region.  A repair writes all its rows or
    none, and a second one finds nothing more.
    """
    stuck = quarantine_table(spark, target, "sales").filter((F.col("reject_reason") == "null region_id") & F.col("quantity").isNotNull() & (F.col("amount") >= 0))
    found = attribute_to_versions(stuck.drop("region_id", "processed_time"), versions, attributes=("region_id",)).filter("region_id is not null")
    found = found.withColumn("processed_time", F.current_timestamp()).select(*facts.SALES_COLUMNS).checkpoint()
    if not found.isEmpty():
        batch_append(found, _repairs(spark, target))


def clean_tables_replay(spark: SparkSession, root: str) -> DataFrame:
    """Land the sales and expense topics, rebuild their clean tables from the raw ones, and count the outcomes."""
    prepare(spark)
    ws = Workspace(spark, "clean_tables_replay")
    bronze.land_topics(spark, root, ws.table("raw"), ws.checkpoint("raw"), tuple(ID_COLUMNS))
    replay_clean_tables(spark, ws.table("raw"), ws.table("clean"))
    return outcomes(spark, ws.table("clean"))


def quarantined_sales_repair(spark: SparkSession, root: str) -> DataFrame:
    """Sales brought back from quarantine with the region their seller worked in that day."""
    prepare(spark)
    ws = Workspace(spark, "quarantined_sales_repair")
    bronze.land_topics(spark, root, ws.table("raw"), ws.checkpoint("raw"), ("sales",))
    replay_clean_tables(spark, ws.table("raw"), ws.table("clean"), ("sales",))
    repair_missing_regions(spark, ws.table("clean"), history_versions(change_log(spark, root)))
    return repaired_sales(spark, ws.table("clean"))
