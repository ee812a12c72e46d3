"""Batch jobs with their writes: loads that append and advance marks, report publishing.

Each job reads the raw tables from ``root`` and writes below ``target``:

* ``<target>/progress_marks``: the control table.  It starts as a copy of the
  one in ``root``; every load adds a new state as one file, and the newest
  state counts, so an interrupted write leaves the one before it valid.
* ``<target>/<table>``: appended or replaced output tables.
* ``<target>/files``: the newest record of each topic file, so that loads open new ones only.

A load writes to a folder named after the mark it started from.  Interrupted
before its mark advances, it starts from the same mark again and replaces that
folder.  Rerunning a load after its mark advanced adds nothing; rerunning a
publish leaves the table unchanged.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillflow.operators import facts, ledger, marks
from tillflow.operators.keys import with_surrogate_key
from tillflow.plans import cdc, loads, reports
from tillflow.plans.common import DEFAULT_AS_OF, prepare
from tillflow.plans.ledger import consumed_feed_mark
from tillflow.plans.runs import dimension_mark
from tillflow.session import session_conf
from tillflow.sources.control import advance_marks, mark_literal, newer_than_mark
from tillflow.sources.newfiles import records_since
from tillflow.sources.sinks import batch_append, batch_overwrite, insert_rows, replace_partition
from tillflow.sources.states import add_state, newest_state, stored
from tillflow.sources.topics import read_table
from tillflow.streaming.scd2_stream import DimensionStore


def control_table(spark: SparkSession, root: str, target: str) -> DataFrame:
    """The current control table: the newest state below ``target`` once there is one, else the given table."""
    newest = newest_state(spark, f"{target}/progress_marks")
    return read_table(spark, root, "progress_marks") if newest is None else newest


def save_control(new_control: DataFrame, target: str) -> None:
    """Add a new state of the control table."""
    add_state(new_control, f"{target}/progress_marks")


def _since(control: DataFrame, topic: str) -> str:
    """The folder of the load that starts from the topic's mark."""
    row = control.filter(F.col("topic_name") == topic).select(F.date_format("last_ingestion_time", "yyyy-MM-dd'T'HHmmss.SSSSSS")).first()
    return f"since={row[0] if row and row[0] else 'start'}"


def _batch_mark(topic: str, records: DataFrame) -> DataFrame:
    return marks.batch_mark_row(topic, records)


def run_sales_load(spark: SparkSession, root: str, target: str) -> None:
    """Append new clean sales and their quarantine, then advance the 'sales' mark."""
    prepare(spark)
    ctl = control_table(spark, root, target)
    mark = mark_literal(ctl, "sales")
    classified = facts.classified_sales_load(records_since(spark, root, "sales", mark, f"{target}/files/sales"), mark).checkpoint(eager=True)
    good, bad = facts.sales_load_outputs(classified)
    since = _since(ctl, "sales")
    batch_overwrite(good, f"{target}/sales/{since}")
    batch_overwrite(bad, f"{target}/sales_quarantine/{since}")
    save_control(advance_marks(ctl, _batch_mark("sales", classified)), target)


def run_expenses_load(spark: SparkSession, root: str, target: str) -> None:
    """Append new clean expenses and their quarantine, then advance the 'expenses' mark."""
    prepare(spark)
    ctl = control_table(spark, root, target)
    mark = mark_literal(ctl, "expenses")
    classified = facts.classified_expenses_load(records_since(spark, root, "expenses", mark, f"{target}/files/expenses"), mark).checkpoint(eager=True)
    good, bad = facts.expenses_load_outputs(classified)
    since = _since(ctl, "expenses")
    batch_overwrite(good, f"{target}/expenses/{since}")
    batch_overwrite(bad, f"{target}/expenses_quarantine/{since}")
    save_control(advance_marks(ctl, _batch_mark("expenses", classified)), target)


def employee_dimension(spark: SparkSession, root: str, target: str) -> DataFrame:
    """The employee dimension as of the 'employees' mark: the one stored below ``target``, else the given one."""
    merged = stored(spark, f"{target}/employees_dimension/{_since(control_table(spark, root, target), 'employees')}")
    return read_table(spark, root, "employee_dimension") if merged is None else merged


def run_employee_merge(spark: SparkSession, root: str, target: str) -> None:
    """Merge the changes newer than the 'employees' mark into the stored dimension; advance the mark.

    The merged dimension goes to a folder named after the new mark, and readers take the
    folder of the current mark: advancing it switches to the new dimension as one unit.
    Without new changes nothing is written.
    """
    prepare(spark)
    ctl = control_table(spark, root, target)
    flat = newer_than_mark(cdc.change_log(spark, root), "ingestion_time", mark_literal(ctl, "employees")).checkpoint(eager=True)
    if flat.isEmpty():
        return
    advanced = advance_marks(ctl, _batch_mark("employees", flat)).checkpoint(eager=True)
    merged = cdc.merged_dimension(employee_dimension(spark, root, target), flat)
    batch_overwrite(merged, f"{target}/employees_dimension/{_since(advanced, 'employees')}")
    save_control(advanced, target)


def run_dimension_mark(spark: SparkSession, root: str, target: str, store: DimensionStore) -> None:
    """Store how far the streamed employee dimension has come, for consumers of its change feed."""
    prepare(spark)
    save_control(dimension_mark(control_table(spark, root, target), store).checkpoint(eager=True), target)


def run_employee_initial_load(spark: SparkSession, root: str, target: str) -> None:
    """Append the first version of every employee that the stored dimension doesn't know yet.

    Columns that a first version lacks are null.  Rerunning adds nothing.
    """
    prepare(spark)
    current = employee_dimension(spark, root, target)
    path = f"{target}/employees_dimension/{_since(control_table(spark, root, target), 'employees')}"
    new = cdc.employee_initial_load(spark, root).join(current.select("employee_id"), "employee_id", "left_anti")
    top = current.agg(F.max("emp_sk")).first()[0]
    keyed = with_surrogate_key(new, "emp_sk", ["employee_id"], base=0 if top is None else top + 1)
    rows = insert_rows(keyed, current.schema).checkpoint(eager=True)
    if stored(spark, path) is None:
        batch_overwrite(current.unionByName(rows), path)
    elif not rows.isEmpty():
        batch_append(rows, path)


def run_employee_history_rebuild(spark: SparkSession, root: str, target: str) -> None:
    """Replace the full-history employee dimension."""
    batch_overwrite(cdc.employee_scd2_history_rebuild(spark, root), f"{target}/employee_history")


def run_regions_load(spark: SparkSession, root: str, target: str) -> None:
    """Replace the region table."""
    batch_overwrite(loads.batch_regions_load(spark, root), f"{target}/regions")


def id_marks(spark: SparkSession, target: str) -> DataFrame | None:
    """The greatest id of each topic as last stored, or None before the first run."""
    return newest_state(spark, f"{target}/id_marks")


def run_id_marks(spark: SparkSession, root: str, target: str) -> None:
    """Store the greatest id of each topic; topics that this run doesn't cover keep theirs."""
    new = loads.id_high_water_marks(spark, root)
    old = id_marks(spark, target)
    add_state(new if old is None else marks.upsert_by_key(old, new, "topic"), f"{target}/id_marks")


def run_ledger_feed(spark: SparkSession, root: str, target: str) -> None:
    """Write the net change per sale date of the feed rows not consumed yet, then advance the ledger's feed mark.

    The rows go to a folder named after the version they start from, which an interrupted run replaces.
    """
    prepare(spark)
    ctl = control_table(spark, root, target)
    feed = read_table(spark, root, "ledger_feed")
    merged = stored(spark, f"{target}/ledger_feed")
    if merged is not None:
        feed = feed.unionByName(merged.select(*feed.columns))
    fresh = ledger.feed_after(feed, mark_literal(ctl, "sale_ledger", "last_version")).checkpoint(eager=True)
    if fresh.isEmpty():
        return
    version = ctl.filter("topic_name = 'sale_ledger'").select("last_version").first()
    batch_overwrite(ledger.net_change_by_date(fresh), f"{target}/ledger_net_change/after={version[0] if version and version[0] is not None else 'start'}")
    save_control(consumed_feed_mark(ctl, fresh), target)


def run_ledger_restore(spark: SparkSession, root: str, target: str) -> None:
    """Write the ledger as its consumers last saw it to a table of its own; the current ledger stays as it is."""
    prepare(spark)
    version = mark_literal(control_table(spark, root, target), "sale_ledger", "last_version")
    batch_overwrite(ledger.as_of_version(read_table(spark, root, "ledger_feed"), version), f"{target}/sale_ledger_as_consumed")


def run_ledger_merge(spark: SparkSession, root: str, target: str) -> None:
    """Merge new sale rows into the ledger, record the merge's change feed, advance the mark.

    The ledger lives at ``<target>/sale_ledger``, partitioned by sale_date (first
    copied from ``root``).  Only the dates the new rows touch are read and
    rewritten (partition filter, then a dynamic partition overwrite), so a merge
    costs the size of the increment's dates, not of the whole ledger.  The feed
    goes to a folder named after the mark, with a commit version that grows with commit time.
    """
    prepare(spark)
    ctl = control_table(spark, root, target)
    ledger_path = f"{target}/sale_ledger"
    try:
        spark.read.parquet(ledger_path).schema
    except Exception as exc:
        if "PATH_NOT_FOUND" not in str(exc):
            raise
        batch_overwrite(read_table(spark, root, "sale_ledger"), ledger_path, ("sale_date",))
    updates = newer_than_mark(read_table(spark, root, "sale_updates"), "ingestion_time",
                              mark_literal(ctl, "sale_ledger"))
    # An interrupted merge has recorded its changes, and perhaps made them: finish that one, without rows that came since.
    feed_path = f"{target}/ledger_feed/{_since(ctl, 'sale_ledger')}"
    begun = stored(spark, feed_path)
    until = None if begun is None else begun.agg(F.max("_until")).first()[0]
    if until is not None:
        updates = updates.filter(F.col("ingestion_time") <= F.lit(until))
    source = ledger.latest_updates(updates).checkpoint(eager=True)
    if source.isEmpty():
        return
    # The increment's dates: bounded by the calendar, so they travel as a literal list.
    dates = [r["sale_date"] for r in source.select("sale_date").distinct().collect()]
    current = (spark.read.parquet(ledger_path).filter(F.col("sale_date").isin(dates))
               .select(*ledger.LEDGER_COLUMNS))
    merged = ledger.upsert(current, source).checkpoint(eager=True)
    if until is None:
        version = int(dt.datetime.now().timestamp() * 1000)
        newest = source.agg(F.max("ingestion_time")).first()[0]
        batch_overwrite(ledger.merge_changes(current, source).withColumn("_commit_version", F.lit(version).cast("bigint"))
                        .withColumn("_commit_timestamp", F.current_timestamp()).withColumn("_until", F.lit(newest)), feed_path)
    with session_conf(spark, {"spark.sql.sources.partitionOverwriteMode": "dynamic"}):
        merged.write.mode("overwrite").partitionBy("sale_date").parquet(ledger_path)
    mark = source.agg(F.max("ingestion_time").alias("last_ingestion_time")).select(
        F.lit("sale_ledger").alias("topic_name"), "last_ingestion_time")
    save_control(advance_marks(ctl, mark), target)


def publish_week_to_date(spark: SparkSession, root: str, table: str,
                         as_of: dt.date = DEFAULT_AS_OF) -> None:
    """Replace the week-to-date report table."""
    batch_overwrite(reports.week_to_date_regional_profit(spark, root, as_of), table)


def publish_last_week(spark: SparkSession, root: str, table: str,
                      as_of: dt.date = DEFAULT_AS_OF) -> None:
    """Replace only the last full week's rows of the weekly summary table (partitioned by week_start)."""
    monday = as_of - dt.timedelta(days=as_of.weekday())
    replace_partition(reports.last_week_regional_summary(spark, root, as_of), table, "week_start",
                      (monday - dt.timedelta(days=7)).isoformat())


def publish_backfills(spark: SparkSession, root: str, target: str) -> None:
    """Replace the hourly and daily report tables with full-history backfills."""
    for name, job in [("hourly_sales", reports.hourly_regional_sales_batch),
                      ("hourly_expenses", reports.hourly_regional_expenses_batch),
                      ("daily_sales", reports.daily_regional_sales_batch),
                      ("hourly_profit", reports.hourly_regional_profit_batch),
                      ("daily_profit", reports.daily_regional_profit_batch)]:
        batch_overwrite(job(spark, root), f"{target}/{name}")
