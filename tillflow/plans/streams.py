"""Streaming jobs run end to end over the topic tables.

Each job runs its streams with ``availableNow`` into a fresh folder below the
session's checkpoint root (raw tables, silver tables, gold tables and their
checkpoints), then returns what the final table holds.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillflow.operators import metrics
from tillflow.operators.facts import EXPENSES_COLUMNS, SALES_COLUMNS
from tillflow.operators.offsets import with_gaps
from tillflow.plans.cdc import FLAT_COLUMNS, change_log
from tillflow.plans.common import DEFAULT_AS_OF, prepare
from tillflow.session import scratch_path
from tillflow.sources.topics import read_or_empty, stream_topic
from tillflow.streaming import bronze, gold, silver
from tillflow.streaming.runner import run_all_available_now, run_available_now

SALES_DDL = ("sales_id bigint, employee_id bigint, region_id int, product_id int, quantity int, "
             "amount bigint, event_time timestamp, hour int, month string, day string, "
             "day_of_week int, is_weekend boolean, week_of_month int, year int, "
             "processed_time timestamp, batch_id bigint, event_date date")
SALES_QUARANTINE_DDL = ("sales_id bigint, employee_id bigint, region_id int, product_id int, "
                        "quantity int, amount bigint, event_time timestamp, hour int, "
                        "event_date date, month string, day string, day_of_week int, "
                        "is_weekend boolean, week_of_month int, year int, processed_time timestamp, "
                        "reject_reason string, batch_id bigint")
EXPENSES_DDL = ("expense_id bigint, employee_id bigint, region_id int, expense_type string, "
                "expense_amount bigint, event_time timestamp, hour int, event_date date, day string, "
                "day_of_week int, month string, is_weekend boolean, week_of_month int, year int, "
                "processed_time timestamp, batch_id bigint")
EXPENSES_QUARANTINE_DDL = EXPENSES_DDL.replace(", batch_id bigint", ", reject_reason string, batch_id bigint")


def _published(spark: SparkSession, path: str, batch_form: DataFrame) -> DataFrame:
    """What a stream wrote, with the columns of its batch form, as a stream without rows writes no file."""
    return read_or_empty(spark, path, batch_form.schema)


class Workspace:
    """Folders of one end-to-end run: tables and checkpoints side by side."""

    def __init__(self, spark: SparkSession, label: str):
        self.spark = spark
        self.root = scratch_path(spark, label)

    def table(self, name: str) -> str:
        return f"{self.root}/tables/{name}"

    def checkpoint(self, name: str) -> str:
        return f"{self.root}/checkpoints/{name}"


def silver_sales_writer(ws: Workspace, root: str):
    """Writer of the clean sales and sales quarantine tables of ``ws``."""
    return silver.sales_build(stream_topic(ws.spark, root, "sales"), ws.table("sales"),
                              ws.table("sales_quarantine"), ws.checkpoint("sales"))


def silver_expenses_writer(ws: Workspace, root: str):
    """Writer of the clean expenses and expenses quarantine tables of ``ws``."""
    return silver.expenses_build(stream_topic(ws.spark, root, "expenses"), ws.table("expenses"),
                                 ws.table("expenses_quarantine"), ws.checkpoint("expenses"))


def regions_writer(ws: Workspace, root: str):
    """Writer of the region table of ``ws``."""
    return silver.regions_build(ws.spark, stream_topic(ws.spark, root, "regions"), ws.table("regions"),
                                ws.checkpoint("regions"))


def run_silver(ws: Workspace, root: str, sales: bool = True, expenses: bool = False,
               regions: bool = False) -> None:
    """Run the chosen silver streams of ``ws`` concurrently, each once with ``availableNow``."""
    writers = {}
    if sales:
        writers["sales"] = silver_sales_writer(ws, root)
    if expenses:
        writers["expenses"] = silver_expenses_writer(ws, root)
    if regions:
        writers["regions"] = regions_writer(ws, root)
    run_all_available_now(writers)


def build_silver_sales(ws: Workspace, root: str) -> tuple[str, str]:
    run_silver(ws, root, sales=True)
    return ws.table("sales"), ws.table("sales_quarantine")


def build_silver_expenses(ws: Workspace, root: str) -> tuple[str, str]:
    run_silver(ws, root, sales=False, expenses=True)
    return ws.table("expenses"), ws.table("expenses_quarantine")


def build_regions(ws: Workspace, root: str) -> DataFrame:
    run_silver(ws, root, sales=False, regions=True)
    return silver.read_regions(ws.spark, ws.table("regions"))


def _sales_rows(spark: SparkSession, path: str) -> DataFrame:
    return silver.read_batches(spark, path, SALES_DDL).select(*SALES_COLUMNS)


def silver_sales_build(spark: SparkSession, root: str) -> DataFrame:
    """Clean sales table written by the sales stream (one run over all records)."""
    prepare(spark)
    clean, _ = build_silver_sales(Workspace(spark, "silver_sales"), root)
    return _sales_rows(spark, clean)


def silver_sales_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Quarantine table written by the sales stream, each row with its reason."""
    prepare(spark)
    _, bad = build_silver_sales(Workspace(spark, "silver_sales"), root)
    return silver.read_batches(spark, bad, SALES_QUARANTINE_DDL).select(*SALES_COLUMNS, "reject_reason")


def silver_expenses_build(spark: SparkSession, root: str) -> DataFrame:
    """Clean expenses table written by the expenses stream."""
    prepare(spark)
    clean, _ = build_silver_expenses(Workspace(spark, "silver_expenses"), root)
    return silver.read_batches(spark, clean, EXPENSES_DDL).select(*EXPENSES_COLUMNS)


def silver_expenses_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Quarantine table written by the expenses stream, each row with its reason."""
    prepare(spark)
    _, bad = build_silver_expenses(Workspace(spark, "silver_expenses"), root)
    return silver.read_batches(spark, bad, EXPENSES_QUARANTINE_DDL).select(
        *EXPENSES_COLUMNS, "reject_reason")


def silver_regions_build(spark: SparkSession, root: str) -> DataFrame:
    """Region table kept by the regions stream: the latest name per region id."""
    prepare(spark)
    return build_regions(Workspace(spark, "silver_regions"), root)


def employee_cdc_flatten(spark: SparkSession, root: str) -> DataFrame:
    """Raw change log appended by the employee change stream."""
    prepare(spark)
    ws = Workspace(spark, "employee_cdc")
    path = ws.table("employee_changes")
    run_available_now(silver.cdc_flatten(stream_topic(spark, root, "employees"), path,
                                         ws.checkpoint("employee_changes")))
    return _published(spark, path, change_log(spark, root)).select(*FLAT_COLUMNS)


def bronze_topic_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Union of the four raw tables landed by the per-topic streams."""
    prepare(spark)
    ws = Workspace(spark, "bronze")
    paths = bronze.land_topics(spark, root, ws.table("raw"), ws.checkpoint("raw"))
    out = None
    for path in paths.values():
        part = bronze.read_raw(spark, path)
        out = part if out is None else out.unionByName(part)
    return out


def landed_offset_ranges(spark: SparkSession, root: str) -> DataFrame:
    """Per topic and partition, the unbroken offset ranges landed in the raw tables and the gaps between them."""
    prepare(spark)
    ws = Workspace(spark, "landed_offsets")
    out = None
    for path in bronze.land_topics(spark, root, ws.table("raw"), ws.checkpoint("raw")).values():
        part = bronze.landed_ranges(spark, path)
        out = part if out is None else out.unionByName(part)
    return with_gaps(out)


def _gold_sales_run(spark: SparkSession, root: str, label: str, build, batch_form) -> DataFrame:
    prepare(spark)
    ws = Workspace(spark, label)
    run_silver(ws, root, sales=True, regions=True)
    regions = silver.read_regions(spark, ws.table("regions"))
    sales = silver.stream_batches(spark, ws.table("sales"), SALES_DDL)
    out = ws.table(label)
    run_available_now(build(sales, regions, out, ws.checkpoint(label)))
    return _published(spark, out, batch_form(silver.read_batches(spark, ws.table("sales"), SALES_DDL), regions))


def hourly_regional_sales(spark: SparkSession, root: str) -> DataFrame:
    """Hourly regional sales as the stream publishes them: closed windows only."""
    return _gold_sales_run(spark, root, "hourly_sales", gold.hourly_sales, metrics.hourly_sales)


def daily_regional_sales(spark: SparkSession, root: str) -> DataFrame:
    """Daily regional sales as the stream publishes them: closed days only."""
    return _gold_sales_run(spark, root, "daily_sales", gold.daily_sales, metrics.daily_sales)


def hourly_regional_expenses(spark: SparkSession, root: str) -> DataFrame:
    """Hourly regional spend as the stream publishes it: closed windows only."""
    prepare(spark)
    ws = Workspace(spark, "hourly_expenses")
    run_silver(ws, root, sales=False, expenses=True, regions=True)
    regions = silver.read_regions(spark, ws.table("regions"))
    expenses = silver.stream_batches(spark, ws.table("expenses"), EXPENSES_DDL)
    out = ws.table("hourly_expenses")
    run_available_now(gold.hourly_expenses(expenses, regions, out, ws.checkpoint("hourly_expenses")))
    return _published(spark, out, metrics.hourly_expenses(silver.read_batches(spark, ws.table("expenses"), EXPENSES_DDL), regions))


def _profit_run(spark: SparkSession, root: str, label: str, size: str, delay: str,
                shared: bool) -> DataFrame:
    prepare(spark)
    ws = Workspace(spark, label)
    run_silver(ws, root, sales=True, expenses=True, regions=True)
    regions = silver.read_regions(spark, ws.table("regions"))
    sales = silver.stream_batches(spark, ws.table("sales"), SALES_DDL)
    expenses = silver.stream_batches(spark, ws.table("expenses"), EXPENSES_DDL)
    out = ws.table(label)
    run_available_now(gold.profit(sales, expenses, regions, out, ws.checkpoint(label), size, delay,
                                  shared_watermark=shared))
    ledger = metrics.ledger_union(silver.read_batches(spark, ws.table("sales"), SALES_DDL), silver.read_batches(spark, ws.table("expenses"), EXPENSES_DDL))
    return _published(spark, out, metrics.windowed_profit(ledger, regions, size, with_hour=size == "1 hour"))


def hourly_regional_profit(spark: SparkSession, root: str) -> DataFrame:
    """Hourly regional profit published under one watermark shared by both facts."""
    return _profit_run(spark, root, "hourly_profit", "1 hour", gold.HOURLY_DELAY, True)


def daily_regional_profit(spark: SparkSession, root: str) -> DataFrame:
    """Daily regional profit published under one watermark shared by both facts."""
    return _profit_run(spark, root, "daily_profit", "1 day", gold.DAILY_DELAY, True)


def hourly_profit_per_input_watermark(spark: SparkSession, root: str) -> DataFrame:
    """Hourly regional profit where the slower fact stream sets the cut-off."""
    return _profit_run(spark, root, "hourly_profit_min_wm", "1 hour", gold.HOURLY_DELAY, False)


def recent_hourly_profit(spark: SparkSession, root: str, as_of: dt.date = DEFAULT_AS_OF,
                         days: int = 2) -> DataFrame:
    """Published hourly profit rows dated after as_of minus ``days`` (no upper bound)."""
    rows = hourly_regional_profit(spark, root)
    return rows.filter(F.col("date") > F.date_sub(F.lit(as_of), days))


def weekly_profit_sunday_weeks(spark: SparkSession, root: str) -> DataFrame:
    """Published daily profit rolled up to Sunday-starting weeks per city."""
    return metrics.sunday_weeks(daily_regional_profit(spark, root))


def sales_expenses_hourly_outer(spark: SparkSession, root: str) -> DataFrame:
    """Published hourly sales and expense windows aligned per city, one side allowed missing."""
    return metrics.hourly_outer(hourly_regional_sales(spark, root), hourly_regional_expenses(spark, root))


def hourly_revenue_beside_spend(spark: SparkSession, root: str) -> DataFrame:
    """Hourly revenue and spend per city as one stream publishes them, a side without events being 0.

    Hours come out once, when both fact streams have passed them.
    """
    prepare(spark)
    ws = Workspace(spark, "revenue_beside_spend")
    run_silver(ws, root, sales=True, expenses=True, regions=True)
    out = ws.table("revenue_beside_spend")
    run_available_now(gold.revenue_beside_spend(
        silver.stream_batches(spark, ws.table("sales"), SALES_DDL), silver.stream_batches(spark, ws.table("expenses"), EXPENSES_DDL),
        silver.read_regions(spark, ws.table("regions")), out, ws.checkpoint("revenue_beside_spend")))
    return read_or_empty(spark, out, "window_start timestamp, window_end timestamp, city string, total_revenue bigint, total_spent bigint")
