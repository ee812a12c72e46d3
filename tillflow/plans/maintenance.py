"""Table maintenance jobs on the clean sales table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillflow.operators.facts import SALES_COLUMNS
from tillflow.plans.common import prepare
from tillflow.plans.streams import SALES_DDL, Workspace, build_silver_sales
from tillflow.sources.sinks import compact
from tillflow.streaming import silver


def silver_sales_compact(spark: SparkSession, root: str) -> DataFrame:
    """Rewrite the clean sales table into few files per event date, clustered by region.

    The table written by the sales stream is compacted into a new location
    (partitioned by event_date, rows ordered by region_id within each file);
    readers of the new location see exactly the same rows.
    """
    prepare(spark)
    ws = Workspace(spark, "silver_sales_compact")
    clean, _ = build_silver_sales(ws, root)
    table = silver.read_batches(spark, clean, SALES_DDL).select(*SALES_COLUMNS)
    target = ws.table("sales_compacted")
    compact(table, target, "event_date", "region_id", "sales_id")
    return spark.read.schema(table.schema).parquet(target).select(*SALES_COLUMNS)
