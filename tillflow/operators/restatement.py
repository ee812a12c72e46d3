"""Correcting published windows that late rows missed.

A stream publishes a window once, when its watermark passes, and never again.  Corrections
therefore go to a table of their own; readers see the published totals with the newest
correction of each window in their place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

WINDOW = ["window_start", "window_end", "region_id"]
TOTALS = ["total_revenue", "total_units_sold", "total_orders"]
CORRECTIONS_DDL = ("window_start timestamp, window_end timestamp, region_id int, total_revenue bigint, "
                   "total_units_sold bigint, total_orders bigint, restated_at timestamp")


def hourly_totals(sales: DataFrame) -> DataFrame:
    """Revenue, units and orders per UTC hour and region over all given sales, none left out as late."""
    return (sales.filter(F.col("event_time").isNotNull()).groupBy(F.window("event_time", "1 hour").alias("w"), "region_id")
            .agg(F.sum("amount").alias("total_revenue"), F.sum("quantity").alias("total_units_sold"), F.count(F.lit(1)).alias("total_orders"))
            .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "region_id", *TOTALS))


def corrected(published: DataFrame, corrections: DataFrame) -> DataFrame:
    """The published windows, each with its newest correction where it has one."""
    none = F.lit(None).cast("timestamp")
    rows = published.select(*WINDOW, *TOTALS, none.alias("restated_at")).unionByName(corrections.select(*WINDOW, *TOTALS, "restated_at"))
    newest = F.max_by(F.struct(*TOTALS), F.coalesce("restated_at", F.lit("0001-01-01").cast("timestamp")))
    return rows.groupBy(*WINDOW).agg(newest.alias("_totals")).select(*WINDOW, "_totals.*")


def restatement(published: DataFrame, complete: DataFrame, closed_by: object) -> DataFrame:
    """Windows that ended by ``closed_by`` whose complete totals differ from the published ones, or that nobody published.

    published_revenue and published_orders are 0 where nothing was published.
    """
    old = published.select("window_start", "region_id", *[F.col(c).alias(f"_{c}") for c in TOTALS], F.lit(True).alias("_published"))
    both = complete.filter(F.col("window_end") <= F.lit(closed_by)).join(old, ["window_start", "region_id"], "left")
    same = F.coalesce(F.col("_published"), F.lit(False))
    for c in TOTALS:
        same = same & F.col(c).eqNullSafe(F.col(f"_{c}"))
    return both.filter(~same).select(*WINDOW, F.coalesce("_total_revenue", F.lit(0)).alias("published_revenue"),
                                     F.coalesce("_total_orders", F.lit(0)).alias("published_orders"), *TOTALS)
