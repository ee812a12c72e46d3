"""Stored hourly summaries from which distinct counts of longer periods follow.

Distinct counts don't add up: an employee who sells in two hours is one employee of the day.
So each hour stores a sketch of who and what it saw; sketches of any hours merge into the one
that all their sales together would have given.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillflow.functions.calendar import week_start
from tillflow.operators.metrics import with_city
from tillflow.session import session_conf
from tillflow.sources.topics import read_or_empty

SKETCH_SIZE = 12  # 2^12 registers: a standard error of about 1.6%
SUMMARY_DDL = "region_id int, hour timestamp, total_orders bigint, employees binary, products binary, event_date date"


def hourly_summaries(sales: DataFrame) -> DataFrame:
    """One row per region and hour: the number of sales, and sketches of their employees and products."""
    hour = F.date_trunc("hour", "event_time")
    return (sales.filter(F.col("event_time").isNotNull()).groupBy("region_id", hour.alias("hour"))
            .agg(F.count(F.lit(1)).alias("total_orders"), F.hll_sketch_agg("employee_id", SKETCH_SIZE).alias("employees"),
                 F.hll_sketch_agg("product_id", SKETCH_SIZE).alias("products"))
            .withColumn("event_date", F.to_date("hour")))


def store_summaries(sales: DataFrame, path: str) -> None:
    """Bring the stored summaries up to date with the days that ``sales`` holds, which must be whole.

    Only days that differ from what is stored are written, so storing the same sales again
    leaves the table as it is.
    """
    spark = sales.sparkSession
    new = hourly_summaries(sales).checkpoint()
    hour = ["event_date", "region_id", "hour"]
    old = read_or_empty(spark, path, SUMMARY_DDL).select(*hour, *[F.col(c).alias(f"_{c}") for c in ("total_orders", "employees", "products")])

    def same(sketch: str) -> Column:
        # Sketches hold the same if merging them changes neither; their bytes depend on the order of rows.
        both = F.hll_sketch_estimate(F.hll_union(sketch, f"_{sketch}"))
        return (both == F.hll_sketch_estimate(sketch)) & (both == F.hll_sketch_estimate(f"_{sketch}"))

    stored = F.coalesce((F.col("total_orders") == F.col("_total_orders")) & same("employees") & same("products"), F.lit(False))
    covered = old.join(new.select("event_date").distinct(), "event_date", "left_semi")
    changed = new.join(covered, hour, "full_outer").filter(~stored).select("event_date").distinct()
    with session_conf(spark, {"spark.sql.sources.partitionOverwriteMode": "dynamic"}):
        (new.join(changed.checkpoint(), "event_date", "left_semi").select(*[c.split()[0] for c in SUMMARY_DDL.split(", ")])
         .repartition("event_date").write.mode("overwrite").partitionBy("event_date").parquet(path))


def distinct_by_period(summaries: DataFrame, regions: DataFrame) -> DataFrame:
    """Orders and approximate distinct employees and products per region for each day, week and month."""
    day = F.col("event_date")
    starts = {"day": day, "week": week_start(day), "month": F.trunc(day, "month")}
    periods = F.inline(F.array(*[F.struct(F.lit(name).alias("period"), start.alias("period_start")) for name, start in starts.items()]))
    merged = (summaries.select("region_id", "total_orders", "employees", "products", periods).groupBy("period", "period_start", "region_id")
              .agg(F.sum("total_orders").alias("total_orders"), F.hll_sketch_estimate(F.hll_union_agg("employees")).alias("uniq_employees"),
                   F.hll_sketch_estimate(F.hll_union_agg("products")).alias("uniq_prods_sold")))
    return with_city(merged, regions).select("period", "period_start", "region_id", "city", "total_orders", "uniq_employees", "uniq_prods_sold")
