"""Forecasting daily revenue from its weekday pattern and trend."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LEAST_DAYS = 8


def revenue_forecast(sales: DataFrame, as_of: dt.date, days: int = 7) -> DataFrame:
    """region_id, forecast_date, forecast_revenue and actual_revenue for ``days`` days from ``as_of`` on.

    Each region's revenue is taken as a level for each weekday and one slope, by least squares
    over all days from the first Monday of the data to the day before ``as_of``, those without
    sales as 0.  Within a weekday, only the distance from its mean day and mean revenue
    matters, so sums per region and weekday are enough; no region's days are gathered.
    """
    daily = sales.filter("event_date is not null").groupBy("region_id", "event_date").agg(F.sum("amount").alias("revenue"))
    daily = daily.checkpoint()
    earliest = daily.agg(F.min("event_date")).first()[0]
    first = None if earliest is None else earliest + dt.timedelta(days=-earliest.weekday() % 7)
    if first is None or (as_of - first).days < LEAST_DAYS:
        return daily.select("region_id", F.lit(as_of).alias("forecast_date"), F.lit(0.0).alias("forecast_revenue"), F.lit(0).cast("bigint").alias("actual_revenue")).limit(0)
    trained = daily.filter((F.col("event_date") >= F.lit(first)) & (F.col("event_date") < F.lit(as_of)))

    def calendar(start: dt.date, end: dt.date) -> DataFrame:
        """Every region with a sale on a training day, on every day."""
        day = F.explode(F.sequence(F.lit(start), F.lit(end), F.expr("interval 1 day")))
        return trained.select("region_id").distinct().select("region_id", day.alias("event_date")).join(daily, ["region_id", "event_date"], "left").select(
            "region_id", "event_date", F.datediff("event_date", F.lit(first)).cast("double").alias("t"), F.weekday("event_date").alias("weekday"),
            F.coalesce("revenue", F.lit(0)).alias("revenue"))

    y = F.col("revenue").cast("double")
    levels = calendar(first, as_of - dt.timedelta(days=1)).groupBy("region_id", "weekday").agg(
        F.avg("t").alias("mean_t"), F.avg(y).alias("mean_y"), (F.covar_pop("t", y) * F.count("t")).alias("ty"), (F.var_pop("t") * F.count("t")).alias("tt"))
    slopes = levels.groupBy("region_id").agg((F.sum("ty") / F.sum("tt")).alias("slope"))
    ahead = calendar(as_of, as_of + dt.timedelta(days=days - 1)).join(levels, ["region_id", "weekday"]).join(slopes, "region_id")
    return ahead.select("region_id", F.col("event_date").alias("forecast_date"), (F.col("mean_y") + F.col("slope") * (F.col("t") - F.col("mean_t"))).alias("forecast_revenue"),
                        F.col("revenue").cast("bigint").alias("actual_revenue"))
