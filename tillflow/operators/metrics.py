"""Gold metrics: windowed regional sales, expenses and profit, and period reports.

Aggregates group by (window, region_id) and only then join the small region
dimension for the city name, so the join sees one row per window and region.
All aggregates are partial-aggregation friendly: each task pre-aggregates before
the shuffle, which also absorbs hot regions or products.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillflow.functions.calendar import week_of_month, week_start, weekday_name
from tillflow.functions.money import profit_margin, ratio_2dp
from tillflow.functions.text import title_case


DISTINCT_ERROR = 0.02


def distinct_count(c: str, exact: bool) -> Column:
    """Exact distinct count, or HyperLogLog++ with a standard error of 2%."""
    return F.count_distinct(F.col(c)) if exact else F.approx_count_distinct(F.col(c), DISTINCT_ERROR)


def _windowed(df: DataFrame, size: str, watermark: str | None) -> DataFrame:
    df = df.filter(F.col("event_time").isNotNull())
    if watermark:
        df = df.withWatermark("event_time", watermark)
    return df


def with_city(df: DataFrame, regions: DataFrame) -> DataFrame:
    """Inner join on region_id adding ``city``; rows of unknown regions drop out.

    The region dimension is one row per region; Spark broadcasts it when its
    measured size is under the broadcast threshold and shuffles otherwise.
    """
    dim = regions.select("region_id", F.col("region_name").alias("city"))
    return df.join(dim, "region_id", "inner")


def hourly_sales(sales: DataFrame, regions: DataFrame, exact: bool = True,
                 watermark: str | None = None) -> DataFrame:
    """Per city and UTC hour: revenue, units, distinct products, orders, extremes, ratios."""
    agg = (_windowed(sales, "1 hour", watermark)
           .groupBy(F.window("event_time", "1 hour").alias("w"), "region_id")
           .agg(F.sum("amount").alias("total_revenue"),
                F.sum("quantity").alias("total_units_sold"),
                distinct_count("product_id", exact).alias("uniq_prods_sold"),
                F.count("sales_id").alias("total_orders"),
                F.max("amount").alias("max_order_val"),
                F.min("amount").alias("min_order_val")))
    return with_city(agg, regions).select(
        F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
        F.hour("w.start").alias("hour"), "city", "total_revenue", "total_units_sold",
        "uniq_prods_sold", "total_orders", "max_order_val", "min_order_val",
        ratio_2dp("total_revenue", "total_orders").alias("aov"),
        ratio_2dp("total_units_sold", "uniq_prods_sold").alias("avg_units_per_prod"))


def daily_sales(sales: DataFrame, regions: DataFrame, exact: bool = True,
                watermark: str | None = None) -> DataFrame:
    """Per city and UTC day: sales measures with week of month, weekday and weekend flag."""
    agg = (_windowed(sales, "1 day", watermark)
           .groupBy(F.window("event_time", "1 day").alias("w"), "region_id")
           .agg(F.sum("amount").alias("total_revenue"),
                F.sum("quantity").alias("total_units_sold"),
                distinct_count("product_id", exact).alias("uniq_prods_sold"),
                F.count(F.lit(1)).alias("total_orders"),
                F.max("amount").alias("max_order_val"),
                F.min("amount").alias("min_order_val")))
    start = F.to_date("w.start")
    return with_city(agg, regions).select(
        start.alias("window_start"), F.to_date("w.end").alias("window_end"),
        week_of_month(start).alias("week_of_month"), weekday_name(start).alias("day"),
        F.dayofweek(start).isin(1, 7).alias("is_weekend"), "city",
        "total_revenue", "total_units_sold", "uniq_prods_sold", "total_orders",
        "max_order_val", "min_order_val",
        ratio_2dp("total_units_sold", "uniq_prods_sold").alias("avg_units_per_prod"))


def hourly_expenses(expenses: DataFrame, regions: DataFrame, exact: bool = True,
                    watermark: str | None = None) -> DataFrame:
    """Per city and UTC hour: total and mean spend, distinct employees, spend per employee."""
    agg = (_windowed(expenses, "1 hour", watermark)
           .groupBy(F.window("event_time", "1 hour").alias("w"), "region_id")
           .agg(F.sum("expense_amount").alias("total_spent"),
                F.avg("expense_amount").alias("avg_spent_per_event"),
                distinct_count("employee_id", exact).alias("uniq_employees")))
    return with_city(agg, regions).select(
        F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
        F.hour("w.start").alias("hour"), "city", "total_spent", "avg_spent_per_event",
        "uniq_employees", ratio_2dp("total_spent", "uniq_employees").alias("amt_spent_per_emp"))


def ledger_union(sales: DataFrame, expenses: DataFrame) -> DataFrame:
    """Both facts as one ledger of (region_id, event_time, sales, expenses).

    Each side zero-fills the other's amount, so one aggregation (one state store
    in a stream) replaces a join of two aggregates.
    """
    zero = F.lit(0).cast("bigint")
    s = sales.select("region_id", "event_time", F.col("amount").cast("bigint").alias("sales"),
                     zero.alias("expenses"))
    e = expenses.select("region_id", "event_time", zero.alias("sales"),
                        F.col("expense_amount").cast("bigint").alias("expenses"))
    return s.unionByName(e)


def windowed_profit(ledger: DataFrame, regions: DataFrame, size: str, with_hour: bool,
                    watermark: str | None = None) -> DataFrame:
    """Per city and window: total sales and expenses, profit and margin.

    ``ledger`` is :func:`ledger_union` output, watermarked already when each
    input carries its own watermark.
    """
    agg = (_windowed(ledger, size, watermark)
           .groupBy(F.window("event_time", size).alias("w"), "region_id")
           .agg(F.sum("sales").alias("total_sales"), F.sum("expenses").alias("total_expenses")))
    cols = [F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
            F.to_date("w.start").alias("date")]
    if with_hour:
        cols.append(F.hour("w.start").alias("hour"))
    profit = F.col("total_sales") - F.col("total_expenses")
    cols += ["city", "total_sales", "total_expenses", profit.alias("profit"),
             profit_margin(profit, "total_sales").alias("profit_margin")]
    return with_city(agg, regions).select(*cols)


def _in_dates(df: DataFrame, start: dt.date, end: dt.date, end_inclusive: bool) -> DataFrame:
    d = F.to_date("event_time")
    upper = d <= F.lit(end) if end_inclusive else d < F.lit(end)
    return df.filter((d >= F.lit(start)) & upper)


def period_summary(sales: DataFrame, expenses: DataFrame, regions: DataFrame,
                   start: dt.date, end: dt.date, end_inclusive: bool = True,
                   round_avg: bool = True, exact: bool = True,
                   keep_one_sided: bool = False) -> DataFrame:
    """Per city over [start, end]: sales measures, expense sum and mean, profit and margin.

    Each fact is aggregated per region before the two are joined, so the join
    sees one row per region.  By default only regions with both sales and
    expenses appear; ``keep_one_sided`` keeps the others, with zero sums.
    Distinct products are counted exactly unless ``exact`` is off (then with
    HyperLogLog++).
    """
    s = (_in_dates(sales, start, end, end_inclusive).groupBy("region_id")
         .agg(F.count(F.lit(1)).alias("total_sales_orders"),
              F.sum("quantity").alias("total_units_sold"),
              distinct_count("product_id", exact).alias("uniq_prods_sold"),
              F.max("amount").alias("max_order_val"),
              F.min("amount").alias("min_order_val"),
              F.sum("amount").alias("total_revenue")))
    avg = F.avg("expense_amount")
    e = (_in_dates(expenses, start, end, end_inclusive).groupBy("region_id")
         .agg((F.round(avg, 2) if round_avg else avg).alias("avg_exp_amount"),
              F.sum("expense_amount").alias("total_expenses")))
    if keep_one_sided:
        j = s.join(e, "region_id", "full_outer")
        zero = F.lit(0).cast("bigint")
        j = j.select("region_id",
                     *[F.coalesce(F.col(c), zero).alias(c) for c in
                       ("total_sales_orders", "total_units_sold", "uniq_prods_sold")],
                     "max_order_val", "min_order_val", "avg_exp_amount",
                     F.coalesce("total_revenue", zero).alias("total_revenue"),
                     F.coalesce("total_expenses", zero).alias("total_expenses"))
    else:
        j = s.join(e, "region_id", "inner")
    profit = F.col("total_revenue") - F.col("total_expenses")
    return with_city(j, regions).select(
        "city", "total_sales_orders", "total_units_sold", "uniq_prods_sold", "max_order_val",
        "min_order_val", "avg_exp_amount", "total_revenue", "total_expenses",
        profit.alias("profit"), profit_margin(profit, "total_revenue").alias("profit_margin"))


def trailing_sales_summary(sales: DataFrame, as_of: dt.date, days: int = 7) -> DataFrame:
    """Per region, week of month and weekday over event dates on or after as_of - days."""
    d = F.to_date("event_time")
    recent = sales.filter(d >= F.date_sub(F.lit(as_of), days))
    return (recent.groupBy("region_id", week_of_month(d).alias("week_of_month"),
                           weekday_name(d).alias("day"))
            .agg(F.count(F.lit(1)).alias("total_orders"),
                 F.count_distinct("product_id").alias("unique_prods_sold"),
                 F.sum("quantity").alias("total_units_sold"),
                 F.sum("amount").alias("net_revenue"))
            .withColumn("AOV", ratio_2dp("net_revenue", "total_orders")))


def sunday_weeks(daily_profit: DataFrame) -> DataFrame:
    """Roll daily profit rows up to Sunday-starting weeks per city."""
    from tillflow.functions.calendar import week_start_sunday
    wk = (daily_profit.groupBy(week_start_sunday("window_start").alias("week_start"), "city")
          .agg(F.count(F.lit(1)).alias("days"), F.sum("total_sales").alias("total_sales"),
               F.sum("total_expenses").alias("total_expenses"), F.sum("profit").alias("profit")))
    return wk.withColumn("profit_margin", profit_margin("profit", "total_sales"))


def hourly_outer(hourly_sales_rows: DataFrame, hourly_expense_rows: DataFrame) -> DataFrame:
    """Full outer alignment of hourly sales and expense windows per city, zero-filled."""
    s = hourly_sales_rows.select("window_start", "city", F.col("window_end").alias("s_end"),
                                 "total_revenue")
    e = hourly_expense_rows.select("window_start", "city", F.col("window_end").alias("e_end"),
                                   "total_spent")
    j = s.join(e, ["window_start", "city"], "full_outer")
    zero = F.lit(0).cast("bigint")
    return j.select("window_start", F.coalesce("s_end", "e_end").alias("window_end"), "city",
                    F.coalesce("total_revenue", zero).alias("total_revenue"),
                    F.coalesce("total_spent", zero).alias("total_spent"))


def canonical_expense_type(c: Column) -> Column:
    """An expense type without case, padding or synonyms."""
    space = r"[\s\u0085\u00A0\u1680\u2000-\u200A\u2028\u2029\u202F\u205F\u3000]+"
    name = title_case(F.regexp_replace(c, f"^{space}|{space}$", ""))
    return F.when(name == "Ads", "Advertising").when(name == "Hosting", "Cloud Hosting").when(name == "Incentive", "Commission").otherwise(name)


def expense_type_totals(expenses: DataFrame, regions: DataFrame) -> DataFrame:
    """Count and sum of expenses per region and canonical type."""
    totals = expenses.groupBy("region_id", canonical_expense_type(F.col("expense_type")).alias("expense_type")).agg(
        F.count(F.lit(1)).alias("expense_count"), F.sum("expense_amount").alias("total_spent"))
    return with_city(totals, regions).select("region_id", "city", "expense_type", "expense_count", "total_spent")


def weekly_product_ranking(sales: DataFrame, regions: DataFrame) -> DataFrame:
    """Products by revenue per region and Monday-based week, with the rank of the week before.

    Equal revenue shares a rank.  Windows run over totals only: one row per product within a
    region's week, and one per week within a region's product.
    """
    totals = (sales.filter("product_id is not null and event_time is not null")
              .groupBy(week_start(F.col("event_date")).alias("week_start"), "region_id", "product_id")
              .agg(F.count(F.lit(1)).alias("total_orders"), F.sum("quantity").cast("bigint").alias("total_units_sold"), F.sum("amount").alias("total_revenue")))
    ranked = totals.withColumn("revenue_rank", F.rank().over(Window.partitionBy("week_start", "region_id").orderBy(F.desc("total_revenue"))))
    by_week = Window.partitionBy("region_id", "product_id").orderBy("week_start")
    before = F.when(F.lag("week_start").over(by_week) == F.date_sub("week_start", 7), F.lag("revenue_rank").over(by_week))
    return with_city(ranked.withColumn("previous_rank", before), regions).select(
        "week_start", "region_id", "city", "product_id", "total_orders", "total_units_sold", "total_revenue", "revenue_rank", "previous_rank")
