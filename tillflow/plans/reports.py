"""Batch gold reports: windowed backfills and dated regional summaries."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillflow.functions.calendar import (week_of_month, week_of_month_first_day,
                                         week_of_month_month_end, week_of_month_prev_month)
from tillflow.operators import metrics
from tillflow.operators.forecast import revenue_forecast
from tillflow.operators.payroll import payroll_exceptions
from tillflow.operators.reconciliation import daily_reconciliation
from tillflow.operators.scd2 import attribute_to_versions, history_versions
from tillflow.operators.summaries import SUMMARY_DDL, distinct_by_period, store_summaries
from tillflow.operators.workforce import COUNTS, monthly_changes
from tillflow.plans.cdc import change_log
from tillflow.plans.common import DEFAULT_AS_OF, clean_expenses, clean_sales, prepare, regions
from tillflow.plans.loads import sales_load_clean
from tillflow.session import scratch_path
from tillflow.sources.topics import read_or_empty, read_topic


def hourly_regional_sales_batch(spark: SparkSession, root: str) -> DataFrame:
    """Backfill of hourly regional sales over all history, exact distinct products."""
    return metrics.hourly_sales(clean_sales(spark, root), regions(spark, root), exact=True)


def hourly_regional_expenses_batch(spark: SparkSession, root: str) -> DataFrame:
    """Backfill of hourly regional spend over all history, exact distinct employees."""
    return metrics.hourly_expenses(clean_expenses(spark, root), regions(spark, root), exact=True)


def daily_regional_sales_batch(spark: SparkSession, root: str) -> DataFrame:
    """Backfill of daily regional sales over all history, exact distinct products."""
    return metrics.daily_sales(clean_sales(spark, root), regions(spark, root), exact=True)


def hourly_regional_profit_batch(spark: SparkSession, root: str) -> DataFrame:
    """Backfill of hourly regional profit: every hour with a clean sale or expense."""
    ledger = metrics.ledger_union(clean_sales(spark, root), clean_expenses(spark, root))
    return metrics.windowed_profit(ledger, regions(spark, root), "1 hour", with_hour=True)


def daily_regional_profit_batch(spark: SparkSession, root: str) -> DataFrame:
    """Backfill of daily regional profit: every day with a clean sale or expense."""
    ledger = metrics.ledger_union(clean_sales(spark, root), clean_expenses(spark, root))
    return metrics.windowed_profit(ledger, regions(spark, root), "1 day", with_hour=False)


def week_to_date_regional_profit(spark: SparkSession, root: str,
                                 as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Per city from Monday of as_of's week to as_of: sales, expenses, profit, margin.

    Only cities with both sales and expenses in the period appear.
    """
    monday = as_of - dt.timedelta(days=as_of.weekday())
    rep = metrics.period_summary(clean_sales(spark, root, (monday, as_of)), clean_expenses(spark, root, (monday, as_of)),
                                 regions(spark, root), monday, as_of)
    return rep.select(F.lit(as_of).alias("as_of_date"), *rep.columns)


def week_to_date_profit_all_regions(spark: SparkSession, root: str,
                                    as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Week-to-date regional profit keeping cities with only sales or only expenses."""
    monday = as_of - dt.timedelta(days=as_of.weekday())
    rep = metrics.period_summary(clean_sales(spark, root, (monday, as_of)), clean_expenses(spark, root, (monday, as_of)),
                                 regions(spark, root), monday, as_of, keep_one_sided=True)
    return rep.select(F.lit(as_of).alias("as_of_date"), *rep.columns)


def last_week_regional_summary(spark: SparkSession, root: str,
                               as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Per city over the last full Monday-to-Sunday week before as_of's week."""
    monday = as_of - dt.timedelta(days=as_of.weekday())
    prev = monday - dt.timedelta(days=7)
    week = (prev, monday - dt.timedelta(days=1))
    rep = metrics.period_summary(clean_sales(spark, root, week), clean_expenses(spark, root, week),
                                 regions(spark, root), prev, monday, end_inclusive=False,
                                 round_avg=False)
    return rep.select(F.lit(prev).alias("week_start"), *rep.columns)


def trailing_sales_summary(spark: SparkSession, root: str,
                           as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Per region, week of month and weekday over the eight days from as_of - 7 onward."""
    recent = sales_load_clean(spark, root, use_mark=False, days=(as_of - dt.timedelta(days=7), None))
    return metrics.trailing_sales_summary(recent, as_of, 7)


def week_of_month_variants(spark: SparkSession, root: str) -> DataFrame:
    """Week of month of every clean sale date, under the default rule and three anchors."""
    dates = (clean_sales(spark, root).select("event_date")
             .filter(F.col("event_date").isNotNull()).distinct())
    d = F.col("event_date")
    return dates.select(d, week_of_month(d).alias("week_of_month"),
                        week_of_month_first_day(d).alias("wom_first_day"),
                        week_of_month_prev_month(d).alias("wom_prev_month"),
                        week_of_month_month_end(d).alias("wom_month_end"))


def week_to_date_from_tables(spark: SparkSession, sales_table: str, expenses_table: str,
                             regions: DataFrame, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Week-to-date regional profit read from the clean fact tables the streams write.

    Both tables are partitioned by event_date, so the week's date range is
    applied as a partition filter: only that week's folders are read.
    """
    from tillflow.plans.streams import EXPENSES_DDL, SALES_DDL
    monday = as_of - dt.timedelta(days=as_of.weekday())
    sales = spark.read.schema(SALES_DDL).parquet(sales_table)
    expenses = spark.read.schema(EXPENSES_DDL).parquet(expenses_table)
    in_week = (F.col("event_date") >= F.lit(monday)) & (F.col("event_date") <= F.lit(as_of))
    rep = metrics.period_summary(sales.filter(in_week), expenses.filter(in_week), regions, monday, as_of)
    return rep.select(F.lit(as_of).alias("as_of_date"), *rep.columns)


def sales_by_role_and_department(spark: SparkSession, root: str) -> DataFrame:
    """Revenue and orders per employee role and department as they were on each sale's date.

    Clean sales are matched to the employee's type-2 version valid on the sale's
    event date (rebuilt from the whole change log); sales with no valid version
    are reported under null role and department.
    """
    versions = history_versions(change_log(spark, root))
    sales = clean_sales(spark, root).select("sales_id", "employee_id", "amount", "event_date")
    attributed = attribute_to_versions(sales, versions)
    return attributed.groupBy("role", "department").agg(
        F.count(F.lit(1)).alias("total_orders"), F.sum("amount").alias("total_revenue"))


def regional_profit_week_over_week(spark: SparkSession, root: str,
                                   as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Per city: the last full week's revenue, expenses and profit next to the week before.

    Both weeks are aggregated in one pass keyed by (region, week) and then put
    side by side; a city with activity in either week appears, missing sums
    are 0, and the changes are last week minus the week before.
    """
    from tillflow.functions.calendar import week_start
    monday = as_of - dt.timedelta(days=as_of.weekday())
    last, before = monday - dt.timedelta(days=7), monday - dt.timedelta(days=14)
    weeks = (before, monday - dt.timedelta(days=1))
    ledger = metrics.ledger_union(clean_sales(spark, root, weeks), clean_expenses(spark, root, weeks))
    d = F.to_date("event_time")
    weekly = (ledger.filter((d >= F.lit(before)) & (d < F.lit(monday)))
              .groupBy("region_id", week_start(d).alias("week"))
              .agg(F.sum("sales").alias("revenue"), F.sum("expenses").alias("expenses")))
    zero = F.lit(0).cast("bigint")
    side = (weekly.groupBy("region_id").agg(
        *[F.coalesce(F.sum(F.when(F.col("week") == F.lit(w), F.col(c))), zero).alias(f"{p}_{c}")
          for p, w in (("this", last), ("prev", before)) for c in ("revenue", "expenses")]))
    out = metrics.with_city(side, regions(spark, root))
    this_profit = F.col("this_revenue") - F.col("this_expenses")
    prev_profit = F.col("prev_revenue") - F.col("prev_expenses")
    return out.select(
        F.lit(last).alias("week_start"), "city",
        F.col("this_revenue").alias("total_revenue"), F.col("prev_revenue").alias("prev_total_revenue"),
        (F.col("this_revenue") - F.col("prev_revenue")).alias("revenue_change"),
        F.col("this_expenses").alias("total_expenses"), F.col("prev_expenses").alias("prev_total_expenses"),
        this_profit.alias("profit"), prev_profit.alias("prev_profit"),
        (this_profit - prev_profit).alias("profit_change"))


def expense_type_canonical_totals(spark: SparkSession, root: str) -> DataFrame:
    """Expense totals per city and type, with case, padding and synonyms mapped to one name."""
    return metrics.expense_type_totals(clean_expenses(spark, root), regions(spark, root))


def weekly_product_ranking(spark: SparkSession, root: str) -> DataFrame:
    """Per city and week, every product sold by revenue, with its rank of the week before."""
    return metrics.weekly_product_ranking(clean_sales(spark, root), regions(spark, root))


def payroll_staff_audit(spark: SparkSession, root: str) -> DataFrame:
    """Employees unpaid on a pay day, paid while not on staff, or paid more than once."""
    return payroll_exceptions(clean_expenses(spark, root), history_versions(change_log(spark, root)))


def distinct_sellers_by_period(spark: SparkSession, root: str) -> DataFrame:
    """Distinct sellers and products per city for days, weeks and months, from stored hourly summaries."""
    path = scratch_path(spark, "hourly-summaries")
    store_summaries(clean_sales(spark, root), path)
    return distinct_by_period(read_or_empty(spark, path, SUMMARY_DDL), regions(spark, root))


def daily_revenue_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Per day, the money sent as sales and where it went: repeated, refunded, rejected, in an unknown region, or reported."""
    prepare(spark)
    return daily_reconciliation(read_topic(spark, root, "sales"), regions(spark, root))


def monthly_workforce_changes(spark: SparkSession, root: str) -> DataFrame:
    """Per month and region: staff at start and end, joiners, leavers, moves between regions and salaries."""
    changes = monthly_changes(history_versions(change_log(spark, root)))
    cities = regions(spark, root).withColumnRenamed("region_name", "city")
    return changes.join(cities, "region_id", "left").select("month_start", "region_id", "city", *COUNTS)


def regional_revenue_forecast(spark: SparkSession, root: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Each city's revenue forecast for seven days from ``as_of`` on, next to what was really sold."""
    rows = revenue_forecast(clean_sales(spark, root), as_of)
    return metrics.with_city(rows, regions(spark, root)).select("region_id", "city", "forecast_date", "forecast_revenue", "actual_revenue")
