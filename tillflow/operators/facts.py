"""Clean and quarantined fact rows (sales, expenses) and the region dimension.

The same functions serve batch backfills and streams: pass ``watermark`` to
bound the deduplication of a stream by event time.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillflow.functions.calendar import calendar_columns
from tillflow.functions.text import title_case
from tillflow.operators import quality
from tillflow.operators.dedup import latest_per_key
from tillflow.operators.parse import parse_expenses, parse_regions, parse_sales
from tillflow.schemas import RECORD_KEY
from tillflow.sources.control import newer_than_mark
from tillflow.sources.topics import distinct_records

SALES_COLUMNS = ["sales_id", "employee_id", "region_id", "product_id", "quantity", "amount",
                 "event_time", "hour", "event_date", "month", "day", "day_of_week", "is_weekend",
                 "week_of_month", "year", "processed_time"]

EXPENSES_COLUMNS = ["expense_id", "employee_id", "region_id", "expense_type", "expense_amount",
                    "event_time", "hour", "event_date", "day", "day_of_week", "month", "is_weekend",
                    "week_of_month", "year", "processed_time"]

LOAD_SALES_COLUMNS = ["sales_id", "employee_id", "region_id", "product_id", "quantity", "amount",
                      "event_time", "ingestion_time"]

LOAD_EXPENSES_COLUMNS = ["expense_id", "employee_id", "region_id", "expense_type", "expense_amount",
                         "event_time", "ingestion_time"]


def _now(now: Column | None) -> Column:
    return now if now is not None else F.current_timestamp()


def within_days(df: DataFrame, days: tuple[dt.date, dt.date | None] | None) -> DataFrame:
    """Rows whose event date lies between two days, both included, or from the first on (all rows without ``days``)."""
    if days is None:
        return df
    first, last = days
    df = df.filter(F.col("event_time") >= F.lit(first))
    return df if last is None else df.filter(F.col("event_time") < F.lit(last + dt.timedelta(days=1)))


def classified_sales(messages: DataFrame, now: Column | None = None, watermark: str | None = None,
                     days: tuple[dt.date, dt.date] | None = None) -> DataFrame:
    """Parse, keep one row per sales_id, add calendar columns and a reject reason.

    One row per sales_id also removes replayed records (copies share the id), so
    a single shuffle does both.  With ``watermark`` (streams), rows whose event
    time is at or behind the watermark are dropped as late, while the ids seen
    stay in state, so a re-sent sale is never emitted twice.  ``days`` keeps a
    range of event dates, before anything is shuffled.
    """
    sales = within_days(parse_sales(messages, keep_envelope=False, times=("event_time",)), days)
    if watermark:
        sales = sales.withWatermark("event_time", watermark)
    sales = sales.dropDuplicates(["sales_id"])
    sales = calendar_columns(sales).withColumn("processed_time", _now(now))
    return quality.classify(sales.select(*SALES_COLUMNS), quality.sales_rules())


def accounted_sales(records: DataFrame, now: Column | None = None) -> DataFrame:
    """Sales as :func:`classified_sales` gives them, with ``record_count``, how many records each stands for.

    ``records`` holds each broker record once.  Of the records with one sales_id the first by
    topic, partition and offset is kept, so the same records always give the same rows; all
    null ids are one id.
    """
    parsed = parse_sales(records)
    sale = F.struct(*[c for c in parsed.columns if c not in ("sales_id", *RECORD_KEY, "timestamp")])
    kept = parsed.groupBy("sales_id").agg(F.min_by(sale, F.struct(*RECORD_KEY)).alias("_sale"), F.count(F.lit(1)).alias("record_count"))
    sales = calendar_columns(kept.select("sales_id", "_sale.*", "record_count")).withColumn("processed_time", _now(now))
    return quality.classify(sales.select(*SALES_COLUMNS, "record_count"), quality.sales_rules())


def classified_expenses(messages: DataFrame, now: Column | None = None, distinct: bool = True,
                        days: tuple[dt.date, dt.date] | None = None) -> DataFrame:
    """Parse expenses, title-case the type, add calendar columns and a reject reason.

    Re-sent payloads in new records are kept (no business-key deduplication);
    only replayed copies of one record are dropped when ``distinct``.
    """
    exp = within_days(parse_expenses(messages, keep_envelope=distinct), days)
    if distinct:
        exp = distinct_records(exp)
    exp = exp.withColumn("expense_type", title_case("expense_type"))
    exp = calendar_columns(exp).withColumn("processed_time", _now(now))
    return quality.classify(exp.select(*EXPENSES_COLUMNS), quality.expenses_rules())


def region_names(messages: DataFrame) -> DataFrame:
    """Region dimension: the latest name sent for each region id.

    Latest by event time, then payload ingestion time, then broker time.  Names
    are kept exactly as sent; the operation field is ignored.
    """
    regions = parse_regions(messages).filter(F.col("region_id").isNotNull())
    latest = latest_per_key(regions.select("region_id", "region_name", "event_time",
                                           "ingestion_time", "timestamp"),
                            ["region_id"], ["event_time", "ingestion_time", "timestamp"])
    return latest.select("region_id", "region_name")


def region_reload(messages: DataFrame) -> DataFrame:
    """Every distinct region record as (region_id, city, ingestion_time), nothing filtered."""
    regions = distinct_records(parse_regions(messages))
    return regions.select("region_id", F.col("region_name").alias("city"), "ingestion_time")


def classified_sales_load(messages: DataFrame, mark: Column | None, days: tuple[dt.date, dt.date | None] | None = None) -> DataFrame:
    """Incremental batch sales: records newer than the mark, one per sales_id, strict rules; of some event dates only with ``days``."""
    sales = within_days(parse_sales(messages, keep_envelope=False), days)
    sales = newer_than_mark(sales, "ingestion_time", mark).dropDuplicates(["sales_id"])
    return quality.classify(sales.select(*LOAD_SALES_COLUMNS), quality.sales_strict_rules())


def sales_load_outputs(classified: DataFrame, now: Column | None = None) -> tuple[DataFrame, DataFrame]:
    """(clean rows stamped with the load time, quarantined rows with payload time)."""
    good, bad = quality.split(classified)
    good = good.withColumn("ingestion_time", _now(now)).select(*LOAD_SALES_COLUMNS)
    return good, bad.select(*LOAD_SALES_COLUMNS, "reject_reason")


def classified_expenses_load(messages: DataFrame, mark: Column | None) -> DataFrame:
    """Incremental batch expenses: distinct records newer than the mark, sign rules only."""
    exp = distinct_records(parse_expenses(messages))
    exp = newer_than_mark(exp, "ingestion_time", mark)
    return quality.classify(exp.select(*LOAD_EXPENSES_COLUMNS), quality.expenses_sign_rules())


def expenses_load_outputs(classified: DataFrame, now: Column | None = None) -> tuple[DataFrame, DataFrame]:
    """(clean rows with lower-cased type and load time, quarantined rows as sent)."""
    good, bad = quality.split(classified)
    good = (good.withColumn("expense_type", F.lower("expense_type"))
                .withColumn("ingestion_time", _now(now)).select(*LOAD_EXPENSES_COLUMNS))
    return good, bad.select(*LOAD_EXPENSES_COLUMNS, "reject_reason")
