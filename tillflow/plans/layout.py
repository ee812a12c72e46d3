"""Bringing an older clean sales table to the current layout."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillflow.functions.calendar import month_name
from tillflow.sources.sinks import add_columns


def sales_with_month_and_year(older: DataFrame) -> DataFrame:
    """Add ``month`` after event_date and ``year`` (bigint) after week_of_month.

    Both are filled for existing rows from event_date; every other column keeps
    its position.
    """
    return add_columns(older, [
        ("month", month_name("event_date"), "event_date"),
        ("year", F.year("event_date").cast("bigint"), "week_of_month"),
    ])
