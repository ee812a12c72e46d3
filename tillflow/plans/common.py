"""Shared inputs of the jobs: clean facts and the region dimension in batch form."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from tillflow.operators import facts, quality
from tillflow.session import use_utc
from tillflow.sources.topics import read_table, read_topic

# Report date used by the dated reports when the caller gives none.
DEFAULT_AS_OF = dt.date(2026, 1, 28)


def prepare(spark: SparkSession) -> None:
    """Session settings every job expects (UTC business time)."""
    use_utc(spark)


def silver_sales(spark: SparkSession, root: str, days: tuple[dt.date, dt.date] | None = None) -> DataFrame:
    """Sales classified with reject reasons, as the sales build computes them in batch."""
    prepare(spark)
    return facts.classified_sales(read_topic(spark, root, "sales"), days=days)


def silver_expenses(spark: SparkSession, root: str, days: tuple[dt.date, dt.date] | None = None) -> DataFrame:
    """Expenses classified with reject reasons, as the expenses build computes them in batch."""
    prepare(spark)
    return facts.classified_expenses(read_topic(spark, root, "expenses"), days=days)


def clean_sales(spark: SparkSession, root: str, days: tuple[dt.date, dt.date] | None = None) -> DataFrame:
    return quality.split(silver_sales(spark, root, days))[0]


def clean_expenses(spark: SparkSession, root: str, days: tuple[dt.date, dt.date] | None = None) -> DataFrame:
    return quality.split(silver_expenses(spark, root, days))[0]


def regions(spark: SparkSession, root: str) -> DataFrame:
    """Region dimension: latest name per region id."""
    prepare(spark)
    return facts.region_names(read_topic(spark, root, "regions"))


def control(spark: SparkSession, root: str) -> DataFrame:
    """The control table of progress marks."""
    return read_table(spark, root, "progress_marks")
