"""Small tables kept as numbered states: a new state is one file, and the newest state counts."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillflow.sources.sinks import batch_append


def stored(spark: SparkSession, path: str) -> DataFrame | None:
    """The table at ``path``, or None where nothing has been written."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as exc:
        if exc.getCondition() not in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            raise
        return None


def state_number(spark: SparkSession, path: str) -> int:
    """The number of the newest state, 0 where there is none."""
    states = stored(spark, path)
    return (None if states is None else states.agg(F.max("state")).first()[0]) or 0


def newest_state(spark: SparkSession, path: str) -> DataFrame | None:
    """The newest state, or None where there is none."""
    newest = state_number(spark, path)
    return spark.read.parquet(path).filter(F.col("state") == newest).drop("state") if newest else None


def add_state(table: DataFrame, path: str) -> None:
    """Add a state in one file, so that readers see all of it or nothing."""
    number = state_number(table.sparkSession, path) + 1
    batch_append(table.withColumn("state", F.lit(number).cast("bigint")).coalesce(1), path)
