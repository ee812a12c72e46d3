"""Delivering records to streams in daily runs, and the streams that consume them.

Production jobs run once a day with ``availableNow``: each run sees the records
that arrived that day as one micro-batch, and the checkpoint carries watermarks
and state to the next run.  :func:`deliver_daily` replays a topic that way:
before each run it lands that day's distinct records (by broker time) in the
folder the stream reads, as the raw landing job would.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillflow.operators import quality
from tillflow.operators.parse import parse_expenses, parse_sales
from tillflow.schemas import MESSAGE, RECORD_KEY
from tillflow.session import DEFAULT_CONF, session_conf
from tillflow.sources.topics import distinct_records, read_or_empty
from tillflow.streaming.runner import file_sink, make_folder, move_folder, run_available_now

SALE_COLUMNS = ["sales_id", "employee_id", "region_id", "product_id", "quantity", "amount",
                "event_time"]
KEPT_DDL = ("sales_id bigint, employee_id bigint, region_id int, product_id int, quantity int, "
            "amount bigint, event_time timestamp, run_date date")
FILE_RECORDS = 20_000
# Every run loads the state that the last one left.  RocksDB copies it as files, off the JVM heap.
# With changelogs it would apply all earlier changes again, as runs end before a snapshot is due.
STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": DEFAULT_CONF["spark.sql.streaming.stateStore.providerClass"],
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "false",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",  # it would look up every key once more
}
# A run normally ends with a batch without data, which loads and commits the whole state once more
# to apply the new watermark.  The next run applies it too, if it takes the newest one for late rows.
ONE_BATCH_CONF = {
    "spark.sql.streaming.noDataMicroBatches.enabled": "false",
    "spark.sql.streaming.statefulOperator.allowMultiple": "false",
}


def run_dates(messages: DataFrame) -> list[dt.date]:
    """The UTC dates of broker time that have records, oldest first (one per run)."""
    rows = messages.select(F.to_date("timestamp").alias("d")).distinct().orderBy("d").collect()
    return [r["d"] for r in rows if r["d"] is not None]


def deliver_daily(messages: DataFrame, inbox: str, run: Callable[[dt.date], None]) -> list[dt.date]:
    """For each broker date, land its distinct records in ``inbox/run_date=<d>``, then ``run(d)``.

    One job first writes the distinct records into one folder per day (``<inbox>-by-day``), and
    each run is handed its folder by renaming it.  No file holds more than ``FILE_RECORDS``
    records, so that a stream parses a large day in many tasks.
    """
    staged = f"{inbox}-by-day"
    records = distinct_records(messages).withColumn("run_date", F.to_date("timestamp"))
    records.write.option("maxRecordsPerFile", FILE_RECORDS).partitionBy("run_date").parquet(staged)
    spark = messages.sparkSession
    dates = run_dates(read_or_empty(spark, staged, messages.schema).select("timestamp"))
    make_folder(spark, inbox)
    with session_conf(spark, STATE_CONF):
        for d in dates:
            move_folder(spark, f"{staged}/run_date={d.isoformat()}", f"{inbox}/run_date={d.isoformat()}")
            run(d)
    return dates


def inbox_stream(spark: SparkSession, inbox: str) -> DataFrame:
    """Stream of the records landed in ``inbox``, with their ``run_date``."""
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in MESSAGE.fields)
    return spark.readStream.schema(f"{schema}, run_date date").parquet(inbox)


def sales_dedup(records: DataFrame, delay: str = "10 minutes", bounded: bool = False) -> DataFrame:
    """Sales deduplicated on sales_id under an event-time watermark of ``delay``.

    Rows with event time at or behind the watermark are dropped as late (a null
    event time is never late).  By default an id is remembered for good, so a
    re-sent sale is never emitted twice; ``bounded`` forgets an id once the
    watermark passes its event time plus ``delay``, which keeps state bounded.
    """
    sales = parse_sales(records, keep_envelope=False, extra=("run_date",), times=("event_time",))
    sales = sales.withWatermark("event_time", delay)
    kept = (sales.dropDuplicatesWithinWatermark(["sales_id"]) if bounded
            else sales.dropDuplicates(["sales_id"]))
    return kept.select(*SALE_COLUMNS, "run_date")


def run_sales_dedup(spark: SparkSession, inbox: str, kept: str, checkpoint: str, delay: str = "10 minutes",
                    bounded: bool = False) -> StreamingQuery:
    """Run :func:`sales_dedup` once over what has arrived in ``inbox``, adding to the table ``kept``.

    The ``bounded`` form needs the batch without data: it forgets ids before the next run.
    """
    stream = sales_dedup(inbox_stream(spark, inbox), delay, bounded)
    with session_conf(spark, {} if bounded else ONE_BATCH_CONF):
        return run_available_now(file_sink(stream, kept, checkpoint))


def valid_expenses(records: DataFrame) -> DataFrame:
    """Expenses that pass the clean table's rules: their record key, event_time and run_date."""
    parsed = parse_expenses(records, extra=("run_date",))
    return quality.split(quality.classify(parsed, quality.expenses_rules()))[0].select(*RECORD_KEY, "event_time", "run_date")


def expenses_in_open_hours(records: DataFrame, delay: str = "30 minutes") -> DataFrame:
    """Valid expenses whose hour the watermark of ``delay`` has not closed.

    Deduplicating on the hour and the record key passes every record on, but drops those of
    a closed hour one by one, so the stream's metrics count them.  State is cleared as hours close.
    """
    hours = valid_expenses(records).withWatermark("event_time", delay)
    return hours.select(F.window("event_time", "1 hour").alias("hour"), *RECORD_KEY, "run_date").dropDuplicates(["hour", *RECORD_KEY])
