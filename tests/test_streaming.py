"""Structured Streaming jobs: watermarks, dedup, restarts, replays and batch equivalence."""

from __future__ import annotations

import datetime as dt
import json
import os

import pytest
from pyspark.sql import functions as F

from tillflow.operators import metrics
from tillflow.plans import jobs, reports, streams
from tillflow.schemas import MESSAGE
from tillflow.session import scratch_path
from tillflow.streaming import bronze, runs
from tillflow.streaming.runner import file_sink, run_available_now
from tillflow.streaming.scd2_stream import DimensionStore, scd2_upkeep
from tillflow.sources.topics import read_topic

DAY = dt.datetime(2026, 1, 5)
SALES_SCHEMA = "sales_id bigint, region_id int, product_id int, quantity int, amount bigint, event_time timestamp"


def _regions(spark):
    return spark.createDataFrame([(1, "North")], "region_id int, region_name string")


def _record(i, payload, ts):
    return (str(i).encode(), json.dumps(payload).encode(), "retail.sales", 0, i, ts, 0)


def test_dedup_drops_rows_at_the_watermark_and_keeps_later_ones(spark):
    work = scratch_path(spark, "test-dedup")
    inbox, out, ck = f"{work}/in", f"{work}/out", f"{work}/ck"
    fmt = "%Y-%m-%d %H:%M:%S"

    def sale(i, sid, t):
        return _record(i, {"sales_id": sid, "event_time": t.strftime(fmt)}, DAY)

    def deliver(day, records):
        spark.createDataFrame(records, MESSAGE).write.mode("overwrite").parquet(f"{inbox}/run_date={day}")
        stream = runs.sales_dedup(runs.inbox_stream(spark, inbox))
        run_available_now(file_sink(stream, out, ck))
        return sorted(r["sales_id"] for r in spark.read.parquet(out).collect())

    t = DAY.replace(hour=10, minute=30)
    assert deliver("2026-01-05", [sale(0, 1, t), sale(1, 1, t)]) == [1]
    # Watermark is now 10:20: a new id exactly at it is late, one second later is kept,
    # and an id seen before is never kept again.
    later = [sale(2, 2, t - dt.timedelta(minutes=10)), sale(3, 3, t - dt.timedelta(minutes=10) + dt.timedelta(seconds=1)),
             sale(4, 1, t + dt.timedelta(hours=1))]
    assert deliver("2026-01-06", later) == [1, 3]


def test_a_dedup_run_commits_its_state_once_and_the_next_run_drops_late_rows(spark):
    work = scratch_path(spark, "test-dedup-run")
    inbox, kept = f"{work}/in", f"{work}/kept"

    def run(day, sales):
        records = [_record(i, {"sales_id": i, "event_time": t.strftime("%Y-%m-%d %H:%M:%S")}, DAY) for i, t in sales]
        spark.createDataFrame(records, MESSAGE).write.parquet(f"{inbox}/run_date={day}")
        batches = runs.run_sales_dedup(spark, inbox, kept, f"{work}/ck").recentProgress
        late = [op["numRowsDroppedByWatermark"] for b in batches for op in json.loads(b.json)["stateOperators"]]
        return late, sorted(r["sales_id"] for r in spark.read.parquet(kept).collect())

    t = DAY.replace(hour=10, minute=30)
    assert run("2026-01-05", [(1, t)]) == ([0], [1])
    assert run("2026-01-06", [(2, t - dt.timedelta(minutes=10)), (3, t), (1, t)]) == ([1], [1, 3])


def test_dedup_parses_only_the_fields_it_returns(spark):
    records = spark.createDataFrame([], MESSAGE).withColumn("run_date", F.lit(DAY.date()))
    plan = runs.sales_dedup(records)._jdf.queryExecution().optimizedPlan().toString()
    assert "event_time" in plan and "event_id" not in plan and "ingestion_time" not in plan


def test_a_large_day_is_delivered_in_many_files(spark, monkeypatch):
    monkeypatch.setattr(runs, "FILE_RECORDS", 3)
    inbox = f"{scratch_path(spark, 'test-delivery')}/in"
    rows = [_record(i, {"sales_id": i}, DAY + dt.timedelta(days=i // 20)) for i in range(22)]
    seen = []

    def run(day):
        landed = spark.read.schema(MESSAGE).parquet(inbox)
        most = landed.groupBy(F.input_file_name()).count().agg(F.max("count")).first()[0]
        seen.append((day, sorted(r.offset for r in landed.select("offset").collect()), most <= 3))

    runs.deliver_daily(spark.createDataFrame(rows + rows[:5], MESSAGE).coalesce(1), inbox, run)
    first = DAY.date()
    assert seen == [(first, list(range(20)), True), (first + dt.timedelta(days=1), list(range(22)), True)]


def test_bronze_landing_keeps_each_record_once_across_restarts(spark, odd):
    work = scratch_path(spark, "test-bronze")
    paths = bronze.land_topics(spark, odd, f"{work}/raw", f"{work}/ck", topics=["regions", "sales"])
    first = spark.read.parquet(paths["sales"]).count()
    bronze.land_topics(spark, odd, f"{work}/raw", f"{work}/ck", topics=["regions", "sales"])
    assert spark.read.parquet(paths["sales"]).count() == first
    distinct = read_topic(spark, odd, "sales").select("partition", "offset").distinct().count()
    assert first == distinct


def test_scd2_stream_batches_and_replay(spark):
    work = scratch_path(spark, "test-scd2")
    store = DimensionStore(spark, f"{work}/dim")
    inbox, ck = f"{work}/in", f"{work}/ck"

    def change(i, op, day, name):
        after = None if op == "D" else {"employee_name": name, "role": "r", "department": "d", "region_id": 1,
                                        "joining_date": "2026-01-01", "salary": 1}
        t = (DAY + dt.timedelta(days=day)).strftime("%Y-%m-%d %H:%M:%S")
        payload = {"employee_id": 7, "before": None, "after": after, "operation": op, "event_time": t,
                   "ingestion_time": t}
        return (b"7", json.dumps(payload).encode(), "retail.employees", 0, i, DAY + dt.timedelta(days=day), 0)

    for i, (op, name) in enumerate([("I", "a"), ("U", "b"), ("D", None)]):
        spark.createDataFrame([change(i, op, i, name)], MESSAGE).write.mode("overwrite") \
            .parquet(f"{inbox}/run_date=2026-01-0{5 + i}")
        run_available_now(scd2_upkeep(spark, runs.inbox_stream(spark, inbox), store, ck))
    versions = sorted(store.versions().collect(), key=lambda r: r["start_date"])
    assert [(r["employee_name"], r["is_current"], r["is_deleted"]) for r in versions] == [
        ("a", False, False), ("b", False, True)]
    control = "topic_name string, last_ingestion_time timestamp, last_version bigint"
    spark.createDataFrame([("employees", DAY, None), ("sales", DAY, 4)], control).write.parquet(f"{work}/progress_marks.parquet")
    for _ in range(2):
        jobs.run_dimension_mark(spark, work, f"{work}/out", store)
        marks = {r[0]: tuple(r[1:]) for r in jobs.control_table(spark, work, f"{work}/out").collect()}
        assert marks == {"employees": (DAY + dt.timedelta(days=2), 2), "sales": (DAY, 4)}
    assert len({r["employee_sk"] for r in versions}) == 2
    feed = sorted((r["_commit_version"], r["_change_type"]) for r in store.changes().collect())
    assert feed == [(0, "insert"), (1, "insert"), (1, "update_postimage"), (1, "update_preimage"),
                    (2, "update_postimage"), (2, "update_preimage")]
    # Replaying the last batch rewrites the same folder and changes nothing.
    from tillflow.operators.parse import flatten_cdc
    from tillflow.streaming.scd2_stream import apply_batch
    before = sorted(map(lambda r: (r["employee_sk"], r["end_date"]), store.versions().collect()))
    apply_batch(store, flatten_cdc(spark.read.parquet(f"{inbox}/run_date=2026-01-07")), 2)
    assert sorted(map(lambda r: (r["employee_sk"], r["end_date"]), store.versions().collect())) == before


def test_hourly_stream_equals_batch_on_published_windows(spark, small):
    stream_rows = streams.hourly_regional_sales(spark, small)
    batch_rows = reports.hourly_regional_sales_batch(spark, small)
    cols = ["window_start", "city", "total_revenue", "total_units_sold", "total_orders", "max_order_val",
            "min_order_val", "aov"]
    got = {tuple(r) for r in stream_rows.select(*cols).collect()}
    want = {tuple(r) for r in batch_rows.select(*cols).collect()}
    assert got and got <= want
    published = stream_rows.join(batch_rows.select("window_start", "city", F.col("uniq_prods_sold").alias("exact")),
                                 ["window_start", "city"])
    for r in published.select("uniq_prods_sold", "exact").collect():
        assert abs(r["uniq_prods_sold"] - r["exact"]) <= max(1, 0.1 * r["exact"])


def test_silver_stream_equals_batch_classification(spark, small):
    from tillflow.plans.common import silver_sales
    stream_clean = streams.silver_sales_build(spark, small).drop("processed_time")
    batch_clean = silver_sales(spark, small).filter("reject_reason IS NULL").drop("reject_reason", "processed_time")
    from collections import Counter
    assert Counter(map(tuple, stream_clean.collect())) == Counter(map(tuple, batch_clean.collect()))


def test_ledger_union_keeps_one_sided_regions(spark):
    sales = spark.createDataFrame([(1, DAY, 10)], "region_id int, event_time timestamp, amount bigint")
    expenses = spark.createDataFrame([(2, DAY, 4)], "region_id int, event_time timestamp, expense_amount bigint")
    regions = spark.createDataFrame([(1, "A"), (2, "B")], "region_id int, region_name string")
    rows = metrics.windowed_profit(metrics.ledger_union(sales, expenses), regions, "1 hour", True).collect()
    assert sorted((r["city"], r["total_sales"], r["total_expenses"], r["profit_margin"]) for r in rows) == [
        ("A", 10, 0, 100.0), ("B", 0, 4, 0.0)]


def test_daily_backfill_equals_streamed_dimension(spark):
    from tillflow.operators import scd2
    from tillflow.operators.parse import flatten_cdc
    work = scratch_path(spark, "test-backfill")
    store = DimensionStore(spark, f"{work}/dim")
    inbox, ck = f"{work}/in", f"{work}/ck"

    def change(i, emp, op, day, minute, name):
        after = None if op == "D" else {"employee_name": name, "role": "r", "department": "d", "region_id": 1,
                                        "joining_date": "2026-01-01", "salary": 1}
        t = (DAY + dt.timedelta(days=day, minutes=minute)).strftime("%Y-%m-%d %H:%M:%S")
        payload = {"employee_id": emp, "before": None, "after": after, "operation": op, "event_time": t,
                   "ingestion_time": t}
        arrival = DAY + dt.timedelta(days=day + (1 if minute < 0 else 0), hours=12)
        return (str(emp).encode(), json.dumps(payload).encode(), "retail.employees", 0, i, arrival, 0)

    # Made-up change events over four arrival days: same-day bursts, a late change that
    # arrives a day after a newer one, an insert on a live key and a delete then re-insert.
    days = [
        [change(0, 1, "I", 0, 0, "a"), change(1, 1, "U", 0, 5, "a2"), change(2, 2, "I", 0, 1, "b")],
        [change(3, 1, "U", 1, 0, "a3"), change(4, 2, "D", 1, 2, None), change(5, 3, "U", 1, 3, "c")],
        [change(6, 1, "U", 1, -30, "late"), change(7, 2, "I", 2, 0, "b2"), change(8, 3, "I", 2, 1, "c2")],
        [change(9, 1, "D", 3, 0, None), change(10, 4, "D", 3, 0, None)],
    ]
    for k, recs in enumerate(days):
        spark.createDataFrame(recs, MESSAGE).write.mode("overwrite").parquet(f"{inbox}/run_date=2026-01-{5 + k:02d}")
        run_available_now(scd2_upkeep(spark, runs.inbox_stream(spark, inbox), store, ck))
    cols = ["employee_id", "employee_name", "start_date", "end_date", "is_current", "is_deleted"]
    streamed = sorted(tuple(r) for r in store.versions().select(*cols).collect())
    rows = spark.read.parquet(inbox)
    flat = flatten_cdc(rows, keep_envelope=True).join(rows.select("offset", "run_date"), "offset")
    rebuilt = sorted(tuple(r) for r in scd2.daily_run_versions(flat).select(*cols).collect())
    assert streamed == rebuilt


def _bag(df):
    from collections import Counter
    return Counter(tuple(r) for r in df.collect())


def test_expense_and_change_log_streams_equal_their_batch_forms(spark, small):
    from tillflow.plans import cdc
    from tillflow.plans.common import silver_expenses
    streamed = streams.silver_expenses_build(spark, small).drop("processed_time")
    batch = silver_expenses(spark, small).filter("reject_reason IS NULL").drop("reject_reason", "processed_time")
    assert _bag(streamed) == _bag(batch)
    quarantined = streams.silver_expenses_quarantine(spark, small).drop("processed_time")
    batch_bad = silver_expenses(spark, small).filter("reject_reason IS NOT NULL").drop("processed_time")
    assert _bag(quarantined) == _bag(batch_bad)
    flat_stream = streams.employee_cdc_flatten(spark, small).drop("processed_time")
    flat_batch = cdc.employee_cdc_flatten(spark, small).drop("processed_time")
    assert _bag(flat_stream) == _bag(flat_batch)


def test_daily_stream_publishes_closed_days_of_the_batch_report(spark, small):
    stream_rows = streams.daily_regional_sales(spark, small)
    batch_rows = reports.daily_regional_sales_batch(spark, small)
    cols = ["window_start", "city", "total_revenue", "total_units_sold", "total_orders", "max_order_val",
            "min_order_val", "week_of_month", "day", "is_weekend"]
    got = {tuple(r) for r in stream_rows.select(*cols).collect()}
    want = {tuple(r) for r in batch_rows.select(*cols).collect()}
    assert got and got <= want
    last = max(r["window_start"] for r in batch_rows.select("window_start").collect())
    assert all(r[0] < last for r in got)


def test_week_to_date_from_silver_tables_prunes_dates_and_matches(spark, small, capsys):
    ws = streams.Workspace(spark, "test-wtd-tables")
    streams.run_silver(ws, small, sales=True, expenses=True, regions=True)
    regions = streams.silver.read_regions(spark, ws.table("regions"))
    from_tables = reports.week_to_date_from_tables(spark, ws.table("sales"), ws.table("expenses"), regions)
    from_tables.explain("formatted")
    plan = capsys.readouterr().out
    assert "PartitionFilters: [isnotnull(event_date" in plan
    assert _bag(from_tables) == _bag(reports.week_to_date_regional_profit(spark, small))


def test_hourly_expense_stream_equals_batch_on_published_windows(spark, small):
    stream_rows = streams.hourly_regional_expenses(spark, small)
    batch_rows = reports.hourly_regional_expenses_batch(spark, small)
    cols = ["window_start", "window_end", "hour", "city", "total_spent", "avg_spent_per_event"]
    got = {tuple(r) for r in stream_rows.select(*cols).collect()}
    want = {tuple(r) for r in batch_rows.select(*cols).collect()}
    assert got and got <= want
    both = stream_rows.join(batch_rows.select("window_start", "city", F.col("uniq_employees").alias("exact")),
                            ["window_start", "city"])
    for r in both.select("uniq_employees", "exact").collect():
        assert abs(r["uniq_employees"] - r["exact"]) <= max(1, 0.15 * r["exact"])


def test_missing_topic_fails_after_the_others_landed(spark, small, tmp_path):
    os.symlink(f"{small}/region_messages.parquet", f"{tmp_path}/region_messages.parquet")
    with pytest.raises(RuntimeError, match="expenses"):
        bronze.land_topics(spark, str(tmp_path), f"{tmp_path}/raw", f"{tmp_path}/state", ("regions", "expenses"))
    assert spark.read.parquet(f"{tmp_path}/raw/regions").count() > 0


def test_replayed_batch_reaches_later_streams_once(spark, tmp_path):
    from tillflow.streaming import silver
    from tillflow.streaming.runner import file_sink, run_available_now
    clean, bad, out = (f"{tmp_path}/{name}" for name in ("clean", "bad", "out"))
    write = silver._write_split(clean, bad)
    batch = spark.createDataFrame([(1, 10, None), (2, -5, "negative")], "id bigint, amount bigint, reject_reason string")
    for rows, batch_id in ((batch, 0), (batch, 0), (batch.filter("id = 1"), 1)):
        write(rows, batch_id)
        stream = silver.stream_batches(spark, clean, "id bigint, amount bigint, batch_id bigint")
        run_available_now(file_sink(stream, out, f"{tmp_path}/checkpoint"))
    assert sorted(map(tuple, spark.read.parquet(out).select("batch_id", "id", "amount").collect())) == [(0, 1, 10), (1, 1, 10)]
    assert spark.read.parquet(bad).count() == 1


def test_one_change_rewrites_one_bucket_of_the_dimension(spark):
    from tillflow.streaming.scd2_stream import apply_batch
    store = DimensionStore(spark, f"{scratch_path(spark, 'test-buckets')}/dim", buckets=4)
    image = "employee_name string, role string, department string, region_id int, joining_date date, salary bigint"
    fields = [c.split(" ")[0] for c in image.split(", ")]

    def changes(day, *rows):  # made-up changes: (employee, operation, name)
        t = DAY + dt.timedelta(days=day)
        flat = [(e, op, t, t, *(None if op == "D" else v for v in (name, "r", "d", 1, None, 1))) for e, op, name in rows]
        df = spark.createDataFrame(flat, "employee_id bigint, operation string, event_time timestamp, ingestion_time timestamp, " + image)
        return df.select("employee_id", "operation", "event_time", "ingestion_time", *[F.col(c).alias(f"after_{c}") for c in fields],
                         *[F.lit(None).cast(df.schema[c].dataType).alias(f"before_{c}") for c in fields])

    apply_batch(store, changes(0, *[(e, "I", f"n{e}") for e in range(40)]), 0)
    assert store.snapshot() == {b: 0 for b in range(4)}
    apply_batch(store, changes(1, (7, "U", "new")), 1)
    after = store.snapshot()
    assert sorted(after.values()) == [0, 0, 0, 1]
    names = {r.employee_id: r.employee_name for r in store.current().collect()}
    assert names == {e: "new" if e == 7 else f"n{e}" for e in range(40)}
    apply_batch(store, changes(1, (7, "U", "new")), 1)  # a replay
    assert store.snapshot() == after and store.versions().count() == 41
    apply_batch(store, changes(2), 2)  # nothing to apply
    assert store.snapshot() == after
    apply_batch(store, changes(3, *[(e, "D", None) for e in range(40)]), 3)  # no open version is left
    assert store.snapshot() == {} and store.current().isEmpty() and store.versions().count() == 41


def test_a_batch_reads_and_shuffles_the_stored_dimension_once(spark, monkeypatch):
    from tillflow.operators.parse import flatten_cdc
    from tillflow.streaming import scd2_stream
    store = DimensionStore(spark, f"{scratch_path(spark, 'test-one-pass')}/dim", buckets=4)
    plans, write = {}, scd2_stream.overwrite_batch

    def spy(df, table, batch_id, **options):
        if table == store.versions_path:
            plans[batch_id] = df._jdf.queryExecution().sparkPlan().toString()
        write(df, table, batch_id, **options)

    monkeypatch.setattr(scd2_stream, "overwrite_batch", spy)
    for batch_id, op in enumerate("IU"):  # made-up changes
        image = {"employee_name": op, "role": "r", "department": "d", "region_id": 1, "joining_date": "2026-01-01", "salary": 1}
        change = {"before": None, "after": image, "operation": op, "event_time": "2026-01-05 00:00:00", "ingestion_time": "2026-01-05 00:00:00"}
        rows = [(b"", json.dumps({"employee_id": e, **change}).encode(), "retail.employees", 0, e, DAY, 0) for e in range(9)]
        scd2_stream.apply_batch(store, flatten_cdc(spark.createDataFrame(rows, MESSAGE)), batch_id)
    assert plans[1].count("FileScan parquet") == 1
    versions = store.versions().collect()
    assert len({r.employee_sk for r in versions}) == len(versions) == 18
    assert {(r.employee_name, r.is_current) for r in versions} == {("I", False), ("U", True)}
