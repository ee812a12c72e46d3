"""Batch jobs with writes: appends, mark advance, reruns, partition replacement."""

from __future__ import annotations

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from tillflow.plans import cdc, jobs, ledger
from tillflow.schemas import CONTROL, EMPLOYEE_IMAGE, MESSAGE
from tillflow.session import scratch_path
from tillflow.sources import newfiles


def _marks(spark, target):
    return {r["topic_name"]: (r["last_ingestion_time"], r["last_version"])
            for r in jobs.control_table(spark, "", target).collect()}


def test_sales_and_expense_loads_append_then_rerun_adds_nothing(spark, odd):
    target = scratch_path(spark, "test-loads")
    jobs.run_sales_load(spark, odd, target)
    jobs.run_expenses_load(spark, odd, target)
    clean = spark.read.parquet(f"{target}/sales").count()
    bad = spark.read.parquet(f"{target}/sales_quarantine").count()
    first = _marks(spark, target)
    assert clean > 0 and bad > 0
    assert first["sales"][0] is not None and first["expenses"][0] is not None
    jobs.run_sales_load(spark, odd, target)
    jobs.run_expenses_load(spark, odd, target)
    assert spark.read.parquet(f"{target}/sales").count() == clean
    assert spark.read.parquet(f"{target}/sales_quarantine").count() == bad
    assert _marks(spark, target) == first
    # Clean rows carry the load time, unique sales ids, and only strict-valid values.
    rows = spark.read.parquet(f"{target}/sales")
    assert rows.select("sales_id").distinct().count() == clean
    assert rows.filter((F.col("quantity") <= 0) | (F.col("amount") <= 0) | F.col("product_id").isNull()).count() == 0


def test_interrupted_load_is_repeated_without_adding_rows(spark, odd, monkeypatch):
    target = scratch_path(spark, "test-interrupted")

    def stop(*_):
        raise KeyboardInterrupt

    with monkeypatch.context() as patched:
        patched.setattr(jobs, "save_control", stop)
        for job in (jobs.run_sales_load, jobs.run_employee_merge):
            with pytest.raises(KeyboardInterrupt):
                job(spark, odd, target)
    clean = spark.read.parquet(f"{target}/sales").count()
    jobs.run_sales_load(spark, odd, target)
    jobs.run_employee_merge(spark, odd, target)
    assert spark.read.parquet(f"{target}/sales").count() == clean > 0
    assert jobs.employee_dimension(spark, odd, target).count() == cdc.employee_dimension_merge(spark, odd).count()


def test_employee_merge_keeps_keys_unique_and_reruns_change_nothing(spark, odd):
    target = scratch_path(spark, "test-emp")
    jobs.run_employee_merge(spark, odd, target)
    first = jobs.employee_dimension(spark, odd, target)
    assert first.count() > spark.read.parquet(f"{odd}/employee_dimension.parquet").count()
    jobs.run_employee_merge(spark, odd, target)
    dim = jobs.employee_dimension(spark, odd, target)
    assert sorted(map(str, dim.collect())) == sorted(map(str, first.collect()))
    assert dim.select("emp_sk").distinct().count() == dim.count()


def _changes(spark, *rows):
    """A change log of made-up changes: (employee, operation, day of January, salary after it)."""
    images = [f"cast(null as {f.dataType.simpleString()}) as after_{f.name}" for f in EMPLOYEE_IMAGE.fields if f.name != "salary"]
    made = spark.createDataFrame([(e, o, dt.datetime(2026, 1, d), s) for e, o, d, s in rows],
                                 "employee_id bigint, operation string, event_time timestamp, after_salary bigint")
    return made.selectExpr("*", "event_time as ingestion_time", *images)


def test_separate_loads_leave_at_most_one_current_version(spark):
    dim = spark.createDataFrame([], "emp_sk bigint, employee_id bigint, employee_name string, role string, department string, region_id int, "
                                "joining_date date, salary bigint, from_date date, to_date date, is_current boolean, is_deleted boolean, ingestion_time timestamp")
    for load in ([(1, "I", 2, 10), (2, "I", 2, 20), (3, "D", 2, None)], [(1, "U", 5, 11), (2, "U", 1, 21)],
                 [(1, "D", 7, None), (2, "I", 8, 22), (2, "U", 9, 23), (4, "I", 3, 40), (4, "D", 4, None)]):
        dim = cdc.merged_dimension(dim, _changes(spark, *load)).checkpoint()
    found = dim.selectExpr("employee_id", "salary", "day(from_date)", "day(to_date)", "is_current", "is_deleted").collect()
    assert sorted(map(tuple, found), key=lambda r: r[:2]) == [
        (1, 10, 2, 5, False, False), (1, 11, 5, 7, False, True),
        (2, 20, 2, 2, False, False), (2, 21, 2, 8, False, False), (2, 22, 8, 9, False, False), (2, 23, 9, None, True, False),
        (4, 40, 3, 4, False, True)]
    assert dim.select("emp_sk").distinct().count() == dim.count()


def test_ledger_merge_rewrites_ledger_and_records_feed(spark, odd):
    target = scratch_path(spark, "test-ledger")
    before = spark.read.parquet(f"{odd}/sale_ledger.parquet")
    jobs.run_ledger_merge(spark, odd, target)
    after = spark.read.parquet(f"{target}/sale_ledger")
    feed = spark.read.parquet(f"{target}/ledger_feed")
    signed = feed.select(F.when(F.col("_change_type") == "update_preimage", -F.col("amount"))
                         .otherwise(F.col("amount")).alias("a")).agg(F.sum("a")).collect()[0][0] or 0
    total = lambda df: df.agg(F.sum(F.coalesce("amount", F.lit(0)))).collect()[0][0]
    assert total(after) - total(before) == signed
    assert after.select("sale_id", "sale_date").distinct().count() == after.count()
    rows = after.count()
    expected = spark.read.parquet(f"{odd}/sale_ledger.parquet").select("sale_id", "sale_date").union(
        spark.read.parquet(f"{odd}/sale_updates.parquet").select("sale_id", "sale_date")).distinct()
    assert rows <= expected.count()
    jobs.run_ledger_merge(spark, odd, target)
    assert spark.read.parquet(f"{target}/sale_ledger").count() == rows
    # The merged ledger equals the one-shot upsert over the whole ledger.
    from tillflow.plans import ledger as ledger_plans
    whole = ledger_plans.ledger_upsert(spark, odd).select("sale_id", "product_id", "amount", "sale_date",
                                                          "ingestion_time")
    mine = spark.read.parquet(f"{target}/sale_ledger").select(*whole.columns)
    from collections import Counter
    assert Counter(map(tuple, mine.collect())) == Counter(map(tuple, whole.collect()))


def test_employee_initial_load_adds_only_unknown_employees(spark, odd):
    target = scratch_path(spark, "test-initial")
    known = {r[0] for r in jobs.employee_dimension(spark, odd, target).select("employee_id").collect()}
    first = {r[0] for r in cdc.employee_initial_load(spark, odd).select("employee_id").collect()}
    for _ in range(2):
        jobs.run_employee_initial_load(spark, odd, target)
        rows = jobs.employee_dimension(spark, odd, target)
        assert {r[0] for r in rows.select("employee_id").collect()} == known | first
        assert rows.count() == spark.read.parquet(f"{odd}/employee_dimension.parquet").count() + len(first - known)


def test_ledger_feed_is_consumed_once(spark, odd):
    target = scratch_path(spark, "test-feed")
    jobs.run_ledger_feed(spark, odd, target)
    changes = spark.read.parquet(f"{target}/ledger_net_change")
    expected = ledger.ledger_net_change_by_date(spark, odd)
    assert sorted(map(tuple, changes.select(*expected.columns).collect()), key=str) == sorted(map(tuple, expected.collect()), key=str)
    after = _marks(spark, target)
    assert after["sale_ledger"][1] == spark.read.parquet(f"{odd}/ledger_feed.parquet").agg(F.max("_commit_version")).first()[0]
    jobs.run_ledger_feed(spark, odd, target)
    assert _marks(spark, target) == after
    assert spark.read.parquet(f"{target}/ledger_net_change").count() == expected.count()


def test_last_week_replaces_only_its_partition(spark, small):
    table = f"{scratch_path(spark, 'test-weekly')}/weekly"
    jobs.publish_last_week(spark, small, table, dt.date(2026, 1, 28))
    jobs.publish_last_week(spark, small, table, dt.date(2026, 1, 21))
    weeks = lambda: sorted((r["week_start"], r["n"]) for r in
                           spark.read.parquet(table).groupBy("week_start").agg(F.count("*").alias("n")).collect())
    first = weeks()
    assert [w for w, _ in first] == [dt.date(2026, 1, 12), dt.date(2026, 1, 19)]
    jobs.publish_last_week(spark, small, table, dt.date(2026, 1, 28))
    assert weeks() == first
    # A week with no data empties its partition and keeps the others.
    jobs.publish_last_week(spark, small, table, dt.date(2030, 1, 9))
    assert weeks() == first


def test_compact_keeps_rows_and_writes_fewer_sorted_files(spark):
    import glob
    import os

    import pyarrow.parquet as pq

    from tillflow.sources.sinks import compact
    work = scratch_path(spark, "test-compact")
    rows = [(i, dt.date(2026, 1, 1 + i % 3), (i * 7) % 5) for i in range(600)]
    df = spark.createDataFrame(rows, "sales_id bigint, event_date date, region_id int")
    df.repartition(12).write.partitionBy("event_date").parquet(f"{work}/in")
    before = {d: len(glob.glob(f"{work}/in/{d}/*.parquet")) for d in os.listdir(f"{work}/in") if d.startswith("event_date=")}
    compact(spark.read.parquet(f"{work}/in"), f"{work}/out", "event_date", "region_id")
    out = spark.read.parquet(f"{work}/out")
    assert sorted(map(tuple, out.select("sales_id", "event_date", "region_id").collect())) == sorted(rows)
    for d, n in before.items():
        files = glob.glob(f"{work}/out/{d}/*.parquet")
        assert 0 < len(files) < n
        for f in files:
            regions = pq.read_table(f, columns=["region_id"]).column(0).to_pylist()
            assert regions == sorted(regions)


def test_add_columns_and_insert_rows(spark):
    from pyspark.sql import types as T

    from tillflow.sources.sinks import add_columns, insert_rows
    df = spark.createDataFrame([(1, dt.date(2026, 1, 2), 3)], "id bigint, event_date date, week int")
    out = add_columns(df, [("month", F.date_format("event_date", "MMMM"), "event_date"),
                           ("year", F.year("event_date").cast("bigint"), "week")])
    assert out.columns == ["id", "event_date", "month", "week", "year"]
    assert tuple(out.collect()[0]) == (1, dt.date(2026, 1, 2), "January", 3, 2026)
    schema = T.StructType([T.StructField("id", T.LongType()), T.StructField("name", T.StringType()),
                           T.StructField("amount", T.LongType())])
    shaped = insert_rows(spark.createDataFrame([(5, 7)], "amount int, id int"), schema)
    assert [f.name for f in shaped.schema.fields] == ["id", "name", "amount"]
    assert tuple(shaped.collect()[0]) == (7, None, 5)


def test_a_load_opens_only_files_with_newer_records(spark, tmp_path):
    def write(day, sales_id):
        # A sale made up for the test.
        sale = {"sales_id": sales_id, "employee_id": 1, "region_id": 1, "product_id": 1, "quantity": 1, "sales_amount": 5,
                "event_time": f"2026-01-{day} 08:00:00", "ingestion_time": f"2026-01-{day} 08:00:01"}
        row = (None, bytearray(json.dumps(sale).encode()), "t", 0, sales_id, dt.datetime(2026, 1, day), 0)
        spark.createDataFrame([row], MESSAGE).coalesce(1).write.mode("append").parquet(f"{tmp_path}/sales_messages.parquet")

    def loaded():
        jobs.run_sales_load(spark, str(tmp_path), f"{tmp_path}/out")
        return sorted(r.sales_id for r in spark.read.parquet(f"{tmp_path}/out/sales").collect())

    spark.createDataFrame([], CONTROL).write.parquet(f"{tmp_path}/progress_marks.parquet")
    write(10, 1)
    write(11, 2)
    assert loaded() == [1, 2]
    write(12, 3)
    index = f"{tmp_path}/out/files/sales"
    mark = F.lit("2026-01-11 08:00:01").cast("timestamp")
    assert len(newfiles.records_since(spark, str(tmp_path), "sales", mark, index).inputFiles()) == 1
    assert len(newfiles.records_since(spark, str(tmp_path), "sales", None, index).inputFiles()) == 3
    assert spark.read.parquet(index).count() == 3  # every file was parsed once
    assert loaded() == [1, 2, 3] == loaded()


def test_interrupted_ledger_merge_records_its_changes_once(spark, odd, monkeypatch):
    target = scratch_path(spark, "test-merge")

    def stop(*_):
        raise KeyboardInterrupt

    with monkeypatch.context() as patched, pytest.raises(KeyboardInterrupt):
        patched.setattr(jobs, "save_control", stop)
        jobs.run_ledger_merge(spark, odd, target)
    for _ in range(2):  # the second finds nothing new
        jobs.run_ledger_merge(spark, odd, target)
    columns = ["sale_id", "sale_date", "amount", "_change_type"]
    assert (sorted(map(str, spark.read.parquet(f"{target}/ledger_feed").select(*columns).collect()))
            == sorted(map(str, ledger.ledger_change_feed(spark, odd).select(*columns).collect())))
