"""Replays, offset ranges, payroll checks, stored summaries and corrections on small rows."""

from __future__ import annotations

import datetime as dt
import json
import random

import pytest
from pyspark.sql import functions as F

from tillflow.operators import offsets, payroll, summaries
from tillflow.operators.parse import flatten_cdc, parse_expenses
from tillflow.plans import replay, reports
from tillflow.plans.common import clean_sales
from tillflow.schemas import MESSAGE
from tillflow.sources import states
from tillflow.streaming import bronze
from tillflow.streaming.runner import run_available_now

DAY = dt.datetime(2026, 1, 5)


def _write_topic(spark, root, topic, values, first=0):
    # Payloads are made up for the test.
    rows = [(b"1", v if v is None else bytearray(v.encode()), f"retail.{topic}", 0, first + i, DAY, 0) for i, v in enumerate(values)]
    spark.createDataFrame(rows, MESSAGE).coalesce(1).write.mode("append").parquet(f"{root}/{topic}_messages.parquet")


def _sale(sales_id, amount=5, **other):
    return json.dumps({"sales_id": sales_id, "employee_id": 1, "region_id": 1, "quantity": 1, "sales_amount": amount, "event_time": "2026-01-05 10:00:00"} | other)


def _expense(employee, kind="Salary", amount=100, expense_id=1, when="2026-01-30 08:00:00"):
    return json.dumps({"expense_id": expense_id, "employee_id": employee, "region_id": 1, "expense_type": kind, "expense_amount": amount, "event_time": when})


def test_text_fields_take_text_alone_and_nothing_follows_a_document(spark):
    values = [_expense(1), _expense(1, kind=7), _expense(1, kind={"a": 1}), _expense(1) + " more", _expense(1) + "{}", _expense(1) + " \n", None]
    messages = spark.createDataFrame([(None if v is None else bytearray(v.encode()), i) for i, v in enumerate(values)], "value binary, i int")
    rows = {r.i: (r.employee_id, r.expense_type) for r in parse_expenses(messages, keep_envelope=False, extra=("i",)).collect()}
    assert rows == {0: (1, "Salary"), 1: (1, None), 2: (1, None), 3: (None, None), 4: (None, None), 5: (1, "Salary"), 6: (None, None)}
    change = {"employee_id": 3, "after": {"employee_name": 5, "role": "r"}, "operation": "I"}
    row = flatten_cdc(spark.createDataFrame([(bytearray(json.dumps(change).encode()),)], "value binary")).first()
    assert (row.employee_id, row.after_employee_name, row.after_role, row.before_role, row.operation) == (3, None, "r", None, "I")


def test_replay_accounts_for_all_records_and_repeats_itself(spark, tmp_path, monkeypatch):
    root, target = str(tmp_path), f"{tmp_path}/clean"
    _write_topic(spark, root, "sales", [_sale(1), _sale(1, amount=9), _sale(2, amount=-1), _sale(None), "{", _sale(3, employee_id=None), None])
    _write_topic(spark, root, "expense", [_expense(1), _expense(1), _expense(None), _expense(2, amount=-5)])

    def land():
        bronze.land_topics(spark, root, f"{tmp_path}/raw", f"{tmp_path}/state", ("sales", "expenses"))

    def outcomes():
        return {(r.topic, r.outcome): r.record_count for r in replay.outcomes(spark, target).collect()}

    land()
    replay.replay_clean_tables(spark, f"{tmp_path}/raw", target)
    expected = {("sales", "clean"): 1, ("sales", "repeated"): 3, ("sales", "negative amount"): 1, ("sales", "null sales_id"): 1, ("sales", "null employee_id"): 1,
                ("expenses", "clean"): 2, ("expenses", "null employee_id"): 1, ("expenses", "negative amount"): 1}
    assert outcomes() == expected

    def tables():
        return {(t, f.__name__): sorted(map(tuple, f(spark, target, t).drop("processed_time").collect()), key=str)
                for t in ("sales", "expenses") for f in (replay.clean_table, replay.quarantine_table)}

    before = tables()
    assert [r[5] for r in before["sales", "clean_table"]] == [5]  # the first record of sale 1 counts
    replay.replay_clean_tables(spark, f"{tmp_path}/raw", target)
    assert (outcomes(), tables()) == (expected, before)

    # A replay that stops between the two topics leaves readers with the one before.
    _write_topic(spark, root, "sales", [_sale(4)], first=100)
    land()
    classified = replay._classified

    def stop(topic, raw):
        if topic == "expenses":
            raise KeyboardInterrupt
        return classified(topic, raw)

    with monkeypatch.context() as patched, pytest.raises(KeyboardInterrupt):
        patched.setattr(replay, "_classified", stop)
        replay.replay_clean_tables(spark, f"{tmp_path}/raw", target)
    assert (outcomes(), tables()) == (expected, before)
    replay.replay_clean_tables(spark, f"{tmp_path}/raw", target)
    assert outcomes() == expected | {("sales", "clean"): 2}
    assert len(tables()["sales", "clean_table"]) == 2


def test_ranges_equal_a_plain_scan_in_any_order(spark, monkeypatch):
    monkeypatch.setattr(offsets, "BLOCK", 7)
    landed = sorted(random.Random(5).sample(range(3, 90), 60))
    times = {o: DAY + dt.timedelta(minutes=o * 7 % 50) for o in landed}
    expected, before = [], None
    for o in landed:
        if before is None or o > before + 1:
            expected.append([o, o, 0 if before is None else o - before - 1, times[o], times[o]])
        expected[-1][1], expected[-1][3], expected[-1][4] = o, min(expected[-1][3], times[o]), max(expected[-1][4], times[o])
        before = o
    shuffled = random.Random(6).sample(landed, len(landed))
    ranges = spark.createDataFrame([], offsets.RANGES_DDL)
    for part in (shuffled[:25], shuffled[25:50], shuffled[40:]):
        records = spark.createDataFrame([("t", 0, o, times[o]) for o in part], "topic string, partition int, offset long, timestamp timestamp")
        ranges = offsets.merge_ranges(ranges.unionByName(offsets.offset_ranges(records)))
    got = sorted([r.first_offset, r.last_offset, r.missing_before, r.first_broker_time, r.last_broker_time] for r in offsets.with_gaps(ranges).collect())
    assert got == expected
    everything = spark.createDataFrame([("t", p, o) for p in (0, 1) for o in range(100)], "topic string, partition int, offset long")
    assert {(r.partition, r.offset) for r in offsets.not_landed(everything, ranges).collect()} == {(p, o) for p in (0, 1) for o in range(100)} - {(0, o) for o in landed}


def _history(spark, rows):
    return spark.createDataFrame(rows, "employee_id long, start_date date, end_date date")


def test_payroll_exceptions_equal_brute_force(spark):
    rng = random.Random(7)

    def day():
        return dt.date(2025, 11, 1) + dt.timedelta(days=rng.randrange(150))

    versions = [(e, *sorted([day(), day()])) if rng.random() < 0.7 else (e, day(), None) for e in range(40) for _ in range(rng.randrange(3))]
    paid = [(rng.randrange(45), rng.choice([1, 2, None]), rng.choice(["Salary", " SALARY\t", "Travel"]), rng.randrange(100),
             dt.datetime.combine(rng.choice([dt.date(2025, 12, 30), dt.date(2026, 2, 28), dt.date(2026, 2, 3), dt.date(2026, 3, 31)]), dt.time(9))) for _ in range(120)]
    paid.append((1, 1, "Salary", 5, None))
    expenses = spark.createDataFrame(paid, "employee_id long, expense_id long, expense_type string, expense_amount long, event_time timestamp")
    pay_day = {12: dt.date(2025, 12, 30), 2: dt.date(2026, 2, 28), 3: dt.date(2026, 3, 30)}
    payments = {}
    for employee, expense_id, kind, amount, when in paid:
        if when and kind.strip().lower() == "salary":
            payments.setdefault((pay_day[when.month], employee), []).append((expense_id, amount))
    expected = set()
    for d in {d for d, _ in payments}:
        for e in range(45):
            on_staff = any(v[0] == e and v[1] <= d and (v[2] is None or v[2] > d) for v in versions)
            got = payments.get((d, e), [])
            if (on_staff or got) and (len(got) != 1 or not on_staff):
                expected.add((d, e, on_staff, len(got), len({i for i, _ in got} - {None}), sum(a for _, a in got)))
    out = payroll.payroll_exceptions(expenses, _history(spark, versions))
    assert {tuple(r) for r in out.collect()} == expected
    assert payroll.payroll_exceptions(expenses.limit(0), _history(spark, versions)).count() == 0


def test_stored_summaries_count_each_seller_once_per_period(spark, small, tmp_path):
    path = str(tmp_path / "summaries")
    sales = clean_sales(spark, small).checkpoint()
    summaries.store_summaries(sales, path)
    first = sorted(map(tuple, spark.read.parquet(path).collect()), key=str)
    summaries.store_summaries(sales.filter("event_date = '2026-01-05'"), path)  # one day again
    assert sorted(map(tuple, spark.read.parquet(path).collect()), key=str) == first
    regions = spark.createDataFrame([(r, str(r)) for r in range(1, 9)], "region_id int, region_name string")
    got = summaries.distinct_by_period(spark.read.parquet(path), regions)
    starts = {"day": "event_date", "week": "to_date(date_trunc('week', event_date))", "month": "trunc(event_date, 'month')"}
    for period, start in starts.items():
        exact = sales.filter("event_time is not null").groupBy(F.expr(start).alias("period_start"), "region_id").agg(
            F.count(F.lit(1)).alias("n"), F.count_distinct("employee_id").alias("employees"), F.count_distinct("product_id").alias("products"))
        rows = got.filter(F.col("period") == period).join(exact, ["period_start", "region_id"]).collect()
        assert len(rows) == exact.filter("region_id between 1 and 8").count() > 0
        assert all(r.total_orders == r.n and abs(r.uniq_employees - r.employees) <= max(1, 0.15 * r.employees)
                   and abs(r.uniq_prods_sold - r.products) <= max(1, 0.1 * r.products) for r in rows)


def test_states_are_read_whole_and_newest(spark, tmp_path):
    path = str(tmp_path / "states")
    assert states.newest_state(spark, path) is None
    for value in (1, 2):
        states.add_state(spark.range(value), path)
    assert states.newest_state(spark, path).count() == 2


def test_payroll_report_covers_every_pay_day(spark, small):
    assert reports.payroll_staff_audit(spark, small).filter("on_staff and payments = 1").count() == 0


def test_landing_keeps_ranges_beside_the_records(spark, tmp_path):
    """A record three days behind the newest is kept; a copy that comes two days later is not."""
    def record(offset, day):
        return (bytearray(b"1"), bytearray(b"{}"), "t", 0, offset, dt.datetime(2026, 1, day), 0)

    for rows in [[record(1, 10), record(2, 12), record(2, 12)], [record(4, 9), record(1, 10)], [record(3, 9)]]:
        spark.createDataFrame(rows, MESSAGE).coalesce(1).write.mode("append").parquet(f"{tmp_path}/in")
        run_available_now(bronze.land(spark.readStream.schema(MESSAGE).parquet(f"{tmp_path}/in"), f"{tmp_path}/out", f"{tmp_path}/state"))
    assert sorted(r.offset for r in bronze.read_raw(spark, f"{tmp_path}/out").collect()) == [1, 2, 3, 4]
    assert [(r.first_offset, r.last_offset) for r in bronze.landed_ranges(spark, f"{tmp_path}/out").collect()] == [(1, 4)]


def test_repair_moves_each_sale_once(spark, tmp_path):
    root, target = str(tmp_path), f"{tmp_path}/clean"
    lost = {"region_id": None}
    _write_topic(spark, root, "sales", [_sale(1), _sale(2, **lost), _sale(3, employee_id=2, **lost), _sale(4, amount=-1, **lost), _sale(5, event_time=None, **lost),
                                        _sale(6, employee_id=3, **lost), _sale(7, quantity=None)])
    bronze.land_topics(spark, root, f"{tmp_path}/raw", f"{tmp_path}/state", ("sales",))
    replay.replay_clean_tables(spark, f"{tmp_path}/raw", target, ("sales",))
    versions = spark.createDataFrame([(1, 4, dt.date(2026, 1, 1), dt.date(2026, 1, 5)), (1, 6, dt.date(2026, 1, 5), None), (3, None, dt.date(2026, 1, 1), None)],
                                     "employee_id long, region_id int, start_date date, end_date date")
    for _ in range(2):
        replay.repair_missing_regions(spark, target, versions)
        assert sorted((r.sales_id, r.region_id) for r in replay.clean_table(spark, target, "sales").collect()) == [(1, 1), (2, 6)]
        assert sorted(r.sales_id for r in replay.quarantine_table(spark, target, "sales").collect()) == [3, 4, 5, 6, 7]
