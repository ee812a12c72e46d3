"""Parsing, validation, per-key selection, marks, type-2 dimension and ledger operators."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from tillflow.operators import facts, ledger, quality, scd2
from tillflow.operators.dedup import earliest_per_key, latest_per_key
from tillflow.operators.keys import with_surrogate_key
from tillflow.operators.parse import parse_sales
from tillflow.sources.control import advance_marks, mark_literal, newer_than_mark

T0 = dt.datetime(2026, 1, 5, 10, 0, 0)


def _messages(spark, payloads):
    rows = [(str(i).encode(), p.encode() if p is not None else None, "retail.sales", 0, i, T0, 0)
            for i, p in enumerate(payloads)]
    return spark.createDataFrame(rows, "key binary, value binary, topic string, partition int, "
                                       "offset bigint, timestamp timestamp, timestampType int")


def test_parse_bad_fields_are_null_and_bad_documents_all_null(spark):
    # Made-up sale payloads: a quoted quantity, a fractional amount, an id beyond 64 bits,
    # an extra field, a missing product and a truncated document.
    payloads = [
        '{"sales_id": 1, "employee_id": 2, "region_id": 3, "product_id": 4, "quantity": "5", '
        '"sales_amount": 10.5, "event_time": "2026-01-05 10:00:00.123456", "ingestion_time": "2026-01-05 10:00:01"}',
        '{"sales_id": 99999999999999999999, "employee_id": 2, "region_id": 3, "quantity": 1, '
        '"sales_amount": 7, "channel": "web", "event_time": "2026-01-05T10:00:00", "ingestion_time": "x"}',
        '{"sales_id": 3, "employee_id": 2, "region_id": 3, "product_id": 4, "quantity": 1, "sales_am',
    ]
    rows = parse_sales(_messages(spark, payloads), keep_envelope=False).collect()
    by_id = {r["sales_id"]: r for r in rows}
    first = by_id[1]
    assert first["quantity"] is None and first["amount"] is None and first["product_id"] == 4
    assert first["event_time"] == dt.datetime(2026, 1, 5, 10, 0, 0, 123456)
    assert first["ingestion_time"] == dt.datetime(2026, 1, 5, 10, 0, 1)
    nulls = [r for r in rows if r["sales_id"] is None]
    assert len(nulls) == 2
    big = [r for r in nulls if r["amount"] == 7][0]
    assert big["product_id"] is None and big["event_time"] is None and big["ingestion_time"] is None
    truncated = [r for r in nulls if r["amount"] is None][0]
    assert all(v is None for v in truncated.asDict().values())


def _sales(spark, rows):
    return spark.createDataFrame(rows, "sales_id bigint, employee_id bigint, region_id int, product_id int, "
                                       "quantity int, amount bigint")


def test_quality_rules_first_failing_reason_and_exact_complement(spark):
    df = _sales(spark, [(1, 1, 1, None, 1, 0), (2, 1, 1, 1, 0, 5), (3, None, None, 1, 1, -1),
                        (4, 1, 1, 1, 1, -3), (None, 1, 1, 1, 1, 1), (5, 1, 1, 1, 1, None)])
    loose = quality.classify(df, quality.sales_rules())
    strict = quality.classify(df, quality.sales_strict_rules())
    reasons = {r["sales_id"]: r["reject_reason"] for r in loose.collect()}
    assert reasons == {1: None, 2: None, 3: "null employee_id", 4: "negative amount", None: "null sales_id",
                       5: "null amount"}
    strict_reasons = {r["sales_id"]: r["reject_reason"] for r in strict.collect()}
    assert strict_reasons[1] == "null product_id" and strict_reasons[2] == "quantity not positive"
    good, bad = quality.split(loose)
    assert good.count() + bad.count() == df.count()
    assert "reject_reason" not in good.columns


def test_expense_sign_rules(spark):
    df = spark.createDataFrame([(1, None), (2, 0), (3, -4), (4, 9)], "expense_id bigint, expense_amount bigint")
    got = {r["expense_id"]: r["reject_reason"] for r in quality.classify(df, quality.expenses_sign_rules()).collect()}
    assert got == {1: "null amount", 2: "zero amount", 3: "negative amount", 4: None}


def test_latest_and_earliest_per_key_treat_nulls_as_oldest_and_latest(spark):
    df = spark.createDataFrame([(1, None, "a"), (1, dt.datetime(2026, 1, 1), "b"), (1, dt.datetime(2025, 1, 1), "c"),
                                (2, None, "d")], "k int, t timestamp, v string")
    latest = {r["k"]: r["v"] for r in latest_per_key(df, ["k"], ["t"]).collect()}
    earliest = {r["k"]: r["v"] for r in earliest_per_key(df, ["k"], ["t"]).collect()}
    assert latest == {1: "b", 2: "d"}
    assert earliest == {1: "c", 2: "d"}


def test_marks_exact_mark_excluded_and_no_mark_reads_all(spark):
    control = spark.createDataFrame([("sales", T0, None), ("regions", None, None)],
                                    "topic_name string, last_ingestion_time timestamp, last_version bigint")
    df = spark.createDataFrame([(T0,), (T0 + dt.timedelta(microseconds=1),)], "ingestion_time timestamp")
    assert newer_than_mark(df, "ingestion_time", mark_literal(control, "sales")).count() == 1
    assert mark_literal(control, "regions") is None
    assert mark_literal(control, "unknown") is None


def test_advance_marks_never_moves_back(spark):
    control = spark.createDataFrame([("sales", T0, 7), ("expenses", T0, None)],
                                    "topic_name string, last_ingestion_time timestamp, last_version bigint")
    batch = spark.createDataFrame([("sales", T0 - dt.timedelta(days=1)), ("expenses", None),
                                   ("employees", T0), ("regions", None)],
                                  "topic_name string, last_ingestion_time timestamp")
    out = {r["topic_name"]: (r["last_ingestion_time"], r["last_version"])
           for r in advance_marks(control, batch).collect()}
    assert out == {"sales": (T0, 7), "expenses": (T0, None), "employees": (T0, None)}
    twice = advance_marks(advance_marks(control, batch), batch)
    assert sorted(map(tuple, twice.collect()), key=str) == sorted(
        map(tuple, advance_marks(control, batch).collect()), key=str)


def _changes(spark, rows):
    """Flattened change rows: (employee_id, operation, event_time, name)."""
    data = [(e, op, t, t, name, "role", "dept", 1, dt.date(2026, 1, 1), 100, f"{e}-{op}-{t}")
            for e, op, t, name in rows]
    df = spark.createDataFrame(data, "employee_id bigint, operation string, event_time timestamp, "
                                     "ingestion_time timestamp, after_employee_name string, after_role string, "
                                     "after_department string, after_region_id int, after_joining_date date, "
                                     "after_salary bigint, payload string")
    return df


def _d(day):
    return dt.datetime(2026, 1, day, 12, 0)


def test_scd2_insert_update_delete_history(spark):
    flat = _changes(spark, [(1, "I", _d(1), "a"), (1, "U", _d(3), "b"), (1, "D", _d(5), None),
                            (2, "D", _d(2), None), (3, "U", _d(2), "x"), (4, "I", _d(1), "p"),
                            (4, "I", _d(4), "q")])
    rows = scd2.history_versions(flat).orderBy("employee_id", "start_date").collect()
    one = [r for r in rows if r["employee_id"] == 1]
    assert [(r["employee_name"], r["start_date"].day, r["end_date"].day, r["is_current"], r["is_deleted"])
            for r in one] == [("a", 1, 3, False, False), ("b", 3, 5, False, True)]
    assert not [r for r in rows if r["employee_id"] == 2]
    three = [r for r in rows if r["employee_id"] == 3]
    assert [(r["employee_name"], r["is_current"]) for r in three] == [("x", True)]
    four = [r for r in rows if r["employee_id"] == 4]
    assert [(r["employee_name"], r["end_date"], r["is_current"]) for r in four] == [
        ("p", dt.date(2026, 1, 4), False), ("q", None, True)]
    current = [r for r in rows if r["is_current"]]
    assert len({r["employee_id"] for r in current}) == len(current)


def test_scd2_batch_order_inserts_updates_deletes_and_raised_dates(spark):
    # An update older than the insert: applied after it, its date is raised to the insert's start.
    flat = _changes(spark, [(1, "I", _d(5), "a"), (1, "U", _d(3), "b"), (1, "U", _d(2), "old")])
    rows = scd2.batch_versions(flat).orderBy("start_date", "is_current").collect()
    assert [(r["employee_name"], r["start_date"].day, r["end_date"] and r["end_date"].day, r["is_current"])
            for r in rows] == [("a", 5, 5, False), ("b", 5, None, True)]


def test_scd2_apply_to_current_dimension_and_replay(spark):
    current = spark.createDataFrame(
        [(10, 1, "a", "r", "d", 1, dt.date(2026, 1, 1), 5, dt.date(2026, 1, 2))],
        "employee_sk bigint, employee_id bigint, employee_name string, role string, department string, "
        "region_id int, joining_date date, salary bigint, start_date date")
    batch = _changes(spark, [(1, "U", _d(1), "b"), (9, "D", _d(1), None)])
    rows = scd2.apply_changes(scd2.latest_change_per_key(batch), ["event_time"], current).collect()
    closed = [r for r in rows if not r["is_current"]][0]
    assert closed["_prior"] and closed["end_date"] == dt.date(2026, 1, 2)
    opened = [r for r in rows if r["is_current"]][0]
    assert opened["start_date"] == dt.date(2026, 1, 2) and opened["employee_name"] == "b"
    again = scd2.apply_changes(scd2.latest_change_per_key(batch), ["event_time"], current).collect()
    assert sorted(map(str, rows)) == sorted(map(str, again))


def test_surrogate_keys_unique_and_stable(spark):
    df = spark.range(0, 5000).select((F.col("id") * 7 % 5000).alias("k"))
    a = with_surrogate_key(df, "sk", ["k"]).collect()
    b = with_surrogate_key(df.repartition(3), "sk", ["k"]).collect()
    assert len({r["sk"] for r in a}) == 5000
    assert {r["k"]: r["sk"] for r in a} == {r["k"]: r["sk"] for r in b}


def test_ledger_upsert_feed_and_net_change(spark):
    cols = "sale_id bigint, product_id int, amount bigint, sale_date date, ingestion_time timestamp"
    day = dt.date(2026, 1, 1)
    led = spark.createDataFrame([(1, 1, 100, day, T0), (2, 1, 5, day, T0), (3, 1, 7, day, T0)], cols)
    updates = spark.createDataFrame([(1, 1, 120, day, T0 + dt.timedelta(hours=1)),
                                     (1, 1, 130, day, T0 + dt.timedelta(hours=2)),
                                     (4, 2, 20, day, T0 + dt.timedelta(hours=1)),
                                     (3, 1, 7, day, T0)], cols)
    src = ledger.latest_updates(updates)
    after = {r["sale_id"]: r["amount"] for r in ledger.upsert(led, src).collect()}
    assert after == {1: 130, 2: 5, 3: 7, 4: 20}
    feed = ledger.merge_changes(led, src)
    kinds = sorted((r["sale_id"], r["_change_type"], r["amount"]) for r in feed.collect())
    assert kinds == [(1, "update_postimage", 130), (1, "update_preimage", 100), (4, "insert", 20)]
    # A delete of 5 also counts: 30 + 20 - 5 = 45.
    deleted = spark.createDataFrame([(2, 1, 5, day, T0, "delete")], cols + ", _change_type string")
    net = ledger.net_change_by_date(feed.unionByName(deleted)).collect()
    assert [(r["sale_date"], r["total_sale"]) for r in net] == [(day, 45)]
    total_before = sum(r["amount"] for r in led.collect())
    total_after = sum(after.values())
    assert total_after - total_before == ledger.net_change_by_date(feed).collect()[0]["total_sale"]


def test_sales_dedup_complement_law_on_odd_rows(spark, odd):
    from tillflow.sources.topics import read_topic
    classified = facts.classified_sales(read_topic(spark, odd, "sales"))
    good, bad = quality.split(classified)
    parsed = parse_sales(read_topic(spark, odd, "sales"), keep_envelope=False)
    assert good.count() + bad.count() == parsed.select("sales_id").distinct().count()
    assert bad.filter(F.col("sales_id").isNull()).count() <= 1
