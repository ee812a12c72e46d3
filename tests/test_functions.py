"""Column functions: calendar, money ratios, text and JSON arrays."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from tillflow.functions import calendar, money, text
from tillflow.functions.jsonarray import json_array_explode
from tillflow.schemas import PROFILE


def test_week_of_month_default_and_anchor_variants(spark):
    # (date, default, first-day anchor, previous-month anchor, month-end anchor)
    cases = [
        (dt.date(2024, 1, 15), 3, 3, -48, -48),
        (dt.date(2024, 1, 31), 5, 5, -46, 1),
        (dt.date(2024, 4, 1), 1, 1, 2, 2),
        (dt.date(2024, 4, 30), 5, 5, 6, 1),
        (dt.date(2024, 12, 30), 6, -46, -46, -46),
    ]
    df = spark.createDataFrame([(c[0],) for c in cases], "d date")
    got = df.select("d", calendar.week_of_month("d"), calendar.week_of_month_first_day("d"),
                    calendar.week_of_month_prev_month("d"), calendar.week_of_month_month_end("d")).collect()
    assert sorted(tuple(r) for r in got) == sorted(cases)


def test_week_starts(spark):
    df = spark.createDataFrame([(dt.date(2024, 1, 14),), (dt.date(2024, 1, 15),), (dt.date(2024, 1, 21),)],
                               "d date")
    rows = df.select("d", calendar.week_start_sunday("d").alias("sun"),
                     calendar.week_start("d").alias("mon"),
                     calendar.week_start("d", 1).alias("prev_mon")).collect()
    by = {r["d"]: r for r in rows}
    assert by[dt.date(2024, 1, 14)]["sun"] == dt.date(2024, 1, 14)
    assert by[dt.date(2024, 1, 15)]["sun"] == dt.date(2024, 1, 14)
    assert by[dt.date(2024, 1, 21)]["mon"] == dt.date(2024, 1, 15)
    assert by[dt.date(2024, 1, 15)]["prev_mon"] == dt.date(2024, 1, 8)


def test_calendar_columns(spark):
    df = spark.createDataFrame([(dt.datetime(2026, 1, 18, 23, 59, 59),), (None,)], "event_time timestamp")
    rows = calendar.calendar_columns(df).collect()
    full = [r for r in rows if r["event_time"] is not None][0]
    assert (full["hour"], full["event_date"], full["month"], full["day"], full["day_of_week"],
            full["is_weekend"], full["week_of_month"], full["year"]) == (
        23, dt.date(2026, 1, 18), "January", "Sunday", 1, True, 3, 2026)
    empty = [r for r in rows if r["event_time"] is None][0]
    assert empty["event_date"] is None and empty["week_of_month"] is None


def test_ratio_rounds_half_away_from_zero_and_nulls_on_zero(spark):
    df = spark.createDataFrame([(201, 200), (-201, 200), (1, 3), (5, 0), (5, None)], "a bigint, b bigint")
    got = [r[0] for r in df.select(money.ratio_2dp("a", "b")).collect()]
    assert got == [1.01, -1.01, 0.33, None, None]


def test_profit_and_margin(spark):
    df = spark.createDataFrame([(0, 50), (200, 50), (None, 5)], "total_sales bigint, total_expenses bigint")
    rows = money.with_profit(df).collect()
    assert (rows[0]["profit"], rows[0]["profit_margin"]) == (-50, 0.0)
    assert (rows[1]["profit"], rows[1]["profit_margin"]) == (150, 75.0)
    assert rows[2]["profit_margin"] == 0.0


def test_title_case_keeps_spacing_and_synonyms(spark):
    df = spark.createDataFrame([(" travel ",), ("CLOUD HOSTING",), ("ads",), (None,)], "t string")
    got = [r[0] for r in df.select(text.title_case("t")).collect()]
    assert got == [" Travel ", "Cloud Hosting", "Ads", None]


def test_json_array_explode_keeps_empty_and_null_arrays(spark):
    # Made-up profile documents for the test, including a truncated one.
    docs = ['{"name": "a", "hobbies": ["x", " Y", "x"]}', '{"name": "b", "hobbies": []}',
            '{"name": "c", "hobbies": null}', '{"name": "d"}', '{"name": "e", "hob', '{"hobbies": ["z"]}']
    df = spark.createDataFrame([(d,) for d in docs], "value string")
    rows = [tuple(r) for r in json_array_explode(df, "value", PROFILE, "hobbies", "hobby").collect()]
    assert sorted(rows, key=str) == sorted([("a", "x"), ("a", " Y"), ("a", "x"), ("b", None), ("c", None),
                                            ("d", None), (None, None), (None, "z")], key=str)
    # Law: rows = sum over documents of max(1, number of elements).
    assert len(rows) == 3 + 1 + 1 + 1 + 1 + 1


def test_week_of_month_matches_formula_on_every_day(spark):
    days = spark.range(0, 800).select(F.date_add(F.lit(dt.date(2024, 1, 1)), F.col("id").cast("int")).alias("d"))
    rows = days.select("d", calendar.week_of_month("d").alias("w")).collect()
    for r in rows:
        first = r["d"].replace(day=1)
        assert r["w"] == (r["d"].day - 1 + first.weekday()) // 7 + 1


def test_title_case_after_any_white_space(spark):
    row = spark.createDataFrame([("aB cd\tef\ngh iJ  k", None)], "a string, b string").select(text.title_case("a"), text.title_case("b")).first()
    assert tuple(row) == ("Ab Cd\tEf\nGh Ij  K", None)
