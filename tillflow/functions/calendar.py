"""Calendar attributes of event times, all built from Spark's date functions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def week_of_month(date: str | Column) -> Column:
    """Week of the month with weeks starting on Monday; the 1st is in week 1.

    (day_of_month - 1 + weekday of the month's 1st, Monday 0) div 7 + 1.
    """
    d = _col(date)
    first_weekday = F.weekday(F.trunc(d, "month"))
    return (F.floor((F.dayofmonth(d) - 1 + first_weekday) / 7) + 1).cast("int")


def week_of_month_first_day(date: str | Column) -> Column:
    """ISO week of the date minus the ISO week of the month's 1st, plus 1.

    Goes negative when the 1st falls in the last ISO week of the year before.
    """
    d = _col(date)
    return (F.weekofyear(d) - F.weekofyear(F.trunc(d, "month")) + 1).cast("int")


def week_of_month_prev_month(date: str | Column) -> Column:
    """ISO week of the date minus that of the previous month's second-to-last day, plus 1."""
    d = _col(date)
    anchor = F.date_sub(d, F.dayofmonth(d) + 1)
    return (F.weekofyear(d) - F.weekofyear(anchor) + 1).cast("int")


def week_of_month_month_end(date: str | Column) -> Column:
    """As :func:`week_of_month_prev_month`, but on a month's last day the anchor is the day before."""
    d = _col(date)
    anchor = F.when(d == F.last_day(d), F.date_sub(d, 1)).otherwise(F.date_sub(d, F.dayofmonth(d) + 1))
    return (F.weekofyear(d) - F.weekofyear(anchor) + 1).cast("int")


def week_start(date: str | Column, weeks_back: int = 0) -> Column:
    """Monday of the date's week, or of the week ``weeks_back`` weeks earlier."""
    monday = F.to_date(F.date_trunc("week", _col(date)))
    return F.date_sub(monday, 7 * weeks_back) if weeks_back else monday


def week_start_sunday(date: str | Column) -> Column:
    """The Sunday on or before the date (a Sunday maps to itself)."""
    d = F.to_date(_col(date))
    return F.date_sub(F.to_date(F.date_trunc("week", F.date_add(d, 1))), 1)


def weekday_name(date: str | Column) -> Column:
    """English weekday name, e.g. 'Monday'."""
    return F.date_format(_col(date), "EEEE")


def month_name(date: str | Column) -> Column:
    """English month name, e.g. 'January'."""
    return F.date_format(_col(date), "MMMM")


def calendar_columns(df: DataFrame, ts: str = "event_time") -> DataFrame:
    """Add hour, event_date, month, day, day_of_week (1 = Sunday), is_weekend,
    week_of_month and year, all derived from the UTC event time."""
    t = F.col(ts)
    date = F.to_date(t)
    dow = F.dayofweek(t)
    return df.withColumns({
        "hour": F.hour(t),
        "event_date": date,
        "month": month_name(date),
        "day": weekday_name(t),
        "day_of_week": dow,
        "is_weekend": dow.isin(1, 7),
        "week_of_month": week_of_month(date),
        "year": F.year(date),
    })
