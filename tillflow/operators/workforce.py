"""Monthly changes of the staff, from the versions of the employee history."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

COUNTS = ["staff_start", "joined", "left_staff", "moved_in", "moved_out", "staff_end", "annual_salaries"]


def _row(month: Column, region: Column, **counts: Column) -> Column:
    """A struct of month, region and all counts, those not given as 0."""
    zero = F.lit(0).cast("bigint")
    return F.struct(F.trunc(month, "month").alias("month_start"), region.alias("region_id"), *[counts.get(c, zero).cast("bigint").alias(c) for c in COUNTS])


def _changes(valid: DataFrame) -> DataFrame:
    """Joiners, leavers and moves.

    A version that begins on the day that another of the same employee ends follows it, so both
    meet by equality; one that nothing precedes is a joiner, one that nothing follows a leaver.
    """
    began = valid.select("employee_id", F.col("start_date").alias("day"), F.struct("region_id").alias("new"))
    ended = valid.filter("end_date is not null").select("employee_id", F.col("end_date").alias("day"), F.struct("region_id").alias("old"))
    both = began.join(ended, ["employee_id", "day"], "full_outer")
    new, old, one = F.col("new.region_id"), F.col("old.region_id"), F.lit(1)
    rows = (F.when(F.col("old").isNull(), F.array(_row(F.col("day"), new, joined=one)))
            .when(F.col("new").isNull(), F.array(_row(F.col("day"), old, left_staff=one)))
            .when(~new.eqNullSafe(old), F.array(_row(F.col("day"), new, moved_in=one), _row(F.col("day"), old, moved_out=one))))
    return both.select(F.inline(rows))


def monthly_changes(versions: DataFrame) -> DataFrame:
    """Per month and region: staff at both ends, joiners, leavers, moves, and the salaries of the staff at the end.

    ``versions`` has employee_id, region_id, salary, start_date and end_date; an employee is on
    staff from the start date until before the end date.  Months run from the first start to the
    last start or end; a null region is one of its own.
    """
    last = F.lit(versions.agg(F.greatest(F.max("start_date"), F.max("end_date"))).first()[0]).cast("date")
    valid = versions.filter(F.col("end_date").isNull() | (F.col("end_date") > F.col("start_date"))).filter("start_date is not null")
    months = F.sequence(F.trunc("start_date", "month"), F.trunc(F.coalesce("end_date", last), "month"), F.expr("interval 1 month"))
    month_end = F.last_day("month")
    at_end = valid.select("region_id", "salary", "end_date", F.explode(months).alias("month")).filter(F.col("end_date").isNull() | (F.col("end_date") > month_end))
    following = F.add_months("month", 1)
    staff = at_end.select(F.inline(F.array(
        _row(F.col("month"), F.col("region_id"), staff_end=F.lit(1), annual_salaries=F.coalesce("salary", F.lit(0))),
        _row(following, F.col("region_id"), staff_start=F.lit(1))))).filter(F.col("month_start") <= last)
    return staff.unionByName(_changes(valid)).groupBy("month_start", "region_id").agg(*[F.sum(c).alias(c) for c in COUNTS])
