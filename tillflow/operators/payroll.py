"""Checking payrolls against the employee history."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillflow.operators.metrics import canonical_expense_type

PER_EMPLOYEE = ["payroll_date", "employee_id"]


def payroll_date(date: Column) -> Column:
    """The pay day of a date's month: the 30th, or the last day of February."""
    return F.least(F.last_day(date), F.date_add(F.trunc(date, "month"), 29))


def salary_payments(expenses: DataFrame) -> DataFrame:
    """Per pay day and employee: payment rows, distinct expense ids among them, and their sum."""
    paid = expenses.filter(F.col("event_time").isNotNull() & (canonical_expense_type(F.col("expense_type")) == "Salary"))
    return paid.groupBy(payroll_date(F.to_date("event_time")).alias("payroll_date"), "employee_id").agg(
        F.count(F.lit(1)).alias("payments"), F.count_distinct("expense_id").alias("expense_ids"), F.sum("expense_amount").alias("total_paid"))


def staff_on_pay_days(versions: DataFrame, pay_days: DataFrame) -> DataFrame:
    """Employees on staff on each of the pay days: one row per day and employee.

    A version is valid from its start date until before its end date.  It is expanded to the
    months that it touches, so that it meets the pay days by equality; comparing the range with
    each pay day would pair every version with all of them.
    """
    first, last = (F.lit(day).cast("date") for day in pay_days.agg(F.min("payroll_date"), F.max("payroll_date")).first())
    touched = versions.filter((F.col("start_date") <= last) & (F.col("end_date").isNull() | (F.col("end_date") > first) & (F.col("end_date") > F.col("start_date"))))
    start, end = F.greatest("start_date", first), F.least("end_date", last)  # both skip nulls
    months = F.sequence(F.trunc(start, "month"), F.trunc(end, "month"), F.expr("interval 1 month"))
    days = touched.select("employee_id", "start_date", "end_date", F.explode(F.transform(months, payroll_date)).alias("payroll_date"))
    valid = (F.col("start_date") <= F.col("payroll_date")) & (F.col("end_date").isNull() | (F.col("end_date") > F.col("payroll_date")))
    return days.filter(valid).join(pay_days.select("payroll_date").distinct(), "payroll_date", "left_semi").select(*PER_EMPLOYEE).distinct()


def payroll_exceptions(expenses: DataFrame, versions: DataFrame) -> DataFrame:
    """Employees on staff but unpaid, paid but not on staff, or paid more than once, per pay day.

    ``expenses`` are clean expenses and ``versions`` the employee history.  Only days with a
    payment count as pay days.
    """
    payments = salary_payments(expenses)
    staff = staff_on_pay_days(versions, payments).withColumn("on_staff", F.lit(True))
    both = staff.join(payments, PER_EMPLOYEE, "full_outer").fillna(False, ["on_staff"]).fillna(0, ["payments", "expense_ids", "total_paid"])
    return both.filter(~F.col("on_staff") | (F.col("payments") != 1)).select(*PER_EMPLOYEE, "on_staff", "payments", "expense_ids", "total_paid")
