"""Validation: split rows into clean and quarantined, with the first broken rule.

A rule set is an ordered list of (reason, failing condition).  Every row is
classified once, so the clean and quarantined outputs are exact complements and
come from the same pass over the data.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

Rules = list[tuple[str, Column]]


def reject_reason(rules: Rules) -> Column:
    """The first failing rule's reason, or null when every rule passes.

    A condition that evaluates to null counts as passing, so conditions are
    written to be null-safe.
    """
    expr = None
    for reason, failing in rules:
        expr = (F.when(failing, F.lit(reason)) if expr is None
                else expr.when(failing, F.lit(reason)))
    return expr if expr is not None else F.lit(None).cast("string")


def classify(df: DataFrame, rules: Rules, column: str = "reject_reason") -> DataFrame:
    """Add the reject reason column (null for clean rows)."""
    return df.withColumn(column, reject_reason(rules))


def split(classified: DataFrame, column: str = "reject_reason") -> tuple[DataFrame, DataFrame]:
    """(clean rows without the reason column, quarantined rows with it)."""
    good = classified.filter(F.col(column).isNull()).drop(column)
    bad = classified.filter(F.col(column).isNotNull())
    return good, bad


def _null(c: str) -> Column:
    return F.col(c).isNull()


def sales_rules() -> Rules:
    """Silver sales: ids, quantity and amount present, amount not negative.

    A null product and a zero amount pass.
    """
    return [
        ("null sales_id", _null("sales_id")),
        ("null employee_id", _null("employee_id")),
        ("null region_id", _null("region_id")),
        ("null quantity", _null("quantity")),
        ("null amount", _null("amount")),
        ("negative amount", F.col("amount") < 0),
    ]


def sales_strict_rules() -> Rules:
    """Batch sales load: all four ids present, quantity and amount positive."""
    return [
        ("null sales_id", _null("sales_id")),
        ("null employee_id", _null("employee_id")),
        ("null region_id", _null("region_id")),
        ("null product_id", _null("product_id")),
        ("null quantity", _null("quantity")),
        ("null amount", _null("amount")),
        ("quantity not positive", F.col("quantity") <= 0),
        ("amount not positive", F.col("amount") <= 0),
    ]


def expenses_rules() -> Rules:
    """Silver expenses: employee, region and type present, amount not negative."""
    return [
        ("null employee_id", _null("employee_id")),
        ("null region_id", _null("region_id")),
        ("null expense_type", _null("expense_type")),
        ("null amount", _null("expense_amount")),
        ("negative amount", F.col("expense_amount") < 0),
    ]


def expenses_sign_rules() -> Rules:
    """Batch expenses load: only the amount's sign is checked."""
    return [
        ("null amount", _null("expense_amount")),
        ("zero amount", F.col("expense_amount") == 0),
        ("negative amount", F.col("expense_amount") < 0),
    ]
