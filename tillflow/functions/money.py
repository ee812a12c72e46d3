"""Money measures: profit, margin and two-decimal ratios.

Spark's ``round`` rounds half away from zero.  Ratios use ``try_divide`` so an
empty divisor gives null instead of failing under ANSI mode.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ratio_2dp(numerator: str | Column, denominator: str | Column) -> Column:
    """numerator / denominator rounded to 2 decimals; null when the divisor is 0 or null."""
    return F.round(F.try_divide(_col(numerator).cast("double"), _col(denominator)), 2)


def profit(revenue: str | Column = "total_sales", expenses: str | Column = "total_expenses") -> Column:
    """Revenue minus expenses."""
    return _col(revenue) - _col(expenses)


def profit_margin(profit_col: str | Column = "profit", revenue: str | Column = "total_sales") -> Column:
    """100 * profit / revenue to 2 decimals, or 0 when revenue is 0 or null."""
    r = _col(revenue)
    return (F.when(r.isNull() | (r == 0), F.lit(0.0))
            .otherwise(F.round(F.lit(100.0) * _col(profit_col) / r, 2)))


def with_profit(df: DataFrame, revenue: str = "total_sales", expenses: str = "total_expenses") -> DataFrame:
    """Add ``profit`` and ``profit_margin`` columns."""
    return (df.withColumn("profit", profit(revenue, expenses))
              .withColumn("profit_margin", profit_margin("profit", revenue)))
