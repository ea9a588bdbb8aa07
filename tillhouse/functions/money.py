"""Helpers for monetary amounts. Amounts are always decimals, so sums do not depend on partitioning."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MONEY_TYPE = "decimal(18,2)"


def safe_divide(numerator: Column | str, denominator: Column | str) -> Column:
    """Return the quotient as a double, or null if the denominator is zero."""
    dividend, divisor = (
        F.col(operand) if isinstance(operand, str) else operand
        for operand in (numerator, denominator)
    )
    return F.try_divide(dividend.cast("double"), divisor.cast("double"))


def sum_or_zero(amount: Column | str) -> Column:
    """Sum a column, returning 0 instead of null when it has no non-null values."""
    return F.coalesce(F.sum(amount), F.lit(0))


def cast_decimals_to_double(df: DataFrame) -> DataFrame:
    """Cast every decimal column to double for output. Apply only after all arithmetic is done."""
    decimal_columns = [name for name, dtype in df.dtypes if dtype.startswith("decimal")]
    return df.withColumns(
        {name: F.expr(f"double(`{name}`)") for name in decimal_columns}
    )
