"""Strict numeric parsing, and arithmetic that cannot overflow or fail."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, when

from tallymill.functions.text import full_match

BIGINT_DIGITS = 18


def strict_integer(
    text: Column, max_digits: int = BIGINT_DIGITS, signed: bool = True
) -> Column:
    """Parse ASCII digits as a bigint. Return null for whitespace, decimals or too many digits."""
    sign = "-?" if signed else ""
    return when(
        full_match(text, rf"{sign}\d{{1,{max_digits}}}"), text.try_cast("bigint")
    )


def sum_or_zero(value: Column | str) -> Column:
    """Sum a column, returning 0 instead of null when the group has no non-null values."""
    return coalesce(F.sum(value), lit(0))


def snap_to_zero(value: Column, tolerance: float) -> Column:
    """Replace values within ``tolerance`` of zero with zero to remove floating-point error."""
    return when(F.abs(value) < tolerance, 0.0).otherwise(value)
