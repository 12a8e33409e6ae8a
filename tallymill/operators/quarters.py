"""Totals with one column per calendar quarter."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when, year

from tallymill.functions.numbers import sum_or_zero

QUARTERS = (1, 2, 3, 4)


def quarter_column_names(suffix: str) -> list[str]:
    """Return the column names ``q1_SUFFIX`` through ``q4_SUFFIX``."""
    return [f"q{quarter}_{suffix}" for quarter in QUARTERS]


def quarterly_sum_exprs(date_col: str, value_col: str, suffix: str) -> list[Column]:
    """Return aggregate expressions summing ``value_col`` per quarter, with 0 for empty quarters."""
    return [
        sum_or_zero(when(F.quarter(date_col) == quarter, col(value_col))).alias(name)
        for quarter, name in zip(QUARTERS, quarter_column_names(suffix), strict=True)
    ]


def pivot_quarters(
    df: DataFrame, date_col: str, value_col: str, suffix: str
) -> DataFrame:
    """Sum ``value_col`` per ``year``, pivoted by quarter, with null for empty quarters."""
    return (
        df.select(
            year(date_col).alias("year"),
            F.quarter(date_col).alias("quarter"),
            value_col,
        )
        .groupBy("year")
        .pivot("quarter", list(QUARTERS))
        .agg(sum_or_zero(value_col))
        .toDF("year", *quarter_column_names(suffix))
    )
