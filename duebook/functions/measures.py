"""Aggregates and ratios shared across reports."""

from __future__ import annotations

from pyspark.sql import Column, Window
from pyspark.sql import functions as F


def count_rows(
    weight_col: str | None = None, condition: Column | None = None
) -> Column:
    """Count all rows, or only those matching ``condition``. Return 0 if there are none.

    For pre-aggregated input, ``weight_col`` holds the number of source rows that each row represents.
    """
    if weight_col is None:
        return F.count("*") if condition is None else F.count_if(condition)
    return F.coalesce(
        F.sum(
            F.col(weight_col)
            if condition is None
            else F.when(condition, F.col(weight_col))
        ),
        F.lit(0),
    )


def sum_or_zero(value_col: str, condition: Column | None = None) -> Column:
    """Sum ``value_col`` over all rows, or only those matching ``condition``. Return 0.0 if there are no values."""
    return F.coalesce(
        F.sum(
            F.col(value_col)
            if condition is None
            else F.when(condition, F.col(value_col))
        ),
        F.lit(0.0),
    )


def total_balance() -> Column:
    return F.sum("valor_saldo_total").alias("saldo_total")


def total_arrears() -> Column:
    return F.sum("valor_mora_total").alias("mora_total")


def ratio_or_zero(numerator: Column, denominator: Column) -> Column:
    return F.coalesce(F.try_divide(numerator, denominator), F.lit(0.0))


def share_within(value_col: str, *group_cols: str) -> Column:
    """Return ``value_col`` as a fraction of its group total. Intended for aggregated reports only."""
    return F.col(value_col) / F.sum(value_col).over(Window.partitionBy(*group_cols))


def cumulative_counts(
    value_col: str, frequency_col: str, *group_cols: str
) -> tuple[Column, Column]:
    """Return the inclusive cumulative count and the total count of non-null values per group of a histogram."""
    non_null_count = F.sum(F.when(F.col(value_col).isNotNull(), F.col(frequency_col)))
    group_window = Window.partitionBy(*group_cols)
    return non_null_count.over(group_window.orderBy(value_col)), non_null_count.over(
        group_window
    )


def histogram_percentile(
    value: Column, cumulative_col: str, total_col: str, percent: int
) -> Column:
    """Return the value at rank ``ceil(percent * n / 100)``, given the columns from :func:`cumulative_counts`."""
    return F.min(
        F.when(F.col(cumulative_col) * 100 >= F.col(total_col) * percent, value)
    )
