"""Arithmetic and conditional aggregates."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def ratio(numerator: Column, denominator: Column) -> Column:
    """``numerator / denominator`` as a double, NULL when the divisor is zero or NULL."""
    return F.try_divide(numerator.cast("double"), denominator.cast("double"))


def sum_if(condition: Column, value: Column) -> Column:
    """Sum of ``value`` over rows where ``condition`` is true; NULL values add nothing
    and a sum over no value is 0."""
    return F.coalesce(F.sum(F.when(condition, value)), F.lit(0))


def count_if(condition: Column) -> Column:
    """Number of rows where ``condition`` is true (NULL counts as false)."""
    return F.count(F.when(condition, F.lit(1)))
