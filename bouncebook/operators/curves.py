"""Cumulative cohort curves over a day spine.

A curve asks, for every day d of a spine and every cohort, for aggregates over
the cohort's rows whose offset is at most d.  Joining every row to every later
day costs rows x days; instead rows are reduced to a histogram by (cohort,
offset) and a running sum over that small histogram is spread over the days
until the next offset.  Everything after the first aggregation is bounded by
cohorts x days.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

OFFSET = "__offset"


def day_spine(spark: SparkSession, first_day: int, last_day: int, name: str) -> DataFrame:
    """Integer days ``first_day`` to ``last_day`` inclusive."""
    return spark.range(first_day, last_day + 1).select(F.col("id").cast("int").alias(name))


def offset_histogram(
    rows: DataFrame, groups: Sequence[str], offset: Column, first_day: int, last_day: int,
    aggregates: Mapping[str, Column],
) -> DataFrame:
    """Aggregates per (groups, offset day).

    Offsets below ``first_day`` count on the first day.  Rows whose offset is
    NULL or after ``last_day`` are kept under a NULL offset, so one pass over the
    rows also yields the cohort totals.
    """
    clamped = F.when(offset <= F.lit(last_day), F.greatest(offset.cast("int"), F.lit(first_day)))
    return rows.groupBy(*groups, clamped.alias(OFFSET)).agg(*[agg.alias(n) for n, agg in aggregates.items()])


def curve_from_histogram(
    hist: DataFrame, groups: Sequence[str], first_day: int, last_day: int, measures: Sequence[str], day: str,
) -> DataFrame:
    """Cumulative ``measures`` per group and day from an ``offset_histogram``.

    A group appears from its first offset on.  A day on which no group has a
    row yields one row with NULL group columns and NULL measures.
    """
    counted = hist.where(F.col(OFFSET).isNotNull())
    by_offset = Window.partitionBy(*groups).orderBy(OFFSET)
    running = by_offset.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    curve = counted.select(
        *groups,
        OFFSET,
        F.coalesce(F.lead(OFFSET).over(by_offset) - 1, F.lit(last_day)).alias("__until"),
        *[F.sum(m).over(running).alias(m) for m in measures],
    ).select(F.explode(F.sequence(F.col(OFFSET), F.col("__until"))).alias(day), *groups, *measures)
    spine = day_spine(hist.sparkSession, first_day, last_day, day)
    empty_days = spine.join(curve.select(day).distinct(), on=day, how="left_anti")
    types = dict(curve.dtypes)
    empty_rows = empty_days.select(
        F.col(day), *[F.lit(None).cast(types[c]).alias(c) for c in [*groups, *measures]]
    )
    return curve.unionByName(empty_rows)
