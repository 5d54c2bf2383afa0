"""Dashboard slices for a selector, month list and window typed by a user.

The selector arrives as text.  It is parsed by Spark's own expression parser
as one boolean expression over the report's columns -- never spliced into a
statement -- and rejected unless it analyses to a deterministic boolean
without aggregates, windows or subqueries.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType

from bouncebook.plans import cures, rates


class InvalidSelector(ValueError):
    """The typed selector is not a plain boolean condition over report columns."""


def parse_selector(report: DataFrame, text: str) -> Column:
    """The typed selector as a Column, after checking it against the report's columns."""
    try:
        probe = report.limit(0).select(F.expr(text).alias("selected"))
        probe.limit(0).where(F.col("selected")).schema
        condition = report.limit(0).where(F.expr(text))._jdf.queryExecution().analyzed().expressions().apply(0)
    except Exception as exc:
        raise InvalidSelector(f"selector does not analyse over the report: {text!r}") from exc
    if not isinstance(probe.schema["selected"].dataType, BooleanType):
        raise InvalidSelector(f"selector is not a boolean condition: {text!r}")
    subqueries = report.sparkSession._jvm.org.apache.spark.sql.catalyst.expressions.SubqueryExpression
    if subqueries.hasSubquery(condition) or not condition.deterministic():
        raise InvalidSelector(f"selector may hold neither subqueries nor random values: {text!r}")
    return F.expr(text)


def report_slice(
    report: DataFrame,
    selector_text: str,
    months: Iterable[int],
    window_days: int,
    as_of: dt.date | None,
) -> DataFrame:
    """Weekly rates, loan exposure and the cure curve for one typed selector, in one table.

    ``panel`` tells the parts apart: 'weekly' rows carry selected dollars with
    the amount and count failure rates per week, 'exposure' rows the loan's
    lowest balance and its share of the portfolio, 'cure_curve' rows the
    cumulative cure rates per day and cohort year over the chosen months.
    """
    selector = parse_selector(report, selector_text)
    months = list(months)
    amount = rates.weekly_amount_rate(report, selector)
    count = rates.weekly_frequency_rate(report, selector).select("posted_year", "posted_week", "nsf_frequency_rate")
    weekly = amount.join(count, on=["posted_year", "posted_week"], how="inner").select(
        F.lit("weekly").alias("panel"), "posted_year", "posted_week",
        F.lit(None).cast("int").alias("days_since_nsf"), F.lit(None).cast("string").alias("loan_id"),
        F.col("nsf_amount").cast("decimal(38,2)").alias("amount"),
        F.col("nsf_amount_rate").alias("amount_rate"), F.col("nsf_frequency_rate").alias("count_rate"),
    )
    exposure = rates.weekly_loan_exposure(report, selector).select(
        F.lit("exposure").alias("panel"), "posted_year", "posted_week",
        F.lit(None).cast("int").alias("days_since_nsf"), "loan_id",
        F.col("nsf_amount").cast("decimal(38,2)").alias("amount"),
        F.col("nsf_percentage").alias("amount_rate"), F.lit(None).cast("double").alias("count_rate"),
    )
    curve = cures.cure_curve(report, selector, window_days, months, as_of).select(
        F.lit("cure_curve").alias("panel"), "posted_year", F.lit(None).cast("int").alias("posted_week"),
        F.col("days_since_nsf").cast("int").alias("days_since_nsf"), F.lit(None).cast("string").alias("loan_id"),
        F.lit(None).cast("decimal(38,2)").alias("amount"),
        F.col("amount_cure_rate").alias("amount_rate"), F.col("count_cure_rate").alias("count_rate"),
    )
    return weekly.unionByName(exposure).unionByName(curve)
