"""Cure curves: how fast bounces are cured, by ISO-year cohort."""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bouncebook.functions.arith import count_if, ratio, sum_if
from bouncebook.functions.calendar import as_of_date
from bouncebook.operators.curves import curve_from_histogram, offset_histogram
from bouncebook.plans.rates import SUM_TYPE, selected

ALL_MONTHS = tuple(range(1, 13))


def mature_cohort(
    report: DataFrame, selector: Column, window_days: int, months: Iterable[int], as_of: dt.date | None
) -> DataFrame:
    """Selected rows old enough to observe a full window: posted strictly before
    ``as_of - window_days``, in the chosen calendar months."""
    return report.where(
        selected(selector)
        & (F.col("posted_date") < F.date_sub(as_of_date(as_of), window_days))
        & F.col("posted_month").isin(*list(months))
    )


def cure_cohort_totals(
    report: DataFrame, selector: Column, window_days: int, months: Iterable[int], as_of: dt.date | None
) -> DataFrame:
    """Per cohort year: dollars and count of mature rows, and of those resolved."""
    cured = selected(F.col("resolved"))
    return mature_cohort(report, selector, window_days, months, as_of).groupBy("posted_year").agg(
        F.sum("amount").cast(SUM_TYPE).alias("year_total_amount"),
        F.count(F.lit(1)).alias("year_total_count"),
        sum_if(cured, F.col("amount")).cast(SUM_TYPE).alias("resolved_amount"),
        count_if(cured).alias("resolved_count"),
    )


def cure_curve(
    report: DataFrame,
    selector: Column,
    window_days: int,
    months: Iterable[int] = ALL_MONTHS,
    as_of: dt.date | None = None,
) -> DataFrame:
    """Cumulative amount and count cure rates for days 1..``window_days`` per cohort year.

    On day d a cohort counts its rows cured (``resolved``) with
    ``time_to_cure <= d`` against all its mature rows.  Because ``resolved``
    requires a cure within the resolution window, curves are flat after it.
    """
    cohort = mature_cohort(report, selector, window_days, months, as_of)
    cured = selected(F.col("resolved"))
    hist = offset_histogram(
        cohort, ["posted_year"], F.col("time_to_cure"), 1, window_days,
        {
            "rows": F.count(F.lit(1)),
            "amount": F.sum("amount"),
            "cured_amount": sum_if(cured, F.col("amount")),
            "cured_count": count_if(cured),
        },
    )
    totals = hist.groupBy("posted_year").agg(
        F.sum("amount").alias("year_amount"), F.sum("rows").alias("year_count")
    )
    curve = curve_from_histogram(hist, ["posted_year"], 1, window_days, ["cured_amount", "cured_count"],
                                 "days_since_nsf")
    # One row per cohort year: bounded by the calendar, safe to broadcast.
    return curve.join(F.broadcast(totals), on="posted_year", how="left").select(
        "days_since_nsf",
        "posted_year",
        ratio(F.col("cured_amount"), F.col("year_amount")).alias("amount_cure_rate"),
        ratio(F.col("cured_count"), F.col("year_count")).alias("count_cure_rate"),
    ).orderBy("days_since_nsf", F.col("posted_year").asc_nulls_first())


def censored_cure_curve(report: DataFrame, selector: Column, last_day: int, as_of: dt.date | None = None) -> DataFrame:
    """Share of a cohort's bounces cured within 0 to ``last_day`` days, using bounces still open too.

    A product-limit estimate: on each day the cured rows are compared with those still
    at risk, that is neither cured nor last seen open on an earlier day.  Recent bounces thus count
    as long as they were watched.  Cures dated after ``as_of`` or without a date count as open, and cures
    dated before the bounce as cured on day 0.  Days without a row at risk are left out.
    """
    day = as_of_date(as_of)
    watched = F.datediff(day, "posted_date")
    cured = F.coalesce(selected(F.col("platform_resolved")) & (F.col("time_to_cure") <= watched), F.lit(False))
    left = F.least(F.when(cured, F.greatest("time_to_cure", F.lit(0))).otherwise(watched), F.lit(last_day + 1))
    hist = report.where(selected(selector) & (F.col("posted_date") <= day)).groupBy("posted_year", left.alias("days_since_nsf")).agg(
        F.count(F.lit(1)).alias("rows"), sum_if(F.lit(True), F.col("amount")).alias("dollars"),
        count_if(cured).alias("cured_count"), sum_if(cured, F.col("amount")).alias("cured_dollars"),
    )
    # One row per cohort year and day from here on: bounded by the calendar.
    year = Window.partitionBy("posted_year")
    spine = hist.groupBy("posted_year").agg(F.max("days_since_nsf").alias("last")).select(
        F.col("posted_year").alias("year"), F.explode(F.sequence(F.lit(0), "last")).alias("day")
    )
    filled = spine.join(hist, F.col("year").eqNullSafe(F.col("posted_year")) & (F.col("day") == F.col("days_since_nsf")), "left")
    filled = filled.select(F.col("year").alias("posted_year"), F.col("day").alias("days_since_nsf"), *[F.coalesce(c, F.lit(0)).alias(c) for c in ("rows", "dollars", "cured_count", "cured_dollars")])
    onward = year.orderBy(F.desc("days_since_nsf")).rowsBetween(Window.unboundedPreceding, 0)
    at_risk = filled.withColumns({"at_risk_count": F.sum("rows").over(onward), "at_risk_dollars": F.sum("dollars").over(onward)})
    stayed = lambda gone, risk: F.lit(1.0) - F.coalesce(ratio(F.col(gone), F.col(risk)), F.lit(0.0))
    so_far = year.orderBy("days_since_nsf").rowsBetween(Window.unboundedPreceding, 0)
    curve = at_risk.where(F.col("days_since_nsf") <= last_day).withColumns({"stay": stayed("cured_count", "at_risk_count"), "stay_dollars": stayed("cured_dollars", "at_risk_dollars")})
    return curve.select(
        "posted_year", "days_since_nsf", "at_risk_count", "cured_count", (1 - F.product("stay").over(so_far)).alias("count_cure_share"),
        (1 - F.product("stay_dollars").over(so_far)).alias("amount_cure_share"),
    )
