"""Failure rates, exposure and breakdowns read from the report.

A *selector* is a boolean Column over report columns (for example
``F.col("is_nsf")`` or ``F.col("first_nsf")``); a NULL selector value counts as
not selected.  Every function needs only the report columns it names, so it
runs equally on the stored report or on the transaction stage alone.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bouncebook.functions.arith import count_if, ratio, sum_if
from bouncebook.functions.calendar import as_of_date
from bouncebook.plans.transactions import PAYMENT_TYPE

SUM_TYPE = "decimal(38,2)"


def selected(selector: Column) -> Column:
    return F.coalesce(selector, F.lit(False))


def is_payment() -> Column:
    return F.col("pymt_type") == PAYMENT_TYPE


def weekly_amount_rate(report: DataFrame, selector: Column) -> DataFrame:
    """Per ISO year and week: payment and selected dollars and their failure share.

    ``week_start`` is the earliest posted day of the group, not necessarily a Monday.
    """
    sums = report.groupBy("posted_year", "posted_week").agg(
        sum_if(is_payment(), F.col("amount")).cast(SUM_TYPE).alias("payment_amount"),
        sum_if(selected(selector), F.col("amount")).cast(SUM_TYPE).alias("nsf_amount"),
        F.min("posted_date").alias("week_start"),
    )
    total = (F.col("payment_amount") + F.col("nsf_amount")).cast(SUM_TYPE)
    return sums.select(
        "posted_year", "posted_week", "payment_amount", "nsf_amount", total.alias("total_amount"),
        ratio(F.col("nsf_amount"), total).alias("nsf_amount_rate"), "week_start",
    )


def weekly_frequency_rate(report: DataFrame, selector: Column) -> DataFrame:
    """Per ISO year and week: payment and selected counts and their failure share."""
    counts = report.groupBy("posted_year", "posted_week").agg(
        count_if(is_payment()).alias("payment_count"),
        count_if(selected(selector)).alias("nsf_count"),
        F.min("posted_date").alias("week_start"),
    )
    total = F.col("payment_count") + F.col("nsf_count")
    return counts.select(
        "posted_year", "posted_week", "payment_count", "nsf_count", total.alias("total_count"),
        ratio(F.col("nsf_count"), total).alias("nsf_frequency_rate"), "week_start",
    )


def weekly_loan_exposure(report: DataFrame, selector: Column) -> DataFrame:
    """Per week and loan among selected rows: the loan's lowest outstanding balance
    against the largest portfolio balance of the week."""
    grouped = report.where(selected(selector)).groupBy("posted_week", "posted_year", "loan_id").agg(
        F.min("outstanding_balance").alias("nsf_amount"),
        F.max("portfolio_outstanding").alias("week_portfolio_outstanding"),
    )
    return grouped.withColumn(
        "nsf_percentage", ratio(F.col("nsf_amount"), F.col("week_portfolio_outstanding"))
    )


def amount_totals(report: DataFrame, keys: list[str]) -> DataFrame:
    """Paid and bounced dollars and the number of bounces per ``keys``."""
    return report.groupBy(*keys).agg(
        sum_if(is_payment(), F.col("amount")).cast(SUM_TYPE).alias("payment_amount"),
        sum_if(selected(F.col("is_nsf")), F.col("amount")).cast(SUM_TYPE).alias("nsf_amount"),
        count_if(selected(F.col("is_nsf"))).alias("nsf_count"),
    )


def amount_rate_by(totals: DataFrame, keys: list[str]) -> DataFrame:
    """Bounced share of dollars per ``keys``, from ``amount_totals`` of finer keys."""
    sums = totals.groupBy(*keys).agg(
        F.sum("payment_amount").cast(SUM_TYPE).alias("payment_amount"),
        F.sum("nsf_amount").cast(SUM_TYPE).alias("nsf_amount"),
        F.sum("nsf_count").alias("nsf_count"),
    )
    return sums.withColumn(
        "nsf_amount_rate", ratio(F.col("nsf_amount"), F.col("payment_amount") + F.col("nsf_amount"))
    )


def first_nsf_rate_by_client_type(report: DataFrame) -> DataFrame:
    """Episode-opening bounces per payment by client type and month."""
    counts = report.groupBy("posted_year", "posted_month", "client_type").agg(
        count_if(is_payment()).alias("payment_count"),
        count_if(selected(F.col("first_nsf"))).alias("first_nsf_count"),
    )
    return counts.withColumn(
        "first_nsf_frequency_rate",
        ratio(F.col("first_nsf_count"), F.col("payment_count") + F.col("first_nsf_count")),
    )


def cure_rate_by_platform_monthly(report: DataFrame) -> DataFrame:
    """Share of bounces cured within the resolution window per platform and month."""
    counts = report.where(selected(F.col("is_nsf"))).groupBy("posted_year", "posted_month", "nsf_source").agg(
        F.count(F.lit(1)).alias("nsf_count"),
        count_if(selected(F.col("resolved"))).alias("cured_count"),
        count_if(F.col("resolved").isNull()).alias("unknown_count"),
    )
    return counts.withColumn("cure_rate", ratio(F.col("cured_count"), F.col("nsf_count")))


def time_to_cure_histogram(report: DataFrame) -> DataFrame:
    """Bounces by ISO-year cohort and days to platform resolution."""
    return (
        report.where(selected(F.col("is_nsf")) & F.col("time_to_cure").isNotNull())
        .groupBy("posted_year", "time_to_cure")
        .agg(F.count(F.lit(1)).alias("nsf_count"), F.sum("amount").cast(SUM_TYPE).alias("nsf_amount"))
    )


def weekly_nsf_amount_by_source(report: DataFrame) -> DataFrame:
    """Weekly bounced dollars, counts and loans per servicing platform."""
    return (
        report.where(selected(F.col("is_nsf")))
        .groupBy("posted_year", "posted_week", "nsf_source")
        .agg(
            F.sum("amount").cast(SUM_TYPE).alias("nsf_amount"),
            F.count(F.lit(1)).alias("nsf_count"),
            F.count_distinct("loan_id").alias("loans"),
        )
    )


def weekly_portfolio_nsf_share(report: DataFrame) -> DataFrame:
    """Weekly bounced dollars against the week's largest portfolio balance."""
    grouped = report.where(selected(F.col("is_nsf"))).groupBy("posted_year", "posted_week").agg(
        F.sum("amount").cast(SUM_TYPE).alias("nsf_amount"),
        F.max("portfolio_outstanding").alias("portfolio_outstanding"),
    )
    return grouped.withColumn("nsf_share", ratio(F.col("nsf_amount"), F.col("portfolio_outstanding")))


def loan_nsf_episode_summary(report: DataFrame) -> DataFrame:
    """Per loan: bounces, episodes opened, bounced dollars, cures and first and last bounce day."""
    return report.where(selected(F.col("is_nsf"))).groupBy("loan_id").agg(
        F.count(F.lit(1)).alias("nsf_count"),
        count_if(selected(F.col("first_nsf"))).alias("episode_count"),
        F.sum("amount").cast(SUM_TYPE).alias("nsf_amount"),
        count_if(selected(F.col("resolved"))).alias("cured_count"),
        F.min("posted_date").alias("first_nsf_date"),
        F.max("posted_date").alias("last_nsf_date"),
    )


def merchant_nsf_exposure(report: DataFrame) -> DataFrame:
    """Per merchant: payment and bounced dollars, loans with a bounce and the bounced share.

    The distinct loan count is computed per (merchant, loan) first so the
    aggregation stays partial before the shuffle even for a hot merchant.
    """
    per_loan = report.groupBy("merchant_guid", "loan_id").agg(
        sum_if(is_payment(), F.col("amount")).alias("payment_amount"),
        sum_if(selected(F.col("is_nsf")), F.col("amount")).alias("nsf_amount"),
        F.max(selected(F.col("is_nsf"))).alias("has_nsf"),
    )
    per_merchant = per_loan.groupBy("merchant_guid").agg(
        F.sum("payment_amount").cast(SUM_TYPE).alias("payment_amount"),
        F.sum("nsf_amount").cast(SUM_TYPE).alias("nsf_amount"),
        count_if(F.col("has_nsf") & F.col("loan_id").isNotNull()).alias("loans_with_nsf"),
    )
    return per_merchant.withColumn(
        "nsf_share", ratio(F.col("nsf_amount"), F.col("payment_amount") + F.col("nsf_amount"))
    )


# Age bands of open bounces: (label, exclusive upper bound in days); the last band is open.
AGING_BANDS = (("0-14", 15), ("15-30", 31), ("31-60", 61), ("61-90", 91), ("over 90", None))


def open_nsf_aging(report: DataFrame, as_of: dt.date | None) -> DataFrame:
    """Bounces not cured on the platform as of a day, by age band."""
    age = F.datediff(as_of_date(as_of), F.col("posted_date"))
    band = None
    for label, upper in AGING_BANDS:
        if upper is None:
            band = band.otherwise(F.lit(label))
        else:
            band = F.when(age < upper, F.lit(label)) if band is None else band.when(age < upper, F.lit(label))
    open_rows = report.where(selected(F.col("is_nsf")) & ~selected(F.col("platform_resolved")))
    return open_rows.groupBy(band.alias("age_band")).agg(
        F.count(F.lit(1)).alias("open_count"), F.sum("amount").cast(SUM_TYPE).alias("open_amount")
    )


def approx_weekly_nsf_loans(report: DataFrame, relative_error: float = 0.02) -> DataFrame:
    """Approximate distinct loans with a bounce per ISO week (HyperLogLog++), exact row counts."""
    return (
        report.where(selected(F.col("is_nsf")) & F.col("loan_id").isNotNull())
        .groupBy("posted_year", "posted_week")
        .agg(
            F.approx_count_distinct("loan_id", relative_error).alias("loans_estimate"),
            F.count(F.lit(1)).alias("nsf_count"),
        )
    )


def approx_time_to_cure_quantiles(report: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile of days to cure per ISO-year cohort."""
    return (
        report.where(selected(F.col("is_nsf")) & F.col("time_to_cure").isNotNull())
        .groupBy("posted_year")
        .agg(
            F.percentile_approx("time_to_cure", [0.5, 0.9], accuracy).alias("__q"),
            F.count(F.lit(1)).alias("cured_rows"),
        )
        .select(
            "posted_year",
            F.col("__q")[0].cast("int").alias("p50_days"),
            F.col("__q")[1].cast("int").alias("p90_days"),
            "cured_rows",
        )
    )
