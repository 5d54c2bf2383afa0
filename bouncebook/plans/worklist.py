"""Daily collections list of loans with uncured bounces."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bouncebook.functions.calendar import as_of_date
from bouncebook.plans.attributes import loan_snapshot_as_of
from bouncebook.plans.rates import SUM_TYPE, selected


def open_nsf_worklist(
    report: DataFrame, loans: DataFrame, snapshots: DataFrame, payment_plans: DataFrame, as_of: dt.date | None = None
) -> DataFrame:
    """One row per loan with bounces the platform has not cured, with its state and debt on the day.

    Bounces without a loan share one row.  No state takes a loan off the list; one without a
    snapshot has NULLs.  ``has_running_plan`` tells whether a payment plan of any type covers the day.
    """
    day = as_of_date(as_of)
    opened = report.where(selected(F.col("is_nsf")) & ~selected(F.col("platform_resolved"))).groupBy("loan_id").agg(
        F.count(F.lit(1)).alias("open_count"), F.sum("amount").cast(SUM_TYPE).alias("open_amount"),
        F.min("posted_date").alias("oldest_open_date"),
    )
    running = payment_plans.where(
        (F.to_date("start_date") <= day) & (F.col("end_date").isNull() | (F.to_date("end_date") >= day))
    ).select(F.col("loan_guid").alias("loan_id")).distinct().withColumn("planned", F.lit(True))
    state = loan_snapshot_as_of(snapshots, day).select(F.col("driven_ubl_guid").alias("loan_id"), "state", "dpd", "outstanding_balance")
    merchant = loans.select(F.col("driven_ubl_guid").alias("loan_id"), "merchant_guid")
    return opened.join(merchant, "loan_id", "left").join(state, "loan_id", "left").join(running, "loan_id", "left").select(
        "loan_id", "merchant_guid", "open_count", "open_amount", "oldest_open_date", F.datediff(day, "oldest_open_date").alias("days_open"),
        "state", "dpd", "outstanding_balance", F.coalesce("planned", F.lit(False)).alias("has_running_plan"),
    )
