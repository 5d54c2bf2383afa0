"""Write-off curves: how many bounces end in a loss, by ISO-year cohort."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bouncebook.functions.arith import ratio
from bouncebook.functions.calendar import midnight
from bouncebook.operators.curves import OFFSET, offset_histogram
from bouncebook.operators.intervals import earliest_start_ending_after
from bouncebook.plans.cures import ALL_MONTHS, mature_cohort

WRITTEN_OFF = "writtenoff"


def writeoff_curve(
    report: DataFrame, snapshots: DataFrame, selector: Column, window_days: int, as_of: dt.date | None = None
) -> DataFrame:
    """Cumulative share of a cohort's dollars and bounces written off within 0 to ``window_days`` days.

    A bounce's loan counts as written off from the earliest start of a written-off
    version that has not ended by the bounce's day; one that started earlier counts on
    day 0.  A loan that leaves the state later still counts.  Every cohort year has a
    row for each day, with rates of 0 until its first write-off.
    """
    cohort = mature_cohort(report, selector, window_days, ALL_MONTHS, as_of)
    totals = cohort.groupBy("loan_id", "posted_date", "posted_year").agg(F.count(F.lit(1)).alias("rows"), F.sum("amount").alias("dollars"))
    states = snapshots.where(F.col("state") == WRITTEN_OFF).select(
        F.col("driven_ubl_guid").alias("loan_id"), F.to_date("dbt_valid_from").alias("start"),
        # The last day whose midnight lies before the version's end.
        F.when(F.col("dbt_valid_to") == midnight(F.to_date("dbt_valid_to")), F.date_sub(F.to_date("dbt_valid_to"), 1)).otherwise(F.to_date("dbt_valid_to")).alias("last_day"),
    )
    known = totals.where(F.col("loan_id").isNotNull()).select("loan_id", "posted_date").distinct()
    lost = earliest_start_ending_after(known, "loan_id", "posted_date", states, "start", "last_day")
    hist = offset_histogram(
        totals.join(lost, ["loan_id", "posted_date"], "left"), ["posted_year"], F.datediff("start", "posted_date"), 0, window_days,
        {"rows": F.sum("rows"), "dollars": F.sum("dollars")},
    )
    # From here on everything is bounded by cohort years x days.
    year = Window.partitionBy("posted_year")
    listed = hist.withColumns({"all_rows": F.sum("rows").over(year), "all_dollars": F.sum("dollars").over(year), "nth": F.row_number().over(year.orderBy(OFFSET))})
    days = listed.where("nth = 1").select("posted_year", "all_rows", "all_dollars", F.explode(F.sequence(F.lit(0), F.lit(window_days))).alias("days_since_nsf"))
    at_day = hist.where(F.col(OFFSET).isNotNull()).select(F.col("posted_year").alias("year"), F.col(OFFSET).alias("day"), "rows", "dollars")
    so_far = year.orderBy("days_since_nsf").rowsBetween(Window.unboundedPreceding, 0)
    total = lambda column: F.coalesce(F.sum(column).over(so_far), F.lit(0))
    return days.join(at_day, F.col("posted_year").eqNullSafe(F.col("year")) & (F.col("days_since_nsf") == F.col("day")), "left").select(
        "days_since_nsf", "posted_year", ratio(total("dollars"), F.col("all_dollars")).alias("amount_writeoff_rate"),
        ratio(total("rows"), F.col("all_rows")).alias("count_writeoff_rate"),
    )
