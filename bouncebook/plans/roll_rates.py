"""Monthly moves of loans between delinquency bands."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bouncebook.config import ReportConfig
from bouncebook.functions.bands import bucketize
from bouncebook.functions.calendar import date_literal, midnight
from bouncebook.operators.top1 import top1
from bouncebook.plans.episodes import snapshot_pick


def delinquency_band(state: Column, dpd: Column, closed_states: tuple[str, ...]) -> Column:
    """A closed loan's state, else the band of its days past due ('unknown' without any)."""
    bands = bucketize(dpd, [3, 31, 61, 91], ["current", "3-30", "31-60", "61-90", "over 90"])
    return F.when(state.isin(*closed_states), state).otherwise(F.coalesce(bands, F.lit("unknown")))


def delinquency_roll_rates(snapshots: DataFrame, first: dt.date, last: dt.date, cfg: ReportConfig) -> DataFrame:
    """Loans and balances that moved from one band to another within a month.

    One row per month start from ``first`` to ``last`` and pair of bands that occurs.
    ``to_band`` is 'gone' for a loan without a snapshot a month later.  ``loan_share`` is the share
    of the month's loans in ``from_band``.

    Each version is repeated for the month starts it covers and reduced to one per loan and
    month before the shuffle ends, so no range join is needed and a loan with a long history
    leaves one row a month.
    """
    month = F.explode(F.sequence(date_literal(first), F.add_months(date_literal(last), 1), F.expr("interval 1 month")))
    at = midnight(F.col("month_start"))
    covering = snapshots.withColumn("month_start", month).where(
        (F.col("dbt_valid_from") <= at) & (F.col("dbt_valid_to").isNull() | (at <= F.col("dbt_valid_to")))
    )
    dpd = F.coalesce("overridden_dpd", "final_delinquency")
    in_force = top1(covering, ["driven_ubl_guid", "month_start"], snapshot_pick()).select(
        "driven_ubl_guid", "month_start", "outstanding_balance",
        delinquency_band(F.col("state"), dpd, cfg.closed_states).alias("from_band"),
    )
    by_loan = Window.partitionBy("driven_ubl_guid").orderBy("month_start")
    follows = F.lead("month_start").over(by_loan) == F.add_months("month_start", 1)
    moves = in_force.withColumn("to_band", F.when(follows, F.lead("from_band").over(by_loan)).otherwise("gone"))
    counted = moves.where(F.col("month_start") <= date_literal(last)).groupBy("month_start", "from_band", "to_band").agg(
        F.count(F.lit(1)).alias("loan_count"),
        F.coalesce(F.sum("outstanding_balance"), F.lit(0)).cast("decimal(38,2)").alias("balance"),
    )
    in_band = F.sum("loan_count").over(Window.partitionBy("month_start", "from_band"))
    return counted.withColumn("loan_share", F.col("loan_count") / in_band)
