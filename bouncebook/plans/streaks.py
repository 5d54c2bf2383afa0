"""Unbroken runs of paid or bounced days per loan."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def payment_streaks(report: DataFrame) -> DataFrame:
    """One row per longest run of a loan's successive days with the same outcome.

    A day is 'bounced' if any of its rows is a bounce, and then only bounces add to the amount.
    Days without rows break nothing; rows without a loan or a day are left out. Rows are summed
    per loan and day before the shuffle, so even a loan with a third of all rows brings one row
    for each calendar day to the windows.
    """
    bounce = F.coalesce("is_nsf", F.lit(False))
    total = lambda amount: F.coalesce(F.sum(amount), F.lit(0)).cast("decimal(38,2)")
    days = report.where("loan_id is not null and posted_date is not null").groupBy("loan_id", "posted_date").agg(
        F.max(bounce).alias("bounced"), total(F.col("amount")).alias("all"), total(F.when(bounce, F.col("amount"))).alias("failed")
    )
    by_day = Window.partitionBy("loan_id").orderBy("posted_date")
    turned = F.col("bounced") != F.lag("bounced").over(by_day)
    runs = days.withColumn("turned", F.coalesce(turned, F.lit(False)).cast("int")).withColumn("run", F.sum("turned").over(by_day))
    streaks = runs.groupBy("loan_id", "run", "bounced").agg(
        F.min("posted_date").alias("start_date"), F.max("posted_date").alias("end_date"), F.count("*").alias("day_count"),
        F.sum(F.when(F.col("bounced"), F.col("failed")).otherwise(F.col("all"))).cast("decimal(38,2)").alias("amount"),
    )
    return streaks.select(
        "loan_id", "start_date", "end_date", F.when(F.col("bounced"), "bounced").otherwise("paid").alias("outcome"), "day_count", "amount",
        (F.col("run") == F.max("run").over(Window.partitionBy("loan_id"))).alias("is_current"),
    )
