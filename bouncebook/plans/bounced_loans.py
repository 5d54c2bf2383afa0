"""Distinct bounced loans of any run of months, from small stored summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Two to this power registers a sketch: a standard error of about 1.3 percent.
SKETCH_SIZE = 13
SUMMARY_SCHEMA = "posted_date date, fico_bucket string, loans binary, nsf_count long"


def daily_summaries(report: DataFrame) -> DataFrame:
    """Per day and credit band, a mergeable sketch of the bounced loans and the number of bounces."""
    bounced = report.where("is_nsf and loan_id is not null and posted_date is not null")
    return bounced.groupBy("posted_date", "fico_bucket").agg(
        F.hll_sketch_agg("loan_id", F.lit(SKETCH_SIZE)).alias("loans"), F.count("*").alias("nsf_count")
    )


def bounced_loans_any_period(summaries: DataFrame) -> DataFrame:
    """Estimated distinct loans and exact bounces of every run of months and credit band.

    Days are merged to months first. A month then belongs to each period that spans it: their
    number depends on the calendar alone, not on loans or bounces.
    """
    months = summaries.groupBy(F.trunc("posted_date", "month").alias("month"), "fico_bucket").agg(
        F.hll_union_agg("loans").alias("loans"), F.sum("nsf_count").alias("nsf_count")
    )
    known = months.select("month").distinct()
    periods = known.select(F.col("month").alias("from_month")).join(F.broadcast(known.select(F.col("month").alias("to_month"))), F.col("from_month") <= F.col("to_month"))
    return months.join(F.broadcast(periods), F.col("month").between(F.col("from_month"), F.col("to_month"))).groupBy("from_month", "to_month", "fico_bucket").agg(
        F.hll_sketch_estimate(F.hll_union_agg("loans")).alias("loans_estimate"), F.sum("nsf_count").alias("nsf_count")
    )
