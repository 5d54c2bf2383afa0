"""Properties the report keeps whatever the data."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from bouncebook import jobs
from compare import data_dir, diff


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def pipeline(request, spark):
    return jobs.pipeline(spark, data_dir(request.param))


def test_report_keeps_one_row_per_transaction(pipeline):
    assert pipeline.report.count() == pipeline.all_transactions.count()


def test_plan_matches_are_one_to_one(pipeline):
    matches = pipeline.plan_matches
    assert matches.count() == matches.select("transaction_id").distinct().count()
    assert matches.count() == matches.select("pp_guid").distinct().count()


def test_every_first_bounce_appears_once_with_or_without_plan(pipeline):
    first = pipeline.transactions.where(F.col("first_nsf"))
    plans = pipeline.nsf_payment_plans
    assert plans.count() == first.count() + plans.where("has_pp").count() - first.join(
        plans.where("has_pp").select("transaction_id"), "transaction_id", "left_semi").count()


def _never_falls(curve, keys, rates):
    window = Window.partitionBy(*keys).orderBy("days_since_nsf")
    drops = curve.where(F.col("posted_year").isNotNull()).select(
        *[(F.col(r) < F.lag(r).over(window) - F.lit(1e-12)).alias(r) for r in rates]
    )
    return drops.where(" OR ".join(rates)).count() == 0


def test_cure_curves_never_fall_and_are_flat_after_the_resolution_window(spark, pipeline):
    curve = jobs.cures.cure_curve(pipeline.transactions, F.col("is_nsf"), 30, as_of=jobs.AS_OF)
    assert _never_falls(curve, ["posted_year"], ["amount_cure_rate", "count_cure_rate"])
    late = curve.where((F.col("days_since_nsf") >= 14) & F.col("posted_year").isNotNull())
    assert late.groupBy("posted_year").agg(F.countDistinct("amount_cure_rate").alias("n")).where("n > 1").count() == 0


def test_plan_curves_never_fall(pipeline):
    curve = jobs.plans.plan_uptake_curve(pipeline.staged_transactions, pipeline.nsf_payment_plans, F.lit(True),
                                         pipeline.cfg)
    assert _never_falls(curve, ["posted_year", "plan_category"], ["amount_pp_rate", "count_pp_rate"])


def test_results_do_not_depend_on_partitioning(spark):
    source_dir = data_dir("sf0.01")
    before = [tuple(r) for r in jobs.flagged_nsfs(spark, source_dir).collect()]
    weekly_before = [tuple(r) for r in jobs.weekly_first_nsf_amount_rate(spark, source_dir).collect()]
    old = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        spark.conf.set("spark.sql.files.maxPartitionBytes", "65536")
        after = [tuple(r) for r in jobs.flagged_nsfs(spark, source_dir).collect()]
        weekly_after = [tuple(r) for r in jobs.weekly_first_nsf_amount_rate(spark, source_dir).collect()]
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", old)
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert not diff(after, before)
    assert not diff(weekly_after, weekly_before)
