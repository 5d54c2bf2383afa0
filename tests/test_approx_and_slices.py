"""Approximate reports against exact counts, and dashboard slices against the direct reports."""

import pytest
from pyspark.sql import functions as F

from bouncebook import jobs
from bouncebook.plans import cures, rates
from bouncebook.plans.slices import InvalidSelector, parse_selector, report_slice
from compare import data_dir, diff


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_approx_weekly_loans_within_tolerance(spark, scale):
    p = jobs.pipeline(spark, data_dir(scale))
    tx = p.unflagged_transactions.where(F.col("is_nsf") & F.col("loan_id").isNotNull())
    exact = {(r[0], r[1]): (r[2], r[3]) for r in tx.groupBy("posted_year", "posted_week").agg(
        F.countDistinct("loan_id"), F.count(F.lit(1))).collect()}
    approx = {(r[0], r[1]): (r[2], r[3]) for r in jobs.approx_weekly_nsf_loans(spark, data_dir(scale)).collect()}
    assert approx.keys() == exact.keys()
    for key, (loans, rows) in exact.items():
        assert approx[key][1] == rows
        assert abs(approx[key][0] - loans) <= 0.05 * loans


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_approx_quantiles_within_rank_tolerance(spark, scale):
    p = jobs.pipeline(spark, data_dir(scale))
    cured = p.unflagged_transactions.where(F.col("is_nsf") & F.col("time_to_cure").isNotNull())
    values = {}
    for r in cured.select("posted_year", "time_to_cure").collect():
        values.setdefault(r[0], []).append(r[1])
    got = {r["posted_year"]: r for r in jobs.approx_time_to_cure_quantiles(spark, data_dir(scale)).collect()}
    assert got.keys() == values.keys()
    for year, vals in values.items():
        vals.sort()
        n = len(vals)
        assert got[year]["cured_rows"] == n
        for q, column in ((0.5, "p50_days"), (0.9, "p90_days")):
            value = got[year][column]
            lowest = vals.index(value) + 1
            highest = n - vals[::-1].index(value)
            target = q * n
            assert lowest - 0.01 * n - 1 <= target <= highest + 0.01 * n + 1


def test_slice_panels_equal_the_direct_reports(spark):
    report = jobs.pipeline(spark, data_dir("sf0.01")).report
    selector = "is_nsf AND nsf_source = 'Turnkey'"
    out = report_slice(report, selector, [1, 2, 3], 21, jobs.AS_OF)
    chosen = F.expr(selector)
    weekly = rates.weekly_amount_rate(report, chosen).join(
        rates.weekly_frequency_rate(report, chosen), ["posted_year", "posted_week"])
    assert not diff(
        [tuple(r) for r in out.where("panel = 'weekly'").select(
            "posted_year", "posted_week", "amount", "amount_rate", "count_rate").collect()],
        [tuple(r) for r in weekly.select("posted_year", "posted_week", "nsf_amount", "nsf_amount_rate",
                                         "nsf_frequency_rate").collect()])
    curve = cures.cure_curve(report, chosen, 21, [1, 2, 3], jobs.AS_OF)
    assert not diff(
        [tuple(r) for r in out.where("panel = 'cure_curve'").select(
            "days_since_nsf", "posted_year", "amount_rate", "count_rate").collect()],
        [tuple(r) for r in curve.collect()])
    assert out.where("panel = 'exposure'").count() == rates.weekly_loan_exposure(report, chosen).count()


@pytest.mark.parametrize("text", ["count(*) > 1", "no_such_column", "(select 1) = 1", "posted_week",
                                  "is_nsf; drop view x", "rand() < 0.5",
                                  "loan_id in (select 'a')", "row_number() over (order by amount) = 1"])
def test_slice_rejects_anything_but_a_plain_condition(spark, text):
    report = jobs.pipeline(spark, data_dir("sf0.001")).report
    with pytest.raises(InvalidSelector):
        parse_selector(report, text)


def test_slice_accepts_words_of_statements_inside_text(spark):
    report = jobs.pipeline(spark, data_dir("sf0.001")).report
    assert report.where(parse_selector(report, "industry = 'Selected Foods; exists'")).count() == 0
