"""Ready-to-run jobs: each takes a SparkSession and the folder of raw sources.

Every job reads the sources it needs (``<folder>/<table>.parquet``) with their
declared schemas and returns a lazy DataFrame, except the refresh and publish
jobs, which store the report under the session's ``spark.checkpoint.dir`` and
return what they stored.  The fixed parameters are those of the daily report:
history from 2023-01-01, reporting from 2024-01-01, a 14-day resolution
window and curves observed on 2025-03-15.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bouncebook.config import ReportConfig
from bouncebook.functions.calendar import date_literal
from bouncebook.plans import attributes as attr
from bouncebook.plans import bounced_loans, cures, episodes, nsf_events as events, payment_plans as plans, quality, rates, streaks
from bouncebook.plans.report import ReportPipeline
from bouncebook.plans.transactions import daily_loan_payments as _daily_loan_payments
from bouncebook.sources.store import VersionedTable
from bouncebook.sources.tables import load_sources

AS_OF = dt.date(2025, 3, 15)
CONFIG = ReportConfig(as_of=AS_OF)
CURE_WINDOW_DAYS = 30


def has_checkpoint_dir(spark: SparkSession) -> bool:
    return bool(spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir())


def pipeline(spark: SparkSession, source_dir: str, cfg: ReportConfig = CONFIG) -> ReportPipeline:
    """The report pipeline over ``source_dir``; reused stages are checkpointed when the
    session has a checkpoint folder."""
    return ReportPipeline(load_sources(spark, source_dir), cfg, materialize=has_checkpoint_dir(spark))


# ---------------------------------------------------------------- bounces

def platform_a_nsfs(spark: SparkSession, source_dir: str) -> DataFrame:
    """Platform A bounces: charges matched to their transfer's reversal legs."""
    s = load_sources(spark, source_dir)
    return events.platform_a_nsfs(s.charges_a, s.ledger, CONFIG)


def platform_b_nsfs(spark: SparkSession, source_dir: str) -> DataFrame:
    """Platform B bounces, one per transaction, resolved from detail rows."""
    s = load_sources(spark, source_dir)
    return events.platform_b_nsfs(s.charges_b, s.charge_details_b, s.ledger, CONFIG)


def transfer_reversal_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Reversed amount and leg count per money transfer."""
    return events.transfer_reversal_totals(load_sources(spark, source_dir).ledger, CONFIG)


def nsf_events(spark: SparkSession, source_dir: str) -> DataFrame:
    """Bounces of both platforms in one schema."""
    return pipeline(spark, source_dir).nsf_events


def unmatched_charges_a(spark: SparkSession, source_dir: str) -> DataFrame:
    """Platform A charges with no reversal leg (quarantine)."""
    s = load_sources(spark, source_dir)
    return events.unmatched_charges_a(s.charges_a, s.ledger, CONFIG)


def unmatched_charges_b(spark: SparkSession, source_dir: str) -> DataFrame:
    """Platform B transactions with no ledger row (reconciliation)."""
    s = load_sources(spark, source_dir)
    return events.unmatched_charges_b(s.charges_b, s.ledger, CONFIG)


# ---------------------------------------------------------------- episodes

def flagged_nsfs(spark: SparkSession, source_dir: str) -> DataFrame:
    """Bounces with their episode flag, after the platform B preference."""
    return pipeline(spark, source_dir).flagged_nsfs


def episode_flag_reasons(spark: SparkSession, source_dir: str) -> DataFrame:
    """The rule that decided each bounce's episode flag."""
    return pipeline(spark, source_dir).flag_reasons.select(
        "loan_id", "ario_transaction_id", "tk_transaction_id", "posted_date", "nsf_source", "reason",
        "is_first_nsf",
    )


def superseded_platform_a_nsfs(spark: SparkSession, source_dir: str) -> DataFrame:
    """Bounces dropped because their loan moved to platform B."""
    return pipeline(spark, source_dir).superseded_nsfs


# ---------------------------------------------------------------- transactions

def daily_loan_payments(spark: SparkSession, source_dir: str) -> DataFrame:
    """Scheduled-payment dollars per loan and day of the reporting period."""
    return _daily_loan_payments(load_sources(spark, source_dir).ledger, CONFIG).select(
        "loan_id", "posted_date", "amount", "ario_transaction_id", "tk_transaction_id"
    )


def all_transactions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Reporting-period bounces plus daily payments."""
    return pipeline(spark, source_dir).all_transactions


def nsf_report_transactions(spark: SparkSession, source_dir: str) -> DataFrame:
    """The 17 transaction columns of the report."""
    return pipeline(spark, source_dir).transactions


# ---------------------------------------------------------------- attributes

def loan_snapshot_attributes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Point-in-time loan state of every report transaction."""
    p = pipeline(spark, source_dir)
    rows = p.transactions.select("loan_id", "transaction_id", "posted_date", "pymt_type")
    return p.enrich(rows, loans=False, portfolio=False).select(
        "loan_id", "transaction_id", "posted_date", "pymt_type", *attr.SNAPSHOT_COLUMNS
    )


def merchant_loan_attributes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Loan, merchant and origination-sales attributes of every report transaction."""
    p = pipeline(spark, source_dir)
    rows = p.transactions.select("loan_id", "transaction_id", "posted_date")
    return p.enrich(rows, snapshots=False, portfolio=False).select(
        "loan_id", "transaction_id", "posted_date", *attr.LOAN_COLUMNS
    )


def portfolio_attributes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Portfolio balance of the week of every report transaction."""
    p = pipeline(spark, source_dir)
    rows = p.transactions.select("loan_id", "transaction_id", "posted_date")
    # At most 7 rows per weekly snapshot: bounded by the calendar.
    return rows.join(F.broadcast(p.portfolio_by_day.select("posted_date", "portfolio_outstanding")),
                     on="posted_date", how="left").select(
        "loan_id", "transaction_id", "posted_date", "portfolio_outstanding"
    )


def merchant_monthly_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """Declared monthly sales per merchant and credit decision time."""
    return attr.merchant_monthly_sales(load_sources(spark, source_dir).adjudications, CONFIG)


def sales_at_origination(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each loan's merchant sales from the latest decision at or before its deposit."""
    s = load_sources(spark, source_dir)
    return attr.sales_at_origination(s.loans, s.adjudications, CONFIG)


def merchant_province(spark: SparkSession, source_dir: str) -> DataFrame:
    """Industry and legal province of every merchant row."""
    return attr.merchant_province(load_sources(spark, source_dir).merchants)


def loan_term_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Term in months and term, size and client bands per loan."""
    s = load_sources(spark, source_dir)
    return attr.loan_term_profile(s.loans, s.loan_referential)


def loan_snapshot_as_of(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each loan's snapshot in force on the observation day."""
    return attr.loan_snapshot_as_of(load_sources(spark, source_dir).loan_snapshots, date_literal(AS_OF))


def portfolio_balance_by_date(spark: SparkSession, source_dir: str) -> DataFrame:
    """Portfolio balance covering every day of the reporting period up to the observation day."""
    s = load_sources(spark, source_dir)
    first, last = CONFIG.report_start, AS_OF - dt.timedelta(days=1)
    days = spark.range((last - first).days + 1).select(
        F.date_add(date_literal(first), F.col("id").cast("int")).alias("posted_date")
    )
    return days.join(attr.portfolio_by_day(s.portfolio_snapshots), on="posted_date", how="left").select(
        "posted_date", "as_of_date", "portfolio_outstanding"
    )


# ---------------------------------------------------------------- weekly rates

def weekly_nsf_amount_rate(spark: SparkSession, source_dir: str) -> DataFrame:
    """Weekly share of payment dollars lost to any bounce."""
    return rates.weekly_amount_rate(pipeline(spark, source_dir).unflagged_transactions, F.col("is_nsf"))


def weekly_first_nsf_amount_rate(spark: SparkSession, source_dir: str) -> DataFrame:
    """Weekly share of payment dollars lost to episode-opening bounces."""
    return rates.weekly_amount_rate(pipeline(spark, source_dir).transactions, F.col("first_nsf"))


def weekly_nsf_frequency_rate(spark: SparkSession, source_dir: str) -> DataFrame:
    """Weekly share of payment events that bounced."""
    return rates.weekly_frequency_rate(pipeline(spark, source_dir).unflagged_transactions, F.col("is_nsf"))


def weekly_first_nsf_frequency_rate(spark: SparkSession, source_dir: str) -> DataFrame:
    """Weekly share of payment events that opened a bounce episode."""
    return rates.weekly_frequency_rate(pipeline(spark, source_dir).transactions, F.col("first_nsf"))


def weekly_loan_exposure(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per week and bounced loan: lowest loan balance against the largest portfolio balance."""
    p = pipeline(spark, source_dir)
    rows = p.unflagged_transactions.where(F.col("is_nsf"))
    return rates.weekly_loan_exposure(p.enrich(rows, loans=False), F.col("is_nsf"))


def weekly_first_nsf_loan_exposure(spark: SparkSession, source_dir: str) -> DataFrame:
    """As weekly_loan_exposure, for loans opening a new bounce episode."""
    p = pipeline(spark, source_dir)
    rows = p.transactions.where(F.col("first_nsf"))
    return rates.weekly_loan_exposure(p.enrich(rows, loans=False), F.col("first_nsf"))


def weekly_nsf_amount_by_source(spark: SparkSession, source_dir: str) -> DataFrame:
    """Weekly bounced dollars, counts and loans per servicing platform."""
    return rates.weekly_nsf_amount_by_source(pipeline(spark, source_dir).unflagged_transactions)


def weekly_portfolio_nsf_share(spark: SparkSession, source_dir: str) -> DataFrame:
    """Weekly bounced dollars as a share of the week's portfolio balance."""
    p = pipeline(spark, source_dir)
    rows = p.unflagged_transactions.where(F.col("is_nsf"))
    return rates.weekly_portfolio_nsf_share(p.enrich(rows, loans=False, snapshots=False))


def approx_weekly_nsf_loans(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate distinct bounced loans per ISO week."""
    return rates.approx_weekly_nsf_loans(pipeline(spark, source_dir).unflagged_transactions)


# ---------------------------------------------------------------- breakdowns

def _rate_by(spark: SparkSession, source_dir: str, keys: list[str], *, snapshots: bool) -> DataFrame:
    """Transactions are summed per loan and period, or day, before the loan's band is looked up."""
    p = pipeline(spark, source_dir)
    finer = ["loan_id", *keys[:-1]] + (["posted_date"] if snapshots else [])
    totals = rates.amount_totals(p.unflagged_transactions, finer)
    return rates.amount_rate_by(p.enrich_totals(totals, snapshots=snapshots), keys)


def monthly_nsf_rate_by_industry(spark: SparkSession, source_dir: str) -> DataFrame:
    """Bounce dollar rate by merchant industry and month."""
    return _rate_by(spark, source_dir, ["posted_year", "posted_month", "industry"], snapshots=False)


def monthly_nsf_rate_by_province(spark: SparkSession, source_dir: str) -> DataFrame:
    """Bounce dollar rate by merchant province and month."""
    return _rate_by(spark, source_dir, ["posted_year", "posted_month", "province"], snapshots=False)


def nsf_rate_by_fico_bucket(spark: SparkSession, source_dir: str) -> DataFrame:
    """Bounce dollar rate by credit-score band at posting and ISO year."""
    return _rate_by(spark, source_dir, ["posted_year", "fico_bucket"], snapshots=True)


def nsf_rate_by_sales_bucket(spark: SparkSession, source_dir: str) -> DataFrame:
    """Bounce dollar rate by origination sales band and ISO year."""
    return _rate_by(spark, source_dir, ["posted_year", "sales_bucket"], snapshots=False)


def nsf_rate_by_term_bucket(spark: SparkSession, source_dir: str) -> DataFrame:
    """Bounce dollar rate by loan term band and ISO year."""
    return _rate_by(spark, source_dir, ["posted_year", "term_bucket"], snapshots=False)


def nsf_rate_by_repayment_schedule(spark: SparkSession, source_dir: str) -> DataFrame:
    """Bounce dollar rate by repayment schedule and ISO year."""
    return _rate_by(spark, source_dir, ["posted_year", "repayment_schedule"], snapshots=False)


def nsf_rate_by_age_bucket(spark: SparkSession, source_dir: str) -> DataFrame:
    """Bounce dollar rate by loan age band at posting and ISO year."""
    return _rate_by(spark, source_dir, ["posted_year", "age_bucket"], snapshots=True)


def nsf_rate_by_balance_bucket(spark: SparkSession, source_dir: str) -> DataFrame:
    """Bounce dollar rate by outstanding-balance band at posting and ISO year."""
    return _rate_by(spark, source_dir, ["posted_year", "balance_bucket"], snapshots=True)


def first_nsf_rate_by_client_type(spark: SparkSession, source_dir: str) -> DataFrame:
    """Episode-opening bounces per payment by client type and month."""
    p = pipeline(spark, source_dir)
    rows = p.enrich(p.transactions, snapshots=False, portfolio=False)
    return rates.first_nsf_rate_by_client_type(rows)


def merchant_nsf_exposure(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per merchant: bounced dollars and their share of payment dollars."""
    p = pipeline(spark, source_dir)
    rows = p.enrich(p.unflagged_transactions, snapshots=False, portfolio=False)
    return rates.merchant_nsf_exposure(rows)


def loan_nsf_episode_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per loan: bounces, episodes, dollars, cures and first and last bounce day."""
    return rates.loan_nsf_episode_summary(pipeline(spark, source_dir).transactions)


def cure_rate_by_platform_monthly(spark: SparkSession, source_dir: str) -> DataFrame:
    """Share of bounces cured within 14 days per platform and month."""
    return rates.cure_rate_by_platform_monthly(pipeline(spark, source_dir).unflagged_transactions)


def time_to_cure_histogram(spark: SparkSession, source_dir: str) -> DataFrame:
    """Bounces by cohort year and days to platform resolution."""
    return rates.time_to_cure_histogram(pipeline(spark, source_dir).unflagged_transactions)


def approx_time_to_cure_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate median and 90th percentile of days to cure per cohort year."""
    return rates.approx_time_to_cure_quantiles(pipeline(spark, source_dir).unflagged_transactions)


def open_nsf_aging(spark: SparkSession, source_dir: str) -> DataFrame:
    """Bounces not cured on the platform by age band on the observation day."""
    return rates.open_nsf_aging(pipeline(spark, source_dir).unflagged_transactions, AS_OF)


# ---------------------------------------------------------------- cure curves

def cure_curve_all_nsfs(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cumulative cure rates of all bounces, days 1 to 30, by cohort year."""
    return cures.cure_curve(pipeline(spark, source_dir).unflagged_transactions, F.col("is_nsf"),
                            CURE_WINDOW_DAYS, cures.ALL_MONTHS, AS_OF)


def cure_curve_first_nsfs(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cumulative cure rates of episode-opening bounces, days 1 to 30, by cohort year."""
    return cures.cure_curve(pipeline(spark, source_dir).transactions, F.col("first_nsf"),
                            CURE_WINDOW_DAYS, cures.ALL_MONTHS, AS_OF)


def cure_cohort_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Denominators of the cure curves per cohort year."""
    return cures.cure_cohort_totals(pipeline(spark, source_dir).unflagged_transactions, F.col("is_nsf"),
                                    CURE_WINDOW_DAYS, cures.ALL_MONTHS, AS_OF)


# ---------------------------------------------------------------- payment plans

def candidate_plan_pairs(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every allowed (episode-opening bounce, payment plan) pair."""
    p = pipeline(spark, source_dir)
    return plans.candidate_plan_pairs(p.transactions, p.sources.payment_plans, CONFIG)


def plan_matches(spark: SparkSession, source_dir: str) -> DataFrame:
    """One-to-one attribution of payment plans to episode-opening bounces."""
    return pipeline(spark, source_dir).plan_matches


def nsf_payment_plans(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every episode-opening bounce with its plan or a no-plan flag."""
    return pipeline(spark, source_dir).nsf_payment_plans


def plan_uptake_curve(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cumulative plan uptake of episode-opening bounces, days 0 to 54."""
    p = pipeline(spark, source_dir)
    return plans.plan_uptake_curve(p.staged_transactions, p.nsf_payment_plans, F.lit(True), p.cfg)


def plan_uptake_curve_resolved(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cumulative plan uptake of 14-day-cured episode-opening bounces, days 0 to 54."""
    p = pipeline(spark, source_dir)
    return plans.plan_uptake_curve(p.staged_transactions, p.nsf_payment_plans, F.col("resolved"), p.cfg)


def plan_outcome_cures(spark: SparkSession, source_dir: str) -> DataFrame:
    """Share of attributed plans after which the loan had no bounce for 60 days."""
    p = pipeline(spark, source_dir)
    return plans.plan_outcome_cures(p.staged_transactions, p.plan_matches, AS_OF)


def stable_plan_matches(spark: SparkSession, source_dir: str) -> DataFrame:
    """Attribution of payment plans in which a plan that loses a bounce is offered to its next one."""
    p = pipeline(spark, source_dir)
    return plans.stable_plan_matches(p.staged_transactions, p.sources.payment_plans, p.plan_matches, CONFIG)


def plan_category_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    """Attributed bounces by cohort year and plan category."""
    return plans.plan_category_mix(pipeline(spark, source_dir).nsf_payment_plans)


def unattributed_plans(spark: SparkSession, source_dir: str) -> DataFrame:
    """Plans no bounce received, and whether any was eligible."""
    p = pipeline(spark, source_dir)
    candidates = plans.candidate_plan_pairs(p.staged_transactions, p.sources.payment_plans, p.cfg)
    return plans.unattributed_plans(p.sources.payment_plans, p.plan_matches, candidates)


# ---------------------------------------------------------------- quality

def source_key_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """Row, NULL-key, distinct-key and duplicate counts per source."""
    return quality.source_key_quality(load_sources(spark, source_dir))


def snapshot_interval_overlaps(spark: SparkSession, source_dir: str) -> DataFrame:
    """Pairs of snapshot versions of one loan whose validity overlaps."""
    return quality.snapshot_interval_overlaps(load_sources(spark, source_dir).loan_snapshots)


# ---------------------------------------------------------------- stored report

def _job_root(spark: SparkSession, job: str) -> str:
    from bouncebook.sources.store import work_root

    return f"{work_root(spark)}/bouncebook/{job}"


def nsf_report_refresh(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rebuild, store and publish the 46-column report; returns the stored report."""
    from bouncebook.plans.refresh import run_report, stored_report

    target = _job_root(spark, "nsf_report_refresh")
    version = run_report(spark, source_dir, target, CONFIG)
    return stored_report(spark, target, version)


def publish_report_view(spark: SparkSession, source_dir: str) -> DataFrame:
    """Refresh the report and read it back through the published dashboard view."""
    from bouncebook.plans.refresh import DEFAULT_VIEW, run_report

    run_report(spark, source_dir, _job_root(spark, "publish_report_view"), CONFIG, DEFAULT_VIEW)
    return spark.table(DEFAULT_VIEW)


# ---------------------------------------------------------------- collections and controls

def open_nsf_worklist(spark: SparkSession, source_dir: str) -> DataFrame:
    """Loans with uncured bounces, their state and debt, and whether a payment plan runs."""
    from bouncebook.plans.worklist import open_nsf_worklist as worklist

    p = pipeline(spark, source_dir)
    s = p.sources
    return worklist(p.unflagged_transactions, s.loans, s.loan_snapshots, s.payment_plans, AS_OF)


def repaired_loan_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Loan snapshots without overlaps or repeats."""
    from bouncebook.plans.history import repaired_loan_history as repaired

    return repaired(load_sources(spark, source_dir).loan_snapshots)


def reversal_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Reversed ledger legs and dollars per month, by what became of them."""
    from bouncebook.plans.reconciliation import reversal_reconciliation as reconciled

    p = pipeline(spark, source_dir)
    s = p.sources
    dropped = episodes.with_platform_flag(p.nsf_events).where("loan_has_platform_b and tk_transaction_id is null")
    return reconciled(s.ledger, p.unflagged_transactions.where("is_nsf"), dropped, s.charges_a, s.charges_b, CONFIG)


WRITEOFF_WINDOW_DAYS = 180


def writeoff_curve_first_nsfs(spark: SparkSession, source_dir: str) -> DataFrame:
    """Share of episode-opening bounces whose loan is written off within 0 to 180 days, by cohort year."""
    from bouncebook.plans.writeoffs import writeoff_curve

    p = pipeline(spark, source_dir)
    return writeoff_curve(p.transactions, p.sources.loan_snapshots, F.col("first_nsf"), WRITEOFF_WINDOW_DAYS, AS_OF)


def censored_cure_curve(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimated share of bounces cured within 0 to 90 days by cohort year, recent bounces included."""
    return cures.censored_cure_curve(pipeline(spark, source_dir).unflagged_transactions, F.col("is_nsf"), 90, AS_OF)


def delinquency_roll_rates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Share of loans that move between delinquency bands within a month, for each month of the reporting period."""
    from bouncebook.plans.roll_rates import delinquency_roll_rates as roll_rates

    return roll_rates(load_sources(spark, source_dir).loan_snapshots, CONFIG.report_start, dt.date(2025, 2, 1), CONFIG)


RESTATED_SINCE = dt.date(2025, 2, 15)


def report_restatements(spark: SparkSession, source_dir: str) -> DataFrame:
    """Weekly figures as published a month before the observation day, beside the same figures now."""
    from bouncebook.plans.restatements import EarlierReport, restatements

    now = pipeline(spark, source_dir)
    then = EarlierReport(now.sources, RESTATED_SINCE, CONFIG, materialize=now.materialize)
    return restatements(then.transactions, now.transactions)


def payment_streaks(spark: SparkSession, source_dir: str) -> DataFrame:
    """Runs of paid or bounced days per loan."""
    return streaks.payment_streaks(pipeline(spark, source_dir).unflagged_transactions)


def bounced_loans_any_period(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimated distinct bounced loans per credit band for every run of months, from stored daily summaries."""
    p = pipeline(spark, source_dir)
    rows = p.enrich(p.unflagged_transactions.where("is_nsf"), loans=False, portfolio=False)
    store = VersionedTable(spark, _job_root(spark, "bounced_loans_any_period"), bounced_loans.SUMMARY_SCHEMA)
    version = store.write(bounced_loans.daily_summaries(rows))
    return bounced_loans.bounced_loans_any_period(store.read(version))


# ---------------------------------------------------------------- streaming

def _stream_settings(spark: SparkSession, job: str, source_dir: str):
    import hashlib

    from bouncebook.streaming.streams import StreamSettings

    tag = hashlib.sha1(source_dir.rstrip("/").encode()).hexdigest()[:12]
    return StreamSettings(f"{_job_root(spark, job)}/{tag}")


def streaming_platform_a_nsfs(spark: SparkSession, source_dir: str) -> DataFrame:
    """Platform A bounces kept current from the charges and ledger streams."""
    from bouncebook.streaming.streams import stream_platform_a_nsfs

    s = load_sources(spark, source_dir)
    return stream_platform_a_nsfs(spark, s.path("charges_a"), s.path("ledger"),
                                  _stream_settings(spark, "streaming_platform_a_nsfs", source_dir), CONFIG)


def streaming_platform_b_nsfs(spark: SparkSession, source_dir: str) -> DataFrame:
    """Platform B bounces kept current from the charge, detail and ledger streams."""
    from bouncebook.streaming.streams import stream_platform_b_nsfs

    s = load_sources(spark, source_dir)
    return stream_platform_b_nsfs(spark, s.path("charges_b"), s.path("charge_details_b"), s.path("ledger"),
                                  _stream_settings(spark, "streaming_platform_b_nsfs", source_dir), CONFIG)


def streaming_flagged_nsfs(spark: SparkSession, source_dir: str) -> DataFrame:
    """Episode flags of bounces kept current from the charge, detail, ledger and snapshot streams."""
    from bouncebook.streaming.episode_flags import stream_flagged_nsfs

    s = load_sources(spark, source_dir)
    paths = {name: s.path(name) for name in ("charges_a", "charges_b", "charge_details_b", "ledger", "loan_snapshots")}
    return stream_flagged_nsfs(spark, paths, _stream_settings(spark, "streaming_flagged_nsfs", source_dir), CONFIG)


def streaming_daily_loan_payments(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per loan and day payment totals kept current from the ledger stream."""
    from bouncebook.streaming.streams import stream_daily_loan_payments

    s = load_sources(spark, source_dir)
    return stream_daily_loan_payments(spark, s.path("ledger"),
                                      _stream_settings(spark, "streaming_daily_loan_payments", source_dir), CONFIG)


def streaming_weekly_ledger_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Weekly collected and reversed dollars kept current from the ledger stream."""
    from bouncebook.streaming.streams import stream_weekly_ledger_totals

    s = load_sources(spark, source_dir)
    return stream_weekly_ledger_totals(spark, s.path("ledger"),
                                       _stream_settings(spark, "streaming_weekly_ledger_totals", source_dir), CONFIG)


# ---------------------------------------------------------------- dashboards

# An example of what a dashboard user may type: platform B bounces of the
# winter months, cured within a 21-day window.
DASHBOARD_SELECTOR = "is_nsf AND nsf_source = 'Turnkey'"
DASHBOARD_MONTHS = (1, 2, 3, 10, 11, 12)
DASHBOARD_WINDOW_DAYS = 21


def report_slice_any_selector(spark: SparkSession, source_dir: str) -> DataFrame:
    """Weekly rates, exposure and cure curve for a selector typed by a dashboard user."""
    from bouncebook.plans.slices import report_slice

    return report_slice(pipeline(spark, source_dir).report, DASHBOARD_SELECTOR, DASHBOARD_MONTHS,
                        DASHBOARD_WINDOW_DAYS, AS_OF)


def loan_episode_durations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per loan and delinquency episode: its length until the next one and its bounces."""
    return episodes.episode_durations(pipeline(spark, source_dir).flagged_nsfs)
